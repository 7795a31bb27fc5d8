"""Schedule the hourly report job as a streaming query so it can run alongside ingestion."""

import logging
import threading
from collections.abc import Callable
from datetime import datetime

from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.clock import utc_now
from pagetide.reports.report_store import ReportStore
from pagetide.reports.runs import catch_up
from pagetide.reports.windows import (
    hours_in_windows,
    window_due_at,
    windows_due_between,
)
from pagetide.store.page_store import PageStore
from pagetide.streaming.batches import run_with_restarts, start_foreach_batch

logger = logging.getLogger(__name__)


class ReportLoop:
    """Scheduler that reports each window once due by ``clock`` and continues after failed runs."""

    def __init__(
        self,
        store: PageStore,
        reports: ReportStore,
        clock: Callable[[], datetime | None] = utc_now,
    ):
        self.store = store
        self.reports = reports
        self.clock = clock
        self.failures = 0
        self._running = threading.Lock()
        self._owed_since = clock()
        self._reported: datetime | None = None

    def start(self, checkpoint: str, every: str = "1 hour") -> StreamingQuery:
        """Start a Spark query that triggers immediately and then at each multiple of ``every``."""
        rate_stream = self.store.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1
        )
        return start_foreach_batch(
            rate_stream, lambda _: self.tick(), checkpoint, every
        )

    def tick(self) -> None:
        """Run once, logging failures instead of raising. The next tick retries pending windows."""
        try:
            self.run()
        except Exception:
            self.failures += 1
            logger.exception("a report run failed")

    def run(self) -> None:
        """Generate missing reports for windows that became due since the last successful run.

        The first run therefore doubles as the startup check.
        """
        with self._running:
            now = self.clock()
            if now is None or window_due_at(now) == self._reported:
                return
            window_starts = windows_due_between(min(self._owed_since or now, now), now)
            catch_up(
                self.store.pages(hours_in_windows(window_starts)),
                self.reports,
                window_starts,
            )
            self._owed_since, self._reported = now, window_starts[-1]


def run_ingest_with_reports(
    start_ingest_query: Callable[[], StreamingQuery],
    report_loop: ReportLoop,
    checkpoint: str,
    every: str = "1 hour",
) -> None:
    """Run the report loop until ingestion ends, restarting the ingest query on failure.

    Reports read a snapshot of the store, so neither job blocks the other. When ingestion
    ends, any pending windows are reported before the loop stops. That final run is retried
    once, and the error is raised only if both attempts fail.
    """
    report_query = report_loop.start(checkpoint, every)
    try:
        run_with_restarts(start_ingest_query)
        report_loop.tick()
        report_loop.run()
    finally:
        report_query.stop()
