"""Registry of built-in queries by name. Each takes a session and a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagetide.analytics import queries as analytics
from pagetide.ingest import queries as ingest
from pagetide.models import queries as models
from pagetide.reports import queries as reports
from pagetide.serving import queries as serving
from pagetide.store import queries as store
from pagetide.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (ingest, store, reports, serving, streaming, analytics, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
