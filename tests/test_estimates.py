"""Tests that approximate queries stay within their documented error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from operator import itemgetter

import pytest

from pagetide.analytics import queries, sketches
from tests import brute_force
from tests.compare import run_sql

pytestmark = pytest.mark.usefixtures("large_cluster")


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    writes = run_sql(
        data_dir, "SELECT * FROM page_rows ORDER BY write_id DESC"
    ).to_pylist()
    first_writes = {(write["created_at"], write["page_id"]): write for write in writes}
    writes_by_domain = brute_force.group_by_key(
        first_writes.values(), itemgetter("domain")
    )
    rows = queries.approx_arrival_lag(spark, data_dir).collect()
    assert Counter(row.domain for row in rows) == Counter(writes_by_domain.keys())
    for domain, count, min_lag, max_lag, *estimates in rows:
        lags = sorted(
            (w["written_at"] - w["created_at"]).total_seconds()
            for w in writes_by_domain[domain]
        )
        assert (count, min_lag, max_lag) == (len(lags), lags[0], lags[-1])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


def test_distinct_author_counts_are_within_five_percent(spark, data_dir):
    authors = defaultdict(list)
    for page in filter(itemgetter("user_id"), brute_force.pages(data_dir)):
        for window_start in (
            page["event_hour"] - timedelta(hours=offset) for offset in range(6)
        ):
            authors[window_start, "all", None].append(page["user_id"])
            if page["domain"] is not None:
                authors[window_start, "domain", page["domain"]].append(page["user_id"])
    rows = queries.approx_window_authors(spark, data_dir).collect()
    assert len(rows) == len(authors)
    for row in rows:
        user_ids = authors[row.time_start, row.scope, row.domain]
        assert row.page_count == len(user_ids)
        assert row.authors == pytest.approx(len(set(user_ids)), rel=0.05, abs=1)


def test_author_sketch_size_is_bounded(spark):
    event_hour_expr = "TIMESTAMP_NTZ '2025-03-28 20:00:00' AS event_hour"
    pages = spark.range(500_000).selectExpr(
        "id AS user_id", "'a.example' AS domain", event_hour_expr
    )
    assert all(
        len(row.sketch) < 17_000 for row in sketches.author_summaries(pages).collect()
    )


def test_finds_all_heavy_hitters_and_excludes_infrequent_authors(spark, data_dir):
    pages = brute_force.pages(data_dir)
    counts = Counter((page["created_at"].date(), page["user_id"]) for page in pages)
    daily_totals = Counter(day for day, _ in counts.elements())
    rows = queries.approx_heavy_authors(spark, data_dir).collect()
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.01 * daily_totals[key[0]]
    }
    assert heavy_hitters <= {(row.event_date, row.user_id) for row in rows}
    for day, user_id, estimate, day_pages in rows:
        assert day_pages == daily_totals[day]
        assert counts[day, user_id] >= 0.005 * day_pages
        assert abs(estimate - counts[day, user_id]) <= 0.005 * day_pages


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS user_id"
    created_at_expr = "TIMESTAMP_NTZ '2025-03-28 20:00:00' AS created_at"
    (heavy_hitter,) = sketches.heavy_hitter_authors(
        spark.range(400_000).selectExpr(user_id_expr, created_at_expr)
    ).collect()
    assert heavy_hitter.user_id == -1
    assert heavy_hitter.estimated_pages == pytest.approx(4000, abs=2000)
