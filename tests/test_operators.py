"""Tests that operators match their built-in Spark equivalents and stay balanced under a hot key."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pagetide.operators import ordered
from pagetide.operators.joins import BROADCAST_SETTING, LookupTable
from pagetide.operators.ranking import last_per_key, most_frequent, top_n_per_group
from pagetide.operators.skew import estimate_tasks_per_key
from pagetide.session import with_settings
from pagetide.sources.inputs import literal_rows
from tests.compare import max_partition_fraction, get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with two thirds of its rows under key 0 and some null keys and values."""
    return spark.range(0, 3000, numPartitions=30).selectExpr(
        "id",
        "CASE WHEN id % 3 > 0 THEN 0 WHEN id % 7 > 0 THEN id % 50 END AS key",
        "CASE WHEN id % 5 > 0 THEN id * 37 % 101 END AS value",
    )


@pytest.fixture
def names(spark):
    rows = [(0, "hot"), (0, "twice"), (3, "cold"), (404, "unused"), (None, "null")]
    return literal_rows(spark, "key bigint, name string", rows)


@pytest.mark.parametrize("group", [["key"], []])
def test_scan_groups_matches_window_functions(large_cluster, skewed, group):
    value = F.col("value")
    actual_df = ordered.scan_groups(
        skewed,
        group,
        ["id"],
        so_far=ordered.running_sum(value),
        total=ordered.group_sum(value),
        greatest=ordered.group_max(value),
        before=ordered.max_preceding(F.struct("id", value)),
        after=ordered.min_following(value),
    )
    group_window = Window.partitionBy(*group)
    ordered_window = group_window.orderBy("id")
    expected_df = skewed.select(
        "*",
        F.sum(value).over(ordered_window),
        F.sum(value).over(group_window),
        F.max(value).over(group_window),
        F.lag(F.struct("id", value)).over(ordered_window),
        F.min(value).over(ordered_window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_scan_groups_distributes_hot_key_across_partitions(large_cluster, skewed):
    scanned_df = ordered.scan_groups(
        skewed, ["key"], ["id"], place=ordered.running_sum(F.lit(1))
    )
    assert max_partition_fraction(scanned_df.where("place > 0")) < 1 / 3


def test_tasks_per_key_is_proportional_to_row_share(spark):
    df = spark.range(900_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    with with_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        assert estimate_tasks_per_key(df, ["id"]) is None
        assert estimate_tasks_per_key(df.where("id < 9000"), ["key"]) is None
        tasks_per_key = estimate_tasks_per_key(df, ["key"])
    assert collect_sorted_rows(df.where("id < 2").select("key", tasks_per_key)) == [
        (0, 7),
        (1, 1),
    ]


def test_skew_handling_splits_only_hot_keys(large_cluster, skewed):
    split_keys = []

    def add_row_numbers(df, scan_fn):
        if scan_fn is ordered.scan_groups:
            split_keys.extend(collect_sorted_rows(df.select("key").distinct()))
        return scan_fn(df, ["key"], ["id"], place=ordered.running_sum(F.lit(1)))

    expected_df = skewed.select(
        "*", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted_rows(
        ordered.run_with_skew_handling(skewed, ["key"], add_row_numbers)
    ) == collect_sorted_rows(expected_df)
    assert split_keys == [(0,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_builtin_join(large_cluster, skewed, names, how):
    joined_df = LookupTable(names).join_to(skewed, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(names, ["key"], how)
    )


def test_large_lookup_join_distributes_hot_key_across_partitions(
    spark, large_cluster, skewed, names
):
    with with_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        assert (
            max_partition_fraction(LookupTable(names).join_to(skewed, ["key"], "left"))
            < 1 / 4
        )


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(spark, skewed):
    # These rows compress to almost nothing, but take a megabyte in memory.
    wide_df = spark.range(10).selectExpr(
        "id AS key", "array(repeat('x', 100000)) AS texts"
    )
    for threshold, is_broadcast in ((2_000_000, True), (500_000, False)):
        with with_settings(spark, {BROADCAST_SETTING: str(threshold)}):
            assert (
                "Broadcast"
                in get_physical_plan(LookupTable(wide_df).join_to(skewed, ["key"]))
            ) == is_broadcast


def test_lookup_rejects_join_types_that_would_duplicate_its_rows(skewed, names):
    with pytest.raises(ValueError, match="full"):
        LookupTable(names).join_to(skewed, ["key"], "full")


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], [F.desc("id")], 2, "place")
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert collect_sorted_rows(top_df.where("key = 0"), "place", "id") == [
        (1, 2999),
        (2, 2998),
    ]


def test_last_per_key_keeps_entire_latest_row_and_orders_nulls_first(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "loaded"),
        (None, 1, "x"),
        (None, 1, "x"),
    ]
    versions_df = literal_rows(spark, "key string, version bigint, text string", rows)
    assert collect_sorted_rows(last_per_key(versions_df, ["key"], ["version"])) == [
        (None, 1, "x"),
        ("a", 2, None),
    ]


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    counts_df = literal_rows(
        spark, "name string, n bigint", [(None, 9), ("b", 4), ("B", 4), ("A", 1)]
    )
    assert counts_df.agg(most_frequent("name", "n")).first()[0] == "B"


def test_lookup_join_distributes_hot_key_from_single_input_partition(
    spark, large_cluster
):
    facts_df = spark.range(0, 5000, numPartitions=1).selectExpr(
        "id", "if(id < 4500, 0, id) AS key"
    )
    with with_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        assert (
            max_partition_fraction(
                LookupTable(spark.range(5000).toDF("key")).join_to(facts_df, ["key"])
            )
            < 1 / 4
        )
