"""Tests for model quality on held-out data and for data leakage."""

from collections import Counter
from datetime import date, datetime, timedelta
from operator import itemgetter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from pagetide.models import bots, segments
from pagetide.models.forecast import forecast_and_report, forecast_day
from pagetide.models.quality import load_metrics
from pagetide.store.pages import read_pages
from tests import brute_force
from tests.builders import make_dataframe, write
from tests.compare import assert_same_rows, collect_sorted_rows

DAY = date(2025, 4, 1)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "model")


def test_classifier_separates_bots_from_humans_on_test_split(spark, large_dir, folder):
    pages_df = read_pages(spark, large_dir)
    scores = bots.train_and_score(pages_df, folder).collect()
    grouped_scores = brute_force.group_by_key(
        scores, itemgetter("data_split", "bot_label")
    )
    bot_scores, human_scores = (
        [row.bot_score for row in grouped_scores["test", is_bot]]
        for is_bot in (True, False)
    )
    auc = brute_force.area_under_roc(bot_scores, human_scores)
    assert min(len(bot_scores), len(human_scores)) >= 30
    assert auc >= 0.8
    assert load_metrics(spark, folder)["area_under_roc"] == pytest.approx(auc, abs=0.01)

    loaded_model = PipelineModel.load(bots.model_path(folder))
    assert_same_rows(
        bots.score_authors(
            loaded_model, bots.build_author_features(pages_df)
        ).collect(),
        scores,
    )


def test_held_out_labels_and_user_names_do_not_affect_scores(spark, odd_dir, folder):
    pages_df = read_pages(spark, odd_dir).withColumn(
        "is_bot", F.expr("is_bot AND user_id % 2 = 0")
    )
    flipped_label = F.expr("IF(user_id % 5 = 0, NOT is_bot, is_bot)")
    altered_df = pages_df.withColumns(
        {"is_bot": flipped_label, "user_name": F.lit("SomeBot")}
    )
    baseline_scores, altered_scores = (
        dict(
            bots.train_and_score(df, f"{folder}/{n}")
            .select("user_id", "bot_score")
            .collect()
        )
        for n, df in enumerate([pages_df, altered_df])
    )
    assert len(set(baseline_scores.values())) > 1
    assert all(0 <= score <= 1 for score in baseline_scores.values())
    assert altered_scores == pytest.approx(baseline_scores)


def test_single_class_training_set_yields_neutral_scores(spark, folder):
    writes = [
        write(1),
        write(2, user_id=5, is_bot=True),
        write(3, user_id=8, is_bot=None),
    ]
    assert collect_sorted_rows(
        bots.train_and_score(make_dataframe(spark, "page_rows", writes), folder)
    ) == [
        (5, True, "test", 0.5),
        (7, False, "train", 0.5),
        (8, None, "train", 0.5),
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir", "odd_dir"])
def test_segments_have_low_inertia_and_saved_model_reproduces_them(
    spark, request, tables, folder
):
    data_dir = request.getfixturevalue(tables)
    assignments_df = segments.fit_and_assign(read_pages(spark, data_dir), folder)
    rows = collect_sorted_rows(assignments_df)
    assert_same_rows([row[:-1] for row in rows], brute_force.author_profiles(data_dir))

    matrix = np.array(rows)
    features = np.column_stack([np.log1p(matrix[:, 1:4]), matrix[:, 4]])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = matrix[:, 5].astype(int)
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()

    loaded_model = segments.Segmentation.load(spark, folder)
    assert (
        collect_sorted_rows(loaded_model.assign(assignments_df.drop("segment"))) == rows
    )


def test_identical_author_profiles_share_one_segment(spark, folder):
    pages_df = make_dataframe(
        spark, "page_rows", [write(n, user_id=n) for n in range(1, 4)]
    )
    assert (
        collect_sorted_rows(segments.fit_and_assign(pages_df, folder), "segment")
        == [(0,)] * 3
    )


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_forecast_outperforms_previous_day_baseline(spark, request, tables, folder):
    data_dir = request.getfixturevalue(tables)
    midnight = datetime(2025, 4, 1)
    counts = Counter(
        map(itemgetter("domain", "event_hour"), brute_force.pages(data_dir))
    )
    sites = {site for site, hour in counts if site is not None and hour < midnight}
    expected = [
        (site, hour, counts[site, hour], counts[site, hour - timedelta(days=1)])
        for site in sites
        for hour in (midnight + timedelta(hours=n) for n in range(24))
    ]
    rows = forecast_and_report(read_pages(spark, data_dir), DAY, folder).collect()
    assert_same_rows([row[:-1] for row in rows], expected)

    actual, naive, forecast = np.array([row[2:] for row in rows]).T
    model_error, naive_error = (
        ((predicted - actual) ** 2).sum() for predicted in (forecast, naive)
    )
    assert (forecast >= 0).all()
    assert model_error < naive_error
    expected_metrics = {"model_error": model_error, "naive_error": naive_error}
    assert load_metrics(spark, folder) == pytest.approx(expected_metrics)


def test_future_pages_do_not_leak_into_forecast(spark, odd_dir):
    pages_df = read_pages(spark, odd_dir)
    full_data_forecast, history_only_forecast = (
        collect_sorted_rows(
            forecast_day(df, DAY), "domain", "hour_bucket", "forecast_pages"
        )
        for df in (pages_df, pages_df.where(F.to_date("event_hour") < DAY))
    )
    assert any(forecast > 0 for *_, forecast in full_data_forecast)
    assert_same_rows(full_data_forecast, history_only_forecast)


def test_forecast_uses_full_history_weighted_by_recency(spark):
    noon = datetime(DAY.year, DAY.month, DAY.day, 12)
    writes = [
        write(age, created_at=noon - timedelta(age), domain=str(age))
        for age in (1, 60, 400)
    ]
    forecast_df = forecast_day(make_dataframe(spark, "page_rows", writes), DAY)
    totals = dict(forecast_df.groupBy("domain").sum("forecast_pages").collect())
    assert totals["1"] > totals["60"] > totals["400"] > 0
