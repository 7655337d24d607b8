"""Tests for code paths specific to large or skewed data, triggered by lowering size thresholds."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from ledgertide.errors import WorkspaceError
from ledgertide.models import tree_model
from ledgertide.operators import joins, ordering, quantiles, trimming
from ledgertide.plans import (
    features,
    forecasts,
    ingest,
    panels,
    scoring,
    seasonality,
    streams,
)
from ledgertide.runtime import materialize, make_run_path, get_shared_dir
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import get_physical_plan


@pytest.fixture
def everything_is_large(spark, monkeypatch, many_partitions):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "KEY_SAMPLE", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 10)
    monkeypatch.setattr(ordering, "SLICE_BITS", 3)
    monkeypatch.setattr(trimming, "MAX_VALUES_PER_TASK", 10)
    monkeypatch.setattr(tree_model, "MAX_BROADCAST_NODES", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (seasonality.seasonality_report, seasonality.SEASONALITY_REPORT_SQL),
        (seasonality.box_outliers, seasonality.BOX_OUTLIERS_SQL),
        (forecasts.attach_actuals, forecasts.ATTACH_ACTUALS_SQL),
        (forecasts.rmse_by_horizon, forecasts.RMSE_BY_HORIZON_SQL),
        (forecasts.forecast_intervals, forecasts.FORECAST_INTERVALS_SQL),
        (features.one_hot_category, features.ONE_HOT_CATEGORY_SQL),
        (ingest.uploads_to_panel, ingest.UPLOADS_TO_PANEL_SQL),
        (panels.monthly_sales, panels.MONTHLY_SALES_SQL),
        (scoring.batch_score, scoring.BATCH_SCORE_SQL),
        (scoring.batch_score_classifier, scoring.BATCH_SCORE_CLASSIFIER_SQL),
        (scoring.boosting_error_curve, scoring.BOOSTING_ERROR_CURVE_SQL),
        (streams.stream_score, streams.STREAM_SCORE_SQL),
        (streams.stream_outlier_alerts, streams.STREAM_OUTLIER_ALERTS_SQL),
        (streams.stream_upload_ingest, streams.STREAM_UPLOAD_INGEST_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_large_data_paths_match_reference_sql(
    spark, awkward_dir, everything_is_large, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def test_forecast_is_unchanged_when_model_exceeds_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    expected = scoring.recursive_forecast(spark, awkward_dir).collect()
    monkeypatch.setattr(tree_model, "MAX_BROADCAST_NODES", 10)
    assert_same_rows(scoring.recursive_forecast(spark, awkward_dir), expected)


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, everything_is_large, hot_key
):
    key = when(col("id") % 2 == 0, col("id")).otherwise(lit(hot_key))
    skewed_df = spark.range(0, 8000, numPartitions=16).select(key.alias("key"))
    lookup_df = spark.range(8000).selectExpr("int(id) AS key", "id AS found")
    joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], "left")
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert len(rows) == 8000 and all(row.found == row.key for row in rows)
    assert max(Counter(row.task for row in rows if row.key == hot_key).values()) <= 2000


def test_row_index_is_contiguous_across_partitions(spark, many_partitions):
    df = spark.range(0, 3000, 3).repartition(5)
    indexed_df = ordering.with_row_index(df, ["id"])
    assert_same_rows(indexed_df, [(n, 3 * n) for n in range(1000)])
    assert indexed_df.select(spark_partition_id()).distinct().count() > 1
    assert ordering.with_row_index(df.limit(0), ["id"]).collect() == []


def test_duplicate_rows_are_indexed_across_partitions(spark, many_partitions):
    duplicates_df = spark.range(0, 3000, numPartitions=12).select(lit(7).alias("key"))
    indexed_df = ordering.with_row_index(duplicates_df, ["key"])
    assert_same_rows(indexed_df, [(n, 7) for n in range(3000)])
    assert indexed_df.select(spark_partition_id()).distinct().count() > 2


@pytest.fixture
def skewed_groups():
    rng = random.Random(3)
    return {
        "long tail": [round(rng.paretovariate(1.5), 2) for _ in range(2000)],
        "slow to settle": [round(rng.paretovariate(0.3), 3) for _ in range(30_000)],
        "mostly copies": [5.0] * 500 + [round(rng.gauss(5, 3), 2) for _ in range(40)],
        "finer than fences": [0.1234567 + n * 1e-10 for n in range(20)],
        "around zero": [-1e150, -2.0, -1e-300, -0.0, 0.0, 1e-300, 0.01, 3.0, 1e150],
        "alone": [-1.0],
        "few": [1.0, 2.0, 3.0, 4.0, 5.0, 100.0],
    }


def make_grouped_df(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return spark.createDataFrame(rows, "name string, amount double")


@pytest.mark.parametrize("size", ["many_partitions", "everything_is_large"])
def test_quantiles_are_exact(spark, request, skewed_groups, size):
    request.getfixturevalue(size)
    probs = {"least": 0.0, "tenth": 0.1, "median": 0.5, "most": 1.0}
    assert_same_rows(
        quantiles.exact_quantiles(
            make_grouped_df(spark, skewed_groups), ["name"], "amount", probs
        ),
        [
            (name, len(values), *np.quantile(values, list(probs.values())).tolist())
            for name, values in skewed_groups.items()
        ],
    )


@pytest.mark.parametrize("values_per_task", [10, 10_000])
def test_trim_outliers_matches_naive_reference(
    spark, monkeypatch, skewed_groups, values_per_task
):
    def reference_trim(values, n_passes=0, n_dropped=0):
        if not values:
            return n_passes, 0, n_dropped, None, None, None
        q1, q3 = np.quantile(values, [0.25, 0.75]).tolist()
        low = round(q1 - 1.5 * (q3 - q1), 6)
        high = round(q3 + 1.5 * (q3 - q1), 6)
        inliers = [value for value in values if low <= value <= high]
        if inliers == values:
            return (
                n_passes,
                len(inliers),
                n_dropped,
                min(inliers),
                max(inliers),
                sum(inliers) / len(inliers),
            )
        return reference_trim(
            inliers, n_passes + 1, n_dropped + len(values) - len(inliers)
        )

    monkeypatch.setattr(trimming, "MAX_VALUES_PER_TASK", values_per_task)
    assert_same_rows(
        trimming.trim_outliers(
            make_grouped_df(spark, skewed_groups), ["name"], "amount"
        ),
        [(name, *reference_trim(values)) for name, values in skewed_groups.items()],
    )


def test_feature_plan_has_one_pruned_scan_two_shuffles_and_one_window(
    spark, sample_dir
):
    plan = get_physical_plan(features.product_lag_features(spark, sample_dir))
    assert "struct<year_month:string,product_id:bigint,sales_amount:double>" in plan
    assert "IsNotNull(sales_amount)" in plan.partition("PushedFilters")[2]
    assert "partial_sum" in plan
    assert [plan.count(name) for name in ("FileScan", "Exchange", "Window [")] == [
        1,
        2,
        1,
    ]


def test_per_store_windows_share_one_shuffle(spark, sample_dir):
    assert (
        get_physical_plan(features.store_split_plan(spark, sample_dir)).count(
            "Exchange"
        )
        == 2
    )


def test_materialize_checkpoints_to_shared_dir_without_caching(spark):
    sc = spark.sparkContext
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files = set(shared_dir.glob("*/rdd-*/part-*"))
    cached_ids = set(sc._jsc.getPersistentRDDs())
    df = materialize(spark.range(0, 100, numPartitions=3))
    assert len(set(shared_dir.glob("*/rdd-*/part-*")) - files) == 3
    assert set(sc._jsc.getPersistentRDDs()) <= cached_ids
    assert df.count() == 100


def test_self_join_with_aggregate_works_without_adaptive_execution(spark, awkward_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        alerts = streams.stream_outlier_alerts(spark, awkward_dir)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert_matches_sql(alerts, streams.STREAM_OUTLIER_ALERTS_SQL, awkward_dir)


def test_run_paths_are_unique_and_under_checkpoint_dir(spark):
    first = make_run_path(spark, "job")
    second = make_run_path(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_shared_dir_raises():
    # Stub a SparkSession running on a cluster.
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(WorkspaceError):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))
