"""Tests for the seasonality report, sketch-based aggregates and seasonal clustering."""

import logging
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, octet_length

from ledgertide.errors import MalformedMonthError
from ledgertide.functions.boxplot import QUARTILES
from ledgertide.jobs.seasonality import seasonality_report
from ledgertide.jobs.series_models import cluster_seasonal_shapes
from ledgertide.operators import sketches
from ledgertide.operators.forecasts import ERROR_QUANTILES
from ledgertide.plans import forecasts, panels, seasonality
from ledgertide.plans.inputs import LEDGER_CTES
from tests.comparing import assert_same_rows, fetch
from tests.samples import month


@pytest.fixture
def sales_csv(tmp_path):
    # Synthetic sales data with one malformed month and one missing amount.
    january = [f"2020-01,A,{amount}" for amount in (1, 2, 3, 4, 5, 100)]
    october = [f"2021-10,,{amount}" for amount in (1, 1, 1, 100)]
    lines = [
        "YearMonth,Category,Sales",
        *october,
        *january,
        "2020-13,A,1",
        "2020-01,A,",
    ]
    (tmp_path / "sales.csv").write_text("\n".join(lines))
    return str(tmp_path / "sales.csv")


def test_report_writes_four_sections_in_calendar_order(
    spark, sales_csv, output, caplog
):
    with caplog.at_level(logging.INFO, "ledgertide"):
        seasonality_report(spark, sales_csv, output)
    assert "2 of 12 rows were left out" in caplog.text
    january_stats = (1, "Jan", 6, 2.25, 3.5, 4.75, 1, 5, 1)
    expected = {
        "year_total": [("2020", 1, "Jan", 6, 115), ("2021", 10, "Oct", 4, 103)],
        "category_total": [("A", 1, "Jan", 6, 115)],
        "category_box": [("A", *january_stats)],
        "month_box": [
            ("all", *january_stats),
            ("all", 10, "Oct", 4, 1, 1, 25.75, 1, 25.75, 1),
        ],
    }
    assert {
        name: spark.read.parquet(f"{output}/{name}").collect() for name in expected
    } == expected


def test_strict_report_fails_on_malformed_month(spark, sales_csv, output):
    with pytest.raises(MalformedMonthError, match="2020-13"):
        seasonality_report(spark, sales_csv, output, strict=True)


def assert_within_one_percent_of_rank(row, quantiles, values):
    sorted_values, n = sorted(values), len(values)
    for name, quantile in quantiles.items():
        min_rank = max(0, math.floor(quantile * (n - 1) - 0.01 * n))
        max_rank = min(n - 1, math.ceil(quantile * (n - 1) + 0.01 * n))
        assert sorted_values[min_rank] <= row[name] <= sorted_values[max_rank]
    assert [row[name] for name in quantiles] == sorted(row[name] for name in quantiles)


@pytest.fixture(params=["awkward_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_whiskers_and_outliers_are_exact_given_approx_quartiles(spark, data_dir):
    sql = f"WITH {LEDGER_CTES} SELECT month(period_start), list(sales_amount) FROM lines GROUP BY 1"
    amounts = dict(fetch(data_dir, sql))
    for row in seasonality.approx_box_stats_by_month(spark, data_dir).collect():
        values = amounts.pop(row.cal_month)
        assert_within_one_percent_of_rank(row, QUARTILES, values)
        margin = 1.5 * (row.q3 - row.q1)
        inliers = [
            v
            for v in values
            if round(row.q1 - margin, 6) <= v <= round(row.q3 + margin, 6)
        ]
        assert (row.n_rows, row.n_outliers) == (len(values), len(values) - len(inliers))
        assert (row.whisker_low, row.whisker_high) == (min(inliers), max(inliers))
    assert not amounts


def test_trailing_quartiles_cover_twelve_calendar_months(spark, data_dir):
    sql = f"""
        WITH {LEDGER_CTES}
        SELECT (p.category, p.period_start), list(sales_amount)
        FROM category_panel p JOIN lines l
          ON label = p.category
         AND date_diff('month', l.period_start, p.period_start) BETWEEN 0 AND 11
        GROUP BY 1"""
    amounts = dict(fetch(data_dir, sql))
    for row in seasonality.approx_trailing_quartiles(spark, data_dir).collect():
        values = amounts.pop((row.category, row.period_start))
        assert row.n_rows == len(values)
        assert_within_one_percent_of_rank(row, QUARTILES, values)
    assert not amounts


def test_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = f"""
        WITH {forecasts.FORECAST_CTES} SELECT forecaster, list(abs(error)) FROM scored GROUP BY 1"""
    errors = dict(fetch(data_dir, sql))
    for row in forecasts.approx_error_quantiles(spark, data_dir).collect():
        values = errors.pop(row.forecaster)
        assert row.n_scored == len(values)
        rounded = {name: round(row[name], 6) for name in ERROR_QUANTILES}
        assert_within_one_percent_of_rank(
            rounded, ERROR_QUANTILES, [round(v, 6) for v in values]
        )
    assert not errors


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = f"""
        WITH {LEDGER_CTES}
        SELECT (label, period_start), [
            count(*), count(DISTINCT product_id), count(DISTINCT store_id),
            count(DISTINCT order_ref),
            (SELECT count(DISTINCT product_id) FROM lines e
             WHERE e.label = l.label AND e.period_start <= l.period_start)
        ] FROM lines l GROUP BY label, period_start"""
    exact_counts = dict(fetch(data_dir, sql))
    for row in panels.approx_active_products(spark, data_dir).collect():
        n_rows, *distinct_counts = exact_counts.pop(row[:2])
        assert row.n_rows == n_rows
        assert list(row[3:]) == pytest.approx(distinct_counts, rel=0.05, abs=2)
    assert not exact_counts


@pytest.fixture
def many_lines(spark):
    return spark.range(300_000).select(
        lit("A").alias("category"),
        add_months(lit(month(0)), (col("id") % 2).cast("int")).alias("period_start"),
        col("id").alias("product_id"),
        lit(None).cast("bigint").alias("store_id"),
        col("id").cast("string").alias("order_ref"),
        col("id").cast("double").alias("sales_amount"),
    )


def test_large_distinct_counts_do_not_depend_on_duplicates_or_order(many_lines):
    baseline_df = sketches.approx_active_counts(many_lines.coalesce(1)).drop("n_rows")
    duplicated_df = many_lines.union(many_lines.where("product_id < 1000")).repartition(
        7
    )
    assert_same_rows(
        sketches.approx_active_counts(duplicated_df).drop("n_rows"), baseline_df
    )
    february_row = baseline_df.where(col("period_start") == month(1)).first()
    assert list(february_row[2:]) == pytest.approx(
        [150_000, 0, 150_000, 300_000], rel=0.05
    )


def test_sketches_stay_small_and_accurate_for_high_volume_months(many_lines):
    sketches_df = sketches.build_amount_sketches(many_lines)
    assert sketches_df.agg(F.max(octet_length("sketch"))).first()[0] < 50_000
    february_df = sketches.trailing_quartiles(sketches_df).where(
        col("period_start") == month(1)
    )
    assert_within_one_percent_of_rank(february_df.first(), QUARTILES, range(300_000))


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "larger_sample_dir"])
def test_clustering_has_lower_inertia_than_single_cluster(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    shares_sql = ", ".join(
        f"coalesce(sum(sales) FILTER (month(period_start) = {n}), 0) / sum(sales)"
        for n in range(1, 13)
    )
    sql = f"""
        WITH {LEDGER_CTES} SELECT product_id, [{shares_sql}] FROM product_panel
        GROUP BY 1 HAVING count(*) >= 12 AND round(sum(sales), 6) > 0"""
    rows = seasonality.seasonal_shape_clusters(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in rows], fetch(data_dir, sql))

    profiles = np.array([r.profile for r in rows])
    clusters = np.array([r.cluster_no for r in rows])
    assert set(clusters) == set(range(clusters.max() + 1)) and clusters.max() < 6
    means = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    assert [row.distance for row in rows] == pytest.approx(
        np.linalg.norm(profiles - means, axis=1)
    )
    assert ((profiles - means) ** 2).sum() <= 0.85 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("n_products", [0, 1, 9])
def test_identical_profiles_are_assigned_to_same_cluster(spark, output, n_products):
    rows = [
        (product, month(n), 1.0 + n) for product in range(n_products) for n in range(12)
    ]
    df = spark.createDataFrame(
        rows, "product_id bigint, period_start date, sales_amount double"
    )
    clustered_df = cluster_seasonal_shapes(df, output)
    assert_same_rows(
        clustered_df.select("cluster_no", "distance"), [(0, 0)] * n_products
    )
    assert (
        sum(row.n_series for row in spark.read.parquet(output).collect()) == n_products
    )


def test_report_scans_input_three_times(spark, output):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(60).selectExpr(
        "'A' Category", "'2021-03' year_month", "1.0D * id Sales"
    )
    seasonality_report(spark, df.mapInArrow(count_rows, df.schema), output).collect()
    assert rows_read.value == 3 * 60
