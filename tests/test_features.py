"""Tests for lag features, rolling means, one-hot encoding and the time-based holdout split."""

import logging

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, format_string, lit

from ledgertide.errors import EmptyInputError
from ledgertide.jobs.exports import (
    describe_panel,
    export_feature_table,
    export_holdout_set,
    write_feature_csv,
)
from ledgertide.operators.design import build_design_matrix, keep_numeric_columns
from ledgertide.operators.encoding import (
    build_category_vocabulary,
    indicator_names,
    one_hot_encode,
    with_indicators,
)
from ledgertide.operators.feature_table import build_feature_table
from ledgertide.operators.features import FeatureSpec, build_lag_table
from ledgertide.operators.holdout import HoldoutRule
from ledgertide.operators.panel import BY_CATEGORY
from tests.comparing import assert_same_rows
from tests.samples import month, make_panel, read_csv_parts

LINEAR_SERIES = {"A": range(10, 90, 10), "B": range(1, 9)}


def as_sales_table(panel):
    return panel.toDF("Category", "Date", "Sales")


def test_builds_features_and_split_for_linear_series(spark):
    table = build_feature_table(make_panel(spark, LINEAR_SERIES))
    assert table.feature_names == [*FeatureSpec().names, "Category_B"]
    encoded_df = with_indicators(table.rows, table.categories)
    assert_same_rows(
        encoded_df.withColumn("side", HoldoutRule().split(table.rows).side),
        [
            ("A", month(6), 70, 2020, 7, 60, 50, 40, 50, 35, False, "train"),
            ("A", month(7), 80, 2020, 8, 70, 60, 50, 60, 45, False, "holdout"),
            ("B", month(6), 7, 2020, 7, 6, 5, 4, 5, 3.5, True, "train"),
            ("B", month(7), 8, 2020, 8, 7, 6, 5, 6, 4.5, True, "holdout"),
        ],
    )


@pytest.mark.parametrize(
    ("length", "windows", "rows_per_category"),
    [
        (7, (3, 6), {"A": 2, "B": 2, "C": 1}),
        (6, (3,), {"A": 5, "B": 5, "C": 3}),
        (4, (3,), {"A": 5, "B": 5, "C": 1}),
        (3, (2,), {"A": 5, "B": 5}),
    ],
)
def test_shortest_series_limits_windows_for_all_series(
    spark, length, windows, rows_per_category
):
    table = build_feature_table(make_panel(spark, LINEAR_SERIES | {"C": range(length)}))
    assert table.spec.windows == windows
    assert table.categories == tuple(rows_per_category)
    assert dict(table.rows.groupBy("category").count().collect()) == rows_per_category


def test_lag_features_skip_missing_months(spark):
    table = build_feature_table(
        make_panel(spark, {"A": [10, 20, 30, None, 50, 60, 70, 80]})
    )
    assert_same_rows(table.rows.select("period_start", "roll_6"), [(month(7), 40)])


def test_sales_change_affects_only_later_features_in_same_series(spark):
    def collect_features(series):
        df = build_lag_table(
            make_panel(spark, series).repartition(3), BY_CATEGORY
        ).drop("sales")
        return set(df.collect())

    changed = collect_features(
        LINEAR_SERIES | {"A": [10, 20, 30, 40, -1, 60, 70, 80]}
    ) - collect_features(LINEAR_SERIES)
    assert {row[:2] for row in changed} == {
        ("A", month(offset)) for offset in (5, 6, 7)
    }


@pytest.mark.parametrize(
    ("rule", "lengths"),
    [
        (HoldoutRule(), {1: 1, 7: 1, 8: 2, 12: 2, 13: 3, 18: 4, 27: 5, 28: 6, 90: 6}),
        (HoldoutRule(share=0.5), {5: 2, 7: 4}),
    ],
)
def test_holdout_length_matches_for_global_and_per_group_splits(spark, rule, lengths):
    splits = {n: rule.split_months(map(month, range(n))) for n in lengths}
    assert {n: len(split.holdout_months) for n, split in splits.items()} == lengths
    df = rule.with_side(
        make_panel(spark, {str(n): range(n) for n in lengths}), BY_CATEGORY
    )
    holdout_counts = (
        df.where("side = 'holdout'").groupBy(col("category").cast("int")).count()
    )
    assert dict(holdout_counts.collect()) == lengths


def test_invalid_settings_raise():
    with pytest.raises(ValueError):
        HoldoutRule(max_months=0)
    with pytest.raises(ValueError):
        FeatureSpec(lags=(0,))


def test_indicator_names_are_unique_ignoring_case():
    names = indicator_names(["A", "TEA", "Tea_3", "tea", "tea_3_3"])
    assert names["TEA"] == "Category_TEA"
    assert len({name.lower() for name in names.values()}) == 4


@pytest.mark.parametrize(("n_months", "is_known"), [(3, False), (4, True)])
def test_empty_or_single_category_vocabulary_has_no_indicators(
    spark, n_months, is_known
):
    vocabulary = build_category_vocabulary(
        make_panel(spark, {"A": range(n_months)}), warm_up=3
    )
    encoded_df = one_hot_encode(
        spark.createDataFrame([("A",)], "category string"), vocabulary
    )
    assert_same_rows(encoded_df, [("A", is_known, None, [])])


def test_export_handles_high_cardinality_categories(spark, output):
    months = explode(lit([month(offset) for offset in range(4)])).alias("period_start")
    category = format_string("c%05d", "id").alias("category")
    panel = spark.range(25_000).select(category, months, lit(1.0).alias("sales"))
    table = build_feature_table(panel)
    assert table.numbered().agg(count("*"), F.max("category_no")).first() == (
        25_000,
        24_999,
    )

    write_feature_csv(table.where(col("category").isin("c00000", "c24999")), output)
    rows = read_csv_parts(output)
    assert [list(row)[3:] for row in rows] == [table.feature_names] * 2
    active_indicators = [[name for name in row if row[name] == "true"] for row in rows]
    assert active_indicators == [[], ["Category_c24999"]]


def test_feature_export_is_sorted_and_one_hot_encoded(spark, output, many_partitions):
    series = dict.fromkeys(["tea", "A", "Tea ", "Tea", "x.y"], range(5))
    export_feature_table(spark, as_sales_table(make_panel(spark, series)), output)
    rows = read_csv_parts(f"{output}/features")
    indicators = ["Category_Tea", "Category_Tea ", "Category_tea_3", "Category_x.y"]
    assert list(rows[0]) == [
        "category",
        "period_start",
        "sales",
        *FeatureSpec(windows=(3,)).names,
        *indicators,
    ]
    keys = [(row["category"], row["period_start"]) for row in rows]
    assert keys == sorted(
        (name, str(month(offset))) for name in series for offset in (3, 4)
    )
    for category, indicator in zip(sorted(series)[1:], indicators):
        assert {row["category"] for row in rows if row[indicator] == "true"} == {
            category
        }


def test_holdout_export_logs_month_range(spark, output, caplog):
    with caplog.at_level(logging.INFO, "ledgertide"):
        export_holdout_set(
            spark, as_sales_table(make_panel(spark, LINEAR_SERIES)), output
        )
    assert "2 months, 1 held out (2020-08-01 to 2020-08-01)" in caplog.text
    assert [row["sales"] for row in read_csv_parts(f"{output}/holdout")] == [
        "80.0",
        "8.0",
    ]


def test_holdout_export_raises_when_no_months_remain_after_warm_up(spark, output):
    with pytest.raises(EmptyInputError):
        export_holdout_set(
            spark, as_sales_table(make_panel(spark, {"A": range(3)})), output
        )


def test_describe_panel_logs_shape_and_five_rows(spark, caplog):
    with caplog.at_level(logging.INFO, "ledgertide"):
        describe_panel(make_panel(spark, LINEAR_SERIES))
    assert "16 rows and 3 columns" in caplog.text
    assert caplog.text.count("category='A'") == 5


def test_keeps_only_numeric_and_requested_columns(spark):
    df = spark.createDataFrame(
        [], "category string, note string, day date, x int, flag boolean"
    )
    assert keep_numeric_columns(df, keep=["category"]).columns == [
        "category",
        "x",
        "flag",
    ]


def test_design_matrix_requires_complete_rows_in_train_and_holdout(spark):
    df = spark.createDataFrame(
        [(1, month(0), 5.0, "1"), (2, month(1), 5.0, "unknown")],
        "id int, period_start date, y double, x string",
    )
    with pytest.raises(EmptyInputError, match="holdout"):
        build_design_matrix(df, ["id"], "y")
