"""Incrementally maintained tables, updated per load instead of being rebuilt.

The panel and the forecasts are partitioned by quarter, so the cost of a load scales with the
partitions it touches. Features depend on a product's full history, so they are bucketed by product.
Loads are idempotent and atomic: a repeated load is skipped, and a failed load changes nothing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, to_date, when, year

from ledgertide.operators.features import (
    FeatureSpec,
    is_warm_up,
    build_lag_table,
    with_features,
)
from ledgertide.operators.forecasts import current_forecasts
from ledgertide.operators.panel import (
    BY_PRODUCT,
    clean_series_keys,
    get_latest_month,
    build_monthly_panel,
)
from ledgertide.runtime import materialize
from ledgertide.sources.keyed_table import KeyedTable
from ledgertide.sources.loaded_table import IncrementalTable, partition_by_quarter

PRODUCT_MONTH = (*BY_PRODUCT, "period_start")

_FEATURE_SPEC = FeatureSpec()
_PANEL_SCHEMA = (
    "product_id bigint, period_start date, sales double, n_rows bigint,"
    " first_load int, last_load int"
)
_FEATURES_SCHEMA = (
    "product_id bigint, period_start date, sales double, cal_year int, cal_month int, lag_1 double,"
    " lag_2 double, lag_3 double, roll_3 double, roll_6 double, is_warm_up boolean"
)
_FORECASTS_SCHEMA = (
    "forecaster string, store_id bigint, category string, period_start date,"
    " forecast_id bigint, y_pred double, issued_at timestamp_ntz"
)


def product_panel_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Open the table of monthly sales per product, which tracks each row's first and last load."""
    return IncrementalTable(spark, path, _PANEL_SCHEMA, partition_by_quarter())


def merge_sales_load(table: IncrementalTable, load_no: int, load_df: DataFrame) -> bool:
    """Merge a load's product panel into the table. Return False if it was already merged."""

    def merge_aggregates(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(incoming_df.select(*existing_df.columns))
            .groupBy(*PRODUCT_MONTH)
            .agg(
                F.sum("sales").alias("sales"),
                F.sum("n_rows").alias("n_rows"),
                F.min("first_load").alias("first_load"),
                F.max("last_load").alias("last_load"),
            )
        )

    tagged_df = load_df.withColumns(
        dict.fromkeys(["first_load", "last_load"], lit(load_no))
    )
    return table.merge(load_no, tagged_df, merge_aggregates)


def merge_yearly_loads(table: IncrementalTable, lines: DataFrame) -> DataFrame:
    """Merge order lines as one load per year of arrival, oldest first, and return the panel.

    The lines are scanned once for all loads. Rerunning after an interruption resumes from the
    first unmerged year.
    """
    tagged_lines = lines.withColumn("load_no", year("received_at"))
    loads = materialize(build_monthly_panel(tagged_lines, ["load_no", *BY_PRODUCT]))
    for (load_no,) in sorted(loads.select("load_no").distinct().collect()):
        merge_sales_load(table, load_no, loads.where(col("load_no") == load_no))
    return table.read()


def product_feature_table(
    spark: SparkSession, path: str, product_buckets: int = 16
) -> KeyedTable:
    """Open the table of sales and features per product and month, including warm-up months."""
    return KeyedTable(
        spark, path, _FEATURES_SCHEMA, PRODUCT_MONTH, n_partitions=product_buckets
    )


def refresh_features(table: KeyedTable, load_id: str, load_df: DataFrame) -> DataFrame:
    """Apply a load's product panel to the feature table and return the upserted rows.

    Only the products in the load are recomputed, from their stored monthly sales, and only the
    months whose sales or features depend on a changed month are written. ``change`` marks each row
    as an insert or an update. An already applied load returns no rows.
    """
    if table.has_load(load_id):
        load_df = load_df.limit(0)
    existing_df = table.matching(load_df, BY_PRODUCT)
    monthly_sales = (
        existing_df.select(*PRODUCT_MONTH, "sales", lit(False).alias("is_new"))
        .unionByName(load_df.select(*PRODUCT_MONTH, "sales", lit(True).alias("is_new")))
        .repartition(*BY_PRODUCT)
        .groupBy(*PRODUCT_MONTH)
        .agg(
            F.sum("sales").alias("sales"),
            bool_or("is_new").alias("has_changed"),
            when(bool_and("is_new"), "insert").otherwise("update").alias("change"),
        )
    )
    product_window = Window.partitionBy(*BY_PRODUCT).orderBy("period_start")
    lookback_window = product_window.rowsBetween(
        -_FEATURE_SPEC.warm_up, Window.currentRow
    )
    changes = materialize(
        with_features(monthly_sales, BY_PRODUCT, _FEATURE_SPEC)
        .withColumn("is_affected", bool_or("has_changed").over(lookback_window))
        .where("is_affected")
        .select(*PRODUCT_MONTH, "change", "sales", *_FEATURE_SPEC.names)
        .withColumn("is_warm_up", is_warm_up(_FEATURE_SPEC))
    )
    table.upsert(load_id, changes.drop("change"))
    return changes


def refresh_with_latest_month(table: KeyedTable, lines: DataFrame) -> DataFrame:
    """Backfill features from lines received before the latest month, then upsert the rest."""
    lines = clean_series_keys(lines, BY_PRODUCT)
    is_new = to_date("received_at") >= lit(get_latest_month(lines))
    loads = materialize(
        build_monthly_panel(lines.withColumn("is_new", is_new), ["is_new", *BY_PRODUCT])
    )
    table.upsert(
        "before latest month",
        build_lag_table(loads.where("not is_new"), BY_PRODUCT, _FEATURE_SPEC),
    )
    return refresh_features(table, "since latest month", loads.where("is_new"))


def current_forecast_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Open the table of current forecasts per forecaster, store, category and month."""
    return IncrementalTable(spark, path, _FORECASTS_SCHEMA, partition_by_quarter())


def merge_forecast_load(
    table: IncrementalTable, load_id: str | int, log_rows: DataFrame
) -> bool:
    """Upsert forecast log rows, keeping the latest forecast even if loads arrive out of order."""
    return table.merge(
        load_id,
        materialize(current_forecasts(log_rows)),
        lambda existing_df, incoming_df: current_forecasts(
            existing_df.unionByName(incoming_df)
        ),
    )


def merge_forecast_log(
    table: IncrementalTable, log_df: DataFrame, boundaries: Sequence[int]
) -> DataFrame:
    """Merge a log as consecutive loads, split at the given forecast ids, and return the table."""
    forecast_id = col("forecast_id")
    for start, stop in zip([None, *boundaries], [*boundaries, None]):
        load_df = log_df if start is None else log_df.where(forecast_id >= start)
        load_df = load_df if stop is None else load_df.where(forecast_id < stop)
        merge_forecast_load(table, f"ids {start} to {stop}", load_df)
    return table.read()


def compute_load_boundaries(log_df: DataFrame, n_loads: int) -> list[int]:
    """Return the forecast ids that split the log's id range into ``n_loads`` equal parts."""
    bounds = log_df.agg(F.min("forecast_id"), F.max("forecast_id")).first()
    min_id, max_id = (bound or 0 for bound in bounds)
    step = (max_id - min_id) // n_loads + 1
    return [min_id + step * i for i in range(1, n_loads)]
