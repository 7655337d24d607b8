"""Compute monthly forecast error incrementally from streams of forecasts and sales.

A stream-stream join cannot retract an error when late sales change it, so both streams feed one
fact table instead. For the series and months affected by a micro-batch, the previous squared
errors are retracted from the monthly sums and the updated ones are added.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, sqrt, when

from ledgertide.functions.numbers import is_finite
from ledgertide.operators.forecasts import SERIES_MONTH
from ledgertide.operators.joins import salted_join
from ledgertide.operators.panel import clean_series_keys
from ledgertide.runtime import materialize
from ledgertide.streaming.postings import AGGREGATE_STATE_SCHEMA, apply_deltas, postings
from ledgertide.streaming.runner import (
    RunningStream,
    start_foreach_batch,
    open_incremental_table,
    open_keyed_table,
)

_FORECAST_COLS = ("forecast_id", "forecaster", "y_pred")
_MONTH_KEYS = ("forecaster", "period_start")
# Each fact row is a forecast or, if forecast_id is null, the actual sales for a series and month.
_FACTS_SCHEMA = (
    "store_id bigint, category string, period_start date, forecast_id bigint, forecaster string,"
    " y_pred double, sales double, earlier_sales double, batch_id bigint"
)


def keep_forecast_error(
    forecasts: DataFrame, lines: DataFrame, folder: str, every: str | None = None
) -> RunningStream:
    """Maintain the number of scored forecasts and their RMSE per forecaster and month."""
    spark = lines.sparkSession
    valid_forecasts = clean_series_keys(forecasts, SERIES_MONTH).where(
        is_finite(col("y_pred"))
    )
    amount = col("sales_amount").alias("sales")
    sales = clean_series_keys(lines, SERIES_MONTH).select(*SERIES_MONTH, amount)
    stream_df = valid_forecasts.select(*SERIES_MONTH, *_FORECAST_COLS).unionByName(
        sales, allowMissingColumns=True
    )

    facts = open_keyed_table(
        spark, f"{folder}/facts", _FACTS_SCHEMA, [*SERIES_MONTH, "forecast_id"]
    )
    metrics_schema = (
        f"forecaster string, period_start date, rmse double, {AGGREGATE_STATE_SCHEMA}"
    )
    metrics = open_incremental_table(spark, f"{folder}/table", metrics_schema)

    def merge_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
        mse = greatest("total", lit(0.0)) / col("n_posted")
        return apply_deltas(existing, deltas, _MONTH_KEYS).withColumn("rmse", sqrt(mse))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregated = batch_df.groupBy(*SERIES_MONTH, *_FORECAST_COLS).agg(
            F.sum("sales").alias("sales")
        )
        incoming = materialize(aggregated)
        facts.upsert(
            batch_id,
            _get_changed_facts(
                facts.matching(incoming, SERIES_MONTH), incoming, batch_id
            ),
        )
        affected_facts = materialize(facts.matching(incoming, SERIES_MONTH))
        metrics.merge(
            batch_id, _build_error_deltas(affected_facts, batch_id), merge_deltas
        )

    def read_result() -> DataFrame:
        return metrics.read().select(
            *_MONTH_KEYS, col("n_posted").alias("n_scored"), "rmse"
        )

    return RunningStream(
        start_foreach_batch(stream_df, folder, every, process_batch), read_result
    )


def _get_changed_facts(
    existing: DataFrame, incoming: DataFrame, batch_id: int
) -> DataFrame:
    """Return new forecasts and updated sales totals."""
    is_existing = col("batch_id").isNotNull()
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*SERIES_MONTH, *_FORECAST_COLS)
        .agg(
            F.sum("sales").alias("sales"),
            F.sum(when(is_existing, col("sales"))).alias("earlier_sales"),
            bool_or(is_existing).alias("is_known"),
            bool_or(~is_existing).alias("has_arrived"),
        )
        .where("has_arrived AND (forecast_id IS NULL OR NOT is_known)")
        .withColumn("batch_id", lit(batch_id).cast("bigint"))
    )


def _build_error_deltas(facts: DataFrame, batch_id: int) -> DataFrame:
    """Build deltas that add each forecast's updated squared error and retract its previous one."""
    is_forecast = col("forecast_id").isNotNull()
    is_prior_batch = col("batch_id") < batch_id
    previous_sales = when(is_prior_batch, col("sales")).otherwise(col("earlier_sales"))
    actuals = facts.where(~is_forecast).select(
        *SERIES_MONTH, "sales", previous_sales.alias("before")
    )
    forecasts = facts.where(is_forecast).drop("sales")
    scored = salted_join(forecasts, actuals, SERIES_MONTH, spread_by=["forecast_id"])
    new_sq_error, old_sq_error = (
        F.pow(col(name) - col("y_pred"), 2) for name in ("sales", "before")
    )
    additions = postings(scored, _MONTH_KEYS, new_sq_error, sign=1)
    return additions.union(
        postings(scored.where(is_prior_batch), _MONTH_KEYS, old_sq_error, sign=-1)
    )
