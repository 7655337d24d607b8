"""Allocate category forecasts to products in proportion to their recent sales."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit

from ledgertide.functions.numbers import round_for_comparison
from ledgertide.operators.forecasts import SERIES_MONTH, current_forecasts
from ledgertide.operators.joins import size_aware_join
from ledgertide.operators.panel import (
    BY_PRODUCT,
    BY_STORE_CATEGORY,
    clean_series_keys,
    get_latest_month,
)
from ledgertide.runtime import store, materialize_with_stats

HISTORY_MONTHS = 12


class DemandPlan(NamedTuple):
    """Product-level plan rows and the forecasts that could not be allocated to any product."""

    rows: DataFrame
    unplaced: DataFrame


def demand_plan(
    forecast_log_df: DataFrame,
    lines_df: DataFrame,
    history_months: int = HISTORY_MONTHS,
) -> DemandPlan:
    """Compute each product's ``share``, sales and units per current forecast of a future month.

    The most recently issued forecast is used, regardless of issuer. It is allocated to products
    with positive sales in its store and category over the last ``history_months``, and converted to
    units with each product's units-to-sales ratio. Lines with a null ``quantity`` are ignored.
    """
    product_keys = [*BY_STORE_CATEGORY, *BY_PRODUCT]
    lines_df = clean_series_keys(lines_df, product_keys).where(
        col("quantity").isNotNull()
    )
    month = col("period_start")
    latest_month = lit(get_latest_month(lines_df)).cast("date")
    product_sales_df = store(
        lines_df.where(month > add_months(latest_month, -history_months))
        .groupBy(*product_keys)
        .agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("units"))
        .where(round_for_comparison(col("sales")) > 0)
    )
    totals_df = product_sales_df.groupBy(*BY_STORE_CATEGORY).agg(
        F.sum("sales").alias("total")
    )
    current_df = current_forecasts(
        forecast_log_df.where(month > latest_month), SERIES_MONTH
    )
    forecasts = materialize_with_stats(
        current_df.join(totals_df, list(BY_STORE_CATEGORY), "left")
    )

    share = col("sales") / col("total")
    planned_sales = col("y_pred") * share
    plan_df = size_aware_join(
        product_sales_df, forecasts, BY_STORE_CATEGORY, hot_keys=True
    ).select(
        "forecast_id",
        *SERIES_MONTH,
        *BY_PRODUCT,
        share.alias("share"),
        planned_sales.alias("planned_sales"),
        (planned_sales * col("units") / col("sales")).alias("planned_units"),
    )
    unallocated_df = forecasts.rows.where("total IS NULL").select(
        "forecast_id", *SERIES_MONTH, "y_pred"
    )
    return DemandPlan(plan_df, unallocated_df)
