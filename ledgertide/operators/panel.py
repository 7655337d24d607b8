"""The monthly panel: one row per series and observed month.

Order lines are aggregated map-side before the shuffle, so a dominant product or category does not
cause skew. Downstream operators see at most one row per series and calendar month, which keeps
per-series windows and arrays bounded at any scale.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from ledgertide.functions.dates import to_month_index
from ledgertide.functions.numbers import sum_or_zero
from ledgertide.functions.text import category_label

BY_CATEGORY = ("category",)
BY_PRODUCT = ("product_id",)
BY_STORE_CATEGORY = ("store_id", "category")


def clean_series_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill a null ``category`` key with its default label and drop rows with any other null key."""
    for key in keys:
        if key == "category":
            df = df.withColumn(key, category_label(col(key)))
        else:
            df = df.where(col(key).isNotNull())
    return df


def build_monthly_panel(
    order_lines: DataFrame,
    keys: Sequence[str] = BY_CATEGORY,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate ``sales``, ``n_rows`` and ``also`` per series and month. Gaps are not filled."""
    return (
        clean_series_keys(order_lines, keys)
        .groupBy(*keys, "period_start")
        .agg(F.sum("sales_amount").alias("sales"), count("*").alias("n_rows"), *also)
    )


def collect_series_histories(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series with a ``history`` array of (period_start, sales), oldest first."""
    months = collect_list(struct("period_start", "sales"))
    return panel.groupBy(*keys).agg(sort_array(months).alias("history"))


def get_latest_month(
    df: DataFrame, column: str = "period_start"
) -> datetime.date | None:
    """Return the latest month in ``column``, or None if there is none."""
    return df.agg(F.max(column)).first()[0]


def overall_monthly_sales(panel: DataFrame) -> DataFrame:
    """Compute total sales and the number of categories per month from a category panel."""
    return panel.groupBy("period_start").agg(
        F.sum("sales").alias("sales"), count("*").alias("n_categories")
    )


def longest_series(
    panel: DataFrame, keys: Sequence[str] = BY_CATEGORY, top: int = 6
) -> DataFrame:
    """Return the rows of the ``top`` series with the most observed months, breaking ties by key."""
    top_series = (
        collect_series_histories(panel, keys)
        .select((-size("history")).alias("shortness"), *keys, "history")
        .orderBy("shortness", *keys)
        .limit(top)
    )
    ranked = top_series.agg(
        sort_array(collect_list(struct("*"))).alias("leaders")
    ).select(posexplode("leaders").alias("rank", "series"))
    return ranked.select(
        *[col("series")[key].alias(key) for key in keys],
        inline("series.history"),
        size("series.history").cast("bigint").alias("n_months"),
        (col("rank") + 1).alias("position"),
    )


def gap_report(panel: DataFrame, keys: Sequence[str], warm_up: int) -> DataFrame:
    """Report each series' date range, missing months and row count after ``warm_up`` months."""
    month_index = to_month_index(col("period_start"))
    prev_index = lag(month_index).over(
        Window.partitionBy(*keys).orderBy("period_start")
    )
    gap = col("gap")
    return (
        panel.withColumn(
            "gap", coalesce(month_index - prev_index - 1, lit(0)).cast("bigint")
        )
        .groupBy(*keys)
        .agg(
            F.min("period_start").alias("first_period"),
            F.max("period_start").alias("last_period"),
            count("*").alias("n_months"),
            sum_or_zero(gap).alias("n_absent"),
            count_if(gap > 0).alias("n_gaps"),
            F.max(gap).alias("longest_gap"),
            greatest(count("*") - warm_up, lit(0)).alias("n_feature_rows"),
        )
    )
