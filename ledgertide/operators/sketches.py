"""Approximate statistics from mergeable sketches whose size does not depend on the row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    month,
    percentile_approx,
    when,
    xxhash64,
)

from ledgertide.functions.boxplot import (
    QUARTILES,
    compute_fences,
    unpack_quantiles,
    aggregate_whiskers,
)
from ledgertide.functions.dates import month_name
from ledgertide.operators.panel import BY_CATEGORY, clean_series_keys

# Guarantees a rank error of at most 0.05%.
PERCENTILE_ACCURACY = 2_000
# Gives a rank error of about 0.2%, well below 1% even across millions of sketches.
KLL_SIZE = 1_600
# Gives a standard error of 0.8%, so a 5% error is a six-sigma event.
HLL_LOG_REGISTERS = 14


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: Column, probabilities: dict[str, float]
) -> DataFrame:
    """Return the exact ``n_rows`` and an approximate quantile per named probability, by group."""
    estimates = percentile_approx(
        value, list(probabilities.values()), PERCENTILE_ACCURACY
    )
    group_stats = df.groupBy(*keys).agg(
        count("*").alias("n_rows"), estimates.alias("estimates")
    )
    return group_stats.withColumns(
        unpack_quantiles(col("estimates"), probabilities)
    ).drop("estimates")


def approx_box_stats(lines: DataFrame) -> DataFrame:
    """Compute box plot statistics per calendar month in two scans, without shuffling order lines.

    The quartiles are estimates; whiskers and outlier counts are exact for those estimates.
    """
    amount = col("sales_amount")
    amounts = lines.select(month("period_start").alias("cal_month"), amount)
    monthly_fences = approx_quantiles(
        amounts, ["cal_month"], amount, QUARTILES
    ).withColumns(compute_fences())
    return (
        amounts.join(broadcast(monthly_fences), "cal_month")
        .groupBy("cal_month")
        .agg(
            month_name(col("cal_month")).alias("month_name"),
            count("*").alias("n_rows"),
            *[F.min(name).alias(name) for name in QUARTILES],
            *aggregate_whiskers(amount),
        )
    )


def build_amount_sketches(
    lines: DataFrame, keys: Sequence[str] = BY_CATEGORY
) -> DataFrame:
    """Build a KLL ``sketch`` of line amounts per series and month, each a few tens of kilobytes."""
    sketch = kll_sketch_agg_double("sales_amount", KLL_SIZE)
    return (
        clean_series_keys(lines, keys)
        .groupBy(*keys, "period_start")
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
    )


def trailing_quartiles(
    sketches: DataFrame, keys: Sequence[str] = BY_CATEGORY, months: int = 12
) -> DataFrame:
    """Estimate quartiles over the ``months`` calendar months ending with each observed month."""
    month_offset = col("age")
    merged = (
        sketches.withColumn("age", explode(lit(list(range(months)))))
        .groupBy(*keys, add_months("period_start", month_offset).alias("period_start"))
        .agg(
            bool_or(month_offset == 0).alias("is_observed"),
            F.sum("n_rows").alias("n_rows"),
            kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
        )
        .where("is_observed")
    )
    quartiles = kll_sketch_get_quantile_double("sketch", lit(list(QUARTILES.values())))
    return merged.withColumns(unpack_quantiles(quartiles, QUARTILES)).drop(
        "is_observed", "sketch"
    )


def approx_active_counts(
    lines: DataFrame, keys: Sequence[str] = BY_CATEGORY
) -> DataFrame:
    """Estimate distinct products, stores and orders per month, and distinct products to date."""
    # HLL sketches ignore empty strings, so hash the order references first.
    order_hash = when(col("order_ref").isNotNull(), xxhash64("order_ref"))
    monthly_stats = (
        clean_series_keys(lines, keys)
        .groupBy(*keys, "period_start")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("product_id", HLL_LOG_REGISTERS).alias("products"),
            _estimate_distinct_count(
                hll_sketch_agg("store_id", HLL_LOG_REGISTERS)
            ).alias("n_stores"),
            _estimate_distinct_count(
                hll_sketch_agg(order_hash, HLL_LOG_REGISTERS)
            ).alias("n_orders"),
        )
    )
    cumulative_sketch = hll_union_agg("products").over(
        Window.partitionBy(*keys).orderBy("period_start")
    )
    return monthly_stats.withColumn("products_to_date", cumulative_sketch).select(
        *keys,
        "period_start",
        "n_rows",
        _estimate_distinct_count(col("products")).alias("n_products"),
        "n_stores",
        "n_orders",
        _estimate_distinct_count(col("products_to_date")).alias("n_products_to_date"),
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Return a distinct count estimate that is independent of insertion order.

    The estimate of an unmerged sketch depends on insertion order. A union with itself switches it
    to the estimator that uses only the registers.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
