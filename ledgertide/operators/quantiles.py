"""Exact quantiles and box plot statistics for groups of any size, without shuffling their rows.

Spark's ``percentile`` holds all distinct values of a group in one task, and a calendar month is a
twelfth of the ledger. Quantiles are therefore computed with a two-pass selection algorithm:

1. Build a fine-grained histogram of the values to find the bucket containing each target rank.
2. Filter to those buckets, count the rows per distinct value and rank the values.

Only counts are shuffled. The input is scanned more than once, so materialize it first if it is
expensive to compute. Group keys and values must not be null or NaN.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, log1p, signum, when

from ledgertide.functions.boxplot import QUARTILES, compute_fences, aggregate_whiskers
from ledgertide.operators.joins import lookup_join
from ledgertide.operators.ordering import with_running_totals

# Buckets are evenly spaced on a log scale and 1.6% wide. About 91,000 cover all finite doubles.
BUCKETS_PER_LOG_UNIT = 64


def value_bucket(value: Column) -> Column:
    """Return the log-scale histogram bucket of a value, aliased as ``band``."""
    return floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT).alias(
        "band"
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    bucket_counts: DataFrame | None = None,
) -> DataFrame:
    """Return ``n_rows`` and a linearly interpolated quantile per named probability, by group."""
    position_fns = {
        name: lambda n_rows, p=prob: p * (n_rows - 1)
        for name, prob in probabilities.items()
    }
    return order_statistics(df, keys, column, position_fns, bucket_counts)


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    position_fns: Mapping[str, Callable[[Column], Column]],
    bucket_counts: DataFrame | None = None,
) -> DataFrame:
    """Return ``n_rows`` and the values at the given sorted positions for each group.

    Each function in ``position_fns`` maps the group size to a 0-based position. To skip the first
    scan, pass ``bucket_counts`` with the row count per group and ``value_bucket`` in ``n_band``.
    """
    value = col(column)
    bucketed = df.select(*keys, value_bucket(value), value.alias("value"))
    bucket_keys = [*keys, "band"]
    if bucket_counts is None:
        bucket_counts = bucketed.groupBy(*bucket_keys).agg(count("*").alias("n_band"))
    positions = {
        name: position_fn(col("n_group")) for name, position_fn in position_fns.items()
    }

    candidates = (
        lookup_join(
            bucketed,
            _find_target_buckets(bucket_counts, keys, list(positions.values())),
            bucket_keys,
        )
        .groupBy(*bucket_keys, "n_below", "n_group", "value")
        .agg(count("*").alias("n_equal"))
    )
    ranked = with_running_totals(candidates, bucket_keys, ["value"], ["n_equal"])
    cumulative_count = col("n_below") + col("n_equal_running")
    return ranked.groupBy(*keys).agg(
        F.max("n_group").alias("n_rows"),
        *[
            _value_at(position, cumulative_count).alias(name)
            for name, position in positions.items()
        ],
    )


def _find_target_buckets(
    bucket_counts: DataFrame, keys: Sequence[str], positions: Sequence[Column]
) -> DataFrame:
    """Return the buckets with a row adjacent to any position, adding ``n_below`` and ``n_group``."""
    group_window = Window.partitionBy(*keys)
    bucket_count = col("n_band")
    n_below = col("n_below")
    overlap_conditions = [
        (n_below <= ceil(pos)) & (n_below + bucket_count > floor(pos))
        for pos in positions
    ]
    return (
        bucket_counts.withColumn(
            "n_below",
            F.sum(bucket_count).over(group_window.orderBy("band")) - bucket_count,
        )
        .withColumn("n_group", F.sum(bucket_count).over(group_window))
        .where(reduce(or_, overlap_conditions))
        .drop("n_band")
    )


def _value_at(position: Column, cumulative_count: Column) -> Column:
    """Build an aggregate that interpolates ``value`` at a fractional, 0-based sorted position.

    ``cumulative_count`` is the number of rows in the group up to and including each value.
    """
    lower, upper = (
        F.min(when(cumulative_count > rank, col("value")))
        for rank in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position - floor(position))


def box_fences(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    bucket_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the exact quartiles and outlier fences for each group."""
    quartiles = exact_quantiles(df, keys, column, QUARTILES, bucket_counts)
    return quartiles.drop("n_rows").withColumns(compute_fences())


def box_stats(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    bucket_counts: DataFrame | None = None,
) -> DataFrame:
    """Return box plot statistics for each group. Whiskers and outliers require a third scan."""
    return (
        lookup_join(df, box_fences(df, keys, column, bucket_counts), keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            *[F.min(name).alias(name) for name in QUARTILES],
            *aggregate_whiskers(col(column)),
        )
    )
