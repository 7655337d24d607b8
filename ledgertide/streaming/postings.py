"""Running sums that support retractions.

Amounts are added and retracted as decimals, so correcting a typo such as 4e15 leaves no rounding
error in the sum. The rare amounts that overflow the decimal type are summed separately as doubles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from ledgertide.functions.numbers import sum_or_zero

# State columns required in any table that stores these sums.
AGGREGATE_STATE_SCHEMA = "n_posted bigint, exact_part decimal(38, 12), huge_part double"

_EXACT_DECIMAL_TYPE = "decimal(30, 12)"
_STATE_COLS = ("n_posted", "exact_part", "huge_part")


def postings(
    df: DataFrame, keys: Sequence[str], amount: Column, sign: int
) -> DataFrame:
    """Return a delta row per non-null amount: an addition, or a retraction if ``sign`` is -1."""
    decimal_amount = (sign * amount).try_cast(_EXACT_DECIMAL_TYPE)
    delta_exprs = (
        lit(sign),
        decimal_amount,
        when(decimal_amount.isNull(), sign * amount),
    )
    delta_cols = [expr.alias(name) for expr, name in zip(delta_exprs, _STATE_COLS)]
    return df.where(amount.isNotNull()).select(*keys, *delta_cols)


def apply_deltas(
    state_df: DataFrame, deltas_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply deltas to the stored sums and recompute ``total``, dropping fully retracted keys."""
    return (
        state_df.select(*keys, *_STATE_COLS)
        .unionByName(deltas_df)
        .groupBy(*keys)
        .agg(*[sum_or_zero(col(name)).alias(name) for name in _STATE_COLS])
        .where(col("n_posted") > 0)
        .withColumn("total", col("exact_part").cast("double") + col("huge_part"))
    )
