"""Tukey's box-plot rule, over columns named ``q1``, ``q3``, ``low_fence`` and ``high_fence``."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, when

from ledgertide.functions.numbers import round_for_comparison

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCES = ("low_fence", "high_fence")
IQR_MULTIPLIER = 1.5


def unpack_quantiles(quantiles: Column, names: Iterable[str]) -> dict[str, Column]:
    """Unpack an array of quantiles into named columns."""
    return {name: quantiles[index] for index, name in enumerate(names)}


def compute_fences() -> dict[str, Column]:
    """Return the Tukey fences: 1.5 times the IQR below ``q1`` and above ``q3``."""
    q1, q3 = col("q1"), col("q3")
    margin = IQR_MULTIPLIER * (q3 - q1)
    return {
        "low_fence": round_for_comparison(q1 - margin),
        "high_fence": round_for_comparison(q3 + margin),
    }


def is_outlier(value: Column) -> Column:
    """Check whether a value lies strictly outside the fences."""
    return (value < col("low_fence")) | (value > col("high_fence"))


def aggregate_whiskers(value: Column) -> list[Column]:
    """Return aggregate expressions for the whisker endpoints and the outlier count.

    A whisker ends at the outermost value within its fence, but never inside the box.
    """
    min_inlier = F.min(when(value >= col("low_fence"), value))
    max_inlier = F.max(when(value <= col("high_fence"), value))
    return [
        least(F.min("q1"), min_inlier).alias("whisker_low"),
        greatest(F.max("q3"), max_inlier).alias("whisker_high"),
        count_if(is_outlier(value)).alias("n_outliers"),
    ]
