"""Align DataFrame columns with the features a model expects.

Features are matched to numeric or boolean columns by exact, case-sensitive name. A feature with no
matching column is zero-filled; null or NaN values in an existing column stay missing.
"""

import warnings
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    nanvl,
    posexplode,
    size,
    struct,
)

from ledgertide.errors import ZeroFilledWarning
from ledgertide.functions.numbers import is_numeric_type
from ledgertide.functions.text import named


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns usable as features, in schema order."""
    return [field.name for field in df.schema if is_numeric_type(field.dataType)]


def warn_zero_filled(df: DataFrame, feature_names: Iterable[str]) -> list[str]:
    """Warn about features with no matching column and return their names."""
    present = set(get_feature_columns(df))
    absent = [name for name in dict.fromkeys(feature_names) if name not in present]
    if absent:
        message = f"The table lacks these features, which are taken as zero: {absent}"
        warnings.warn(message, ZeroFilledWarning, stacklevel=3)
    return absent


def _feature_value(name: str) -> Column:
    return nanvl(named(name).cast("double"), lit(None))


def feature_vector(
    df: DataFrame,
    feature_names: Sequence[str],
    zeroed: Collection[str] = (),
    given: Mapping[str, Column] | None = None,
) -> Column:
    """Assemble the features into an array of doubles.

    Missing values are null; features that are absent or listed in ``zeroed`` are 0. ``given`` maps
    feature names to expressions that override their columns.
    """
    selected = set(feature_names).difference(zeroed)
    values = {
        name: _feature_value(name)
        for name in get_feature_columns(df)
        if name in selected
    }
    values |= {name: value for name, value in (given or {}).items() if name in selected}
    zero = lit(0.0)
    return array(*[values.get(name, zero) for name in feature_names]).cast(
        "array<double>"
    )


def align_features(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Add a ``features`` array in model order and its null count, ``n_missing``."""
    warn_zero_filled(df, feature_names)
    return df.withColumn("features", feature_vector(df, feature_names)).withColumn(
        "n_missing", len(feature_names) - size(array_compact("features"))
    )


def check_model_inputs(df: DataFrame, models: DataFrame, nodes: DataFrame) -> DataFrame:
    """Report column presence, missing count, value range and split count per model and feature.

    The input is scanned once, regardless of the number of models.
    """
    values = {name: _feature_value(name) for name in get_feature_columns(df)}
    profiles = [
        struct(lit(name), count_if(isnull(value)), F.min(value), F.max(value))
        for name, value in values.items()
    ]
    schema = (
        "feature_name: string, n_missing: bigint, min_value: double, max_value: double"
    )
    column_stats = df.agg(
        array(*profiles).cast(f"array<struct<{schema}>>").alias("profiles")
    ).select(inline("profiles"))

    features = posexplode("feature_names").alias("slot", "feature_name")
    split_counts = nodes.groupBy("model_id", "feature_name").count()
    return (
        models.select("model_id", features)
        .join(broadcast(column_stats), "feature_name", "left")
        .join(split_counts, ["model_id", "feature_name"], "left")
        .select(
            "model_id",
            (col("slot") + 1).alias("position"),
            "feature_name",
            col("n_missing").isNotNull().alias("is_present"),
            "n_missing",
            "min_value",
            "max_value",
            coalesce("count", lit(0)).alias("n_splits"),
        )
    )
