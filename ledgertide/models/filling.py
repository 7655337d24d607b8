"""Median imputation for models that cannot handle missing feature values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    get,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    stack,
    struct,
    transform,
    try_element_at,
)

from ledgertide.functions.numbers import is_finite
from ledgertide.models.alignment import feature_vector
from ledgertide.operators.joins import lookup_join
from ledgertide.operators.quantiles import order_statistics
from ledgertide.runtime import materialize


def with_imputed_features(
    df: DataFrame, full_df: DataFrame, names: Sequence[str], group: Column
) -> DataFrame:
    """Add the imputed vector ``_features`` and the names of the imputed features, ``_filled``.

    Null or NaN values are replaced with the median of the column's finite values within the row's
    ``group``, falling back to the overall median and then to zero. Medians are computed exactly
    over ``full_df``, the table ``df`` is drawn from, using the lower middle value for even counts.
    """
    inputs = {"_given": feature_vector(df, names), "_group": group}
    values = full_df.withColumns(inputs).select(
        "_group", posexplode("_given").alias("slot", "cell")
    )
    null_indices = [
        i for (i,) in values.where("cell IS NULL").select("slot").distinct().collect()
    ]
    grouping_keys = stack(lit(2), lit(False), col("_group"), lit(True), lit(""))
    finite_values = values.where(
        col("slot").isin(null_indices) & is_finite(col("cell"))
    )
    stacked = finite_values.select(
        grouping_keys.alias("is_overall", "_group"), "slot", "cell"
    )
    median_rank = {"median": lambda n_values: floor((n_values - 1) / 2)}
    medians = materialize(
        order_statistics(stacked, ["is_overall", "_group", "slot"], "cell", median_rank)
    )

    overall_medians = dict(
        medians.where("is_overall").select("slot", "median").collect()
    )
    fallback = lit([overall_medians.get(i, 0.0) for i in range(len(names))]).cast(
        "array<double>"
    )
    median_map = map_from_entries(collect_list(struct("slot", "median"))).alias(
        "_medians"
    )
    group_medians = medians.where("NOT is_overall").groupBy("_group").agg(median_map)

    def impute(value: Column, index: Column) -> Column:
        return coalesce(value, try_element_at("_medians", index), fallback[index])

    all_names = lit(list(names)).cast("array<string>")
    outputs = {
        "_features": transform("_given", impute),
        "_filled": F.filter(all_names, lambda _, index: isnull(get("_given", index))),
    }
    joined = lookup_join(df.withColumns(inputs), group_medians, ["_group"], "left")
    return joined.withColumns(outputs).drop("_given", "_group", "_medians")
