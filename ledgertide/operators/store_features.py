"""Feature tables for all stores at once, with per-store rolling windows and holdout periods.

The panel has at most one row per store, category and month, regardless of the number of order
lines, so all window functions in this module can share a single shuffle by store.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    dense_rank,
    greatest,
    lit,
    row_number,
    size,
    sort_array,
    when,
)

from ledgertide.functions.numbers import round_feature
from ledgertide.operators.encoding import INDICATOR_PREFIX, indicator_array
from ledgertide.operators.features import FeatureSpec, with_features
from ledgertide.operators.holdout import HOLDOUT, TRAIN, HoldoutRule
from ledgertide.operators.panel import BY_STORE_CATEGORY


def _window_conditions(spec: FeatureSpec) -> dict[int, Column]:
    return {
        w: spec.allows(w, col("shortest_series")) for w in spec.with_fallback().windows
    }


def _with_features_and_split(
    panel: DataFrame, spec: FeatureSpec, rule: HoldoutRule
) -> DataFrame:
    """Add per-store features and the split label ``side``, which is null for warm-up rows."""
    series_window = Window.partitionBy(*BY_STORE_CATEGORY)
    features_df = (
        with_features(
            panel.repartition("store_id"), BY_STORE_CATEGORY, spec.with_fallback()
        )
        .withColumn(
            "month_no", row_number().over(series_window.orderBy("period_start"))
        )
        .withColumn("n_months", count("*").over(series_window))
        .withColumn(
            "shortest_series", F.min("n_months").over(Window.partitionBy("store_id"))
        )
    )
    window_conditions = _window_conditions(spec)
    warm_up_months = greatest(
        lit(max(spec.lags, default=0)),
        *[when(is_used, w) for w, is_used in window_conditions.items()],
    )
    features_df = features_df.withColumns(
        {
            f"roll_{w}": when(is_used, col(f"roll_{w}"))
            for w, is_used in window_conditions.items()
        }
        | {"is_feature_row": col("month_no") > warm_up_months}
    )
    split_df = rule.with_side(features_df, ["store_id", "is_feature_row"])
    return split_df.withColumn("side", when(col("is_feature_row"), col("side")))


def store_feature_tables(
    panel: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    rule: HoldoutRule = HoldoutRule(),
) -> DataFrame:
    """Return each store's feature rows and split label ``side``; unused rolling means are null."""
    return (
        _with_features_and_split(panel, spec, rule)
        .where("is_feature_row")
        .select(
            *BY_STORE_CATEGORY,
            "period_start",
            "sales",
            *spec.with_fallback().names,
            "side",
        )
    )


def store_split_plan(
    panel: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    rule: HoldoutRule = HoldoutRule(),
) -> DataFrame:
    """Return each store's supported rolling windows, holdout period and training eligibility."""
    split_label = col("side")
    month = col("period_start")
    holdout_month = when(split_label == HOLDOUT, month)
    store_stats = (
        _with_features_and_split(panel, spec, rule)
        .groupBy("store_id", "shortest_series", "side", "period_start")
        .count()
        .groupBy("store_id", "shortest_series")
        .agg(
            count(split_label).alias("n_months"),
            count(holdout_month).alias("n_holdout_months"),
            F.min(holdout_month).alias("holdout_start"),
            F.max(holdout_month).alias("holdout_end"),
            F.sum(when(split_label == TRAIN, col("count")).otherwise(0)).alias(
                "n_train"
            ),
            F.sum(when(split_label == HOLDOUT, col("count")).otherwise(0)).alias(
                "n_holdout"
            ),
        )
    )
    window_sizes = [
        when(is_used, str(w)) for w, is_used in _window_conditions(spec).items()
    ]
    status = (
        when(col("n_months") == 0, "no_months")
        .when(col("n_train") == 0, "empty_train")
        .otherwise("ok")
    )
    return store_stats.select(
        "store_id",
        "shortest_series",
        concat_ws(",", *window_sizes).alias("roll_windows"),
        *store_stats.drop("store_id", "shortest_series").columns,
        status.alias("status"),
    )


def with_store_vectors(
    features_df: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Add ``features``: the store's selected features followed by its own category indicators."""
    store_window = Window.partitionBy("store_id")
    indexed = features_df.withColumn(
        "_number", dense_rank().over(store_window.orderBy("category")) - 1
    )
    with_category_count = indexed.withColumn(
        "_count", F.max("_number").over(store_window) + 1
    )
    candidates = [round_feature(col(name)) for name in spec.with_fallback().names]
    selected_features = array_compact(array(*candidates))
    indicators = indicator_array(col("_number"), col("_count")).cast("array<double>")
    vectors = with_category_count.withColumn(
        "features", concat(selected_features, indicators)
    )
    return vectors.drop("_number", "_count")


def store_feature_names(
    features_df: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Return each store's ``feature_names``, matching the vectors from ``with_store_vectors``."""
    selected_names = [
        when(count(name) > 0, name) for name in spec.with_fallback().names
    ]
    categories = sort_array(collect_set(concat(lit(INDICATOR_PREFIX), "category")))
    names = concat(
        array_compact(array(*selected_names)), F.slice(categories, 2, size(categories))
    )
    return features_df.groupBy("store_id").agg(names.alias("feature_names"))
