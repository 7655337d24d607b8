"""Evaluate saved regressors on labelled data."""

from collections.abc import Mapping
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)

from ledgertide.functions.numbers import (
    ROUNDING_DECIMALS,
    round_for_comparison,
    is_finite,
    root_mean_square,
)
from ledgertide.models.alignment import get_feature_columns, warn_zero_filled
from ledgertide.models.tree_model import TreeModel
from ledgertide.runtime import materialize

# Maximum number of models held in memory and scored in a single scan of the data.
MODELS_PER_PASS = 32


def _filter_labelled(rows: DataFrame, label: str) -> DataFrame:
    return rows.where(is_finite(col(label)))


def compare_models(
    rows: DataFrame, models: Mapping[int, TreeModel], label: str
) -> DataFrame:
    """Rank any number of regressors by RMSE on the same rows, breaking ties by model id."""
    model_iter, metrics = iter(models.items()), []
    while batch := dict(islice(model_iter, MODELS_PER_PASS)):
        scored = _filter_labelled(rows, label)
        rmse_exprs = []
        for i, model in enumerate(batch.values()):
            warn_zero_filled(rows, model.feature_names)
            scored = model.with_prediction(scored, f"_prediction_{i}")
            rmse_exprs.append(root_mean_square(col(label) - col(f"_prediction_{i}")))
        n_scored, *rmses = scored.agg(count("*"), *rmse_exprs).first()
        metrics += [(model_id, n_scored, rmse) for model_id, rmse in zip(batch, rmses)]
    metrics.sort(key=lambda entry: (round(entry[2] or 0, ROUNDING_DECIMALS), entry[0]))
    ranking = [(*entry, position) for position, entry in enumerate(metrics, start=1)]
    schema = "model_id bigint, n_scored bigint, rmse double, position int"
    return rows.sparkSession.createDataFrame(ranking, schema)


def absent_feature_impact(rows: DataFrame, model: TreeModel, label: str) -> DataFrame:
    """Compute the RMSE and mean absolute prediction change when each feature is zero-filled.

    Features that are already absent or unused by any split need no extra prediction.
    """
    scored = model.with_prediction(_filter_labelled(rows, label), "_original")
    baseline, impacts = col("_original"), []
    used_features = set(model.split_features).intersection(get_feature_columns(rows))
    for i, name in enumerate(dict.fromkeys(model.feature_names)):
        ablated = baseline
        if name in used_features:
            scored = model.with_prediction(scored, f"_without_{i}", zeroed=[name])
            ablated = col(f"_without_{i}")
        impacts.append(
            struct(
                lit(name).cast("string"),
                count("*"),
                root_mean_square(col(label) - baseline),
                root_mean_square(col(label) - ablated),
                avg(F.abs(ablated - baseline)),
            )
        )
    schema = (
        "array<struct<feature_name: string, n_scored: bigint,"
        " base_rmse: double, rmse: double, mean_shift: double>>"
    )
    return scored.agg(array(*impacts).cast(schema).alias("impacts")).select(
        inline("impacts")
    )


def boosting_error_curve(rows: DataFrame, model: TreeModel, label: str) -> DataFrame:
    """Compute the RMSE after each tree and flag the best iteration (the earliest, on ties)."""
    all_trees = model.nodes.select("tree_no").distinct()
    totals = (
        model.staged_errors(_filter_labelled(rows, label), col(label))
        .groupBy("tree_no")
        .agg(
            F.sum("n_scored").alias("n_scored"),
            F.sum("squared_error").alias("squared_error"),
        )
    )
    curve = materialize(
        all_trees.join(totals, "tree_no", "left").select(
            "tree_no",
            coalesce("n_scored", lit(0)).alias("n_scored"),
            sqrt(try_divide("squared_error", "n_scored")).alias("rmse"),
        )
    )
    best = curve.orderBy(round_for_comparison(col("rmse")), "tree_no").first()
    return curve.withColumn(
        "is_best", col("tree_no") == lit(best.tree_no if best else None)
    )
