"""Retrain a model and promote it only if it outperforms the incumbent on the latest months."""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, trunc

from ledgertide.functions.numbers import ROUNDING_DECIMALS, root_mean_square
from ledgertide.models.registry import ModelRegistry
from ledgertide.models.settings import BoostingSettings
from ledgertide.models.training import TrainingSet
from ledgertide.models.tree_model import TreeModel
from ledgertide.operators.design import build_design_matrix
from ledgertide.operators.holdout import HOLDOUT, TRAIN, HoldoutRule
from ledgertide.runtime import store

log = logging.getLogger(__name__)

# The number of trees is selected by validation on the latest training months.
CHALLENGER_SETTINGS = BoostingSettings(rate=0.2, depth=4, min_leaf_rows=10)


def retrain_and_promote(
    features_df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    registry: ModelRegistry,
    initial_model: TreeModel | None = None,
    ignore: Sequence[str] = (),
    holdout_rule: HoldoutRule = HoldoutRule(),
    settings: BoostingSettings = CHALLENGER_SETTINGS,
) -> DataFrame:
    """Fit a challenger on a feature table's earlier months and evaluate it against the incumbent.

    Returns both models' holdout predictions and RMSEs, and the promotion decision. ``keys`` must
    uniquely identify the rows. A tie keeps the incumbent. The challenger is registered as a new
    version either way. ``initial_model`` becomes the incumbent if the registry has none yet.
    """
    matrix = store(
        build_design_matrix(
            features_df, [*keys, "period_start"], label_col, ignore, holdout_rule
        )
    )
    if initial_model and not registry.last_decision():
        registry.make_current(registry.add(initial_model))
    incumbent_version = registry.last_decision().get("current")
    incumbent = registry.load_current()

    feature_names = matrix.select("feature_names").first().feature_names
    feature_cols = [
        get("features", i).alias(name) for i, name in enumerate(feature_names)
    ]
    month = trunc("period_start", "month").alias("period_start")
    examples = matrix.select(*keys, month, "side", "label", *feature_cols)
    training_set = TrainingSet.of_columns(
        examples.where(col("side") == TRAIN), feature_names, "label"
    )
    settings = training_set.validated(settings, holdout_rule)
    challenger = training_set.fit(settings)
    challenger.text_features = [
        name for name in feature_names if dict(features_df.dtypes)[name] == "string"
    ]

    holdout_df = features_df.join(
        matrix.where(col("side") == HOLDOUT), list(keys), "left_semi"
    )
    for name, model in {
        "incumbent_pred": incumbent,
        "challenger_pred": challenger,
    }.items():
        holdout_df = model.with_prediction(holdout_df, name)
    actual = col(label_col).cast("double").alias("label")
    comparison_df = store(
        holdout_df.select(*keys, actual, "incumbent_pred", "challenger_pred")
    )
    incumbent_rmse, challenger_rmse = comparison_df.agg(
        root_mean_square(col("label") - col("incumbent_pred")),
        root_mean_square(col("label") - col("challenger_pred")),
    ).first()
    is_promoted = round(challenger_rmse, ROUNDING_DECIMALS) < round(
        incumbent_rmse, ROUNDING_DECIMALS
    )
    decision = {
        "incumbent_rmse": incumbent_rmse,
        "challenger_rmse": challenger_rmse,
        "is_promoted": is_promoted,
    }

    version = registry.add(challenger, settings=asdict(settings), **decision)
    current_version = version if is_promoted else incumbent_version
    registry.make_current(
        current_version, incumbent=incumbent_version, challenger=version, **decision
    )
    log.info(
        "Incumbent RMSE %.3f, challenger RMSE %.3f; version %s is current.",
        incumbent_rmse,
        challenger_rmse,
        current_version,
    )
    return comparison_df.withColumns(
        {name: lit(value) for name, value in decision.items()}
    )
