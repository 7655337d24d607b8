"""Modeling jobs for product and store time series, whose cardinality grows with the business.

Every job takes cleaned order lines, as returned by ``operators.cleaning.clean_sales_lines``.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, lit, sqrt

from ledgertide.functions.numbers import round_for_comparison
from ledgertide.models.clustering import (
    compute_centroids,
    with_clusters,
    with_centroid_distances,
)
from ledgertide.models.grouped import (
    fit_bounded_groups,
    fit_growing_groups,
    predict_by_group,
)
from ledgertide.models.mllib_model import MLlibModel
from ledgertide.models.settings import BoostingSettings
from ledgertide.models.store import load_model, save_model
from ledgertide.models.training import (
    as_examples,
    fit_binary_classifier,
    fit_pooled_regressor,
)
from ledgertide.operators.features import (
    FeatureSpec,
    build_feature_rows,
    next_month_features,
)
from ledgertide.operators.holdout import TRAIN, HoldoutRule
from ledgertide.operators.panel import (
    BY_CATEGORY,
    BY_PRODUCT,
    BY_STORE_CATEGORY,
    build_monthly_panel,
)
from ledgertide.operators.seasonality import seasonal_profiles
from ledgertide.operators.store_features import (
    store_feature_names,
    store_feature_tables,
    with_store_vectors,
)
from ledgertide.runtime import run_concurrently, store
from ledgertide.sources.tables import write_table

log = logging.getLogger(__name__)

# The number of trees (up to 400) is selected by validation on the latest training months.
GLOBAL_MODEL_SETTINGS = BoostingSettings(rate=0.3, depth=4)
# Individual series are noisy, so use shallow trees and coarse bins to avoid overfitting.
GROUP_MODEL_SETTINGS = BoostingSettings(trees=40, rate=0.1, depth=3, bins=64)

_FEATURE_SPEC = FeatureSpec()
_STORE_KEYS = ["store_id"]


def _build_feature_rows(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    return store(
        build_feature_rows(build_monthly_panel(lines, keys), keys, _FEATURE_SPEC)
    )


def train_product_model(
    lines: DataFrame,
    output: str,
    holdout_rule: HoldoutRule = HoldoutRule(),
    settings: BoostingSettings = GLOBAL_MODEL_SETTINGS,
) -> DataFrame:
    """Fit one regressor for all products; write its ``model`` and holdout ``predictions``."""
    features_df = _build_feature_rows(lines, BY_PRODUCT)
    is_holdout = holdout_rule.split(features_df).require_both_sides().is_holdout
    model = fit_pooled_regressor(
        features_df.where(~is_holdout), _FEATURE_SPEC, settings
    )
    predictions = model.score(features_df.where(is_holdout)).select(
        *BY_PRODUCT,
        "period_start",
        col("sales").alias("y_true"),
        col("prediction").alias("y_pred"),
    )
    return _save_model_and_results(model, settings, predictions, output, "predictions")


def refit_and_forecast(
    lines: DataFrame, output: str, settings: BoostingSettings = GLOBAL_MODEL_SETTINGS
) -> DataFrame:
    """Fit on all store and category history; write the ``model`` and next month's ``forecasts``."""
    panel = store(build_monthly_panel(lines, BY_STORE_CATEGORY))
    features_df = store(build_feature_rows(panel, BY_STORE_CATEGORY, _FEATURE_SPEC))
    model = fit_pooled_regressor(features_df, _FEATURE_SPEC, settings)
    forecasts = model.score(
        next_month_features(panel, BY_STORE_CATEGORY, _FEATURE_SPEC)
    ).select(
        *BY_STORE_CATEGORY,
        "period_start",
        lit(features_df.count()).cast("bigint").alias("n_train"),
        "roll_6",
        col("prediction").alias("y_pred"),
    )
    return _save_model_and_results(model, settings, forecasts, output, "forecasts")


def _save_model_and_results(
    model: MLlibModel,
    settings: BoostingSettings,
    results_df: DataFrame,
    output: str,
    table_name: str,
) -> DataFrame:
    spark = results_df.sparkSession
    _, ensemble, _ = model.model.stages
    settings = replace(settings, trees=ensemble.getNumTrees)
    _, output_df = run_concurrently(
        spark,
        [
            lambda: save_model(
                spark, model, f"{output}/model", settings=asdict(settings)
            ),
            lambda: write_table(results_df, f"{output}/{table_name}"),
        ],
    )
    return output_df


def train_per_category_models(
    lines: DataFrame,
    output: str,
    holdout_rule: HoldoutRule = HoldoutRule(),
    settings: BoostingSettings = GROUP_MODEL_SETTINGS,
) -> DataFrame:
    """Fit a model per category on its store series; write ``models`` and holdout ``predictions``.

    ``models`` is a table with one row per category; use ``load_group_model`` to load a model.
    """
    features_df = _build_feature_rows(lines, BY_STORE_CATEGORY)
    is_holdout = holdout_rule.split(features_df).is_holdout
    examples = as_examples(features_df, _FEATURE_SPEC.names)
    fitted_models = fit_growing_groups(
        examples.where(~is_holdout), BY_CATEGORY, settings
    )
    models_with_metadata = fitted_models.withColumn(
        "feature_names", lit(_FEATURE_SPEC.names)
    )
    models = write_table(models_with_metadata, f"{output}/models")
    predictions = predict_by_group(examples.where(is_holdout), models, BY_CATEGORY)
    return write_table(_as_holdout_predictions(predictions), f"{output}/predictions")


def train_per_store_models(
    lines: DataFrame,
    output: str,
    holdout_rule: HoldoutRule = HoldoutRule(),
    settings: BoostingSettings = GROUP_MODEL_SETTINGS,
) -> DataFrame:
    """Train and evaluate one model per store, with store-specific windows, categories and holdout.

    Writes the tables ``models``, ``predictions`` and ``skipped_stores``; the last lists the stores
    with too little history to produce any training rows.
    """
    panel = store(build_monthly_panel(lines, BY_STORE_CATEGORY))
    features_df = store(
        with_store_vectors(
            store_feature_tables(panel, _FEATURE_SPEC, holdout_rule), _FEATURE_SPEC
        )
    )
    is_train = col("side") == TRAIN
    example_cols = (
        *BY_STORE_CATEGORY,
        "period_start",
        "features",
        col("sales").alias("label"),
    )

    fitted_models = fit_bounded_groups(
        features_df.where(is_train).select(*example_cols), _STORE_KEYS, settings
    )
    models = write_table(
        fitted_models.join(
            store_feature_names(features_df, _FEATURE_SPEC), _STORE_KEYS
        ),
        f"{output}/models",
    )
    skipped_stores = (
        panel.select(*_STORE_KEYS).distinct().join(models, _STORE_KEYS, "left_anti")
    )
    n_skipped = write_table(skipped_stores, f"{output}/skipped_stores").count()
    if n_skipped:
        log.warning(
            "%d stores have no training rows; see %s/skipped_stores.", n_skipped, output
        )

    predictions = predict_by_group(
        features_df.where(~is_train).select(*example_cols), models, _STORE_KEYS
    )
    store_mse = avg(F.pow(col("y_true") - col("y_pred"), 2)).over(
        Window.partitionBy(*_STORE_KEYS)
    )
    valid_predictions = _as_holdout_predictions(predictions).where(col("n_train") > 0)
    return write_table(
        valid_predictions.withColumn("store_rmse", sqrt(store_mse)),
        f"{output}/predictions",
    )


def _as_holdout_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        *BY_STORE_CATEGORY,
        "period_start",
        "n_train",
        col("label").alias("y_true"),
        "y_pred",
    )


def train_rise_classifier(
    lines: DataFrame, output: str, holdout_rule: HoldoutRule = HoldoutRule()
) -> DataFrame:
    """Train a classifier for whether a product's sales increase over its previous observed month.

    The classifier is saved to ``<output>/model``, then reloaded to score the holdout months.
    """
    spark = lines.sparkSession
    model_path = f"{output}/model"
    is_increase = round_for_comparison(col("sales")) > round_for_comparison(
        col("lag_1")
    )
    labeled_df = _build_feature_rows(lines, BY_PRODUCT).withColumn(
        "label", is_increase.cast("int")
    )
    is_holdout = holdout_rule.split(labeled_df).require_both_sides().is_holdout
    save_model(
        spark,
        fit_binary_classifier(labeled_df.where(~is_holdout), _FEATURE_SPEC.names),
        model_path,
    )

    scored_df = load_model(spark, model_path).score(labeled_df.where(is_holdout))
    prob_0, prob_1 = (
        get("probabilities", label).alias(f"prob_{label}") for label in (0, 1)
    )
    prediction = (prob_1 > 0.5).cast("int").alias("prediction")
    return scored_df.select(
        *BY_PRODUCT, "period_start", "label", prediction, prob_0, prob_1
    )


def cluster_seasonal_shapes(
    lines: DataFrame, output: str, n_clusters: int = 6
) -> DataFrame:
    """Cluster products by seasonal profile; write the cluster centroids and sizes to ``output``."""
    profiles = seasonal_profiles(build_monthly_panel(lines, BY_PRODUCT), BY_PRODUCT)
    clustered_df = with_clusters(profiles, n_clusters)
    return with_centroid_distances(
        clustered_df, write_table(compute_centroids(clustered_df), output)
    )
