"""Model training on the ledger. Results depend on the learner, so there are no SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgertide.jobs import category_model, promotion, series_models
from ledgertide.models.registry import ModelRegistry
from ledgertide.operators.feature_table import FeatureTable, build_feature_table
from ledgertide.operators.panel import BY_CATEGORY
from ledgertide.plans.inputs import (
    read_ledger,
    read_ledger_lines,
    load_ledger_panel,
    load_model_catalog,
)
from ledgertide.runtime import make_run_path
from ledgertide.sources.tables import read_table


def _build_category_features(spark: SparkSession, data_dir: str) -> FeatureTable:
    return build_feature_table(load_ledger_panel(spark, data_dir, BY_CATEGORY))


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the category model and return its predictions and errors for the latest months."""
    output_path = make_run_path(spark, "category-model")
    return category_model.train_and_evaluate(
        spark, read_ledger(spark, data_dir), output_path
    ).predictions


def train_export_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the category model, then rescore the exported holdout to check reproducibility."""
    output_path = make_run_path(spark, "rescored-model")
    return category_model.train_and_rescore(
        spark, read_ledger(spark, data_dir), output_path
    )


def category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the category model, then forecast six months per category."""
    output_path = make_run_path(spark, "category-forecast")
    sales_df = read_ledger(spark, data_dir)
    category_model.train_and_evaluate(spark, sales_df, output_path)
    return category_model.forecast_categories(
        spark, f"{output_path}/model", sales_df, f"{output_path}/forecast"
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout month with a category model retrained on the preceding months."""
    return category_model.walk_forward_backtest(
        _build_category_features(spark, data_dir)
    )


def model_vs_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with last-month and trailing-mean baselines on each category's holdout."""
    return category_model.compare_with_baselines(
        _build_category_features(spark, data_dir)
    )


def tune_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation error per depth and learning rate, and holdout error for the best trial."""
    output_path = make_run_path(spark, "tuned-model")
    trials_df = category_model.tune_regressor(
        _build_category_features(spark, data_dir), output_path
    )
    rate_percent_df = trials_df.withColumn(
        "rate", F.round(100 * col("rate")).cast("int")
    )
    return rate_percent_df.withColumnRenamed("rate", "rate_percent")


def train_product_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one global model across all products and predict their holdout months."""
    output_path = make_run_path(spark, "product-model")
    return series_models.train_product_model(
        read_ledger_lines(spark, data_dir), output_path
    )


def train_per_category_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per category and predict each store's holdout months."""
    output_path = make_run_path(spark, "category-models")
    return series_models.train_per_category_models(
        read_ledger_lines(spark, data_dir), output_path
    )


def train_per_store_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per store and return holdout predictions with each store's error."""
    output_path = make_run_path(spark, "store-models")
    return series_models.train_per_store_models(
        read_ledger_lines(spark, data_dir), output_path
    )


def refit_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the full history and forecast next month's sales per store and category."""
    output_path = make_run_path(spark, "refitted-model")
    return series_models.refit_and_forecast(
        read_ledger_lines(spark, data_dir), output_path
    )


def train_rise_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and predict the probability of a sales increase per product and holdout month."""
    output_path = make_run_path(spark, "rise-classifier")
    return series_models.train_rise_classifier(
        read_ledger_lines(spark, data_dir), output_path
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regressor and evaluate it for promotion against the latest saved one.

    Both models are evaluated on the most recent months of the scoring rows.
    """
    _, incumbent = load_model_catalog(spark, data_dir).newest_regressor()
    registry = ModelRegistry(spark, make_run_path(spark, "model-registry"))
    requests_df = read_table(spark, data_dir, "scoring_rows")
    return promotion.retrain_and_promote(
        requests_df,
        ["request_id"],
        "sales_amount",
        registry,
        incumbent,
        ignore=["category"],
    )
