"""Train, evaluate, tune and apply the global regressor shared by all category series."""

import datetime
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, when

from ledgertide.errors import ModelLoadError
from ledgertide.functions.numbers import divide_if_positive, root_mean_square
from ledgertide.jobs.exports import ROW_KEYS, category_panel, write_feature_csv
from ledgertide.jobs.scoring import batch_score
from ledgertide.models.forecasting import recursive_forecast
from ledgertide.models.settings import BoostingSettings
from ledgertide.models.store import load_model, read_model_card, save_model
from ledgertide.models.training import TrainingSet, fit_with_validation
from ledgertide.models.tree_model import TreeModel
from ledgertide.operators.cleaning import SalesLayout
from ledgertide.operators.encoding import with_indicators
from ledgertide.operators.feature_table import FeatureTable, build_feature_table
from ledgertide.operators.features import FeatureSpec, get_recent_history
from ledgertide.operators.holdout import HoldoutRule
from ledgertide.operators.panel import BY_CATEGORY
from ledgertide.runtime import materialize, run_concurrently
from ledgertide.sources.csv import write_csv

log = logging.getLogger(__name__)

_TRIALS_SCHEMA = (
    "depth int, rate double, n_fit bigint, n_valid bigint, valid_rmse double"
)


@dataclass(frozen=True)
class Evaluation:
    """A trained model with its holdout set, predictions and error metrics."""

    model: TreeModel
    holdout: FeatureTable
    predictions: DataFrame
    overall_rmse: float
    category_rmse: dict[str, float]


def train_and_evaluate(
    spark: SparkSession,
    sales: DataFrame | str,
    output: str,
    layout: SalesLayout = SalesLayout(),
    spec: FeatureSpec = FeatureSpec(),
    rule: HoldoutRule = HoldoutRule(),
    settings: BoostingSettings = BoostingSettings(),
) -> Evaluation:
    """Train on the earlier months of a sales table or CSV and evaluate on the latest months.

    Writes the ``model`` and the CSVs ``features``, ``holdout`` and ``predictions`` to ``output``.
    Holdout lag features use actual sales, so the metrics measure one-month-ahead forecast error.
    """
    panel = category_panel(spark, sales, layout)
    table = build_feature_table(panel, spec)
    split = rule.split(table.rows).require_both_sides()
    train = table.where(~split.is_holdout)
    holdout = table.where(split.is_holdout)
    n_panel = panel.count()
    n_train = train.rows.count()
    n_holdout = holdout.rows.count()
    log.info("Split: %s. Windows: %s.", split, ",".join(map(str, table.spec.windows)))
    log.info(
        "Of %d panel rows, %d are warm-up, %d train and %d are held out.",
        *(n_panel, n_panel - n_train - n_holdout, n_train, n_holdout),
    )
    write_feature_csv(table, f"{output}/features")
    write_feature_csv(holdout, f"{output}/holdout")

    model = TrainingSet.of_categories(train).fit(settings)
    _save_with_metadata(model, table, settings, f"{output}/model")
    predictions = materialize(_predict(model, holdout))
    write_csv(predictions.orderBy(*ROW_KEYS), f"{output}/predictions")

    overall_rmse, unsorted_rmse = _compute_rmse_by(predictions, "category")
    category_rmse = dict(
        sorted(unsorted_rmse.items(), key=lambda entry: (entry[1], entry[0]))
    )
    log.info("Overall RMSE: %.3f", overall_rmse)
    for category, rmse in category_rmse.items():
        log.info("RMSE of %r: %.3f", category, rmse)

    category_mse = avg(F.pow(_residual(), 2)).over(Window.partitionBy("category"))
    predictions_with_rmse = predictions.withColumns(
        {"category_rmse": sqrt(category_mse), "overall_rmse": lit(overall_rmse)}
    )
    return Evaluation(
        model, holdout, predictions_with_rmse, overall_rmse, category_rmse
    )


def train_and_rescore(
    spark: SparkSession, sales: DataFrame | str, output: str, **options: Any
) -> DataFrame:
    """Train a model, then reload it and the exported holdout set from storage and rescore.

    Returns the reloaded model's ``prediction`` alongside the original ``y_pred``, and writes the
    scored file to ``<output>/rescored``. ``options`` are passed to ``train_and_evaluate``.
    """
    evaluation = train_and_evaluate(spark, sales, output, **options)
    rescored_df = batch_score(
        spark,
        f"{output}/model",
        f"{output}/holdout",
        f"{output}/rescored",
        order=ROW_KEYS,
    ).withColumn("period_start", col("period_start").cast("date"))
    return rescored_df.join(evaluation.predictions, list(ROW_KEYS), "left").select(
        "row_index", *ROW_KEYS, col("sales").cast("double"), "y_pred", "prediction"
    )


def forecast_categories(
    spark: SparkSession,
    model_path: str,
    sales: DataFrame | str,
    output: str,
    horizons: int = 6,
    layout: SalesLayout = SalesLayout(),
) -> DataFrame:
    """Forecast the months after a sales table or CSV ends, and write them as CSV to ``output``.

    Features use the lags, windows and categories saved with the model rather than deriving them
    from the input. Categories with insufficient history get no forecast.
    """
    model = load_model(spark, model_path)
    model_card = read_model_card(spark, model_path)
    if "categories" not in model_card:
        raise ModelLoadError(
            f"The model at {model_path} was not trained on category series."
        )
    spec = FeatureSpec(tuple(model_card["lags"]), tuple(model_card["windows"]))
    history_df = get_recent_history(
        category_panel(spark, sales, layout), BY_CATEGORY, spec
    )
    encoded_df = with_indicators(history_df, model_card["categories"])
    forecasts = materialize(
        recursive_forecast(encoded_df, BY_CATEGORY, model, horizons, spec)
    )
    write_csv(forecasts.orderBy(*ROW_KEYS), output)
    return forecasts


def compare_with_baselines(
    table: FeatureTable,
    rule: HoldoutRule = HoldoutRule(),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Compare the model's holdout RMSE with each baseline's, per category.

    ``skill`` is the model's relative RMSE reduction over the baseline. A negative value means the
    baseline outperforms the model for that category.
    """
    split = rule.split(table.rows).require_both_sides()
    model = TrainingSet.of_categories(table.where(~split.is_holdout)).fit(settings)
    scored_df = _add_predictions(model, table.where(split.is_holdout), "prediction")
    baseline_cols = replace(table.spec, lags=table.spec.lags[:1]).history_names
    sales = col("sales")
    return (
        scored_df.unpivot(
            ["category", "sales", "prediction"], baseline_cols, "method", "forecast"
        )
        .groupBy("category", "method")
        .agg(
            count("*").alias("n_holdout"),
            root_mean_square(sales - col("prediction")).alias("model_rmse"),
            root_mean_square(sales - col("forecast")).alias("baseline_rmse"),
        )
        .withColumn(
            "skill", 1 - divide_if_positive(col("model_rmse"), col("baseline_rmse"))
        )
    )


def walk_forward_backtest(
    table: FeatureTable,
    rule: HoldoutRule = HoldoutRule(),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Predict each holdout month with a model fitted on all preceding months.

    All folds use the same tree count, selected by validation on the last months before the holdout.
    The folds are independent, so they are fitted concurrently.
    """
    split = rule.split(table.rows)
    month = col("period_start")
    output_cols = [*ROW_KEYS, col("n_train").cast("bigint"), "y_true", "y_pred"]
    if not split.train_months:
        placeholder_cols = {
            "n_train": lit(0),
            "y_true": col("sales"),
            "y_pred": col("sales"),
        }
        return table.rows.limit(0).withColumns(placeholder_cols).select(*output_cols)
    spark = table.rows.sparkSession
    target_months = split.holdout_months
    train_tables = [table.where(month < target_month) for target_month in target_months]
    train_sets = run_concurrently(
        spark, [partial(TrainingSet.of_categories, train) for train in train_tables]
    )
    _, models = fit_with_validation(
        [(train_set, settings) for train_set in train_sets], train_sets[0], rule
    )

    def predict_month(
        target_month: datetime.date, train: FeatureTable, model: TreeModel
    ) -> DataFrame:
        scored_df = _predict(model, table.where(month == target_month))
        return scored_df.withColumn("n_train", lit(train.rows.count())).select(
            *output_cols
        )

    fold_dfs = run_concurrently(
        spark,
        [
            partial(predict_month, *fold)
            for fold in zip(target_months, train_tables, models)
        ],
    )
    predictions = materialize(reduce(DataFrame.union, fold_dfs))
    overall_rmse, monthly_rmse = _compute_rmse_by(predictions, "period_start")
    for target_month, rmse in sorted(monthly_rmse.items()):
        log.info("RMSE in %s: %.3f", target_month, rmse)
    log.info("Overall RMSE: %.3f", overall_rmse)
    return predictions


def tune_regressor(
    table: FeatureTable,
    output: str,
    depths: Sequence[int] = (3, 6),
    learning_rates: Sequence[float] = (0.05, 0.2),
    rule: HoldoutRule = HoldoutRule(),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Grid-search tree depth and learning rate, validating on the months just before the holdout.

    Returns one row per candidate. All candidates use the largest tree count that benefits any of
    them on an earlier validation period. The holdout is not used for tuning. The best candidate is
    refitted on all pre-holdout data, evaluated on the holdout and saved to ``<output>/model``.
    """
    spark = table.rows.sparkSession
    outer_split = rule.split(table.rows).require_both_sides()
    inner_split = rule.split_months(outer_split.train_months).require_both_sides()
    train = table.where(~outer_split.is_holdout)
    holdout = table.where(outer_split.is_holdout)
    inner_train = train.where(~inner_split.is_holdout)
    validation = train.where(inner_split.is_holdout)
    row_counts = inner_train.rows.count(), validation.rows.count()
    train_set = TrainingSet.of_categories(inner_train)
    candidates = [
        replace(settings, depth=d, rate=r) for d, r in product(depths, learning_rates)
    ]
    n_trees, models = fit_with_validation(
        [(train_set, c) for c in candidates], train_set, rule
    )

    validation_rmses = run_concurrently(
        spark, [partial(_rmse, fitted, validation) for fitted in models]
    )
    results = [(rmse, c.depth, c.rate) for rmse, c in zip(validation_rmses, candidates)]
    _, best_depth, best_rate = min(results)
    best_settings = replace(settings, trees=n_trees, depth=best_depth, rate=best_rate)
    model = TrainingSet.of_categories(train).fit(best_settings)
    _save_with_metadata(model, table, best_settings, f"{output}/model")

    trials = spark.createDataFrame(
        [(*params, *row_counts, rmse) for rmse, *params in results], _TRIALS_SCHEMA
    )
    is_chosen = (col("depth") == best_depth) & (col("rate") == best_rate)
    selection_cols = {
        "is_chosen": is_chosen,
        "holdout_rmse": when(is_chosen, _rmse(model, holdout)),
    }
    return trials.withColumns(selection_cols)


def _save_with_metadata(
    model: TreeModel, table: FeatureTable, settings: BoostingSettings, path: str
) -> None:
    metadata = {
        "settings": asdict(settings),
        "categories": table.categories,
        **asdict(table.spec),
    }
    save_model(table.rows.sparkSession, model, path, **metadata)


def _add_predictions(
    model: TreeModel, table: FeatureTable, prediction_col: str
) -> DataFrame:
    """Add a prediction column, building only the indicator columns used in tree splits."""
    encoded_df = with_indicators(
        table.rows, table.categories, only=model.split_features
    )
    return model.with_prediction(encoded_df, prediction_col)


def _predict(model: TreeModel, table: FeatureTable) -> DataFrame:
    scored_df = _add_predictions(model, table, "y_pred")
    return scored_df.select(*ROW_KEYS, col("sales").alias("y_true"), "y_pred")


def _rmse(model: TreeModel, table: FeatureTable) -> float:
    return _predict(model, table).agg(root_mean_square(_residual())).first()[0]


def _residual() -> Column:
    return col("y_true") - col("y_pred")


def _compute_rmse_by(
    predictions: DataFrame, group_col: str
) -> tuple[float | None, dict]:
    """Return the overall RMSE and the RMSE per group (category or month)."""
    rmse_by_group = dict(
        predictions.rollup(group_col).agg(root_mean_square(_residual())).collect()
    )
    return rmse_by_group.pop(None, None), rmse_by_group
