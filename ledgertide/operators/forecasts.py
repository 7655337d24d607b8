"""Evaluation of logged forecasts against actual sales.

``panel`` is always the monthly panel per store and category. Forecast error is defined as actual
minus predicted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    avg,
    coalesce,
    col,
    count,
    get,
    last_day,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from ledgertide.functions.dates import truncate_to_month, to_month_index
from ledgertide.functions.numbers import (
    round_for_comparison,
    finite_or_null,
    is_finite,
    root_mean_square,
)
from ledgertide.operators.joins import lookup_join, salted_join
from ledgertide.operators.panel import (
    BY_CATEGORY,
    BY_STORE_CATEGORY,
    clean_series_keys,
    collect_series_histories,
)
from ledgertide.operators.quantiles import exact_quantiles
from ledgertide.operators.sketches import approx_quantiles
from ledgertide.runtime import materialize

SERIES_MONTH = (*BY_STORE_CATEGORY, "period_start")
FORECAST_KEYS = ("forecaster", *SERIES_MONTH)
ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95}


def attach_actuals(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Add ``y_true`` to every forecast row; it is null if no series and month match."""
    actuals = panel.select(*SERIES_MONTH, col("sales").alias("y_true"))
    cleaned = clean_series_keys(forecasts, BY_CATEGORY)
    joined = salted_join(
        cleaned, actuals, SERIES_MONTH, "left", spread_by=["forecast_id"]
    )
    return joined.select(*forecasts.columns, "y_true")


def forecast_errors(forecast_log: DataFrame, panel: DataFrame) -> DataFrame:
    """Return one row per forecast ID with its ``error``, which is null if it cannot be scored."""
    error = col("y_true") - finite_or_null(col("y_pred"))
    return (
        attach_actuals(forecast_log, panel)
        .groupBy("forecast_id", "forecaster", "category")
        .agg(F.max(error).alias("error"))
    )


def _filter_scored(errors: DataFrame) -> DataFrame:
    return errors.where(col("error").isNotNull())


def error_summary(errors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute total and scored forecast counts and pooled RMSE, MAE and bias per group."""
    error = col("error")
    return errors.groupBy(*keys).agg(
        count("*").alias("n_forecasts"),
        count(error).alias("n_scored"),
        root_mean_square(error).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        avg(error).alias("bias"),
    )


def rank_categories_by_error(errors: DataFrame) -> DataFrame:
    """Rank each forecaster's categories by ascending RMSE, breaking ties by category name."""
    window = Window.partitionBy("forecaster").orderBy(
        round_for_comparison(col("rmse")), "category"
    )
    return error_summary(_filter_scored(errors), ["forecaster", "category"]).select(
        "forecaster",
        "category",
        "n_scored",
        "rmse",
        row_number().over(window).alias("position"),
    )


def error_quantiles(errors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the approximate p50, p90 and p95 of the absolute error per group."""
    estimates = approx_quantiles(
        _filter_scored(errors), keys, F.abs("error"), ERROR_QUANTILES
    )
    return estimates.withColumnRenamed("n_rows", "n_scored")


def errors_by_horizon(forecast_log: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute RMSE per forecaster and horizon, alongside a naive last-value baseline.

    Each forecast is joined once to its series' history array. Both the target month and the last
    observed month before the issue month are looked up in that array, which avoids a range join.
    """
    target_month = col("period_start")
    issued_at = col("issued_at")
    forecasts = (
        clean_series_keys(forecast_log, BY_STORE_CATEGORY)
        .withColumn("horizon", to_month_index(target_month) - to_month_index(issued_at))
        .where(is_finite(col("y_pred")) & (col("horizon") >= 0))
    )
    histories = collect_series_histories(panel, BY_STORE_CATEGORY).select(
        *BY_STORE_CATEGORY, col("history.period_start").alias("months"), "history.sales"
    )

    # In the sorted array, the issue month directly follows the last month known at issue time.
    issue_month = truncate_to_month(issued_at)
    with_issue_month = sort_array(array_append("months", issue_month))
    y_naive = _sales_at(array_position(with_issue_month, issue_month) - 1)
    y_true = _sales_at(array_position("months", target_month))
    scored = (
        salted_join(forecasts, histories, BY_STORE_CATEGORY, spread_by=["forecast_id"])
        .groupBy("forecast_id", "forecaster", "horizon", "y_pred")
        .agg(F.max(y_true).alias("y_true"), F.max(y_naive).alias("naive"))
        .dropna(subset=["y_true", "naive"])
    )
    return scored.groupBy("forecaster", "horizon").agg(
        count("*").alias("n_scored"),
        root_mean_square(col("y_true") - col("y_pred")).alias("rmse"),
        root_mean_square(col("y_true") - col("naive")).alias("naive_rmse"),
    )


def _sales_at(position: Column) -> Column:
    """Return the element of ``sales`` at a 1-based position, or null for position 0."""
    return get("sales", (position - 1).cast("int"))


def forecast_intervals(
    forecast_log: DataFrame,
    errors: DataFrame,
    last_month: Column,
    coverage: float = 0.8,
) -> DataFrame:
    """Compute a prediction interval for each forecast of a month after ``last_month``.

    The bounds use exact quantiles of past errors for the same forecaster and category.
    """
    keys = ["forecaster", "category"]
    probabilities = {"low": 0.5 - coverage / 2, "high": 0.5 + coverage / 2}
    bounds = exact_quantiles(
        materialize(_filter_scored(errors)), keys, "error", probabilities
    )
    y_pred = col("y_pred")
    future_forecasts = (
        clean_series_keys(forecast_log, BY_CATEGORY)
        .where(is_finite(y_pred) & (col("period_start") > last_day(last_month)))
        .select("forecast_id", *keys, "period_start", y_pred)
        .distinct()
    )
    return lookup_join(future_forecasts, bounds, keys, "left").select(
        *future_forecasts.columns,
        coalesce("n_rows", lit(0)).alias("n_errors"),
        (y_pred + col("low")).alias("y_low"),
        (y_pred + col("high")).alias("y_high"),
    )


def current_forecasts(
    forecast_log: DataFrame, keys: Sequence[str] = FORECAST_KEYS
) -> DataFrame:
    """Return the latest valid forecast per forecaster, series and month.

    Ties are broken by the highest forecast ID. For incremental updates, the result can be passed
    back in together with more log rows, in any order.
    """
    valid_df = clean_series_keys(forecast_log, SERIES_MONTH).where(
        is_finite(col("y_pred"))
    )
    latest = F.max(struct("issued_at", "forecast_id", "y_pred")).alias("newest")
    return (
        valid_df.groupBy(*keys)
        .agg(latest)
        .select(*keys, "newest.forecast_id", "newest.y_pred", "newest.issued_at")
    )


def forecast_rollup(forecast_log: DataFrame, panel: DataFrame) -> DataFrame:
    """Sum the current forecasts and their actuals at store, category and chain level."""
    actuals = panel.select(*SERIES_MONTH, col("sales").alias("y_true"))
    # Each join key has at most one current forecast per forecaster, so there are no hot keys.
    current = current_forecasts(forecast_log).join(actuals, list(SERIES_MONTH), "left")
    keys = ["forecaster", "period_start"]
    totals = current.groupingSets(
        [[*keys, "store_id"], [*keys, "category"], keys], *keys, *BY_STORE_CATEGORY
    ).agg(
        count("*").alias("n_series"),
        F.sum("y_pred").alias("y_pred"),
        F.sum("y_true").alias("y_true"),
    )
    store = col("store_id")
    category = col("category")
    level = when(store.isNotNull(), "store").when(category.isNotNull(), "category")
    return totals.select(
        *keys,
        level.otherwise("chain").alias("level"),
        coalesce(store.cast("string"), category, lit("all")).alias("member"),
        "n_series",
        "y_pred",
        "y_true",
    )
