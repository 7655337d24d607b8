"""Simple baseline forecasts used to benchmark trained models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_prepend,
    broadcast,
    coalesce,
    col,
    count,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    transform,
)

from ledgertide.functions.dates import to_month_index
from ledgertide.functions.numbers import round_for_comparison, root_mean_square
from ledgertide.operators.features import (
    FeatureSpec,
    earlier_sales,
    build_feature_rows,
    next_step_features,
    is_warm_up,
)
from ledgertide.operators.holdout import HoldoutRule
from ledgertide.operators.panel import BY_CATEGORY, collect_series_histories
from ledgertide.runtime import materialize

# Each feature in this spec is used as a standalone forecast; ties go to the one listed first.
BASELINES = FeatureSpec(lags=(1,), windows=(3, 6))
SMOOTHING_ALPHAS = tuple(tenths / 10 for tenths in range(1, 10))
MIN_SMOOTHED_MONTHS = 3
INTERMITTENT_ALPHA = 0.2


def baseline_holdout_errors(
    panel_df: DataFrame,
    keys: Sequence[str] = BY_CATEGORY,
    rule: HoldoutRule = HoldoutRule(),
) -> DataFrame:
    """Compute each baseline's holdout RMSE, per series and pooled across all series."""
    features_df = materialize(build_feature_rows(panel_df, keys, BASELINES))
    forecasts_df = features_df.where(rule.split(features_df).is_holdout).unpivot(
        [*keys, "sales"], BASELINES.history_names, "method", "forecast"
    )
    rmse = root_mean_square(col("sales") - col("forecast"))
    method_rmse_df = forecasts_df.groupBy("method").agg(rmse.alias("overall_rmse"))
    return (
        forecasts_df.groupBy(*keys, "method")
        .agg(count("*").alias("n_holdout"), rmse.alias("rmse"))
        .join(broadcast(method_rmse_df), "method")
        .select(*keys, "method", "n_holdout", "rmse", "overall_rmse")
    )


def select_best_baseline(panel_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the baseline with the lowest backtest RMSE and its next forecast for each series."""
    past_sales = col("past")
    backtest_df = (
        panel_df.withColumn("past", earlier_sales(keys, BASELINES.warm_up))
        .withColumns(next_step_features(past_sales, BASELINES))
        .where(~is_warm_up(BASELINES))
    )
    next_forecasts = next_step_features(
        array_prepend(past_sales, col("sales")), BASELINES
    )
    candidates = [
        _candidate_struct(
            lit(method),
            tiebreaker,
            root_mean_square(col("sales") - col(method)),
            max_by(next_forecast, "period_start"),
        )
        for tiebreaker, (method, next_forecast) in enumerate(next_forecasts.items())
    ]
    return (
        backtest_df.groupBy(*keys)
        .agg(count("*").alias("n_tests"), least(*candidates).alias("best"))
        .select(*keys, "n_tests", "best.choice", "best.rmse", "best.forecast")
        .withColumnRenamed("choice", "method")
    )


def exponential_smoothing(
    panel_df: DataFrame, keys: Sequence[str], alphas: Sequence[float] = SMOOTHING_ALPHAS
) -> DataFrame:
    """Return the alpha with the lowest one-step RMSE and its final level for each series."""
    sales, n_months = col("sales"), F.size("sales")

    def fit(alpha: Column) -> Column:
        def update_state(state: Column, actual: Column) -> Column:
            level = state["level"]
            error = actual - state["level"]
            return _smoothing_state(
                level + alpha * error, state["squares"] + error * error
            )

        def finish(state: Column) -> Column:
            rmse = sqrt(state["squares"] / (n_months - 1))
            return _candidate_struct(alpha, alpha, rmse, state["level"])

        initial_state = _smoothing_state(sales[0], lit(0.0))
        return aggregate(
            F.slice(sales, 2, n_months), initial_state, update_state, finish
        )

    return (
        collect_series_histories(panel_df, keys)
        .select(*keys, col("history.sales").alias("sales"))
        .where(n_months >= MIN_SMOOTHED_MONTHS)
        .withColumn("best", array_min(transform(lit(list(alphas)), fit)))
        .select(
            *keys,
            n_months.cast("bigint").alias("n_months"),
            col("best.choice").alias("alpha"),
            "best.rmse",
            "best.forecast",
        )
    )


def intermittent_forecast(
    panel_df: DataFrame, keys: Sequence[str], alpha: float = INTERMITTENT_ALPHA
) -> DataFrame:
    """Forecast sales per calendar month for each series, accounting for months with no sales.

    The other forecasts use only observed months, so they overestimate intermittent demand.
    Croston's method smooths the demand ``size`` and the ``interval`` between months with sales
    separately; the ``forecast`` is their ratio. Requires at least two observed months.
    """
    history = col("history")
    n_months = F.size("history")

    def build_state(month: Column, size: Column, interval: Column) -> Column:
        month_index = to_month_index(month["period_start"])
        return struct(
            month_index.alias("serial"), size.alias("size"), interval.alias("interval")
        )

    def update_state(state: Column, month: Column) -> Column:
        elapsed = to_month_index(month["period_start"]) - state["serial"]
        size = state["size"]
        interval = coalesce(state["interval"], elapsed)
        return build_state(
            month,
            size + alpha * (month["sales"] - size),
            interval + alpha * (elapsed - interval),
        )

    initial_state = build_state(
        history[0], history[0]["sales"], lit(None).cast("double")
    )
    return (
        collect_series_histories(panel_df, keys)
        .where(n_months > 1)
        .withColumn(
            "last",
            aggregate(F.slice(history, 2, n_months), initial_state, update_state),
        )
        .select(
            *keys,
            n_months.cast("bigint").alias("n_months"),
            "last.size",
            "last.interval",
        )
        .withColumn("forecast", col("size") / col("interval"))
    )


def _smoothing_state(level: Column, sse: Column) -> Column:
    return struct(level.alias("level"), sse.alias("squares"))


def _candidate_struct(
    choice: Column, tiebreaker: int | Column, rmse: Column, forecast: Column
) -> Column:
    """Build a struct ordered by RMSE, then tiebreaker, so the minimum is the best candidate."""
    return struct(
        round_for_comparison(rmse).alias("compared"),
        lit(tiebreaker).alias("preference"),
        choice.alias("choice"),
        rmse.alias("rmse"),
        forecast.alias("forecast"),
    )
