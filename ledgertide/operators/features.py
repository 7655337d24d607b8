"""Calendar, lag and rolling-mean features for monthly series.

Lags and rolling means are based on observed months, so they skip gaps. Both exclude the current
month.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    element_at,
    explode,
    get,
    lag,
    lit,
    reverse,
    size,
)

from ledgertide.functions.dates import calendar_features
from ledgertide.operators.panel import get_latest_month, collect_series_histories
from ledgertide.runtime import materialize

# Rolling window size used when a series is too short for every requested window.
FALLBACK_WINDOW = 2


@dataclass(frozen=True)
class FeatureSpec:
    """Lag offsets and rolling window sizes, in observed months."""

    lags: tuple[int, ...] = (1, 2, 3)
    windows: tuple[int, ...] = (3, 6)

    def __post_init__(self) -> None:
        if min((*self.lags, *self.windows), default=0) < 1:
            raise ValueError(
                "Give at least one lag or window, each of one month or more."
            )

    @property
    def history_names(self) -> list[str]:
        """The names of the lag and rolling-mean columns."""
        return [*(f"lag_{k}" for k in self.lags), *(f"roll_{w}" for w in self.windows)]

    @property
    def names(self) -> list[str]:
        """All feature column names, in model input order."""
        return ["cal_year", "cal_month", *self.history_names]

    @property
    def warm_up(self) -> int:
        """The number of months of history required to populate every feature."""
        return max((*self.lags, *self.windows))

    def with_fallback(self) -> "FeatureSpec":
        """Return a copy with all candidate windows for trimming, including the fallback."""
        return replace(self, windows=tuple(sorted({FALLBACK_WINDOW, *self.windows})))

    def allows(self, window: int, min_length: int | Column) -> bool | Column:
        """Return whether a window is used, given the shortest series length as an int or Column.

        A window must leave that series at least one row after warm-up. The fallback window is used
        if it was requested explicitly or if no requested window qualifies.
        """
        if window != FALLBACK_WINDOW:
            return min_length > window
        if window in self.windows:
            return min_length >= 0
        return min_length <= min(self.windows, default=-1)

    def trimmed(self, min_length: int) -> "FeatureSpec":
        """Return a copy with only the windows allowed by the shortest series length."""
        allowed = [
            w for w in self.with_fallback().windows if self.allows(w, min_length)
        ]
        return replace(self, windows=tuple(allowed))


def with_features(
    panel: DataFrame, keys: Sequence[str], spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Add the spec's features to every panel row, with nulls where history is insufficient."""
    features = calendar_features(col("period_start")) | next_step_features(
        col("_past"), spec
    )
    lagged_sales = earlier_sales(keys, spec.warm_up)
    return panel.withColumn("_past", lagged_sales).withColumns(features).drop("_past")


def earlier_sales(keys: Sequence[str], n_months: int) -> Column:
    """Return an array of sales for the previous observed months, newest first and null-padded."""
    window = Window.partitionBy(*keys).orderBy("period_start")
    return array(
        *[lag("sales", offset).over(window) for offset in range(1, n_months + 1)]
    )


def is_warm_up(spec: FeatureSpec = FeatureSpec()) -> Column:
    """Return whether any of the row's lag or rolling-mean features is null."""
    return reduce(or_, [col(name).isNull() for name in spec.history_names])


def build_lag_table(
    panel: DataFrame, keys: Sequence[str], spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Return keys, month, sales and features for every panel row, flagging warm-up rows."""
    return with_features(panel, keys, spec).select(
        *keys,
        "period_start",
        "sales",
        *spec.names,
        is_warm_up(spec).alias("is_warm_up"),
    )


def build_feature_rows(
    panel: DataFrame, keys: Sequence[str], spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Return keys, month, sales and features, excluding warm-up rows."""
    return (
        build_lag_table(panel, keys, spec).where(~col("is_warm_up")).drop("is_warm_up")
    )


def window_report(
    panel: DataFrame, keys: Sequence[str], spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Report whether each rolling window is used and how many series are too short for it."""
    windows = explode(lit(list(spec.with_fallback().windows)))
    window = col("roll_window")
    min_length = col("shortest_series")
    is_used = [
        (window == w) & spec.allows(w, min_length) for w in spec.with_fallback().windows
    ]
    return (
        panel.groupBy(*keys)
        .count()
        .withColumn("roll_window", windows)
        .groupBy(window)
        .agg(
            count("*").alias("n_series"),
            count_if(col("count") <= window).alias("n_too_short"),
            F.min("count").alias("shortest_series"),
        )
        .withColumn("is_used", reduce(or_, is_used))
    )


def next_step_features(
    recent_sales: Column, spec: FeatureSpec = FeatureSpec()
) -> dict[str, Column]:
    """Compute the next month's lags and rolling means from a newest-first array of sales."""
    history = [get(recent_sales, offset) for offset in range(spec.warm_up)]
    lags = {f"lag_{k}": history[k - 1] for k in spec.lags}
    return lags | {
        f"roll_{w}": reduce(add, reversed(history[:w])) / w for w in spec.windows
    }


def get_recent_history(
    panel: DataFrame, keys: Sequence[str], spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Return the initial forecast state for each series with enough history.

    ``recent`` holds the series' latest sales, newest first, and ``last_period`` its latest month.
    ``period_start`` is the month after the latest month across all series, including short ones.
    """
    recent_df = materialize(
        collect_series_histories(panel, keys).select(
            *keys,
            element_at("history", -1)["period_start"].alias("last_period"),
            F.slice(reverse("history.sales"), 1, spec.warm_up).alias("recent"),
        )
    )
    next_month = add_months(lit(get_latest_month(recent_df, "last_period")), 1)
    return recent_df.where(size("recent") == spec.warm_up).withColumn(
        "period_start", next_month
    )


def next_month_features(
    panel: DataFrame, keys: Sequence[str], spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Build the scoring input for the next month: one row per series with enough history."""
    features = calendar_features(col("period_start")) | next_step_features(
        col("recent"), spec
    )
    return (
        get_recent_history(panel, keys, spec)
        .withColumns(features)
        .select(
            *keys,
            "period_start",
            "cal_year",
            "cal_month",
            "last_period",
            *spec.history_names,
        )
    )
