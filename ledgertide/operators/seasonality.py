"""Seasonality of monthly series: year-over-year comparisons, indices and decomposition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    transform,
    when,
)

from ledgertide.functions.boxplot import FENCES, QUARTILES, compute_fences, is_outlier
from ledgertide.functions.dates import calendar_features, month_name, to_month_index
from ledgertide.functions.numbers import (
    round_for_comparison,
    interpolate_quantile,
    divide_if_positive,
    sum_or_zero,
)
from ledgertide.operators.panel import BY_CATEGORY, collect_series_histories
from ledgertide.runtime import with_columns_no_inline

MONTHS_PER_YEAR = 12


def year_over_year(panel: DataFrame, keys: Sequence[str] = BY_CATEGORY) -> DataFrame:
    """Compare monthly and year-to-date sales with the same period of the prior year.

    Each row is duplicated twelve months forward, so the prior year-to-date total also includes
    months that are missing from the current year.
    """
    month = col("period_start")
    sales = col("sales")
    is_prior_year = col("shift") > 0
    expanded = panel.withColumn("shift", explode(lit([0, MONTHS_PER_YEAR]))).withColumn(
        "period_start", add_months(month, col("shift"))
    )
    ytd_window = Window.partitionBy(*keys, "cal_year").orderBy("cal_month")
    month_window = ytd_window.rangeBetween(Window.currentRow, Window.currentRow)
    compared = expanded.withColumns(calendar_features(month)).withColumns(
        {
            "prior_sales": F.max(when(is_prior_year, sales)).over(month_window),
            "year_to_date": F.sum(when(~is_prior_year, sales)).over(ytd_window),
            "prior_year_to_date": F.sum(when(is_prior_year, sales)).over(ytd_window),
        }
    )
    ratio = divide_if_positive(sales, col("prior_sales")).alias("ratio")
    return compared.where(~is_prior_year).select(
        *keys,
        "period_start",
        "sales",
        "prior_sales",
        ratio,
        "year_to_date",
        "prior_year_to_date",
    )


def seasonal_index(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Divide each calendar month's mean sales by the average of those means within its series."""
    monthly_means = (
        panel.repartition(*keys)
        .groupBy(*keys, F.month("period_start").alias("cal_month"))
        .agg(count("*").alias("n_years"), avg("sales").alias("mean_sales"))
    )
    level = avg("mean_sales").over(Window.partitionBy(*keys))
    return monthly_means.withColumn("level", level).select(
        *keys,
        "cal_month",
        month_name(col("cal_month")).alias("month_name"),
        "n_years",
        "mean_sales",
        divide_if_positive(col("mean_sales"), col("level")).alias("seasonal_index"),
    )


def fill_gaps(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill missing months between each series' first and last month with zero sales."""
    month_index = to_month_index(col("period_start"))
    month_offset = col("ahead")
    next_month_index = lead(month_index).over(
        Window.partitionBy(*keys).orderBy("period_start")
    )
    return (
        panel.withColumn("gap", coalesce(next_month_index - month_index - 1, lit(0)))
        .withColumn("ahead", explode(sequence(lit(0), "gap")))
        .select(
            *keys,
            add_months("period_start", month_offset).alias("period_start"),
            when(month_offset == 0, col("sales")).otherwise(0.0).alias("sales"),
        )
    )


def seasonal_decomposition(
    panel: DataFrame, keys: Sequence[str] = BY_CATEGORY
) -> DataFrame:
    """Compute the classical additive decomposition into ``trend``, ``seasonal`` and ``remainder``.

    The trend is the centred 2 x 12 moving average. Seasonal effects sum to zero, and are null
    unless all twelve can be estimated for the series.
    """
    series_window = Window.partitionBy(*keys)
    ordered_window = series_window.orderBy("period_start")
    half_year = MONTHS_PER_YEAR // 2
    left_moving_avg = avg("sales").over(
        ordered_window.rowsBetween(-half_year, half_year - 1)
    )
    right_moving_avg = avg("sales").over(
        ordered_window.rowsBetween(1 - half_year, half_year)
    )
    has_full_window = (
        count("*").over(ordered_window.rowsBetween(-half_year, half_year))
        > MONTHS_PER_YEAR
    )

    detrended = col("sales") - col("trend")
    # After gap filling, the first twelve rows contain each calendar month exactly once.
    first_year_effect = when(col("month_no") <= MONTHS_PER_YEAR, col("effect"))
    seasonal = when(
        count(first_year_effect).over(series_window) == MONTHS_PER_YEAR,
        col("effect") - avg(first_year_effect).over(series_window),
    )
    return (
        fill_gaps(panel, keys)
        .withColumns(
            {
                "month_no": row_number().over(ordered_window),
                "trend": when(
                    has_full_window, (left_moving_avg + right_moving_avg) / 2
                ),
            }
        )
        .withColumn(
            "effect",
            avg(detrended).over(Window.partitionBy(*keys, F.month("period_start"))),
        )
        .select(*keys, "period_start", "sales", "trend", seasonal.alias("seasonal"))
        .withColumn("remainder", detrended - col("seasonal"))
    )


def find_outlier_months(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the months whose total sales fall outside the box plot fences of their series."""
    sales = col("sales")
    histories = collect_series_histories(
        panel.withColumn("sales", round_for_comparison(sales)), keys
    )
    quartiles = {
        name: interpolate_quantile(col("ordered"), prob)
        for name, prob in QUARTILES.items()
    }
    return (
        with_columns_no_inline(histories, ordered=sort_array("history.sales"))
        .withColumns(quartiles)
        .withColumns(compute_fences())
        .select(*keys, inline("history"), "median", *FENCES)
        .where(is_outlier(sales))
        .withColumn("side", when(sales < col("low_fence"), "low").otherwise("high"))
    )


def seasonal_profiles(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' ``profile``: its share of sales per calendar month, starting in January.

    Series with fewer than twelve observed months or a non-positive total are excluded.
    """
    total = col("total")
    monthly_sums = [
        sum_or_zero(when(F.month("period_start") == cal_month, col("sales")))
        for cal_month in range(1, MONTHS_PER_YEAR + 1)
    ]
    return (
        panel.groupBy(*keys)
        .agg(
            count("*").alias("n_months"),
            F.sum("sales").alias("total"),
            array(*monthly_sums).alias("sums"),
        )
        .where((col("n_months") >= MONTHS_PER_YEAR) & (round_for_comparison(total) > 0))
        .select(
            *keys,
            transform("sums", lambda month_sum: month_sum / total).alias("profile"),
        )
    )
