"""Totals, box plot statistics and outliers of order lines by calendar month, across years.

Results are keyed by ``section``, ``series`` and ``cal_month``. A section holds the data for one
chart, and a series is one of its lines or colours. Sections requested together share their
scans. Order lines with a null category are excluded from the per-category series.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    month,
    stack,
    year,
)

from ledgertide.functions.boxplot import FENCES, is_outlier
from ledgertide.functions.dates import month_name
from ledgertide.operators.joins import lookup_join
from ledgertide.operators.quantiles import value_bucket, box_fences, box_stats
from ledgertide.runtime import materialize

YEAR_TOTAL = "year_total"
CATEGORY_TOTAL = "category_total"
MONTH_BOX = "month_box"
CATEGORY_BOX = "category_box"
TOTAL_SECTIONS = (YEAR_TOTAL, CATEGORY_TOTAL)
BOX_SECTIONS = (MONTH_BOX, CATEGORY_BOX)
SECTION_KEYS = ("section", "series", "cal_month")


def aggregate_lines(lines_df: DataFrame, by_band: bool = True) -> DataFrame:
    """Aggregate ``n_rows``, ``n_measured`` and ``sales`` by category, month and amount bucket.

    A single scan provides all totals and the first quartile pass for both box plot sections.
    """
    amount = col("sales_amount")
    bucket_cols = [value_bucket(amount)] if by_band else []
    return lines_df.groupBy("category", "period_start", *bucket_cols).agg(
        count("*").alias("n_rows"),
        count(amount).alias("n_measured"),
        F.sum(amount).alias("sales"),
    )


def seasonal_totals(
    lines_df: DataFrame,
    sections: Sequence[str] = TOTAL_SECTIONS,
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Sum ``n_rows`` and ``sales`` per calendar month, by year and by category."""
    if tallies is None:
        tallies = aggregate_lines(lines_df, by_band=False)
    totals_df = (
        _explode_sections(tallies, sections, ["n_rows", "sales"])
        .groupBy(*SECTION_KEYS)
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("sales").alias("sales"))
    )
    return _with_month_names(totals_df)


def seasonal_boxes(
    lines_df: DataFrame,
    sections: Sequence[str] = BOX_SECTIONS,
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Compute exact box plot stats of line amounts per calendar month, overall and by category."""
    amounts_df = _explode_sections(lines_df, sections, ["sales_amount"])
    buckets_df = _section_bucket_counts(
        aggregate_lines(lines_df) if tallies is None else tallies, sections
    )
    return _with_month_names(
        box_stats(amounts_df, SECTION_KEYS, "sales_amount", buckets_df)
    )


def _section_bucket_counts(tallies: DataFrame, sections: Sequence[str]) -> DataFrame:
    counts_df = _explode_sections(tallies, sections, ["band", "n_rows"])
    return counts_df.groupBy(*SECTION_KEYS, "band").agg(F.sum("n_rows").alias("n_band"))


def box_outliers(lines_df: DataFrame) -> DataFrame:
    """Return order lines outside their calendar month's exact fences, overall or by category."""
    amounts_df = _explode_sections(lines_df, BOX_SECTIONS, ["sales_amount"])
    buckets_df = _section_bucket_counts(aggregate_lines(lines_df), BOX_SECTIONS)
    fences_df = materialize(
        box_fences(amounts_df, SECTION_KEYS, "sales_amount", buckets_df)
    )
    month_fences_df = fences_df.where(col("section") == MONTH_BOX).select(
        "cal_month", *FENCES
    )
    category_fences_df = fences_df.where(col("section") == CATEGORY_BOX).select(
        col("series").alias("category"), "cal_month", *FENCES
    )

    amount = col("sales_amount")
    month_flagged_df = (
        lines_df.select(
            "line_id", "category", month("period_start").alias("cal_month"), amount
        )
        .join(broadcast(month_fences_df), "cal_month")
        .withColumn("month_outlier", is_outlier(amount))
        .drop(*FENCES)
    )
    return (
        lookup_join(
            month_flagged_df, category_fences_df, ["category", "cal_month"], "left"
        )
        .withColumn("category_outlier", coalesce(is_outlier(amount), lit(False)))
        .where(col("month_outlier") | col("category_outlier"))
        .select(
            "line_id",
            "category",
            "cal_month",
            amount,
            "month_outlier",
            "category_outlier",
        )
    )


def _explode_sections(
    df: DataFrame, sections: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Emit each row's ``value_cols`` once per section, with that section's keys."""
    series_by_section = {
        YEAR_TOTAL: year("period_start").cast("string"),
        CATEGORY_TOTAL: col("category"),
        MONTH_BOX: lit("all"),
        CATEGORY_BOX: col("category"),
    }
    stack_args = [
        expr for name in sections for expr in (lit(name), series_by_section[name])
    ]
    return df.select(
        stack(lit(len(sections)), *stack_args).alias("section", "series"),
        month("period_start").alias("cal_month"),
        *value_cols,
    ).where(col("series").isNotNull())


def _with_month_names(df: DataFrame) -> DataFrame:
    value_cols = [name for name in df.columns if name not in SECTION_KEYS]
    return df.select(
        *SECTION_KEYS, month_name(col("cal_month")).alias("month_name"), *value_cols
    )
