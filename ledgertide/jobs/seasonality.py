"""Build the seasonality report: the source tables for two line charts and two box plots."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType

from ledgertide.errors import MalformedMonthError
from ledgertide.functions.dates import is_year_month
from ledgertide.operators.calendar_profile import (
    BOX_SECTIONS,
    TOTAL_SECTIONS,
    aggregate_lines,
    seasonal_boxes,
    seasonal_totals,
)
from ledgertide.operators.cleaning import (
    SalesLayout,
    log_cleaning_summary,
    parse_sales_lines,
    standardize_columns,
)
from ledgertide.runtime import materialize, run_concurrently, store
from ledgertide.sources.csv import resolve_source
from ledgertide.sources.tables import write_table

log = logging.getLogger(__name__)


def seasonality_report(
    spark: SparkSession,
    sales: DataFrame | str,
    output: str,
    strict: bool = False,
    layout: SalesLayout = SalesLayout(),
) -> DataFrame:
    """Profile a sales table or CSV, write each section to ``<output>/<section>``, and return all.

    In ``strict`` mode, a month not formatted as ``yyyy-M`` or ``yyyy-MM`` raises an error. Otherwise
    rows without a parseable month or a finite amount are dropped, and their count is logged.
    The report takes three narrow scans and shuffles only counts and sums.
    """
    sales_df = resolve_source(spark, sales)
    if strict:
        _require_valid_months(sales_df, layout)
    parsed_df = parse_sales_lines(sales_df, layout).select(
        "category", "period_start", "sales_amount"
    )
    if isinstance(sales, str):
        # Persist CSV input so it is parsed only once; rescanning three table columns is cheap.
        parsed_df = store(parsed_df)
    aggregates = materialize(aggregate_lines(parsed_df))
    log_cleaning_summary(aggregates)

    is_valid = col("period_start").isNotNull()
    lines = parsed_df.where(is_valid)
    aggregates = aggregates.where(is_valid)
    totals = materialize(seasonal_totals(lines, tallies=aggregates))
    box_stats = materialize(seasonal_boxes(lines, tallies=aggregates))

    write_tasks = [
        partial(_write_section, totals, name, output) for name in TOTAL_SECTIONS
    ]
    write_tasks += [
        partial(_write_section, box_stats, name, output) for name in BOX_SECTIONS
    ]
    run_concurrently(spark, write_tasks)
    return totals.unionByName(box_stats, allowMissingColumns=True)


def _write_section(sections: DataFrame, name: str, output: str) -> None:
    section_df = sections.where(col("section") == name).drop("section")
    write_table(section_df.orderBy("series", "cal_month"), f"{output}/{name}")


def _require_valid_months(sales_df: DataFrame, layout: SalesLayout) -> None:
    standardized_df = standardize_columns(sales_df, layout)
    date_field = standardized_df.schema[-1]
    month = col(date_field.name)
    is_valid = (
        is_year_month(month)
        if isinstance(date_field.dataType, StringType)
        else month.isNotNull()
    )
    invalid_row = (
        standardized_df.where(~coalesce(is_valid, lit(False))).select(month).first()
    )
    if invalid_row is not None:
        raise MalformedMonthError(
            f"{invalid_row[0]!r} is not a month of the form yyyy-MM."
        )
