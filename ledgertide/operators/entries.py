"""Parsing and validation of manually entered sales, where quantity and date are both strings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from ledgertide.functions.dates import DAY_FIRST_FORMAT, truncate_to_month, parse_date
from ledgertide.functions.numbers import finite_or_null, is_number, parse_number
from ledgertide.runtime import with_columns_no_inline


def with_sales(entries: DataFrame, column: str = "qty") -> DataFrame:
    """Keep entries where ``column`` is numeric, including infinity, and add it as ``sales``."""
    text = col(column)
    return entries.where(is_number(text)).withColumn("sales", text.try_cast("double"))


def with_dates(entries: DataFrame, column: str = "order_date") -> DataFrame:
    """Parse ``column`` as a date and drop entries that cannot be parsed.

    ``sale_date`` prefers month-first order and ``day_first_date`` day-first order; they differ only
    for ambiguous dates. ``period_start`` is ``sale_date`` truncated to the month.
    """
    text = col(column)
    sale_date = col("sale_date")
    return (
        with_columns_no_inline(entries, sale_date=parse_date(text))
        .where(sale_date.isNotNull())
        .withColumn("day_first_date", coalesce(DAY_FIRST_FORMAT.read(text), sale_date))
        .withColumn("period_start", truncate_to_month(sale_date))
    )


def validate_entries(entries: DataFrame, day_first: bool = False) -> DataFrame:
    """Convert all entries to order lines, adding a rejection ``reason`` that is null if valid.

    ``segment`` is used as the category. The reason is ``measure`` for an invalid quantity or
    ``date`` for an invalid date, with ``measure`` taking precedence.
    """
    parsed = with_columns_no_inline(
        entries,
        sales_amount=parse_number(col("qty")),
        period_start=truncate_to_month(parse_date(col("order_date"), day_first)),
    )
    reason = when(finite_or_null(col("sales_amount")).isNull(), "measure").when(
        col("period_start").isNull(), "date"
    )
    return parsed.withColumns({"category": col("segment"), "reason": reason})
