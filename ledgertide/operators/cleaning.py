"""Standardize a loosely structured sales table into clean order lines."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collate,
    count,
    count_if,
    desc,
    first,
    get,
    inline,
    isnan,
    lit,
    struct,
    trim,
    try_to_date,
    when,
)
from pyspark.sql.types import StringType, StructField

from ledgertide.errors import MissingColumnError
from ledgertide.functions.dates import (
    is_date_type,
    is_year_month,
    looks_like_date,
    truncate_to_month,
    parse_date,
    parse_year_month,
)
from ledgertide.functions.loose_dates import (
    parse_normalized_date,
    normalize_date_text,
    clean_date_text,
)
from ledgertide.functions.numbers import (
    as_number,
    finite_or_null,
    is_finite,
    sum_or_zero,
)
from ledgertide.functions.text import named
from ledgertide.runtime import with_columns_no_inline

log = logging.getLogger(__name__)

# Known headers for each column role, in priority order. Matching is case-sensitive.
CATEGORY_NAMES = ("Category", "Cat", "Product Category", "ItemCategory", "Segment")
MEASURE_NAMES = ("Sales", "Qty", "Quantity", "Units", "Sales_Units", "sales")
DATE_NAMES = (
    "Year-Month",
    "YearMonth",
    "Year_Month",
    "Date",
    "Order Date",
    "OrderDate",
)

# Without a known header, a date column needs more than this percentage of date-like values.
DATE_LIKE_PERCENT = 30

# The ledger's month column is machine-generated, so it is parsed strictly.
LEDGER_MONTH = "year_month"
_LEDGER_DETAIL_COLUMNS = (
    "line_id",
    "order_ref",
    "store_id",
    "product_id",
    "quantity",
    "received_at",
)


@dataclass(frozen=True)
class SalesLayout:
    """Column mapping for a sales table. Columns left as None are auto-detected.

    Dates are parsed in any format, with ``day_first`` resolving ambiguous ones. A ``date_format``
    given as a Spark datetime pattern, such as ``dd.MM.yyyy``, restricts parsing to that format.
    """

    category: str | None = None
    measure: str | None = None
    date: str | None = None
    day_first: bool = False
    date_format: str | None = None


def clean_sales_lines(
    raw_df: DataFrame, layout: SalesLayout = SalesLayout()
) -> DataFrame:
    """Return the rows with a finite amount and a parseable month, using standard column names.

    The result has ``category`` (nullable), ``sales_amount`` and ``period_start``, plus the
    ledger's ids, quantity and arrival time if present. Supports streaming input, provided
    that the date column has a known name.
    """
    valid_amount_df = standardize_columns(raw_df, layout).where(
        is_finite(col("sales_amount"))
    )
    if LEDGER_MONTH in valid_amount_df.columns:
        month = col(LEDGER_MONTH)
        dated_df = valid_amount_df.where(is_year_month(month))
        return dated_df.withColumn("period_start", month.try_cast("date")).drop(
            LEDGER_MONTH
        )
    dated_df = _with_month(valid_amount_df, layout)
    return dated_df.where(col("period_start").isNotNull()).drop("raw_date")


def parse_sales_lines(
    raw_df: DataFrame, layout: SalesLayout = SalesLayout()
) -> DataFrame:
    """Parse like ``clean_sales_lines``, but keep invalid rows so that they can be counted.

    Invalid rows have a null ``period_start``, and a null ``sales_amount`` if the amount is invalid.
    """
    amount = col("sales_amount")
    df = standardize_columns(raw_df, layout).withColumn(
        "sales_amount", finite_or_null(amount)
    )
    if LEDGER_MONTH in df.columns:
        dated_df = df.withColumn("period_start", parse_year_month(col(LEDGER_MONTH)))
    else:
        dated_df = _with_month(df, layout)
    month = when(amount.isNotNull(), col("period_start"))
    dated_df = with_columns_no_inline(dated_df, _month=month).drop(
        "period_start", LEDGER_MONTH, "raw_date"
    )
    return dated_df.withColumnRenamed("_month", "period_start")


def log_cleaning_summary(counts_df: DataFrame) -> None:
    """Log ``parse_sales_lines`` row counts, from ``n_rows`` and ``n_measured`` by month."""
    valid_count = when(col("period_start").isNotNull(), col("n_rows"))
    agg_exprs = map(sum_or_zero, (col("n_rows"), col("n_measured"), valid_count))
    n_loaded, n_measured, n_valid = counts_df.agg(*agg_exprs).first()
    log.info(
        "%d of %d rows were left out: %d without a finite measure and %d without a readable date.",
        *(n_loaded - n_valid, n_loaded, n_loaded - n_measured, n_measured - n_valid),
    )
    log.info("%d rows are used.", n_valid)


def _with_month(df: DataFrame, layout: SalesLayout) -> DataFrame:
    """Add the month of ``raw_date``, using lenient parsing only if no standard format matches."""
    if is_date_type(df.schema["raw_date"].dataType):
        return df.withColumn("period_start", truncate_to_month(col("raw_date")))
    date_text = col("raw_date").cast("string")
    parsed_date = col("_day")
    if layout.date_format:
        return with_columns_no_inline(
            df,
            period_start=truncate_to_month(try_to_date(date_text, layout.date_format)),
        )
    df = with_columns_no_inline(df, _day=parse_date(date_text, layout.day_first))
    df = with_columns_no_inline(
        df, _bare=clean_date_text(when(parsed_date.isNull(), date_text))
    )
    df = with_columns_no_inline(df, _tidy=normalize_date_text(col("_bare")))
    month = truncate_to_month(
        coalesce(parsed_date, parse_normalized_date(col("_tidy"), layout.day_first))
    )
    return with_columns_no_inline(df, period_start=month).drop("_day", "_bare", "_tidy")


def standardize_columns(
    raw_df: DataFrame, layout: SalesLayout = SalesLayout()
) -> DataFrame:
    """Select ``category``, ``sales_amount``, the unparsed date and any ledger details for all rows.

    The date is named ``year_month`` if it is the ledger's month string, and ``raw_date`` otherwise.
    """
    # Select by position: Spark resolves names case-insensitively, but headers are case-sensitive.
    positional_df = raw_df.toDF(
        *[f"_{position}" for position in range(len(raw_df.columns))]
    )
    fields: dict[str, StructField] = {}
    for name, field in zip(raw_df.columns, positional_df.schema):
        fields.setdefault(name, field)

    category = fields[
        _resolve_required_column(
            fields, "category", layout.category, (*CATEGORY_NAMES, "category")
        )
    ]
    measure = fields[
        _resolve_required_column(
            fields, "measure", layout.measure, (*MEASURE_NAMES, "sales_amount")
        )
    ]
    amount = as_number(col(measure.name), measure.dataType)
    if isinstance(measure.dataType, StringType):
        positional_df = with_columns_no_inline(positional_df, _amount=amount)
        amount = col("_amount")

    date_names = (*DATE_NAMES, LEDGER_MONTH)
    if layout.date or any(name in fields for name in date_names):
        date = fields[_resolve_required_column(fields, "date", layout.date, date_names)]
    else:
        valid_amount_df = positional_df.where(amount.isNotNull() & ~isnan(amount))
        date = positional_df.schema[_detect_date_column(valid_amount_df)]
    source_names = [
        raw_df.columns[int(field.name[1:])] for field in (category, measure, date)
    ]
    log.info("The category is %r, the measure %r and the date %r.", *source_names)
    is_plain_text = isinstance(date.dataType, StringType) and not layout.date_format
    is_ledger_month = is_plain_text and date == fields.get(LEDGER_MONTH)

    return positional_df.select(
        *[
            col(fields[name].name).alias(name)
            for name in _LEDGER_DETAIL_COLUMNS
            if name in fields
        ],
        col(category.name).cast("string").alias("category"),
        amount.alias("sales_amount"),
        col(date.name).alias(LEDGER_MONTH if is_ledger_month else "raw_date"),
    )


def _resolve_required_column(
    fields: dict[str, StructField],
    role: str,
    override: str | None,
    known_names: Sequence[str],
) -> str:
    candidates = [override] if override else known_names
    matches = [name for name in candidates if name in fields]
    if not matches:
        raise MissingColumnError(
            f"The table has no {role} column; tried {', '.join(candidates)}."
        )
    return matches[0]


def is_mostly_dates(n_date_like: Column, n_rows: Column) -> Column:
    """Check whether the share of date-like values exceeds the threshold, in integer arithmetic."""
    return n_date_like * 100 > n_rows * DATE_LIKE_PERCENT


def profile_date_columns(df: DataFrame) -> DataFrame:
    """Count date-like values per string or date column and flag the columns above the threshold.

    The input is scanned once. ``column_no`` is the 1-based position among all input columns.
    ``is_chosen`` marks the leftmost qualifying column.
    """
    column_stats = [
        struct(
            lit(column_no),
            lit(field.name),
            count("*"),
            count_if(looks_like_date(named(field.name).cast("string"))),
        )
        for column_no, field in enumerate(df.schema, start=1)
        if isinstance(field.dataType, StringType) or is_date_type(field.dataType)
    ]
    stats_schema = (
        "column_no: int, column_name: string, n_rows: bigint, n_date_like: bigint"
    )
    qualifying = F.filter(
        "tallies", lambda stats: is_mostly_dates(stats.n_date_like, stats.n_rows)
    )
    return (
        df.agg(
            array(*column_stats).cast(f"array<struct<{stats_schema}>>").alias("tallies")
        )
        .select(inline("tallies"), get(qualifying, 0)["column_no"].alias("leftmost"))
        .withColumn("qualifies", is_mostly_dates(col("n_date_like"), col("n_rows")))
        .withColumn("is_chosen", col("column_no").eqNullSafe(col("leftmost")))
        .drop("leftmost")
    )


def _detect_date_column(df: DataFrame) -> int:
    """Return the 0-based index of the leftmost column that qualifies as a date column."""
    first_match = profile_date_columns(df).where("is_chosen").first()
    if first_match is None:
        raise MissingColumnError("The table has no date column, by name or by content.")
    return first_match.column_no - 1


def find_category_variants(lines_df: DataFrame) -> DataFrame:
    """Find categories that differ from a more frequent one only in case, padding or Unicode form.

    Each variant forms a separate series, so its sales are missing from its ``usual_spelling``.
    """
    variant_window = Window.partitionBy(collate(trim("category"), "UNICODE_CI"))
    canonical_name = first("category").over(
        variant_window.orderBy(desc("n_rows"), "category")
    )
    return (
        lines_df.where(col("category").isNotNull())
        .groupBy("category")
        .agg(count("*").alias("n_rows"), F.sum("sales_amount").alias("sales"))
        .select("category", canonical_name.alias("usual_spelling"), "n_rows", "sales")
        .where(col("category") != col("usual_spelling"))
    )


def year_month_violations(ledger_df: DataFrame) -> DataFrame:
    """Return each malformed ``year_month`` with its row count, first line id and affected sales."""
    is_valid = coalesce(is_year_month(col(LEDGER_MONTH)), lit(False))
    return (
        ledger_df.where(~is_valid)
        .groupBy(LEDGER_MONTH)
        .agg(
            count("*").alias("n_rows"),
            F.min("line_id").alias("first_line_id"),
            sum_or_zero(finite_or_null(col("sales_amount"))).alias("sales"),
        )
    )
