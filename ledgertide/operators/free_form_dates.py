"""Parsing of free-form dates, with day/month order inferred by majority vote."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    regexp_extract,
    when,
)

from ledgertide.functions.dates import truncate_to_month
from ledgertide.functions.loose_dates import (
    UNAMBIGUOUS_FORMATS,
    DAY_FIRST,
    MONTH_FIRST,
    SEPARATOR,
    normalize_date_text,
    clean_date_text,
)
from ledgertide.operators.joins import lookup_join
from ledgertide.runtime import with_columns_no_inline, store


def with_free_form_dates(
    entries: DataFrame, date_col: str = "order_date", author_col: str = "store_id"
) -> DataFrame:
    """Add ``sale_date``, ``period_start``, ``date_form`` and ``decided_by``; null if unparseable.

    An ambiguous date such as 3/4/2021 is resolved by the first rule that applies, which is recorded
    in ``decided_by``:

    1. ``author``: the majority order of the author's unambiguous dates with the same separator.
    2. ``table``: the majority order for that separator across all authors.
    3. ``custom``: day-first for dot-separated dates and month-first otherwise, by convention.

    For unambiguous dates, ``decided_by`` is ``text``.
    """
    candidates = store(_parse_date_candidates(entries, date_col, author_col))
    month_first = col("_month_first")
    day_first = col("_day_first")
    author_vote = when(col(author_col).isNotNull(), col("_author_vote"))
    table_vote = col("_table_vote")
    sale_date = col("sale_date")

    use_day_first = (
        when(author_vote != 0, author_vote > 0)
        .when(table_vote != 0, table_vote > 0)
        .otherwise(col("_separator") == ".")
    )
    resolved_date = coalesce(
        "_certain", when(use_day_first, day_first), month_first, day_first
    )
    date_format = (
        when(col("_certain").isNotNull(), col("_certain_form"))
        .when(sale_date == month_first, MONTH_FIRST.name)
        .when(sale_date == day_first, DAY_FIRST.name)
    )
    decided_by = (
        when(sale_date.isNull(), None)
        .when(coalesce(month_first == day_first, lit(True)), "text")
        .when(author_vote != 0, "author")
        .when(table_vote != 0, "table")
        .otherwise("custom")
    )
    return (
        lookup_join(
            candidates, _count_day_first_votes(candidates), ["_author", "_separator"]
        )
        .withColumn("sale_date", resolved_date)
        .select(
            *entries.columns,
            sale_date,
            truncate_to_month(sale_date).alias("period_start"),
            date_format.alias("date_form"),
            decided_by.alias("decided_by"),
        )
    )


def _parse_date_candidates(
    entries: DataFrame, date_col: str, author_col: str
) -> DataFrame:
    """Add candidate dates parsed with the unambiguous, month-first and day-first formats."""
    cleaned = col("_bare")
    normalized = col("_tidy")
    df = with_columns_no_inline(
        entries, _bare=clean_date_text(coalesce(col(date_col), lit("")))
    )
    df = with_columns_no_inline(df, _tidy=normalize_date_text(cleaned))
    df = with_columns_no_inline(
        df, _certain=coalesce(*[fmt.read(normalized) for fmt in UNAMBIGUOUS_FORMATS])
    )
    format_names = [when(fmt.fits(normalized), fmt.name) for fmt in UNAMBIGUOUS_FORMATS]
    return df.select(
        *entries.columns,
        coalesce(col(author_col).cast("string"), lit("")).alias("_author"),
        regexp_extract(cleaned, SEPARATOR, 0).alias("_separator"),
        "_certain",
        coalesce(*format_names).alias("_certain_form"),
        MONTH_FIRST.read(normalized).alias("_month_first"),
        DAY_FIRST.read(normalized).alias("_day_first"),
    )


def _count_day_first_votes(candidates: DataFrame) -> DataFrame:
    """Count day-first minus month-first dates for each separator, per author and table-wide."""
    author_votes = candidates.groupBy("_author", "_separator").agg(
        (count("_day_first") - count("_month_first")).alias("_author_vote")
    )
    # Safe to broadcast: at most six rows (five possible separators, or none).
    table_votes = author_votes.groupBy("_separator").agg(
        F.sum("_author_vote").alias("_table_vote")
    )
    return author_votes.join(broadcast(table_votes), "_separator")
