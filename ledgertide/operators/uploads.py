"""Parse CSV uploads with different headers in a single query plan.

``files`` has one row per upload (``file_id``, ``header_line``, ``day_first``) and ``lines`` one
per raw record (``file_id``, ``line_no``, ``line_text``). Headers are treated as data rather than
schemas, so the plan is independent of the file count and large files are split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    size,
    when,
)

from ledgertide.functions.dates import (
    DATE_FORMATS,
    DAY_FIRST_FORMAT,
    looks_like_date,
    truncate_to_month,
    parse_date,
)
from ledgertide.functions.numbers import is_finite, is_number, parse_number
from ledgertide.functions.text import (
    category_label,
    inferred_type,
    missing_tokens,
    null_if_missing,
    split_record,
)
from ledgertide.operators.cleaning import (
    CATEGORY_NAMES,
    DATE_NAMES,
    MEASURE_NAMES,
    is_mostly_dates,
)
from ledgertide.operators.joins import lookup_join
from ledgertide.runtime import with_columns_no_inline

_COLUMN_NAMES_BY_ROLE = {
    "category": CATEGORY_NAMES,
    "sales": MEASURE_NAMES,
    "date": DATE_NAMES,
}
_FEATURE_TYPES = ("integer", "double", "boolean")


def with_headers(files: DataFrame) -> DataFrame:
    """Add ``header``, the array of column names; null if the file has no usable header."""
    return with_columns_no_inline(files, header=split_record(col("header_line"))).drop(
        "header_line"
    )


def parse_valid_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the given files' well-formed records with parsed ``fields`` and file metadata."""
    valid_headers = headers.where(col("header").isNotNull())
    records = _with_fields(lookup_join(lines, valid_headers, ["file_id"]))
    return records.where(array_size("fields") <= size("header")).drop("line_text")


def _with_fields(lines: DataFrame) -> DataFrame:
    return with_columns_no_inline(lines, fields=split_record(col("line_text")))


def _field_at(position: Column) -> Column:
    """Return the field at a 0-based position, or null if it is missing or out of range."""
    return null_if_missing(get("fields", position), missing_tokens())


def malformed_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the file ID, line number, reason (``problem``) and text of each rejected line."""
    headers = with_headers(files).select(
        "file_id", "header", lit(True).alias("has_file")
    )
    reject_reason = (
        when(col("has_file").isNull(), "no_file")
        .when(col("header").isNull(), "no_header")
        .when(col("line_text") == "", "empty")
        .when(col("fields").isNull(), "wrongly_quoted")
        .when(size("fields") > size("header"), "too_wide")
    )
    return (
        _with_fields(lookup_join(lines, headers, ["file_id"], "left"))
        .select("file_id", "line_no", reject_reason.alias("problem"), "line_text")
        .where(col("problem").isNotNull())
    )


def explode_cells(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Explode each valid record into one row per header column, with its name and ``cell``."""
    position = col("position")
    return (
        parse_valid_records(lines, with_headers(files))
        .select("*", posexplode("header").alias("position", "column_name"))
        .select(
            "file_id",
            "line_no",
            (position + 1).alias("column_no"),
            "column_name",
            _field_at(position).alias("cell"),
        )
    )


def infer_column_types(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the missing value count, inferred type and feature eligibility per file and column."""
    # Add placeholder rows with a null line number so that files without records are listed too.
    header_columns = (
        with_headers(files)
        .select("file_id", posexplode("header").alias("position", "column_name"))
        .select("file_id", (col("position") + 1).alias("column_no"), "column_name")
    )
    return (
        explode_cells(files, lines)
        .unionByName(header_columns, allowMissingColumns=True)
        .groupBy("file_id", "column_no", "column_name")
        .agg(
            count("line_no").alias("n_rows"),
            (count("line_no") - count("cell")).alias("n_missing"),
            inferred_type(col("cell")).alias("inferred_type"),
        )
        .withColumn("is_feature", col("inferred_type").isin(*_FEATURE_TYPES))
    )


def detect_layouts_by_name(files: DataFrame) -> DataFrame:
    """Add ``header`` and name-matched positions ``category_at``, ``sales_at`` and ``date_at``."""
    positions = {
        f"{role}_at": _find_header_position(names)
        for role, names in _COLUMN_NAMES_BY_ROLE.items()
    }
    return with_columns_no_inline(with_headers(files), **positions)


def _find_header_position(candidate_names: Sequence[str]) -> Column:
    best_match = get(array_intersect(lit(list(candidate_names)), "header"), 0)
    return (array_position("header", best_match) - 1).cast("int")


def resolve_layouts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Apply ``detect_layouts_by_name``, inferring the date column from content if no name matches.

    Also adds the selected column names, ``date_found_by`` and a ``status`` that reports a missing
    header or required column.
    """
    layouts = detect_layouts_by_name(files)
    position_by_name = col("date_at")
    position_by_content = col("content_at")
    layouts_without_date = layouts.where(
        position_by_name.isNull() & col("sales_at").isNotNull()
    )
    inferred_positions = (
        parse_valid_records(lines, layouts_without_date)
        .where(is_number(_field_at(col("sales_at"))))
        .select(
            "file_id", "fields", posexplode("header").alias("position", "column_name")
        )
        .groupBy("file_id", "position")
        .agg(
            is_mostly_dates(
                count_if(looks_like_date(get("fields", "position"))), count("*")
            ).alias("qualifies")
        )
        .where("qualifies")
        .groupBy("file_id")
        .agg(F.min("position").alias("content_at"))
    )
    status = when(col("header").isNull(), "no_header")
    for role in _COLUMN_NAMES_BY_ROLE:
        status = status.when(col(f"{role}_at").isNull(), f"no_{role}")
    detection_method = when(position_by_name.isNotNull(), "name").when(
        position_by_content.isNotNull(), "content"
    )
    return (
        layouts.join(inferred_positions, "file_id", "left")
        .withColumns(
            {
                "date_at": coalesce(position_by_name, position_by_content),
                "date_found_by": detection_method,
            }
        )
        .withColumns(
            {
                f"{role}_column": get("header", f"{role}_at")
                for role in _COLUMN_NAMES_BY_ROLE
            }
        )
        .withColumn("status", status.otherwise("ok"))
        .drop("content_at")
    )


def _filter_complete_layouts(layouts: DataFrame) -> DataFrame:
    return layouts.dropna(subset=[f"{role}_at" for role in _COLUMN_NAMES_BY_ROLE])


def _extract_role_fields(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Extract category, sales and date fields from valid records of files that have all three."""
    role_fields = {
        f"{role}_text": _field_at(col(f"{role}_at")) for role in _COLUMN_NAMES_BY_ROLE
    }
    return with_columns_no_inline(
        parse_valid_records(lines, _filter_complete_layouts(layouts)), **role_fields
    )


def parse_upload_sales(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse records with a finite amount and a valid date into order lines. Supports streaming."""
    parsed = with_columns_no_inline(
        _extract_role_fields(lines, layouts),
        sales_amount=parse_number(col("sales_text")),
        sale_date=parse_date(col("date_text"), col("day_first")),
    )
    return parsed.where(
        is_finite(col("sales_amount")) & col("sale_date").isNotNull()
    ).select(
        "file_id",
        "line_no",
        category_label(col("category_text")).alias("category"),
        "sale_date",
        truncate_to_month(col("sale_date")).alias("period_start"),
        "sales_amount",
    )


def classify_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the ``file_id`` and validation outcome (``fate``) of each line.

    The outcome is the first that applies of ``skipped`` (malformed), ``bad_sales``, ``bad_date``
    and ``used``. ``category`` and ``period_start`` are populated only for ``used`` lines.
    """
    records = _with_fields(lookup_join(lines, layouts, ["file_id"]))
    extracted = with_columns_no_inline(
        records,
        **{
            f"{role}_text": _field_at(col(f"{role}_at"))
            for role in _COLUMN_NAMES_BY_ROLE
        },
    )
    parsed = with_columns_no_inline(
        extracted, sale_date=parse_date(col("date_text"), col("day_first"))
    )
    is_well_formed = array_size("fields") <= array_size("header")
    outcome_if_valid_sales = when(col("sale_date").isNull(), "bad_date").otherwise(
        "used"
    )
    outcome_if_well_formed = when(
        is_finite(parse_number(col("sales_text"))), outcome_if_valid_sales
    )
    outcome = when(
        is_well_formed, outcome_if_well_formed.otherwise("bad_sales")
    ).otherwise("skipped")
    is_used = col("fate") == "used"
    return parsed.withColumn("fate", outcome).select(
        "file_id",
        "fate",
        when(is_used, category_label(col("category_text"))).alias("category"),
        when(is_used, truncate_to_month(col("sale_date"))).alias("period_start"),
    )


def detect_date_formats(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Detect the format of each file's first parseable date and count matches and mismatches.

    ``format_no`` is a 1-based index into ``DATE_FORMATS``. Matches are counted for all formats at
    once, so records are scanned only once and only partial aggregates are shuffled.
    """
    format_columns = {
        f"reads_{format_no}": fmt for format_no, fmt in enumerate(DATE_FORMATS, start=1)
    }
    records = with_columns_no_inline(
        _extract_role_fields(lines, layouts).where(is_number(col("sales_text"))),
        **{
            name: fmt.read(col("date_text")).isNotNull()
            for name, fmt in format_columns.items()
        },
    )
    day_first_no = DATE_FORMATS.index(DAY_FIRST_FORMAT) + 1
    matched_format = when(col("day_first") & col(f"reads_{day_first_no}"), day_first_no)
    for format_no, name in enumerate(format_columns, start=1):
        matched_format = matched_format.when(col(name), format_no)

    record_format = col("form")
    format_counts = (
        records.select(
            "file_id", "line_no", matched_format.alias("form"), *format_columns
        )
        .unionByName(
            _filter_complete_layouts(layouts).select("file_id"),
            allowMissingColumns=True,
        )
        .groupBy("file_id")
        .agg(
            min_by(
                record_format, when(record_format.isNotNull(), col("line_no"))
            ).alias("format_no"),
            array(*[count_if(name) for name in format_columns]).alias("n_read_by"),
            count(record_format).alias("n_readable"),
            count("line_no").alias("n_records"),
        )
    )
    n_matching = coalesce(get("n_read_by", col("format_no") - 1), lit(0))
    return format_counts.select(
        "file_id",
        "format_no",
        n_matching.alias("n_matching"),
        (col("n_readable") - n_matching).alias("n_other_form"),
        (col("n_records") - col("n_readable")).alias("n_unreadable"),
    )
