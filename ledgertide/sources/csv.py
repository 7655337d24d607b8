"""Read and write CSV tables with a common header, preserving string values on a round trip."""

import csv
import io
import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    from_csv,
    monotonically_increasing_id,
    struct,
    to_csv,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from ledgertide.errors import EmptyInputError, MalformedRecordError, MissingColumnError
from ledgertide.functions.text import (
    field_count,
    has_odd_quotes,
    inferred_type,
    missing_tokens,
    named,
    null_if_missing,
)
from ledgertide.runtime import make_run_path
from ledgertide.sources.csv_records import read_upload_folder
from ledgertide.sources.files import change_extensions, list_hidden_files, require_input
from ledgertide.sources.tables import write_table

log = logging.getLogger(__name__)

# Maximum number of records with extra fields to list in a message; the report table has them all.
MAX_REPORTED_RECORDS = 5

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# With the default (empty) nullValue, Spark would also read a quoted empty string as null.
_CSV_READ_OPTIONS = _CSV_OPTIONS | {"nullValue": "\0"}

_SPARK_TYPES = {
    "empty": "double",
    "integer": "bigint",
    "double": "double",
    "boolean": "boolean",
    "string": "string",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header. Never overwrites an existing path."""
    df.write.options(**_CSV_OPTIONS).csv(path, header=True)


def write_wide_csv(df: DataFrame, extra_names: Sequence[str], path: str) -> None:
    """Write CSV like ``write_csv``, where the last column holds pre-serialized extra fields.

    Each extra field is prefixed with a comma. Packing them into one string column avoids Spark's
    slow query planning for thousands of columns.
    """
    *names, packed_col = df.columns
    if not extra_names:
        write_csv(df.drop(packed_col), path)
        return
    header = io.StringIO()
    csv.writer(header).writerow([*names, *extra_names])
    record = concat(to_csv(struct(*map(named, names)), _CSV_OPTIONS), packed_col)
    # The low 33 bits of this id are the row index within a partition; each partition is one file.
    is_first_row = monotonically_increasing_id() % 2**33 == 0
    header_line = when(is_first_row, header.getvalue().removesuffix("\r\n"))
    df.select(concat_ws("\n", header_line, record)).write.text(path)
    change_extensions(df.sparkSession, path, ".txt", ".csv")


def read_csv(
    spark: SparkSession,
    path: str,
    verbatim: Collection[str] | bool = (),
    keep_order: bool = True,
    skip_wide: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, with all columns as strings.

    Missing-value tokens become null except in the ``verbatim`` columns (True means all columns).
    Unnamed columns become ``Unnamed: <position>``, and duplicate names get the suffixes ``.1``,
    ``.2`` and so on. A record with more fields than the header is never truncated: it raises
    ``MalformedRecordError``, or is skipped and reported if ``skip_wide`` is set.

    An initial scan checks for such records and for multiline fields. Large files are split across
    tasks either way, but if any are found, ``keep_order`` requires a sort.
    """
    lines = spark.read.text(require_input(spark, path))
    line = col("value")
    if hidden_files := list_hidden_files(spark, path):
        log.warning(
            "These files are not read, as Spark hides such names: %s.",
            ", ".join(hidden_files),
        )
    first_line = lines.where(trim(line) != "").first()
    header = _parse_header(first_line and first_line.value, path)
    if lines.where(has_odd_quotes(line) | (field_count(line) > len(header))).isEmpty():
        df = _read_lines(spark, path, header)
    else:
        df = _read_records(spark, path, keep_order, skip_wide)
    if verbatim is True:
        return df

    tokens = missing_tokens()
    columns = [
        (
            positional_name
            if name in (verbatim or ())
            else null_if_missing(col(positional_name), tokens)
        )
        for name, positional_name in zip(df.columns, _make_positional_names(df.columns))
    ]
    return numbered(df).select(*columns).toDF(*df.columns)


def _build_read_options(header: Sequence[str]) -> dict[str, str]:
    return _CSV_READ_OPTIONS | {"maxColumns": str(2 * len(header))}


def _read_lines(spark: SparkSession, path: str, header: Sequence[str]) -> DataFrame:
    # Spark validates each file's header, but only if the column names are usable as they are.
    has_valid_names = len({name.lower() for name in header} - {""}) == len(header)
    schema = _build_string_schema(
        header if has_valid_names else _make_positional_names(header)
    )
    reader = spark.read.options(
        **_build_read_options(header), header=True, enforceSchema=not has_valid_names
    )
    return reader.csv(path, schema).toDF(*_deduplicate_column_names(header))


def _read_records(
    spark: SparkSession, path: str, keep_order: bool, skip_wide: bool
) -> DataFrame:
    files, records = read_upload_folder(spark, path)
    headers = files.select("header_line").dropna().distinct().take(2)
    if len(headers) > 1:
        raise MissingColumnError(
            f"The files at {path} do not all have the same header."
        )
    header = _parse_header(headers[0].header_line if headers else None, path)
    is_wide = field_count(col("line_text")) > len(header)
    _report_wide_records(records.where(is_wide).join(files, "file_id"), skip_wide)

    schema = _build_string_schema(_make_positional_names(header)).toDDL()
    fields = from_csv("line_text", schema, _build_read_options(header)).alias("fields")
    records = records.where((col("line_text") != "") & ~is_wide)
    if keep_order:
        records = records.orderBy("file_id", "line_no")
    return (
        records.select(fields)
        .select("fields.*")
        .toDF(*_deduplicate_column_names(header))
    )


def _report_wide_records(wide_records: DataFrame, skip_wide: bool) -> None:
    """Report records with extra fields by file and starting line number (the header is line 1)."""
    report_df = wide_records.select(
        "file_name", (col("line_no") + 1).alias("line"), "line_text"
    )
    examples = (
        report_df.drop("line_text")
        .orderBy("file_name", "line")
        .take(MAX_REPORTED_RECORDS)
    )
    if not examples:
        return
    locations = "; ".join(f"{file_name}, line {line}" for file_name, line in examples)
    if not skip_wide:
        raise MalformedRecordError(
            f"Records have more fields than the header: {locations}."
        )
    report_path = make_run_path(wide_records.sparkSession, "wide-records")
    n_wide = write_table(report_df, report_path).count()
    log.warning(
        "%d records wider than the header were skipped: %s. See %s.",
        n_wide,
        locations,
        report_path,
    )


def _parse_header(record: str | None, path: str) -> list[str]:
    if not record:
        raise EmptyInputError(f"The CSV at {path} has no header.")
    return next(csv.reader([record]))


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    names: list[str] = []
    for position, raw_name in enumerate(header):
        name = base = raw_name or f"Unnamed: {position}"
        suffix = 0
        while name in names:
            suffix += 1
            name = f"{base}.{suffix}"
        names.append(name)
    return names


def _make_positional_names(names: Sequence[str]) -> list[str]:
    return [f"_{position}" for position in range(len(names))]


def numbered(df: DataFrame) -> DataFrame:
    """Rename columns by position, since names that differ only in case are ambiguous in Spark."""
    return df.toDF(*_make_positional_names(df.columns))


def _build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def infer_column_casts(df: DataFrame, names: Collection[str]) -> dict[str, Column]:
    """Return expressions that cast the named string columns to their narrowest compatible types.

    Scans only those columns, in a single pass. The expressions apply to ``numbered(df)``.
    """
    tokens = missing_tokens()
    name_pairs = zip(df.columns, _make_positional_names(df.columns))
    columns = {
        name: null_if_missing(col(alias), tokens)
        for name, alias in name_pairs
        if name in names
    }
    dtypes = (
        numbered(df).agg(*map(inferred_type, columns.values())).first()
        if columns
        else ()
    )
    return {
        name: columns[name].try_cast(_SPARK_TYPES[dtype])
        for name, dtype in zip(columns, dtypes)
    }


def with_inferred_types(df: DataFrame, keep_as_text: Collection[str] = ()) -> DataFrame:
    """Cast each column of an all-string DataFrame to the narrowest type that fits its values."""
    casts = infer_column_casts(df, set(df.columns).difference(keep_as_text))
    columns = [
        casts.get(*name_pair)
        for name_pair in zip(df.columns, _make_positional_names(df.columns))
    ]
    return numbered(df).select(*columns).toDF(*df.columns)


def resolve_source(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Return a DataFrame as is, or read a sales CSV as unordered strings, skipping wide records."""
    if isinstance(source, DataFrame):
        return source
    return read_csv(spark, source, keep_order=False, skip_wide=True)
