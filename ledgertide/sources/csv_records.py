"""Read CSV files as raw records, to support differing headers and multiline fields.

Spark's CSV reader expects the same header in all files, and reads a file with multiline fields
in a single task. This module reads files as text instead, so large files are split across tasks.
Only the lines of multiline records are shuffled for reassembly.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgertide.functions.text import CSV_FIELD, QUOTED_TEXT, has_odd_quotes
from ledgertide.operators.joins import lookup_join
from ledgertide.operators.ordering import with_running_totals
from ledgertide.runtime import store
from ledgertide.sources.files import require_input

# A line that ends inside a quoted field, and a line that starts inside one and ends its record.
_MULTILINE_START_PATTERN = rf'^(?:{CSV_FIELD},)*+"{QUOTED_TEXT}\z'
_MULTILINE_END_PATTERN = rf'^{QUOTED_TEXT}"(?:,{CSV_FIELD})*+\r?\z'


def read_upload_folder(
    spark: SparkSession, folder: str, day_first: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read a directory or file into the ``files`` and ``lines`` tables for ``operators.uploads``.

    ``file_id`` is a hash of the file path and ``line_no`` is the record's starting line number,
    with the header as line 0.
    """
    raw_df = spark.read.text(require_input(spark, folder), lineSep="\n")
    records = _assemble_records(_add_line_numbers(raw_df))
    headers = records.where(col("line_no") == 0).select(
        "file_id", col("line_text").alias("header_line")
    )

    # Empty files produce no rows, so they only appear in the scan's input file listing.
    file_names = pa.array(raw_df.inputFiles(), pa.string())
    listing = spark.createDataFrame(pa.table({"file_name": file_names}))
    files = listing.select(
        _hash_file_path("file_name"), "file_name", lit(day_first).alias("day_first")
    )
    return files.join(headers, "file_id", "left"), records.where(col("line_no") > 0)


def _hash_file_path(path_column: str) -> Column:
    """Hash a path, normalizing ``file:///a`` to ``file:/a`` because Spark emits both forms."""
    return xxhash64(replace(path_column, lit(":///"), lit(":/"))).alias("file_id")


def _add_line_numbers(raw_df: DataFrame) -> DataFrame:
    """Return each line's ``text`` and ``line_no``: its index in its block plus the block offset."""
    lines = store(
        raw_df.select(
            _hash_file_path("_metadata.file_path"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("text"),
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("block")
    )
    blocks = (
        lines.groupBy("file_id", "block")
        .agg(count("*").alias("n_lines"), F.min("serial").alias("first_serial"))
        .withColumn("shift", cumulative_lines - col("n_lines") - col("first_serial"))
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return lookup_join(lines, blocks, ["file_id", "block"]).select(
        "file_id", line_no, "text"
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Return one row per record, numbered by its first line, with a trailing CR removed."""
    line_mapping = _find_multiline_records(lines).select(
        "file_id",
        "first_line",
        explode(sequence("first_line", "last_line")).alias("line_no"),
    )
    joined = lookup_join(lines, line_mapping, ["file_id", "line_no"], "left")

    is_multiline = col("first_line").isNotNull()
    parts = sort_array(collect_list(struct("line_no", "text")))["text"]
    reassembled = (
        joined.where(is_multiline)
        .groupBy("file_id", "first_line")
        .agg(array_join(parts, "\n"))
    )
    records = (
        joined.where(~is_multiline)
        .select("file_id", "line_no", "text")
        .union(store(reassembled))
    )
    text = col("text")
    line_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return records.select("file_id", "line_no", line_text.alias("line_text"))


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the ``first_line`` and ``last_line`` of each multiline record.

    Only a line with an odd number of quotes can start or end such a record. A line that opens a
    field is paired with the next candidate if that one closes it. Unpaired lines remain separate
    malformed records, so an unmatched quote cannot consume the rest of the file.
    """
    text = col("text")
    opens_field = text.rlike(_MULTILINE_START_PATTERN)
    closes_field = text.rlike(_MULTILINE_END_PATTERN)
    candidates = lines.where(has_odd_quotes(text)).select(
        "file_id",
        "line_no",
        closes_field.alias("closes"),
        lit(1).alias("odd"),
        opens_field.cast("int").alias("opens"),
        (~(opens_field & closes_field)).cast("int").alias("clear"),
    )
    # Ambiguous lines alternate between start and end, counting from the last unambiguous line.
    candidates = with_running_totals(
        candidates, ["file_id"], ["line_no"], ["odd", "clear"]
    )
    candidates = with_running_totals(
        candidates, ["file_id", "clear_running"], ["line_no"], ["opens"]
    )
    is_start = col("opens_running") % 2 == 1
    candidate_no = col("odd_running")

    starts = candidates.where(is_start).select(
        "file_id", candidate_no.alias("start_no"), col("line_no").alias("first_line")
    )
    ends = candidates.where(col("closes") & ~is_start).select(
        "file_id",
        (candidate_no - 1).alias("start_no"),
        col("line_no").alias("last_line"),
    )
    return starts.join(ends, ["file_id", "start_no"])
