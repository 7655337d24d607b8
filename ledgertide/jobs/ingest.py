"""Aggregate CSV uploads and manual entries into monthly sales, quarantining invalid input."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from ledgertide.operators.entries import validate_entries
from ledgertide.operators.panel import build_monthly_panel
from ledgertide.operators.run_report import training_run_report
from ledgertide.operators.uploads import (
    malformed_records,
    resolve_layouts,
    explode_cells,
    parse_upload_sales,
)
from ledgertide.runtime import run_concurrently, store
from ledgertide.sources.csv_records import read_upload_folder
from ledgertide.sources.files import list_hidden_files
from ledgertide.sources.tables import write_table

log = logging.getLogger(__name__)


def _quarantine_rows(df: DataFrame, description: str, path: str) -> None:
    n_rows = write_table(df, path).count()
    if n_rows:
        log.warning("%d %s were left out; see %s.", n_rows, description, path)


def scan_uploads(files: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    """The cells of all uploads. Lines that cannot be read go to ``<output>/malformed_records``."""
    _quarantine_rows(
        malformed_records(files, lines),
        "malformed records",
        f"{output}/malformed_records",
    )
    return explode_cells(files, lines)


def uploads_to_panel(
    files: DataFrame, lines: DataFrame, output: str, hidden_files: Sequence[str] = ()
) -> DataFrame:
    """Write monthly sales per file and category to ``<output>/panel``.

    Files without a header, category, measure or date are listed in ``<output>/skipped_files``,
    along with ``hidden_files``, which could not be read.
    """
    layouts = store(resolve_layouts(files, lines))
    skipped_df = layouts.where(col("status") != "ok").select(
        "file_id", "file_name", "status"
    )
    hidden_names = explode(lit(list(hidden_files)).cast("array<string>"))
    hidden_df = files.sparkSession.range(1).select(
        lit(None), hidden_names, lit("hidden_name")
    )
    skipped_df = skipped_df.union(hidden_df) if hidden_files else skipped_df
    panel = build_monthly_panel(
        parse_upload_sales(lines, layouts), ["file_id", "category"]
    )
    output_df, _ = run_concurrently(
        files.sparkSession,
        [
            lambda: write_table(panel, f"{output}/panel"),
            lambda: _quarantine_rows(skipped_df, "files", f"{output}/skipped_files"),
        ],
    )
    return output_df


def upload_folder_to_panel(
    spark: SparkSession, folder: str, output: str, day_first: bool = False
) -> DataFrame:
    """Run ``uploads_to_panel`` on a folder of CSVs; ``<output>/files`` maps file ids to names."""
    files, lines = read_upload_folder(spark, folder, day_first)
    files = write_table(files, f"{output}/files")
    return uploads_to_panel(files, lines, output, list_hidden_files(spark, folder))


def report_training_runs(files: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    """Write a training dry-run report for each upload to ``<output>/report``."""
    return write_table(training_run_report(files, lines), f"{output}/report")


def report_training_runs_at(
    spark: SparkSession, path: str, output: str, day_first: bool = False
) -> DataFrame:
    """Run ``report_training_runs`` on a CSV or folder; ``<output>/files`` maps ids to names."""
    files, lines = read_upload_folder(spark, path, day_first)
    return report_training_runs(write_table(files, f"{output}/files"), lines, output)


def entries_to_panel(
    entries: DataFrame, output: str, day_first: bool = False
) -> DataFrame:
    """Write monthly sales per segment to ``<output>/panel``.

    Invalid entries are quarantined in ``<output>/dropped_entries`` with their ``reason``.
    """
    validated_df = store(validate_entries(entries, day_first))
    is_valid = col("reason").isNull()
    rejected_df = validated_df.where(~is_valid).select(*entries.columns, "reason")
    output_df, _ = run_concurrently(
        entries.sparkSession,
        [
            lambda: write_table(
                build_monthly_panel(validated_df.where(is_valid)), f"{output}/panel"
            ),
            lambda: _quarantine_rows(
                rejected_df, "entries", f"{output}/dropped_entries"
            ),
        ],
    )
    return output_df
