"""Aggregate monthly sales from a feed with duplicate and corrected lines.

Retracting a line requires its previous version, however old. That state grows with the feed, so
it is kept in a Parquet table rather than the streaming state store. Each micro-batch writes only
new or superseding versions, and reads only the id blocks that contain its lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ledgertide.operators.panel import BY_CATEGORY, clean_series_keys
from ledgertide.runtime import SHUFFLE_CLEANUP_KEY, materialize, session_setting
from ledgertide.streaming.postings import AGGREGATE_STATE_SCHEMA, apply_deltas, postings
from ledgertide.streaming.runner import (
    RunningStream,
    start_foreach_batch,
    open_incremental_table,
    open_keyed_table,
)

# Line ids are mostly increasing, so each micro-batch spans only a few blocks.
IDS_PER_BLOCK = 2**20
JOURNAL_PARTITIONS = 1024

# A line's versions are ordered by these columns; the greatest takes precedence.
_PRECEDENCE_COLS = ("received_at", "sales_amount", "period_start", "category")
_MONTH_KEYS = (*BY_CATEGORY, "period_start")
_LINE_KEYS = ["line_id"]


def keep_corrected_panel(
    lines: DataFrame,
    folder: str,
    every: str | None = None,
    ids_per_block: int = IDS_PER_BLOCK,
) -> RunningStream:
    """Maintain sales and line counts per category and month, using each line's latest version.

    ``ids_per_block`` controls the journal's partitioning and must stay the same across restarts.
    """
    spark = lines.sparkSession
    version = struct(*_PRECEDENCE_COLS).alias("version")
    versions = clean_series_keys(lines, BY_CATEGORY).select("line_id", version)
    journal_schema = versions.withColumn("replaced", col("version")).schema.add(
        "batch_id", "long"
    )
    partitioning = {"ids_per_block": ids_per_block, "n_partitions": JOURNAL_PARTITIONS}
    journal = open_keyed_table(
        spark, f"{folder}/journal", journal_schema, _LINE_KEYS, **partitioning
    )
    totals_schema = (
        f"category string, period_start date, sales double, {AGGREGATE_STATE_SCHEMA}"
    )
    totals = open_incremental_table(spark, f"{folder}/table", totals_schema)

    def merge_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
        return apply_deltas(existing, deltas, _MONTH_KEYS).withColumnRenamed(
            "total", "sales"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing = journal.matching(batch_df, _LINE_KEYS)
        if journal.has_load(batch_id):
            # A replayed batch would detect no changes, so read them back from the journal.
            changes = existing.where(col("batch_id") == batch_id)
        else:
            incoming = batch_df.groupBy("line_id").agg(
                F.max("version").alias("version")
            )
            # The upstream shuffle files are no longer needed once the changes are materialized.
            with session_setting(batch_df.sparkSession, SHUFFLE_CLEANUP_KEY, "true"):
                changes = materialize(_select_superseding_versions(incoming, existing))
            journal.upsert(
                batch_id, changes.withColumn("batch_id", lit(batch_id).cast("bigint"))
            )
        totals.merge(batch_id, _build_deltas(changes), merge_deltas)

    def read_result() -> DataFrame:
        return totals.read().select(
            *_MONTH_KEYS, "sales", col("n_posted").alias("n_lines")
        )

    return RunningStream(
        start_foreach_batch(versions, folder, every, process_batch), read_result
    )


def _select_superseding_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new or superseding line versions, each with the version it ``replaced``, if any."""
    current = existing.select("line_id", col("version").alias("replaced"))
    return incoming.join(current, _LINE_KEYS, "left").where(
        "replaced IS NULL OR version > replaced"
    )


def _build_deltas(changes: DataFrame) -> DataFrame:
    """Build deltas that add each new version and retract the version it replaced."""
    additions, retractions = (
        postings(changes.select(f"{name}.*"), _MONTH_KEYS, col("sales_amount"), sign)
        for name, sign in (("version", 1), ("replaced", -1))
    )
    return additions.union(retractions)
