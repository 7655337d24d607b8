"""Helpers for starting streaming queries on the two exactly-once sinks that the jobs use."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgertide.sources.keyed_table import KeyedTable
from ledgertide.sources.loaded_table import IncrementalTable

# Spark only replays the last batch, so streaming tables do not need to retain every batch ID.
_RETAINED_LOAD_IDS = 10


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def _start_query(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Trigger a batch every ``interval`` (e.g. "1 minute"), or use ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def append_to_table(df: DataFrame, folder: str, interval: str | None) -> RunningStream:
    """Append to the Parquet table ``<folder>/table``, whose commit log hides unfinished batches."""
    path = f"{folder}/table"
    query = _start_query(
        df.writeStream.format("parquet").option("path", path), folder, interval
    )
    return RunningStream(
        query, lambda: df.sparkSession.read.schema(df.schema).parquet(path)
    )


def open_incremental_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition: Column | None = None,
) -> IncrementalTable:
    """Open an incremental table that is loaded by the micro-batches of a single stream."""
    return IncrementalTable(spark, path, schema, partition, _RETAINED_LOAD_IDS)


def open_keyed_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keys: Sequence[str],
    **layout: int,
) -> KeyedTable:
    """Open a keyed table for a single stream, suited to growing data with few changes per batch."""
    return KeyedTable(
        spark, path, schema, keys, remembered_loads=_RETAINED_LOAD_IDS, **layout
    )


def start_foreach_batch(
    df: DataFrame,
    folder: str,
    interval: str | None,
    batch_fn: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start an update-mode query that calls ``batch_fn(batch_df, batch_id)`` per micro-batch.

    After a failure Spark replays the last batch with the same ID, so ``batch_fn`` must use the
    batch ID as its load ID to keep writes idempotent.
    """
    return _start_query(
        df.writeStream.outputMode("update").foreachBatch(batch_fn), folder, interval
    )
