"""Helpers for the Python code that runs inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes to bound Python worker memory."""
    spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a bounded batch size."""
    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Split batches at row boundaries so each holds about ``target_bytes`` of ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        _, starts = np.unique(
            (np.cumsum(lengths) - lengths) // target_bytes, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
