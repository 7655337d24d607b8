"""Storage for intermediate results and helpers that control Spark execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    count,
    inline,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ledgertide.errors import WorkspaceError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 4
# Small row groups limit writer buffer memory and let a file be split across tasks.
ROW_GROUP_BYTES = 16 * 2**20

T = TypeVar("T")


class MaterializedTable(NamedTuple):
    """A materialized table with its row count and estimated in-memory size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise WorkspaceError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="ledgertide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_run_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss.

    Use this for aggregates, or when partitioning and row order must be preserved.
    """
    get_shared_dir(rows.sparkSession)
    # toDF assigns new attribute IDs, avoiding ambiguity when the result is joined to its source.
    return rows.toDF(*rows.columns).checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared directory and read it back.

    Use this for results that grow with the input. Unlike a checkpoint, the table is compressed
    and supports column pruning and predicate pushdown. Reading it back truncates the lineage,
    so Spark is configured to clean up the upstream shuffle files immediately.
    """
    spark = rows.sparkSession
    path = make_run_path(spark, "table")
    # Use positional names: user columns may differ only in case, which the Parquet writer rejects.
    renamed_df = rows.toDF(*[f"column_{i}" for i in range(len(rows.columns))])
    with session_setting(spark, SHUFFLE_CLEANUP_KEY, "true"):
        renamed_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(renamed_df.schema).parquet(path).toDF(*rows.columns)


def materialize_with_stats(rows: DataFrame) -> MaterializedTable:
    """Materialize ``rows`` with ``store`` and compute the row count and estimated size."""
    # An Observation would avoid this scan, but in Spark 4.1 its first use prevents any MLlib model
    # with a training summary from being sent to executors for the rest of the session.
    stored_df = store(rows)
    n_rows, n_bytes = stored_df.agg(
        count("*"), F.sum(_estimate_bytes(struct("*"), rows.schema))
    ).first()
    return MaterializedTable(stored_df, n_rows, n_bytes or 0)


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size as eight bytes plus any variable-length or nested contents."""
    base_size = lit(8).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        return base_size + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            base_size,
        )
    if isinstance(data_type, ArrayType):
        total_size = aggregate(
            value,
            base_size,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return coalesce(total_size, base_size)
    if isinstance(data_type, MapType):
        return _estimate_bytes(value.cast("string"), StringType())
    return base_size


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value for actions run inside the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate their expressions.

    Catalyst inlines a projected expression into every predicate that references it, but does not
    inline generator output.
    """
    columns_struct = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", inline(array(columns_struct)))


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the partition count needed to fully utilize the cluster in a CPU-bound stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
