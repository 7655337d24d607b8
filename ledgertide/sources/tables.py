"""Batch and streaming I/O for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgertide.sources.files import require_input, get_total_size

# Streams process a backlog in micro-batches of this size, so a failure loses little progress.
BATCH_BYTES = 256 * 2**30
# Spark's minimum input size per scan task, which can be a million records to parse or score.
MIN_SCAN_BYTES = 4 * 2**20


def read_table(
    spark: SparkSession, data_dir: str, name: str, costly_rows: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory.

    With ``costly_rows``, a table too small for its scan to use every core is repartitioned.
    """
    path = require_input(spark, f"{data_dir}/{name}.parquet")
    df = spark.read.parquet(path)
    return _repartition_if_small(df, path) if costly_rows else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, costly_rows: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream that picks up each new file."""
    static_df = read_table(spark, data_dir, name)
    reader = spark.readStream.schema(static_df.schema).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    # The file stream source rejects a plain path to a single file, but accepts a matching glob.
    stream_df = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return (
        _repartition_if_small(stream_df, f"{data_dir}/{name}.parquet")
        if costly_rows
        else stream_df
    )


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if scanning its files would leave at least half the cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = 2 * get_total_size(df.sparkSession, path) <= cores * MIN_SCAN_BYTES
    return df.repartition(cores) if is_small else df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Never overwrites an existing path."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
