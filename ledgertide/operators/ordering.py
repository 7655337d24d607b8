"""Row indexes and running totals that avoid moving a whole table or large group into one task.

Rows are range-partitioned. Each task computes a local result and adds an offset for the preceding
partitions. Spark picks range boundaries by sampling, so the partitioned data is materialized before
it is read more than once.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from ledgertide.operators.joins import lookup_join
from ledgertide.runtime import materialize

# A running total processes at most 2 ** 16 rows per window partition.
SLICE_BITS = 16

ROW_POSITION = "_place"


def with_row_index(
    rows: DataFrame, order: Sequence[str] = (), name: str = "row_index", start: int = 0
) -> DataFrame:
    """Prepend a consecutive row index, following ``order`` or else the existing row order."""
    return positions_to_index(
        materialize(with_partition_positions(rows, order)), name, start
    )


def with_partition_positions(
    rows: DataFrame, order: Sequence[str] = (), n_partitions: int | None = None
) -> DataFrame:
    """Add each row's partition ID and sequence number (step one of ``with_row_index``).

    Row-preserving transformations, such as scoring, can run between the two steps and share the
    single materialization that ``positions_to_index`` requires.
    """
    if order:
        # Break ties by source partition ID so that equal sort keys can span several partitions.
        rows = rows.withColumn(ROW_POSITION, spark_partition_id())
        order = [*order, ROW_POSITION]
        repartition_args = [n_partitions, *order] if n_partitions else order
        rows = rows.repartitionByRange(*repartition_args).sortWithinPartitions(*order)
    position = struct(
        spark_partition_id().alias("slice"),
        monotonically_increasing_id().alias("serial"),
    )
    return rows.withColumn(ROW_POSITION, position)


def positions_to_index(
    df: DataFrame, name: str = "row_index", start: int = 0
) -> DataFrame:
    """Convert materialized row positions to a leading index (step two of ``with_row_index``)."""
    partition_id = col(f"{ROW_POSITION}.slice")
    row_id = col(f"{ROW_POSITION}.serial")
    stats_df = df.groupBy(partition_id.alias("_slice")).agg(
        F.min(row_id).alias("first_serial"), count("*").alias("n_rows")
    )
    # Safe to collect: one row per partition, regardless of the input row count.
    partition_stats = stats_df.toArrow().sort_by("_slice")
    n_rows = partition_stats["n_rows"].to_numpy()
    offsets = (
        start + n_rows.cumsum() - n_rows - partition_stats["first_serial"].to_numpy()
    )
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_slice": partition_stats["_slice"], "_shift": offsets})
    )
    return (
        df.join(broadcast(offsets_df), partition_id == col("_slice"))
        .select((row_id + col("_shift")).alias(name), "*")
        .drop(ROW_POSITION, "_slice", "_shift")
    )


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """For each column ``c`` in ``sum_cols``, add its cumulative sum per group as ``c_running``.

    The sum follows ``order`` and includes the current row. If any group is too large for a single
    window partition, the groups are split into chunks. Keys must not be null.
    """
    rows = materialize(rows)
    if rows.groupBy(*keys).count().where(col("count") > 2**SLICE_BITS).isEmpty():
        window = _cumulative_window(keys, order)
        return rows.withColumns(
            {f"{name}_running": F.sum(name).over(window) for name in sum_cols}
        )
    return _with_partitioned_running_totals(rows, keys, order, sum_cols)


def _with_partitioned_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    chunk_id = shiftright(monotonically_increasing_id(), SLICE_BITS)
    chunked = materialize(sorted_df.withColumn("_slice", chunk_id))
    chunk_keys = [*keys, "_slice"]

    offset_cols, running_cols = {}, {}
    for name in sum_cols:
        offset_cols[f"{name}_before"] = F.sum(name).over(
            _cumulative_window(keys, ["_slice"])
        ) - col(name)
        local_sum = F.sum(name).over(_cumulative_window(chunk_keys, order))
        running_cols[f"{name}_running"] = col(f"{name}_before") + local_sum

    chunk_totals = chunked.groupBy(*chunk_keys).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    offsets = chunk_totals.withColumns(offset_cols).drop(*sum_cols)
    return (
        lookup_join(chunked, offsets, chunk_keys)
        .withColumns(running_cols)
        .drop("_slice", *offset_cols)
    )


def _cumulative_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
