"""Skew-aware joins between a large DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from ledgertide.functions.text import named
from ledgertide.runtime import MaterializedTable, materialize, get_target_parallelism

MAX_BROADCAST_BYTES = 64 * 2**20
# Jobs that materialize intermediate tables chain many joins, so each broadcast gets a lower limit.
MAX_MEASURED_BROADCAST_BYTES = 16 * 2**20

# A key is hot if its row count, estimated from a KEY_SAMPLE fraction, is at least HOT_KEY_ROWS.
KEY_SAMPLE = 0.002
HOT_KEY_ROWS = 50_000
# Maximum number of keys to salt. Any other key has under 0.1% of the rows and is joined normally.
MAX_HOT_KEYS = 1_000
# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
SALTS_PER_TASK = 4
STREAM_SALTS = 32


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to a typically small lookup table, such as outlier bounds per category.

    The lookup is materialized once and its size estimated. It is broadcast if small enough, which
    avoids shuffling ``rows``; otherwise a salted join is used.
    """
    lookup = materialize(lookup)
    if _estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def can_broadcast(table: MaterializedTable) -> bool:
    """Return whether a materialized table is small enough to broadcast."""
    return table.n_bytes <= MAX_MEASURED_BROADCAST_BYTES


def size_aware_join(
    rows: DataFrame,
    table: MaterializedTable,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: bool = False,
) -> DataFrame:
    """Inner, left, semi or anti join to a materialized table, broadcasting it if small enough.

    Otherwise both sides are shuffled. Set ``hot_keys`` to salt that join if ``rows`` may be skewed.
    """
    if can_broadcast(table):
        return rows.join(broadcast(table.rows), list(keys), how)
    if hot_keys:
        return salted_join(rows, table.rows, keys, how)
    return rows.join(table.rows, list(keys), how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join that salts the hot keys of ``rows`` to distribute them across tasks.

    Hot keys are detected by sampling, and only their lookup rows are replicated. Sampling affects
    partitioning, never the result. A stream cannot be sampled, so all of its keys are salted.

    The salt is derived from the ``spread_by`` columns and the row's partition ID. This distributes
    even exact duplicates and, unlike a random salt, is deterministic across task retries.
    """
    if rows.isStreaming:
        n_salts = lit(STREAM_SALTS)
    else:
        # Hash the keys as strings so that an int on one side matches a bigint on the other.
        key_hash = xxhash64(*[col(key).cast("string") for key in keys])
        hot_hashes = _find_hot_keys(rows, key_hash)
        if not hot_hashes:
            return rows.join(lookup, list(keys), how)
        salts_per_hot_key = SALTS_PER_TASK * get_target_parallelism(rows.sparkSession)
        n_salts = when(key_hash.isin(hot_hashes), salts_per_hot_key).otherwise(1)

    row_hash = F.hash(*spread_by).cast("bigint") if spread_by else lit(0)
    salted = rows.withColumn("_salt", pmod(row_hash + spark_partition_id(), n_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> list[int]:
    counts = rows.sample(KEY_SAMPLE, seed=0).groupBy(key_hash.alias("value")).count()
    hot_keys = counts.where(col("count") >= HOT_KEY_ROWS * KEY_SAMPLE)
    return [row.value for row in hot_keys.orderBy(desc("count")).take(MAX_HOT_KEYS)]


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate size as 8 bytes per field and per row, plus the length of string and nested data."""
    row_bytes = lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType)):
            row_bytes += coalesce(
                octet_length(named(field.name).cast("string")), lit(0)
            )
    return df.agg(F.sum(row_bytes)).first()[0] or 0
