"""Iterative IQR outlier removal, repeated until no outliers remain.

Rows are first aggregated into value counts, which greatly reduces monetary data. The retained rows
of a group always form a contiguous range of its sorted values, and each pass only moves the bounds
of that range. A pass needs just the values at the quartiles and next to the fences.

Skewed amounts can take a hundred passes, too many to scan a large group for each. Instead, its
values are split into chunks, and one task receives a boundary value (landmark) from each chunk. It
runs a trial of all passes, interpolating between known values, and reports the chunks it accessed.
The next trial loads those chunks in full. Each trial stays exact for longer than the previous one,
and the first that needs no estimates gives the final result.
"""

import math
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, lit, sqrt
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgertide.functions.boxplot import IQR_MULTIPLIER, QUARTILES
from ledgertide.functions.numbers import ROUNDING_DECIMALS
from ledgertide.operators.joins import lookup_join
from ledgertide.operators.ordering import with_running_totals
from ledgertide.runtime import materialize

MAX_VALUES_PER_TASK = 500_000
# Chunk size as a fraction of sqrt(distinct values). Balances boundary values against full chunks.
CHUNK_SHARE = 1 / 16

_SUMMARY_SCHEMA = (
    "n_rounds int, n_kept bigint, n_dropped bigint,"
    " min_kept double, max_kept double, mean_kept double"
)
_TRIAL_SCHEMA = (
    "n_rounds int, start bigint, stop bigint, size bigint,"
    " has_guessed boolean, chunks array<bigint>"
)


def trim_outliers(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the number of passes that removed rows and a summary of retained rows, per group.

    Groups with few enough distinct values are trimmed in a single task. Larger groups are ranked
    across tasks and trimmed through repeated trials. Both paths are exact. Keys must not be null.
    """
    value_counts = materialize(
        rows.groupBy(*keys, col(column).alias("value")).agg(count("*").alias("n_rows"))
    )
    group_sizes = value_counts.groupBy(*keys).agg(count("*").alias("n_values"))
    large_groups = group_sizes.where(col("n_values") > MAX_VALUES_PER_TASK)
    if large_groups.isEmpty():
        return _apply_per_group(
            value_counts, keys, _summarize_trimmed_group, _SUMMARY_SCHEMA
        )
    tagged_counts = lookup_join(value_counts, large_groups, keys, "left")
    is_small = col("n_values").isNull()
    small_summaries = _apply_per_group(
        tagged_counts.where(is_small), keys, _summarize_trimmed_group, _SUMMARY_SCHEMA
    )
    return small_summaries.unionByName(
        _trim_large_groups(tagged_counts.where(~is_small), keys)
    )


def _trim_large_groups(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    ranked = materialize(_assign_chunks(value_counts, keys))
    boundaries = materialize(ranked.where("is_landmark"))
    trials = materialize(
        _apply_per_group(boundaries, keys, _run_trial_passes, _TRIAL_SCHEMA)
    )
    while not trials.where("has_guessed").isEmpty():
        requested_chunks = trials.select(*keys, explode("chunks").alias("chunk"))
        chunk_rows = lookup_join(
            ranked.where("not is_landmark"), requested_chunks, [*keys, "chunk"]
        )
        trials = materialize(
            _apply_per_group(
                boundaries.unionByName(chunk_rows),
                keys,
                _run_trial_passes,
                _TRIAL_SCHEMA,
            )
        )

    value, weight, start, stop = map(col, ("value", "n_rows", "start", "stop"))
    retained_stats = (
        lookup_join(ranked, trials.select(*keys, start, stop), keys)
        .where(col("n_rows_running").between(start + 1, stop))
        .groupBy(*keys)
        .agg(
            F.min(value).alias("min_kept"),
            F.max(value).alias("max_kept"),
            (F.sum(value * weight) / F.sum(weight)).alias("mean_kept"),
        )
    )
    n_retained = stop - start
    trim_counts = trials.select(
        *keys,
        "n_rounds",
        n_retained.alias("n_kept"),
        (col("size") - n_retained).alias("n_dropped"),
    )
    return trim_counts.join(retained_stats, list(keys), "left")


def _assign_chunks(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank and chunk the values, flagging each chunk's last value. The minimum is its own chunk."""
    with_unit_count = value_counts.withColumn("values", lit(1))
    ranked = with_running_totals(with_unit_count, keys, ["value"], ["n_rows", "values"])
    index = col("values_running") - 1
    chunk_size = ceil(CHUNK_SHARE * sqrt("n_values"))
    return ranked.select(
        *keys,
        "value",
        "n_rows",
        "n_rows_running",
        ceil(index / chunk_size).alias("chunk"),
        ((index % chunk_size == 0) | (index == col("n_values") - 1)).alias(
            "is_landmark"
        ),
    )


def _apply_per_group(
    value_counts: DataFrame,
    keys: Sequence[str],
    summarize: Callable[[pa.Table], list],
    columns: str,
) -> DataFrame:
    """Return one row per group with its keys and the result of ``summarize`` on its sorted rows."""
    schema = StructType(
        [*value_counts.select(*keys).schema.toNullable(), *StructType.fromDDL(columns)]
    )
    arrow_schema = to_arrow_schema(schema)

    def build_summary_row(group: pa.Table) -> pa.Table:
        row_values = [
            *(group[key][0].as_py() for key in keys),
            *summarize(group.sort_by("value")),
        ]
        return pa.table([[value] for value in row_values], schema=arrow_schema)

    return value_counts.groupBy(*keys).applyInArrow(build_summary_row, schema)


def _summarize_trimmed_group(whole_group: pa.Table) -> list:
    values = whole_group["value"].to_numpy()
    weights = whole_group["n_rows"].to_numpy()
    cumulative_counts = weights.cumsum()
    n_passes, start, stop = _SortedValues(values, weights, cumulative_counts).trim()
    is_retained = (cumulative_counts > start) & (cumulative_counts <= stop)
    n_retained = stop - start
    retained = values[is_retained]
    stats = (
        [retained[0], retained[-1], retained @ weights[is_retained] / n_retained]
        if n_retained
        else [None] * 3
    )
    return [n_passes, n_retained, cumulative_counts[-1] - n_retained, *stats]


def _run_trial_passes(known: pa.Table) -> list:
    group = _SortedValues(
        *[known[n].to_numpy() for n in ("value", "n_rows", "n_rows_running")]
    )
    trim_result = group.trim()
    # Exact passes differ slightly from estimated ones, so also request the adjacent chunks.
    visited_chunks = known["chunk"].to_numpy()[list(group.visited)]
    return [
        *trim_result,
        group.size,
        group.has_guessed,
        np.unique(visited_chunks[:, None] + [-1, 0, 1]),
    ]


class _SortedValues:
    """A group's sorted distinct values, or a subset that includes the minimum and maximum."""

    def __init__(
        self, values: np.ndarray, weights: np.ndarray, cumulative_counts: np.ndarray
    ) -> None:
        self._values = values
        self._before = cumulative_counts - weights
        self._up_to = cumulative_counts
        self.size = cumulative_counts[-1]
        self.visited: set[int] = set()
        self.has_guessed = False

    def trim(self) -> tuple[int, int, int]:
        """Return the number of passes that removed rows and the retained ranks ``[start, stop)``."""
        n_passes, start, stop = 0, 0, self.size
        while start < stop:
            q1, q3 = (
                self._quantile(QUARTILES[name], start, stop) for name in ("q1", "q3")
            )
            fence_offset = IQR_MULTIPLIER * (q3 - q1)
            low_rank = self._rank_of(
                round(q1 - fence_offset, ROUNDING_DECIMALS), "left"
            )
            high_rank = self._rank_of(
                round(q3 + fence_offset, ROUNDING_DECIMALS), "right"
            )
            if low_rank <= start and high_rank >= stop:
                break
            start, stop = np.clip([low_rank, high_rank], start, stop)
            n_passes += 1
        return n_passes, start, stop

    def _quantile(self, share: float, start: int, stop: int) -> float:
        position = start + share * (stop - start - 1)
        lower = self._value_at(math.floor(position))
        upper = self._value_at(math.ceil(position))
        return float(lower + (upper - lower) * (position % 1))

    def _value_at(self, rank: int) -> float:
        index = self._up_to.searchsorted(rank, "right")
        self.visited.add(index)
        if self._before[index] <= rank:
            return self._values[index]
        ranks, values = self._gap_before(index)
        return np.interp(rank + 0.5, ranks, values)

    def _rank_of(self, fence: float, side: str) -> int:
        index = self._values.searchsorted(fence, side)
        if index == len(self._values):
            return self.size
        self.visited.add(index)
        if index == 0 or self._up_to[index - 1] == self._before[index]:
            return self._before[index]
        ranks, values = self._gap_before(index)
        return round(np.interp(fence, values, ranks))

    def _gap_before(self, index: int) -> tuple[list[int], np.ndarray]:
        """Return the ranks and values bounding a gap of unloaded rows, and set ``has_guessed``."""
        self.has_guessed = True
        return [self._up_to[index - 1], self._before[index]], self._values[
            index - 1 : index + 1
        ]


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
