"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Each iteration inserts one symbol per string, from right to left (Bauer, Cox and Rosone, 2013;
Cox, Garofalo, Rosone and Sciortino, 2016). Here the strings are aligned in columns, and a symbol is
a (column, byte) pair. All suffixes starting in the same column are therefore contiguous in suffix
order, so each iteration appends its segment to the file instead of rewriting earlier ones. Only
the current segment is held in memory, and all file I/O is sequential.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# BWT sentinel for a suffix that spans its whole string and so has no preceding byte.
TERMINATOR = 256

# One row per suffix, in sorted order: the preceding byte, the LCP length with the previous suffix,
# and the index of the source string.
SEGMENT_SCHEMA = pa.schema(
    [("bwt", pa.uint16()), ("lcp", pa.int32()), ("string_no", pa.int32())]
)


def write_bwt(
    sink: pa.NativeFile,
    content: np.ndarray,
    offsets: np.ndarray,
    start_columns: np.ndarray,
) -> None:
    """Write one BWT segment per column, from right to left.

    String ``i`` is ``content[offsets[i] : offsets[i + 1]]`` and starts at ``start_columns[i]``.
    """
    base_offsets = offsets[:-1] - start_columns
    end_columns = start_columns + np.diff(offsets)
    order = lcp = np.empty(0, np.int32)
    with pa.ipc.new_stream(sink, SEGMENT_SCHEMA) as writer:
        for column in range(end_columns.max(), -1, -1):
            # Prepend strings ending at this column, since their empty suffixes sort first.
            new_strings = np.flatnonzero(end_columns == column).astype(np.int32)
            order = np.concatenate([new_strings, order])
            lcp = np.concatenate([np.zeros_like(new_strings), lcp])
            bwt = content.take(
                base_offsets.take(order) + (column - 1), mode="clip"
            ).astype(np.uint16)
            bwt[start_columns.take(order) == column] = TERMINATOR
            segment = pa.record_batch([bwt, lcp, order], SEGMENT_SCHEMA)
            writer.write_batch(segment, custom_metadata={"column": str(column)})
            order, lcp = _insert_symbols(bwt, lcp, order)


def _insert_symbols(
    bwt: np.ndarray, lcp: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix order and LCP array after prepending each suffix's BWT symbol.

    Suffixes with the same symbol keep their relative order (last-to-first mapping). The new LCP of
    two such adjacent suffixes is one plus the minimum LCP between their previous positions.
    """
    sort_indices = np.argsort(bwt, kind="stable")[: np.count_nonzero(bwt != TERMINATOR)]
    new_lcp = np.zeros(len(sort_indices), np.int32)
    if len(sort_indices) > 1:
        symbols = bwt.take(sort_indices)
        min_lcp = np.minimum.reduceat(np.roll(lcp, -1), sort_indices)[:-1]
        new_lcp[1:] = (min_lcp + 1) * (symbols[1:] == symbols[:-1])
    return order.take(sort_indices), new_lcp


def find_long_matches(
    source: pa.NativeFile, min_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (column, string indices) for matches of ``min_length`` or more bytes, right to left."""
    with pa.ipc.open_stream(source) as reader:
        for segment, metadata in reader.iter_batches_with_custom_metadata():
            match_rows = np.flatnonzero(segment["lcp"].to_numpy() >= min_length)
            if len(match_rows):
                pair_rows = np.concatenate([match_rows - 1, match_rows])
                yield int(metadata[b"column"]), segment["string_no"].to_numpy()[
                    pair_rows
                ]
