"""Split texts into pieces so that identical windows share a group and an alignment column.

A window's anchor is the substring with the minimum hash among those at its first ``n_starts``
positions (a minimizer; Roberts et al., 2004). It depends only on the window's bytes, so identical
windows have the same anchor at the same offset. Consecutive windows usually share an anchor, and
together they form a piece (a super-k-mer). Hashes only determine partitioning, never equality.
"""

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def find_pieces(
    content: np.ndarray, text_offsets: np.ndarray, window_size: int, n_starts: int
) -> dict[str, np.ndarray]:
    """Split texts delimited by ``text_offsets``, each at least ``window_size`` bytes, into pieces.

    Every window belongs to one piece. A piece has its ``text_no``, the hash of its ``anchor``, its
    ``start`` in the text, its ``n_windows``, and the ``column`` at which it begins once anchors are
    aligned. Consecutive duplicates from periodic text are run-length encoded, with count ``times``.
    """
    prefix_hashes = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(
        _powers(_HASH_BASE, len(content) + 1)[1:] * content, out=prefix_hashes[1:]
    )
    inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(content))
    anchor_size = window_size - n_starts + 1
    hashes = prefix_hashes[anchor_size:] - prefix_hashes[:-anchor_size]
    hashes *= inverse_powers[: len(hashes)]
    # Pack the position into the low 32 bits, so the minimum locates the leftmost smallest hash.
    packed_hashes = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    anchor_positions = _sliding_minimum(packed_hashes, n_starts).astype(np.uint32)

    window_ends = text_offsets[1:] - window_size + 1
    anchor_changes = np.flatnonzero(anchor_positions[1:] != anchor_positions[:-1]) + 1
    boundaries = np.unique(
        np.concatenate([anchor_changes, text_offsets[:-1], window_ends])
    )
    text_indices = np.searchsorted(text_offsets, boundaries[:-1], "right") - 1
    within_text = boundaries[:-1] < window_ends[text_indices]
    starts, n_windows, text_indices = (
        x[within_text] for x in (boundaries[:-1], np.diff(boundaries), text_indices)
    )

    ends = starts + n_windows + window_size - 1
    piece_hashes = (prefix_hashes[ends] - prefix_hashes[starts]) * inverse_powers[
        starts
    ]
    differs = (
        (np.diff(piece_hashes) != 0)
        | (np.diff(n_windows) != 0)
        | (np.diff(text_indices) != 0)
    )
    run_starts = _verify_duplicate_runs(
        content, starts, ends, np.concatenate([[True], differs])
    )
    anchors = anchor_positions[starts[run_starts]]
    return {
        "text_no": text_indices[run_starts],
        "anchor": hashes[anchors].view(np.int64),
        "start": (starts - text_offsets[text_indices])[run_starts].astype(np.int32),
        "n_windows": n_windows[run_starts].astype(np.int32),
        "column": (n_starts - 1 + starts[run_starts] - anchors).astype(np.int32),
        "times": np.diff(run_starts, append=len(starts)).astype(np.int32),
    }


def _verify_duplicate_runs(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Return the first index of each run of equal pieces, checking bytes for hash collisions."""
    run_starts = np.flatnonzero(is_run_start)
    run_ends = np.append(run_starts[1:], len(starts)) - 1
    for first, last in zip(
        run_starts[run_ends > run_starts], run_ends[run_ends > run_starts]
    ):
        span = slice(starts[first], ends[last - 1])
        shifted_span = slice(starts[first + 1], ends[last])
        if not np.array_equal(content[span], content[shifted_span]):
            is_run_start[first : last + 1] = True
    return np.flatnonzero(is_run_start)
