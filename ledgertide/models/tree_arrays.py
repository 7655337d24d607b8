"""Walking trees over an Arrow batch inside a task: all rows and trees at once, level by level."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

PackedTrees = dict[str, np.ndarray]

NODE_TYPE = pa.struct(
    [
        ("tree_no", pa.int64()),
        ("node_no", pa.int64()),
        ("feature_no", pa.int32()),
        ("node_value", pa.float64()),
        ("missing_left", pa.bool_()),
    ]
)

# Rows times trees that are walked at once; the working arrays then stay in the CPU cache.
_TRAVERSAL_BATCH_CELLS = 16_000


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long arrays as a matrix, with NaN for null."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    cells = vectors.flatten().to_numpy(zero_copy_only=False)
    return cells.reshape(len(vectors), len(cells) // max(len(vectors), 1))


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column with one array per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def pack_trees(nodes: pa.Table) -> PackedTrees:
    """Lay out a table of nodes as arrays, starting with the roots in the order of their trees.

    Per node, ``left`` is the place of its left child, which the right one follows; a leaf points
    to itself. ``columns`` is the column of ranks that it reads, and ``cuts`` the highest rank that
    goes left.
    """
    keys = list(
        zip(nodes["tree_no"].to_numpy().tolist(), nodes["node_no"].to_numpy().tolist())
    )
    feature_nos = nodes["feature_no"].fill_null(-1).to_numpy()
    tree_nos = sorted({tree_no for tree_no, _ in keys})
    row_of = {key: row for row, key in enumerate(keys)}

    # Breadth first, so that siblings are neighbours. An absent node reads row -1, a worthless leaf.
    is_split = [*(feature_nos >= 0).tolist(), False]
    reached = [(tree_no, 1) for tree_no in tree_nos]
    rows = []
    left = []
    for place, (tree_no, node_no) in enumerate(reached):
        rows.append(row_of.get((tree_no, node_no), -1))
        left.append(len(reached) if is_split[rows[-1]] else place)
        if is_split[rows[-1]]:
            reached += [(tree_no, 2 * node_no), (tree_no, 2 * node_no + 1)]

    rows = np.array(rows, np.intp)
    splits = np.array(is_split)[rows]
    values = np.append(nodes["node_value"].to_numpy(), 0.0)[rows]
    columns = np.append(2 * feature_nos + nodes["missing_left"].to_numpy(), 0)[rows]
    thresholds = np.unique(values[splits])
    return {
        "tree_nos": np.array(tree_nos, np.int64),
        "depth": np.array(reached[-1][1].bit_length() - 1 if reached else 0),
        "thresholds": thresholds,
        "left": np.array(left, np.intp),
        "columns": (columns * splits).astype(np.intp),
        "cuts": np.where(
            splits, thresholds.searchsorted(values), len(thresholds)
        ).astype(np.int32),
        "worths": values,
    }


def iter_tree_predictions(
    trees: PackedTrees, features: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield blocks of rows with a matrix of what each tree is worth to each of them."""
    # Values become ranks among the thresholds. Each feature appears twice: once with missing
    # values above all thresholds and once with them below, so a split is a single comparison.
    thresholds = trees["thresholds"]
    is_missing = np.isnan(features)
    ranks = thresholds.searchsorted(features, "right").astype(np.int32)
    ranks = np.stack(
        [np.where(is_missing, len(thresholds), ranks), ranks * ~is_missing], axis=2
    )
    row_starts = np.arange(len(ranks))[:, None] * 2 * features.shape[1]

    left = trees["left"]
    columns = trees["columns"]
    cuts = trees["cuts"]
    roots = np.arange(len(trees["tree_nos"]))
    step = max(1, _TRAVERSAL_BATCH_CELLS // max(1, len(roots)))
    for first in range(0, len(features), step):
        starts = row_starts[first : first + step]
        at = roots
        # No index is ever out of range; "wrap" merely skips NumPy's slow check for that.
        for _ in range(trees["depth"]):
            rank = ranks.take(starts + columns.take(at, mode="wrap"), mode="wrap")
            at = left.take(at, mode="wrap") + (rank > cuts.take(at, mode="wrap"))
        worths = trees["worths"].take(at, mode="wrap")
        yield slice(first, first + step), np.broadcast_to(
            worths, (len(starts), len(roots))
        )


def sum_tree_predictions(
    trees: PackedTrees, features: np.ndarray, n_scores: int
) -> np.ndarray:
    """Per row, the summed worth of the trees that serve each of ``n_scores`` scores in turn."""
    members = [
        np.flatnonzero(trees["tree_nos"] % n_scores == no) for no in range(n_scores)
    ]
    totals = np.empty((len(features), n_scores))
    for block, worths in iter_tree_predictions(trees, features):
        for score_no, own_trees in enumerate(members):
            own_worths = worths if n_scores == 1 else worths.take(own_trees, axis=1)
            totals[block, score_no] = own_worths.sum(axis=1)
    return totals


# Executors get this module's code with the task, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
