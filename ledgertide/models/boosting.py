"""Train gradient-boosted trees on one group of bounded size within a single Spark task.

MLlib fits one model at a time and runs a job per tree level, which does not scale to thousands of
small models. This module implements stochastic gradient boosting (Friedman, 2002) on binned
features, with the L2 leaf regularization of Chen and Guestrin (2016).

Trees are stored as node tables. The root is node 1, and node n has children 2n and 2n + 1. A split
sends values below its ``node_value`` left; a leaf has no feature and stores its output there.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from ledgertide.models.settings import BoostingSettings
from ledgertide.models.tree_arrays import NODE_TYPE


class _BinnedFeatures:
    """Binned feature matrix, with bins indexed globally across all features.

    ``floor`` and ``feature`` hold each bin's lower bound and feature index. ``of_row`` holds each
    row's bin index per feature.
    """

    def __init__(self, features: np.ndarray, n_bins: int) -> None:
        edges = [self._floors(column, n_bins) for column in features.T]
        bins_per_feature = [len(feature_edges) for feature_edges in edges]
        local_bins = np.column_stack(
            [e.searchsorted(x, "right") - 1 for e, x in zip(edges, features.T)]
        )
        self.floor = np.concatenate(edges)
        self.feature = np.repeat(np.arange(len(bins_per_feature)), bins_per_feature)
        self.of_row = local_bins + np.cumsum([0, *bins_per_feature[:-1]])
        # No split sends a feature's lowest bin right, so each row stores only its other bins,
        # zero-padded. A one-hot encoded category of any cardinality then costs one column.
        sparse = np.sort(self.of_row * (local_bins > 0), axis=1)[:, ::-1]
        self.raised = sparse[
            :, : 1 + np.flatnonzero(sparse.any(axis=0)).max(initial=0)
        ].copy()

    @staticmethod
    def _floors(column: np.ndarray, n_bins: int) -> np.ndarray:
        distinct = np.unique(column)
        bin_starts = np.unique(np.arange(n_bins) * len(distinct) // n_bins)[1:]
        return np.append(
            -np.inf, distinct[bin_starts - 1] / 2 + distinct[bin_starts] / 2
        )


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> tuple[float, pa.Array]:
    """Fit a regressor on finite features and labels, and return its base score and nodes.

    Rows are sorted first, so the model does not depend on input order.
    """
    order = np.lexsort((labels, *features.T))
    bins = _BinnedFeatures(features[order], settings.bins)
    labels = labels[order]
    n_rows, n_features = features.shape
    n_columns = max(1, int(n_features * settings.column_sample))
    can_split = bins.floor > -np.inf

    rng = np.random.default_rng(settings.seed)
    base_score = float(labels.mean())
    residuals = labels - base_score
    levels = []
    for tree_no in range(settings.trees):
        is_sampled = rng.random(n_rows) < settings.row_sample
        is_candidate = (
            can_split & (rng.permutation(n_features) < n_columns)[bins.feature]
        )
        for level in _grow_tree(bins, residuals, is_sampled, is_candidate, settings):
            levels.append((np.full(len(level[0]), tree_no), *level))

    tree_nos, node_nos, split_bins, leaf_values = map(np.concatenate, zip(*levels))
    feature_nos = pa.array(bins.feature[split_bins], pa.int32(), mask=split_bins == 0)
    values = np.where(split_bins == 0, leaf_values, bins.floor[split_bins])
    fields = [tree_nos, node_nos, feature_nos, values, np.zeros(len(values), bool)]
    return base_score, pa.StructArray.from_arrays(fields, fields=list(NODE_TYPE))


def _grow_tree(
    bins: _BinnedFeatures,
    residuals: np.ndarray,
    is_sampled: np.ndarray,
    is_candidate: np.ndarray,
    settings: BoostingSettings,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each level's node numbers, split bins and leaf values, updating ``residuals`` in place.

    A split bin is the first bin sent right, or 0 for a leaf. A slot is a node's index in its level.
    """
    penalty = settings.leaf_penalty
    node_nos = np.array([1])
    rows = np.arange(len(residuals))
    slots = np.zeros_like(rows)
    for level in range(settings.depth + 1):
        in_sample = is_sampled[rows]
        sample_rows = rows[in_sample]
        sample_slots = slots[in_sample]
        sums = np.bincount(sample_slots, residuals[sample_rows], len(node_nos))
        counts = np.bincount(sample_slots, minlength=len(node_nos))

        # Choose each node's best split, provided its gain exceeds the floating-point tolerance.
        split_bins = np.zeros_like(node_nos)
        if level < settings.depth:
            slot, split_bin, right_sums, right_counts = _find_candidate_splits(
                bins,
                sample_rows,
                sample_slots,
                residuals[sample_rows],
                is_candidate,
                len(node_nos),
            )
            left_sums = sums[slot] - right_sums
            left_counts = counts[slot] - right_counts
            scores = (left_counts > 0) * (
                _leaf_gain(left_sums, left_counts, penalty)
                + _leaf_gain(right_sums, right_counts, penalty)
            )
            best_scores = _leaf_gain(sums, counts, penalty) * (1 + 1e-9) + 1e-12
            np.maximum.at(best_scores, slot, scores)
            best_indices = np.flatnonzero(scores == best_scores[slot])
            np.maximum.at(split_bins, slot[best_indices], split_bin[best_indices])
        leaf_values = settings.rate * sums / np.maximum(counts + penalty, 1)
        yield node_nos, split_bins, leaf_values

        # Update residuals for all rows that reached a leaf, sampled or not. Route the remaining
        # rows to child nodes.
        is_split = split_bins > 0
        residuals[rows] -= (leaf_values * ~is_split)[slots]
        rows = rows[is_split[slots]]
        slots = slots[is_split[slots]]
        if not len(rows):
            return
        goes_right = (
            bins.of_row[rows, bins.feature[split_bins][slots]] >= split_bins[slots]
        )
        slots = (2 * is_split.cumsum() - 2)[slots] + goes_right
        node_nos = (2 * node_nos[is_split, None] + [0, 1]).ravel()


def _leaf_gain(sums: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Return the reduction in regularized squared loss from the optimal leaf value."""
    return sums**2 / np.maximum(counts + penalty, 1)


def _find_candidate_splits(
    bins: _BinnedFeatures,
    rows: np.ndarray,
    slots: np.ndarray,
    residuals: np.ndarray,
    is_candidate: np.ndarray,
    n_slots: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's non-empty candidate bins with right-child residual sums and row counts."""
    n_bins = len(bins.feature)
    flat_indices = (bins.raised.take(rows, axis=0) + n_bins * slots[:, None]).ravel()
    counts = np.bincount(flat_indices, minlength=n_slots * n_bins)
    sums = np.bincount(flat_indices, residuals.repeat(bins.raised.shape[1]))
    nonempty = np.flatnonzero((counts.reshape(n_slots, n_bins) > 0) & is_candidate)
    slot = nonempty // n_bins
    split_bin = nonempty - slot * n_bins

    # Non-empty bins are contiguous per (node, feature); ``group_end`` is each group's last index.
    group_id = slot * bins.of_row.shape[1] + bins.feature[split_bin]
    group_end = (np.bincount(group_id).cumsum() - 1)[group_id]

    def reverse_cumsum(histogram: np.ndarray) -> np.ndarray:
        values = histogram[nonempty]
        cumulative = values.cumsum()
        return cumulative[group_end] - cumulative + values

    return slot, split_bin, reverse_cumsum(sums), reverse_cumsum(counts)


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
