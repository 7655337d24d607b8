"""Exact Shapley values of tree predictions (TreeSHAP, Lundberg et al., 2020) over Arrow batches.

Each leaf contributes its value times one factor per feature on its path. For a known feature, the
factor indicates whether the row satisfies the path's splits on it. Otherwise it is the fraction of
all rows that do (the cover fraction). A Shapley value of this product is the integral of a
polynomial, which Gauss-Legendre quadrature computes exactly. Each row therefore costs a few
operations per leaf rather than one per feature subset.
"""

import math
import sys
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark import cloudpickle

# (feature index or None for a leaf, split threshold or leaf value, ``missing_left``)
Node = tuple[int | None, float, bool]

_MISSING_NODE: Node = (None, 0.0, False)


def _iter_path_splits(leaf_no: int) -> Iterator[tuple[int, int]]:
    """Yield a (split node, child) pair for each edge on the path from a leaf to the root."""
    return (
        (leaf_no >> shift + 1, leaf_no >> shift)
        for shift in range(leaf_no.bit_length() - 1)
    )


@dataclass
class TreePaths:
    """Root-to-leaf paths of one tree. Each path has one slot per distinct feature it splits on."""

    nodes: Mapping[int, Node]

    def __post_init__(self) -> None:
        # Assign each slot the next bit flag when its feature first appears on the path.
        queue, self.slots, self.split_flags, leaf_flags = [(1, {})], {}, {}, []
        for node_no, feature_flags in queue:
            if (feature_no := self.nodes.get(node_no, _MISSING_NODE)[0]) is None:
                self.slots[node_no] = sorted(feature_flags)
                leaf_flags.append([feature_flags[slot] for slot in self.slots[node_no]])
            else:
                feature_flags = {feature_no: 2 ** len(feature_flags)} | feature_flags
                self.split_flags[node_no] = feature_flags[feature_no]
                queue += [
                    (2 * node_no, feature_flags),
                    (2 * node_no + 1, feature_flags),
                ]
        self.width = max(1, *map(len, self.slots.values()))
        self.worths = np.array(
            [self.nodes.get(leaf_no, _MISSING_NODE)[1] for leaf_no in self.slots]
        )
        padded = [flags + [0] * (self.width - len(flags)) for flags in leaf_flags]
        self.slot_flags = np.array(padded, np.min_scalar_type(2**self.width - 1))

    def follows(self, features: np.ndarray) -> np.ndarray:
        """Return a bitmask per leaf and row marking where the row deviates from the leaf's path.

        A slot's bit is set if the row fails a split on it, so the mask is 0 for the row's own leaf.
        """
        masks = {1: np.zeros(len(features), self.slot_flags.dtype)}
        for split, flag in self.split_flags.items():
            i, threshold, missing_left = self.nodes[split]
            is_left = (
                ~(features[:, i] >= threshold)
                if missing_left
                else features[:, i] < threshold
            )
            parent_mask = masks.pop(split)
            flag_if_left = flag * is_left.astype(parent_mask.dtype)
            masks[2 * split] = parent_mask | (flag - flag_if_left)
            masks[2 * split + 1] = parent_mask | flag_if_left
        return np.array([masks[leaf_no] for leaf_no in self.slots])

    def leaf_counts(self, features: np.ndarray) -> list[int]:
        """Count the rows that reach each leaf."""
        return [
            len(masks) - np.count_nonzero(masks) for masks in self.follows(features)
        ]

    def shares(self, leaf_counts: list[int]) -> np.ndarray:
        """Return the cover fraction per leaf and slot, using 0.5 for splits that no rows reach."""
        n_rows = Counter({1: sum(leaf_counts)})
        for leaf_no, count in zip(self.slots, leaf_counts):
            n_rows.update({child: count for _, child in _iter_path_splits(leaf_no)})
        cover_fractions = np.ones((len(self.slots), self.width))
        for leaf_fractions, (leaf_no, slots) in zip(
            cover_fractions, self.slots.items()
        ):
            for split, child in _iter_path_splits(leaf_no):
                fraction = n_rows[child] / n_rows[split] if n_rows[split] else 0.5
                leaf_fractions[slots.index(self.nodes[split][0])] *= fraction
        return cover_fractions

    def contributions(
        self, features: np.ndarray, cover_fractions: np.ndarray
    ) -> np.ndarray:
        """Compute this tree's Shapley values per row and feature."""
        slot_to_feature = np.zeros((*cover_fractions.shape, features.shape[1]))
        for one_hot, slots in zip(slot_to_feature, self.slots.values()):
            one_hot[range(len(slots)), slots] = 1
        weights = (slot_to_feature * self.worths[:, None, None]).swapaxes(1, 2)
        if 2**self.width >= len(features):
            on_path = self._by_slot(self.follows(features))
            return (
                (weights @ _slot_shapley_values(on_path, cover_fractions)).sum(axis=0).T
            )
        # There are fewer possible bitmasks than rows, so precompute a lookup table.
        all_masks = np.arange(2**self.width, dtype=self.slot_flags.dtype)[None]
        lookup = weights @ _slot_shapley_values(
            self._by_slot(all_masks), cover_fractions
        )
        totals = np.zeros(features.shape[::-1])
        # A leaf contributes nothing to features outside its path, so skip those lookups.
        for leaf_lookup, is_nonzero, masks in zip(
            lookup, lookup.any(axis=2), self.follows(features)
        ):
            masks = masks.astype(np.intp)
            for total, feature_lookup in compress(zip(totals, leaf_lookup), is_nonzero):
                # Indices are always in range; "wrap" only skips NumPy's slow bounds check.
                total += feature_lookup.take(masks, mode="wrap")
        return totals.T

    def _by_slot(self, masks: np.ndarray) -> np.ndarray:
        """Return whether all splits on a slot's feature are satisfied, per leaf, slot and mask."""
        return (masks[:, None] & self.slot_flags[:, :, None]) == 0


def _slot_shapley_values(
    on_path: np.ndarray, cover_fractions: np.ndarray
) -> np.ndarray:
    """Compute Shapley values per leaf, slot and row, assuming a leaf value of 1."""
    cover_fractions = cover_fractions[:, :, None]
    points, weights = np.polynomial.legendre.leggauss(
        math.ceil(cover_fractions.shape[1] / 2)
    )
    integral = 0.0
    for point, weight in zip((points + 1) / 2, weights / 2):
        factors = cover_fractions * (1 - point) + on_path * point
        # A factor is zero only if the feature contributes nothing, so its quotient is irrelevant.
        leave_one_out = factors.prod(axis=1, keepdims=True) / np.where(
            factors > 0, factors, 1
        )
        integral = integral + weight * leave_one_out
    return (on_path - cover_fractions) * integral


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
