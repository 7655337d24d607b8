"""Explain a tree regressor's predictions with per-feature Shapley values."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    zip_with,
)

from ledgertide.models.alignment import feature_vector
from ledgertide.models.shapley import TreePaths
from ledgertide.models.tree_arrays import as_list_array, as_matrix
from ledgertide.models.tree_model import TreeModel
from ledgertide.runtime import store

# Target node count per pass. Contributions are additive across trees, so larger models can be
# explained in multiple passes.
NODES_PER_PASS = 200_000


def explain_predictions(
    rows: DataFrame, keys: Sequence[str], model: TreeModel
) -> DataFrame:
    """Return ``contribution``, ``base_value`` and ``prediction`` per row and split feature.

    Contributions are exact Shapley values, with splits on unknown features weighted by the fraction
    of input rows taking each branch. ``base_value`` is the mean prediction, and each row's
    contributions sum to ``prediction - base_value``. One scan counts rows per leaf and a second
    computes contributions; only the counts are shuffled.
    """
    names = model.split_features
    explained = model.with_prediction(rows, "_prediction").select(
        *keys,
        "_prediction",
        feature_vector(rows, names).alias("_vector"),
        array_repeat(lit(0.0), len(names)).alias("_parts"),
    )
    base_value = model.base_score
    n_passes = math.ceil(model.nodes.count() / NODES_PER_PASS)
    for pass_no in range(n_passes):
        explained = store(explained) if pass_no else explained
        trees = _build_tree_paths(
            model.nodes.where(pmod("tree_no", n_passes) == pass_no), names
        )
        expected_value, contributions = _explain_trees(explained, trees)
        base_value += expected_value
        explained = explained.withColumn("_new_parts", contributions)
        total = zip_with("_parts", "_new_parts", lambda acc, x: acc + x)
        explained = explained.withColumn("_parts", total).drop("_new_parts")

    contribution_map = map_from_arrays(lit(names).cast("array<string>"), "_parts")
    return explained.select(
        *keys,
        explode(contribution_map).alias("feature_name", "contribution"),
        lit(base_value).alias("base_value"),
        col("_prediction").alias("prediction"),
    )


def _build_tree_paths(nodes: DataFrame, names: Sequence[str]) -> list[TreePaths]:
    feature_indices = {name: i for i, name in enumerate(names)}
    trees = defaultdict(dict)
    for tree_no, node_no, name, node_value, missing_left in nodes.collect():
        trees[tree_no][node_no] = (feature_indices.get(name), node_value, missing_left)
    return [TreePaths(trees[tree_no]) for tree_no in sorted(trees)]


def _explain_trees(rows: DataFrame, trees: list[TreePaths]) -> tuple[float, Column]:
    """Return the trees' expected output and a column of contributions for each ``_vector``."""
    sc = rows.sparkSession.sparkContext
    trees_bc = sc.broadcast(trees)

    def count_per_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.asfortranarray(as_matrix(batch["_vector"]))
            leaf_counts = [tree.leaf_counts(features) for tree in trees_bc.value]
            counts = np.concatenate([np.empty(0, np.int64), *leaf_counts])
            yield pa.record_batch({"leaf": np.arange(len(counts)), "count": counts})

    partial_counts = rows.select("_vector").mapInArrow(
        count_per_leaf, "leaf bigint, count bigint"
    )
    counts = (
        count
        for _, count in sorted(partial_counts.groupBy("leaf").sum("count").collect())
    )
    path_weights = [
        tree.shares([next(counts, 0) for _ in tree.slots]) for tree in trees
    ]
    weights_bc = sc.broadcast(path_weights)

    @arrow_udf("array<double>")
    def compute_contributions(vectors: pa.Array) -> pa.Array:
        features = np.asfortranarray(as_matrix(vectors))
        per_tree = (
            tree.contributions(features, w)
            for tree, w in zip(trees_bc.value, weights_bc.value)
        )
        return as_list_array(sum(per_tree, np.zeros_like(features)))

    expected_value = sum(
        tree.worths @ w.prod(axis=1) for tree, w in zip(trees, weights_bc.value)
    )
    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on array size.
    return float(expected_value), compute_contributions.asNondeterministic()("_vector")
