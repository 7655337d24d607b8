"""A boosted-tree model stored as a node table, with broadcast and join-based scoring.

A model within the size limit is broadcast and evaluated over Arrow batches, which avoids a shuffle
and supports streaming input. A larger model stays a DataFrame and is traversed with joins.
"""

from collections.abc import Collection, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    exp,
    explode,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
)

from ledgertide.functions.numbers import parse_number, sum_or_zero
from ledgertide.functions.text import named
from ledgertide.models.alignment import feature_vector, warn_zero_filled
from ledgertide.models.base import RESULTS, Model
from ledgertide.models.tree_arrays import (
    as_list_array,
    as_matrix,
    pack_trees,
    sum_tree_predictions,
    iter_tree_predictions,
)
from ledgertide.operators.joins import lookup_join, salted_join
from ledgertide.runtime import materialize

MAX_BROADCAST_NODES = 2_000_000

NODE_SCHEMA = "tree_no bigint, node_no bigint, feature_name string, node_value double, missing_left boolean"
_NODE_COLUMNS = ("tree_no", "node_no", "feature_name", "node_value", "missing_left")


class TreeModel(Model):
    """A regressor if ``n_classes`` is 0; otherwise tree t scores class t modulo ``n_classes``.

    A score is ``base_score`` plus the sum of the row's leaf values. A null or NaN feature follows
    the node's ``missing_left``, and a missing node contributes 0. A string column is treated as
    absent unless it is listed in ``text_features``, which are parsed as numbers as in training.
    """

    def __init__(
        self,
        nodes: DataFrame,
        feature_names: Sequence[str],
        base_score: float,
        n_classes: int = 0,
        text_features: Sequence[str] = (),
    ) -> None:
        self.nodes = nodes.select(*_NODE_COLUMNS)
        self.feature_names = list(feature_names)
        self.base_score = base_score
        self.n_classes = n_classes
        self.text_features = list(text_features)
        arrow_nodes = self.nodes.limit(MAX_BROADCAST_NODES + 1).toArrow()
        self._fetched_nodes = (
            arrow_nodes if arrow_nodes.num_rows <= MAX_BROADCAST_NODES else None
        )

    def with_results(self, rows: DataFrame) -> DataFrame:
        """Append predictions; a classifier returns the argmax class and softmax probabilities."""
        expected_features = [*self.feature_names, *self.split_features]
        warn_zero_filled(
            rows, [name for name in expected_features if name not in self._parsed(rows)]
        )
        scores = col("_scores")
        max_score = array_max("_scores")
        results = [scores[0].alias("prediction")]
        if self.n_classes:
            exp_scores = [
                exp(scores[class_no] - max_score) for class_no in range(self.n_classes)
            ]
            results = [
                (array_position(scores, max_score) - 1).cast("int").alias("prediction"),
                array(*[x / sum(exp_scores) for x in exp_scores]).alias(
                    "probabilities"
                ),
            ]
        return (
            self._with_scores(rows)
            .withColumn(RESULTS, struct(*results))
            .drop("_scores")
        )

    def with_prediction(
        self, rows: DataFrame, name: str = "prediction", zeroed: Collection[str] = ()
    ) -> DataFrame:
        """Append a regressor's prediction, with the features in ``zeroed`` treated as absent."""
        return (
            self._with_scores(rows, zeroed)
            .withColumn(name, col("_scores")[0])
            .drop("_scores")
        )

    def first_trees(self, n_trees: int) -> "TreeModel":
        """Return the model truncated to its first ``n_trees`` trees."""
        nodes = self.nodes.where(col("tree_no") < n_trees)
        return TreeModel(
            nodes,
            self.feature_names,
            self.base_score,
            self.n_classes,
            self.text_features,
        )

    def staged_errors(self, rows: DataFrame, label: Column) -> DataFrame:
        """Return partial sums of ``n_scored`` and ``squared_error`` for trees up to ``tree_no``."""
        residuals_df = rows.select(
            feature_vector(rows, self.split_features, given=self._parsed(rows)).alias(
                "_vector"
            ),
            (label - self.base_score).alias("gap"),
        )
        if not self.is_broadcast:
            running_total = F.sum("worth").over(
                Window.partitionBy("_vector").orderBy("tree_no")
            )
            staged_df = self._worths_by_join(residuals_df).withColumn(
                "staged", running_total
            )
            return salted_join(residuals_df, staged_df, ["_vector"]).select(
                "tree_no",
                lit(1).cast("bigint").alias("n_scored"),
                F.pow(col("gap") - col("staged"), 2).alias("squared_error"),
            )
        trees = self.packed_trees

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tree_nos = trees.value["tree_nos"]
            n_scored = np.zeros(len(tree_nos), np.int64)
            sse = np.zeros(len(tree_nos))
            for batch in batches:
                n_scored += batch.num_rows
                residuals = batch["gap"].to_numpy()
                for row_slice, leaf_values in iter_tree_predictions(
                    trees.value, as_matrix(batch["_vector"])
                ):
                    sse += (
                        (residuals[row_slice, None] - leaf_values.cumsum(axis=1)) ** 2
                    ).sum(axis=0)
            yield pa.record_batch(
                {"tree_no": tree_nos, "n_scored": n_scored, "squared_error": sse}
            )

        return residuals_df.mapInArrow(
            sum_squared_errors, "tree_no bigint, n_scored bigint, squared_error double"
        )

    @property
    def is_broadcast(self) -> bool:
        """Whether the model is small enough to broadcast."""
        return self._fetched_nodes is not None

    @cached_property
    def split_features(self) -> list[str]:
        """The features used in at least one split; only these can affect a score."""
        if self.is_broadcast:
            names = self._fetched_nodes["feature_name"].unique().to_pylist()
        else:
            names = [
                name
                for (name,) in self.nodes.select("feature_name").distinct().collect()
            ]
        return sorted(name for name in names if name is not None)

    @cached_property
    def packed_trees(self) -> Broadcast:
        """The packed tree arrays as a broadcast variable. Requires ``is_broadcast``."""
        nodes = self._fetched_nodes
        names = pa.array(self.split_features, nodes["feature_name"].type)
        indexed_nodes = nodes.append_column(
            "feature_no", pc.index_in(nodes["feature_name"], names)
        )
        return self.nodes.sparkSession.sparkContext.broadcast(pack_trees(indexed_nodes))

    def _parsed(self, rows: DataFrame) -> dict[str, Column]:
        string_cols = [
            name for name in self.text_features if (name, "string") in rows.dtypes
        ]
        return {name: parse_number(named(name)) for name in string_cols}

    def _with_scores(self, rows: DataFrame, zeroed: Collection[str] = ()) -> DataFrame:
        """Append ``_scores``: one score per class, or a single one for a regressor."""
        vector = feature_vector(rows, self.split_features, zeroed, self._parsed(rows))
        n_scores = max(1, self.n_classes)
        if not self.is_broadcast:
            vectors_df = materialize(rows.withColumn("_vector", vector))
            return self._with_scores_by_join(vectors_df, n_scores)
        trees = self.packed_trees
        base_score = self.base_score

        @arrow_udf("array<double>")
        def tree_scores(vectors: pa.Array) -> pa.Array:
            leaf_sums = sum_tree_predictions(trees.value, as_matrix(vectors), n_scores)
            return as_list_array(base_score + leaf_sums)

        return rows.withColumn("_scores", tree_scores(vector))

    def _with_scores_by_join(self, rows: DataFrame, n_scores: int) -> DataFrame:
        score_no = pmod("tree_no", n_scores)
        score_exprs = [
            self.base_score + sum_or_zero(when(score_no == i, col("worth")))
            for i in range(n_scores)
        ]
        grouped_by_vector = self._worths_by_join(rows).groupBy("_vector")
        scores_df = grouped_by_vector.agg(array(*score_exprs).alias("_scores"))
        return salted_join(rows, scores_df, ["_vector"]).drop("_vector")

    def _worths_by_join(self, rows: DataFrame) -> DataFrame:
        """Return the leaf value (``worth``) per tree and distinct ``_vector``, joining by level."""
        bounds = self.nodes.agg(
            F.min("tree_no"), F.max("tree_no"), F.max("node_no")
        ).first()
        min_tree_no, max_tree_no, max_node_no = (value or 0 for value in bounds)
        tree_nos = sequence(lit(min_tree_no), lit(max_tree_no)).cast("array<bigint>")
        vectors_df = rows.select("_vector").distinct()
        traversal_df = vectors_df.select(
            "_vector",
            explode(tree_nos).alias("tree_no"),
            lit(1).cast("bigint").alias("node_no"),
            lit(0.0).alias("worth"),
        )

        names = lit(self.split_features).cast("array<string>")
        value = get(
            "_vector", (array_position(names, col("feature_name")) - 1).cast("int")
        )
        goes_left = coalesce(value < col("node_value"), col("missing_left"))
        is_split = col("feature_name").isNotNull()
        # A finished traversal has a null node_no, so it matches no node in later joins.
        updates = {
            "node_no": when(is_split, 2 * col("node_no") + (~goes_left).cast("int")),
            "worth": coalesce(when(~is_split, col("node_value")), col("worth")),
        }
        for level in range(max_node_no.bit_length()):
            level_nodes_df = self.nodes.where(shiftright("node_no", level) == 1)
            joined_df = lookup_join(
                traversal_df, level_nodes_df, ["tree_no", "node_no"], "left"
            )
            traversal_df = joined_df.withColumns(updates).select(*traversal_df.columns)
        return traversal_df.drop("node_no")
