"""Cluster LSH candidates into near-duplicate components without all-pairs comparison per bucket.

Bucket members are compared with a few pivots, skipping pairs already in the same component. A
bucket is resolved once its members form one component or all have been used as pivots, so no edge
that could merge two components is missed.

Each text is first compared with one leader, the most central text in its buckets, which resolves a
cluster of near duplicates in linear time. A large bucket that remains unresolved holds texts that
share a passage but little else. Its members are rebucketed by their rarest shingles, where any two
similar texts are guaranteed to share a bucket (prefix and positional filtering; Xiao et al., 2008).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode_outer,
    greatest,
    least,
    row_number,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from ledgertide.llm.components import connected_components
from ledgertide.llm.text import bind_once, word_ngrams
from ledgertide.operators.joins import size_aware_join
from ledgertide.runtime import (
    MaterializedTable,
    store,
    materialize_with_stats,
    get_target_parallelism,
)

# Number of pivots per bucket in the first iteration, and the growth factor between iterations.
N_PIVOTS = 8
# Up to this rank, Spark applies the window group limit before the shuffle.
MAX_PIVOTS = 512

# ``reach`` is an upper bound on the shingle overlap of texts whose first shared bucket is this one.
_BUCKET_MEMBER_COLUMNS = ("bucket", "node", "n_shingles", "reach")


@dataclass(frozen=True)
class NearDuplicateLinker:
    """Links near duplicates in materialized ``texts`` (``node`` and space-separated ``words``)."""

    texts: MaterializedTable
    shingle_words: int
    threshold_percent: int
    n_pivots: int = N_PIVOTS

    def components(self, buckets: DataFrame) -> DataFrame:
        """Map ``node`` to ``component``, given ``bucket``, ``size``, ``node`` and ``n_shingles``."""
        compared_pairs = store(self._pairs_with_leaders(buckets))
        components = connected_components(self._confirmed(compared_pairs).rows)
        members = self._unsettled(
            buckets.withColumn("reach", col("n_shingles")), components
        )
        is_oversized = col("size") > self.n_pivots
        if not members.where(is_oversized).isEmpty():
            prefix_buckets = self._rare_shingle_buckets(
                members.where(is_oversized).select("node").distinct()
            )
            members = (
                members.where(~is_oversized)
                .select(*_BUCKET_MEMBER_COLUMNS)
                .unionByName(prefix_buckets)
            )
            members = self._unsettled(members, components)

        n_pivots = self.n_pivots
        while not members.isEmpty():
            pivots = self._pivots(members, n_pivots)
            pairs = store(self._pairs_with_pivots(members, pivots, compared_pairs))
            edges = self._confirmed(pairs)
            if edges.n_rows:
                components = connected_components(components.union(edges.rows))
            large_buckets = members.where(col("size") > n_pivots + 1)
            if large_buckets.isEmpty():
                break
            non_pivots = size_aware_join(
                large_buckets, pivots, ["bucket", "node"], "left_anti"
            )
            members = self._unsettled(non_pivots, components)
            compared_pairs = compared_pairs.union(pairs)
            n_pivots = min(n_pivots * N_PIVOTS, MAX_PIVOTS)
        return components

    def _shingles(self, words_col: str) -> Column:
        ngrams = bind_once(
            split(words_col, " "),
            lambda tokens: word_ngrams(tokens, self.shingle_words),
        )
        return array_distinct(transform(ngrams, lambda ngram: concat_ws(" ", ngram)))

    def _suffices(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.threshold_percent * (
            left_size + right_size - overlap
        )

    def _confirmed(self, pairs: DataFrame) -> MaterializedTable:
        """Return the (``node``, ``pivot``) pairs whose exact Jaccard score meets the threshold."""

        def is_similar(shingle_sets: Column) -> Column:
            node_shingles = shingle_sets[0]
            pivot_shingles = shingle_sets[1]
            overlap = size(array_intersect(node_shingles, pivot_shingles)).cast(
                "bigint"
            )
            return self._suffices(overlap, size(node_shingles), size(pivot_shingles))

        pivot_texts = self.texts._replace(
            rows=self.texts.rows.toDF("pivot", "pivot_words")
        )
        with_pivot_text = size_aware_join(pairs, pivot_texts, ["pivot"], hot_keys=True)
        repartitioned = with_pivot_text.repartition(
            get_target_parallelism(pairs.sparkSession), "node"
        )
        meets_threshold = bind_once(
            array(self._shingles("words"), self._shingles("pivot_words")), is_similar
        )
        similar_pairs = size_aware_join(repartitioned, self.texts, ["node"]).where(
            meets_threshold
        )
        return materialize_with_stats(similar_pairs.select("node", "pivot"))

    def _pairs_with_leaders(self, buckets: DataFrame) -> DataFrame:
        """Pair each text with the candidate that has the most bucket collisions overall."""
        collision_count = (
            F.sum("size").over(Window.partitionBy("node")).alias("meetings")
        )
        scored = store(buckets.select("bucket", "node", collision_count))
        leaders = scored.groupBy("bucket").agg(
            F.max(struct("meetings", "node")).alias("leader")
        )
        candidates = size_aware_join(
            scored, materialize_with_stats(leaders), ["bucket"], hot_keys=True
        )
        pairs = candidates.groupBy("node").agg(F.max("leader")["node"].alias("pivot"))
        return pairs.where(col("node") != col("pivot"))

    def _unsettled(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return members that may still merge components, with ``component`` and bucket ``size``."""
        component_sizes = components.groupBy("component").agg(
            count("*").alias("group_size")
        )
        labeled = members.select(*_BUCKET_MEMBER_COLUMNS).join(
            components, "node", "left"
        )
        labeled = store(labeled.withColumn("component", coalesce("component", "node")))
        bucket_stats = labeled.groupBy("bucket").agg(
            (F.min("component") < F.max("component")).alias("is_mixed"),
            count("*").alias("size"),
            F.min("n_shingles").alias("smallest"),
        )
        unresolved_buckets = materialize_with_stats(
            bucket_stats.where("is_mixed").drop("is_mixed")
        )
        can_link = self._suffices(col("reach"), col("n_shingles"), col("smallest"))
        remaining = size_aware_join(
            labeled, unresolved_buckets, ["bucket"], hot_keys=True
        ).where(can_link)
        if not unresolved_buckets.n_rows:
            return remaining.limit(0)
        sizes = materialize_with_stats(component_sizes)
        return store(
            size_aware_join(remaining, sizes, ["component"], "left", hot_keys=True)
        )

    def _rare_shingle_buckets(self, nodes: DataFrame) -> DataFrame:
        """Bucket texts by their rarest shingles, using a prefix long enough to miss no match."""
        selected_texts = self.texts.rows.join(nodes, "node", "left_semi")
        hashes = transform(self._shingles("words"), lambda shingle: xxhash64(shingle))
        shingle_sets = selected_texts.select("node", hashes.alias("hashes"))
        n_shingles = size("hashes").cast("bigint").alias("n_shingles")
        occurrences = store(
            shingle_sets.select(
                "node", n_shingles, explode_outer("hashes").alias("bucket")
            )
        )
        shared_shingles = materialize_with_stats(
            occurrences.groupBy("bucket").count().where("count > 1")
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
        max_overlap = row_number().over(frequency_window).cast("bigint")
        ranked = size_aware_join(
            occurrences, shared_shingles, ["bucket"], hot_keys=True
        ).withColumn("reach", max_overlap)
        is_prefix = 100 * col("reach") >= self.threshold_percent * col("n_shingles")
        return ranked.where(is_prefix).select(*_BUCKET_MEMBER_COLUMNS)

    def _pivots(self, members: DataFrame, n_pivots: int) -> MaterializedTable:
        """Select pivots from each bucket's smallest components, as removing them may resolve it."""
        component_size_window = Window.partitionBy("bucket").orderBy(
            "group_size", "component", "node"
        )
        ranked = members.withColumn("rank", row_number().over(component_size_window))
        return materialize_with_stats(
            ranked.where(col("rank") <= n_pivots).select(
                *_BUCKET_MEMBER_COLUMNS, "component"
            )
        )

    def _pairs_with_pivots(
        self, members: DataFrame, pivots: MaterializedTable, compared_pairs: DataFrame
    ) -> DataFrame:
        """Pair members with pivots from other components, excluding pairs already compared."""
        renamed = pivots.rows.toDF(
            "bucket", "pivot", "pivot_size", "pivot_reach", "pivot_group"
        )
        candidates = size_aware_join(
            members, pivots._replace(rows=renamed), ["bucket"], hot_keys=True
        )
        max_overlap = least("reach", "pivot_reach")
        can_link = self._suffices(max_overlap, col("n_shingles"), col("pivot_size"))
        pair_key = [
            least("node", "pivot").alias("low"),
            greatest("node", "pivot").alias("high"),
        ]
        return (
            candidates.where((col("component") != col("pivot_group")) & can_link)
            .select("node", "pivot", *pair_key)
            .dropDuplicates(["low", "high"])
            .join(compared_pairs.select(*pair_key), ["low", "high"], "left_anti")
            .select("node", "pivot")
        )
