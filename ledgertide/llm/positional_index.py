"""Positional inverted index with phrase and proximity search.

The index is partitioned by document, as in a search engine. Each task groups its documents'
postings by term and writes them as one Parquet segment. Building the index requires no shuffle, and
even the most frequent term's posting list is distributed across all segments.

Phrase search intersects the terms' posting lists after subtracting each term's offset in the
phrase. The rarest term generates candidate positions, the second rarest prunes nearly all of them,
and the longer posting lists are checked only for the remaining candidates. Uses only built-in Spark
functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_first,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    when,
)

from ledgertide.llm.text import KEY, ascii_lower, document_key, matches, text_or_empty
from ledgertide.operators.joins import can_broadcast, size_aware_join
from ledgertide.runtime import MaterializedTable, store, materialize_with_stats

# Words are delimited by ASCII control characters, spaces and punctuation. These are listed
# individually because Java's regex engine uses a lookup table for them but tests ranges in turn.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD = f"[^{_SEPARATORS}]+"

# Sentinel term appended after a document's last word, so its position equals the document length.
_END_MARKER = ""
_MATCH_KEYS = (*KEY, "phrase_id", "start")


def index_terms(text: Column) -> Column:
    """Tokenize text into ASCII-lowercased index terms."""
    return matches(ascii_lower(text), WORD)


@dataclass(frozen=True)
class PositionalIndex:
    """Materialized postings: ``term``, ``doc_id``, the document's ``key_hash`` and ``position``."""

    segments: DataFrame

    @classmethod
    def build(cls, docs: DataFrame) -> "PositionalIndex":
        """Index every word of every row and write to shared storage. A null text has no words."""
        terms = posexplode(array_append(index_terms(text_or_empty()), _END_MARKER))
        keyed = docs.select("doc_id", *document_key(), "text")
        postings = keyed.select("doc_id", "key_hash", terms.alias("position", "term"))
        # Integers sort much faster than strings. End markers sort first so they can be read alone.
        sort_key = when(col("term") != _END_MARKER, F.hash("term")).otherwise(-(2**31))
        return cls(store(postings.sortWithinPartitions(sort_key)))

    def save(self, path: str) -> None:
        """Write the index to a new path for reuse in later searches."""
        self.segments.write.parquet(path, compression="zstd")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load a previously saved index."""
        return cls(spark.read.parquet(path))

    @property
    def postings(self) -> DataFrame:
        """The postings with both document ``KEY`` columns."""
        return self.segments.select("*", document_key()[0])

    def documents(self) -> DataFrame:
        """Return ``KEY``, ``doc_id`` and ``n_words`` for every indexed row."""
        end_markers = self.postings.where(col("term") == _END_MARKER)
        return end_markers.select(
            *KEY, "doc_id", col("position").cast("bigint").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``KEY``, ``phrase_id``, ``start`` and ``spread`` for every phrase match.

        ``phrases`` has a unique ``phrase_id`` and its ``terms``. Each term may occur up to ``slop``
        positions after its expected position, provided at least one term is not shifted. ``spread``
        is the maximum shift, or zero for an exact match. Terms may therefore be transposed, in
        which case a match at the beginning of a text has a negative ``start``.
        """
        if slop < 0:
            raise ValueError("The slop cannot be negative.")
        ranked_terms = store(self._by_rarity(phrases))
        shifted_terms = ranked_terms.withColumn(
            "shift", explode(sequence(lit(0), lit(slop)))
        )

        rarest_terms = materialize_with_stats(shifted_terms.where("rarity = 1"))
        seed_postings = size_aware_join(
            self.postings, rarest_terms, ["term"], hot_keys=True
        )
        start = col("position") - col("offset") - col("shift")
        candidates = seed_postings.groupBy(
            *KEY, "phrase_id", start.alias("start"), "n_terms"
        ).agg(F.min("shift").alias("least_shift"), F.min("shift").alias("spread"))
        candidates = self._intersect(store(candidates), shifted_terms, 2, lit(2))
        candidates = self._intersect(
            store(candidates), shifted_terms, 3, col("n_terms")
        )
        return candidates.where("least_shift = 0").select(*_MATCH_KEYS, "spread")

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Rank each phrase's terms from rarest, dropping phrases with a term not in the index."""
        terms = posexplode("terms").alias("offset", "term")
        query_terms = phrases.select("phrase_id", size("terms").alias("n_terms"), terms)
        frequencies = materialize_with_stats(
            self._lists_of(query_terms).groupBy("term").count()
        )
        frequency_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        return (
            size_aware_join(query_terms, frequencies, ["term"], "left", hot_keys=True)
            .withColumn("rarity", row_number().over(frequency_window))
            .withColumn("count", first("count").over(frequency_window))
            .where("count IS NOT NULL")
            .drop("count")
        )

    def _lists_of(
        self, query_terms: DataFrame, doc_keys: MaterializedTable | None = None
    ) -> DataFrame:
        """Return the terms' postings, filtered to ``doc_keys`` if that table can be broadcast."""
        postings = self.postings
        if doc_keys and can_broadcast(doc_keys):
            postings = size_aware_join(postings, doc_keys, KEY, "left_semi")
        terms = materialize_with_stats(query_terms.select("term").distinct())
        return size_aware_join(postings, terms, ["term"], "left_semi", hot_keys=True)

    def _intersect(
        self,
        candidates: DataFrame,
        query_terms: DataFrame,
        min_rank: int,
        max_rank: Column,
    ) -> DataFrame:
        """Keep candidates that match every term ranked ``min_rank`` to ``max_rank`` by rarity."""
        selected_terms = query_terms.where(
            col("rarity").between(min_rank, max_rank)
        ).drop("n_terms", "rarity")
        expected = size_aware_join(
            candidates,
            materialize_with_stats(selected_terms),
            ["phrase_id"],
            hot_keys=True,
        )
        expected = expected.withColumn("position", expr("start + offset + shift"))
        postings = self._lists_of(
            expected, materialize_with_stats(candidates.select(*KEY).distinct())
        )
        match_stats = (
            expected.join(postings, [*KEY, "position", "term"], "left_semi")
            .groupBy(*candidates.columns, "offset")
            .agg(F.min("shift").alias("shift"))
            .groupBy(*_MATCH_KEYS, "n_terms")
            .agg(
                F.min(least("least_shift", "shift")).alias("least_shift"),
                F.max(greatest("spread", "shift")).alias("spread"),
                count("*").alias("n_found"),
            )
        )
        complete_matches = match_stats.where(
            col("n_found") == max_rank - min_rank + 1
        ).drop("n_found")
        return complete_matches.unionByName(candidates.where(col("n_terms") < min_rank))
