"""Near-duplicate detection using circulant MinHash (Li and Li, 2022, "C-MinHash").

Two permutations replace the usual hundreds. The first permutes shingles over a fixed universe, and
each signature value is the minimum under a successive circular shift of the second. LSH banding
assigns texts to buckets, and ``linking`` verifies candidates against their full shingle sets.

Texts with identical word sequences are deduplicated before bucketing, so each exact duplicate costs
one row. Only texts that share a bucket are read a second time.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
)

from ledgertide.llm.linking import N_PIVOTS, NearDuplicateLinker
from ledgertide.llm.tasks import Batches, map_batches
from ledgertide.llm.text import (
    WHITESPACE_TOKEN_PATTERN,
    KEY,
    ascii_lower,
    document_key,
    key_documents,
    matches,
    text_or_empty,
)
from ledgertide.operators.joins import size_aware_join
from ledgertide.runtime import store, materialize_with_stats

UNIVERSE_BITS = 20
# Shingles are looked up in blocks of this size to bound memory usage on long texts.
SHINGLE_BLOCK_SIZE = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingling, similarity threshold and LSH parameters for near-duplicate detection.

    Two texts of Jaccard similarity j share no bucket with probability (1 - j**band_rows)**n_bands.
    The defaults give 5e-7 at 0.8 and 1e-10 at 0.85. A lower threshold needs fewer rows per band.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    n_bands: int = 48
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                self.shingle_words, self.threshold_percent, self.n_bands, self.band_rows
            )
            < 1
        ):
            raise ValueError(
                "Shingles, threshold, bands and rows must all be positive."
            )


def shingle_hashes(words: list[bytes], shingle_words: int) -> np.ndarray:
    """Return the distinct 64-bit shingle hashes of a non-empty list of words."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    width = min(shingle_words, len(words))
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (
            hashes ^ (hashes >> 32) ^ word_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


class CirculantMinHash:
    """Computes C-MinHash signatures from two permutations and hashes their bands to LSH buckets."""

    def __init__(self, settings: SimilaritySettings):
        rng = np.random.default_rng(settings.seed)
        shape = (settings.n_bands, settings.band_rows)
        self.n_hashes = settings.n_bands * settings.band_rows
        self.initial = rng.permutation(2**UNIVERSE_BITS).astype(np.uint32)
        circulant = rng.permutation(2**UNIVERSE_BITS).astype(np.uint32)
        # Append the prefix so that all circular shifts of an element are contiguous.
        self.wrapped = np.concatenate([circulant, circulant[: self.n_hashes - 1]])
        self.multipliers = rng.integers(0, 2**64, shape, np.uint64) | np.uint64(1)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum value over all shingles for each shift of the second permutation."""
        elements = self.initial[hashes >> (64 - UNIVERSE_BITS)]
        shifts = sliding_window_view(self.wrapped, self.n_hashes)
        block_starts = range(0, len(elements), SHINGLE_BLOCK_SIZE)
        return np.min(
            [
                shifts[elements[start : start + SHINGLE_BLOCK_SIZE]].min(0)
                for start in block_starts
            ],
            axis=0,
        )

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket ID per band."""
        bands = self.signature(hashes).reshape(self.multipliers.shape)
        return (bands * self.multipliers).sum(axis=1).view(np.int64)


def _compute_signatures(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Compute each row's normalized text digest, shingle count and LSH buckets."""
    hasher = docs.sparkSession.sparkContext.broadcast(CirculantMinHash(settings))

    def hash_text(text: bytes) -> tuple[bytes | None, int, np.ndarray | None]:
        if not (words := text.lower().split()):
            return None, 0, None
        hashes = shingle_hashes(words, settings.shingle_words)
        return (
            hashlib.sha256(b" ".join(words)).digest(),
            len(hashes),
            hasher.value.buckets(hashes),
        )

    def hash_batches(batches: Batches) -> Batches:
        for batch in batches:
            digests, shingle_counts, buckets = zip(
                *map(hash_text, batch["content"].to_pylist())
            )
            yield (
                batch.drop_columns(["content"])
                .append_column("digest", pa.array(digests, pa.binary()))
                .append_column("n_shingles", pa.array(shingle_counts, pa.int64()))
                .append_column("buckets", pa.array(buckets, pa.list_(pa.int64())))
            )

    content = text_or_empty().cast("binary").alias("content")
    texts = docs.select(*document_key(), col("doc_id").cast("bigint"), content)
    key_schema = "key_id bigint, key_hash bigint, doc_id bigint"
    signature_schema = "digest binary, n_shingles bigint, buckets array<bigint>"
    return map_batches(texts, hash_batches, f"{key_schema}, {signature_schema}")


def _assign_duplicate_groups(
    docs: DataFrame, settings: SimilaritySettings, n_pivots: int
) -> DataFrame:
    """Return each row's ``KEY``, ``doc_id``, ``n_shingles`` and canonical row ``first``, if any."""
    signatures = store(_compute_signatures(docs, settings))
    deduplicated = (
        signatures.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min(struct(isnull("doc_id").alias("lacks_id"), *KEY, "doc_id")).alias(
                "first"
            ),
            first("buckets").alias("buckets"),
        )
    )
    texts = store(deduplicated.withColumn("node", monotonically_increasing_id()))

    bucket_members = texts.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    bucket_sizes = bucket_members.groupBy("bucket").agg(count("*").alias("size"))
    shared_buckets = materialize_with_stats(bucket_sizes.where("size > 1"))
    buckets = store(
        size_aware_join(bucket_members, shared_buckets, ["bucket"], hot_keys=True)
    )

    candidates = texts.join(buckets.select("node").distinct(), "node", "left_semi")
    candidate_keys = materialize_with_stats(
        candidates.select("node", *[col("first")[k].alias(k) for k in KEY])
    )
    words = concat_ws(
        " ", matches(ascii_lower(text_or_empty()), WHITESPACE_TOKEN_PATTERN)
    ).alias("words")
    candidate_texts = size_aware_join(
        docs.select(*document_key(), "text"), candidate_keys, KEY
    ).select("node", words)
    linker = NearDuplicateLinker(
        materialize_with_stats(candidate_texts.distinct()),
        settings.shingle_words,
        settings.threshold_percent,
        n_pivots,
    )

    labeled = texts.join(linker.components(buckets), "node", "left")
    labeled = store(
        labeled.select("digest", "first", coalesce("component", "node").alias("group"))
    )
    canonical_rows = materialize_with_stats(
        labeled.groupBy("group").agg(F.min("first").alias("first"))
    )
    canonical_by_digest = size_aware_join(
        labeled.drop("first"), canonical_rows, ["group"], hot_keys=True
    ).drop("group")
    rows = signatures.drop("buckets")
    return size_aware_join(
        rows,
        materialize_with_stats(canonical_by_digest),
        ["digest"],
        "left",
        hot_keys=True,
    )


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    n_pivots: int = N_PIVOTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each text is ASCII-lowercased, split on whitespace and converted to a set of word shingles. A
    text shorter than the shingle size yields one shingle. Two texts are linked if their Jaccard
    similarity meets the threshold. ``component_id`` is the minimum ID in the row's connected
    component, and ``kept`` is true if that is the row's own ID. ``n_pivots`` only affects
    performance.

    A null or blank text has no shingles and is never linked. Duplicate rows get identical results.
    A null ID is used only if the component has no other ID. Other columns are ignored.
    """
    component_id = coalesce(col("first")["doc_id"], col("doc_id"))
    return _assign_duplicate_groups(docs, settings, n_pivots).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    A single row with the minimum ID is kept, even if that ID or the entire row is duplicated. Rows
    with no words belong to no group and are all kept.
    """
    is_canonical = expr(" AND ".join(f"{name} = first.{name}" for name in KEY)).alias(
        "is_first"
    )
    grouped = _assign_duplicate_groups(docs, settings, N_PIVOTS).where("n_shingles > 0")
    duplicate_counts = (
        grouped.groupBy(*KEY, is_canonical).count().where("NOT is_first OR count > 1")
    )
    duplicate_keys = materialize_with_stats(duplicate_counts.drop("count"))
    deduplicated = size_aware_join(
        key_documents(docs), duplicate_keys, KEY, "left_anti"
    )
    repeated_canonical_keys = duplicate_keys._replace(
        rows=duplicate_keys.rows.where("is_first")
    )
    if not repeated_canonical_keys.rows.isEmpty():
        canonical_copies = size_aware_join(
            key_documents(docs), repeated_canonical_keys, KEY, "left_semi"
        )
        deduplicated = deduplicated.union(canonical_copies.dropDuplicates(list(KEY)))
    return deduplicated.select("row.*")
