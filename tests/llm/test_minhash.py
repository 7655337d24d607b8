"""Tests for MinHash near-duplicate grouping against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from ledgertide.llm import minhash, queries
from ledgertide.llm.components import connected_components
from ledgertide.llm.linking import NearDuplicateLinker
from ledgertide.runtime import materialize_with_stats
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    read_sample_rows,
    split_words,
)


def shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(n_nodes, edges):
    """Return the smallest node ID in each node's connected component."""
    groups = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((groups[src], groups[dst]))
        groups = [low if group == high else group for group in groups]
    return groups


def reference_near_duplicates(rows, width):
    shingle_sets = [shingles(text, width) for _, text in rows]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    groups = find_connected_components(len(rows), edges)
    for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups):
        ids = [
            id_
            for (id_, _), other in zip(rows, groups)
            if other == group and id_ is not None
        ]
        yield doc_id, len(shingle_set), min(ids, default=None), doc_id == min(
            ids, default=None
        )


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def make_adversarial_corpus():
    texts = [apply_random_edits(prose(1, 150), i % 6, i) for i in range(60)]
    texts += [f"{prose(2, 120)} {prose(100 + i, 8 + i)}" for i in range(40)]
    # A chain where only adjacent texts are similar, then pairs at and just below the threshold.
    texts += [make_numbered_words(8 * i, 8 * i + 100) for i in range(12)]
    texts += [make_numbered_words(1000, end) for end in (1084, 1104)]
    texts += [make_numbered_words(2000, end) for end in (2083, 2104)]
    texts += ["Two  WORDS", "two\nwords", "two words more", "É b", "é b"]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCUMENTS]


def test_signature_is_minimum_under_each_circulant_shift():
    hasher = minhash.CirculantMinHash(minhash.SimilaritySettings())
    hashes = minhash.shingle_hashes(split_words(prose(1, 700)), 5)
    circulant = hasher.wrapped[: 2**minhash.UNIVERSE_BITS]
    elements = hasher.initial[hashes >> (64 - minhash.UNIVERSE_BITS)]
    for permutation in (hasher.initial, circulant):
        assert np.array_equal(np.sort(permutation), np.arange(len(circulant)))
    for shift in (0, 1, hasher.n_hashes - 1):
        assert (
            hasher.signature(hashes)[shift]
            == np.roll(circulant, -shift)[elements].min()
        )


def test_signatures_estimate_jaccard_and_share_a_bucket_at_threshold():
    hasher = minhash.CirculantMinHash(minhash.SimilaritySettings())
    rng = np.random.default_rng(1)
    estimates = []
    for _ in range(2000):
        union = rng.integers(0, 2**64, 100, np.uint64)
        left, right = union[:90], union[10:]
        estimates.append(np.mean(hasher.signature(left) == hasher.signature(right)))
        assert (hasher.buckets(left) == hasher.buckets(right)).any()
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, i) for i in range(40, 99)],
        (7, 7),
        (99, 40),
    ]
    edges += [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(40)]
    expected = [
        (node, group)
        for node, group in enumerate(find_connected_components(160, edges))
        if node != group
    ]
    assert_same_rows(connected_components(spark.createDataFrame(edges)), expected)


def test_groups_match_all_pairs_reference(spark, either_route):
    rows = make_adversarial_corpus()
    assert_same_rows(
        minhash.near_duplicate_groups(documents(spark, rows)),
        reference_near_duplicates(rows, 5),
    )


def test_linker_matches_reference_with_single_bucket_and_pivot(spark):
    rng = random.Random(3)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(8, 10))) for _ in range(50)
    ]
    nodes = materialize_with_stats(
        spark.createDataFrame(enumerate(texts), "node bigint, words string")
    )
    members = [
        (0, len(texts), node, len(text.split())) for node, text in enumerate(texts)
    ]
    buckets = spark.createDataFrame(members, ["bucket", "size", "node", "n_shingles"])
    expected = reference_near_duplicates(list(enumerate(texts)), 1)
    assert_same_rows(
        NearDuplicateLinker(
            nodes, shingle_words=1, threshold_percent=80, n_pivots=1
        ).components(buckets),
        [
            (node, group)
            for node, _, group, is_canonical in expected
            if not is_canonical
        ],
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    near_duplicates = [
        (3, prose(1, 100)),
        (1, apply_random_edits(prose(1, 100), 1, 1)),
        (None, prose(1, 100)),
    ]
    result = minhash.drop_near_duplicates(
        documents(spark, [*near_duplicates, *EDGE_CASE_DOCUMENTS])
    )
    expected = documents(
        spark, [near_duplicates[1], *dict.fromkeys(EDGE_CASE_DOCUMENTS)]
    )
    assert result.columns == expected.columns
    assert_same_rows(result, expected)


def test_empty_input_returns_no_groups(spark):
    assert minhash.near_duplicate_groups(documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir), reference_near_duplicates(rows, 4)
    )
