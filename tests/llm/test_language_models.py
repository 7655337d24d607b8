"""Test the context-tree and unigram language models against textbook reference implementations."""

import math
import statistics
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright

from ledgertide.llm import context_tree, queries, unigrams
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    read_sample_rows,
    split_words,
)


class ReferenceContextTree:
    """Bit-by-bit context-tree weighting with the standard sequential updates."""

    def __init__(self, depth):
        self.depth = depth
        # Per node: counts of zeros and ones, then the logs of the Krichevsky-Trofimov (KT)
        # estimate, the product of the child probabilities and the weighted probability.
        self.nodes = defaultdict(lambda: (0, 0, 0.0, 0.0, 0.0))

    def code(self, text, learn):
        """Return the text's code length in bits, updating the tree only if ``learn`` is true."""
        content = b"\n" * self.depth + b" ".join(split_words(text)) + b"\n"
        nats = 0.0
        for pos in range(self.depth, len(content)):
            bits = f"{content[pos]:08b}"
            for i, bit in enumerate(bits):
                nats -= self._update(
                    content[pos - self.depth : pos], bits[:i], int(bit), learn
                )
        return nats / math.log(2)

    def _update(self, context, bit_prefix, bit, learn):
        log_delta = 0.0
        for suffix_start in range(self.depth + 1):
            key = (context[suffix_start:], bit_prefix)
            zeros, ones, log_kt, log_children, log_weighted = self.nodes[key]
            log_kt += math.log(((zeros, ones)[bit] + 0.5) / (zeros + ones + 1))
            log_children += log_delta
            log_mean = max(log_kt, log_children) + math.log(
                (1 + math.exp(-abs(log_kt - log_children))) / 2
            )
            log_delta = (log_mean if suffix_start else log_kt) - log_weighted
            if learn:
                self.nodes[key] = (
                    zeros + 1 - bit,
                    ones + bit,
                    log_kt,
                    log_children,
                    log_weighted + log_delta,
                )
        return log_delta


def reference_unigram_scores(rows, is_train):
    tokens = [[*split_words(text), b""] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), doc_tokens in zip(rows, tokens)
        if is_train(doc_id)
        for token in doc_tokens
    )
    total = counts.total()
    for (doc_id, _), doc_tokens in zip(rows, tokens):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        yield doc_id, len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), total, score


def is_odd(doc_id):
    return doc_id is not None and doc_id % 2 == 1


@pytest.mark.parametrize(("depth", "broadcast_grams"), [(3, 10**6), (2, 0), (0, 10**6)])
def test_code_lengths_match_sequential_reference(spark, depth, broadcast_grams):
    rows = [*[(i, prose(i, 60)) for i in range(6)], *EDGE_CASE_DOCUMENTS[:-1]]
    tree = ReferenceContextTree(depth)
    for doc_id, text in rows:
        if is_odd(doc_id):
            tree.code(text, learn=True)
    scores_df = context_tree.score_documents(
        documents(spark, rows), pmod("doc_id", 2) == 1, depth, broadcast_grams
    )
    assert_same_rows(
        scores_df.select("doc_id", "n_bytes", "bits"),
        [
            (doc_id, len(b" ".join(split_words(text))) + 1, tree.code(text, False))
            for doc_id, text in rows
        ],
    )


def test_byte_probabilities_sum_to_one_with_large_counts(spark):
    counts = {ord("a") << 8 | byte: 0 for byte in range(256)} | {
        0x6162: 10**13,
        0x6263: 5,
    }
    counts_df = spark.createDataFrame(counts.items(), "gram bigint, count bigint")
    context_a_df = context_tree.compute_code_lengths(counts_df, depth=1).where(
        shiftright("gram", 8) == ord("a")
    )
    assert context_a_df.agg(F.sum(F.pow(2, -col("bits")))).first()[0] == pytest.approx(
        1
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS])
def test_untrained_models_give_eight_bits_per_byte_and_zero_unigram_score(spark, rows):
    docs_df = documents(spark, rows)
    is_train = lit(False)
    scores_df = context_tree.score_documents(docs_df, is_train, depth=1)
    assert_same_rows(scores_df.select("bits_per_byte"), [(8.0,)] * len(rows))
    assert (
        unigrams.unigram_scores(docs_df, is_train)
        .where("base_score != 0 OR n_known > 0")
        .isEmpty()
    )


@pytest.mark.parametrize("common_words", [0, 30, 10**6])
def test_unigram_scores_are_independent_of_broadcast_size(spark, common_words):
    rows = [*[(i, prose(i, 60)) for i in range(6)], *EDGE_CASE_DOCUMENTS]
    scores_df = unigrams.unigram_scores(
        documents(spark, rows), pmod("doc_id", 2) == 1, common_words
    )
    expected = {
        (doc_id or 0, *rest) for doc_id, *rest in reference_unigram_scores(rows, is_odd)
    }
    assert_same_rows(scores_df.drop("key_hash"), expected)


def test_query_compresses_held_out_fold_better_than_zlib(spark, sample_dir):
    def is_train(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    result = queries.language_model_scores(spark, sample_dir).collect()
    expected = [
        (doc_id, not is_train(doc_id), *rest)
        for doc_id, *rest in reference_unigram_scores(rows, is_train)
    ]
    assert_same_rows([row[:6] for row in result], expected)

    corpus = b"\n".join(b" ".join(split_words(text)) for _, text in rows)
    held_out_bits_per_byte = statistics.median(
        row.bits_per_byte for row in result if row.held_out
    )
    assert held_out_bits_per_byte < 8 * len(zlib.compress(corpus, 9)) / len(corpus)
    assert all(math.isfinite(row.score) and row.score < 0 for row in result)
