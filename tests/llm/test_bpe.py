"""Test that token IDs match tiktoken on unchunked text and decode to the original bytes."""

import struct
from functools import cache

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgertide.llm import bpe, queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, sha256, read_sample_rows
from tests.samples import get_physical_plan


@cache
def vocabulary(chunk_chars: int) -> bpe.Vocabulary:
    return bpe.Vocabulary(bpe.read_ranks(bpe.default_rank_file()), chunk_chars)


@cache
def plain_encoding() -> tiktoken.Encoding:
    ranks = bpe.read_ranks(bpe.default_rank_file())
    return tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


FRAGMENTS = [
    *"aZ9é漢😀_'.、 \n\t \x1c\x85²́",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    st.sampled_from([1, 4]),
)
def test_chunking_preserves_token_ids(text, chunk_chars):
    assert "".join(bpe.split_at_token_boundaries(text, chunk_chars)) == text
    assert vocabulary(chunk_chars).encode(
        text
    ).tolist() == plain_encoding().encode_ordinary(text)


def test_long_runs_without_token_boundaries_round_trip():
    text = "a" * 200_000 + " " * 1_200_000 + "b"
    ids = vocabulary(bpe.CHUNK_CHARS).encode(text).tolist()
    assert plain_encoding().decode_bytes(ids) == text.encode()


def test_tokenizes_edge_case_documents_without_truncation(spark):
    tokenizer = bpe.Tokenizer(spark, chunk_chars=100)
    expected = []
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        ids = plain_encoding().encode_ordinary(text or "")
        expected.append((doc_id, ids, len(ids), (text or "").encode()))
    assert_same_rows(
        bpe.tokenize_documents(documents(spark, EDGE_CASE_DOCUMENTS), tokenizer),
        expected,
    )
    assert bpe.tokenize_documents(documents(spark, []), tokenizer).collect() == []


def test_separate_encode_and_decode_round_trip(spark):
    tokenizer = bpe.Tokenizer(spark)
    decoded_df = documents(spark, EDGE_CASE_DOCUMENTS).select(
        tokenizer.decode(tokenizer.encode("text"))
    )
    assert_same_rows(
        decoded_df, [((text or "").encode(),) for _, text in EDGE_CASE_DOCUMENTS]
    )


def test_decode_handles_partial_utf8_character(spark):
    partial_ids = plain_encoding().encode_ordinary("😀")[:1]
    ids_df = spark.createDataFrame([(partial_ids,), (None,), ([],)], "ids array<int>")
    decoded_df = ids_df.select(bpe.Tokenizer(spark).decode(col("ids")))
    assert_same_rows(decoded_df, [(b"\xf0\x9f\x98",), (b"",), (b"",)])


def test_query_hashes_ids_and_bytes_and_encodes_once(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = plain_encoding().encode_ordinary(text)
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((doc_id, len(ids), sha256(packed_ids), sha256(text)))
    result_df = queries.token_round_trip(spark, sample_dir)
    assert get_physical_plan(result_df).count("bpe_round_trip(") == 1
    assert_same_rows(result_df, expected)
