"""Byte-level BPE encoding and decoding using tiktoken with a local rank file."""

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size

from ledgertide.llm.tasks import limit_arrow_batches
from ledgertide.llm.text import text_or_empty

# Pre-tokenization pattern. BPE merges are applied only within each matched piece.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"
CHUNK_CHARS = 2**15

# Pre-tokenization never matches or looks across the start of whitespace, or the boundary between
# a word and trailing punctuation.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[!-/:-@\[-`{-~、。，])"
)


def default_rank_file() -> str:
    """Return the path of the 50,000-token rank file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a vocabulary from a rank file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        fields = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in fields}


def split_at_token_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text into chunks of about ``chunk_chars`` without changing its tokenization."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class Vocabulary:
    """BPE merge ranks, with encoders built lazily once per Python worker."""

    def __init__(self, ranks: dict[bytes, int], chunk_chars: int = CHUNK_CHARS):
        if chunk_chars < 1:
            raise ValueError("A chunk must hold at least one character.")
        self.ranks = ranks
        self.chunk_chars = chunk_chars

    @cached_property
    def of_texts(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def of_pieces(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text of any length into token ids."""
        chunks = split_at_token_boundaries(text, self.chunk_chars)
        return np.concatenate(
            [np.array(self._encode_chunk(chunk), np.int32) for chunk in chunks]
        )

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text into a list of token ids. Nulls produce empty lists."""
        ids = [self.encode(text or "") for text in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.int32()))

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids into raw bytes."""
        decoded = [
            self.of_texts.decode_bytes(ids.tolist()) for ids in _id_arrays(id_lists)
        ]
        return pa.array(decoded, pa.binary())

    def _encode_chunk(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self.chunk_chars:
            return self.of_texts.encode_ordinary(chunk)
        # Pre-tokenize here, since a long run with no boundary can exceed tiktoken's regex limits.
        pieces = regex.findall(SPLIT_PATTERN, chunk)
        return [
            token for piece in pieces for token in self.of_pieces.encode_ordinary(piece)
        ]


class Tokenizer:
    """Tokenization UDFs backed by a vocabulary loaded on the driver and broadcast to executors."""

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | None = None,
        chunk_chars: int = CHUNK_CHARS,
    ):
        limit_arrow_batches(spark)
        vocabulary = Vocabulary(
            read_ranks(rank_file or default_rank_file()), chunk_chars
        )
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(self, text: Column) -> Column:
        """Encode text into token ids, treating null as empty and special tokens as plain text."""
        vocabulary = self._vocabulary

        @arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            return vocabulary.value.encode_all(texts)

        # Mark as nondeterministic so Catalyst does not rerun the UDF for every derived column.
        return bpe_encode.asNondeterministic()(text)

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids into raw bytes, which may end mid-character. Null gives empty bytes."""
        vocabulary = self._vocabulary

        @arrow_udf("binary")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return vocabulary.value.decode_all(id_lists)

        return bpe_decode(token_ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text, returning a struct of ``token_ids`` and ``decoded`` bytes.

        This uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
        """
        vocabulary = self._vocabulary

        @arrow_udf("token_ids array<int>, decoded binary")
        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode_all(texts)
            arrays = [ids, vocabulary.value.decode_all(ids)]
            return pa.StructArray.from_arrays(arrays, ["token_ids", "decoded"])

        return bpe_round_trip.asNondeterministic()(text)


def ids_sha256(token_ids: Column) -> Column:
    """Return the SHA-256 hex digest of token ids serialized as little-endian uint32 values."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        digests = [
            hashlib.sha256(ids.astype("<u4")).hexdigest()
            for ids in _id_arrays(id_lists)
        ]
        return pa.array(digests, pa.string())

    return hash_token_ids(token_ids)


def _id_arrays(id_lists: pa.Array) -> Iterator[np.ndarray]:
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_pylist()
    return (ids[start:end] for start, end in zip(offsets, offsets[1:]))


def tokenize_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``decoded`` bytes.

    Produces one output row per input row without a shuffle, including rows with null or duplicate
    ids. Null or empty text has no tokens, long text is not truncated, and other columns are
    ignored.
    """
    tokenized = docs.select(
        "doc_id", tokenizer.round_trip(text_or_empty()).alias("both")
    )
    n_tokens = size("both.token_ids").cast("bigint").alias("n_tokens")
    return tokenized.select("doc_id", "both.token_ids", n_tokens, "both.decoded")
