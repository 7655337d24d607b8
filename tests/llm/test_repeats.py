"""Tests for repeated substring removal against a brute-force sliding-window count."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgertide.llm import queries
from ledgertide.llm.anchors import find_pieces
from ledgertide.llm.collection_bwt import TERMINATOR, write_bwt
from ledgertide.llm.repeats import remove_repeats
from ledgertide.llm.tasks import flatten_to_bytes
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    sha256,
    read_sample_rows,
)


def reference_remove_repeats(rows, width):
    """Yield the document ID, byte length, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                repeat_mask[i : i + width] = True
        boundaries = np.flatnonzero(np.diff(repeat_mask, prepend=False)).tolist()
        remaining = np.frombuffer(text, np.uint8)[~repeat_mask[:-1]].tobytes()
        yield doc_id, len(text), list(zip(boundaries[::2], boundaries[1::2])), remaining


def byte_strings(min_size):
    return st.text("ab\0", min_size=min_size, max_size=25).map(str.encode)


@settings(deadline=None)
@given(st.lists(st.tuples(byte_strings(1), st.integers(0, 4)), min_size=1, max_size=8))
def test_bwt_matches_sorted_suffixes_for_each_column(aligned_texts):
    sink = pa.BufferOutputStream()
    texts, columns = zip(*aligned_texts)
    write_bwt(sink, *flatten_to_bytes(pa.array(texts)), np.array(columns))

    for column, segment in enumerate(
        reversed(list(pa.ipc.open_stream(sink.getvalue())))
    ):
        suffix_starts = [
            (i, text, column - start) for i, (text, start) in enumerate(aligned_texts)
        ]
        suffixes = sorted(
            (text[offset:], i, text[offset - 1] if offset else TERMINATOR)
            for i, text, offset in suffix_starts
            if 0 <= offset <= len(text)
        )
        prev_suffixes = [b"", *[suffix for suffix, _, _ in suffixes]]
        assert segment.to_pylist() == [
            {
                "bwt": bwt_symbol,
                "lcp": len(os.path.commonprefix([suffix, prev])),
                "string_no": i,
            }
            for (suffix, i, bwt_symbol), prev in zip(suffixes, prev_suffixes)
        ]


@settings(deadline=None)
@given(st.lists(byte_strings(6), min_size=1, max_size=5), st.integers(1, 6))
def test_pieces_cover_each_window_once_and_align_identical_windows(texts, n_starts):
    pieces = pa.table(
        find_pieces(*flatten_to_bytes(pa.array(texts)), 6, n_starts)
    ).to_pylist()
    starts, alignments = [], {}
    for piece in pieces:
        text = texts[piece["text_no"]]
        for step in range(piece["times"] * piece["n_windows"]):
            start = piece["start"] + step
            offset = step % piece["n_windows"]
            window = text[start : start + 6]
            alignment = (piece["anchor"], piece["column"] + offset)
            assert window == text[piece["start"] + offset :][:6]
            assert alignments.setdefault(window, alignment) == alignment
            starts.append((piece["text_no"], start))
    assert starts == [
        (i, pos) for i, text in enumerate(texts) for pos in range(len(text) - 5)
    ]


def test_removes_repeats_at_window_size_boundary(spark, either_route):
    passage = prose(1, 200).encode("ascii", "ignore").decode()
    rows = [
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}]"),
        (3, f"<{passage[450:849]}>"),
        (4, f"[{passage[450:849]}]"),
        (5, "x" * 400),
        (6, "y" * 401),
        (7, "begin " + "ab" * 30_000 + " end"),
        (8, f"{prose(2, 90)}#{prose(3, 9)}%{prose(2, 90)}"),
        # The final characters of documents 9 and 10 share a leading UTF-8 byte.
        (9, prose(4, 90) + "é"),
        (10, prose(4, 90) + "ü"),
        # Documents 11 and 12 match 13 only if concatenated; windows must not span documents.
        (11, "p" * 250),
        (12, "q" * 250),
        (13, "p" * 250 + "q" * 250),
        *EDGE_CASE_DOCUMENTS,
    ]
    result = remove_repeats(documents(spark, rows)).collect()
    assert_same_rows(result, reference_remove_repeats(rows, 400))
    bytes_removed = {row.doc_id: row.n_bytes - len(row.kept) for row in result}
    assert [bytes_removed[doc_id] for doc_id in (1, 3, 5, 6, 7, 13)] == [
        400,
        0,
        0,
        401,
        60_000,
        0,
    ]


def test_splitting_skewed_anchors_finds_all_repeats(spark):
    rng = random.Random(0)

    def make_noise():
        return "".join(rng.choices("abc", k=rng.randint(0, 12)))

    rows = [(i, f"{make_noise()}boilerplate{make_noise()}") for i in range(150)]
    result = remove_repeats(documents(spark, rows), window_bytes=16, block_pieces=3)
    assert_same_rows(result, reference_remove_repeats(rows, 16))


@pytest.mark.parametrize("rows", [[], [(1, prose(1, 200))]])
def test_input_without_repeats_is_unchanged(spark, rows):
    assert_same_rows(
        remove_repeats(documents(spark, rows)), reference_remove_repeats(rows, 400)
    )


def test_repeated_passages_query_matches_reference(spark, sample_dir):
    expected = reference_remove_repeats(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 400
    )
    assert_same_rows(
        queries.repeated_passages(spark, sample_dir),
        [
            (doc_id, n, n - len(kept), len(spans), sha256(kept))
            for doc_id, n, spans, kept in expected
        ],
    )
