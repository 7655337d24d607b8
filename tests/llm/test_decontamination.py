"""Test index-based benchmark decontamination against a sliding-window reference."""

import random
import re
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from ledgertide.llm import decontamination, queries
from ledgertide.llm.positional_index import PositionalIndex
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    sha256,
    read_sample_rows,
)

BENCHMARK_ITEMS = [
    (2, prose(1, 30)),
    (10, prose(1, 12)),
    (10, prose(1, 12)),
    (3, "Short, but complete!"),
    (4, "la " * 11),
    (5, "one"),
    (6, "école İ"),
    (7, "?!"),
    (8, None),
    (None, prose(2, 10)),
]
CORPUS = [
    (1, f"{prose(3, 20)} {prose(1, 30)} {prose(4, 5)} {prose(1, 10)}"),
    (2, prose(1, 9)),
    (3, prose(1, 15).replace(" ", "_--\n").replace("e", "E")),
    (4, "SHORT but complete. Short but not complete; short but"),
    (5, "la " * 9 + "di " + "la " * 25),
    (6, prose(2, 10)),
    (7, "Écolé İ ÉCOLE İ"),
    *EDGE_CASE_DOCUMENTS,
]


def terms(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_decontaminate(rows, items):
    items_by_ngram = {}
    for item_id, text in items:
        words = terms(text)
        for start in range(max(len(words) - 9, bool(words))):
            items_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, text in rows:
        words = terms(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, items_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(words[start : start + length]):
                    hit_positions = hit_positions | set(range(start, start + length))
                    matched_ids = matched_ids | item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_report_matches_sliding_window_reference(spark, either_route):
    report_df = decontamination.contamination_report(
        documents(spark, CORPUS), benchmark(spark, BENCHMARK_ITEMS)
    )
    rows = report_df.collect()
    assert_same_rows(rows, reference_decontaminate(CORPUS, BENCHMARK_ITEMS))
    hits_by_doc = {row.doc_id: (row.n_hit, row.item_ids) for row in rows}
    assert [hits_by_doc[doc_id] for doc_id in (1, 2, 5, 6)] == [
        (40, ["10", "2"]),
        (0, []),
        (25, ["4"]),
        (10, []),
    ]


@pytest.mark.parametrize(("rows", "items"), [([], BENCHMARK_ITEMS), (CORPUS[:3], [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    report_df = decontamination.contamination_report(
        documents(spark, rows), benchmark(spark, items)
    )
    assert_same_rows(report_df, reference_decontaminate(rows, items))


def test_drops_contaminated_documents(spark):
    clean_rows = [
        row
        for row, result in zip(CORPUS, reference_decontaminate(CORPUS, BENCHMARK_ITEMS))
        if not result[-1]
    ]
    result_df = decontamination.drop_contaminated(
        documents(spark, CORPUS), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_same_rows(result_df, documents(spark, clean_rows))


def test_proximity_search_on_saved_index_matches_brute_force(spark, output):
    rng, slop = random.Random(0), 2
    texts = [rng.choices("abcdef", [8, 5, 3, 2, 1, 1], k=40) for _ in range(10)]
    phrases = [rng.choices("abcdefg", k=1 + i % 5) for i in range(20)]
    expected = []
    for doc_id, words in enumerate(texts):
        for phrase_id, phrase in enumerate(phrases):
            padded = [None] * slop + words
            for start in range(len(padded)):
                windows = [
                    padded[start + i : start + i + slop + 1] for i in range(len(phrase))
                ]
                offsets = [
                    window.index(term)
                    for term, window in zip(phrase, windows)
                    if term in window
                ]
                if len(offsets) == len(phrase) and min(offsets) == 0:
                    expected.append((doc_id, phrase_id, start - slop, max(offsets)))

    PositionalIndex.build(documents(spark, enumerate(map(" ".join, texts)))).save(
        output
    )
    phrases_df = spark.createDataFrame(
        enumerate(phrases), "phrase_id bigint, terms array<string>"
    )
    matches_df = PositionalIndex.load(spark, output).search(phrases_df, slop)
    assert {spread for *_, spread in expected} == {0, 1, 2}
    assert_same_rows(matches_df.drop("key_hash"), expected)


def test_index_stores_all_postings_in_segments_grouped_by_term(spark):
    index = PositionalIndex.build(documents(spark, EDGE_CASE_DOCUMENTS))
    expected = [
        (doc_id, position, term.decode())
        for doc_id, text in EDGE_CASE_DOCUMENTS
        for position, term in enumerate([*terms(text), b""])
    ]
    actual = index.postings.select("doc_id", "position", "term").collect()
    assert Counter(map(tuple, actual)) == Counter(expected)

    term_col_index = index.segments.columns.index("term")
    terms_per_file = [
        pq.read_table(file)[term_col_index].to_pylist()
        for file in index.segments.inputFiles()
    ]
    assert sum(map(len, terms_per_file)) == len(expected)
    assert all(
        len(list(groupby(file_terms))) == len(set(file_terms))
        for file_terms in terms_per_file
    )


def test_query_matches_sliding_window_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = list(
        reference_decontaminate(
            rows, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
        )
    )
    assert any(is_hit for *_, is_hit in expected)
    assert_same_rows(
        queries.benchmark_leaks(spark, sample_dir),
        [
            (*counts, len(ids), sha256(",".join(ids)), is_hit)
            for *counts, ids, is_hit in expected
        ],
    )
