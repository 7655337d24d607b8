"""Tests for base quality counts against a Python reference and predictions on held-out labels."""

from collections import Counter

from pyspark.sql.functions import avg, col

from ledgertide.llm import quality, queries
from ledgertide.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, prose, read_sample_rows
from tests.samples import get_physical_plan

ZERO_WEIGHT_MODEL = quality.QualityModel((0.0,) * 8)


def reference_base_counts(doc_id, text):
    content = (text or "").encode()
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j for i, ngram in enumerate(trigrams) if counts[ngram] > 1 for j in range(3)
    }
    return (
        doc_id,
        len(words),
        len(b"".join(words).decode()),
        sum(byte in b"#*$%&|<>" for byte in content),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def make_distinct_words(count):
    return " ".join(f"w{i}" for i in range(count))


def test_base_counts_and_threshold_boundaries(spark):
    rows = [
        (1, make_distinct_words(49)),
        (2, make_distinct_words(50)),
        (3, make_distinct_words(30) + " x" * 30),
        (4, make_distinct_words(30) + " x" * 31),
        (5, "a b c A b c a b\nc a a a"),
        (6, "a a a a"),
        *EDGE_CASE_DOCUMENTS,
    ]
    result = quality.evaluate_document_quality(
        documents(spark, rows), ZERO_WEIGHT_MODEL
    ).collect()
    assert_same_rows(
        [row[:7] for row in result], [reference_base_counts(*row) for row in rows]
    )
    kept_by_id = {row.doc_id: row.kept for row in result}
    assert [kept_by_id[doc_id] for doc_id in (1, 2, 3, 4, 900)] == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_filter_threshold_is_inclusive_and_preserves_columns(spark):
    docs = documents(spark, [(1, make_distinct_words(64)), (2, None)])
    model = quality.QualityModel((-0.25,) * 8)
    assert_same_rows(
        quality.filter_by_quality(docs, model, -0.25), docs.where("doc_id = 1")
    )
    assert quality.filter_by_quality(docs, model, -0.249).isEmpty()


def test_counting_and_scoring_use_same_hash_buckets(spark):
    docs = documents(spark, [(1, f"{prose(1, 80)}, and so on!!")])
    model = quality.QualityModel(tuple(map(float, range(16))))
    counts = dict(quality.bucket_counts(docs, 16).collect())
    assert sum(counts.values()) == 2 * 85
    mean_bucket = sum(bucket * count for bucket, count in counts.items()) / (2 * 85)
    assert_same_rows(
        quality.evaluate_document_quality(docs, model).select("log_ratio"),
        [(mean_bucket,)],
    )


def test_model_has_zero_weights_without_trusted_documents(spark):
    empty_df = documents(spark, [])
    assert (
        quality.fit_quality_model(empty_df, documents(spark, EDGE_CASE_DOCUMENTS), 8)
        == ZERO_WEIGHT_MODEL
    )
    assert quality.fit_quality_model(empty_df, empty_df, 8) == ZERO_WEIGHT_MODEL
    assert (
        quality.evaluate_document_quality(empty_df, ZERO_WEIGHT_MODEL).collect() == []
    )


def test_trusted_documents_require_good_quality_and_no_toxic_label(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 0, 0),
        (5, None, 0),
        (None, 1, 0),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    docs = documents(spark, [(doc_id, "text") for doc_id in (1, 2, 3, 4, 5, 6, None)])
    assert_same_rows(
        quality.filter_trusted_documents(docs, labels_df).select("doc_id"), [(1,), (2,)]
    )


def test_predictions_agree_with_held_out_labels(spark, larger_sample_dir):
    docs = queries.read_documents(spark, larger_sample_dir)
    labels = read_table(spark, larger_sample_dir, "labels")
    is_held_out = col("doc_id") % 2 == 0
    trusted = quality.filter_trusted_documents(docs, labels.where(~is_held_out))
    predictions = quality.evaluate_document_quality(
        docs, quality.fit_quality_model(trusted, docs)
    )
    holdout_df = predictions.where("NOT base_failed").join(
        labels.where(is_held_out), "doc_id"
    )
    pass_rate = dict(
        holdout_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate[1] >= 0.99 and pass_rate[0] <= 0.1


def test_quality_query_avoids_python_udfs_and_keeps_most_documents(spark, sample_dir):
    result = queries.quality_verdicts(spark, sample_dir)
    assert "Python" not in get_physical_plan(result)
    rows = result.collect()
    samples = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        [row[:7] for row in rows], [reference_base_counts(*row) for row in samples]
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert sum(row.kept for row in rows) > 0.85 * sum(
        not row.base_failed for row in rows
    )
