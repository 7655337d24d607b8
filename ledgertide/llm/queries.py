"""Named queries over the corpus operators, with the signature ``query(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
Large outputs are reported as digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    substring_index,
)

from ledgertide.llm import (
    bpe,
    context_tree,
    decontamination,
    html_text,
    minhash,
    quality,
    repeats,
    secrets,
    unigrams,
    warc,
)
from ledgertide.llm.text import KEY
from ledgertide.runtime import make_run_path
from ledgertide.sources.tables import read_table

# Documents are assigned to folds by a checksum of their id. One fold is held out from training.
N_FOLDS = 7
HELD_OUT_FOLD = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned across all cores."""
    return read_table(spark, data_dir, "documents", costly_rows=True)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    tokenized = bpe.tokenize_documents(
        read_documents(spark, data_dir), bpe.Tokenizer(spark)
    )
    return tokenized.select(
        "doc_id",
        "n_tokens",
        bpe.ids_sha256(col("token_ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing duplicate substrings of 400 bytes or more."""
    return repeats.remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and its quality filter result."""
    docs = read_documents(spark, data_dir)
    trusted_docs = quality.filter_trusted_documents(
        docs, read_table(spark, data_dir, "labels")
    )
    return quality.evaluate_document_quality(
        docs, quality.fit_quality_model(trusted_docs, docs)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text of each page."""
    return html_text.extract_main_text(
        read_table(spark, data_dir, "pages", costly_rows=True)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context tree and word unigram models."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    scores = context_tree.score_documents(docs, ~is_held_out)
    return scores.join(unigrams.unigram_scores(docs, ~is_held_out), list(KEY)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secret spans and a digest of its redacted text."""
    classifier = secrets.SecretClassifier.starter(spark)
    return secrets.scan_documents(read_documents(spark, data_dir), classifier).select(
        "doc_id",
        "n_candidates",
        size("secrets").cast("bigint").alias("n_secrets"),
        (size("secrets") > 0).alias("has_secret"),
        "secrets",
        sha2(coalesce("redacted", lit("")), 256).alias("redacted_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words and items matched."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as deduplicated WARC files, then read them back and list the records."""
    archive_dir = make_run_path(spark, "archives")
    responses = warc.build_response_records(
        read_table(spark, data_dir, "pages", costly_rows=True)
    )
    warc.write_archives(warc.deduplicate(responses), archive_dir)
    return warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, with_payloads=False)
    ).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 80% similarity of four-word shingles."""
    settings = minhash.SimilaritySettings(shingle_words=4)
    return minhash.near_duplicate_groups(read_documents(spark, data_dir), settings)
