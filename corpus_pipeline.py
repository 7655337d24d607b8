"""A five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables, and processes the previous stage's full output.
All stages but the last preserve the input columns, and empty input produces empty output. ``run``
persists each result as Parquet in the shared directory, so losing an executor never triggers
recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, sha2, when

from ledgertide.llm import bpe, decontamination, minhash, quality, secrets
from ledgertide.llm.queries import read_documents
from ledgertide.runtime import store
from ledgertide.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or unlike those trusted in ``labels``."""
    trusted_docs = quality.filter_trusted_documents(
        docs, read_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(trusted_docs, docs)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID."""
    return minhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars`` for masked documents. No rows are dropped."""
    masked_docs = secrets.redact_documents(
        docs, secrets.SecretClassifier.starter(spark)
    )
    masked_length = when(col("text").contains(secrets.MASK), length("text"))
    return masked_docs.withColumn("n_chars", coalesce(masked_length, col("n_chars")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded text's SHA-256 per row."""
    tokenized_docs = bpe.tokenize_documents(docs, bpe.Tokenizer(spark))
    return tokenized_docs.withColumn("decoded_sha256", sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", mask_secrets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the tokens of the remaining documents."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
