"""Secret detection and redaction, with a random forest to filter out false positives.

High-recall patterns generate candidates. Most are digests, identifiers or placeholders, so an MLlib
random forest scores each on its length, character class transitions, dictionary coverage, file
path and surrounding text (based on Saha et al., 2020, "Secrets in Source Code").
"""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgertide.errors import EmptyInputError
from ledgertide.llm.secret_features import (
    CONTEXT_CHARS,
    DICTIONARY,
    PREFILTER_PATTERN,
    Featurizer,
    find_candidate_spans,
)
from ledgertide.llm.starter_findings import generate_synthetic_findings
from ledgertide.llm.tasks import Batches, map_batches
from ledgertide.llm.text import KEY, split_around_spans, document_key, text_or_empty
from ledgertide.operators.joins import size_aware_join
from ledgertide.runtime import store, materialize_with_stats

# Maximum number of labelled findings used for training, sampled by a hash of their contents.
MAX_FINDINGS = 200_000
N_TREES = 40
MAX_DEPTH = 10
THRESHOLD = 0.5
MASK = "[REDACTED]"

# Predictions also depend on the path, so it is part of the join key.
_FILE_COLUMNS = (*KEY, "path")


@dataclass(frozen=True)
class SecretClassifier:
    """A fitted random forest and the featurizer used to train it."""

    forest: RandomForestClassificationModel
    featurizer: Featurizer

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Iterable[str] = DICTIONARY,
        max_findings: int = MAX_FINDINGS,
    ) -> "SecretClassifier":
        """Train on reviewed ``path``, ``before``, ``candidate``, ``after`` and ``is_secret`` rows.

        Unlabelled findings are dropped, and null text is treated as empty.
        """
        featurizer = Featurizer(dictionary)
        text_columns = [
            text_or_empty(name).alias(name)
            for name in ("path", "before", "candidate", "after")
        ]
        label = col("is_secret").cast("double").alias("label")
        labelled = findings.select(*text_columns, label).dropna()
        sample = labelled.orderBy(xxhash64(*labelled.columns)).limit(max_findings)

        def extract_features(batches: Batches) -> Batches:
            for batch in batches:
                fields = [column.to_pylist() for column in batch.columns[:4]]
                features = list(map(featurizer.features, *fields))
                yield pa.record_batch({"features": features, "label": batch["label"]})

        training_df = store(
            map_batches(
                sample, extract_features, "features array<double>, label double"
            )
        )
        if training_df.agg(F.max("label") - F.min("label")).first()[0] != 1:
            raise EmptyInputError(
                "Training needs findings that are secrets and some that are not."
            )
        estimator = RandomForestClassifier(numTrees=N_TREES, maxDepth=MAX_DEPTH, seed=0)
        forest = estimator.fit(
            training_df.withColumn("features", array_to_vector("features"))
        )
        return cls(forest, featurizer)

    @classmethod
    def starter(cls, spark: SparkSession) -> "SecretClassifier":
        """Train a default classifier on the output of ``generate_synthetic_findings``."""
        return cls.fit(spark.createDataFrame(generate_synthetic_findings()))

    def judge_candidates(
        self, docs: DataFrame, path_column: str | None = "source"
    ) -> DataFrame:
        """Return each candidate's ``KEY``, ``path``, ``begin``, ``end`` and ``probability``."""
        featurizer = self.featurizer

        def featurize_candidates(batches: Batches) -> Batches:
            for batch in batches:
                candidates = []
                for row in batch.to_pylist():
                    text = row.pop("text")
                    for begin, end in find_candidate_spans(text):
                        before = text[max(0, begin - CONTEXT_CHARS) : begin]
                        after = text[end : end + CONTEXT_CHARS]
                        features = featurizer.features(
                            row["path"], before, text[begin:end], after
                        )
                        candidates.append(
                            row | {"begin": begin, "end": end, "features": features}
                        )
                if candidates:
                    yield pa.RecordBatch.from_pylist(candidates)

        files = docs.select(*_file_key(path_column), text_or_empty().alias("text"))
        key_schema = "key_id bigint, key_hash bigint, path string"
        schema = f"{key_schema}, begin bigint, end bigint, features array<double>"
        featurized = map_batches(
            files.where(col("text").rlike(PREFILTER_PATTERN)),
            featurize_candidates,
            schema,
        )
        vectors = featurized.withColumn("features", array_to_vector("features"))
        predictions = self.forest.transform(vectors)
        probability = vector_to_array("probability")[1].alias("probability")
        return predictions.select(*_FILE_COLUMNS, "begin", "end", probability)


def _file_key(path_column: str | None) -> list[Column]:
    return [
        *document_key(),
        (text_or_empty(path_column) if path_column else lit("")).alias("path"),
    ]


def _scan_and_redact(
    docs: DataFrame,
    classifier: SecretClassifier,
    path_column: str | None,
    threshold: float,
) -> DataFrame:
    """Return each document as a ``row`` struct, with its findings and ``redacted`` text."""
    finding = struct("begin", "end", "probability")
    by_file = classifier.judge_candidates(docs, path_column).groupBy(*_FILE_COLUMNS)
    candidates_by_file = materialize_with_stats(
        by_file.agg(sort_array(collect_set(finding)).alias("candidates"))
    )
    keyed_docs = docs.select(*_file_key(path_column), struct("*").alias("row"))
    candidates = coalesce("candidates", array())
    text = col("row.text")
    redacted_text = array_join(split_around_spans(text, col("secrets")), MASK)
    return (
        size_aware_join(keyed_docs, candidates_by_file, _FILE_COLUMNS, "left")
        .withColumn("n_candidates", size(candidates).cast("bigint"))
        .withColumn(
            "secrets",
            F.filter(
                candidates, lambda candidate: candidate["probability"] >= threshold
            ),
        )
        .withColumn(
            "redacted", when(size("secrets") > 0, redacted_text).otherwise(text)
        )
    )


def scan_documents(
    docs: DataFrame,
    classifier: SecretClassifier,
    path_column: str | None = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_candidates``, ``secrets`` and ``redacted`` text for each input row.

    Each secret is a ``[begin, end)`` range of code points with a ``probability`` of at least the
    threshold. Its value is not reported. Texts are scanned in full. Null or empty text has no
    candidates and is unchanged, and a null path is treated as empty. Rows with a null or duplicate
    id are scored on their own text, and other columns are ignored.
    """
    scanned = _scan_and_redact(docs, classifier, path_column, threshold)
    return scanned.select("row.doc_id", "n_candidates", "secrets", "redacted")


def redact_documents(
    docs: DataFrame,
    classifier: SecretClassifier,
    path_column: str | None = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Redact the secrets that ``scan_documents`` finds in ``text``, keeping all rows and columns."""
    scanned = _scan_and_redact(docs, classifier, path_column, threshold)
    redacted_row = col("row").withField("text", col("redacted"))
    return scanned.select(redacted_row.alias("row")).select("row.*")
