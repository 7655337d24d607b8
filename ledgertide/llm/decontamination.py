"""Detect and remove benchmark contamination in a training corpus."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
)

from ledgertide.llm.positional_index import PositionalIndex, index_terms
from ledgertide.llm.text import (
    KEY,
    key_documents,
    bind_once,
    text_or_empty,
    word_ngrams,
)
from ledgertide.operators.joins import size_aware_join
from ledgertide.runtime import store, materialize_with_stats

NGRAM_SIZE = 10


def extract_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Return ``phrase_id``, ``terms`` and the source ``item_ids`` for each distinct word n-gram.

    An item shorter than ``ngram_size`` words yields a single n-gram, or none if it has no words.
    """
    ngrams = bind_once(
        index_terms(text_or_empty()), lambda words: word_ngrams(words, ngram_size)
    )
    item_ngrams = benchmark.select(
        col("item_id").cast("string"), explode(ngrams).alias("terms")
    )
    unique_ngrams = item_ngrams.groupBy("terms").agg(
        collect_set("item_id").alias("item_ids")
    )
    return store(unique_ngrams.withColumn("phrase_id", monotonically_increasing_id()))


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    slop: int = 0,
) -> DataFrame:
    """Return ``KEY``, the word range [``start``, ``end``) and ``item_ids`` for each n-gram match.

    ``slop`` is the maximum number of extra words allowed within a match. ``spread`` is the actual
    number, which is zero for an exact match.
    """
    ngrams = extract_benchmark_ngrams(benchmark, ngram_size)
    ngram_metadata = materialize_with_stats(
        ngrams.select("phrase_id", size("terms").alias("length"), "item_ids")
    )
    matches = size_aware_join(
        store(index.search(ngrams, slop)), ngram_metadata, ["phrase_id"], hot_keys=True
    )
    end = col("start") + col("length") + col("spread")
    start = greatest("start", lit(0)).alias("start")
    return matches.select(*KEY, start, end.alias("end"), "spread", "item_ids")


def _count_newly_covered_words() -> Column:
    """Count the words in a match that are not covered by an earlier match in the same document."""
    preceding_rows = (
        Window.partitionBy(*KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return greatest(
        col("end") - greatest("start", F.max("end").over(preceding_rows)), lit(0)
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per input row.

    ``n_hit`` counts the words covered by at least one n-gram match. ``item_ids`` lists the distinct
    matching items, sorted as strings; items with a null id still match but are not listed. Null or
    empty text in either input has no words, and an empty benchmark matches nothing. Rows with null
    or duplicate ids are evaluated on their own text, and other columns are ignored.
    """
    index = PositionalIndex.build(docs)
    matches = find_benchmark_matches(index, benchmark, ngram_size, slop)
    hits = (
        matches.select(*KEY, "start", "end", explode_outer("item_ids").alias("item_id"))
        .withColumn("n_new", _count_newly_covered_words())
        .groupBy(*KEY)
        .agg(F.sum("n_new").alias("n_hit"), collect_set("item_id").alias("item_ids"))
    )
    return size_aware_join(
        index.documents(), materialize_with_stats(hits), KEY, "left"
    ).select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce(sort_array("item_ids"), array()).alias("item_ids"),
        isnotnull("n_hit").alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE, slop: int = 0
) -> DataFrame:
    """Drop the rows that ``contamination_report`` would flag, preserving all input columns."""
    matches = find_benchmark_matches(
        PositionalIndex.build(docs), benchmark, ngram_size, slop
    )
    contaminated_keys = materialize_with_stats(matches.select(*KEY).distinct())
    return size_aware_join(
        key_documents(docs), contaminated_keys, KEY, "left_anti"
    ).select("row.*")
