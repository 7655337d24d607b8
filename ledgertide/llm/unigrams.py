"""A word unigram model with add-one smoothing, used as a baseline for other language models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    length,
    lit,
    log10,
    octet_length,
    when,
)

from ledgertide.llm.text import (
    WHITESPACE_TOKEN_PATTERN,
    KEY,
    ascii_lower,
    document_key,
    matches,
    text_or_empty,
)
from ledgertide.operators.joins import salted_join
from ledgertide.runtime import store

# Limits on the number and byte length of the most frequent words to broadcast. Broadcasting keeps
# most tokens, including the hot keys, out of the shuffle. Other words use a salted join.
COMMON_WORDS = 2**19
COMMON_WORD_BYTES = 24

# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""


def _tokenize(docs: DataFrame) -> DataFrame:
    words = matches(ascii_lower(text_or_empty()), WHITESPACE_TOKEN_PATTERN)
    keyed_docs = docs.select(*document_key(), "text")
    return keyed_docs.select(
        *KEY, explode(array_append(words, _END_TOKEN)).alias("token")
    )


def unigram_scores(
    docs: DataFrame, is_training: Column, max_common_words: int = COMMON_WORDS
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 ``base_score`` per ``KEY``.

    Tokens are the ASCII-lowercased words plus an end-of-text token. A token seen c times in N
    training tokens with vocabulary size V has probability (c + 1) / (N + V + 1). Null or empty text
    has only the end token. Rows with the same id and text all count in training and share a result.
    """
    token_counts = store(_tokenize(docs.where(is_training)).groupBy("token").count())
    count_bit_length = length(F.bin("count"))
    frequency_buckets = (
        token_counts.groupBy(count_bit_length).agg(count("*"), F.sum("count")).collect()
    )
    vocab_size = 0
    n_train_tokens = 0
    min_bit_length = 65
    for bit_length, n_distinct, n_occurrences in sorted(
        frequency_buckets, reverse=True
    ):
        vocab_size = vocab_size + n_distinct
        n_train_tokens = n_train_tokens + n_occurrences
        min_bit_length = (
            bit_length if vocab_size <= max_common_words else min_bit_length
        )
    is_common = (count_bit_length >= min_bit_length) & (
        octet_length("token") <= COMMON_WORD_BYTES
    )

    tokens_with_counts = _tokenize(docs).join(
        broadcast(token_counts.where(is_common)), "token", "left"
    )
    partial_aggs = store(
        tokens_with_counts.groupBy(
            *KEY, when(isnull("count"), col("token")).alias("rare")
        ).agg(
            count("*").alias("n_tokens"),
            count_if(col("token") == _END_TOKEN).alias("n_rows"),
            count("count").alias("n_known"),
            F.sum(log10(col("count") + 1)).alias("log_counts"),
        )
    )
    rare_counts = token_counts.where(~is_common).withColumnRenamed("token", "rare")
    rare_aggs = salted_join(
        partial_aggs.where("rare IS NOT NULL"), rare_counts, ["rare"]
    ).select(
        *KEY,
        col("n_tokens").alias("n_known"),
        (col("n_tokens") * log10(col("count") + 1)).alias("log_counts"),
    )

    def average_per_row(column: str) -> Column:
        return coalesce(F.sum(column), lit(0)) / F.sum("n_rows")

    log_denominator = log10(lit(n_train_tokens + vocab_size + 1))
    return (
        partial_aggs.drop("rare")
        .unionByName(rare_aggs, allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(
            average_per_row("n_tokens").cast("bigint").alias("n_tokens"),
            average_per_row("n_known").cast("bigint").alias("n_known"),
            lit(n_train_tokens).cast("bigint").alias("train_tokens"),
            (
                average_per_row("log_counts")
                - average_per_row("n_tokens") * log_denominator
            ).alias("base_score"),
        )
    )
