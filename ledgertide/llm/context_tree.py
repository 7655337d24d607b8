"""Language-model scoring by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions. Each decision has a context tree over the preceding
bytes, with a Krichevsky-Trofimov (KT) estimate at every node. A node is weighted against its
children by their likelihood on the training text, so predictions mix all depths. The tree is frozen
after training, so documents can be scored in any order and on any executor.

An n-gram is a byte and its context, packed into one integer with the last byte least significant.
Tasks count the n-grams in the corpus. Weighting the tree then takes one aggregation per depth, and
mixing takes one join per depth. A node has at most 256 children, so these steps have no hot keys.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    getbit,
    greatest,
    inline,
    lit,
    log,
    log1p,
    log2,
    shiftright,
    struct,
    when,
)

from ledgertide.llm.tasks import Batches, map_batches, split_batches
from ledgertide.llm.text import KEY, document_key, text_or_empty
from ledgertide.operators.joins import salted_join
from ledgertide.runtime import store, materialize_with_stats

DEPTH = 4
MAX_DEPTH = 6
# Broadcast threshold for the code length table, at 16 bytes per n-gram. Larger tables are joined.
MAX_BROADCAST_NGRAMS = 2**22
# Each byte of text needs about 40 bytes of working memory. Counting uses larger batches than
# scoring because every batch emits its own distinct n-grams.
COUNT_BATCH_BYTES = 2**21
SCORE_BATCH_BYTES = 2**17

# End-of-text marker, also used to pad the initial context. Words never contain whitespace.
_END_MARKER = b"\n"


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Normalize the texts and return one n-gram per byte, plus each text's length in bytes."""
    normalized = [
        b" ".join(text.lower().split()) + _END_MARKER for text in texts.to_pylist()
    ]
    n_bytes = np.fromiter(map(len, normalized), np.int64, len(normalized))
    content = np.frombuffer(
        b"".join(_END_MARKER * depth + text for text in normalized), np.uint8
    )
    ngrams = np.zeros(max(len(content) - depth, 0), np.int64)
    for offset in range(depth + 1):
        ngrams <<= 8
        ngrams |= content[offset : offset + len(ngrams)]
    text_boundaries = np.cumsum(n_bytes + depth)[:-1]
    return (
        np.delete(ngrams, (text_boundaries[:, None] - np.arange(1, depth + 1)).ravel()),
        n_bytes,
    )


def count_ngrams(docs: DataFrame, is_training: Column, depth: int = DEPTH) -> DataFrame:
    """Return every ``gram`` in ``docs`` with its ``count`` in the training rows (possibly zero)."""

    def count_per_batch(batches: Batches) -> Batches:
        for batch in split_batches(batches, "content", COUNT_BATCH_BYTES):
            training_mask = batch["trains"].to_numpy(zero_copy_only=False)
            for weight in (0, 1):
                ngrams, _ = _extract_ngrams(
                    batch["content"].filter(training_mask == weight), depth
                )
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                yield pa.record_batch({"gram": unique_ngrams, "count": counts * weight})

    training_flag = coalesce(is_training, lit(False)).alias("trains")
    texts = docs.select(text_or_empty().cast("binary").alias("content"), training_flag)
    partial_counts = map_batches(texts, count_per_batch, "gram bigint, count bigint")
    return partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifted by 8 for accuracy on small counts."""
    z = x + 8.0
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    rising_factorial = reduce(lambda acc, i: acc * (x + float(i)), range(8), lit(1.0))
    return (
        (z - 0.5) * log(z) - z + math.log(math.tau) / 2 + series - log(rising_factorial)
    )


def _add_weighted_log_probs(nodes: DataFrame) -> DataFrame:
    """Add each node's weighted log probability and the mixture weight of its own KT estimate."""
    zeros, ones = col("zeros"), col("ones")
    estimate = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    )
    log_own = col("log_own")
    log_children = col("log_children")
    log_mean = (
        greatest(log_own, log_children)
        + log1p(exp(-F.abs(log_own - log_children)))
        - math.log(2)
    )
    return nodes.withColumn("log_own", estimate - math.log(math.pi)).select(
        "node",
        "zeros",
        "ones",
        when(log_children.isNull(), log_own).otherwise(log_mean).alias("log_weighted"),
        when(log_children.isNull(), 1.0)
        .otherwise(1 / (1 + exp(log_children - log_own)))
        .alias("share"),
    )


def _parent(depth: int) -> Column:
    """Return the parent id by dropping the oldest byte of a node id (context, then coded bits)."""
    return col("node").bitwiseAND(256**depth - 1)


def _mix_predictions(nodes: DataFrame) -> DataFrame:
    """Add each node's prediction to its ancestors' mixture, scaled by the remaining weight."""
    weight = col("weight_left") * col("share") / (col("zeros") + col("ones") + 1)
    return nodes.select(
        col("node").alias("above"),
        (col("p_zero") + weight * (col("zeros") + 0.5)).alias("p_zero"),
        (col("p_one") + weight * (col("ones") + 0.5)).alias("p_one"),
        (col("weight_left") * (1 - col("share"))).alias("weight_left"),
    )


def compute_code_lengths(counts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Compute the code length in ``bits`` of the last byte of each ``gram`` from ``count_ngrams``."""
    ngram = col("gram")

    def build_decision(bit_index: int) -> Column:
        coded_bits = shiftright(ngram.bitwiseAND(255) + 256, bit_index + 1)
        node = ngram.bitwiseAND(-256) + coded_bits
        return struct(node.alias("node"), getbit(ngram, lit(bit_index)).alias("bit"))

    decisions = counts.select(
        "gram", "count", inline(array(*map(build_decision, range(8))))
    )
    nodes = decisions.groupBy("node").agg(
        F.sum(col("count") * (1 - col("bit"))).alias("zeros"),
        F.sum(col("count") * col("bit")).alias("ones"),
        lit(None).cast("double").alias("log_children"),
    )
    levels = {}
    for level in range(depth, -1, -1):
        levels[level] = store(_add_weighted_log_probs(nodes))
        nodes = (
            levels[level]
            .groupBy(_parent(level))
            .sum("zeros", "ones", "log_weighted")
            .toDF("node", "zeros", "ones", "log_children")
        )

    initial_state = {"p_zero": lit(0.0), "p_one": lit(0.0), "weight_left": lit(1.0)}
    mixture = _mix_predictions(levels[0].withColumns(initial_state))
    for level in range(1, depth + 1):
        mixture = _mix_predictions(
            levels[level].withColumn("above", _parent(level)).join(mixture, "above")
        )
    probability = when(col("bit") == 1, col("p_one")).otherwise(col("p_zero"))
    predictions = decisions.join(mixture.withColumnRenamed("above", "node"), "node")
    return predictions.groupBy("gram").agg(F.sum(-log2(probability)).alias("bits"))


def _score_by_lookup(texts: DataFrame, lengths: DataFrame, depth: int) -> DataFrame:
    lengths_table = lengths.toArrow()
    bits_by_ngram = pd.Series(
        lengths_table["bits"].to_numpy(), index=lengths_table["gram"].to_numpy()
    )
    lookup = texts.sparkSession.sparkContext.broadcast(bits_by_ngram)

    def score_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "content", SCORE_BATCH_BYTES):
            ngrams, n_bytes = _extract_ngrams(batch["content"], depth)
            code_lengths = lookup.value.to_numpy()[
                lookup.value.index.get_indexer(ngrams)
            ]
            bits = np.add.reduceat(code_lengths, np.cumsum(n_bytes) - n_bytes)
            id_columns = {name: batch[name] for name in (*KEY, "doc_id")}
            yield pa.record_batch({**id_columns, "n_bytes": n_bytes, "bits": bits})

    schema = (
        "key_id bigint, key_hash bigint, doc_id bigint, n_bytes bigint, bits double"
    )
    return map_batches(texts, score_batches, schema)


def _score_by_join(texts: DataFrame, lengths: DataFrame, depth: int) -> DataFrame:
    def count_per_document(batches: Batches) -> Batches:
        for batch in split_batches(batches, "content", SCORE_BATCH_BYTES):
            ngrams, n_bytes = _extract_ngrams(batch["content"], depth)
            occurrences = pa.table(
                {"row": np.repeat(np.arange(len(batch)), n_bytes), "gram": ngrams}
            )
            for counts in (
                occurrences.group_by(["row", "gram"])
                .aggregate([([], "count_all")])
                .to_batches()
            ):
                keys = {name: batch[name].take(counts["row"]) for name in KEY}
                yield pa.record_batch(
                    {**keys, "gram": counts["gram"], "uses": counts["count_all"]}
                )

    schema = "key_id bigint, key_hash bigint, gram bigint, uses bigint"
    scored_ngrams = salted_join(
        store(map_batches(texts, count_per_document, schema)), lengths, ["gram"]
    )
    n_rows = F.sum(when(col("gram").bitwiseAND(255) == ord(_END_MARKER), col("uses")))
    totals = scored_ngrams.groupBy(*KEY).agg(
        (F.sum("uses") / n_rows).cast("bigint").alias("n_bytes"),
        (F.sum(col("uses") * col("bits")) / n_rows).alias("bits"),
    )
    return texts.drop("content").join(totals, list(KEY))


def score_documents(
    docs: DataFrame,
    is_training: Column,
    depth: int = DEPTH,
    max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    Text is normalized by lowercasing ASCII letters, joining words with single spaces and appending
    an end marker. For each input row, returns ``KEY``, ``doc_id``, the normalized length
    ``n_bytes``, the code length ``bits``, ``bits_per_byte``, and the log10 probability ``score``.

    Null or empty text is scored as just the end marker. With no training data, every byte costs
    eight bits. Duplicate rows all count in training, null ids are passed through and other columns
    are ignored. ``max_broadcast_ngrams`` selects the lookup strategy and does not affect scores.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must lie between 0 and {MAX_DEPTH} bytes.")
    lengths = materialize_with_stats(
        compute_code_lengths(store(count_ngrams(docs, is_training, depth)), depth)
    )
    content = text_or_empty().cast("binary").alias("content")
    texts = docs.select(*document_key(), col("doc_id").cast("bigint"), content)
    score_fn = (
        _score_by_lookup if lengths.n_rows <= max_broadcast_ngrams else _score_by_join
    )
    return score_fn(texts, lengths.rows, depth).withColumns(
        {
            "bits_per_byte": col("bits") / col("n_bytes"),
            "score": -math.log10(2) * col("bits"),
        }
    )
