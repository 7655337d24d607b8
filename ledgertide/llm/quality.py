"""Quality filtering by a document's likelihood under trusted text versus the raw corpus.

Unigrams and bigrams are hashed into a fixed number of buckets, and one multinomial over those
buckets is estimated from trusted documents and one from the whole corpus (Xie et al., 2023, "Data
Selection for Language Models via Importance Resampling"). A document's score is the mean log ratio
of the two over its n-grams. It is kept if it passes two base rules and meets a fixed threshold.

Uses only built-in Spark functions. Only bucket counts are shuffled, and the model has one value per
bucket regardless of corpus size, so scoring a document requires no join.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgertide.llm.text import (
    WHITESPACE_TOKEN_PATTERN,
    bind_once,
    matches,
    text_or_empty,
)
from ledgertide.operators.joins import size_aware_join
from ledgertide.runtime import materialize_with_stats

N_BUCKETS = 2**16
# Typical text scores near zero. At this threshold, a document's average n-gram is about a third
# more likely under the raw distribution than under the trusted one.
LOG_RATIO_THRESHOLD = -0.3
# Additive smoothing for both multinomials, as a per-bucket pseudocount at the trusted corpus's
# scale. An n-gram that is simply too rare to appear in the trusted text is then barely penalized.
PRIOR_COUNT = 5
# Weight of the raw multinomial mixed into the trusted one, which bounds the penalty per n-gram.
RAW_SHARE = 0.01

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL = r"[#*$%&|<>]"

# Runs of punctuation and symbols are separate tokens because they indicate markup and spam.
_TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


@dataclass(frozen=True)
class QualityModel:
    """Holds the natural log of the trusted-to-raw probability ratio for each bucket."""

    log_ratios: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the mean log ratio over a text's unigrams and bigrams, or zero if it has none."""
        lookup_table = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        tokens = matches(text, _TOKEN)
        return bind_once(
            lookup_table,
            lambda ratios: bind_once(
                tokens, lambda bound_tokens: self._mean(ratios, bound_tokens)
            ),
        )

    def _mean(self, ratios: Column, tokens: Column) -> Column:
        def score_token(token: Column, position: Column) -> Column:
            unigram, bigram = _hash_ngrams(
                token, get(tokens, position + 1), len(self.log_ratios)
            )
            return get(ratios, unigram) + get(ratios, bigram)

        total = aggregate(
            transform(tokens, score_token), lit(0.0), lambda acc, x: acc + x
        )
        return total / greatest(2 * size(tokens), lit(1))


def _hash_ngrams(
    token: Column, next_token: Column, n_buckets: int
) -> tuple[Column, Column]:
    """Return a token's unigram and bigram buckets. The last bigram is padded with an empty token."""
    bigram = F.hash(token, coalesce(next_token, lit("")))
    return pmod(F.hash(token), lit(n_buckets)), pmod(bigram, lit(n_buckets))


def bucket_counts(docs: DataFrame, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Return the n-gram ``count`` per ``bucket`` across all documents."""
    tokens = docs.select(matches(text_or_empty(), _TOKEN).alias("tokens"))
    # With an inner explode, Catalyst would tokenize again just to filter out empty texts.
    exploded = tokens.select(
        "tokens", posexplode_outer("tokens").alias("position", "token")
    )
    buckets = _hash_ngrams(col("token"), get("tokens", col("position") + 1), n_buckets)
    ngrams = exploded.where("token IS NOT NULL").select(
        explode(array(*buckets)).alias("bucket")
    )
    return ngrams.groupBy("bucket").count()


def fit_quality_model(
    trusted: DataFrame, raw: DataFrame, n_buckets: int = N_BUCKETS
) -> QualityModel:
    """Estimate both multinomials from the ``text`` columns of the two tables.

    With no trusted text, all log ratios are zero and only the base rules reject documents.
    """
    trusted_counts, raw_counts = (
        dict(bucket_counts(docs, n_buckets).collect()) for docs in (trusted, raw)
    )
    n_trusted = sum(trusted_counts.values())
    n_raw = sum(raw_counts.values())

    def compute_log_ratio(bucket: int) -> float:
        expected = n_trusted * raw_counts.get(bucket, 0) / max(n_raw, 1)
        observed = (1 - RAW_SHARE) * trusted_counts.get(
            bucket, 0
        ) + RAW_SHARE * expected
        return round(math.log((observed + PRIOR_COUNT) / (expected + PRIOR_COUNT)), 6)

    return QualityModel(tuple(map(compute_log_ratio, range(n_buckets))))


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents that have ``quality`` 1 in ``labels`` and are not flagged as ``toxic``."""
    is_trusted = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    trusted_ids = materialize_with_stats(labels.where(is_trusted).select("doc_id"))
    return size_aware_join(
        docs.select("doc_id", "text"), trusted_ids, ["doc_id"], "left_semi"
    )


def _count_duplicate_lines(text: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
    )
    return bind_once(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _find_adjacent_duplicates(
    sorted_items: Column, are_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return the items of a sorted array that match an adjacent item under ``are_equal``."""

    def find_duplicates(items: Column) -> Column:
        next_items = F.slice(items, 2, size(items))
        pairs = zip_with(
            items, next_items, lambda a, b: when(are_equal(a, b), array(a, b))
        )
        return array_distinct(flatten(array_compact(pairs)))

    return bind_once(sorted_items, find_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by an n-gram of size ``REPEAT_WINDOW`` that occurs more than once.

    Each n-gram is suffixed with its start position and sorted so that duplicates are adjacent. A
    first pass sorts hashes, so only the few n-grams with matching hashes are built as strings.
    """

    def encode_as_hash(first_word: Column, start: Column) -> Column:
        next_words = [get(words, start + offset) for offset in range(1, REPEAT_WINDOW)]
        return shiftleft(xxhash64(first_word, *next_words), 32).bitwiseOR(start)

    def encode_as_string(entry: Column) -> Column:
        start = entry.bitwiseAND(2**32 - 1).cast("int")
        return concat_ws(
            " ", F.slice(words, start + 1, REPEAT_WINDOW), start.cast("string")
        )

    def get_ngram(entry: Column) -> Column:
        return substring_index(entry, " ", REPEAT_WINDOW)

    def get_positions(entry: Column) -> Column:
        start = substring_index(entry, " ", -1).cast("int")
        return array(*[start + offset for offset in range(REPEAT_WINDOW)])

    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    sorted_hashes = sort_array(transform(first_words, encode_as_hash))
    candidates = _find_adjacent_duplicates(
        sorted_hashes, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
    )
    sorted_ngrams = sort_array(transform(candidates, encode_as_string))
    duplicates = _find_adjacent_duplicates(
        sorted_ngrams, lambda a, b: get_ngram(a) == get_ngram(b)
    )
    return size(array_distinct(flatten(transform(duplicates, get_positions))))


def text_statistics(text: Column) -> Column:
    """Return a struct of text statistics for rule-based filtering."""

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    return bind_once(matches(text, WHITESPACE_TOKEN_PATTERN), compute_counts)


def evaluate_text_quality(
    text: Column, model: QualityModel, threshold: float = LOG_RATIO_THRESHOLD
) -> Column:
    """Return the ``text_statistics`` struct plus ``base_failed``, ``kept`` and ``log_ratio``."""

    def apply_rules(counts: Column, log_ratio: Column) -> Column:
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
        return (
            counts.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & (log_ratio >= threshold))
            .withField("log_ratio", log_ratio)
        )

    metrics = struct(
        text_statistics(text).alias("counts"), model.score(text).alias("score")
    )
    return bind_once(metrics, lambda m: apply_rules(m["counts"], m["score"]))


def evaluate_document_quality(
    docs: DataFrame, model: QualityModel, threshold: float = LOG_RATIO_THRESHOLD
) -> DataFrame:
    """Return ``doc_id`` and the fields of ``evaluate_text_quality`` for each input row.

    The result depends only on the row's full text, so null or duplicate IDs and other columns have
    no effect, and identical texts get identical results. A null or empty text has no words and
    fails the base rules. The threshold is inclusive.
    """
    return docs.select(
        "doc_id",
        inline(array(evaluate_text_quality(text_or_empty(), model, threshold))),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = LOG_RATIO_THRESHOLD
) -> DataFrame:
    """Return the rows that pass ``evaluate_document_quality``, preserving all columns."""
    return docs.where(evaluate_text_quality(text_or_empty(), model, threshold)["kept"])
