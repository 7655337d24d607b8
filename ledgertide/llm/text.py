"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

# In Java regexes, whitespace is only the space and the control characters from tab to CR.
WHITESPACE_TOKEN_PATTERN = r"\S+"

# Composite key that identifies a document even when ids are null or duplicated.
KEY = ("key_id", "key_hash")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regex, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` uses it."""
    return transform(array(value), lambda bound: func(bound))[0]


def word_ngrams(words: Column, n: int) -> Column:
    """Return all word n-grams. Fewer than ``n`` words give one n-gram; an empty array gives none."""
    n_windows = least(size(words), greatest(size(words) - n + 1, lit(1)))
    return transform(
        F.slice(words, 1, n_windows), lambda _, i: F.slice(words, i + 1, n)
    )


def split_around_spans(content: Column, spans: Column) -> Column:
    """Return the text or binary segments before, between and after sorted spans, as strings."""
    begins = concat(array(lit(0)), spans["end"].cast("array<int>"))
    ends = concat(spans["begin"].cast("array<int>"), array(length(content)))
    return zip_with(
        begins,
        ends,
        lambda begin, end: substring(content, begin + 1, end - begin).cast("string"),
    )


def document_key() -> list[Column]:
    """Build the document ``KEY`` columns. Only rows with the same id and text share a key."""
    doc_id = col("doc_id").cast("bigint")
    return [
        coalesce(doc_id, lit(0)).alias("key_id"),
        xxhash64(doc_id, text_or_empty()).alias("key_hash"),
    ]


def key_documents(docs: DataFrame) -> DataFrame:
    """Add the ``KEY`` columns and nest the input in a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key(), struct("*").alias("row"))
