"""Helpers for CSV records, missing-value tokens and names derived from data."""

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain, count
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from ledgertide.functions.numbers import is_boolean, is_integer, is_number

# Strings treated as missing values in CSV files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Label used to aggregate sales that have no category.
UNKNOWN_CATEGORY = "nan"

# Possessive quantifiers keep matching linear and non-recursive, regardless of field length.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
CSV_FIELD = rf'(?:"{QUOTED_TEXT}"|[^",]*+)'
_CSV_RECORD = rf"^{CSV_FIELD}(?:,{CSV_FIELD})*+\z"

# One bit flag per cell type, so a column's type can be inferred from the bitwise OR of its cells.
_INTEGER, _DOUBLE, _BOOLEAN, _STRING = 1, 2, 4, 8


def named(name: str) -> Column:
    """Return an escaped column reference, safe for names with dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Return the name, adding a numeric suffix if needed to avoid a case-insensitive collision."""
    lowercase_names = {existing.lower() for existing in existing_names}
    candidates = chain([name], (f"{name}_{suffix}" for suffix in count(1)))
    return next(
        candidate
        for candidate in candidates
        if candidate.lower() not in lowercase_names
    )


def matches_values(expected_values: Mapping[str, Any]) -> Column:
    """Check whether every column in the mapping equals its expected value."""
    return reduce(
        and_, [named(name) == value for name, value in expected_values.items()]
    )


def category_label(category: Column) -> Column:
    """Replace null categories with ``UNKNOWN_CATEGORY``."""
    return coalesce(category, lit(UNKNOWN_CATEGORY))


def missing_tokens() -> Column:
    """Return the missing-value tokens as an array literal that can be reused across columns."""
    return lit(list(MISSING_TOKENS))


def null_if_missing(text: Column, tokens: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~array_contains(tokens, text), text)


def has_odd_quotes(line: Column) -> Column:
    """Check for an odd number of double quotes, which indicates an incomplete CSV record."""
    return line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)


def field_count(record: Column) -> Column:
    """Count the fields in a CSV record. Quotes that do not open a field are treated as literals."""
    without_quoted = regexp_replace(record, f'(?<![^,])"{QUOTED_TEXT}"', "")
    stripped_record = when(record.contains('"'), without_quoted).otherwise(record)
    return size(split(stripped_record, ","))


def is_well_quoted(record: Column) -> Column:
    """Check whether a CSV record's quoting conforms to RFC 4180."""
    return record.rlike(_CSV_RECORD)


def split_record(record: Column) -> Column:
    """Split an RFC 4180 record into unquoted, untrimmed fields; return null if empty or malformed.

    ``from_csv`` is unsuitable: it needs the field count in advance and accepts invalid quoting.
    """
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({CSV_FIELD})"))
    return (
        when(record == "", None)
        .when(~record.contains('"'), split(record, ","))
        .when(is_well_quoted(record), transform(raw_fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def inferred_type(cell: Column) -> Column:
    """Return an aggregate expression that infers a column's type.

    The result is the first of empty, integer, double, boolean and string that fits all values.
    """
    type_flags = bit_or(
        when(is_integer(cell), _INTEGER)
        .when(is_number(cell), _DOUBLE)
        .when(is_boolean(cell), _BOOLEAN)
        .when(cell.isNotNull(), _STRING)
    )
    return (
        when(type_flags.isNull(), "empty")
        .when(type_flags == _INTEGER, "integer")
        .when(type_flags <= _INTEGER | _DOUBLE, "double")
        .when(type_flags == _BOOLEAN, "boolean")
        .otherwise("string")
    )
