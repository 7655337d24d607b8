"""Lenient parsing of free-form dates with month names, dots, no separators, weekdays or times.

Parsing has three steps: ``clean_date_text``, ``normalize_date_text`` and format matching. Each step
references its input several times, so callers should store intermediate results in columns.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    right,
    substring,
    trim,
    when,
)

from ledgertide.functions.dates import FIELD, YEAR, DateFormat

SEPARATOR = "[-/., ]"

_MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_MONTH_NAME = "(?=[a-z])(?:" + "|".join([*_MONTHS, "sept", *_SHORT_MONTHS]) + ")"

_WEEKDAY = r"^(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\.?,? +"
_TIME_SUFFIX = (
    r"(?:,? +|t)(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9](?::[0-5]?[0-9](?:\.[0-9]+)?)?"
    r" *(?:[ap]m)? *(?:z|utc|gmt|[a-z]{1,2}[sd]t|[cew]et)?(?:[+-][0-9]{1,2}(?::?[0-9]{2})?)?\.?\z"
)
_COMPACT_TIME_SUFFIX = r"(?<=^[0-9]{8})t?(?:[01][0-9]|2[0-3])(?:[0-5][0-9]){1,2}z?\z"
_TRAILING_PERIOD = r"\.\z"
_ORDINAL = r"(?<=[0-9])(?:st|nd|rd|th)\b(?: of\b)?"

# Two digits after a day and month, or after a month name and hyphen, are a year from 1969 to 2068.
_ENDS_IN_SHORT_YEAR = rf"^M?{FIELD}(?:-M?|M){FIELD}-[0-9]{{2}}\z"
_MONTH_NAME_AND_SHORT_YEAR = r"^[a-z]+[-/][0-9]{2}\z"
_SHORT_YEAR_PIVOT = "69"

# These formats expect normalized text.
UNAMBIGUOUS_FORMATS = (
    DateFormat("year month day", f"{YEAR}-M?{FIELD}-{FIELD}", "$1-$2-$3"),
    DateFormat("year month", f"{YEAR}-M?{FIELD}", "$1-$2-1"),
    DateFormat("day name year", f"{FIELD}-?M{FIELD}-{YEAR}", "$3-$2-$1"),
    DateFormat("name day year", f"M{FIELD}-{FIELD}-{YEAR}", "$3-$1-$2"),
    DateFormat("month year", f"M?{FIELD}-{YEAR}", "$2-$1-1"),
    DateFormat("yyyyMMdd", "((?:19|20)[0-9]{2})([0-9]{2})([0-9]{2})", "$1-$2-$3"),
    DateFormat("yyyyMM", "((?:19|20)[0-9]{2})([0-9]{2})", "$1-$2-1"),
)
# Matches two fields and a year with separators, or eight digits ending in a 19xx or 20xx year.
_YEAR_LAST = (
    rf"(?=[0-9]{{4}}(?:19|20)[0-9]{{2}}|[0-9]+-[0-9]+-){FIELD}-?{FIELD}-?{YEAR}"
)
MONTH_FIRST = DateFormat("month day year", _YEAR_LAST, "$3-$1-$2")
DAY_FIRST = DateFormat("day month year", _YEAR_LAST, "$3-$2-$1")


def clean_date_text(text: Column) -> Column:
    """Trim, lowercase and strip any weekday, time, time zone, ordinal suffix or trailing period."""
    strip_pattern = "|".join(
        [_WEEKDAY, _TIME_SUFFIX, _COMPACT_TIME_SUFFIX, _ORDINAL, _TRAILING_PERIOD]
    )
    return regexp_replace(lower(trim(text)), strip_pattern, "")


def normalize_date_text(cleaned_text: Column) -> Column:
    """Join fields with ``-``, replace month names with ``M<number>`` and expand two-digit years."""
    month_name = regexp_extract(cleaned_text, _MONTH_NAME, 0)
    month_number = array_position(lit(_SHORT_MONTHS), substring(month_name, 1, 3))
    month_field = concat(lit("M"), month_number, lit("-"))
    with_month_number = regexp_replace(cleaned_text, lit(_MONTH_NAME), month_field)
    with_month_number = when(cleaned_text.rlike("[a-z]"), with_month_number).otherwise(
        cleaned_text
    )
    hyphenated = regexp_replace(with_month_number, f"{SEPARATOR}+", "-")

    century = when(right(cleaned_text, lit(2)) >= _SHORT_YEAR_PIVOT, "19").otherwise(
        "20"
    )
    with_century = regexp_replace(hyphenated, lit(r"(?=..\z)"), century)
    has_short_year = hyphenated.rlike(_ENDS_IN_SHORT_YEAR) | cleaned_text.rlike(
        _MONTH_NAME_AND_SHORT_YEAR
    )
    return when(has_short_year, with_century).otherwise(hyphenated)


def parse_normalized_date(normalized_text: Column, day_first: bool) -> Column:
    """Parse a date with the first format that succeeds; ``day_first`` resolves ambiguous dates."""
    ambiguous_formats = (
        (DAY_FIRST, MONTH_FIRST) if day_first else (MONTH_FIRST, DAY_FIRST)
    )
    return coalesce(
        *[
            fmt.read(normalized_text)
            for fmt in (*UNAMBIGUOUS_FORMATS, *ambiguous_formats)
        ]
    )
