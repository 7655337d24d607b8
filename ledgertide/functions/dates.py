"""Date parsing and calendar month arithmetic, with no time zone handling."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_date,
    month,
    monthname,
    regexp_replace,
    trunc,
    when,
    year,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

YEAR = r"((?!0000)[0-9]{4})"
FIELD = r"([0-9]{1,2})"
_TIME = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
_YEAR_MONTH = r"^[0-9]{4}-(?:0?[1-9]|1[0-2])\z"

# Values containing this pattern anywhere count towards date column detection.
_DATE_LIKE = r"[0-9]{2}[-/][0-9]"


class DateFormat(NamedTuple):
    """A date format: a full-match regex and a replacement that puts its groups in ISO order.

    ISO formats can be cast directly and need no ``iso_order``.
    """

    name: str
    pattern: str
    iso_order: str | None = None

    @property
    def _whole(self) -> str:
        return rf"^ *+{self.pattern} *+\z"

    def fits(self, text: Column) -> Column:
        """Check whether the text matches this format, ignoring surrounding spaces."""
        return text.rlike(self._whole)

    def read(self, text: Column) -> Column:
        """Parse the text, returning null unless it is a valid date in this format."""
        iso_text = (
            regexp_replace(text, self._whole, self.iso_order)
            if self.iso_order
            else text
        )
        return when(self.fits(text), iso_text.try_cast("date"))


YEAR_SLASH_FORMATS = (
    DateFormat("yyyy/M/d", f"{YEAR}/{FIELD}/{FIELD}", "$1-$2-$3"),
    DateFormat("yyyy/M", f"{YEAR}/{FIELD}", "$1-$2-1"),
)
MONTH_FIRST_FORMAT = DateFormat("M/d/yyyy", f"{FIELD}/{FIELD}/{YEAR}", "$3-$1-$2")
DAY_FIRST_FORMAT = DateFormat("d/M/yyyy", f"{FIELD}/{FIELD}/{YEAR}", "$3-$2-$1")
DATE_FORMATS = (
    DateFormat("yyyy-M-d H:m:s", f"{YEAR}-{FIELD}-{FIELD}[ T]{_TIME}"),
    DateFormat("yyyy-M-d", f"{YEAR}-{FIELD}-{FIELD}"),
    DateFormat("yyyy-M", f"{YEAR}-{FIELD}"),
    *YEAR_SLASH_FORMATS,
    MONTH_FIRST_FORMAT,
    DAY_FIRST_FORMAT,
)
# The first three formats are by far the most common, so parse them with a single regex match.
_ANY_ISO_FORMAT = DateFormat(
    "yyyy-M[-d[ H:m:s]]", f"{YEAR}-{FIELD}(?:-{FIELD}(?:[ T]{_TIME})?)?"
)


def parse_date(text: Column, day_first: bool | Column = False) -> Column:
    """Parse a date with the first of ``DATE_FORMATS`` that succeeds, or return null.

    ``day_first`` only affects ambiguous slash-separated dates.
    """
    return coalesce(
        *[fmt.read(text) for fmt in (_ANY_ISO_FORMAT, *YEAR_SLASH_FORMATS)],
        when(lit(day_first), DAY_FIRST_FORMAT.read(text)),
        MONTH_FIRST_FORMAT.read(text),
        DAY_FIRST_FORMAT.read(text),
    )


def is_date_type(data_type: DataType) -> bool:
    """Check whether the type is a date or timestamp type, which needs no parsing."""
    return isinstance(data_type, (DateType, TimestampType, TimestampNTZType))


def looks_like_date(text: Column) -> Column:
    """Apply the date column detection heuristic. Order numbers like ``QX-2021-7`` also match."""
    return text.rlike(_DATE_LIKE)


def is_year_month(text: Column) -> Column:
    """Check whether the text is exactly ``yyyy-M`` or ``yyyy-MM``, with no surrounding spaces."""
    return text.rlike(_YEAR_MONTH)


def parse_year_month(text: Column) -> Column:
    """Parse a strict year-month string to the first day of the month, or null if invalid."""
    return when(is_year_month(text), text.try_cast("date"))


def truncate_to_month(value: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(value.cast("date"), "month")


def to_month_index(value: Column) -> Column:
    """Return a sequential month index for computing differences in months."""
    date_col = value.cast("date")
    return year(date_col) * 12 + month(date_col)


def month_name(cal_month: Column) -> Column:
    """Map month numbers 1 through 12 to ``Jan`` through ``Dec``."""
    return monthname(make_date(lit(2000), cal_month, lit(1)))


def calendar_features(period_start: Column) -> dict[str, Column]:
    """Return the year and month number, keyed by model feature name."""
    return {"cal_year": year(period_start), "cal_month": month(period_start)}
