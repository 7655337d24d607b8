"""Numeric parsing and arithmetic helpers shared across reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    floor,
    lit,
    rint,
    size,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

# Spark's cast also accepts "12d", "NaN" and hexadecimal, so validate the format first.
_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER = rf"^ *+[+-]?(?:{_DECIMAL}|(?i:inf(?:inity)?)) *+\z"
_INTEGER = r"^ *+[+-]?[0-9]{1,18} *+\z"

# Boolean literals recognized in CSV files.
BOOLEAN_TOKENS = ("True", "TRUE", "true", "False", "FALSE", "false")

ROUNDING_DECIMALS = 6


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number with an optional exponent, or infinity."""
    return text.rlike(_NUMBER)


def is_integer(text: Column) -> Column:
    """Check whether the text is an integer of at most 18 digits, which always fits in 64 bits."""
    return text.rlike(_INTEGER)


def is_boolean(text: Column) -> Column:
    """Check whether the text exactly matches one of ``BOOLEAN_TOKENS``."""
    return text.isin(*BOOLEAN_TOKENS)


def parse_number(text: Column) -> Column:
    """Parse the text as a double, returning null if it is not numeric."""
    return when(is_number(text), text.try_cast("double"))


def is_numeric_type(data_type: DataType) -> bool:
    """Check whether the type is numeric or boolean, and so usable directly as a model input."""
    return isinstance(data_type, (NumericType, BooleanType))


def as_number(value: Column, data_type: DataType) -> Column:
    """Convert any column to double. Booleans become 0 or 1; unconvertible values become null."""
    if is_numeric_type(data_type):
        return value.cast("double")
    if isinstance(data_type, StringType):
        return parse_number(value)
    return lit(None).cast("double")


def is_finite(value: Column) -> Column:
    """Check whether a double is neither NaN nor infinite. Supports Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def round_for_comparison(value: Column) -> Column:
    """Round to six decimals so that summation order does not affect comparisons."""
    return F.round(value, ROUNDING_DECIMALS)


def round_feature(value: Column) -> Column:
    """Round a feature to six decimals so that floating-point error cannot change a tree split.

    Unlike ``round_for_comparison``, this uses only floating-point arithmetic, so it is cheap enough
    to apply to every feature value.
    """
    scale = 10.0**ROUNDING_DECIMALS
    return rint(value.cast("double") * scale) / scale


def divide_if_positive(value: Column, denominator: Column) -> Column:
    """Return ``value / denominator``, or null if the denominator is null, zero or negative."""
    return when(round_for_comparison(denominator) > 0, try_divide(value, denominator))


def interpolate_quantile(sorted_values: Column, quantile: float) -> Column:
    """Return the linearly interpolated quantile of a sorted, non-empty array."""
    position = quantile * (size(sorted_values) - 1)
    lower = sorted_values[floor(position)]
    upper = sorted_values[ceil(position)]
    return lower + (upper - lower) * (position - floor(position))


def sum_or_zero(value: Column) -> Column:
    """Aggregate values into a sum, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def root_mean_square(error: Column) -> Column:
    """Aggregate errors into the root mean squared error (RMSE), ignoring nulls."""
    return sqrt(avg(error * error))
