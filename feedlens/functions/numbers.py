"""Strict number parsing and integer arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, when

from feedlens.functions.columns import ColumnOrName, as_column

# Decimal notation with optional padding. A plain cast would also accept "NaN", "1d" and "0x1p3".
_DECIMAL = (
    r"\A[\x00-\x20]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
    r"(?:[eE][+-]?+[0-9]++)?+[\x00-\x20]*+\z"
)
_INTEGER = r"\A-?+[0-9]++\z"


def parse_double(field: Column) -> Column:
    """Parse a decimal string as a double. Return infinity on overflow and null if malformed."""
    return when(field.rlike(_DECIMAL), field.try_cast("double"))


def parse_long(field: Column) -> Column:
    """Parse ASCII digits with an optional minus as a bigint; null if malformed or out of range."""
    return when(field.rlike(_INTEGER), field.try_cast("bigint"))


def is_finite(number: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(number) < math.inf


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform exact 64-bit division, discarding the remainder. Used to report average lengths."""
    return call_function("div", as_column(dividend), as_column(divisor))
