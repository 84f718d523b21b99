"""Null handling and strict casting of strings to numbers and dates.

The conversion functions never raise: invalid input returns null. They are stricter than a plain cast,
which would also accept values such as `1d`, `nan` or `2024-5`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, when

MISSING_MARKER = "\\N"

# Tokens that CSV producers commonly use to represent null.
CSV_NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
SCIENTIFIC = DECIMAL + r"(?:[eE][+-]?[0-9]++)?"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

_BLANK_OR_MARKER = r"(?U)\A\s*+(?:\\N\s*+)?\z"


def clean_text(text: Column) -> Column:
    """Replace blank strings and the missing marker (with optional whitespace) with null. Other values aren't trimmed."""
    # Fast path: most values start with a digit, a sign or an uppercase letter, or equal the marker exactly.
    # String comparisons handle these much faster than the regex.
    return (
        when(text.between("!", "["), text)
        .when(text == MISSING_MARKER, None)
        .when(~text.rlike(_BLANK_OR_MARKER), text)
    )


def is_missing(text: Column) -> Column:
    """Return whether the value is null after `clean_text`."""
    return clean_text(text).isNull()


def clean_number(number: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(number), number)


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches `pattern`, ignoring leading and trailing spaces."""
    return text.rlike(rf"\A *+{pattern} *+\z")


def _cast_if_matches(text: Column, pattern: str, dtype: str) -> Column:
    return when(matches_pattern(text, pattern), text.try_cast(dtype))


def to_integer(text: Column, dtype: str = "int") -> Column:
    """Parse an optionally signed integer. Return null if it is invalid or overflows `dtype`."""
    return _cast_if_matches(text, INTEGER, dtype)


def to_decimal(text: Column, dtype: str) -> Column:
    """Parse an optionally signed decimal, rounding half away from zero. Return null if it is invalid or overflows `dtype`."""
    return _cast_if_matches(text, DECIMAL, dtype)


def to_double(text: Column, pattern: str = DECIMAL) -> Column:
    """Parse a double. Return null if it doesn't match `pattern` or isn't finite."""
    number = _cast_if_matches(text, pattern, "double")
    return when(F.abs(number) < math.inf, number)


def to_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string. Return null if it isn't a valid calendar date."""
    return _cast_if_matches(text, ISO_DATE, "date")
