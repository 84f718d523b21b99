"""Parse lap, session and pit-stop times from strings such as `1:23.456` or `23.456`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    rint,
    substring,
    when,
)

from chicane.functions.text import INTEGER, MISSING_MARKER, SCIENTIFIC

_MINUTES_AND_SECONDS = rf"(?U)\A\s*+(?:({INTEGER})\s*+:\s*+)?({SCIENTIFIC})\s*+\z"

# Fast path: nearly all times are M:SS.mmm or SS.mmm, which can be parsed by position at half the cost.
_FIXED_WIDTH_PATTERN = r"\A(?:[0-9]:)?[0-9][0-9]\.[0-9][0-9][0-9]\z"


def lap_time_ms(text: Column) -> Column:
    """Parse SECONDS or MINUTES:SECONDS to integer milliseconds, rounding half to even. Neither part is range-checked.

    Return null for any other format, such as a time with hours, and for values that overflow a 32-bit integer.
    """
    return when(text.rlike(_FIXED_WIDTH_PATTERN), _parse_fixed_width(text)).when(
        text != MISSING_MARKER, _parse_with_regex(text)
    )


def _parse_fixed_width(text: Column) -> Column:
    minutes = when(text.contains(":"), substring(text, 1, 1).cast("int")).otherwise(0)
    return (
        minutes * 60_000
        + substring(text, -6, 2).cast("int") * 1000
        + substring(text, -3, 3).cast("int")
    )


def _parse_with_regex(text: Column) -> Column:
    seconds = get(regexp_extract_all(text, lit(_MINUTES_AND_SECONDS), 2), 0).cast(
        "double"
    )
    # Missing minutes are extracted as an empty string, which casts to zero once ".0" is appended.
    minutes = concat(regexp_extract(text, _MINUTES_AND_SECONDS, 1), lit(".0")).cast(
        "double"
    )
    return rint((seconds + minutes * 60) * 1000).try_cast("int")


def null_if_non_positive(milliseconds: Column) -> Column:
    """Replace zero and negative times with null, as they are timing errors and don't reflect pace."""
    return nullif(greatest(milliseconds, lit(0)), lit(0))


def timed_ms(text: Column) -> Column:
    return null_if_non_positive(lap_time_ms(text))


def to_minutes(milliseconds: Column) -> Column:
    """Convert milliseconds to minutes, rounding half to even at 3 decimal places."""
    return rint(milliseconds / 60) / 1000
