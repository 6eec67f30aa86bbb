"""Parse raw strings into typed values. Surrounding spaces are trimmed; empty or malformed values become null.

Spark's casts are too lenient (``2025-1-5``, tabs around a number, non-ASCII digits), so each parser validates the
format first and relies on the cast only for range checks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted boolean strings, in lowercase.
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")

_DATE_PATTERN = r"\d\d\d\d-\d\d-\d\d"
_NOT_YEAR_ZERO = "(?!0000)"
_UTC_OFFSET_PATTERN = r"[+-]\d\d:\d\d"
_TIME_PATTERN = rf"[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|{_UTC_OFFSET_PATTERN})?"
_MANTISSA_PATTERN = r"(?:\d++\.?+\d*+|\.\d++)"
# Reject longer exponents before the cast, which would try to expand them. They overflow or underflow anyway.
_NUMBER_PATTERN = rf"[+-]?+{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})?"
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"[+-]?(?:(?:0+\.?0*|\.0+)[eE][+-]?\d+|{_MANTISSA_PATTERN}[eE]-\d+)"
)


def text(delivered: Column | str) -> Column:
    """Trim text, preserving case and inner whitespace."""
    value = F.trim(delivered)
    return F.when(value != "", value)


def code(delivered: Column | str) -> Column:
    """Trim text and convert it to uppercase."""
    return F.upper(text(delivered))


def email(delivered: Column | str) -> Column:
    """Trim text and convert it to lowercase."""
    return F.lower(text(delivered))


def amount(delivered: Column | str) -> Column:
    """Parse a monetary amount to two decimal places, rounding half away from zero."""
    return _parse_decimal(F.trim(delivered), "decimal(12,2)")


def quantity(delivered: Column | str) -> Column:
    """Parse an integer quantity, rounding half away from zero."""
    return _parse_decimal(F.trim(delivered), "decimal(19,0)").try_cast("bigint")


def flag(delivered: Column | str) -> Column:
    """Parse a boolean by matching ``TRUE_STRINGS`` or ``FALSE_STRINGS`` case-insensitively."""
    normalized = F.lower(F.trim(delivered))
    return F.when(normalized.isin(*TRUE_STRINGS), True).when(
        normalized.isin(*FALSE_STRINGS), False
    )


def date(delivered: Column | str) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    value = F.trim(delivered)
    return F.when(
        _matches_pattern(value, _NOT_YEAR_ZERO + _DATE_PATTERN), value.try_cast("date")
    )


def time(delivered: Column | str) -> Column:
    """Parse an ISO 8601 timestamp to ``timestamp_ntz`` in UTC.

    Values without an offset are treated as UTC. The UTC year must be between 1 and 9999.
    """
    value = F.trim(delivered)
    local_ts = F.substring_index(value, "Z", 1).try_cast("timestamp_ntz")
    has_offset = ~value.endswith("Z") & value.rlike(rf"{_UTC_OFFSET_PATTERN}\z")
    offset = F.substring(value, -6, 6).try_cast("interval hour to minute")
    adjusted_ts = local_ts - offset
    utc_ts = F.when(
        has_offset, F.when(F.year(adjusted_ts).between(1, 9999), adjusted_ts)
    ).otherwise(local_ts)
    return F.when(
        _matches_pattern(value, f"{_NOT_YEAR_ZERO}{_DATE_PATTERN}(?:{_TIME_PATTERN})?"),
        utc_ts,
    )


def delivery_date(file_name: Column | str) -> Column:
    """Extract the first ``YYYY-MM-DD`` from a file name, returning null if it is not a valid date."""
    return F.regexp_extract(
        file_name, rf"(?s)^\D*+.*?(?:0000-\d\d-\d\d|({_DATE_PATTERN}))", 1
    ).try_cast("date")


PARSERS: dict[str, Callable[[Column | str], Column]] = {
    parser.__name__: parser
    for parser in (text, code, email, amount, quantity, flag, date, time)
}


def _matches_pattern(value: Column, form: str) -> Column:
    return value.rlike(rf"^{form}\z")


def _parse_decimal(value: Column, decimal_type: str) -> Column:
    parsed = F.when(
        _matches_pattern(value, _NUMBER_PATTERN), value.try_cast(decimal_type)
    )
    return F.coalesce(
        parsed,
        F.when(
            _matches_pattern(value, _ZERO_OR_UNDERFLOW_PATTERN),
            F.lit(0).cast(decimal_type),
        ),
    )
