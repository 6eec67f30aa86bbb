"""Record content hashes that let consumers detect changes without comparing individual columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fingerprint input format is a public contract: values joined by the separator, with a marker for null.
SEPARATOR = "||"
NULL_MARKER = "<null>"


def fingerprint(columns: Iterable[Column]) -> Column:
    """Return the MD5 of the concatenated values. Easy to reproduce, but values containing the separator can collide."""
    return F.md5(_concat_with_null_marker(columns))


def content_digest(column_names: Iterable[str]) -> Column:
    """Return the SHA-256 of the columns truncated to 128 bits, length-prefixing values so the input is unambiguous."""
    serialized = _concat_with_null_marker(
        length_prefixed(F.col(name).cast("string")) for name in column_names
    )
    return F.unhex(F.substring(F.sha2(serialized, 256), 1, 32))


def length_prefixed(text: Column | str) -> Column:
    """Prefix text with its byte length so that it cannot be mistaken for the separator or the null marker."""
    return F.concat(F.octet_length(text), F.lit(":"), text)


def _concat_with_null_marker(columns: Iterable[Column]) -> Column:
    null_marker = F.lit(NULL_MARKER)
    return F.concat_ws(
        SEPARATOR,
        *(F.coalesce(column.cast("string"), null_marker) for column in columns),
    )
