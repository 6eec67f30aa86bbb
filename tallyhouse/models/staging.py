"""Staging models: parse and rename raw columns. No rows are dropped, and malformed values never raise an error."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import (
    CUSTOMERS,
    FEEDS,
    FILE_NAME,
    LINEAGE_COLUMNS,
    ORDER_HEADERS,
    Feed,
    Field,
)
from tallyhouse.functions import parsing
from tallyhouse.functions.fingerprints import fingerprint, length_prefixed

# The other feeds hash values without a length prefix, because their consumers recompute the hash in that format.
_UNAMBIGUOUS_HASH_FEEDS = (CUSTOMERS, ORDER_HEADERS)


def parse_field(field: Field) -> Column:
    return parsing.PARSERS[field.kind](field.source)


def typed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse raw rows into the feed's typed columns, plus the delivery date and lineage columns."""
    return raw_df.select(*_typed_columns(raw_df.sparkSession, feed), *LINEAGE_COLUMNS)


def with_record_hash(df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``_record_hash`` to typed rows. Models compare column values directly and never rely on the hash."""

    def to_hash_input(name: str) -> Column:
        needs_length_prefix = (
            feed in _UNAMBIGUOUS_HASH_FEEDS and feed.field(name).is_free_text
        )
        return length_prefixed(name) if needs_length_prefix else F.col(name)

    return df.withColumn("_record_hash", fingerprint(map(to_hash_input, feed.content)))


@lru_cache(maxsize=len(FEEDS))
def _typed_columns(spark: SparkSession, feed: Feed) -> tuple[Column, ...]:
    """Build the feed's parsing expressions. Cached per session because this takes hundreds of JVM calls."""
    parsed_columns = (
        parse_field(feed.field(name)).alias(name)
        for name in (*feed.content, feed.changed_at)
    )
    return (*parsed_columns, parsing.delivery_date(FILE_NAME).alias("delivery_date"))
