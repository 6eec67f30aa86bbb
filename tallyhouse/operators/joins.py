"""Joins between a skewed DataFrame and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.session import get_min_heap_bytes

# A hash table row with two ids and a few numbers takes about 160 bytes. Several broadcasts are in memory at once, so
# each is limited to 1/16 of the heap.
_HEAP_PER_BROADCAST_ROW = 160 * 16
_MAX_BROADCAST_ROWS = 10_000_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on a string or integer key, keeping the plan eligible for AQE skew join handling.

    Spark broadcasts ``lookup_df`` if it is small at runtime. Otherwise it splits skewed partitions across tasks, but
    only when both sides come directly from a shuffle and nothing downstream relies on their partitioning. A table
    that was just deduplicated on the join key is already partitioned by it, which silently disables the optimization.
    Joining on a transformed key gives the same matches and forces the join to add its own shuffle.
    """
    is_string_key = isinstance(lookup_df.schema[key].dataType, StringType)
    left_key, right_key = (
        F.col(name).cast("binary") if is_string_key else F.bitwise_not(name)
        for name in (key, "_lookup_key")
    )
    condition = left_key == right_key
    if where is not None:
        condition &= where
    return df.join(
        lookup_df.withColumnRenamed(key, "_lookup_key"), condition, how
    ).drop("_lookup_key")


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if it fits in memory, to avoid shuffling the other join side.

    Without the hint, Spark learns the size of a derived table only after the other side has already been shuffled.
    """
    return F.broadcast(df) if row_count <= broadcast_room(df.sparkSession) else df


def broadcast_room(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows allowed in one broadcast."""
    return min(
        get_min_heap_bytes(spark) // _HEAP_PER_BROADCAST_ROW, _MAX_BROADCAST_ROWS
    )


def semi_join_on_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose string column ``key`` has a match in ``keys_df``."""
    return lookup_join(df, keys_df.select(key).distinct(), key, "left_semi")


def build_date_filter(df: DataFrame, column: str) -> Column:
    """Build an IN predicate from the distinct dates in ``column``, which are few enough to collect.

    Unlike a join, a predicate on literals lets the scan skip files.
    """
    days = df.select(F.unix_date(column)).dropna().distinct().collect()
    date_literals = ", ".join(f"date_from_unix_date({day})" for (day,) in days)
    return F.expr(f"{column} IN ({date_literals})") if days else F.lit(False)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
