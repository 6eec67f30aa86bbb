"""Current-state models: deduplicate orders, order lines and inventory counts to the latest record per key.

Records are ranked by update time, so a late-arriving older version never overwrites a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tallyhouse.feeds import INVENTORY, Feed
from tallyhouse.functions.records import format_sql_template
from tallyhouse.operators.latest import get_latest_per_key, get_latest_with_counts


def drop_null_keys(df: DataFrame, feed: Feed) -> DataFrame:
    """Drop typed rows with a null in any key column."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in feed.key))


def get_latest_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest record per key. ``delivery_date`` is dropped because no fact table needs it."""
    return get_latest_per_key(
        drop_null_keys(df, feed).drop("delivery_date"), feed.key, feed.recency
    )


def get_latest_with_version_counts(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest record per key, with the number of rows and distinct versions received for that key."""
    return get_latest_with_counts(
        drop_null_keys(df, feed), feed.key, feed.recency, feed.content
    )


def inventory_id() -> Column:
    """Build the human-readable composite key of an inventory count."""
    return format_sql_template("{snapshot_date}~{location_id}~{product_id}")


def with_inventory_id(df: DataFrame) -> DataFrame:
    return df.select(inventory_id().alias("inventory_snapshot_id"), "*")


def inventory_snapshots(df: DataFrame) -> DataFrame:
    """Return the latest inventory count per date, location and product, with the number of rows received for it."""
    return with_inventory_id(
        get_latest_with_counts(
            drop_null_keys(df, INVENTORY), INVENTORY.key, INVENTORY.recency
        )
    )
