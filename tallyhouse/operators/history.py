"""Build SCD Type 2 history from full snapshots.

The input has one row per delivered record: a key, its content, ``updated_at`` and ``delivery_date``. History is a
pure function of these rows, so out-of-order and duplicate deliveries do not change the result.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.fingerprints import content_digest
from tallyhouse.operators.joins import broadcast_room, semi_join_on_key
from tallyhouse.session import create_local_df, materialize

type Recency = Sequence[Column | str]

# Dates of the delivery that opened a version and of the last delivery that contained its key.
SEEN_DATE_COLUMNS = ("first_seen_delivery_date", "last_seen_delivery_date")

_DAYS_PER_WEEK = 7
# Number of consecutive deliveries packed into one bitmask, at one bit per delivery.
_DELIVERIES_PER_SPAN = 63


def build_snapshot_history(
    snapshots: DataFrame,
    key: str,
    content: Sequence[str],
    recency: Recency,
    latest_date: Column | None = None,
) -> DataFrame:
    """Return one version per key and run of consecutive deliveries with equal ``content``. Undated rows sort last.

    A version is valid from its first row's ``updated_at`` until the next version's. A current version is flagged
    ``is_deleted_in_source`` if its key is missing from the delivery on ``latest_date``. If that date is omitted,
    computing it costs an extra scan. ``recency`` orders the rows when deduplicating a key within one delivery.
    """
    return _versions(
        _prepare_snapshots(snapshots, key), key, content, recency, latest_date
    )


def update_history(
    history: DataFrame,
    snapshots: DataFrame,
    key: str,
    content: Sequence[str],
    recency: Recency,
    latest_date: Column | None = None,
) -> DataFrame:
    """Update ``history`` incrementally, using its existing versions in place of the rows not in ``snapshots``.

    For each key with new rows, ``snapshots`` must contain all its rows from the earliest new delivery onward,
    including undated ones. This is normally a single snapshot; a late-arriving one also requires all later snapshots.
    If ``latest_date`` is given, ``history`` may omit keys that have no new rows.
    """
    existing_df = history.selectExpr(
        key,
        *content,
        "valid_from AS updated_at",
        "first_seen_delivery_date AS delivery_date",
        "last_seen_delivery_date AS seen_until",
    )
    rows = (
        _prepare_snapshots(snapshots, key)
        .withColumn("is_delivered", F.lit(True))
        .unionByName(existing_df, allowMissingColumns=True)
    )
    return _versions(rows, key, content, ["is_delivered", *recency], latest_date)


def drop_redundant_snapshots(
    snapshots: DataFrame,
    key: str,
    content: Sequence[str],
    delivery_dates: Collection[date],
    folder: str,
) -> DataFrame:
    """Drop snapshot rows that do not affect the result of ``build_snapshot_history``.

    ``delivery_dates`` must contain all delivery dates of rows with a non-null key.

    A key's rows in a delivery are redundant if they repeat its only content from the previous delivery and the key
    also appears in the next one. Only digests are shuffled to find them; the rows are filtered map-side. Keys are
    hashed into a bounded number of buckets, which are materialized under ``folder`` and broadcast. Hash collisions
    can only cause extra rows to be kept.
    """
    if len(delivery_dates) <= 2:
        return snapshots
    spark = snapshots.sparkSession
    bit_positions = (
        (day, *divmod(index, _DELIVERIES_PER_SPAN))
        for index, day in enumerate(sorted(delivery_dates))
    )
    bit_masks = [(day, span, 1 << offset) for day, span, offset in bit_positions]
    calendar_df = create_local_df(
        spark, bit_masks, "delivery_date date, _span int, _bit bigint"
    )
    rows = snapshots.join(F.broadcast(calendar_df), "delivery_date", "left")

    content_masks_df = (
        rows.filter(F.isnotnull(key) & F.isnotnull("_bit"))
        .groupBy(key, "_span", content_digest(content))
        .agg(F.bit_or("_bit").alias("seen"))
    )
    key_masks_df = content_masks_df.groupBy(key, "_span").agg(
        F.expr("bit_or(seen) AS listed"),
        F.expr("bit_or(seen & ~shiftleft(seen, 1)) AS appeared"),
        F.expr("sum(bit_count(seen)) > bit_count(bit_or(seen)) AS has_rival_contents"),
    )
    bucket = F.pmod(F.xxhash64(key, "_span"), F.lit(broadcast_room(spark))).alias(
        "_slot"
    )
    bucket_masks_df = key_masks_df.groupBy(bucket).agg(
        F.expr(
            "bit_or(if(has_rival_contents, listed, appeared | (listed & ~shiftright(listed, 1)))) AS _needed"
        )
    )
    joined_df = rows.select("*", bucket).join(
        F.broadcast(materialize(bucket_masks_df, folder)), "_slot", "left"
    )
    return joined_df.filter("_bit IS NULL OR (_bit & _needed) <> 0").select(
        *snapshots.columns
    )


def add_overlapping_snapshots(
    new_df: DataFrame, previous_df: DataFrame, key: str, since: date
) -> DataFrame:
    """Union ``new_df``, delivered on or after ``since``, with the ``previous_df`` rows ``update_history`` requires."""
    return new_df.unionByName(
        semi_join_on_key(filter_delivered_since(previous_df, since), new_df, key)
    )


def filter_delivered_since(rows: DataFrame, since: date) -> DataFrame:
    """Return the rows delivered on or after ``since``, plus those with a null delivery date."""
    return rows.filter(
        (F.col("delivery_date") >= F.lit(since.isoformat()).cast("date"))
        | F.isnull("delivery_date")
    )


def _prepare_snapshots(snapshots: DataFrame, key: str) -> DataFrame:
    return snapshots.filter(F.col(key).isNotNull()).withColumn(
        "seen_until", F.col("delivery_date")
    )


def _sightings(
    rows: DataFrame, key: str, content: Sequence[str], recency: Recency
) -> DataFrame:
    """Deduplicate to one row per key and delivery, dropping rows unchanged from the previous one in the same week.

    Each week is aggregated map-side to one row per day, so snapshots are shuffled once and few rows remain afterwards.
    """
    epoch_day = F.unix_date("delivery_date")
    record = F.struct(
        F.struct(*content).alias("state"), "updated_at", "delivery_date", "seen_until"
    )
    ranked_df = rows.select(
        key,
        F.floor(epoch_day / _DAYS_PER_WEEK).alias("week"),
        F.coalesce(F.pmod(epoch_day, _DAYS_PER_WEEK), F.lit(0)).alias("weekday"),
        F.struct(*recency, record.alias("seen")).alias("ranked"),
    )
    latest_per_day = (
        F.max(F.when(F.col("weekday") == weekday, F.col("ranked")))["seen"]
        for weekday in range(_DAYS_PER_WEEK)
    )
    changes = F.expr(
        "filter(days, (each, number) -> NOT each.state <=> get(days, number - 1).state)"
    )
    return (
        ranked_df.groupBy(key, "week")
        .agg(F.array_compact(F.array(*latest_per_day)).alias("days"))
        .select(
            key,
            F.array_max("days.seen_until").alias("seen_until"),
            F.explode(changes).alias("change"),
        )
        .select(
            key,
            "change.state.*",
            "change.updated_at",
            "change.delivery_date",
            "seen_until",
        )
    )


def _versions(
    rows: DataFrame,
    key: str,
    content: Sequence[str],
    recency: Recency,
    latest_date: Column | None,
) -> DataFrame:
    deduplicated_df = _sightings(rows, key, content, recency)
    if latest_date is None:
        latest_date = rows.select(F.max("seen_until")).scalar()

    # Each key now has at most one row per calendar day, so window partitions stay bounded regardless of data volume.
    delivery_window = Window.partitionBy(key).orderBy(F.asc_nulls_last("delivery_date"))
    unbounded_window = delivery_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = F.struct(*content)
    changes_df = deduplicated_df.select(
        "*",
        F.lag(state).over(delivery_window).eqNullSafe(state).alias("is_unchanged"),
        F.max("seen_until").over(unbounded_window).alias("last_seen_delivery_date"),
    ).filter("NOT is_unchanged")
    versions_df = changes_df.select(
        key,
        F.row_number().over(delivery_window).alias("version_number"),
        *content,
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(delivery_window).alias("valid_to"),
        F.col("delivery_date").alias("first_seen_delivery_date"),
        "last_seen_delivery_date",
    )
    is_current = F.col("valid_to").isNull()
    is_missing = F.col("last_seen_delivery_date") < latest_date
    return versions_df.withColumns(
        {"is_current": is_current, "is_deleted_in_source": is_current & is_missing}
    )
