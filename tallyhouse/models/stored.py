"""Incrementally maintained current-state and history tables. Only keys affected by newly loaded rows are updated."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.feeds import INVENTORY, LOADED_AT, Feed
from tallyhouse.functions.records import alias_columns
from tallyhouse.models import current
from tallyhouse.models.dimensions import VersionedDimension
from tallyhouse.operators.comparison import diff_by_key
from tallyhouse.operators.history import SEEN_DATE_COLUMNS, drop_redundant_snapshots
from tallyhouse.operators.joins import semi_join_on_key, build_date_filter, union_all
from tallyhouse.operators.latest import get_latest_with_aggregates
from tallyhouse.operators.merge import (
    UPDATED_AT,
    rebalance_by_cluster,
    read_filtered,
    is_newer_by,
    replace_groups,
    upsert,
)
from tallyhouse.session import COMPACT_PARQUET_OPTIONS, materialize
from tallyhouse.sources.files import ScratchFolder
from tallyhouse.sources.table import Table, TableVersion

_FIRST_SEEN, _LAST_SEEN = SEEN_DATE_COLUMNS


def merge_latest(table: Table, df: DataFrame, feed: Feed, **notes: Any) -> TableVersion:
    """Upsert unprocessed typed orders or order lines into a ``current.get_latest_with_version_counts`` table.

    Content digests are stored alongside the table for keys received more than once. For any other key, the stored
    row is its only content, so versions can be counted without rereading old raw rows.
    The new table version records the earliest load time of the inserted or updated rows as ``earliest_written``.
    """
    base = table.latest()
    digest_path = table.new_aside()
    previous_paths = base.notes["digests"] if base else []

    def deduplicate(duplicates_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        latest_df = get_latest_with_aggregates(
            duplicates_df.select(*df.columns),
            feed.key,
            feed.recency,
            _source_row_count=F.count("*"),
        )
        versions_by_key = _find_new_content_keys(
            duplicates_df, stored_df, feed, previous_paths, digest_path
        ).groupBy(*feed.key)
        counted_df = latest_df.join(
            versions_by_key.agg(F.count("*").alias("_version_count")),
            list(feed.key),
            "left",
        )
        return counted_df.fillna({"_version_count": 0})

    return upsert(
        table,
        current.drop_null_keys(df, feed).selectExpr(
            "*", "1L AS _source_row_count", "1L AS _version_count"
        ),
        feed.key,
        is_newer_by(feed.recency),
        summed=["_source_row_count", "_version_count"],
        collapse=deduplicate,
        cluster_by=F.col(feed.changed_at).cast("date"),
        observed={
            "earliest_written": F.unix_micros(
                F.min(F.when(F.isnull(UPDATED_AT), F.col(LOADED_AT)))
            )
        },
        digests=[*previous_paths, digest_path],
        **notes,
    )


def _find_new_content_keys(
    new_df: DataFrame,
    stored_df: DataFrame,
    feed: Feed,
    previous_paths: list[str],
    digest_path: str,
) -> DataFrame:
    """Return the key of each distinct content in ``new_df`` not found in ``stored_df`` or under ``previous_paths``.

    The content digests of both DataFrames are written to ``digest_path``.
    """
    digest = F.unhex(
        F.md5(
            F.to_json(F.array(*(F.col(name).cast("string") for name in feed.content)))
        )
    )
    combined_df = union_all(
        df.select(
            *feed.key, *alias_columns(_digest=digest, _is_stored=F.lit(df is stored_df))
        )
        for df in (new_df, stored_df)
    )
    digests_df = combined_df.groupBy(*feed.key, "_digest").agg(
        F.max("_is_stored").alias("_is_stored")
    )
    digests_df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(digest_path)

    reader = new_df.sparkSession.read.schema(digests_df.schema)
    candidates_df = reader.parquet(digest_path).filter("NOT _is_stored")
    if not previous_paths:
        return candidates_df
    known_df = (
        reader.parquet(*previous_paths)
        .select("_digest")
        .join(candidates_df, "_digest", "left_semi")
    )
    return candidates_df.join(known_df, "_digest", "left_anti")


def merge_inventory_counts(table: Table, df: DataFrame, **notes: Any) -> TableVersion:
    """Upsert typed stock counts into a ``current.inventory_snapshots`` table, scanning only their dates for matches."""
    return upsert(
        table,
        current.with_inventory_id(current.drop_null_keys(df, INVENTORY)).selectExpr(
            "*", "1L AS _source_row_count"
        ),
        INVENTORY.key,
        is_newer_by(INVENTORY.recency),
        summed=["_source_row_count"],
        collapse=lambda duplicates_df, _: current.inventory_snapshots(
            duplicates_df.select(*df.columns)
        ),
        cluster_by=F.col("snapshot_date"),
        look_within=lambda counts_df: build_date_filter(counts_df, "snapshot_date"),
        **notes,
    )


@dataclass(frozen=True)
class StoredHistory:
    """A dimension's SCD Type 2 history table, in which a snapshot rewrites only the versions that it changes.

    Nearly every id was last seen in the latest delivery. That date is recorded once in the table metadata and stored
    as null in the rows; otherwise every snapshot would update every row.
    """

    table: Table
    dimension: VersionedDimension

    def read(self, version: TableVersion | None = None) -> DataFrame:
        version = version or self.table.current()
        return _with_last_seen(self.table.read(version), version)

    def take(self, snapshots: DataFrame, **notes: Any) -> TableVersion:
        """Merge typed snapshot rows into the history.

        For each id with new rows, ``snapshots`` must contain all its rows from the earliest new delivery onward.
        The new table version records ``rows_inserted``, ``rows_updated``, ``rows_deleted`` and ``row_count``.
        """
        base = self.table.latest()
        dates_df = (
            current.drop_null_keys(snapshots, self.dimension.feed)
            .select("delivery_date")
            .distinct()
        )
        date_strings = [
            day
            for (day,) in dates_df.select(
                F.col("delivery_date").cast("string")
            ).collect()
            if day
        ]
        candidate_dates = filter(
            None, [*date_strings, base and base.notes["latest_delivery"]]
        )
        notes["latest_delivery"] = max(
            candidate_dates, default=None, key=date.fromisoformat
        )
        latest_date = F.lit(notes["latest_delivery"]).cast("date")
        null_if_latest = F.nullif(F.col(_LAST_SEEN), latest_date)
        if base is None:
            with ScratchFolder(self.table.spark) as scratch:
                delivery_dates = list(map(date.fromisoformat, date_strings))
                pruned_df = drop_redundant_snapshots(
                    snapshots,
                    self.dimension.id,
                    self.dimension.tracked,
                    delivery_dates,
                    scratch.path,
                )
                return self._start(
                    self.dimension.history(pruned_df, latest_date).withColumn(
                        _LAST_SEEN, null_if_latest
                    ),
                    notes,
                )

        # Only a newer delivery can mark an id as missing. Late-arriving or additional rows affect only their own ids.
        if notes["latest_delivery"] == base.notes["latest_delivery"]:
            affected_df = read_filtered(
                self.table,
                base,
                lambda df: semi_join_on_key(df, snapshots, self.dimension.id),
            )
        else:
            affected_df = self.table.read(base)
        history_df = self.dimension.advanced_history(
            _with_last_seen(affected_df, base), snapshots, latest_date
        )
        return self._change(
            base, affected_df, history_df.withColumn(_LAST_SEEN, null_if_latest), notes
        )

    def changes(self, before: TableVersion, after: TableVersion) -> DataFrame:
        """Return the inserted, updated and deleted versions, ignoring seen dates. Only rewritten files are read."""
        old_df = self.table.read(before, before.files_except(after.files)).drop(
            *SEEN_DATE_COLUMNS
        )
        new_df = self.table.read(after, after.files_except(before.files)).drop(
            *SEEN_DATE_COLUMNS
        )
        return diff_by_key(old_df, new_df, [self.dimension.version_id])

    def _start(self, history_df: DataFrame, notes: dict[str, Any]) -> TableVersion:
        observation = Observation()
        files = self.table.write_files(
            rebalance_by_cluster(history_df, self._cluster).observe(
                observation, F.count("*").alias("rows")
            )
        )
        row_count = observation.get["rows"]
        counts = {
            "rows_inserted": row_count,
            "rows_updated": 0,
            "rows_deleted": 0,
            "row_count": row_count,
        }
        return self.table.publish(None, history_df.schema, files, **counts, **notes)

    def _change(
        self,
        base: TableVersion,
        affected_df: DataFrame,
        history_df: DataFrame,
        notes: dict[str, Any],
    ) -> TableVersion:
        key = self.dimension.version_id
        change_type = F.col("change_type")
        metric_types = {
            "rows_inserted": "insert",
            "rows_updated": "update",
            "rows_deleted": "delete",
            "rows_touched": "touch",
        }
        with ScratchFolder(self.table.spark) as scratch:
            changes_df = materialize(
                diff_by_key(affected_df, history_df, [key], minor=SEEN_DATE_COLUMNS),
                scratch.path,
            )
            counts = changes_df.agg(
                *alias_columns(
                    **{
                        name: F.count_if(change_type == kind)
                        for name, kind in metric_types.items()
                    }
                )
            ).first()
            row_count = (
                base.notes["row_count"] + counts.rows_inserted - counts.rows_deleted
            )
            notes |= counts.asDict() | {"row_count": row_count}
            if not any(counts):
                return self.table.annotate(base, **notes)
            upserts_df = changes_df.filter(change_type != "delete").select(
                *history_df.columns
            )
            return replace_groups(
                self.table, changes_df.select(key), upserts_df, self._cluster, **notes
            )

    @property
    def _cluster(self) -> Column:
        """Clustering expression that separates closed versions, which rarely change again, from current ones."""
        return F.when(F.col("is_current"), F.hash(self.dimension.id))


def _with_last_seen(stored_df: DataFrame, version: TableVersion) -> DataFrame:
    is_undated = (F.col("version_number") == 1) & F.isnull(_FIRST_SEEN)
    latest_date = F.when(
        ~is_undated, F.lit(version.notes["latest_delivery"]).cast("date")
    )
    return stored_df.withColumn(_LAST_SEEN, F.coalesce(_LAST_SEEN, latest_date))
