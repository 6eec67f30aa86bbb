"""Select the input rows for an incremental build.

A fact row needs processing if it was loaded after the fact's watermark, or if it is stored with an unknown member
key and must be retried. These functions prune the input to the candidate keys before the joins.

They rely on the loader's guarantee that ``_loaded_at`` increases with every load.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import INVENTORY, LOADED_AT, Feed
from tallyhouse.functions.instants import timestamp_literal
from tallyhouse.functions.records import any_of
from tallyhouse.models import current, staging
from tallyhouse.models.facts import SOURCE_LOADED_AT, of_orders, order_restatement_key
from tallyhouse.operators.history import (
    filter_delivered_since,
    add_overlapping_snapshots,
)
from tallyhouse.operators.joins import semi_join_on_key, build_date_filter, union_all
from tallyhouse.operators.merge import read_filtered_by_position
from tallyhouse.parallel import parallel_map
from tallyhouse.session import materialize
from tallyhouse.sources.raw import DailyLoadStats, RawTables, loaded_after
from tallyhouse.sources.table import Table, TableVersion


def read_incremental_snapshots(
    raw: RawTables, feed: Feed, watermark: int | None
) -> DataFrame:
    """Read the typed rows loaded after ``watermark``, plus the earlier rows needed to update history.

    At least one new row must exist. Earlier loads are reread only if they contain a delivery on or after the earliest
    new one. A snapshot newer than all previous ones affects every ID; otherwise, earlier rows are included only for
    the IDs that have new rows.
    """
    new_df = staging.typed(raw.loaded_after(feed, watermark), feed)
    if watermark is None:
        return new_df
    daily_stats = raw.load_days(feed)
    earliest_new_delivery = min(
        stats.earliest_delivery
        for stats in daily_stats
        if stats.last_loaded_at > watermark
    )
    required_days = {
        stats.day
        for stats in daily_stats
        if stats.latest_delivery >= earliest_new_delivery
        and stats.first_loaded_at <= watermark
    }
    consecutive_groups = (
        list(group)
        for is_required, group in groupby(
            daily_stats, lambda stats: stats.day in required_days
        )
        if is_required
    )
    load_ranges = (
        (
            timestamp_literal(group[0].first_loaded_at),
            timestamp_literal(min(group[-1].last_loaded_at, watermark)),
        )
        for group in consecutive_groups
    )
    earlier_df = raw.holding(feed, required_days.__contains__).filter(
        any_of(F.col(LOADED_AT).between(*bounds) for bounds in load_ranges)
    )
    if _get_latest_delivery_date(daily_stats) > _get_latest_delivery_date(
        stats for stats in daily_stats if stats.first_loaded_at <= watermark
    ):
        return new_df.unionByName(
            filter_delivered_since(
                staging.typed(earlier_df, feed), earliest_new_delivery
            )
        )
    return add_overlapping_snapshots(
        new_df, staging.typed(earlier_df, feed), feed.key[0], earliest_new_delivery
    )


def _get_latest_delivery_date(daily_stats: Iterable[DailyLoadStats]) -> date:
    delivery_dates = {
        delivery_date
        for stats in daily_stats
        for delivery_date in (stats.earliest_delivery, stats.latest_delivery)
    }
    return max(delivery_dates - {date.max}, default=date.min)


def is_newly_loaded(watermark: int) -> Column:
    return F.col(SOURCE_LOADED_AT) > timestamp_literal(watermark)


def filter_new_or_retried(
    df: DataFrame, watermark: int, retry_keys_df: DataFrame, key: str
) -> DataFrame:
    """Keep the fact rows that are newly loaded or in ``retry_keys_df``. Most are new, and those bypass the join."""
    # The join implies this null filter. Applying it to both branches lets them reuse the same upstream shuffles.
    df = df.filter(F.isnotnull(key))
    is_new = is_newly_loaded(watermark)
    return df.filter(is_new).unionByName(
        semi_join_on_key(df.filter(~is_new.eqNullSafe(True)), retry_keys_df, key)
    )


@dataclass(frozen=True)
class TableChanges:
    """Changes to a table between the version last merged downstream (``seen``) and the current one (``now``)."""

    table: Table
    seen: TableVersion
    now: TableVersion

    def added(self) -> DataFrame:
        """Read the added files, which hold inserted and updated rows plus any unchanged rows rewritten with them."""
        return self.table.read(self.now, self.now.files_except(self.seen.files))

    def changed(self) -> DataFrame:
        """Like ``added``, but skip unchanged rows if there is one new version and it wrote them to separate files."""
        if self.now.notes.get("changed_in") == self.now.number == self.seen.number + 1:
            return self.table.read(self.now, self.now.notes["changed_files"])
        return self.added()

    def removed(self) -> DataFrame:
        return self.table.read(self.now, self.seen.files_except(self.now.files))

    def rows_written(self) -> int:
        commits = (
            self.table.version(number).notes
            for number in range(self.seen.number + 1, self.now.number + 1)
        )
        return sum(
            commit["rows_inserted"] + commit["rows_updated"] for commit in commits
        )

    def covering(self, watermark: int) -> int:
        """Return ``watermark``, lowered if needed to cover pending rows from a load that straddled a build."""
        commits = (
            self.table.version(number).notes
            for number in range(self.seen.number + 1, self.now.number + 1)
        )
        earliest_load_times = (
            commit["earliest_written"]
            for commit in commits
            if commit["rows_inserted"] + commit["rows_updated"]
        )
        return min([watermark, *(loaded_at - 1 for loaded_at in earliest_load_times)])


class SalesIncrement:
    """The current ``orders`` and ``lines`` of every order with a new header, a new line or a fact row to retry.

    For a line-grain fact, this also includes the previous order of any reassigned line, because the line is still
    stored under that order's date.
    """

    def __init__(
        self,
        orders: TableChanges,
        lines: TableChanges,
        watermark: int,
        retry_df: DataFrame,
        folder: str,
    ):
        new_orders_df, new_lines_df = (
            loaded_after(changes.added(), watermark) for changes in (orders, lines)
        )
        affected_dfs = [new_orders_df, new_lines_df]
        if "order_line_id" in retry_df.columns:
            affected_dfs.append(
                semi_join_on_key(lines.removed(), new_lines_df, "order_line_id")
            )
        changed_keys_df = union_all(
            df.select(order_restatement_key()) for df in affected_dfs
        )
        self._changed = materialize(changed_keys_df.distinct(), folder)
        self._former_orders = orders.removed()

        filter_affected_orders = partial(
            of_orders,
            self._changed.unionByName(retry_df.select(order_restatement_key())),
        )
        self.orders, self.lines = parallel_map(
            retry_df.sparkSession,
            lambda changes: read_filtered_by_position(
                changes.table, changes.now, filter_affected_orders, folder
            ),
            [orders, lines],
        )

    def on_stored_dates(self) -> Column:
        """Build an ``order_date`` filter that matches the changed orders' stored facts, even if their dates changed."""
        headers_df = of_orders(
            self._changed, self.orders.unionByName(self._former_orders)
        )
        return build_date_filter(
            headers_df.select(F.col("ordered_at").cast("date").alias("order_date")),
            "order_date",
        )


def get_inventory_increment(
    counts_df: DataFrame, watermark: int, retry_df: DataFrame
) -> DataFrame:
    """Return the latest stock count per key among the newly loaded and retried rows.

    A stored fact row is already the deduplicated result of all earlier loads, so they need not be reread.
    """
    retry_counts_df = retry_df.select(
        *INVENTORY.content,
        INVENTORY.changed_at,
        F.col(SOURCE_LOADED_AT).alias(LOADED_AT),
    )
    candidates_df = loaded_after(counts_df, watermark).unionByName(
        retry_counts_df, allowMissingColumns=True
    )
    return current.with_inventory_id(
        current.get_latest_records(
            candidates_df.drop("inventory_snapshot_id"), INVENTORY
        )
    )
