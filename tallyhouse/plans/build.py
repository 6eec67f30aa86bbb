"""Incremental build of the stored star schema.

A build merges newly loaded raw rows into the current-state and history tables, then merges the dimensions and
finally the facts from those. A missing table is built in full. Each table is published atomically under the
build's label, so an interrupted build can be resumed by rerunning it with the same label.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import Future
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import INVENTORY, Feed
from tallyhouse.models import dimensions, facts, staging, stored
from tallyhouse.models.catalog import Models, upstream_of
from tallyhouse.models.facts import is_unresolved
from tallyhouse.operators.joins import broadcast_if_small, build_date_filter
from tallyhouse.parallel import SerialExecutor
from tallyhouse.plans import increments
from tallyhouse.plans.warehouse import (
    CURRENT_STATE_TABLES,
    DIMENSIONS,
    HISTORY_TABLES,
    TABLE_KEYS,
    ZERO_WRITE_COUNTS,
    SALES_FACTS,
    STAR_SCHEMA,
    INVENTORY_FACT,
    Warehouse,
)
from tallyhouse.sources.files import ScratchFolder
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.table import TableVersion

log = logging.getLogger(__name__)


class Build:
    """A single build run: its raw input tables and the version it publishes for each stored table."""

    def __init__(self, warehouse: Warehouse, raw: RawTables, label: str):
        self.warehouse = warehouse
        self.raw = raw
        self.label = label
        self._steps: dict[str, Future[TableVersion]] = {}

    def version(self, name: str) -> TableVersion:
        """Return this build's version of a table, blocking until it is published."""
        return self._steps[name].result()

    def read(self, name: str) -> DataFrame:
        """Read a table at the version published by this build."""
        return self.warehouse.read(name, self.version(name))

    def backlog(self, source: str, target: str) -> increments.TableChanges:
        """Return the changes to ``source``, up to this build, since ``target`` was last merged from it."""
        table = self.warehouse.table(source)
        last_merged = self.warehouse.noted(target, f"{source}_version")
        current_version = self.version(source)
        # Skip compactions: they hold the same rows as the previous version, whose files may since have been deleted.
        while (
            last_merged
            and last_merged < current_version.number
            and table.version(last_merged + 1).notes.get("compacted_as")
            == last_merged + 1
        ):
            last_merged += 1
        return increments.TableChanges(
            table,
            table.version(last_merged) if last_merged else TableVersion.before_first(),
            current_version,
        )

    def notes(self, *sources: str) -> dict[str, int | str]:
        """Return commit metadata for a merge from ``sources``: the label and the source versions ``backlog`` uses."""
        return {"label": self.label} | {
            f"{source}_version": self.version(source).number for source in sources
        }

    def published(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the named tables that are part of this build, blocking until all of them are published."""
        return {name: self.read(name) for name in names if name in self._steps}

    def dimensions_for(self, fact_row_count: int) -> dict[str, DataFrame]:
        """Return the published dimensions, broadcasting small ones only if the fact rows far outnumber them."""
        dimension_dfs = self.published(DIMENSIONS)
        row_counts = {
            name: self.version(name).notes["row_count"] for name in dimension_dfs
        }
        broadcast_candidates = (
            name for name in dimension_dfs if 2 * row_counts[name] <= fact_row_count
        )
        return dimension_dfs | {
            name: broadcast_if_small(dimension_dfs[name], row_counts[name])
            for name in broadcast_candidates
        }

    def start(self, executor: SerialExecutor, name: str) -> None:
        """Submit a table's build step. The step is a no-op if the table is already published under this label."""
        table = self.warehouse.table(name)

        def run_step() -> TableVersion:
            if table.labelled(self.label) is None:
                _BUILD_STEPS[name](self, name)
                log.info("build %s published %s", self.label, name)
            return table.labelled(self.label)

        self._steps[name] = executor.submit(run_step)


def run_build(
    warehouse: Warehouse,
    raw: RawTables,
    tables: Collection[str] = STAR_SCHEMA,
    label: str | None = None,
) -> Build:
    """Update ``tables`` and their stored upstream dependencies from the raw tables."""
    return replay_builds(warehouse, {label or uuid.uuid4().hex: raw}, tables)[0]


def replay_builds(
    warehouse: Warehouse,
    raw_by_label: Mapping[str, RawTables],
    tables: Collection[str] = STAR_SCHEMA,
) -> list[Build]:
    """Run one build per labelled snapshot of the raw tables, in order.

    Builds are pipelined: each table has its own serial executor, and each step reads the versions published by its
    own build. The next build's dimensions can therefore merge while this build's facts are still merging, with the
    same results as running the builds sequentially.
    """
    required_tables = set(tables).union(*map(upstream_of, tables))
    builds = [Build(warehouse, raw, label) for label, raw in raw_by_label.items()]
    with ExitStack() as stack:
        for name in (name for name in _BUILD_STEPS if name in required_tables):
            executor = stack.enter_context(SerialExecutor(warehouse.spark))
            for build in builds:
                build.start(executor, name)
    return builds


def _merge_intermediate_table(build: Build, name: str) -> None:
    """Update a current-state or history table to the latest load. No data is written if there is no new load."""
    feed = CURRENT_STATE_TABLES.get(name) or HISTORY_TABLES[name].feed
    table = build.warehouse.table(name)
    watermark = build.warehouse.noted(name, "loaded_until")
    last_loaded_at = build.raw.last_loaded_at(feed)
    if watermark is not None and (last_loaded_at is None or last_loaded_at < watermark):
        raise ValueError(
            f"{name} was built from later loads than build {build.label} sees"
        )

    metadata = {"label": build.label, "loaded_until": last_loaded_at}
    if table.latest() and last_loaded_at == watermark:
        table.annotate(table.latest(), **metadata, **ZERO_WRITE_COUNTS)
    elif name in HISTORY_TABLES:
        build.warehouse.history(name).take(
            increments.read_incremental_snapshots(build.raw, feed, watermark),
            **metadata,
        )
    elif feed == INVENTORY:
        stored.merge_inventory_counts(
            table, _read_new_rows(build, feed, watermark), **metadata
        )
    else:
        stored.merge_latest(
            table, _read_new_rows(build, feed, watermark), feed, **metadata
        )


def _read_new_rows(build: Build, feed: Feed, watermark: int | None) -> DataFrame:
    return staging.typed(build.raw.loaded_after(feed, watermark), feed)


def _merge_scd2_dimension(build: Build, name: str) -> None:
    (dimension,) = (dim for dim in HISTORY_TABLES.values() if dim.table_name == name)
    changed_versions_df = build.backlog(dimension.history_name, name).changed()
    build.warehouse.merge(
        name,
        dimension.dimension(changed_versions_df),
        **build.notes(dimension.history_name),
    )


def _merge_locations(build: Build, name: str) -> None:
    """Upsert locations from the new stock counts only, since ``first_snapshot_date`` can only move earlier."""
    build.warehouse.merge(
        name,
        dimensions.dim_location(build.backlog("inventory_snapshots", name).added()),
        update_when=F.col("new.first_snapshot_date") < F.col("old.first_snapshot_date"),
        **build.notes("inventory_snapshots"),
    )


def _extend_calendar(build: Build, name: str) -> None:
    """Write the date dimension on the first build, and again only if its end date has been extended."""
    warehouse = build.warehouse
    table = build.warehouse.table(name)
    end_date = warehouse.calendar_end
    if (warehouse.noted(name, "calendar_end") or "") < end_date.isoformat():
        dates_df = dimensions.dim_date(warehouse.spark, end=end_date)
        warehouse.merge(
            name, dates_df, label=build.label, calendar_end=end_date.isoformat()
        )
    else:
        table.annotate(table.latest(), label=build.label, **ZERO_WRITE_COUNTS)


def _merge_sales(build: Build, name: str) -> None:
    """Recompute a sales fact for the orders affected by new or retried rows, and upsert those rows."""
    warehouse = build.warehouse
    sources = ("orders_current", "order_lines_current")
    order_changes, line_changes = (build.backlog(source, name) for source in sources)

    def build_fact(**sales_dfs: DataFrame) -> DataFrame:
        # Wait for all dimensions, so that no fact references a member that is not yet visible to readers.
        return Models(
            build.raw, **sales_dfs, **build.dimensions_for(line_changes.rows_written())
        )[name]

    if (watermark := warehouse.high_water_mark(name)) is None:
        full_df = build_fact(
            orders=build.read(sources[0]), lines=build.read(sources[1])
        )
        warehouse.merge(name, full_df, **build.notes(*sources))
        return

    (key,), retry_df, watermark = (
        TABLE_KEYS[name],
        _read_unresolved_rows(warehouse, name),
        order_changes.covering(line_changes.covering(watermark)),
    )
    retry_keys_df = broadcast_if_small(
        retry_df.select(key), warehouse.noted(name, "rows_unresolved")
    )
    with ScratchFolder(warehouse.spark) as scratch:
        increment = increments.SalesIncrement(
            order_changes, line_changes, watermark, retry_df, scratch.path
        )

        def build_target_filter(source_df: DataFrame) -> Column:
            # If the watermark was lowered, rows of unchanged orders also count as new, so include their order dates.
            new_dates_filter = build_date_filter(
                source_df.filter(increments.is_newly_loaded(watermark)), "order_date"
            )
            return is_unresolved(name) | increment.on_stored_dates() | new_dates_filter

        warehouse.merge(
            name,
            increments.filter_new_or_retried(
                build_fact(orders=increment.orders, lines=increment.lines),
                watermark,
                retry_keys_df,
                key,
            ),
            look_within=build_target_filter,
            **build.notes(*sources),
        )


def _merge_inventory(build: Build, name: str) -> None:
    """Value and upsert new and retried stock counts. Sales take priority, so this aborts if they fail to publish."""
    warehouse = build.warehouse
    source = "inventory_snapshots"
    build.published([*DIMENSIONS, *SALES_FACTS])
    changes = build.backlog(source, name)
    watermark = warehouse.high_water_mark(name)

    def build_target_filter(source_df: DataFrame) -> Column:
        return is_unresolved(name) | build_date_filter(
            source_df.filter(increments.is_newly_loaded(watermark)), "snapshot_date"
        )

    counts_df = changes.added()
    products_df = build.dimensions_for(changes.rows_written())["dim_product"]
    if watermark is not None:
        counts_df = increments.get_inventory_increment(
            counts_df, watermark, _read_unresolved_rows(warehouse, name)
        )
    fact_df = facts.fct_inventory_snapshot(counts_df, products_df)
    warehouse.merge(
        name, fact_df, look_within=build_target_filter, **build.notes(source)
    )


def _read_unresolved_rows(warehouse: Warehouse, fact_name: str) -> DataFrame:
    return warehouse.read(fact_name).filter(is_unresolved(fact_name))


# The build step for each table, in dependency order: a table must come after the tables its step waits for.
_BUILD_STEPS: dict[str, Callable[[Build, str], None]] = {
    **dict.fromkeys(
        [*CURRENT_STATE_TABLES, *HISTORY_TABLES], _merge_intermediate_table
    ),
    "dim_customer": _merge_scd2_dimension,
    "dim_product": _merge_scd2_dimension,
    "dim_location": _merge_locations,
    "dim_date": _extend_calendar,
    **dict.fromkeys(SALES_FACTS, _merge_sales),
    INVENTORY_FACT: _merge_inventory,
}
