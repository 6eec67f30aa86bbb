"""Backfill the warehouse by replaying each load day as a separate build."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tallyhouse.feeds import INVENTORY, PRODUCTS, Feed
from tallyhouse.parallel import parallel_map
from tallyhouse.plans.build import Build, replay_builds
from tallyhouse.plans.warehouse import STAR_SCHEMA, INVENTORY_FACT, Warehouse
from tallyhouse.session import create_local_df
from tallyhouse.sources.raw import RawTables

# Metrics reported for each build, mapped to the table and the version metadata key they are read from.
_REPORTED_METRICS = {
    "versions_inserted": ("dim_product", "rows_inserted"),
    "versions_updated": ("dim_product", "rows_updated"),
    "facts_inserted": (INVENTORY_FACT, "rows_inserted"),
    "facts_updated": (INVENTORY_FACT, "rows_updated"),
    "fact_count": (INVENTORY_FACT, "row_count"),
    "unknown_count": (INVENTORY_FACT, "rows_unresolved"),
}


def replay_load_days(
    warehouse: Warehouse,
    raw: RawTables,
    feeds: Iterable[Feed],
    tables: Collection[str] = STAR_SCHEMA,
) -> dict[date, Build]:
    """Build ``tables`` once per UTC day on which any feed was loaded, using the rows loaded by the end of that day.

    Builds are labelled by day, so an interrupted backfill resumes after the last completed day.
    """
    days = sorted(
        {
            load_day.day
            for feed_days in parallel_map(raw.spark, raw.load_days, feeds)
            for load_day in feed_days
        }
    )
    raw_by_label = {
        f"backfill {day}": raw.loaded_before(day + timedelta(days=1)) for day in days
    }
    return dict(zip(days, replay_builds(warehouse, raw_by_label, tables)))


def backfill_inventory(warehouse: Warehouse, raw: RawTables) -> DataFrame:
    """Backfill the product dimension and the inventory fact, and return the write metrics of each day's build."""
    builds = replay_load_days(warehouse, raw, [PRODUCTS, INVENTORY], [INVENTORY_FACT])
    rows = [
        (
            day,
            *(
                build.version(table).notes[metric_key]
                for table, metric_key in _REPORTED_METRICS.values()
            ),
        )
        for day, build in builds.items()
    ]
    return create_local_df(
        warehouse.spark,
        rows,
        ", ".join(
            ["build_date date", *(f"{name} bigint" for name in _REPORTED_METRICS)]
        ),
    )
