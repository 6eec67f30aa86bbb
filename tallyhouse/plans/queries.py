"""Run builds over the raw tables in a data folder. Each query creates a new warehouse and only reads the folder.

Incremental queries replay the raw tables as of ``WEEKLY_CUTOFFS``: one build per cutoff reads the rows loaded
before it, and a final build reads all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import FEEDS
from tallyhouse.functions.instants import to_epoch_micros
from tallyhouse.parallel import parallel_map, run_concurrently
from tallyhouse.plans import backfill, drills, maintenance, repair, statistics
from tallyhouse.plans.build import Build, replay_builds, run_build
from tallyhouse.plans.warehouse import INTERMEDIATE_TABLES, STAR_SCHEMA, Warehouse
from tallyhouse.quality import expectations
from tallyhouse.session import new_work_folder
from tallyhouse.sources.landing import read_uploads
from tallyhouse.sources.raw import WEEKLY_CUTOFFS, RawTables


def warehouse_incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return insert and update counts per table for each of three successive builds."""
    return statistics.get_write_counts(_run_builds(spark, data_dir, STAR_SCHEMA))


def merge_intermediate_tables(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2025, 12, 22), date(2026, 1, 5)),
) -> DataFrame:
    """Return insert, update and delete counts per current-state and history table for each of three builds."""
    builds = _run_builds(
        spark, data_dir, [*INTERMEDIATE_TABLES, "dim_customer", "dim_product"], cutoffs
    )
    return statistics.get_write_counts(builds, INTERMEDIATE_TABLES)


def warehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and file counts per table after two builds, zero-retention maintenance, and a third build."""
    raw = RawTables.in_folder(spark, data_dir)
    warehouse = _create_warehouse(spark)
    stage_log = statistics.StageLog(spark)
    replay_builds(
        warehouse,
        {f"before {cutoff}": raw.loaded_before(cutoff) for cutoff in WEEKLY_CUTOFFS},
    )
    stage_log.record("before", statistics.compute_storage_totals(warehouse))
    maintenance.run_maintenance(warehouse, kept_for=timedelta(0))
    stage_log.record("compacted", statistics.compute_storage_totals(warehouse))
    run_build(warehouse, raw)
    stage_log.record("next_build", statistics.compute_storage_totals(warehouse))
    return stage_log.rows()


def warehouse_build_restart(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = WEEKLY_CUTOFFS[-1],
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the control totals visible to readers after an incremental build fails midway and after it resumes."""
    raw = RawTables.in_folder(spark, data_dir)
    return drills.restart_build(
        spark,
        warehouse_dir or new_work_folder(spark, "warehouse"),
        raw.loaded_before(cutoff),
        raw,
    )


def backfill_daily_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the product dimension and the inventory fact one load day at a time, returning one row per day."""
    return backfill.backfill_inventory(
        _create_warehouse(spark), RawTables.in_folder(spark, data_dir)
    )


def merge_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after three builds, with the first and last build that wrote each row."""
    return _build_merged_table(spark, data_dir, "dim_customer")


def merge_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after three builds, with the first and last build that wrote each row."""
    return _build_merged_table(spark, data_dir, "dim_product")


def merge_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension after three builds, with the first and last build that wrote each row."""
    return _build_merged_table(spark, data_dir, "dim_location")


def merge_fct_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order line fact after three builds, with the first and last build that wrote each row."""
    return _build_merged_table(spark, data_dir, "fct_order_lines")


def merge_fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact after three builds, with the first and last build that wrote each row."""
    return _build_merged_table(spark, data_dir, "fct_orders")


def merge_fct_inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory fact after three builds, with the first and last build that wrote each row."""
    return _build_merged_table(spark, data_dir, "fct_inventory_snapshot")


def merge_added_column(
    spark: SparkSession, data_dir: str, cutoff: date = WEEKLY_CUTOFFS[-1]
) -> DataFrame:
    """Return the order fact after a second build adds ``source_system``, populated only for the rows it writes."""
    raw = RawTables.in_folder(spark, data_dir)
    warehouse = _create_warehouse(spark)
    old_schema_warehouse = Warehouse(
        spark, warehouse.path, omit={"fct_orders": ["source_system"]}
    )
    builds = [
        run_build(old_schema_warehouse, raw.loaded_before(cutoff), ["fct_orders"]),
        run_build(warehouse, raw, ["fct_orders"]),
    ]
    return statistics.with_build_numbers(builds, "fct_orders").select(
        "order_id",
        "customer_key",
        "order_status",
        "total_amount",
        "source_system",
        "inserted_build",
        "updated_build",
    )


def repair_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines stored with an unknown member key in any of three builds, and when they were resolved."""
    return repair.find_unresolved_lines(
        _run_builds(spark, data_dir, ["fct_order_lines"])
    )


def repoint_backdated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three builds, then update and return the order lines that reference stale dimension versions."""
    return _build_and_repoint(spark, data_dir, "fct_order_lines")


def repoint_backdated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three builds, then update and return the orders that reference a stale customer version."""
    return _build_and_repoint(spark, data_dir, "fct_orders")


def repoint_backdated_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three builds, then revalue and return the stock counts that reference a stale product version."""
    return _build_and_repoint(spark, data_dir, "fct_inventory_snapshot")


def customer_history_changes(
    spark: SparkSession, data_dir: str, cutoff: date = WEEKLY_CUTOFFS[0]
) -> DataFrame:
    """Build customer history as of the cutoff, update it with later loads, and return the versions that changed."""
    name = "customers_history"
    old_build, new_build = _run_builds(spark, data_dir, [name], [cutoff])
    return new_build.warehouse.history(name).changes(
        old_build.version(name), new_build.version(name)
    )


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_work_folder(spark, "warehouse"))


def _run_builds(
    spark: SparkSession,
    data_dir: str,
    tables: Collection[str],
    cutoffs: Sequence[date] = WEEKLY_CUTOFFS,
) -> list[Build]:
    raw = RawTables.in_folder(spark, data_dir)
    raw_by_label = {
        f"before {cutoff or 'now'}": raw.loaded_before(cutoff)
        for cutoff in (*cutoffs, None)
    }
    return replay_builds(_create_warehouse(spark), raw_by_label, tables)


def _build_and_repoint(spark: SparkSession, data_dir: str, fact_name: str) -> DataFrame:
    return repair.repoint(
        _run_builds(spark, data_dir, [fact_name])[-1].warehouse, fact_name
    )


def _build_merged_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return statistics.with_build_numbers(_run_builds(spark, data_dir, [name]), name)
