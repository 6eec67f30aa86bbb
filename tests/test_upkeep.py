"""Tests for persisted current state and history, live views, compaction, raw tables by load date, and brand extracts."""

from __future__ import annotations

import re
import shutil
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F
from tallyhouse.feeds import CUSTOMERS
from tallyhouse.operators.merge import AUDIT_COLUMNS
from tallyhouse.plans import queries
from tallyhouse.plans.build import replay_builds, run_build
from tallyhouse.plans.maintenance import run_maintenance
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.reports import extracts
from tallyhouse.reports.queries import publish_brand_extracts
from tallyhouse.session import create_local_df
from tallyhouse.sources.raw import RawTables
from tests import made_up
from tests.support import (
    NO_COALESCE_CONF,
    DuckDbReference,
    assert_same_rows,
    records,
    settings,
    to_row_multiset,
)


def counted(df) -> Counter:
    return to_row_multiset(df.toArrow())


def test_single_customer_change_rewrites_only_one_file(spark, tmp_path):
    def build_snapshot(day: str, gold_customer: int | None = None) -> list[dict]:
        tiers = ("Gold" if n == gold_customer else "Bronze" for n in range(200))
        customers = [
            {"customer_id": f"K{n}", "loyalty_tier": tier, "updated_at": day}
            for n, tier in enumerate(tiers)
        ]
        return made_up.delivery(
            CUSTOMERS, day, made_up.at(f"{day}T23:00:00"), customers
        )

    rows_by_feed = {
        CUSTOMERS: build_snapshot("2026-03-01")
        + build_snapshot("2026-03-02")
        + build_snapshot("2026-03-03", gold_customer=7)
    }
    raw = RawTables.in_folder(
        spark, made_up.write_tables(tmp_path / "data", rows_by_feed)
    )
    raw_by_day = {
        str(day): raw.loaded_before(date(2026, 3, day + 1)) for day in (1, 2, 3, 4)
    }
    with settings(spark, NO_COALESCE_CONF):
        builds = replay_builds(
            Warehouse(spark, str(tmp_path / "warehouse")), raw_by_day, ["dim_customer"]
        )
    for table_name in ("customers_history", "dim_customer"):
        initial_files, unchanged_files, changed_files, noop_files = (
            build.version(table_name).files.keys() for build in builds
        )
        assert (
            len(initial_files) == 4
            and initial_files == unchanged_files
            and changed_files == noop_files
        )
        assert len(initial_files & changed_files) == 3
    history_rows = records(builds[1].read("customers_history"))
    assert {row["last_seen_delivery_date"] for row in history_rows} == {
        date(2026, 3, 2)
    }


def test_maintenance_preserves_rows_recent_files_and_files_from_other_runs(
    spark, tmp_path, messy
):
    warehouse = Warehouse(spark, str(tmp_path))
    table_name = "fct_orders"
    with settings(spark, NO_COALESCE_CONF):
        initial_version = run_build(
            warehouse, RawTables.in_folder(spark, messy), [table_name]
        ).version(table_name)
    table = warehouse.table(table_name)
    expected = warehouse.read(table_name).toArrow()
    orphan_file = tmp_path / table_name / "data/earlier-run/part-0.parquet"
    orphan_file.parent.mkdir()
    shutil.copy(min(initial_version.files).removeprefix("file:"), orphan_file)

    assert run_maintenance(warehouse, tables=[table_name]) == [f"file:{orphan_file}"]
    assert_same_rows(table.read(initial_version), expected)
    assert run_maintenance(warehouse, kept_for=timedelta(0), tables=[table_name]) == [
        f"file:{orphan_file}"
    ]
    assert table.unreferenced_files() == [f"file:{orphan_file}"]
    assert (table.current().number, len(table.current().files)) == (2, 1)
    assert_same_rows(table.read(), expected)
    order_dates = [
        row["order_date"] for row in records(table.read()) if row["order_date"]
    ]
    assert order_dates == sorted(order_dates)


def _without_load_timestamps(reference: DuckDbReference, name: str):
    result = reference.result(name)
    return result.select(
        [column for column in result.column_names if not column.endswith("_loaded_at")]
    )


def test_republishing_removes_lines_from_stale_brand_extracts(spark, tmp_path):
    brands = [
        "Ox",
        "ox",
        "../o x/%2F=*",
        "ü" * 300,
        "__HIVE_DEFAULT_PARTITION__",
        "unassigned",
        None,
    ]
    lines_df = create_local_df(spark, list(enumerate(brands)), "line int, brand string")
    brand_extracts = extracts.BrandExtracts(spark, str(tmp_path))
    brand_extracts.publish(lines_df)
    assert_same_rows(brand_extracts.read(), lines_df.toArrow())
    assert len(list(Path(tmp_path).iterdir())) == len(brands)

    single_brand_df = lines_df.withColumn("brand", F.lit("Ox"))
    assert brand_extracts.publish(single_brand_df) == []
    assert_same_rows(brand_extracts.read(), single_brand_df.toArrow())
    assert len({file.parents[2] for file in tmp_path.rglob("part-*")}) == 1
