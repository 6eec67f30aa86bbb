"""Test incremental builds against a reference warehouse that fully recomputes every table on each build."""

from __future__ import annotations

from datetime import date

import pytest
from tallyhouse.feeds import LOADED_AT
from tallyhouse.operators import merge
from tallyhouse.plans import queries, statistics
from tallyhouse.plans.build import replay_builds, run_build
from tallyhouse.plans.warehouse import STAR_SCHEMA, Warehouse
from tallyhouse.sources.raw import WEEKLY_CUTOFFS, RawTables
from tests.support import ReferenceWarehouse, assert_same_rows, records, settings

CUTOFFS = (*WEEKLY_CUTOFFS, None)


def replay_with_reference(spark, warehouse_path, data_dir, cutoffs=CUTOFFS):
    raw = RawTables.in_folder(spark, data_dir)
    warehouse = Warehouse(spark, str(warehouse_path))
    reference = ReferenceWarehouse(data_dir)
    builds = replay_builds(
        warehouse, {str(cutoff): raw.loaded_before(cutoff) for cutoff in cutoffs}
    )
    for cutoff in cutoffs:
        reference.build(cutoff)
    return warehouse, builds, reference


@pytest.fixture(scope="module", params=["messy", "sample"])
def replayed(request, spark, tmp_path_factory):
    return replay_with_reference(
        spark,
        tmp_path_factory.mktemp("warehouse"),
        request.getfixturevalue(request.param),
    )


@pytest.fixture(scope="module")
def three_plain_builds(messy):
    reference = ReferenceWarehouse(messy)
    for cutoff in CUTOFFS:
        reference.build(cutoff)
    return reference


def test_rerun_and_forced_reload_leave_business_values_unchanged(
    spark, tmp_path, sample
):
    raw = RawTables.in_folder(spark, sample)
    warehouse = Warehouse(spark, str(tmp_path))
    shifted_loaded_at = f"timestamp_micros(unix_micros({LOADED_AT}) + {400 * 86_400_000_000}) AS {LOADED_AT}"
    reloaded = RawTables(
        spark,
        lambda feed: raw[feed].union(
            raw[feed].selectExpr(f"* EXCEPT ({LOADED_AT})", shifted_loaded_at)
        ),
    )
    builds = replay_builds(
        warehouse, {"first": raw, "again": raw, "reloaded": reloaded}
    )
    run_stats = {
        (row["run_number"], row["table_name"]): row
        for row in records(statistics.summarize_business_changes(builds))
    }
    for table_name in STAR_SCHEMA:
        first_run = run_stats[1, table_name]
        assert first_run["rows_inserted"] == first_run["row_count"] > 0
        for run_number in (2, 3):
            assert run_stats[run_number, table_name] == first_run | {
                "run_number": run_number,
                "rows_inserted": 0,
                "rows_changed": 0,
            }


def test_added_column_is_populated_only_in_upserted_rows(spark, messy):
    reference = ReferenceWarehouse(messy)
    reference.build(WEEKLY_CUTOFFS[-1], ["dim_customer", "fct_orders"])
    reference.db.execute("UPDATE fct_orders SET source_system = NULL")
    reference.build(None, ["dim_customer", "fct_orders"])
    actual_df = queries.merge_added_column(spark, messy)
    assert_same_rows(
        actual_df,
        reference.sql(f"SELECT {', '.join(actual_df.columns)} FROM fct_orders"),
    )


def test_build_rejects_raw_tables_older_than_warehouse(spark, tmp_path, messy):
    raw = RawTables.in_folder(spark, messy)
    warehouse = Warehouse(spark, str(tmp_path))
    run_build(warehouse, raw, ["dim_product"])
    with pytest.raises(ValueError, match="later loads"):
        run_build(warehouse, raw.loaded_before(WEEKLY_CUTOFFS[0]), ["dim_product"])
    assert warehouse.table("dim_product").latest().number == 1


def test_facts_are_not_published_when_a_dimension_fails(
    spark, tmp_path, messy, monkeypatch
):
    def fail(inventory_df):
        raise OSError("made-up crash")

    monkeypatch.setattr("tallyhouse.models.dimensions.dim_location", fail)
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(OSError, match="made-up crash"):
        run_build(warehouse, RawTables.in_folder(spark, messy))
    published = [
        table_name for table_name in STAR_SCHEMA if warehouse.table(table_name).latest()
    ]
    assert published == ["dim_customer", "dim_product", "dim_date"]


def test_dim_date_grows_when_calendar_end_is_extended(spark, tmp_path, empty):
    raw = RawTables.in_folder(spark, empty)
    run_build(Warehouse(spark, str(tmp_path)), raw, ["dim_date"])
    extended_warehouse = Warehouse(spark, str(tmp_path), calendar_end=date(2031, 1, 10))
    metadata = (
        run_build(extended_warehouse, raw, ["dim_date"]).version("dim_date").notes
    )
    assert (
        metadata["rows_inserted"],
        metadata["rows_updated"],
        metadata["row_count"],
    ) == (10, 0, 4028)
