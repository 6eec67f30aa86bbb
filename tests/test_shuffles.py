"""Builds, repairs and quality checks avoid unnecessary shuffles and repeated scans."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMERS, LOADED_AT, ORDER_HEADERS, ORDER_LINES, PRODUCTS
from tallyhouse.models import facts
from tallyhouse.models.queries import fct_order_lines
from tallyhouse.operators import history, merge
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.operators.positions import POSITION
from tallyhouse.plans import increments, repair
from tallyhouse.plans.build import replay_builds, run_build
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality import issues
from tallyhouse.session import create_local_df
from tallyhouse.sources.loading import RawZone
from tallyhouse.sources.raw import WEEKLY_CUTOFFS, RawTables
from tallyhouse.sources.table import Table
from tests import made_up
from tests.support import DuckDbReference, assert_same_rows, settings

# Enable Spark's constraint propagation (filter inference), and broadcast only where the code explicitly requests it.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.constraintPropagation.enabled": "true",
}
DIMENSION_ID_SHUFFLE_PATTERN = r"hashpartitioning\(cast\((customer|product)_id"


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write three synthetic weeks of 40 orders each. The last week backdates changes to K0 and P1 and introduces P3."""
    rows_by_feed = defaultdict(list)
    for week, day in enumerate(("2025-12-20", "2025-12-27", "2026-01-03")):
        is_last_week, order_numbers = week == 2, range(40 * week, 40 * week + 40)
        dimension_fields, fact_fields = {
            "updated_at": "2025-12-25" if is_last_week else "2025-01-01"
        }, {"updated_at": day}
        customers = [
            {"customer_id": f"K{n}", "state": "TX" if is_last_week and n == 0 else "IL"}
            for n in range(4)
        ]
        products = [
            {
                "product_id": f"P{n}",
                "unit_cost": "3" if is_last_week and n == 1 else "2",
            }
            for n in range(4)
        ]
        orders = [
            {"order_id": f"O{n}", "customer_id": f"K{n % 4}", "order_ts": day}
            for n in order_numbers
        ]
        lines = [
            {
                "line_id": f"L{n}",
                "order_id": f"O{n}",
                "product_id": f"P{n % 4}",
                "quantity": "1",
            }
            for n in order_numbers
        ]
        deliveries = {
            CUSTOMERS: customers,
            PRODUCTS: products[: 3 + is_last_week],
            ORDER_HEADERS: orders,
            ORDER_LINES: lines,
        }
        for feed, rows in deliveries.items():
            timestamped_rows = [
                row
                | (dimension_fields if feed in (CUSTOMERS, PRODUCTS) else fact_fields)
                for row in rows
            ]
            rows_by_feed[feed] += made_up.delivery(
                feed, day, made_up.at(f"{day}T23:00:00"), timestamped_rows
            )
    return made_up.write_tables(tmp_path_factory.mktemp("shop"), dict(rows_by_feed))


def test_table_too_large_for_memory_is_not_broadcast(spark, plan_of):
    for row_count, expect_broadcast in ((1000, True), (10**8, False)):
        lookup_df = broadcast_if_small(
            spark.range(row_count).selectExpr("id", "-id AS v"), row_count
        )
        assert (
            "Broadcast" in plan_of(lookup_join(spark.range(10), lookup_df, "id"))
        ) == expect_broadcast


@pytest.mark.parametrize("day, is_shuffled", [("id DIV 100", False), ("id % 8", True)])
def test_raw_append_shuffles_only_if_partitions_mix_load_dates(
    spark, tmp_path, written_plans, day, is_shuffled
):
    loaded_df = spark.range(0, 800, numPartitions=8).selectExpr(
        "string(id) AS customer_id",
        f"timestamp_seconds(({day}) * 86400) AS {LOADED_AT}",
    )
    zone = RawZone(spark, str(tmp_path))
    customers_df = zone.tables()[CUSTOMERS].unionByName(
        loaded_df, allowMissingColumns=True
    )
    assert (
        "REBALANCE" in written_plans(lambda: zone.append(CUSTOMERS, customers_df))
    ) == is_shuffled
    assert len(zone.table(CUSTOMERS).current().files) == 8
    assert_same_rows(zone.tables()[CUSTOMERS], customers_df.toArrow())


def test_updated_rows_are_shuffled_once_and_written_to_separate_files(
    spark, tmp_path, written_plans
):
    def upsert_rows(count):
        return merge.upsert(
            table,
            spark.range(count).selectExpr("id", "id % 7 AS v"),
            ["id"],
            cluster_by=F.col("v"),
        )

    table = Table(spark, str(tmp_path))
    upsert_rows(1000)
    assert "REBALANCE" not in written_plans(lambda: upsert_rows(20))
    v2, v3 = table.current(), upsert_rows(20)
    assert (
        table.read(v3, v3.files_except(v2.files)).count(),
        table.read().count(),
    ) == (20, 1000)


@pytest.fixture(scope="module")
def weekly_builds(spark, tmp_path_factory, shop):
    raw = RawTables.in_folder(spark, shop)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    raw_by_cutoff = {
        str(cutoff): raw.loaded_before(cutoff) for cutoff in (*WEEKLY_CUTOFFS, None)
    }
    return replay_builds(warehouse, raw_by_cutoff, ["fct_order_lines"])


def get_scanned_columns(plans: str) -> set[str]:
    """Return the fct_order_lines columns scanned by the first physical plan in ``plans``."""
    read_schemas = re.findall(
        r"FileScan .*/fct_order_lines/.*ReadSchema: (.*)",
        plans.split("== Physical Plan ==")[1],
    )
    return set(re.findall(r"(\w+):", " ".join(read_schemas))) - {
        "_tmp_metadata_row_index"
    }


def test_stale_line_detection_scans_only_required_columns(weekly_builds, written_plans):
    repaired_rows = []
    plans = written_plans(
        lambda: repaired_rows.extend(
            repair.repoint(weekly_builds[0].warehouse, "fct_order_lines").collect()
        )
    )
    key_columns = {"customer_id", "customer_key", "product_id", "product_key"}
    assert get_scanned_columns(plans) == {
        *key_columns,
        "ordered_at",
        "quantity",
        "cost_amount",
    }
    assert sorted(row.order_line_id for row in repaired_rows) == [
        f"L{n}" for n in range(40, 80) if n % 4 < 2
    ]


def test_new_and_retried_facts_share_upstream_shuffles(spark, plan_of):
    lines_df = spark.range(100).selectExpr(
        "nullif(string(id), '') AS line", "id % 10 AS k"
    )
    orders_df = spark.range(10).selectExpr("id AS k", "id AS loaded")
    facts_df = lookup_join(lines_df, orders_df, "k").selectExpr(
        "line", "timestamp_micros(greatest(k, loaded)) AS _source_loaded_at"
    )
    pending_df = increments.filter_new_or_retried(
        facts_df, 8, spark.range(3).selectExpr("string(id) AS line"), "line"
    )
    assert sorted(int(row.line) for row in pending_df.collect()) == [
        0,
        1,
        2,
        *range(9, 100, 10),
    ]
    assert plan_of(pending_df).partition("Initial Plan")[0].count("Range (0, 100,") == 1


def test_unresolved_line_detection_scans_only_key_columns(weekly_builds, written_plans):
    unresolved_rows = []
    plans = written_plans(
        lambda: unresolved_rows.extend(
            repair.find_unresolved_lines(weekly_builds).collect()
        )
    )
    assert get_scanned_columns(plans) == {
        "order_line_id",
        "customer_key",
        "product_key",
    }
    assert sorted(row[:3] for row in unresolved_rows) == sorted(
        (f"L{n}", n // 40 + 1, 3) for n in range(3, 80, 4)
    )


@pytest.mark.parametrize(
    "new_days, is_joined, count", [([1], True, 2), ([1, 3], False, 4)]
)
def test_incremental_snapshots_use_semi_join_only_if_some_ids_are_unaffected(
    spark, tmp_path, plan_of, new_days, is_joined, count
):
    customers = [{"customer_id": "K1"}, {"customer_id": "K2"}]
    rows = made_up.delivery(
        CUSTOMERS, "2026-03-02", made_up.at("2026-03-02T23:00:00"), customers
    )
    for day in new_days:
        rows += made_up.delivery(
            CUSTOMERS,
            f"2026-03-0{day}",
            made_up.at("2026-03-03T23:00:00"),
            customers[:1],
        )
    raw = RawTables.in_folder(
        spark, made_up.write_tables(tmp_path / "data", {CUSTOMERS: rows})
    )
    incremental_df = increments.read_incremental_snapshots(
        raw, CUSTOMERS, raw.load_days(CUSTOMERS)[0].last_loaded_at
    )
    assert ("LeftSemi" in plan_of(incremental_df), incremental_df.count()) == (
        is_joined,
        count,
    )


def test_incremental_order_fact_skips_lookup_of_reassigned_lines(
    spark, tmp_path, shop, written_plans
):
    raw = RawTables.in_folder(spark, shop)
    warehouse = Warehouse(spark, str(tmp_path))
    run_build(warehouse, raw.loaded_before(WEEKLY_CUTOFFS[0]), ["fct_orders"])
    assert "hashpartitioning(cast(order_line_id" not in written_plans(
        lambda: run_build(warehouse, raw, ["fct_orders"])
    )
    assert_same_rows(
        warehouse.read("fct_orders").drop(*merge.AUDIT_COLUMNS),
        DuckDbReference(shop).result("fct_orders"),
    )


def test_source_keys_are_shuffled_once_to_find_duplicates_and_matches(spark, plan_of):
    target_df = spark.range(5).selectExpr("string(id) AS k", f"id + 1000 AS {POSITION}")
    source_df = spark.range(100).selectExpr(
        "nullif(string(id), '') AS k", f"id AS {POSITION}"
    )
    positions_df = merge._find_matching_positions(
        target_df, source_df, ["k"], None, may_repeat=True
    )
    assert sorted(position for (position,) in positions_df.collect()) == sorted(
        [*range(5), *range(100), *range(1000, 1005)]
    )
    assert (
        plan_of(positions_df).partition("Initial Plan")[0].count("Range (0, 100,") == 1
    )


def test_dimension_merge_uses_only_changed_versions(weekly_builds):
    table = weekly_builds[0].warehouse.table("products_history")
    v1, v2, v3 = (build.version("products_history") for build in weekly_builds)
    changed_df = increments.TableChanges(table, v2, v3).changed()
    assert sorted(row.product_version_id for row in changed_df.collect()) == [
        "P1~1",
        "P1~2",
        "P3~1",
    ]
    changes_since_v1 = increments.TableChanges(table, v1, v3)
    assert_same_rows(changes_since_v1.changed(), changes_since_v1.added().toArrow())


def test_initial_merge_writes_unique_keys_without_shuffle(
    spark, tmp_path, written_plans
):
    def sum_by_key(duplicates_df, target_df):
        return duplicates_df.groupBy("k").agg(F.sum("v").alias("v"))

    table = Table(spark, str(tmp_path))
    source_df = spark.range(110).selectExpr("id % 100 AS k", "1L AS v")
    plans = written_plans(
        lambda: merge.upsert(
            table, source_df, ["k"], collapse=sum_by_key, cluster_by=F.col("k") % 7
        )
    )
    downstream_plan, union_node, _ = plans.rpartition("== Physical Plan ==")[
        2
    ].partition("Union")
    assert union_node and "Exchange" not in downstream_plan
    assert sorted(row[:2] for row in table.read().collect()) == [
        (k, 1 + (k < 10)) for k in range(100)
    ]


def test_only_duplicate_candidates_are_grouped_by_content(spark, tmp_path):
    duplicate_key_rows = [
        ("L1", 1, 5),
        ("L1", 1, 5),
        ("L1", 1, 6),
        (None, None, 7),
        (None, None, 7),
    ]
    schema = "order_line_id string, updated_at int, quantity int"
    unique_rows = [(f"L{n}", 2, 5) for n in range(100)]
    candidates_df = issues._find_duplicate_candidates(
        create_local_df(spark, duplicate_key_rows + unique_rows, schema),
        ORDER_LINES,
        str(tmp_path),
    )
    assert_same_rows(
        candidates_df, create_local_df(spark, duplicate_key_rows, schema).toArrow()
    )


def test_sorted_initial_write_clusters_value_range_into_few_files(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    source_df = spark.range(0, 400_000, numPartitions=1).selectExpr(
        "id", "id % 40 AS v"
    )
    v1 = merge.upsert(table, source_df, ["id"], sort_by=F.desc("v"))
    v2 = merge.upsert(table, source_df.filter("v > 35"), ["id"], sort_by=F.desc("v"))
    assert (len(v1.files), len(v1.files.keys() & v2.files.keys())) == (4, 3)
    assert (v2.notes["rows_updated"], table.read().count()) == (40_000, 400_000)


def test_derived_columns_are_computed_after_product_shuffle(weekly_builds, plan_of):
    source_dfs = map(
        weekly_builds[-1].read,
        ("order_lines_current", "orders_current", "dim_customer", "dim_product"),
    )
    _, shuffle_node, upstream_plan = plan_of(
        facts.fct_order_lines(*source_dfs)
    ).partition("hashpartitioning(cast(product_id")
    assert shuffle_node and not re.search(
        "order_date|is_cancelled|gross_amount", upstream_plan
    )


def test_initial_history_build_does_not_shuffle_redundant_snapshots(
    spark, tmp_path, monkeypatch
):
    rows = []
    shuffled_counts = []
    original_fn = history._sightings
    for day_of_month in range(10, 30):
        day = f"2026-03-{day_of_month}"
        tier = "Gold" if day_of_month >= 20 else "Bronze"
        customers = [
            {"customer_id": "K1", "loyalty_tier": tier, "updated_at": day},
            {"customer_id": "K2"},
        ]
        rows += made_up.delivery(
            CUSTOMERS, day, made_up.at(f"{day}T23:00:00"), customers
        )
    data_dir = made_up.write_tables(tmp_path / "data", {CUSTOMERS: rows})
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    monkeypatch.setattr(
        history,
        "_sightings",
        lambda *args: shuffled_counts.append(args[0].count()) or original_fn(*args),
    )
    run_build(warehouse, RawTables.in_folder(spark, data_dir), ["customers_history"])
    assert shuffled_counts == [5]
    assert_same_rows(
        warehouse.read("customers_history"),
        DuckDbReference(data_dir).result("customers_history"),
    )


@pytest.mark.parametrize("slots", [7, 100_000])
def test_dropping_redundant_snapshots_preserves_history(
    spark, tmp_path, monkeypatch, slots
):
    # Synthetic snapshots with gaps, reverts to earlier values, conflicting rows within a delivery and null dates.
    rng, rows = random.Random(3), []
    days = [date(2026, 1, 1) + timedelta(2 * i) for i in range(130)]
    payloads = [("x", None), (None, "x"), ("x", "<null>"), ("x||", ""), ("x", "||")]
    for key in [None, *map(str, range(30))]:
        payload = rng.choice(payloads)
        for day in [*days[rng.randrange(10) : 130 - rng.randrange(3) * 20], None]:
            payload = rng.choice(payloads) if rng.random() < 0.05 else payload
            daily_payloads = [payload] * rng.choices([0, 1, 2], [1, 30, 2])[0]
            daily_payloads += [rng.choice(payloads)] * (rng.random() < 0.005)
            rows += [
                (key, *values, rng.randrange(1000), day) for values in daily_payloads
            ]
    snapshots_df = create_local_df(
        spark, rows, "k string, a string, b string, updated_at int, delivery_date date"
    )
    monkeypatch.setattr(history, "broadcast_room", lambda session: slots)
    pruned_df = history.drop_redundant_snapshots(
        snapshots_df, "k", ["a", "b"], days, str(tmp_path)
    )
    actual_df, expected_df = (
        history.build_snapshot_history(df, "k", ["a", "b"], ["updated_at"])
        for df in (pruned_df, snapshots_df)
    )
    assert (
        pruned_df.filter("k IS NOT NULL").count()
        < snapshots_df.filter("k IS NOT NULL").count()
    )
    assert_same_rows(actual_df, expected_df.toArrow())
