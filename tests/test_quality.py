"""Tests for data quality checks, per-model summaries, monitoring and the persisted quality tables."""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Iterator
from datetime import date

import pytest

from tallyhouse import crosscheck
from tallyhouse.models.catalog import SOURCES, Models
from tallyhouse.quality import queries, table_tests
from tallyhouse.quality.table_tests import ALL_TESTS, TableTest
from tallyhouse.session import create_local_df
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.table import Table
from tests.support import DuckDbReference, records

# All expected table tests, by model and severity. A bare column is a not-null test, "!" adds a uniqueness test,
# ">" names the referenced model, "=" lists the accepted values, and ":" names any other test kind.
EXPECTED_TESTS_SPEC = """
stg_customers error customer_id delivery_date
stg_customers warn email is_active created_at updated_at loyalty_tier=Bronze,Silver,Gold
stg_products error product_id delivery_date
stg_products warn list_price unit_cost is_active updated_at
stg_order_headers error order_id delivery_date
stg_order_headers warn customer_id total_amount ordered_at updated_at order_status=PAID,CANCELLED currency_code=USD
stg_order_lines error order_line_id delivery_date
stg_order_lines warn order_id product_id quantity unit_price line_total_amount updated_at
stg_inventory error snapshot_date location_id product_id delivery_date
stg_inventory warn on_hand_qty reserved_qty available_qty
orders_current error order_id!
orders_current warn customer_id>customers_history
order_lines_current error order_line_id!
order_lines_current warn order_id>orders_current product_id>products_history
inventory_snapshots error inventory_snapshot_id!
inventory_snapshots warn product_id>products_history
customers_history error customer_version_id! customer_id valid_from
customers_history error customer_id:has_one_current_version valid_from:valid_period
products_history error product_version_id! product_id valid_from
products_history error product_id:has_one_current_version valid_from:valid_period
dim_customer error customer_key! customer_id
dim_product error product_key! product_id
dim_location error location_id!
dim_date error date_day!
fct_orders error order_id! customer_key order_date>dim_date customer_key>dim_customer
fct_order_lines error order_line_id! customer_key product_key
fct_order_lines error order_date>dim_date customer_key>dim_customer product_key>dim_product
fct_order_lines warn order_id>fct_orders
fct_inventory_snapshot error inventory_snapshot_id! snapshot_date location_id product_key
fct_inventory_snapshot error snapshot_date>dim_date location_id>dim_location product_key>dim_product
"""


def parse_expected_tests() -> Iterator[TableTest]:
    for model, severity, *entries in map(
        str.split, EXPECTED_TESTS_SPEC.strip().splitlines()
    ):
        for column, marker, argument in (
            re.fullmatch(r"(\w+)(\W?)(.*)", entry).groups() for entry in entries
        ):
            if marker == "!":
                yield TableTest("unique", model, column, severity)
            kind = {">": "relationships", "=": "accepted_values", ":": argument}.get(
                marker, "not_null"
            )
            accepted_values = tuple(argument.split(",")) if marker == "=" else ()
            parent = argument if marker == ">" else None
            yield TableTest(kind, model, column, severity, accepted_values, parent)


def build_failures_sql(test: TableTest) -> str:
    model, column = test.model, test.column
    parent_column = "date_day" if test.parent == "dim_date" else column
    return {
        "not_null": f"FROM {model} WHERE {column} IS NULL",
        "unique": f"SELECT {column} FROM {model} WHERE {column} IS NOT NULL GROUP BY ALL HAVING count(*) > 1",
        "accepted_values": f"FROM {model} WHERE NOT list_contains({list(test.accepted)}, {column})",
        "relationships": f"FROM {model} c ANTI JOIN {test.parent} p ON c.{column} = p.{parent_column} "
        f"WHERE c.{column} IS NOT NULL",
        "has_one_current_version": f"SELECT {column} FROM {model} GROUP BY ALL "
        "HAVING count(*) FILTER (is_current) <> 1",
        "valid_period": f"FROM {model} WHERE valid_to <= valid_from",
    }[test.kind]


def expected_results(data_dir: str) -> list[tuple]:
    reference = DuckDbReference(data_dir)
    for model in SOURCES:
        reference.keep(model)
    results = []
    for test in parse_expected_tests():
        row_count, failure_count = (
            reference.sql(query).num_rows
            for query in (f"FROM {test.model}", build_failures_sql(test))
        )
        status = test.severity if failure_count else "pass"
        results.append(
            (
                test.model,
                test.column,
                test.kind,
                test.parent,
                test.severity,
                row_count,
                failure_count,
                status,
            )
        )
    return results


def test_table_test_catalog_matches_spec():
    assert len(ALL_TESTS) == 89 and set(ALL_TESTS) == set(parse_expected_tests())
    assert Counter(test.kind for test in ALL_TESTS) == {
        "not_null": 57,
        "relationships": 13,
        "unique": 12,
        "accepted_values": 3,
        "has_one_current_version": 2,
        "valid_period": 2,
    }
    assert {test.model for test in ALL_TESTS} == set(SOURCES)


def test_unique_counts_duplicate_values_and_ignores_nulls(spark, empty):
    locations_df = create_local_df(
        spark,
        [(value,) for value in ("a", "a", "a", "b", "b", "c", None, None)],
        "location_id string",
    )
    models = Models(RawTables.in_folder(spark, empty), dim_location=locations_df)
    (result,) = records(
        table_tests.run(models, [TableTest("unique", "dim_location", "location_id")])
    )
    assert (result["row_count"], result["failures"], result["status"]) == (
        8,
        2,
        "error",
    )


def test_errors_block_downstream_models_but_warnings_do_not(spark, caplog):
    statuses = [(model, "pass") for model in SOURCES]
    statuses += [("stg_products", "error"), ("stg_products", "warn")]
    statuses += [("stg_order_headers", "warn"), ("fct_orders", "error")]
    with caplog.at_level(logging.ERROR):
        rows = table_tests.collect_and_log_summary(
            table_tests.summarize_by_model(
                create_local_df(spark, statuses, "model string, status string")
            )
        )
    summary_by_model = {row.model: tuple(row)[1:] for row in rows}
    assert summary_by_model["stg_products"] == (3, 1, 1, "error", False)
    assert summary_by_model["stg_order_headers"] == (2, 0, 1, "warn", False)
    assert summary_by_model["fct_orders"] == (2, 1, 0, "error", False)
    blocked_models = {row.model for row in rows if row.is_blocked}
    assert blocked_models == {
        "products_history",
        "dim_product",
        "fct_order_lines",
        "fct_inventory_snapshot",
    }
    assert "build failed" in caplog.text


@pytest.mark.parametrize("scale", ["messy", "sf0.1"])
def test_approx_profile_is_exact_except_for_distinct_counts(
    spark, data_root, messy, scale
):
    data_dir = messy if scale == "messy" else f"{data_root}/{scale}"
    exact_profile = {
        row[:2]: row[2:]
        for row in DuckDbReference(data_dir).rows(
            crosscheck.statement("exact_raw_profile")
        )
    }
    approx_profile = {
        tuple(row)[:2]: tuple(row)[2:]
        for row in queries.approx_raw_profile(spark, data_dir).collect()
    }
    assert len(approx_profile) == 46
    for column, (*counts, distinct_count) in exact_profile.items():
        assert list(approx_profile[column][:-1]) == counts
        assert abs(approx_profile[column][-1] - distinct_count) <= max(
            2, 0.05 * distinct_count
        )
