"""Warehouse table definitions, merge keys and upsert logic."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import INVENTORY, ORDER_HEADERS, ORDER_LINES
from tallyhouse.models.catalog import StoredModels
from tallyhouse.models.dimensions import CALENDAR_END, CUSTOMER, PRODUCT
from tallyhouse.models.facts import SOURCE_LOADED_AT, is_unresolved
from tallyhouse.models.stored import StoredHistory
from tallyhouse.operators.merge import AUDIT_COLUMNS, any_column_changed, upsert
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.table import Table, TableVersion

CURRENT_STATE_TABLES = {
    "orders_current": ORDER_HEADERS,
    "order_lines_current": ORDER_LINES,
    "inventory_snapshots": INVENTORY,
}
HISTORY_TABLES = {"customers_history": CUSTOMER, "products_history": PRODUCT}
INTERMEDIATE_TABLES = (*CURRENT_STATE_TABLES, *HISTORY_TABLES)

DIMENSIONS = ("dim_customer", "dim_product", "dim_location", "dim_date")
SALES_FACTS = ("fct_order_lines", "fct_orders")
INVENTORY_FACT = "fct_inventory_snapshot"
FACTS = (*SALES_FACTS, INVENTORY_FACT)
STAR_SCHEMA = (*DIMENSIONS, *FACTS)

# Tables that store the warehouse's data quality results.
TEST_RESULTS = "test_results"
REJECTS = "rejects"
QUALITY_HISTORY = "quality_history"
QUALITY_TABLES = (TEST_RESULTS, REJECTS, QUALITY_HISTORY)

TABLE_KEYS = {
    "dim_customer": ("customer_key",),
    "dim_product": ("product_key",),
    "dim_location": ("location_id",),
    "dim_date": ("date_day",),
    "fct_order_lines": ("order_line_id",),
    "fct_orders": ("order_id",),
    "fct_inventory_snapshot": INVENTORY.key,
}
FACT_DATE_COLUMNS = {
    "fct_order_lines": "order_date",
    "fct_orders": "order_date",
    "fct_inventory_snapshot": "snapshot_date",
}

# Commit metadata for a table version that changes no rows.
ZERO_WRITE_COUNTS = {"rows_inserted": 0, "rows_updated": 0, "rows_deleted": 0}


class Warehouse:
    """The warehouse tables stored under one directory.

    ``omit`` maps table names to columns to exclude. Once a column is no longer omitted, builds append it.
    Moving ``calendar_end`` forward makes the next build append the new dates.
    ``on_write`` maps table names to their ``Table`` write hooks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        omit: Mapping[str, Sequence[str]] | None = None,
        calendar_end: date = CALENDAR_END,
        on_write: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.calendar_end = calendar_end
        self._omit = omit or {}
        self._on_write = on_write or {}
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, f"{self.path}/{name}", self._on_write.get(name)
            )
        return self._tables[name]

    def history(self, name: str) -> StoredHistory:
        return StoredHistory(self.table(name), HISTORY_TABLES[name])

    def read(self, name: str, version: TableVersion | None = None) -> DataFrame:
        """Read a table at the given version, defaulting to the latest."""
        return (
            self.history(name) if name in HISTORY_TABLES else self.table(name)
        ).read(version)

    def models(self, raw: RawTables) -> StoredModels:
        """Return all models as of the last build, whose input was ``raw``. Only the staging models read raw rows."""
        tables = {
            name: self.read(name) for name in (*INTERMEDIATE_TABLES, *STAR_SCHEMA)
        }
        tables |= {
            name: tables[name].drop(*AUDIT_COLUMNS) for name in CURRENT_STATE_TABLES
        }
        orders_df, lines_df, inventory_df = (
            tables[name] for name in CURRENT_STATE_TABLES
        )
        return StoredModels(
            raw, orders=orders_df, lines=lines_df, counts=inventory_df, **tables
        )

    def live_models(self, raw: RawTables) -> StoredModels:
        """Return all models, deriving current state and history from ``raw`` even if it is ahead of the last build."""
        return StoredModels(raw, **{name: self.read(name) for name in STAR_SCHEMA})

    def noted(self, name: str, metadata_key: str) -> Any:
        """Return a metadata value from the table's latest version, or None if the table does not exist."""
        version = self.table(name).latest()
        return version.notes.get(metadata_key) if version else None

    def high_water_mark(self, fact_name: str) -> int | None:
        """Return the maximum ``_source_loaded_at`` written to a fact table, or None if it is missing or empty."""
        return self.noted(fact_name, "high_water_mark")

    def merge(self, name: str, source_df: DataFrame, **options: Any) -> TableVersion:
        """Upsert rows into a dimension or fact table by key. ``options`` override the table's ``upsert`` defaults."""
        if name in self._omit:
            source_df = source_df.drop(*self._omit[name])
        defaults = (
            self._fact_options(name)
            if name in FACTS
            else self._dimension_options(name, source_df)
        )
        return upsert(
            self.table(name), source_df, TABLE_KEYS[name], **(defaults | options)
        )

    def _dimension_options(self, name: str, source_df: DataFrame) -> dict[str, Any]:
        """Return upsert options that write only new or changed rows and cluster expired versions together."""
        value_columns = [
            column for column in source_df.columns if column not in TABLE_KEYS[name]
        ]
        is_current = (
            F.col("is_current") if "is_current" in value_columns else F.lit(False)
        )
        return {
            "update_when": any_column_changed(value_columns),
            "cluster_by": F.when(is_current, F.hash(*TABLE_KEYS[name])),
        }

    def _fact_options(self, name: str) -> dict[str, Any]:
        """Return upsert options that sort a fact table by date descending, as daily changes mostly affect recent dates.

        Unresolved rows sort first; otherwise their daily retry would rewrite the files for every date.
        """
        high_water_mark = F.greatest(
            F.unix_micros(F.max(SOURCE_LOADED_AT)), F.lit(self.high_water_mark(name))
        )
        return {
            "sort_by": F.when(
                ~is_unresolved(name), F.col(FACT_DATE_COLUMNS[name])
            ).desc_nulls_first(),
            "counted": {"rows_unresolved": partial(is_unresolved, name)},
            "observed": {"high_water_mark": high_water_mark},
        }
