"""Expose the warehouse to SQL users as named views that refresh after later loads and builds."""

from __future__ import annotations

import re
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import FEEDS, ORDER_HEADERS
from tallyhouse.models.catalog import SOURCES, Models
from tallyhouse.plans.warehouse import QUALITY_TABLES, STAR_SCHEMA, Warehouse
from tallyhouse.quality import audits, issues, monitoring, table_tests
from tallyhouse.reports import inventory, sales, trails
from tallyhouse.sources.loading import RawZone

type View = Callable[[Models], DataFrame]

# Views exposed by every build: the raw tables, the models, the main reports and the data quality issue log.
CORE_VIEWS: dict[str, View] = {
    **{feed.raw_table: lambda models, feed=feed: models.raw[feed] for feed in FEEDS},
    **{name: lambda models, name=name: models[name] for name in SOURCES},
    "rpt_daily_sales": sales.daily_sales,
    "rpt_inventory_position": inventory.position,
    "sales_daily_summary": sales.daily_summary,
    "dq_issues": issues.find,
    "dq_summary": lambda models: issues.summary(issues.find(models)),
}

ADDITIONAL_VIEWS: dict[str, View] = {
    "sales_by_brand_category": sales.by_brand_category,
    "sales_by_status": sales.by_status,
    "sales_by_weekday": sales.by_weekday,
    "sales_tier_then_vs_now": sales.tier_then_vs_now,
    "sales_top_products": sales.top_products,
    "inv_by_location": inventory.by_location,
    "inv_by_brand_category": inventory.by_brand_category,
    "inv_day_over_day": inventory.day_over_day,
    "inv_attention": inventory.attention,
    "product_price_trail": trails.product_prices,
    "customer_change_trail": trails.customer_changes,
    "acceptance_checks": audits.acceptance,
    "dq_received_vs_kept": audits.received_vs_kept,
    "dq_subtotal_convention": audits.subtotal_conventions,
    "dq_trace_to_source": lambda models: audits.trace_duplicate_orders(
        models.raw[ORDER_HEADERS]
    ),
    "orphaned_references": table_tests.orphaned_references,
    "load_history": lambda models: monitoring.load_history(models.raw),
    "delivery_calendar_check": lambda models: monitoring.delivery_calendar(models.raw),
    "delivery_volume_change": monitoring.volume_change,
    "dq_jump_alerts": monitoring.jump_alerts,
}

VIEWS = CORE_VIEWS | ADDITIONAL_VIEWS


def create_views(models: Models) -> None:
    """Register ``CORE_VIEWS`` as temp views in the models' session, pinned to the table versions the models read."""
    for name in CORE_VIEWS.keys() - {"dq_summary"}:
        CORE_VIEWS[name](models).createOrReplaceTempView(name)
    issues.summary(models.spark.table("dq_issues")).createOrReplaceTempView(
        "dq_summary"
    )


class WarehouseReader:
    """Run SQL over all ``VIEWS`` and ``QUALITY_TABLES`` from a session that shares only storage with the writer.

    Staging, current-state and history views are derived from the raw tables, and reports from the star schema. A Spark
    scan is pinned to a fixed file list, so each statement first checks for new commits and rebinds the views it
    references to the latest versions. Previously returned DataFrames stay on their original versions.
    """

    def __init__(self, spark: SparkSession, raw_path: str, warehouse_path: str):
        self.spark = spark
        self._zone = RawZone(spark, raw_path)
        self._warehouse = Warehouse(spark, warehouse_path)
        self._versions: list[int] = []
        self._models: Models | None = None
        self._bound: dict[str, DataFrame] = {}
        self._lock = Lock()

    def sql(self, statement: str) -> DataFrame:
        with self._lock:
            self._follow_commits()
            for name in set(re.findall(r"\w+", statement.lower())) & {
                *VIEWS,
                *self._bound,
            }:
                if name not in self._bound:
                    self._bound[name] = VIEWS[name](self._models)
                self._bound[name].createOrReplaceTempView(name)
            return self.spark.sql(statement)

    def _follow_commits(self) -> None:
        warehouse = self._warehouse
        tables = [
            *map(self._zone.table, FEEDS),
            *map(warehouse.table, (*STAR_SCHEMA, *QUALITY_TABLES)),
        ]
        versions = [
            version.number if (version := table.latest()) else 0 for table in tables
        ]
        if self._models is None or versions != self._versions:
            self._models, self._versions = (
                warehouse.live_models(self._zone.tables()),
                versions,
            )
            self._bound = {
                name: warehouse.read(name)
                for name in QUALITY_TABLES
                if warehouse.table(name).latest()
            }
