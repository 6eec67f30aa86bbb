"""Entry points that run each streaming job until it has processed all available raw data in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.history import SEEN_DATE_COLUMNS
from tallyhouse.session import new_work_folder
from tallyhouse.streaming.history import CustomerHistory, ProductHistory
from tallyhouse.streaming.inventory import InventoryTotals
from tallyhouse.streaming.orders import CurrentOrders, LineVersions
from tallyhouse.streaming.sales import DailySales


def stream_orders_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the order header stream and return the latest version of each order."""
    return CurrentOrders(spark, new_work_folder(spark, "stream")).catch_up(data_dir)


def stream_distinct_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the order line stream and return the deduplicated versions of each line."""
    return LineVersions(spark, new_work_folder(spark, "stream")).catch_up(data_dir)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the order header and line streams and return orders, units and sales per order date."""
    return DailySales(spark, new_work_folder(spark, "stream")).catch_up(data_dir)


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the customer snapshot stream and return the SCD Type 2 history."""
    return (
        CustomerHistory(spark, new_work_folder(spark, "stream"))
        .catch_up(data_dir)
        .drop(*SEEN_DATE_COLUMNS)
    )


def stream_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the product snapshot stream and return the SCD Type 2 history."""
    return (
        ProductHistory(spark, new_work_folder(spark, "stream"))
        .catch_up(data_dir)
        .drop(*SEEN_DATE_COLUMNS)
    )


def stream_inventory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the inventory count stream and return stock totals per day and location."""
    return InventoryTotals(spark, new_work_folder(spark, "stream")).catch_up(data_dir)
