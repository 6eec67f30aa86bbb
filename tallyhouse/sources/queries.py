"""Ingestion jobs over a data folder that holds ``delivery_lines.parquet`` and the raw tables.

Each lands and loads into a new folder of its own, so the data folder is only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import (
    CUSTOMERS,
    INVENTORY,
    LOADED_AT,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCTS,
    Feed,
)
from tallyhouse.session import new_work_folder
from tallyhouse.sources.drift import detect_header_drift
from tallyhouse.sources.landing import LandingFolder, read_uploads
from tallyhouse.sources.loading import prepare_load


def land_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the uploads and return one row per upload with its status: landed, skipped or ignored."""
    return LandingFolder(spark, new_work_folder(spark, "landing")).land(
        read_uploads(spark, data_dir)
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that differ between the upload headers and the raw table schemas."""
    return detect_header_drift(read_uploads(spark, data_dir))


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new customer files and return the rows added to the raw table."""
    return _load_new_rows(spark, data_dir, CUSTOMERS)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new product files and return the rows added to the raw table."""
    return _load_new_rows(spark, data_dir, PRODUCTS)


def load_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new order header files and return the rows added to the raw table."""
    return _load_new_rows(spark, data_dir, ORDER_HEADERS)


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new order line files and return the rows added to the raw table."""
    return _load_new_rows(spark, data_dir, ORDER_LINES)


def load_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new inventory files and return the rows added to the raw table."""
    return _load_new_rows(spark, data_dir, INVENTORY)


def _load_new_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    landing, zone = prepare_load(spark, new_work_folder(spark, "site"), data_dir, feed)
    return zone.load(landing, [feed])[feed].rows.drop(LOADED_AT)
