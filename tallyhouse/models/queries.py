"""Entry points that compute each model in full from the raw tables in a data directory.

Dimensions and facts are written to a new warehouse, as in an initial load, and then read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.catalog import SOURCES, Models
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.parallel import parallel_map
from tallyhouse.operators.merge import AUDIT_COLUMNS
from tallyhouse.plans.warehouse import DIMENSIONS, Warehouse
from tallyhouse.session import new_work_folder


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw customer rows with typed columns, delivery date and record hash."""
    return Models.in_folder(spark, data_dir).stg_customers


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw product rows with typed columns, delivery date and record hash."""
    return Models.in_folder(spark, data_dir).stg_products


def stg_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw order headers with typed columns, delivery date and record hash."""
    return Models.in_folder(spark, data_dir).stg_order_headers


def stg_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw order lines with typed columns, delivery date and record hash."""
    return Models.in_folder(spark, data_dir).stg_order_lines


def stg_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw inventory counts with typed columns, delivery date and record hash."""
    return Models.in_folder(spark, data_dir).stg_inventory


def orders_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order."""
    return Models.in_folder(spark, data_dir).orders_current


def order_lines_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order line."""
    return Models.in_folder(spark, data_dir).order_lines_current


def inventory_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest inventory count per date, location and product."""
    return Models.in_folder(spark, data_dir).inventory_snapshots


def customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full version history of each customer."""
    return Models.in_folder(spark, data_dir).customers_history


def products_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full version history of each product."""
    return Models.in_folder(spark, data_dir).products_history


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension."""
    return _materialize_model(spark, data_dir, "dim_customer")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 product dimension."""
    return _materialize_model(spark, data_dir, "dim_product")


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventory location dimension."""
    return _materialize_model(spark, data_dir, "dim_location")


def fct_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table, with one row per order line."""
    return _materialize_model(spark, data_dir, "fct_order_lines")


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table, with one row per order."""
    return _materialize_model(spark, data_dir, "fct_orders")


def fct_inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventory fact table, with one row per date, location and product."""
    return _materialize_model(spark, data_dir, "fct_inventory_snapshot")


def _materialize_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Write a model to a new warehouse and read it back.

    A fact's dimensions are written first so that their row counts are known and small ones can be broadcast.
    """
    warehouse = Warehouse(spark, new_work_folder(spark, "warehouse"))
    models = Models.in_folder(spark, data_dir)

    def materialize_dim(dim_name: str) -> tuple[str, DataFrame]:
        version = warehouse.merge(dim_name, models[dim_name])
        return dim_name, broadcast_if_small(
            warehouse.read(dim_name), version.notes["row_count"]
        )

    dimensions = parallel_map(
        spark,
        materialize_dim,
        [source for source in SOURCES[name] if source in DIMENSIONS],
    )
    warehouse.merge(name, Models(models.raw, **dict(dimensions))[name])
    return warehouse.read(name).drop(*AUDIT_COLUMNS)
