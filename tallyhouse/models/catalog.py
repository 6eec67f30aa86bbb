"""Catalog of warehouse models, exposed by name as lazy DataFrames over one set of raw tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import (
    CUSTOMERS,
    FEEDS,
    INVENTORY,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCTS,
    Feed,
)
from tallyhouse.models import current, dimensions, facts, staging
from tallyhouse.models.dimensions import CUSTOMER, PRODUCT, AS_OF_AND_CURRENT_COLUMNS
from tallyhouse.operators.joins import lookup_join
from tallyhouse.parallel import parallel_map
from tallyhouse.session import COMPACT_PARQUET_OPTIONS, materialize
from tallyhouse.sources.files import ScratchFolder
from tallyhouse.sources.raw import RawTables

# Direct upstream dependencies of each published model.
SOURCES: dict[str, tuple[str, ...]] = {
    "stg_customers": (),
    "stg_products": (),
    "stg_order_headers": (),
    "stg_order_lines": (),
    "stg_inventory": (),
    "orders_current": ("stg_order_headers",),
    "order_lines_current": ("stg_order_lines",),
    "inventory_snapshots": ("stg_inventory",),
    "customers_history": ("stg_customers",),
    "products_history": ("stg_products",),
    "dim_customer": ("customers_history",),
    "dim_product": ("products_history",),
    "dim_location": ("inventory_snapshots",),
    "dim_date": (),
    "fct_order_lines": (
        "order_lines_current",
        "orders_current",
        "dim_customer",
        "dim_product",
    ),
    "fct_orders": ("orders_current", "order_lines_current", "dim_customer"),
    "fct_inventory_snapshot": ("inventory_snapshots", "dim_product"),
}

# Expensive intermediate results; everything downstream is cheap to derive from them.
INTERMEDIATE_MODELS = (
    "orders",
    "lines",
    "counts",
    "customers_history",
    "products_history",
)

# Product attributes shown in reports, as a mapping of report column to dimension column.
PRODUCT_LABELS = {
    "listed_product_id": "product_id",
    "sku": "sku",
    "product_name": "product_name",
    "brand": "brand",
    "category": "category",
    "is_product_active": "is_active",
}


def upstream_of(model: str) -> set[str]:
    """Return all direct and transitive dependencies of ``model``."""
    return set(SOURCES[model]).union(*map(upstream_of, SOURCES[model]))


class Models:
    """Models computed in full from the raw tables. A DataFrame passed by keyword overrides the model of that name.

    Models in ``SOURCES`` are published; the rest are cheaper variants for reports and checks. This class only wires
    them together: the transformation logic is in ``staging``, ``current``, ``dimensions`` and ``facts``.
    ``typed_feeds`` supplies the DataFrames of feeds that have already been parsed into typed columns.
    """

    def __init__(
        self,
        raw: RawTables,
        typed_feeds: Mapping[Feed, DataFrame] | None = None,
        **overrides: DataFrame,
    ):
        self.spark = raw.spark
        self.raw = raw
        self._given = overrides
        self._typed = dict(typed_feeds or {})
        for name, model in overrides.items():
            setattr(self, name, model)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Models:
        return cls(RawTables.in_folder(spark, folder))

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def computed_once_for(self, job: Callable[[Models], DataFrame]) -> DataFrame:
        """Run a job that reads the models multiple times and return its materialized result.

        ``INTERMEDIATE_MODELS`` are materialized once to shared storage and deleted after the result is written.
        """
        names = [name for name in INTERMEDIATE_MODELS if name not in self._given]
        with ScratchFolder(self.spark) as scratch:
            model_dfs = parallel_map(
                self.spark, lambda name: materialize(self[name], scratch.path), names
            )
            return materialize(
                job(
                    type(self)(
                        self.raw,
                        self._typed,
                        **self._given,
                        **dict(zip(names, model_dfs)),
                    )
                )
            )

    def typed(self, feed: Feed) -> DataFrame:
        """Return the feed's staging model without its record hash."""
        if feed not in self._typed:
            self._typed[feed] = staging.typed(self.raw[feed], feed)
        return self._typed[feed]

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.with_record_hash(self.typed(CUSTOMERS), CUSTOMERS)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.with_record_hash(self.typed(PRODUCTS), PRODUCTS)

    @cached_property
    def stg_order_headers(self) -> DataFrame:
        return staging.with_record_hash(self.typed(ORDER_HEADERS), ORDER_HEADERS)

    @cached_property
    def stg_order_lines(self) -> DataFrame:
        return staging.with_record_hash(self.typed(ORDER_LINES), ORDER_LINES)

    @cached_property
    def stg_inventory(self) -> DataFrame:
        return staging.with_record_hash(self.typed(INVENTORY), INVENTORY)

    @cached_property
    def orders_current(self) -> DataFrame:
        return current.get_latest_with_version_counts(
            self.typed(ORDER_HEADERS), ORDER_HEADERS
        )

    @cached_property
    def order_lines_current(self) -> DataFrame:
        return current.get_latest_with_version_counts(
            self.typed(ORDER_LINES), ORDER_LINES
        )

    @cached_property
    def inventory_snapshots(self) -> DataFrame:
        return current.inventory_snapshots(self.typed(INVENTORY))

    @cached_property
    def orders(self) -> DataFrame:
        """``orders_current`` without the row and version counts, which is cheaper to compute."""
        return current.get_latest_records(self.typed(ORDER_HEADERS), ORDER_HEADERS)

    @cached_property
    def lines(self) -> DataFrame:
        """``order_lines_current`` without the row and version counts."""
        return current.get_latest_records(self.typed(ORDER_LINES), ORDER_LINES)

    @cached_property
    def counts(self) -> DataFrame:
        """``inventory_snapshots`` without the row count."""
        return current.with_inventory_id(
            current.get_latest_records(self.typed(INVENTORY), INVENTORY)
        )

    @cached_property
    def customers_history(self) -> DataFrame:
        return CUSTOMER.history(self.typed(CUSTOMERS))

    @cached_property
    def products_history(self) -> DataFrame:
        return PRODUCT.history(self.typed(PRODUCTS))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return CUSTOMER.dimension(self.customers_history)

    @cached_property
    def dim_product(self) -> DataFrame:
        return PRODUCT.dimension(self.products_history)

    @cached_property
    def dim_location(self) -> DataFrame:
        return dimensions.dim_location(self.typed(INVENTORY))

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark)

    @cached_property
    def fct_order_lines(self) -> DataFrame:
        return facts.fct_order_lines(
            self.lines, self.orders, self.dim_customer, self.dim_product
        )

    @cached_property
    def fct_orders(self) -> DataFrame:
        return facts.fct_orders(self.orders, self.lines, self.dim_customer)

    @cached_property
    def fct_inventory_snapshot(self) -> DataFrame:
        return facts.fct_inventory_snapshot(self.counts, self.dim_product)

    # Reporting views. Spark cannot eliminate an unused outer join, so each view joins only the dimensions its
    # consumers need, and fetches product labels together with the product key to avoid a second join.

    @cached_property
    def sales(self) -> DataFrame:
        """``fct_order_lines``, guaranteeing only the columns that need no dimension join."""
        return facts.sales(self.lines, self.orders)

    @cached_property
    def customer_sales(self) -> DataFrame:
        """``sales`` with ``customer_key`` and ``AS_OF_AND_CURRENT_COLUMNS``, which are null for the unknown member."""
        orders = facts.with_customer(
            self.orders,
            dimensions.get_as_of_and_current_attributes(self.dim_customer),
            AS_OF_AND_CURRENT_COLUMNS,
        )
        return facts.sales(self.lines, orders, AS_OF_AND_CURRENT_COLUMNS)

    @cached_property
    def product_sales(self) -> DataFrame:
        """``sales`` with cost, margin and ``PRODUCT_LABELS``."""
        return facts.costed(self.sales, self.dim_product, PRODUCT_LABELS)

    @cached_property
    def order_totals(self) -> DataFrame:
        """``fct_orders``, guaranteeing only the columns that need no dimension join."""
        return facts.order_totals(self.orders, self.lines)

    @cached_property
    def placed_orders(self) -> DataFrame:
        """``fct_orders``, guaranteeing only the order header columns."""
        return self.orders

    @cached_property
    def orders_with_signup(self) -> DataFrame:
        """Orders with a match in ``dim_customer``, with ``created_at`` from the customer's first version."""
        signups = self.dim_customer.filter("version_number = 1").select(
            "customer_id", "created_at"
        )
        return lookup_join(self.placed_orders, signups, "customer_id", "inner")

    @cached_property
    def stock(self) -> DataFrame:
        """``fct_inventory_snapshot``, guaranteeing only the columns that need no dimension join."""
        return self.counts

    @cached_property
    def latest_stock(self) -> DataFrame:
        """``fct_inventory_snapshot`` for the latest snapshot date, with ``unit_cost`` and ``PRODUCT_LABELS``."""
        counts = current.get_latest_records(
            _filter_latest_snapshot(
                current.drop_null_keys(self.typed(INVENTORY), INVENTORY)
            ),
            INVENTORY,
        )
        return facts.valued(counts, self.dim_product, PRODUCT_LABELS)


class StoredModels(Models):
    """Models backed by persisted star schema tables, passed by keyword. Reports read the persisted fact tables."""

    @cached_property
    def sales(self) -> DataFrame:
        return self.fct_order_lines

    @cached_property
    def customer_sales(self) -> DataFrame:
        versions = dimensions.get_as_of_and_current_attributes(
            self.dim_customer
        ).select(CUSTOMER.key, *AS_OF_AND_CURRENT_COLUMNS)
        return lookup_join(self.fct_order_lines, versions, CUSTOMER.key)

    @cached_property
    def product_sales(self) -> DataFrame:
        return self._labelled(self.fct_order_lines)

    @cached_property
    def order_totals(self) -> DataFrame:
        return self.fct_orders

    @cached_property
    def placed_orders(self) -> DataFrame:
        return self.fct_orders

    @cached_property
    def stock(self) -> DataFrame:
        return self.fct_inventory_snapshot

    @cached_property
    def latest_stock(self) -> DataFrame:
        return self._labelled(_filter_latest_snapshot(self.fct_inventory_snapshot))

    def _labelled(self, fact_df: DataFrame) -> DataFrame:
        labels = (F.col(column).alias(name) for name, column in PRODUCT_LABELS.items())
        return lookup_join(
            fact_df,
            self.dim_product.select("product_key", "unit_cost", *labels),
            "product_key",
        )


def run_at_cutoffs[R](
    raw: RawTables, cutoffs: Iterable[date | None], job: Callable[[Models], R]
) -> list[R]:
    """Run ``job`` for each cutoff, on models built from the rows loaded before that cutoff.

    Parsing does not depend on the cutoff, so the typed feeds are materialized once to shared storage. That data is
    temporary, so ``job`` must finish reading the models before it returns.
    """
    with ScratchFolder(raw.spark) as scratch:

        def materialize_feed(feed: Feed) -> tuple[Feed, DataFrame]:
            return feed, materialize(
                staging.typed(raw[feed], feed), scratch.path, **COMPACT_PARQUET_OPTIONS
            )

        typed = RawTables(
            raw.spark,
            dict(parallel_map(raw.spark, materialize_feed, FEEDS)).__getitem__,
        )

        def run_at_cutoff(cutoff: date | None) -> R:
            return job(
                Models(
                    raw.loaded_before(cutoff),
                    {feed: typed.loaded_before(cutoff)[feed] for feed in FEEDS},
                )
            )

        return parallel_map(raw.spark, run_at_cutoff, cutoffs)


def _filter_latest_snapshot(df: DataFrame) -> DataFrame:
    return df.filter(
        F.col("snapshot_date") == df.select(F.max("snapshot_date")).scalar()
    )
