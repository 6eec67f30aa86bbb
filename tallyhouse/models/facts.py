"""The three fact tables, built in composable steps so that a report joins only the dimensions it uses.

Revenue is computed from order lines because the source populates the header subtotal inconsistently. Cancelled
orders are retained and flagged. No step drops or duplicates fact rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import MONEY_TYPE, sum_money, sum_units
from tallyhouse.functions.records import any_of, alias_columns
from tallyhouse.models.current import with_inventory_id
from tallyhouse.models.dimensions import CUSTOMER, PRODUCT, UNKNOWN_KEY
from tallyhouse.operators.joins import semi_join_on_key, lookup_join

# Latest load timestamp among the raw rows that contribute to a fact row.
SOURCE_LOADED_AT = "_source_loaded_at"

# Dimension foreign keys of each fact table.
_DIMENSION_KEYS_BY_FACT = {
    "fct_order_lines": (CUSTOMER.key, PRODUCT.key),
    "fct_orders": (CUSTOMER.key,),
    "fct_inventory_snapshot": (PRODUCT.key,),
}

ORDER_LINE_COLUMNS = (
    "order_line_id",
    "order_id",
    "order_date",
    "ordered_at",
    "customer_key",
    "product_key",
    "customer_id",
    "product_id",
    "order_status",
    "is_cancelled",
    "currency_code",
    "quantity",
    "unit_price",
    "gross_amount",
    "discount_amount",
    "net_amount",
    "cost_amount",
    "margin_amount",
    SOURCE_LOADED_AT,
)
_HEADER_AMOUNTS = (
    "subtotal_amount",
    "discount_amount",
    "tax_amount",
    "shipping_amount",
    "total_amount",
)
_LINE_TOTAL_COLUMNS = (
    "units",
    "lines_gross_amount",
    "lines_discount_amount",
    "lines_net_amount",
)
ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "ordered_at",
    "customer_key",
    "customer_id",
    "order_status",
    "is_cancelled",
    "currency_code",
    "source_system",
    *_HEADER_AMOUNTS,
    "line_count",
    *_LINE_TOTAL_COLUMNS,
    "is_reconciled",
    SOURCE_LOADED_AT,
)
INVENTORY_COLUMNS = (
    "inventory_snapshot_id",
    "snapshot_date",
    "location_id",
    "product_key",
    "product_id",
    "on_hand_qty",
    "reserved_qty",
    "available_qty",
    "on_hand_value_at_cost",
    "source_updated_at",
    SOURCE_LOADED_AT,
)


def is_cancelled() -> Column:
    """Return whether an order is cancelled. A null status counts as not cancelled."""
    return F.col("order_status").eqNullSafe("CANCELLED")


def is_unresolved(fact: str, prefix: str = "") -> Column:
    """Return whether a row of ``fact`` references an unknown member. These rows are retried on every build."""
    return any_of(
        F.col(prefix + key) == UNKNOWN_KEY for key in _DIMENSION_KEYS_BY_FACT[fact]
    )


def order_restatement_key() -> Column:
    """Return the key used to restate rows. Null order ids map to an empty string, which no typed row uses as an id."""
    return F.coalesce("order_id", F.lit("")).alias("_order")


def of_orders(groups: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter ``rows`` to those whose ``order_restatement_key`` appears in ``groups``."""
    return semi_join_on_key(
        rows.select("*", order_restatement_key()), groups, "_order"
    ).drop("_order")


def with_customer(
    orders: DataFrame, dim_customer: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Add ``customer_key`` and the ``carried`` customer columns as of order time, before orders are joined to lines."""
    return CUSTOMER.as_of(
        orders, dim_customer, "ordered_at", {column: column for column in carried}
    )


def sales(
    lines: DataFrame, orders: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Return current lines with their amounts, header columns, ``carried`` columns and ``customer_key`` if present."""
    header_columns = [
        "ordered_at",
        "customer_id",
        "order_status",
        "currency_code",
        *carried,
    ]
    dim_keys = [CUSTOMER.key] if CUSTOMER.key in orders.columns else []
    headers = orders.select(
        "order_id",
        *header_columns,
        *dim_keys,
        F.col("_loaded_at").alias("_header_loaded_at"),
    )
    return lookup_join(lines, headers, "order_id").select(
        "order_line_id",
        "order_id",
        "product_id",
        *header_columns,
        *(F.coalesce(key, F.lit(UNKNOWN_KEY)).alias(key) for key in dim_keys),
        "quantity",
        "unit_price",
        *alias_columns(**_derived_sales_columns()),
        F.col("line_discount_amount").alias("discount_amount"),
        F.col("line_total_amount").alias("net_amount"),
        F.greatest("_loaded_at", "_header_loaded_at").alias(SOURCE_LOADED_AT),
    )


def _derived_sales_columns() -> dict[str, Column]:
    """Return the derived columns of ``sales``. Recomputing them after a join keeps them out of its shuffle."""
    return {
        "order_date": F.col("ordered_at").cast("date"),
        "is_cancelled": is_cancelled(),
        "gross_amount": (F.col("quantity") * F.col("unit_price")).cast(MONEY_TYPE),
    }


def costed(
    sold: DataFrame, dim_product: DataFrame, attributes: Mapping[str, str] | None = None
) -> DataFrame:
    """Join sales to the product version effective at order time and compute cost and margin."""
    joined_df = PRODUCT.as_of(
        sold,
        dim_product,
        "ordered_at",
        {"unit_cost": "unit_cost", **(attributes or {})},
    )
    cost = F.col("quantity") * F.col("unit_cost")
    margin = F.col("net_amount") - cost
    return joined_df.withColumns(
        {"cost_amount": cost.cast(MONEY_TYPE), "margin_amount": margin.cast(MONEY_TYPE)}
    )


def fct_order_lines(
    lines: DataFrame, orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return one row per current order line, joined to the customer and product versions effective at order time."""
    joined_df = costed(sales(lines, with_customer(orders, dim_customer)), dim_product)
    return joined_df.withColumns(_derived_sales_columns()).select(*ORDER_LINE_COLUMNS)


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join current order headers to their line totals and flag whether the two reconcile.

    Lines are aggregated before the join, so an order with very many lines does not skew it.
    """
    line_totals = lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        sum_units("quantity").alias("units"),
        sum_money(F.col("quantity") * F.col("unit_price")).alias("lines_gross_amount"),
        sum_money("line_discount_amount").alias("lines_discount_amount"),
        sum_money("line_total_amount").alias("lines_net_amount"),
        F.max("_loaded_at").alias("_lines_loaded_at"),
    )
    is_reconciled = F.col("subtotal_amount") - F.col("discount_amount") == F.col(
        "lines_net_amount"
    )
    return orders.join(line_totals, "order_id", "left").withColumns(
        {
            "order_date": F.col("ordered_at").cast("date"),
            "is_cancelled": is_cancelled(),
            "line_count": F.coalesce("line_count", F.lit(0)),
            "is_reconciled": F.coalesce(is_reconciled, F.lit(False)),
            SOURCE_LOADED_AT: F.greatest("_loaded_at", "_lines_loaded_at"),
        }
    )


def fct_orders(
    orders: DataFrame, lines: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Return one row per current order, with both header amounts and line totals."""
    return order_totals(with_customer(orders, dim_customer), lines).select(
        *ORDER_COLUMNS
    )


def valued(
    counts: DataFrame,
    dim_product: DataFrame,
    attributes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Value inventory at the unit cost effective at ``source_updated_at``, or the end of the snapshot date if null."""
    end_of_day = F.col("snapshot_date").cast("timestamp_ntz") + F.expr(
        "INTERVAL '23:59:59' HOUR TO SECOND"
    )
    timestamped_df = counts.withColumn(
        "counted_at", F.coalesce("source_updated_at", end_of_day)
    )
    joined_df = PRODUCT.as_of(
        timestamped_df,
        dim_product,
        "counted_at",
        {"unit_cost": "unit_cost", **(attributes or {})},
    )
    return joined_df.withColumn(
        "on_hand_value_at_cost",
        (F.col("on_hand_qty") * F.col("unit_cost")).cast(MONEY_TYPE),
    )


def fct_inventory_snapshot(counts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return one row per date, location and product.

    Measures are semi-additive: they can be summed across locations and products, but never across dates.
    """
    joined_df = with_inventory_id(
        valued(counts.drop("inventory_snapshot_id"), dim_product)
    )
    return joined_df.withColumnRenamed("_loaded_at", SOURCE_LOADED_AT).select(
        *INVENTORY_COLUMNS
    )
