"""Audits that reconcile row counts and totals from the raw tables through to the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import (
    CUSTOMERS,
    FILE_NAME,
    INVENTORY,
    LINEAGE_COLUMNS,
    LOADED_AT,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCTS,
    ROW_NUMBER,
    Feed,
)
from tallyhouse.functions import parsing
from tallyhouse.functions.arithmetic import MONEY_TYPE, sum_money
from tallyhouse.functions.records import alias_columns
from tallyhouse.models.catalog import Models
from tallyhouse.models.current import drop_null_keys
from tallyhouse.models.facts import is_unresolved
from tallyhouse.operators.joins import union_all
from tallyhouse.quality import issues
from tallyhouse.reports import inventory, sales

# To limit skew, a hot order key is numbered in buckets of this many rows per file.
_ROWS_PER_BUCKET = 1024


def received_vs_kept(models: Models) -> DataFrame:
    """Compare each feed's raw row count with that of its fact or dimension table, excluding the unknown member."""
    gold_by_feed = {
        ORDER_HEADERS: (models.order_totals, "the latest version of an order"),
        ORDER_LINES: (models.sales, "the latest version of an order line"),
        INVENTORY: (
            models.stock,
            "the last count of a product at a location on a date",
        ),
        CUSTOMERS: (
            models.dim_customer.filter("version_number > 0"),
            "one version of a customer",
        ),
        PRODUCTS: (
            models.dim_product.filter("version_number > 0"),
            "one version of a product",
        ),
    }

    def compare_row_counts(feed: Feed, gold_df: DataFrame, rule: str) -> DataFrame:
        combined_df = (
            models.raw[feed]
            .select(F.lit(True).alias("is_raw"))
            .union(gold_df.select(F.lit(False)))
        )
        return combined_df.agg(
            F.lit(feed.entity.replace("_", " ")).alias("entity"),
            F.count_if("is_raw").alias("rows_received"),
            F.count_if(~F.col("is_raw")).alias("rows_in_gold"),
            F.lit(rule).alias("gold_rule"),
        )

    return union_all(
        compare_row_counts(feed, gold_df, rule)
        for feed, (gold_df, rule) in gold_by_feed.items()
    )


def trace_duplicate_orders(
    raw_headers_df: DataFrame, rows_per_bucket: int = _ROWS_PER_BUCKET
) -> DataFrame:
    """Return all raw rows of duplicated orders, numbered by arrival, flagging the row that deduplication retains.

    A window partitioned only by order would send all rows of a hot key to one task. Instead, rows are numbered
    within buckets of each load, then offset by the cumulative row count of the order's preceding buckets.
    """
    output_columns = ["status", "total", "updated_at", *LINEAGE_COLUMNS]
    bucketed_df = raw_headers_df.select(
        parsing.text("order_id").alias("order_id"),
        *output_columns,
        F.floor(F.col(ROW_NUMBER) / rows_per_bucket).alias("piece"),
    ).filter("order_id IS NOT NULL")

    bucket_keys = ["order_id", LOADED_AT, "piece"]
    position = F.struct(LOADED_AT, ROW_NUMBER, FILE_NAME)
    recency = F.struct(
        *alias_columns(changed_at=parsing.time("updated_at"), position=position)
    )
    cumulative_window = Window.partitionBy("order_id").orderBy(LOADED_AT, "piece")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_stats_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(F.count("*").alias("size"), F.max(recency).alias("best"))
        .select(
            *bucket_keys,
            (F.sum("size").over(cumulative_window) - F.col("size")).alias(
                "rows_before"
            ),
            F.sum("size").over(full_window).alias("received"),
            F.max("best").over(full_window).alias("winner"),
        )
        .filter("received > 1")
    )

    bucket_row_number = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(ROW_NUMBER, FILE_NAME)
    )
    numbered_df = bucketed_df.join(bucket_stats_df, bucket_keys).select(
        "order_id",
        (F.col("rows_before") + bucket_row_number).cast("int").alias("arrival_number"),
        *output_columns,
        (position == F.col("winner.position")).alias("is_kept"),
    )
    return numbered_df.orderBy("order_id", "arrival_number")


def subtotal_conventions(models: Models) -> DataFrame:
    """Classify each discounted order's subtotal as gross of line discounts, net of them, or neither."""
    subtotal = F.col("subtotal_amount")
    convention = (
        F.when(subtotal == F.col("lines_gross_amount"), "subtotal is gross")
        .when(subtotal == F.col("lines_net_amount"), "subtotal is net")
        .otherwise("matches neither")
    )
    return (
        models.order_totals.filter("discount_amount <> 0 OR lines_discount_amount <> 0")
        .select(
            "order_id",
            "subtotal_amount",
            "discount_amount",
            "lines_gross_amount",
            "lines_discount_amount",
            "lines_net_amount",
            convention.alias("subtotal_convention"),
            "is_reconciled",
        )
        .orderBy("subtotal_convention", "order_id")
    )


def acceptance(models: Models) -> DataFrame:
    """Reconcile post-build control totals and return PASS or FAIL for each.

    Each metric is either computed in two ways or expected to be zero. Each model is read once for all its metrics.
    """

    def select_distinct_keys(feed: Feed) -> DataFrame:
        return drop_null_keys(models.typed(feed), feed).select(*feed.key).distinct()

    def sum_decimal(column: str) -> Column:
        return F.sum(F.col(column).cast(MONEY_TYPE))

    def sum_excluding_cancelled(column: str) -> Column:
        return F.sum(sales.unless_cancelled(column).cast(MONEY_TYPE))

    row_count = F.count("*")
    version_count = F.count_if(F.col("version_number") > 0)
    daily_inventory_df = models.fct_inventory_snapshot.groupBy("snapshot_date").agg(
        row_count.alias("counts"),
        F.count_if(is_unresolved("fct_inventory_snapshot")).alias("unresolved"),
        sum_decimal("on_hand_qty").alias("on_hand"),
    )
    metric_dfs = [
        _compute_metrics(
            select_distinct_keys(ORDER_HEADERS), _expected_metric("orders", row_count)
        ),
        _compute_metrics(
            select_distinct_keys(ORDER_LINES),
            _expected_metric("order_lines", row_count),
        ),
        _compute_metrics(
            select_distinct_keys(INVENTORY), _expected_metric("inventory", row_count)
        ),
        _compute_metrics(
            models.customers_history, _expected_metric("customer_versions", row_count)
        ),
        _compute_metrics(
            models.products_history, _expected_metric("product_versions", row_count)
        ),
        _compute_metrics(
            models.dim_customer, _actual_metric("customer_versions", version_count)
        ),
        _compute_metrics(
            models.dim_product, _actual_metric("product_versions", version_count)
        ),
        _compute_metrics(
            models.fct_orders,
            _actual_metric("orders", row_count),
            _actual_metric(
                "non_usd_orders", F.count_if(F.col("currency_code") != "USD")
            ),
            _actual_metric("unknown_members", F.count_if(is_unresolved("fct_orders"))),
        ),
        _compute_metrics(
            models.fct_order_lines,
            _actual_metric("order_lines", row_count),
            _actual_metric(
                "unknown_members", F.count_if(is_unresolved("fct_order_lines"))
            ),
            _expected_metric("net_sales", sum_excluding_cancelled("net_amount")),
            _expected_metric("units_sold", sum_excluding_cancelled("quantity")),
        ),
        _compute_metrics(
            daily_inventory_df,
            _actual_metric("inventory", sum_decimal("counts")),
            _actual_metric("unknown_members", sum_decimal("unresolved")),
            _expected_metric("on_hand", F.max_by("on_hand", "snapshot_date")),
        ),
        _compute_metrics(
            sales.daily_sales(models),
            _actual_metric("net_sales", sum_decimal("net_sales_amount")),
            _actual_metric("units_sold", sum_decimal("units_sold")),
        ),
        _compute_metrics(
            inventory.position(models),
            _actual_metric("on_hand", sum_decimal("on_hand_qty")),
        ),
        _compute_metrics(
            issues.find(models, issues.ERROR_CHECKS),
            _actual_metric("error_issues", row_count),
        ),
    ]

    def sum_side(side: str) -> Column:
        return sum_money(
            F.coalesce(F.when(F.col("side") == side, F.col("figure")), F.lit(0))
        ).alias(side)

    comparison_df = (
        union_all(metric_dfs)
        .groupBy("check_name")
        .agg(sum_side("expected"), sum_side("actual"))
    )
    return comparison_df.withColumn(
        "status", F.when(F.col("expected") == F.col("actual"), "PASS").otherwise("FAIL")
    )


def _expected_metric(check_name: str, aggregate: Column) -> Column:
    return F.struct(
        *alias_columns(
            check_name=F.lit(check_name),
            side=F.lit("expected"),
            figure=aggregate.cast(MONEY_TYPE),
        )
    )


def _actual_metric(check_name: str, aggregate: Column) -> Column:
    return F.struct(
        *alias_columns(
            check_name=F.lit(check_name),
            side=F.lit("actual"),
            figure=aggregate.cast(MONEY_TYPE),
        )
    )


def _compute_metrics(df: DataFrame, *metrics: Column) -> DataFrame:
    """Compute the metrics in a single aggregation and return one row per metric."""
    return df.agg(F.array(*metrics).alias("figures")).select(F.inline("figures"))
