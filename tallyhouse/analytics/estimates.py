"""Approximate aggregates from fixed-size sketches, for metrics that are too expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.catalog import Models
from tallyhouse.models.facts import is_cancelled
from tallyhouse.quality.profile import SKETCH_BITS

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def estimate_brand_buyers(models: Models) -> DataFrame:
    """Estimate distinct buyers and count non-cancelled order lines per brand and week.

    Each brand also gets an all-time row with a null week. It merges the weekly HyperLogLog sketches, so the order
    lines are scanned only once.
    """
    week_start = F.date_sub("order_date", F.weekday("order_date"))
    weekly_df = (
        models.product_sales.filter(
            "NOT is_cancelled AND customer_id IS NOT NULL AND order_date IS NOT NULL"
        )
        .groupBy("brand", week_start.alias("week"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )
    buyer_estimate = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return (
        weekly_df.withColumn("week_start", F.explode(F.array("week", F.lit(None))))
        .groupBy("brand", "week_start")
        .agg(F.sum("lines").alias("line_count"), buyer_estimate.alias("buyer_estimate"))
    )


def estimate_order_value_quantiles(models: Models) -> DataFrame:
    """Estimate the median and upper percentiles of non-cancelled order totals per sales channel.

    Each percentile is an observed total, not an interpolated value.
    """
    # The sketch uses floating point, so convert to integer cents, which it represents exactly.
    quantile_cents = F.percentile_approx(
        (F.col("total_amount") * 100).cast("bigint"),
        list(QUANTILES.values()),
        _PERCENTILE_ACCURACY,
    )
    quantile_cols = (
        (quantile_cents[index].cast("decimal(14,0)") / 100)
        .cast("decimal(12,2)")
        .alias(name)
        for index, name in enumerate(QUANTILES)
    )
    orders_df = models.orders.filter(F.isnotnull("total_amount") & ~is_cancelled())
    return orders_df.groupBy("source_system").agg(
        F.count("*").alias("order_count"), *quantile_cols
    )
