"""Forecast each product's daily units for the coming week.

Per-product history is too sparse and noisy to estimate weekly seasonality, so seasonality is pooled across all
products. Expected demand is the product's recent share of all units times the typical total for that weekday.
Absolute error is minimized by the median, which for slow-moving products is well below the mean, so a correction is
selected by grid search on the last observed week. All history is used, with exponentially decaying weights.

Days are offsets from the forecast start date, so historical days are negative.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import sum_units
from tallyhouse.session import materialize
from tallyhouse.sources.files import ScratchFolder

DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 14

# Candidate corrections, applied as ``scale * expected - offset``. The first is the identity and wins ties.
_CORRECTION_GRID = list(
    product((1.0, 0.95, 0.9, 0.8), (0.0, 0.25, 0.5, 0.75, 1.0, 1.5))
)


def forecast_week(sales_df: DataFrame, start: date) -> DataFrame:
    """Return forecast, baseline and actual daily units for the week from ``start``, per previously sold product.

    The baseline is seasonal naive: the demand one week earlier. Data from ``start`` onward never affects the forecast.
    """
    with ScratchFolder(sales_df.sparkSession) as scratch:
        demand_df = materialize(_aggregate_daily_units(sales_df, start), scratch.path)
        daily_total_rows = (
            demand_df.filter("day < 0").groupBy("day").agg(sum_units("units")).collect()
        )
        daily_totals = {
            day: float(max(total or 0, 0)) for day, total in sorted(daily_total_rows)
        }
        scale, offset = _select_best_correction(demand_df, daily_totals)
        forecast_df = _estimate_expected_units(
            demand_df, daily_totals, 0, _median_weekday_totals(daily_totals)
        ).select(
            "product_id",
            F.date_add(F.lit(start), "ahead").alias("forecast_date"),
            _apply_correction(scale, offset).alias("forecast_units"),
            _units_sold_on(F.col("ahead") - DAYS_PER_WEEK).alias("baseline_units"),
            _units_sold_on(F.col("ahead")).alias("actual_units"),
        )
        return materialize(forecast_df)


def _aggregate_daily_units(sales_df: DataFrame, start: date) -> DataFrame:
    return (
        sales_df.filter("NOT is_cancelled")
        .dropna(subset=["product_id", "order_date", "quantity"])
        .groupBy("product_id", F.datediff("order_date", F.lit(start)).alias("day"))
        .agg(sum_units("quantity").alias("units"))
    )


def _estimate_expected_units(
    demand_df: DataFrame,
    daily_totals: Mapping[int, float],
    cutoff_day: int,
    horizon_totals: Sequence[float],
) -> DataFrame:
    """Allocate ``horizon_totals`` to products by their decay-weighted share of units before ``cutoff_day``.

    Returns the ``expected`` units per product and forecast step (``ahead``).
    """
    day_col = F.col("day")
    # Sum as decimals so that the result does not depend on row order.
    weighted_units = F.when(
        day_col < cutoff_day, F.col("units") * F.pow(2.0, day_col / HALF_LIFE_DAYS)
    ).cast("decimal(38,12)")
    weighted_total = sum(
        total * _decay_weight(day)
        for day, total in daily_totals.items()
        if day < cutoff_day
    )
    product_stats_df = demand_df.groupBy("product_id").agg(
        F.min(day_col).alias("first_sold"),
        F.map_from_entries(
            F.collect_list(
                F.when(
                    day_col.between(-DAYS_PER_WEEK, DAYS_PER_WEEK - 1),
                    F.struct(day_col, "units"),
                )
            )
        ).alias("sold"),
        (
            F.coalesce(F.sum(weighted_units), F.lit(0)).cast("double")
            / max(weighted_total, 1e-9)
        ).alias("share"),
    )
    horizon_df = product_stats_df.filter("first_sold < 0").select(
        "*", F.posexplode(F.lit(list(horizon_totals))).alias("ahead", "total")
    )
    return horizon_df.withColumn("expected", F.col("share") * F.col("total"))


def _median_weekday_totals(daily_totals: Mapping[int, float]) -> list[float]:
    """Return the weighted median total for each weekday, excluding days with negligible sales."""
    min_total = 0.1 * sum(_last_week_totals(daily_totals)) / DAYS_PER_WEEK

    def weighted_median(weekday: int) -> float:
        samples = sorted(
            (total, _decay_weight(day))
            for day, total in daily_totals.items()
            if day % DAYS_PER_WEEK == weekday and total > min_total
        )
        cum_weights = list(accumulate(weight for _, weight in samples))
        return next(
            (
                total
                for (total, _), cum_weight in zip(samples, cum_weights)
                if 2 * cum_weight >= cum_weights[-1]
            ),
            0.0,
        )

    return [weighted_median(weekday) for weekday in range(DAYS_PER_WEEK)]


def _select_best_correction(
    demand_df: DataFrame, daily_totals: Mapping[int, float]
) -> tuple[float, float]:
    """Return the correction with the lowest absolute error when backtested on the last observed week."""
    backtest_df = _estimate_expected_units(
        demand_df, daily_totals, -DAYS_PER_WEEK, _last_week_totals(daily_totals)
    )
    abs_errors = (
        F.abs(
            _units_sold_on(F.col("ahead") - DAYS_PER_WEEK)
            - _apply_correction(*correction)
        )
        for correction in _CORRECTION_GRID
    )
    error_row = backtest_df.agg(
        *(
            F.sum(F.floor(abs_error * 1000).cast("decimal(20,0)"))
            for abs_error in abs_errors
        )
    ).first()
    total_errors = [error or 0 for error in error_row]
    return _CORRECTION_GRID[total_errors.index(min(total_errors))]


def _last_week_totals(daily_totals: Mapping[int, float]) -> list[float]:
    return [daily_totals.get(day, 0.0) for day in range(-DAYS_PER_WEEK, 0)]


def _decay_weight(day: int) -> float:
    return 2.0 ** (day / HALF_LIFE_DAYS)


def _units_sold_on(day: Column) -> Column:
    return F.coalesce(F.try_element_at("sold", day), F.lit(0))


def _apply_correction(scale: float, offset: float) -> Column:
    return F.greatest(F.col("expected") * scale - offset, F.lit(0.0))
