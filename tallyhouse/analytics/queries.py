"""Estimation and prediction jobs that run on the raw tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import accounts, estimates, forecast, risk
from tallyhouse.feeds import CUSTOMERS, ORDER_HEADERS
from tallyhouse.models.catalog import Models
from tallyhouse.sources.raw import WEEKLY_CUTOFFS


def approx_brand_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per brand, by week and over all time."""
    return estimates.estimate_brand_buyers(Models.in_folder(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per sales channel."""
    return estimates.estimate_order_value_quantiles(Models.in_folder(spark, data_dir))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers by the email addresses they have ever shared."""
    return accounts.find_linked_accounts(
        Models.in_folder(spark, data_dir).typed(CUSTOMERS)
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = WEEKLY_CUTOFFS[-1]
) -> DataFrame:
    """Forecast daily units per product for the week from ``start``."""
    return forecast.forecast_week(Models.in_folder(spark, data_dir).sales, start)


def cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: date = WEEKLY_CUTOFFS[-1]
) -> DataFrame:
    """Predict the cancellation probability of each order placed on or after ``cutoff``."""
    return risk.predict_cancellation_risk(
        Models.in_folder(spark, data_dir).typed(ORDER_HEADERS), cutoff
    )
