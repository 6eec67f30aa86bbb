"""Test approximations against exact values, and predictions against held-out outcomes."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import pytest
from tallyhouse.analytics import queries
from tallyhouse.analytics.estimates import QUANTILES
from tallyhouse.analytics.forecast import forecast_week
from tallyhouse.analytics.risk import predict_cancellation_risk
from tallyhouse.feeds import ORDER_HEADERS
from tallyhouse.models.catalog import Models
from tallyhouse.session import create_local_df
from tests.support import DuckDbReference, records

START_DATE = date(2025, 12, 29)


@pytest.fixture
def medium(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture
def large(data_root):
    return f"{data_root}/sf0.1"


@pytest.mark.parametrize("data", ["messy", "large"], indirect=True)
def test_approx_quantiles_are_observed_totals_within_rank_tolerance(spark, data):
    totals_by_channel = defaultdict(list)
    for order in DuckDbReference(data).result("orders_current").to_pylist():
        if order["total_amount"] is not None and order["order_status"] != "CANCELLED":
            totals_by_channel[order["source_system"]].append(order["total_amount"])
    actual = records(queries.approx_order_value_quantiles(spark, data))
    expected_counts = {
        channel: len(totals) for channel, totals in totals_by_channel.items()
    }
    assert {
        row["source_system"]: row["order_count"] for row in actual
    } == expected_counts
    for row in actual:
        sorted_totals = sorted(totals_by_channel[row["source_system"]])
        for column, quantile in QUANTILES.items():
            lower_rank = bisect_left(sorted_totals, row[column])
            upper_rank = bisect_right(sorted_totals, row[column])
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(sorted_totals) <= quantile + 0.002
                and upper_rank / len(sorted_totals) >= quantile - 0.002
            )


def test_forecast_does_not_leak_future_sales(spark, sample):
    sales_df = Models.in_folder(spark, sample).sales
    forecasts = [
        sorted(
            map(
                tuple,
                forecast_week(df, START_DATE)
                .select("product_id", "forecast_date", "forecast_units")
                .collect(),
            )
        )
        for df in (
            sales_df,
            sales_df.filter(f"order_date < DATE '{START_DATE}'").repartition(3),
        )
    ]
    assert forecasts[0] == forecasts[1]


def test_older_demand_affects_forecast(spark):
    steady_sales = [
        (product, days_back, 10)
        for product in ("A", "B")
        for days_back in range(1, 120)
    ]

    def forecast_weekly_units(
        sales_history: list[tuple[str, int, int]],
    ) -> dict[str, float]:
        rows = [
            (product, START_DATE - timedelta(days_back), units, False)
            for product, days_back, units in sales_history
        ]
        sales_df = create_local_df(
            spark,
            rows,
            "product_id string, order_date date, quantity long, is_cancelled boolean",
        )
        return dict(
            forecast_week(sales_df, START_DATE)
            .groupBy("product_id")
            .sum("forecast_units")
            .collect()
        )

    assert forecast_weekly_units(steady_sales) == pytest.approx({"A": 70, "B": 70})
    boosted_forecast = forecast_weekly_units(
        steady_sales + [("A", days_back, 20) for days_back in range(40, 120)]
    )
    assert boosted_forecast["A"] > 1.2 * boosted_forecast["B"]


@pytest.mark.parametrize(
    "data, least", [("medium", 0.58), ("large", 0.64)], indirect=["data"]
)
def test_cancellation_risk_meets_minimum_auc(spark, data, least):
    predictions = records(queries.cancellation_risk(spark, data))
    uncancelled_scores = sorted(
        row["risk"] for row in predictions if not row["is_cancelled"]
    )
    ranks = [
        bisect_left(uncancelled_scores, row["risk"])
        + bisect_right(uncancelled_scores, row["risk"])
        for row in predictions
        if row["is_cancelled"]
    ]
    assert sum(ranks) / (2 * len(uncancelled_scores) * len(ranks)) >= least


@pytest.mark.parametrize("data", ["messy", "empty"], indirect=True)
def test_every_new_order_gets_a_cancellation_probability(spark, data):
    expected = {
        order["order_id"]: order["order_status"] == "CANCELLED"
        for order in DuckDbReference(data).result("orders_current").to_pylist()
        if order["ordered_at"] and order["ordered_at"].date() >= START_DATE
    }
    predictions = records(queries.cancellation_risk(spark, data))
    assert sorted(
        (row["order_id"], row["is_cancelled"]) for row in predictions
    ) == sorted(expected.items())
    assert all(0 < row["risk"] < 1 for row in predictions)


def test_cancellation_risk_does_not_leak_scored_order_outcomes(spark, sample):
    headers_df = Models.in_folder(spark, sample).typed(ORDER_HEADERS)
    scored_df = predict_cancellation_risk(headers_df, START_DATE)
    holdout_df = headers_df.join(scored_df.select("order_id"), "order_id").filter(
        f"ordered_at >= TIMESTAMP_NTZ '{START_DATE} 00:00:00'"
    )
    cancelled_df = holdout_df.filter("updated_at IS NOT NULL").selectExpr(
        "* EXCEPT (order_status, total_amount, updated_at)",
        "'CANCELLED' AS order_status",
        "total_amount * 0 AS total_amount",
        "updated_at + INTERVAL 1000 DAYS AS updated_at",
    )
    rescored_df = predict_cancellation_risk(
        headers_df.unionByName(cancelled_df).repartition(5), START_DATE
    )
    assert dict(rescored_df.select("order_id", "risk").collect()) == dict(
        scored_df.select("order_id", "risk").collect()
    )
