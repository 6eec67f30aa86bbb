"""Tests for the generic operators, checked against brute-force results."""

from __future__ import annotations

import random
import re
from functools import partial

import pytest

from tallyhouse.feeds import CUSTOMERS
from tallyhouse.models import staging
from tallyhouse.models.dimensions import CUSTOMER
from tallyhouse.models.stored import StoredHistory
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import build_date_filter
from tallyhouse.operators.point_in_time import join_as_of
from tallyhouse.parallel import SerialExecutor
from tallyhouse.quality.audits import trace_duplicate_orders
from tallyhouse.session import create_local_df
from tallyhouse.sources.table import Table
from tests import made_up
from tests.support import NO_COALESCE_CONF, assert_same_rows, records, settings


def snapshots(spark, tiers_by_day):
    """Build typed customer snapshots from a ``{day of December: {customer ID: loyalty tier}}`` mapping."""
    rows = []
    for day, tiers in tiers_by_day.items():
        timestamp_fields = {"updated_at": f"2025-12-{day:02}"}
        customers = [
            {"customer_id": key, "loyalty_tier": tier, **timestamp_fields}
            for key, tier in tiers.items()
        ]
        rows += made_up.delivery(
            CUSTOMERS, f"2025-12-{day:02}", made_up.at("2026-01-01"), customers
        )
    return staging.typed(
        spark.createDataFrame(made_up.raw_table(CUSTOMERS, rows)), CUSTOMERS
    )


def summarize_history(history_df):
    return {
        row["customer_version_id"]: (
            row["loyalty_tier"],
            row["valid_from"].day,
            row["is_current"],
            row["is_deleted_in_source"],
        )
        for row in records(history_df)
    }


def test_history_creates_versions_only_on_change(spark):
    tiers_by_day = {
        1: {"back": "Bronze", "away": "Gold", "gone": "Gold"},
        2: {"back": "Silver", "gone": "Gold"},
        3: {"back": "Bronze", "away": "Gold"},
    }
    assert summarize_history(CUSTOMER.history(snapshots(spark, tiers_by_day))) == {
        "back~1": ("Bronze", 1, False, False),
        "back~2": ("Silver", 2, False, False),
        "back~3": ("Bronze", 3, True, False),
        "away~1": ("Gold", 1, True, False),
        "gone~1": ("Gold", 1, True, True),
    }


def test_late_snapshot_splits_version_without_rereading_older_snapshots(spark):
    initial = {1: {"a": "Gold", "b": "Gold"}, 2: {"a": "Gold"}, 5: {"a": "Gold"}}
    late = {4: {"a": "Silver"}}
    history_df = CUSTOMER.history(snapshots(spark, initial))
    updated_df = CUSTOMER.advanced_history(
        history_df, snapshots(spark, {5: initial[5], **late})
    )
    assert summarize_history(updated_df) == {
        "a~1": ("Gold", 1, False, False),
        "a~2": ("Silver", 4, False, False),
        "a~3": ("Gold", 5, True, False),
        "b~1": ("Gold", 1, True, True),
    }


def test_late_row_reprocesses_only_stored_versions_of_its_key(
    spark, tmp_path, written_plans
):
    unchanged_tiers = {f"k{i}": "Gold" for i in range(200)}
    initial = {1: unchanged_tiers | {"gone": "Gold"}, 5: unchanged_tiers}
    late = {3: {"gone": "Silver"}}
    history = StoredHistory(Table(spark, str(tmp_path)), CUSTOMER)
    with settings(spark, NO_COALESCE_CONF):
        assert len(history.take(snapshots(spark, initial)).files) > 1
    plans = written_plans(lambda: history.take(snapshots(spark, late)))

    assert set(re.findall(r"InMemoryFileIndex\((\d+) paths", plans)) == {"1"}
    assert summarize_history(history.read())["gone~2"] == ("Silver", 3, True, True)
    assert_same_rows(
        history.read(), CUSTOMER.history(snapshots(spark, initial | late)).toArrow()
    )


def test_as_of_join_selects_highest_effective_version(spark):
    rng = random.Random(5)
    versions = [
        (f"k{key}", version_number, rng.choice([None, *range(10)]), rng.randint(0, 12))
        for key in range(60)
        for version_number in range(1, rng.randint(1, 7))
    ]
    facts = [
        (key, as_of)
        for key in (None, "none", *(f"k{key}" for key in range(60)))
        for as_of in (None, *range(-1, 13))
    ]

    def get_effective_version(key, as_of):
        matches = [
            n
            for k, n, start, end in versions
            if k == key and None not in (as_of, start) and start <= as_of < end
        ]
        return max(matches, default=None)

    dimension_df = create_local_df(
        spark,
        versions,
        "id string, version_number int, effective_from int, effective_to int",
    )
    joined_df = join_as_of(
        create_local_df(spark, facts, "id string, at int"),
        dimension_df,
        "id",
        "at",
        ["version_number"],
    )
    expected = [(*fact, get_effective_version(*fact)) for fact in facts]
    assert sorted(map(tuple, joined_df.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("shape", ["chain", "shuffled chain", "random"])
def test_connected_components_match_label_propagation(spark, tmp_path, shape):
    rng = random.Random(2)
    nodes = [f"n{i:03}" for i in range(120)]
    if shape != "chain":
        rng.shuffle(nodes)
    edges = (
        [rng.sample(nodes, 2) for _ in range(70)]
        if shape == "random"
        else list(zip(nodes, nodes[1:]))
    )

    labels = {node: node for node in nodes}
    for _ in nodes:
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node string, parent string"
    )
    expected = [(node, root) for node, root in labels.items() if node != root]
    assert sorted(
        map(tuple, find_connected_components(edges_df, str(tmp_path)).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("listed", [0, 3, 500])
def test_date_filter_matches_exactly_the_listed_dates(spark, listed):
    dates_df = spark.range(1000).selectExpr(
        "id", "date_add(DATE '0001-01-01', int(id) * 900) AS day"
    )
    filtered_df = dates_df.filter(
        build_date_filter(dates_df.filter(f"id < {listed}"), "day")
    )
    assert sorted(row.id for row in filtered_df.select("id").collect()) == list(
        range(listed)
    )


def test_serial_executor_stops_at_first_failure(spark):
    started = []

    def run_task(task_id):
        started.append(task_id)
        return 1 / (2 - task_id)

    with pytest.raises(ZeroDivisionError), SerialExecutor(spark) as executor:
        for task_id in range(5):
            executor.submit(partial(run_task, task_id))
    assert started == [0, 1, 2]
