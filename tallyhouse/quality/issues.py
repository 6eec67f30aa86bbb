"""The data quality issue log, with one row per record and failed check.

All checks on a model are evaluated in a single scan.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import (
    CUSTOMERS,
    FILE_NAME,
    INVENTORY,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCTS,
    ROW_NUMBER,
    Feed,
)
from tallyhouse.functions.records import (
    any_of,
    alias_columns,
    explode_non_null_structs,
    format_sql_template,
)
from tallyhouse.models.catalog import Models
from tallyhouse.models.current import inventory_id
from tallyhouse.models.dimensions import (
    CUSTOMER,
    PRODUCT,
    UNKNOWN_KEY,
    VersionedDimension,
)
from tallyhouse.operators.joins import broadcast_if_small, lookup_join, union_all
from tallyhouse.session import create_local_df, materialize
from tallyhouse.sources.files import ScratchFolder

SEVERITIES = ("error", "warn", "info")

# Severity and description of each check, in summary order.
CHECKS = {
    "inventory_available_mismatch": (
        "error",
        "The available stock is not what is on hand less what is reserved.",
    ),
    "line_total_mismatch": (
        "error",
        "A line's total does not follow from its quantity, price and discount.",
    ),
    "missing_or_invalid_value": (
        "error",
        "A delivered row lacks a readable value in a column that needs one.",
    ),
    "order_total_mismatch": (
        "error",
        "An order's total does not follow from the other amounts of its header.",
    ),
    "duplicate_record_received": (
        "warn",
        "The source sent a record again without changing it, or twice in a file.",
    ),
    "header_lines_mismatch": (
        "warn",
        "What a header charges for goods differs from what its lines add up to.",
    ),
    "header_subtotal_inconsistent": (
        "warn",
        "A subtotal is its lines' sum neither before nor after discounts.",
    ),
    "order_before_customer_created": (
        "warn",
        "An order is older than the account that placed it.",
    ),
    "unknown_dimension_member": (
        "warn",
        "No version of a fact's customer or product was in force at its time.",
    ),
    "cancelled_order_with_amount": (
        "info",
        "An order was cancelled but keeps a total, which sales leave out.",
    ),
    "deleted_in_source": (
        "info",
        "The newest snapshot no longer lists a customer or product.",
    ),
}
ERROR_CHECKS = tuple(
    name for name, (severity, _) in CHECKS.items() if severity == "error"
)

# Entity name used in the issue log for each feed.
_ENTITIES = {
    ORDER_HEADERS: "order_header",
    ORDER_LINES: "order_line",
    CUSTOMERS: "customer",
    PRODUCTS: "product",
    INVENTORY: "inventory",
}

# Source columns that must be non-null after parsing.
REQUIRED_COLUMNS = {
    ORDER_HEADERS: (
        "order_id",
        "customer_id",
        "order_ts",
        "status",
        "total",
        "updated_at",
    ),
    ORDER_LINES: (
        "line_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "line_total",
        "updated_at",
    ),
    INVENTORY: (
        "snapshot_date",
        "location_id",
        "product_id",
        "on_hand_qty",
        "reserved_qty",
        "available_qty",
    ),
}

_GROUPS_PER_TASK = 500_000


@dataclass(frozen=True)
class Rule:
    """A row-level check applied to one model.

    ``key`` and ``fails`` are SQL expressions; a row passes if ``fails`` is null. ``detail`` is a message template
    with SQL expressions in braces.
    """

    check: str
    model: str
    entity: str
    key: str
    fails: str
    detail: str


def _required_values_rule(feed: Feed) -> Rule:
    null_conditions = {field.source: f"{field.name} IS NULL" for field in feed.fields}
    invalid_columns_sql = ", ".join(
        f"if({null_conditions[column]}, '{column}', NULL)"
        for column in REQUIRED_COLUMNS[feed]
    )
    position_sql = f"concat({FILE_NAME}, '#', {ROW_NUMBER})"
    return Rule(
        "missing_or_invalid_value",
        model=f"stg_{feed.entity}",
        entity=_ENTITIES[feed],
        key=(
            position_sql
            if feed == INVENTORY
            else f"coalesce({feed.key[0]}, {position_sql})"
        ),
        fails=" OR ".join(null_conditions[column] for column in REQUIRED_COLUMNS[feed]),
        detail=f"blank or invalid: {{concat_ws(', ', {invalid_columns_sql})}}",
    )


def _unknown_member_rule(
    fact_name: str, entity: str, key: str, dimensions: Sequence[VersionedDimension]
) -> Rule:
    unknown_conditions = {dim: f"{dim.key} = '{UNKNOWN_KEY}'" for dim in dimensions}
    unmatched_sql = ", ".join(
        f"if({unknown_conditions[dim]}, '{dim.name} ' || coalesce({dim.id}, '<null>'), NULL)"
        for dim in dimensions
    )
    return Rule(
        "unknown_dimension_member",
        model=fact_name,
        entity=entity,
        key=key,
        fails=" OR ".join(unknown_conditions.values()),
        detail=f"no match for {{concat_ws(', ', {unmatched_sql})}}",
    )


def _deleted_in_source_rule(dimension: VersionedDimension) -> Rule:
    return Rule(
        "deleted_in_source",
        model=dimension.table_name,
        entity=dimension.name,
        key=dimension.id,
        fails="is_deleted_in_source",
        detail=f"missing from the latest {dimension.name} snapshot",
    )


_ORDER_TOTAL_SQL = "subtotal_amount - discount_amount + tax_amount + shipping_amount"
_LINE_TOTAL_SQL = "quantity * unit_price - line_discount_amount"
_AVAILABLE_QTY_SQL = "CAST(on_hand_qty AS decimal(20,0)) - reserved_qty"

# Downstream consumers match on the detail messages, so their wording must not change.
RULES = (
    *map(_required_values_rule, REQUIRED_COLUMNS),
    Rule(
        "order_total_mismatch",
        model="orders",
        entity="order_header",
        key="order_id",
        fails=f"total_amount <> {_ORDER_TOTAL_SQL}",
        detail=f"total {{total_amount}} <> subtotal - discount + tax + shipping = {{{_ORDER_TOTAL_SQL}}}",
    ),
    Rule(
        "line_total_mismatch",
        model="lines",
        entity="order_line",
        key="order_line_id",
        fails=f"line_total_amount <> {_LINE_TOTAL_SQL}",
        detail=f"line_total {{line_total_amount}} <> quantity * unit_price - line_discount = {{{_LINE_TOTAL_SQL}}}",
    ),
    Rule(
        "inventory_available_mismatch",
        model="counts",
        entity="inventory",
        key="inventory_snapshot_id",
        fails=f"available_qty <> {_AVAILABLE_QTY_SQL}",
        detail=f"available {{available_qty}} <> on_hand - reserved = {{{_AVAILABLE_QTY_SQL}}}",
    ),
    Rule(
        "header_lines_mismatch",
        model="order_totals",
        entity="order",
        key="order_id",
        fails="NOT is_reconciled",
        detail="subtotal - discount = {subtotal_amount - discount_amount} "
        "but lines net = {coalesce(string(lines_net_amount), 'no lines')}",
    ),
    Rule(
        "header_subtotal_inconsistent",
        model="order_totals",
        entity="order",
        key="order_id",
        fails="subtotal_amount NOT IN (lines_gross_amount, lines_net_amount)",
        detail="subtotal {subtotal_amount} matches neither lines gross {lines_gross_amount} nor lines net "
        "{lines_net_amount}; header discount {discount_amount} vs line discounts {lines_discount_amount}",
    ),
    _unknown_member_rule(
        "fct_order_lines", "order_line", "order_line_id", [CUSTOMER, PRODUCT]
    ),
    _unknown_member_rule(
        "fct_inventory_snapshot", "inventory", "inventory_snapshot_id", [PRODUCT]
    ),
    Rule(
        "order_before_customer_created",
        model="orders_with_signup",
        entity="order",
        key="order_id",
        fails="ordered_at < created_at",
        detail="ordered_at {substring_index(ordered_at, '.', 1)} is before customer {customer_id} "
        "created_at {substring_index(created_at, '.', 1)}",
    ),
    Rule(
        "cancelled_order_with_amount",
        model="placed_orders",
        entity="order",
        key="order_id",
        fails="order_status = 'CANCELLED' AND total_amount <> 0",
        detail="status CANCELLED but total {total_amount} retained; excluded from net sales",
    ),
    _deleted_in_source_rule(CUSTOMER),
    _deleted_in_source_rule(PRODUCT),
)


def find(
    models: Models, checks: Collection[str] = CHECKS, folder: str | None = None
) -> DataFrame:
    """Return the issues for ``checks``: ``check_name``, ``severity``, ``entity``, ``record_key`` and ``detail``.

    If ``folder`` is given, a first pass materializes the hashes of candidate duplicates there, so it must exist
    for as long as the result is read.
    """
    rules_by_model = defaultdict(list)
    for rule in RULES:
        if rule.check in checks:
            rules_by_model[rule.model].append(rule)
    issue_dfs = [
        _find_rule_violations(models[model], rules)
        for model, rules in rules_by_model.items()
    ]
    if "duplicate_record_received" in checks:
        for feed in (ORDER_HEADERS, ORDER_LINES):
            df = models.typed(feed)
            issue_dfs.append(
                _find_resent_duplicates(
                    _find_duplicate_candidates(df, feed, folder) if folder else df, feed
                )
            )
        issue_dfs += [
            _find_duplicates_in_file(models.typed(feed), feed)
            for feed in (CUSTOMERS, PRODUCTS, INVENTORY)
        ]
    return union_all(issue_dfs)


def compute_issues(
    models: Models,
    build_report: Callable[[DataFrame], DataFrame] = lambda issues: issues,
) -> DataFrame:
    """Eagerly compute all issues, or the report from ``build_report``, without recomputing expensive steps."""
    with ScratchFolder(models.spark) as scratch:
        return models.computed_once_for(
            lambda stored_models: build_report(find(stored_models, folder=scratch.path))
        )


def sort_by_severity(issues: DataFrame) -> DataFrame:
    """Sort by severity, check and record key. The partition ID lets the sort split a skewed key across partitions."""
    severity_rank = F.array_position(F.lit(list(SEVERITIES)), F.col("severity"))
    return issues.orderBy(
        severity_rank,
        "check_name",
        F.asc_nulls_last("record_key"),
        F.spark_partition_id(),
    )


def summary(issues: DataFrame) -> DataFrame:
    """Return the issue count for every check, including checks with no issues."""
    check_rows = [
        (position, name, *metadata)
        for position, (name, metadata) in enumerate(CHECKS.items(), 1)
    ]
    checks_df = create_local_df(
        issues.sparkSession,
        check_rows,
        "list_position int, check_name string, severity string, description string",
    )
    counts_df = issues.groupBy("check_name").agg(F.count("*").alias("issue_count"))
    summary_df = checks_df.join(counts_df, "check_name", "left").fillna(
        {"issue_count": 0}
    )
    return summary_df.select(*checks_df.columns, "issue_count").orderBy("list_position")


def _build_issue_columns(
    check_name: str, entity: str, key: Column, detail: str
) -> list[Column]:
    severity, _ = CHECKS[check_name]
    return alias_columns(
        check_name=F.lit(check_name),
        severity=F.lit(severity),
        entity=F.lit(entity),
        record_key=key,
        detail=format_sql_template(detail),
    )


def _find_rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    fail_conditions = [F.expr(rule.fails) for rule in rules]
    issue_columns = [
        _build_issue_columns(rule.check, rule.entity, F.expr(rule.key), rule.detail)
        for rule in rules
    ]
    failed_df = df.filter(any_of(fail_conditions))
    if len(rules) == 1:
        return failed_df.select(*issue_columns[0])
    return failed_df.select(
        explode_non_null_structs(
            F.when(condition, F.struct(*columns))
            for condition, columns in zip(fail_conditions, issue_columns)
        )
    )


def _find_duplicate_candidates(df: DataFrame, feed: Feed, folder: str) -> DataFrame:
    """Return a superset of the rows with a duplicate key and update time, to avoid sorting the rest by content."""
    hashed_df = df.withColumn("_sent", F.xxhash64(*feed.key, feed.changed_at))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_sent").count().filter("count > 1").select("_sent"), folder
    )
    return lookup_join(
        hashed_df,
        broadcast_if_small(duplicate_hashes_df, duplicate_hashes_df.count()),
        "_sent",
        "left_semi",
    ).drop("_sent")


def _find_resent_duplicates(df: DataFrame, feed: Feed) -> DataFrame:
    """Find rows with identical content and update time in an incremental feed, where a key alone may repeat.

    ``collect_set`` holds each file name only once, regardless of how many duplicates a record has.
    """
    counts_df = df.groupBy(*feed.content, feed.changed_at).agg(
        F.count("*").alias("copies"),
        F.array_join(F.sort_array(F.collect_set(FILE_NAME)), ", ").alias("files"),
    )
    return _build_duplicate_issues(
        counts_df, feed, "{copies} identical rows in {files}"
    )


def _find_duplicates_in_file(df: DataFrame, feed: Feed) -> DataFrame:
    """Find duplicate keys within a single file of a snapshot feed, where keys are expected to repeat daily.

    Keys and file names compress so well that a partition sized by shuffle bytes would hold ten million groups, so
    partitions are sized by row count instead. A key's duplicates come from one file and use the memory of one group.
    """
    keys_df = df.select(*feed.key, F.col(FILE_NAME).alias("file"))
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(keys_df.count() / _GROUPS_PER_TASK),
    )
    counts_df = (
        keys_df.repartition(num_partitions, *keys_df.columns)
        .groupBy(*keys_df.columns)
        .agg(F.count("*").alias("copies"))
    )
    return _build_duplicate_issues(counts_df, feed, "{copies} rows in {file}")


def _build_duplicate_issues(counts_df: DataFrame, feed: Feed, detail: str) -> DataFrame:
    key = inventory_id() if feed == INVENTORY else F.col(feed.key[0])
    return counts_df.filter("copies > 1").select(
        *_build_issue_columns("duplicate_record_received", _ENTITIES[feed], key, detail)
    )
