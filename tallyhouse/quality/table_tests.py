"""Data quality tests for a build, and the resulting status of each model.

Tests are declarative. Regardless of how many run, each model is scanned once and its rows are counted per test and
tested value using map-side aggregation. Every test type can be evaluated from these counts, so there is no join
for a hot key to skew, and there are at most two shuffles.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.records import alias_columns, explode_non_null_structs
from tallyhouse.models.catalog import SOURCES, Models, upstream_of
from tallyhouse.models.dimensions import CUSTOMER, PRODUCT, VersionedDimension
from tallyhouse.operators.joins import union_all
from tallyhouse.session import create_local_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableTest:
    """A single-column test. ``accepted`` applies to 'accepted_values' tests and ``parent`` to 'relationships' tests."""

    kind: str
    model: str
    column: str
    severity: str = "error"
    accepted: tuple[str, ...] = ()
    parent: str | None = None

    @property
    def parent_column(self) -> str:
        return "date_day" if self.parent == "dim_date" else self.column

    @property
    def violation(self) -> str | None:
        """The SQL predicate that matches failing rows, or None if this is not a row-level test."""
        return {
            "not_null": f"{self.column} IS NULL",
            "accepted_values": f"{self.column} NOT IN ({', '.join(map(repr, self.accepted))})",
            "valid_period": "valid_to <= valid_from",
        }.get(self.kind)


def _not_null_tests(
    model: str, columns: str, severity: str = "error"
) -> list[TableTest]:
    return [
        TableTest("not_null", model, column, severity) for column in columns.split()
    ]


def _key(model: str, column: str) -> list[TableTest]:
    return [TableTest("unique", model, column), TableTest("not_null", model, column)]


def _relationship_test(
    model: str, column: str, parent: str, severity: str = "error"
) -> TableTest:
    return TableTest("relationships", model, column, severity, parent=parent)


# A row without its key or delivery date cannot be modelled. Other nulls and invalid source values are only warnings.
STAGING_NOT_NULL_TESTS = (
    *_not_null_tests("stg_customers", "customer_id delivery_date"),
    *_not_null_tests("stg_customers", "email is_active created_at updated_at", "warn"),
    *_not_null_tests("stg_products", "product_id delivery_date"),
    *_not_null_tests(
        "stg_products", "list_price unit_cost is_active updated_at", "warn"
    ),
    *_not_null_tests("stg_order_headers", "order_id delivery_date"),
    *_not_null_tests(
        "stg_order_headers", "customer_id total_amount ordered_at updated_at", "warn"
    ),
    *_not_null_tests("stg_order_lines", "order_line_id delivery_date"),
    *_not_null_tests(
        "stg_order_lines",
        "order_id product_id quantity unit_price line_total_amount updated_at",
        "warn",
    ),
    *_not_null_tests(
        "stg_inventory", "snapshot_date location_id product_id delivery_date"
    ),
    *_not_null_tests("stg_inventory", "on_hand_qty reserved_qty available_qty", "warn"),
)
ACCEPTED_VALUES_TESTS = (
    TableTest(
        "accepted_values",
        "stg_customers",
        "loyalty_tier",
        "warn",
        ("Bronze", "Silver", "Gold"),
    ),
    TableTest(
        "accepted_values",
        "stg_order_headers",
        "order_status",
        "warn",
        ("PAID", "CANCELLED"),
    ),
    TableTest(
        "accepted_values", "stg_order_headers", "currency_code", "warn", ("USD",)
    ),
)
MODEL_KEY_TESTS = (
    *_key("orders_current", "order_id"),
    *_key("order_lines_current", "order_line_id"),
    *_key("inventory_snapshots", "inventory_snapshot_id"),
    *_key("customers_history", "customer_version_id"),
    *_not_null_tests("customers_history", "customer_id valid_from"),
    *_key("products_history", "product_version_id"),
    *_not_null_tests("products_history", "product_id valid_from"),
    *_key("dim_customer", "customer_key"),
    *_not_null_tests("dim_customer", "customer_id"),
    *_key("dim_product", "product_key"),
    *_not_null_tests("dim_product", "product_id"),
    *_key("dim_location", "location_id"),
    *_key("dim_date", "date_day"),
    *_key("fct_orders", "order_id"),
    *_not_null_tests("fct_orders", "customer_key"),
    *_key("fct_order_lines", "order_line_id"),
    *_not_null_tests("fct_order_lines", "customer_key product_key"),
    *_key("fct_inventory_snapshot", "inventory_snapshot_id"),
    *_not_null_tests("fct_inventory_snapshot", "snapshot_date location_id product_key"),
)
RELATIONSHIP_TESTS = (
    _relationship_test("orders_current", "customer_id", "customers_history", "warn"),
    _relationship_test("order_lines_current", "order_id", "orders_current", "warn"),
    _relationship_test("order_lines_current", "product_id", "products_history", "warn"),
    _relationship_test("inventory_snapshots", "product_id", "products_history", "warn"),
    _relationship_test("fct_orders", "order_date", "dim_date"),
    _relationship_test("fct_orders", "customer_key", "dim_customer"),
    _relationship_test("fct_order_lines", "order_id", "fct_orders", "warn"),
    _relationship_test("fct_order_lines", "order_date", "dim_date"),
    _relationship_test("fct_order_lines", "customer_key", "dim_customer"),
    _relationship_test("fct_order_lines", "product_key", "dim_product"),
    _relationship_test("fct_inventory_snapshot", "snapshot_date", "dim_date"),
    _relationship_test("fct_inventory_snapshot", "location_id", "dim_location"),
    _relationship_test("fct_inventory_snapshot", "product_key", "dim_product"),
)
HISTORY_VERSION_TESTS = tuple(
    test
    for dimension in (CUSTOMER, PRODUCT)
    for test in (
        TableTest("has_one_current_version", dimension.history_name, dimension.id),
        TableTest("valid_period", dimension.history_name, "valid_from"),
    )
)
ALL_TESTS = (
    *STAGING_NOT_NULL_TESTS,
    *ACCEPTED_VALUES_TESTS,
    *MODEL_KEY_TESTS,
    *RELATIONSHIP_TESTS,
    *HISTORY_VERSION_TESTS,
)

# Models with the same rows but without the count columns, which no test reads.
_LIGHTWEIGHT_MODELS = {
    "orders_current": "orders",
    "order_lines_current": "lines",
    "inventory_snapshots": "counts",
}

_METRIC_COLUMNS = ("row_count", "failures")


class _CountSpec(NamedTuple):
    """SQL expressions that count one model's tested and marked rows per ``value``, for the test at index ``test``.

    A row is marked if it violates a row-level test, is a current version, or belongs to the parent model.
    """

    test: int
    value: str | None
    is_tested: str = "true"
    is_marked: str = "false"


def run(models: Models, tests: Sequence[TableTest] = ALL_TESTS) -> DataFrame:
    """Return one row per test with its row count, failure count and status ('pass', or its severity on failure)."""
    metrics = (
        _count_failures_by_value(models, tests)
        .groupBy("test")
        .agg(F.sum("tested").alias("row_count"), F.sum("failures").alias("failures"))
    )
    results = (
        _build_test_metadata(models.spark, tests)
        .join(metrics, "test", "left")
        .fillna(0, list(_METRIC_COLUMNS))
    )
    return _with_status(results.drop("test"))


def combine_partial_results(*results: DataFrame) -> DataFrame:
    """Combine test results computed on disjoint subsets of rows. Only valid for row-level tests."""
    partial_results = union_all(results)
    by_test = partial_results.groupBy(
        *partial_results.drop(*_METRIC_COLUMNS, "status").columns
    )
    return _with_status(
        by_test.agg(*(F.sum(metric).alias(metric) for metric in _METRIC_COLUMNS))
    )


def summarize_by_model(results: DataFrame) -> DataFrame:
    """Return each model's failing test counts by severity, worst status, and whether an upstream model has an error."""
    # Fan each result out to all downstream models, so one aggregation covers both own and upstream failures.
    lineage = [
        (model, target)
        for target in SOURCES
        for model in (target, *sorted(upstream_of(target)))
    ]
    propagated = results.join(
        create_local_df(results.sparkSession, lineage, "model string, judged string"),
        "model",
    )
    is_own_test = F.col("model") == F.col("judged")
    status = F.col("status")
    errors = F.count_if(is_own_test & (status == "error"))
    warnings = F.count_if(is_own_test & (status == "warn"))
    summary = propagated.groupBy("judged").agg(
        F.count_if(is_own_test).alias("test_count"),
        errors.alias("error_count"),
        warnings.alias("warn_count"),
        F.when(errors > 0, "error")
        .when(warnings > 0, "warn")
        .otherwise("pass")
        .alias("verdict"),
        F.bool_or(~is_own_test & (status == "error")).alias("is_blocked"),
    )
    return summary.withColumnRenamed("judged", "model")


def has_errors(summary_rows: Iterable[Row]) -> bool:
    """Return whether any model has an error, which fails the build."""
    return any(row.verdict == "error" for row in summary_rows)


def collect_and_log_summary(summary: DataFrame) -> list[Row]:
    """Collect the per-model summary, log each model's status, and log an error if the build failed."""
    rows = sorted(summary.collect(), key=lambda row: list(SOURCES).index(row.model))
    for row in rows:
        log.info(
            "%s: %s%s",
            row.model,
            row.verdict,
            ", blocked upstream" if row.is_blocked else "",
        )
    if has_errors(rows):
        log.error(
            "build failed: errors in %s",
            ", ".join(row.model for row in rows if row.verdict == "error"),
        )
    return rows


def orphaned_references(
    models: Models, tests: Sequence[TableTest] = RELATIONSHIP_TESTS
) -> DataFrame:
    """Return the foreign key values that fail 'relationships' tests, with their row counts."""
    orphans = (
        _count_failures_by_value(models, tests)
        .filter("failures > 0")
        .join(_build_test_metadata(models.spark, tests), "test")
    )
    return orphans.selectExpr(
        "model",
        "column_name",
        "parent_model",
        "value",
        "severity",
        "tested AS row_count",
    )


def find_unaccepted_values(
    models: Models, tests: Sequence[TableTest] = ACCEPTED_VALUES_TESTS
) -> DataFrame:
    """Return the values that fail 'accepted_values' tests, with their row counts."""

    def select_violations(test: TableTest) -> DataFrame:
        test_columns = alias_columns(
            model=F.lit(test.model), column_name=F.lit(test.column)
        )
        violation_columns = alias_columns(
            value=F.col(test.column), severity=F.lit(test.severity)
        )
        return (
            models[test.model]
            .filter(test.violation)
            .select(*test_columns, *violation_columns)
        )

    violations = union_all(map(select_violations, tests))
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("row_count"))


def find_invalid_histories(models: Models) -> DataFrame:
    """Return the ids without exactly one current version, and the versions where ``valid_to <= valid_from``."""
    return union_all(
        _find_history_violations(models[dim.history_name], dim)
        for dim in (CUSTOMER, PRODUCT)
    )


def _find_history_violations(
    history: DataFrame, dimension: VersionedDimension
) -> DataFrame:
    """Run both history tests in one pass. The window needs no extra shuffle and holds at most one version per day."""
    version_violation = F.struct(
        *alias_columns(
            test_name=F.lit("has_one_current_version"), record_key=F.col(dimension.id)
        )
    )
    period_violation = F.struct(
        *alias_columns(
            test_name=F.lit("valid_period"), record_key=F.col(dimension.version_id)
        )
    )
    violations = [
        F.when(F.expr("version_number = 1 AND current_count <> 1"), version_violation),
        F.when(F.expr("valid_to <= valid_from"), period_violation),
    ]
    is_period_test = F.col("test_name") == "valid_period"
    return (
        history.withColumn(
            "current_count",
            F.count_if("is_current").over(Window.partitionBy(dimension.id)),
        )
        .select(
            "current_count",
            "valid_from",
            "valid_to",
            explode_non_null_structs(violations),
        )
        .select(
            F.lit(dimension.history_name).alias("model"),
            "test_name",
            "record_key",
            F.lit("error").alias("severity"),
            F.when(~is_period_test, F.col("current_count")).alias("current_count"),
            F.when(is_period_test, F.col("valid_from")).alias("valid_from"),
            F.when(is_period_test, F.col("valid_to")).alias("valid_to"),
        )
    )


def _with_status(results: DataFrame) -> DataFrame:
    return results.withColumn(
        "status", F.when(F.col("failures") > 0, F.col("severity")).otherwise("pass")
    )


def _build_test_metadata(spark: SparkSession, tests: Sequence[TableTest]) -> DataFrame:
    return create_local_df(
        spark,
        [
            (index, test.model, test.column, test.kind, test.parent, test.severity)
            for index, test in enumerate(tests)
        ],
        "test int, model string, column_name string, test_name string, parent_model string, severity string",
    )


def _count_failures_by_value(models: Models, tests: Sequence[TableTest]) -> DataFrame:
    """Count ``tested`` rows and ``failures`` per test and value. Row-level tests have a single null value."""
    specs_by_model = defaultdict(list)
    for index, test in enumerate(tests):
        if test.violation:
            specs_by_model[test.model].append(
                _CountSpec(index, None, is_marked=test.violation)
            )
        elif test.kind == "has_one_current_version":
            specs_by_model[test.model].append(
                _CountSpec(index, test.column, is_marked="is_current")
            )
        else:
            specs_by_model[test.model].append(_CountSpec(index, test.column))
        if test.parent:
            specs_by_model[test.parent].append(
                _CountSpec(
                    index, test.parent_column, is_tested="false", is_marked="true"
                )
            )

    kind = F.lit([test.kind for test in tests])[F.col("test")]
    has_value = F.isnotnull("value")
    tested = F.col("tested")
    marked = F.col("marked")
    failures = (
        F.when(kind == "unique", (has_value & (tested > 1)).cast("int"))
        .when(
            kind == "relationships",
            F.when(has_value & (marked == 0), tested).otherwise(0),
        )
        .when(kind == "has_one_current_version", (marked != 1).cast("int"))
        .otherwise(marked)
    )
    return (
        union_all(
            _compute_counts(models[_LIGHTWEIGHT_MODELS.get(model, model)], specs)
            for model, specs in specs_by_model.items()
        )
        .groupBy("test", "value")
        .agg(F.sum(tested).alias("tested"), F.sum(marked).alias("marked"))
        .withColumn("failures", failures)
    )


def _compute_counts(df: DataFrame, specs: Sequence[_CountSpec]) -> DataFrame:
    """Return each row's contribution to each count, or the aggregated totals if no spec groups by value."""
    count_template = (
        "if({}, 1, 0)" if any(spec.value for spec in specs) else "count_if({})"
    )
    struct_exprs = (
        f"struct({spec.test} AS test, string({spec.value or 'NULL'}) AS value, "
        f"{count_template.format(spec.is_tested)} AS tested, {count_template.format(spec.is_marked)} AS marked)"
        for spec in specs
    )
    return df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
