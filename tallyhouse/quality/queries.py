"""Data quality checks, table tests and monitoring over the raw tables in a data directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import ORDER_HEADERS
from tallyhouse.models.catalog import Models, run_at_cutoffs
from tallyhouse.quality import audits, issues, profile, table_tests
from tallyhouse.session import create_local_df, new_work_folder
from tallyhouse.sources.raw import WEEKLY_CUTOFFS, RawTables
from tallyhouse.sources.table import Table


def dq_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full issue log, most severe first."""
    return issues.sort_by_severity(
        issues.compute_issues(Models.in_folder(spark, data_dir))
    )


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issue count for every check."""
    return _summarize_issues(Models.in_folder(spark, data_dir)).orderBy("list_position")


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate source records."""
    return issues.find(Models.in_folder(spark, data_dir), ["duplicate_record_received"])


def dq_missing_or_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows with a blank or unparseable value in a required column."""
    return issues.find(Models.in_folder(spark, data_dir), ["missing_or_invalid_value"])


def dq_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current order headers, order lines and inventory records whose totals don't match their components."""
    checks = [
        "order_total_mismatch",
        "line_total_mismatch",
        "inventory_available_mismatch",
    ]
    return issues.find(Models.in_folder(spark, data_dir), checks)


def dq_order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose header does not reconcile with their lines."""
    return issues.find(
        Models.in_folder(spark, data_dir),
        ["header_lines_mismatch", "header_subtotal_inconsistent"],
    )


def dq_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with no matching customer or product, and orders placed before their customer was created."""
    return issues.find(
        Models.in_folder(spark, data_dir),
        ["unknown_dimension_member", "order_before_customer_created"],
    )


def dq_informational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cancelled orders with a non-zero total, and customers or products deleted in the source."""
    return issues.find(
        Models.in_folder(spark, data_dir),
        ["cancelled_order_with_amount", "deleted_in_source"],
    )


def dq_received_vs_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and gold row counts for each feed."""
    return audits.received_vs_kept(Models.in_folder(spark, data_dir))


def dq_trace_to_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every order received more than once to its source files and rows."""
    return audits.trace_duplicate_orders(
        RawTables.in_folder(spark, data_dir)[ORDER_HEADERS]
    )


def dq_subtotal_convention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each discounted order's subtotal as gross, net or neither."""
    return audits.subtotal_conventions(Models.in_folder(spark, data_dir))


def acceptance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual control totals."""
    return Models.in_folder(spark, data_dir).computed_once_for(audits.acceptance)


def staging_not_null_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null tests on the staging models."""
    results_df = table_tests.run(
        Models.in_folder(spark, data_dir), table_tests.STAGING_NOT_NULL_TESTS
    )
    return results_df.select("model", "column_name", "severity", "failures", "status")


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loyalty tiers, statuses and currencies outside their accepted values."""
    return table_tests.find_unaccepted_values(Models.in_folder(spark, data_dir))


def model_key_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the unique and not-null tests on the keys of all models downstream of staging."""
    return _run_table_tests(spark, data_dir, table_tests.MODEL_KEY_TESTS).drop(
        "parent_model"
    )


def relationship_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the referential integrity tests."""
    results_df = _run_table_tests(spark, data_dir, table_tests.RELATIONSHIP_TESTS)
    return results_df.select(
        "model", "column_name", "parent_model", "severity", "failures", "status"
    )


def orphaned_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IDs and dates that fail the referential integrity tests, for requesting a backfill from the source."""
    return Models.in_folder(spark, data_dir).computed_once_for(
        table_tests.orphaned_references
    )


def broken_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SCD Type 2 histories without exactly one current version, or with an empty or inverted validity period."""
    return table_tests.find_invalid_histories(Models.in_folder(spark, data_dir))


def table_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checked row count and failure count of every table test, for diagnosing a failed model."""
    return _run_table_tests(spark, data_dir, table_tests.ALL_TESTS)


def build_verdicts(
    spark: SparkSession, data_dir: str, on_failure: Callable[[], None] | None = None
) -> DataFrame:
    """Run all table tests, log whether the build failed, and return the status of each model."""
    summary_df = table_tests.summarize_by_model(table_test_results(spark, data_dir))
    rows = table_tests.collect_and_log_summary(summary_df)
    if table_tests.has_errors(rows) and on_failure:
        on_failure()
    return create_local_df(spark, rows, summary_df.schema.toDDL())


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and blank counts, maximum length and an approximate distinct count for every source column."""
    return profile.profile_raw_tables(RawTables.in_folder(spark, data_dir))


def _summarize_issues(models: Models) -> DataFrame:
    return issues.compute_issues(models, issues.summary)


def _run_table_tests(
    spark: SparkSession, data_dir: str, tests: Sequence[table_tests.TableTest]
) -> DataFrame:
    return Models.in_folder(spark, data_dir).computed_once_for(
        partial(table_tests.run, tests=tests)
    )
