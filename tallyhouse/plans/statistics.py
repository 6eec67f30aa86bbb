"""Build metrics: write counts, control totals, and the build that wrote each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS
from tallyhouse.functions.arithmetic import MONEY_TYPE, sum_money
from tallyhouse.functions.instants import timestamp_literal
from tallyhouse.functions.records import any_of, alias_columns
from tallyhouse.models.dimensions import CUSTOMER, PRODUCT, UNKNOWN_KEY
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.merge import INSERTED_AT, AUDIT_COLUMNS, UPDATED_AT
from tallyhouse.plans.build import Build
from tallyhouse.plans.views import WarehouseReader
from tallyhouse.plans.warehouse import (
    HISTORY_TABLES,
    INTERMEDIATE_TABLES,
    TABLE_KEYS,
    STAR_SCHEMA,
    Warehouse,
)
from tallyhouse.session import create_local_df

CONTROL_AMOUNT_COLUMNS = {
    "fct_order_lines": "net_amount",
    "fct_orders": "total_amount",
    "fct_inventory_snapshot": "on_hand_value_at_cost",
}
# The SQL expression summed as the control amount of each main view.
VIEW_AMOUNT_EXPRESSIONS = {
    **dict.fromkeys(
        [*(f"stg_{feed.entity}" for feed in FEEDS), *INTERMEDIATE_TABLES, "dq_issues"],
        "NULL",
    ),
    "rpt_daily_sales": "net_sales_amount",
    "rpt_inventory_position": "on_hand_value_at_cost",
    "dq_summary": "issue_count",
}


def get_write_counts(
    builds: Sequence[Build], tables: Sequence[str] = STAR_SCHEMA
) -> DataFrame:
    """Return the inserted, updated and total row counts per build (numbered from 1) and table.

    Rows are only ever deleted from history tables, so ``rows_deleted`` is included only if ``tables`` contains one.
    """
    delete_metrics = ["rows_deleted"] if HISTORY_TABLES.keys() & tables else []
    metrics = ("rows_inserted", "rows_updated", *delete_metrics, "row_count")
    rows = [
        (
            build_number,
            name,
            *(build.version(name).notes.get(metric, 0) for metric in metrics),
        )
        for build_number, build in enumerate(builds, 1)
        for name in tables
    ]
    schema = ", ".join(
        [
            "build_number int",
            "table_name string",
            *(f"{metric} bigint" for metric in metrics),
        ]
    )
    return create_local_df(builds[0].warehouse.spark, rows, schema)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Read each table from storage and return its row count, unknown-member row count and control amount."""

    def compute_table_totals(name: str) -> DataFrame:
        df = warehouse.read(name)
        is_unknown = any_of(
            F.col(key) == UNKNOWN_KEY
            for key in (CUSTOMER.key, PRODUCT.key)
            if key in df.columns
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(is_unknown).alias("unknown_count"),
            sum_money(_control_amount(name)).alias("control_amount"),
        )

    return union_all(map(compute_table_totals, STAR_SCHEMA))


def compute_storage_totals(warehouse: Warehouse) -> DataFrame:
    """Return ``compute_control_totals`` plus each table's active and unreferenced data file counts."""
    tables = {name: warehouse.table(name) for name in STAR_SCHEMA}
    file_counts = [
        (name, len(table.current().files), len(table.unreferenced_files()))
        for name, table in tables.items()
    ]
    file_counts_df = create_local_df(
        warehouse.spark,
        file_counts,
        "table_name string, file_count bigint, stale_file_count bigint",
    )
    return compute_control_totals(warehouse).join(file_counts_df, "table_name")


def compute_view_totals(reader: WarehouseReader) -> DataFrame:
    """Return the current row count and control amount of each main view, queried through ``reader``."""
    queries = (
        f"SELECT '{view}' AS view_name, count(*) AS row_count, sum(CAST({amount_expr} AS {MONEY_TYPE})) AS control_amount "
        f"FROM {view}"
        for view, amount_expr in VIEW_AMOUNT_EXPRESSIONS.items()
    )
    return reader.sql(" UNION ALL ".join(queries))


class StageLog:
    """Table or view totals for each stage of a job, collected eagerly because later stages modify the data."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._stages: list[DataFrame] = []

    def record(self, stage: str, totals_df: DataFrame) -> None:
        stage_df = totals_df.select(F.lit(stage).alias("stage"), "*")
        self._stages.append(
            self._spark.createDataFrame(stage_df.toArrow(), stage_df.schema)
        )

    def rows(self) -> DataFrame:
        return union_all(self._stages)


def summarize_business_changes(builds: Sequence[Build]) -> DataFrame:
    """Return the total, inserted and changed row counts and the control amount per run (numbered from 1) and table.

    A row counts as changed if any business column differs from the previous run. The table contents are compared
    directly, so this validates the merges independently of the counts they report.
    """
    run_table_pairs = [
        (run_number, name)
        for run_number in range(1, len(builds) + 1)
        for name in STAR_SCHEMA
    ]
    totals_df = (
        union_all(
            _compare_with_previous_run(builds, run_number, name)
            for run_number, name in run_table_pairs
        )
        .groupBy("run_number", "table_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_new").alias("rows_inserted"),
            F.count_if("is_changed").alias("rows_changed"),
            sum_money("amount").alias("control_amount"),
        )
    )
    spine_df = create_local_df(
        totals_df.sparkSession, run_table_pairs, "run_number int, table_name string"
    )
    return spine_df.join(totals_df, spine_df.columns, "left").fillna(
        0, ["row_count", "rows_inserted", "rows_changed"]
    )


def with_build_numbers(builds: Sequence[Build], name: str) -> DataFrame:
    """Read a table as of the last build, replacing its audit timestamps with the corresponding build numbers."""
    write_timestamps = F.array(
        *(
            timestamp_literal(build.version(name).notes["written_at"])
            for build in builds
        )
    )
    build_number_columns = {
        "inserted_build": F.array_position(write_timestamps, F.col(INSERTED_AT)).cast(
            "int"
        ),
        "updated_build": F.array_position(write_timestamps, F.col(UPDATED_AT)).cast(
            "int"
        ),
    }
    return builds[-1].read(name).withColumns(build_number_columns).drop(*AUDIT_COLUMNS)


def _compare_with_previous_run(
    builds: Sequence[Build], run_number: int, name: str
) -> DataFrame:
    """Flag a table's new and changed rows after a run. Files are immutable, so those in both runs skip the join."""
    table = builds[0].warehouse.table(name)
    current_version = builds[run_number - 1].version(name)
    common_columns = alias_columns(
        run_number=F.lit(run_number),
        table_name=F.lit(name),
        amount=_control_amount(name),
    )
    if run_number == 1:
        return table.read(current_version).select(
            *common_columns, *alias_columns(is_new=F.lit(True), is_changed=F.lit(False))
        )

    previous_version = builds[run_number - 2].version(name)
    added_files = current_version.files_except(previous_version.files)
    business_values = F.struct(
        *(
            column
            for column in current_version.struct.names
            if column not in TABLE_KEYS[name] and column[0] != "_"
        )
    )
    previous_df = table.read(
        current_version, previous_version.files_except(current_version.files)
    ).select(*TABLE_KEYS[name], business_values.alias("before"))
    joined_df = table.read(current_version, added_files).join(
        previous_df, list(TABLE_KEYS[name]), "left"
    )
    compared_df = joined_df.select(
        *common_columns,
        *alias_columns(
            is_new=F.isnull("before"), is_changed=F.col("before") != business_values
        ),
    )
    return compared_df.unionByName(
        table.read(current_version, current_version.files_except(added_files)).select(
            *common_columns
        ),
        allowMissingColumns=True,
    )


def _control_amount(name: str) -> Column:
    return (
        F.col(CONTROL_AMOUNT_COLUMNS[name])
        if name in CONTROL_AMOUNT_COLUMNS
        else F.lit(None)
    ).cast(MONEY_TYPE)
