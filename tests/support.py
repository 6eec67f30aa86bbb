"""Helpers for comparing Spark results with reference SQL, and a naive reference implementation of the merge rules."""

from __future__ import annotations

import csv
import io
import threading
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import crosscheck
from tallyhouse.feeds import FEEDS, FILE_NAME, LINEAGE_COLUMNS, Feed
from tallyhouse.plans.warehouse import DIMENSIONS, FACTS, TABLE_KEYS
from tests import made_up

# Disable AQE partition coalescing so that even small inputs are spread over several tasks and files.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_row_multiset(table: pa.Table) -> Counter:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names and order match, and that rows match in any order, including duplicates."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    extra = to_row_multiset(actual) - to_row_multiset(expected)
    missing = to_row_multiset(expected) - to_row_multiset(actual)
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:3]}, lacking {list(missing)[:3]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def losing_executors(spark, after_seconds: list[float]) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output after each delay, forcing stage retries."""
    spark_env = spark.sparkContext._jsc.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    remove_shuffle_outputs = spark_env.mapOutputTracker().removeOutputsOnHost
    timers = [
        threading.Timer(seconds, remove_shuffle_outputs, [host])
        for seconds in after_seconds
    ]
    for timer in timers:
        timer.start()
    try:
        yield
    finally:
        for timer in timers:
            timer.cancel()


class DuckDbReference:
    """Runs reference SQL in DuckDB against the Parquet tables in a data folder."""

    def __init__(self, folder: str):
        self.db = duckdb.connect()
        self.db.execute("SET TimeZone = 'UTC'")
        self.db.execute(
            f"CREATE VIEW delivery_lines AS FROM '{folder}/delivery_lines.parquet'"
        )
        for feed in FEEDS:
            self.db.execute(
                f"CREATE TABLE all_{feed.entity} AS FROM '{folder}/{feed.raw_table}.parquet'"
            )
        self.see_rows_before(None)

    def see_rows_before(self, cutoff: date | None) -> None:
        for feed in FEEDS:
            where_clause = (
                f"WHERE _loaded_at < TIMESTAMPTZ '{cutoff}'" if cutoff else ""
            )
            self.db.execute(
                f"CREATE OR REPLACE VIEW {feed.raw_table} AS FROM all_{feed.entity} {where_clause}"
            )

    def sql(self, statement: str) -> pa.Table:
        return pa.table(self.db.sql(statement))

    def rows(self, statement: str) -> list[tuple]:
        return self.db.sql(statement).fetchall()

    def result(self, name: str) -> pa.Table:
        return self.sql(crosscheck.statement(name))

    def keep(self, name: str, table: str | None = None) -> None:
        """Materialize the named reference query as a table."""
        self.db.execute(
            f"CREATE OR REPLACE TABLE {table or name} AS {crosscheck.statement(name)}"
        )

    def load_uploads(self) -> None:
        """Append the records from new uploads to the raw tables, with a load timestamp in the year 2100."""
        for feed in FEEDS:
            self.db.from_arrow(
                made_up.raw_table(feed, self._rows_to_load(feed))
            ).insert_into(f"all_{feed.entity}")

    def _rows_to_load(self, feed: Feed) -> list[dict]:
        files = self.rows(
            f"""SELECT '{feed.entity}/' || file_name || '.gz' AS path,
                string_agg(line_text, chr(10) ORDER BY line_number)
            FROM delivery_lines
            WHERE file_name LIKE '{feed.entity}_%.csv' AND path NOT IN (SELECT {FILE_NAME} FROM {feed.raw_table})
            GROUP BY file_name, uploaded_at QUALIFY uploaded_at = min(uploaded_at) OVER (PARTITION BY file_name)"""
        )
        rows = []
        for path, text in files:
            header, *data_records = filter(
                None, csv.reader(io.StringIO(text, newline=""))
            )
            for row_number, record in enumerate(data_records, 1):
                lineage = zip(
                    LINEAGE_COLUMNS, (path, row_number, made_up.at("2100-01-01"))
                )
                rows.append(dict([*zip(map(str.lower, header), record), *lineage]))
        return rows


class ReferenceWarehouse(DuckDbReference):
    """Reference warehouse that recomputes each table from all visible rows per build, then picks the rows to upsert."""

    def __init__(self, folder: str):
        super().__init__(folder)
        self.builds = 0
        self.counts: list[tuple[int, str, int, int, int]] = []

    def build(
        self, cutoff: date | None = None, tables: Iterable[str] = (*DIMENSIONS, *FACTS)
    ) -> None:
        self.builds += 1
        self.see_rows_before(cutoff)
        for table_name in tables:
            derived_sql = crosscheck.statement(
                table_name, stored=DIMENSIONS if table_name in FACTS else ()
            )
            self.db.execute(f"CREATE OR REPLACE TABLE derived AS {derived_sql}")
            audit_columns_sql = f"SELECT *, {self.builds} AS inserted_build, {self.builds} AS updated_build FROM derived"
            self.db.execute(
                f"CREATE TABLE IF NOT EXISTS {table_name} AS {audit_columns_sql} LIMIT 0"
            )
            self._merge(table_name)
            self.db.execute(
                f"CREATE TABLE {table_name}_{self.builds} AS FROM {table_name}"
            )

    def control_totals(self, table_name: str, build_number: int) -> tuple:
        """Return (table name, row count, unknown-member row count, main amount total) as of the given build."""
        columns = self.sql(f"FROM {table_name} LIMIT 0").column_names
        has_unknown_key = (
            " OR ".join(
                f"{key} = 'UNKNOWN~0'" for key in columns if key.endswith("_key")
            )
            or "false"
        )
        (amount_column,) = {
            "net_amount",
            "total_amount",
            "on_hand_value_at_cost",
        } & set(columns) or {"NULL"}
        return (
            table_name,
            *self.rows(
                f"SELECT count(*), count(*) FILTER ({has_unknown_key}), sum({amount_column}) FROM {table_name}_{build_number}"
            )[0],
        )

    def _merge(self, table_name: str) -> None:
        columns = self.sql("FROM derived LIMIT 0").column_names
        if table_name in FACTS:
            has_unknown_key = " OR ".join(
                f"s.{column} = 'UNKNOWN~0'"
                for column in columns
                if column.endswith("_key")
            )
            watermark = f"(SELECT max(_source_loaded_at) FROM {table_name})"
            upsert_condition = f"{watermark} IS NULL OR d._source_loaded_at > {watermark} OR {has_unknown_key}"
        else:
            upsert_condition = " OR ".join(
                f"d.{column} IS DISTINCT FROM s.{column}" for column in columns
            )
        merge_keys = ", ".join(TABLE_KEYS[table_name])
        self.db.execute(
            "CREATE OR REPLACE TABLE written AS "
            f"SELECT d.*, ifnull(s.inserted_build, {self.builds}) AS inserted_build, "
            f"{self.builds} AS updated_build FROM derived d LEFT JOIN {table_name} s USING ({merge_keys}) WHERE {upsert_condition}"
        )
        merged_sql = f"FROM {table_name} ANTI JOIN written USING ({merge_keys}) UNION ALL FROM written"
        self.db.execute(f"CREATE OR REPLACE TABLE {table_name} AS {merged_sql}")
        inserted_count = f"count(*) FILTER (inserted_build = {self.builds})"
        upserted_count = f"count(*) FILTER (updated_build = {self.builds})"
        (counts,) = self.rows(
            f"SELECT {inserted_count}, {upserted_count} - {inserted_count}, count(*) FROM {table_name}"
        )
        self.counts.append((self.builds, table_name, *counts))
