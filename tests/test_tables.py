"""Tests for versioned tables and merges: reader isolation and which files are rewritten."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.operators.merge import (
    AUDIT_COLUMNS,
    any_column_changed,
    replace_groups,
    upsert,
)
from tallyhouse.session import create_local_df, get_shared_folder
from tallyhouse.sources.table import Table
from tests.support import records, settings


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def collect_table_rows(table):
    return sorted(map(tuple, table.read().drop(*AUDIT_COLUMNS).collect()))


def test_reader_has_snapshot_isolation(spark, table):
    table.overwrite(spark.range(3))
    v1_df = table.read()
    table.overwrite(spark.range(5))
    assert (
        v1_df.count(),
        table.read().count(),
        table.read(table.version(1)).count(),
    ) == (3, 5, 3)
    assert set(table.unreferenced_files()) == set(table.version(1).files)


def test_failed_write_commits_nothing(spark, table):
    table.overwrite(spark.range(3))
    with pytest.raises(PySparkException):
        table.append(
            spark.range(0, 100, numPartitions=4).filter("assert_true(id < 99) IS NULL")
        )
    table.write_files(spark.range(7))
    assert collect_table_rows(table) == [(0,), (1,), (2,)]


def test_conflicting_commit_is_rejected(spark, table):
    base_version = table.overwrite(spark.range(1))
    table.annotate(base_version, writer="first")
    with pytest.raises(FileExistsError):
        table.annotate(base_version, writer="second")


def test_new_reader_finds_latest_and_labelled_versions(spark, table):
    version = table.overwrite(spark.range(1), label="first")
    for version_number in range(2, 20):
        version = table.annotate(version)
        reopened_table = Table(spark, table.folder.path)
        assert (
            reopened_table.latest().number,
            reopened_table.labelled("first").number,
        ) == (version_number, 1)
    assert table.labelled("never given") is None


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_upsert_preserves_inserted_at_and_unchanged_rows(spark, table):
    upsert(
        table,
        create_local_df(
            spark, [(1, "a"), (2, None), (3, "c"), (4, "d")], "id int, v string"
        ),
        ["id"],
    )
    source_df = create_local_df(
        spark, [(1, "a"), (2, None), (3, None), (5, "e")], "id int, v string"
    )
    metrics = upsert(table, source_df, ["id"], any_column_changed(["v"])).notes
    assert collect_table_rows(table) == [
        (1, "a"),
        (2, None),
        (3, None),
        (4, "d"),
        (5, "e"),
    ]
    assert (
        metrics["rows_inserted"],
        metrics["rows_updated"],
        metrics["row_count"],
    ) == (1, 1, 5)
    audit_timestamps = {
        row["id"]: (row["_inserted_at"], row["_updated_at"])
        for row in records(table.read())
    }
    t1 = audit_timestamps[1][0]
    t2 = audit_timestamps[5][0]
    assert t1 < t2
    assert audit_timestamps == {
        1: (t1, t1),
        2: (t1, t1),
        3: (t1, t2),
        4: (t1, t1),
        5: (t2, t2),
    }


def test_upsert_evolves_schema_and_keeps_target_only_columns(spark, table):
    upsert(
        table,
        create_local_df(spark, [(1, "a"), (2, "b")], "id int, old_only string"),
        ["id"],
    )
    upsert(
        table,
        create_local_df(spark, [(2, 20), (3, 30)], "id int, added int"),
        ["id"],
        any_column_changed(["added"]),
    )
    assert collect_table_rows(table) == [(1, "a", None), (2, "b", 20), (3, None, 30)]


def test_upsert_handles_empty_source(spark, table):
    empty_df = spark.range(5).filter("id < 0")
    for source_df, expected_count in (
        (empty_df, 0),
        (empty_df, 0),
        (spark.range(2), 2),
        (empty_df, 2),
    ):
        assert (
            upsert(table, source_df, ["id"], cluster_by=F.col("id")).notes["row_count"]
            == expected_count
            == table.read().count()
        )


def test_merge_rewrites_only_affected_files(spark, table):
    v1 = upsert(
        table, spark.range(0, 400, numPartitions=4).selectExpr("id", "0 AS v"), ["id"]
    )
    source_df = create_local_df(
        spark, [(5, 1), (150, 0), (1000, 1)], "id bigint, v int"
    )
    v2 = upsert(table, source_df, ["id"], any_column_changed(["v"]))
    assert len(v1.files) == 4 and len(v1.files.keys() & v2.files.keys()) == 3
    assert collect_table_rows(table) == [
        (row_id, int(row_id in (5, 1000))) for row_id in (*range(400), 1000)
    ]


def test_merge_passes_only_matched_or_duplicate_keys_to_collapse(spark, table):
    def sum_by_id(incoming_df, target_df):
        collapse_calls.append(
            [sorted(row.id for row in df.collect()) for df in (incoming_df, target_df)]
        )
        return incoming_df.groupBy("id").agg(F.sum("v").alias("v"))

    collapse_calls = []
    matched_ids = [0, 63, 64, 1023, 1024, 2500, 4999]
    upsert(
        table, spark.range(0, 5000, numPartitions=2).selectExpr("id", "1L AS v"), ["id"]
    )
    source_ids = [*matched_ids, *range(5000, 7000), 63, 6000, 6000]
    source_df = create_local_df(
        spark, [(row_id, 1) for row_id in source_ids], "id bigint, v bigint"
    )
    metrics = upsert(table, source_df, ["id"], summed=["v"], collapse=sum_by_id).notes
    assert collapse_calls == [
        [sorted([*matched_ids, 63, 6000, 6000, 6000]), matched_ids]
    ]
    assert (
        metrics["rows_inserted"],
        metrics["rows_updated"],
        metrics["row_count"],
    ) == (2000, 7, 7000)
    assert collect_table_rows(table) == sorted(
        Counter([*range(5000), *source_ids]).items()
    )


def test_merge_writes_unchanged_and_inserted_rows_without_shuffle(
    spark, table, written_plans
):
    def upsert_ids(ids_df):
        upsert(
            table, ids_df.selectExpr("id", "id % 7 AS v"), ["id"], cluster_by=F.col("v")
        )

    upsert_ids(spark.range(1000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        last_write_plan = written_plans(
            lambda: upsert_ids(spark.range(990, 2000))
        ).rpartition("== Physical Plan ==")[2]
    union_indent = len(re.search("(.*)Union", last_write_plan)[1])
    _, updated_plan, inserted_plan, unchanged_plan = re.split(
        rf"\n {{{union_indent}}}[:+]- ", last_write_plan
    )
    assert [
        "hashpartitioning" in branch
        for branch in (updated_plan, inserted_plan, unchanged_plan)
    ] == [True, False, False]


def test_replace_groups(spark, table):
    table.overwrite(
        create_local_df(
            spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4)], "g string, v int"
        ).repartition(3)
    )
    groups_df = create_local_df(spark, [("a",), ("c",), ("d",)], "g string")
    replace_groups(
        table,
        groups_df,
        create_local_df(spark, [("a", 9), ("d", 5)], "g string, v int"),
    )
    assert collect_table_rows(table) == [("a", 9), ("b", 3), ("d", 5)]


def test_merge_cleans_up_scratch_files_in_shared_folder(spark, table):
    for _ in range(2):
        upsert(table, spark.range(3), ["id"])
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert not list(Path(get_shared_folder(spark)).glob("_scratch-*"))
