"""Load landed files into the append-only raw tables. Loads are atomic, and each file is loaded exactly once.

Each table is partitioned by UTC load date and tracks the names of its loaded files in a Parquet ledger.
The data and the ledger are published in the same commit, so a failure cannot leave a file loaded but unrecorded,
or recorded but not loaded.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.feeds import FEEDS, FILE_NAME, LOADED_AT, ROW_NUMBER, Feed
from tallyhouse.functions.instants import (
    timestamp_literal,
    monotonic_now_micros,
    to_utc_date,
)
from tallyhouse.parallel import parallel_map, run_concurrently
from tallyhouse.session import create_local_df
from tallyhouse.sources.csv_files import read_records
from tallyhouse.sources.files import ScratchFolder
from tallyhouse.sources.landing import LandingFolder, decoded, read_uploads
from tallyhouse.sources.raw import RawTables, is_partitioned_by_data_column
from tallyhouse.sources.table import Table, TableVersion

log = logging.getLogger(__name__)

LOAD_DATE = "load_date"
_DATE_PARTITION_PATTERN = re.compile(
    rf"/{LOAD_DATE}=(\d{{4}}-\d\d-\d\d)/write=\w+/[^/]+$"
)


class LoadAborted(Exception):
    """Raised when a load fails. No rows are added to the table and no files are recorded in its ledger."""


@dataclass(frozen=True)
class LoadResult:
    """The result of one load into a raw table: the landed paths that were loaded and their rows as stored."""

    files: list[str]
    rows: DataFrame


class RawZone:
    """The raw tables under one directory. The ``before_publish`` hook runs after a load is written and can abort it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        before_publish: Callable[[LoadResult], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._before_publish = before_publish
        self._tables = {
            feed: Table(spark, f"{path}/{feed.raw_table}") for feed in FEEDS
        }

    def table(self, feed: Feed) -> Table:
        return self._tables[feed]

    def tables(self) -> RawTables:
        """Return a snapshot of the tables, using each feed's declared schema. Tables never loaded are empty."""
        return _RawZoneSnapshot(self, {feed: self._latest(feed) for feed in FEEDS})

    def added_by(self, feed: Feed, versions: Iterable[int]) -> DataFrame:
        """Return the rows added by the given table versions."""
        table = self._tables[feed]
        return table.read(
            _empty_version(feed), set().union(*map(table.files_added_by, versions))
        )

    def last_loaded_at(self) -> int | None:
        """Return the latest load timestamp across all tables, in epoch microseconds."""
        load_times = [
            version.notes["last_loaded_at"]
            for table in self._tables.values()
            if (version := table.latest())
        ]
        return max(
            (loaded_at for loaded_at in load_times if loaded_at is not None),
            default=None,
        )

    def adopt(
        self, source_dir: str, feeds: Iterable[Feed] = FEEDS, move: bool = False
    ) -> None:
        """Initialize each missing table from ``raw_<entity>.parquet`` in ``source_dir``; existing tables are unchanged.

        The table is a shallow clone: the source files are never modified and must not be deleted. If ``move`` is set,
        or the source is partitioned by a data column, the rows are instead rewritten, partitioned by load date.
        """
        source_tables = RawTables.in_folder(self.spark, source_dir)
        missing_feeds = [feed for feed in feeds if self._tables[feed].latest() is None]
        parallel_map(
            self.spark,
            lambda feed: self._adopt(feed, source_tables[feed], move),
            missing_feeds,
        )

    def append(self, feed: Feed, df: DataFrame) -> None:
        """Append rows loaded elsewhere, preserving their lineage columns. They must be newer than the stored rows."""
        self._register(
            feed,
            df,
            lambda: self._write(feed, _partition_by_load_date(_with_load_date(df))),
        )

    def load(
        self, landing: LandingFolder, feeds: Iterable[Feed] = FEEDS
    ) -> dict[Feed, LoadResult]:
        """Load each feed's landed files that have not been loaded yet."""
        return self.load_files({feed: landing.files(feed.entity) for feed in feeds})

    def load_files(
        self, files_by_feed: Mapping[Feed, DataFrame]
    ) -> dict[Feed, LoadResult]:
        """Load the new files in the given landing folder listings. Each table succeeds or fails independently.

        All rows share one ``_loaded_at``, later than any already in the zone. Incremental builds rely on this.
        """
        loaded_at = monotonic_now_micros(self.last_loaded_at())
        results = parallel_map(
            self.spark,
            lambda feed: self._load(feed, files_by_feed[feed], loaded_at),
            files_by_feed,
        )
        return dict(zip(files_by_feed, results))

    def attempt(self, landing: LandingFolder, feed: Feed) -> DataFrame:
        """Try to load one feed and return a single-row summary of the table as readers see it afterwards.

        The ``outcome`` is 'loaded', 'nothing_new' or 'failed'; the cause of a failure is logged. ``files_added``,
        ``rows_added`` and ``table_rows`` are computed from the table itself.
        """
        high_water_mark = self.last_loaded_at()
        is_added = (
            F.lit(True)
            if high_water_mark is None
            else F.col(LOADED_AT) > timestamp_literal(high_water_mark)
        )
        try:
            self.load(landing, [feed])
            outcome = F.when(F.count_if(is_added) > 0, "loaded").otherwise(
                "nothing_new"
            )
        except LoadAborted as error:
            log.error("%s", error)
            outcome = F.lit("failed")
        return self.tables()[feed].agg(
            outcome.alias("outcome"),
            F.count_distinct(F.when(is_added, F.col(FILE_NAME))).alias("files_added"),
            F.count_if(is_added).alias("rows_added"),
            F.count("*").alias("table_rows"),
        )

    def _latest(self, feed: Feed) -> TableVersion:
        return self._tables[feed].latest() or _empty_version(feed)

    def _load(self, feed: Feed, landed_df: DataFrame, loaded_at: int) -> LoadResult:
        table = self._tables[feed]
        base = self._latest(feed)
        pending_df = landed_df.join(
            _read_ledger(self.spark, base),
            F.col("landed_path") == F.col(FILE_NAME),
            "left_anti",
        )
        new_files = dict(pending_df.select("landed_path", "path").collect())
        if not new_files:
            return LoadResult([], table.read(base, []))

        loaded_at_col = timestamp_literal(loaded_at).alias(LOADED_AT)
        file_name_col = LandingFolder.landed_path(decoded(F.col("file"))).alias(
            FILE_NAME
        )
        try:
            with ScratchFolder(self.spark) as scratch:
                records_df = read_records(
                    self.spark, new_files.values(), feed.source_columns, scratch.path
                )
                raw_df = records_df.select(
                    *feed.source_columns,
                    file_name_col,
                    F.col("number").alias(ROW_NUMBER),
                    loaded_at_col,
                )
                added_files = self._write(feed, _with_load_date(raw_df))
        except (PySparkException, Py4JJavaError) as error:
            raise LoadAborted(
                f"none of {len(new_files)} files was loaded into {feed.raw_table}: {error}"
            ) from error

        result = LoadResult(
            sorted(new_files), table.read(_empty_version(feed), added_files)
        )
        if self._before_publish:
            self._before_publish(result)
        ledger_df = create_local_df(
            self.spark, [(file,) for file in new_files], f"{FILE_NAME} string"
        ).select("*", loaded_at_col)
        self._publish(
            feed, base, added_files, table.write_aside(ledger_df.coalesce(1)), loaded_at
        )
        return result

    def _adopt(self, feed: Feed, df: DataFrame, move: bool) -> None:
        if move or is_partitioned_by_data_column(df):
            self.append(feed, df)
        else:
            # Record shared files with size 0, since they use none of this table's storage.
            self._register(
                feed, df, lambda: dict.fromkeys(map(unquote, df.inputFiles()), 0)
            )

    def _register(
        self, feed: Feed, df: DataFrame, get_data_files: Callable[[], dict[str, int]]
    ) -> None:
        base = self._latest(feed)

        def write_ledger() -> tuple[str, int | None]:
            ledger_df = df.select(FILE_NAME, LOADED_AT).distinct()
            ledger_path = self._tables[feed].write_aside(ledger_df)
            max_loaded_at = F.greatest(
                F.unix_micros(F.max(LOADED_AT)), F.lit(base.notes["last_loaded_at"])
            )
            return (
                ledger_path,
                self.spark.read.schema(ledger_df.schema)
                .parquet(ledger_path)
                .agg(max_loaded_at)
                .first()[0],
            )

        data_files, ledger_info = run_concurrently(
            self.spark, get_data_files, write_ledger
        )
        self._publish(feed, base, data_files, *ledger_info)

    def _write(self, feed: Feed, df: DataFrame) -> dict[str, int]:
        return self._tables[feed].write_files(df, folder_by=LOAD_DATE)

    def _publish(
        self,
        feed: Feed,
        base: TableVersion,
        added_files: dict[str, int],
        ledger_path: str,
        loaded_at: int | None,
    ) -> None:
        metadata = {
            "ledger": [*base.notes["ledger"], ledger_path],
            "last_loaded_at": loaded_at,
        }
        self._tables[feed].publish(
            base, _empty_version(feed).struct, base.files | added_files, **metadata
        )


class _RawZoneSnapshot(RawTables):
    """A zone with each table pinned to one version. Load history comes from the ledgers, without scanning the data."""

    def __init__(self, zone: RawZone, versions: Mapping[Feed, TableVersion]):
        super().__init__(zone.spark, lambda feed: self.holding(feed, lambda day: True))
        self._zone = zone
        self._versions = versions

    def loads(self, feed: Feed) -> DataFrame:
        return _read_ledger(self.spark, self._versions[feed])

    def holding(self, feed: Feed, date_filter: Callable[[date], bool]) -> DataFrame:
        partition_matches = {
            path: _DATE_PARTITION_PATTERN.search(path)
            for path in self._versions[feed].files
        }
        files = [
            path
            for path, match in partition_matches.items()
            if not match or date_filter(date.fromisoformat(match[1]))
        ]
        return self._zone.table(feed).read(_empty_version(feed), files)


def prepare_load(
    spark: SparkSession, path: str, data_dir: str, feed: Feed
) -> tuple[LandingFolder, RawZone]:
    """Land one feed's uploads from ``data_dir`` and clone its raw table, both under ``path``."""
    landing = LandingFolder(spark, f"{path}/landing")
    zone = RawZone(spark, f"{path}/raw")
    uploads_df = read_uploads(spark, data_dir).filter(
        F.col("file_name").startswith(f"{feed.entity}_")
    )
    run_concurrently(
        spark, lambda: landing.land(uploads_df), lambda: zone.adopt(data_dir, [feed])
    )
    return landing, zone


def _with_load_date(df: DataFrame) -> DataFrame:
    return df.withColumn(LOAD_DATE, to_utc_date(LOADED_AT))


def _partition_by_load_date(df: DataFrame) -> DataFrame:
    """Rebalance by load date only if the write would produce many small files. Each task writes one file per date."""
    task_dates_df = df.select(
        F.spark_partition_id().alias("task"), LOAD_DATE
    ).distinct()
    (needs_rebalance,) = task_dates_df.selectExpr(
        f"count(*) > 2 * (count(DISTINCT task) + count(DISTINCT {LOAD_DATE}))"
    ).first()
    return df.hint("rebalance", LOAD_DATE) if needs_rebalance else df


def _read_ledger(spark: SparkSession, version: TableVersion) -> DataFrame:
    return spark.read.schema(f"{FILE_NAME} string, {LOADED_AT} timestamp").parquet(
        *version.notes["ledger"]
    )


def _empty_version(feed: Feed) -> TableVersion:
    return TableVersion(
        0,
        DataType.fromDDL(feed.raw_schema).jsonValue(),
        notes={"ledger": [], "last_loaded_at": None},
    )
