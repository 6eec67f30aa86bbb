"""Read access to the five raw tables for the models: source columns as unparsed strings, plus lineage columns."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import FILE_NAME, LOADED_AT, Feed
from tallyhouse.functions import parsing
from tallyhouse.functions.instants import (
    timestamp_literal,
    to_epoch_micros,
    to_utc_date,
    micros_to_utc_date,
)

# Default raw table cutoffs for jobs that replay past builds: two Mondays, at 00:00 UTC.
WEEKLY_CUTOFFS = (date(2025, 12, 22), date(2025, 12, 29))


@dataclass(frozen=True, order=True)
class DailyLoadStats:
    """Load statistics for a raw table on one UTC day. Undated deliveries are treated as ``date.max``."""

    day: date
    first_loaded_at: int
    last_loaded_at: int
    earliest_delivery: date
    latest_delivery: date


class RawTables:
    """Raw tables keyed by feed. Tables are opened lazily, so a job reads only the feeds it needs."""

    def __init__(self, spark: SparkSession, open_table: Callable[[Feed], DataFrame]):
        self.spark = spark
        self._open = open_table
        self._opened: dict[Feed, DataFrame] = {}
        self._load_days: dict[Feed, list[DailyLoadStats]] = {}

    @staticmethod
    def in_folder(spark: SparkSession, data_dir: str) -> RawTables:
        """Open tables stored as ``raw_<entity>.parquet``, each a single file or a directory read recursively."""
        return RawTables(spark, lambda feed: _read_folder(spark, data_dir, feed))

    def __getitem__(self, feed: Feed) -> DataFrame:
        if feed not in self._opened:
            self._opened[feed] = self._open(feed)
        return self._opened[feed]

    def loads(self, feed: Feed) -> DataFrame:
        """Return the distinct pairs of source file name and load timestamp."""
        return self[feed].select(FILE_NAME, LOADED_AT).distinct()

    def load_days(self, feed: Feed) -> list[DailyLoadStats]:
        """Return a table's daily load statistics in date order. The result is cached."""
        if feed not in self._load_days:
            loaded_at = F.unix_micros(LOADED_AT)
            delivery_date = F.coalesce(
                parsing.delivery_date(FILE_NAME), F.lit(date.max)
            )
            by_day = self.loads(feed).groupBy(to_utc_date(LOADED_AT))
            stats_df = by_day.agg(
                F.min(loaded_at),
                F.max(loaded_at),
                F.min(delivery_date),
                F.max(delivery_date),
            )
            self._load_days[feed] = sorted(
                DailyLoadStats(*row) for row in stats_df.collect()
            )
        return self._load_days[feed]

    def holding(self, feed: Feed, date_filter: Callable[[date], bool]) -> DataFrame:
        """Return at least the rows whose load date matches. Date-partitioned tables prune the other partitions."""
        return self[feed]

    def loaded_after(self, feed: Feed, high_water_mark: int | None) -> DataFrame:
        """Return the rows loaded strictly after a high-water mark."""
        return loaded_after(
            self.holding(
                feed,
                lambda day: high_water_mark is None
                or day >= micros_to_utc_date(high_water_mark),
            ),
            high_water_mark,
        )

    def last_loaded_at(self, feed: Feed) -> int | None:
        return max(
            (stats.last_loaded_at for stats in self.load_days(feed)), default=None
        )

    def loaded_before(self, cutoff: date | None) -> RawTables:
        """Return the tables as of 00:00 UTC on ``cutoff``, or the current tables if it is None."""
        return self if cutoff is None else _RawTablesAsOf(self, cutoff)


class _RawTablesAsOf(RawTables):
    def __init__(self, source_tables: RawTables, cutoff: date):
        super().__init__(
            source_tables.spark, lambda feed: self.holding(feed, lambda day: True)
        )
        self._later = source_tables
        self._cutoff = cutoff

    def load_days(self, feed: Feed) -> list[DailyLoadStats]:
        return [
            stats for stats in self._later.load_days(feed) if stats.day < self._cutoff
        ]

    def holding(self, feed: Feed, date_filter: Callable[[date], bool]) -> DataFrame:
        df = self._later.holding(
            feed, lambda day: day < self._cutoff and date_filter(day)
        )
        return df.filter(
            F.col(LOADED_AT) < timestamp_literal(to_epoch_micros(self._cutoff))
        )


def raw_path(data_dir: str, feed: Feed) -> str:
    return f"{data_dir}/{feed.raw_table}.parquet"


def is_partitioned_by_data_column(df: DataFrame) -> bool:
    """Return whether a table is partitioned by one of its own columns, whose values then exist only in the paths."""
    partition_pattern = re.compile(f"/(?:{'|'.join(df.columns)})=")
    return any(map(partition_pattern.search, df.inputFiles()))


def _read_folder(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    df = spark.read.schema(feed.raw_schema).parquet(
        raw_path(data_dir, feed), recursiveFileLookup=True
    )
    if is_partitioned_by_data_column(df):
        return (
            spark.read.schema(feed.raw_schema)
            .parquet(raw_path(data_dir, feed))
            .select(*df.columns)
        )
    return df


def loaded_after(df: DataFrame, high_water_mark: int | None) -> DataFrame:
    """Return the rows loaded strictly after a high-water mark. Predicate pushdown lets the scan skip older files."""
    return (
        df
        if high_water_mark is None
        else df.filter(F.col(LOADED_AT) > timestamp_literal(high_water_mark))
    )
