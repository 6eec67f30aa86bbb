"""Stream readers for the raw tables, and the base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.feeds import Feed
from tallyhouse.models import current, staging
from tallyhouse.sources.loading import RawZone
from tallyhouse.sources.raw import RawTables, is_partitioned_by_data_column, raw_path
from tallyhouse.sources.table import Table

FILES_PER_BATCH = 2000

# The file source ignores files much older than its newest file. A very large maxFileAge effectively disables this.
_MAX_FILE_AGE = "36500d"


def read_raw_stream(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the existing and new files of ``raw_<entity>.parquet`` in ``data_dir``, including subdirectories."""
    static_df = RawTables.in_folder(spark, data_dir)[feed]
    reader = spark.readStream.schema(feed.raw_schema)
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    if is_partitioned_by_data_column(static_df):
        path = raw_path(data_dir, feed)
        partitioned_schema = spark.read.schema(feed.raw_schema).parquet(path).schema
        return reader.schema(partitioned_schema).parquet(path).select(static_df.columns)
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(
        f"{data_dir}/{{{feed.raw_table}.parquet}}", recursiveFileLookup=True
    )


def read_path_stream(spark: SparkSession, dir_glob: str, file_glob: str) -> DataFrame:
    """Stream the ``path`` of each file matching ``file_glob`` under ``dir_glob``, without opening the files."""
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            pathGlobFilter=file_glob, recursiveFileLookup=True, ignoreMissingFiles=True
        )
        .options(maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge=_MAX_FILE_AGE)
        .load(dir_glob)
        .select("path")
    )


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval``, or by default processes the available data and stops."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


class StreamJob(ABC):
    """Base class for jobs that maintain a result from the raw streams of ``feeds``.

    The checkpoint and tables are stored under ``path``. Late data is always accepted, so state grows with the data.
    It is therefore kept in tables, which any number of executors can read, rather than in a state store, whose
    partition count is fixed on the first run.
    """

    feeds: tuple[Feed, ...]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def take(self, batch_id: int, *batch_dfs: DataFrame) -> None:
        """Process a micro-batch: one DataFrame per feed, of typed rows with non-null keys. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last processed batch."""

    def follow(
        self,
        data_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start streaming from the raw tables in ``data_dir``, resuming from the checkpoint if there is one."""
        streams = (
            read_raw_stream(self.spark, data_dir, feed, files_per_batch).withColumn(
                "_feed", F.lit(feed.entity)
            )
            for feed in self.feeds
        )
        combined_stream = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            streams,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._take_raw(
                batch_id, lambda feed: batch_df.filter(F.col("_feed") == feed.entity)
            )

        return start(
            combined_stream.writeStream.foreachBatch(process_batch),
            f"{self.path}/checkpoint",
            trigger_interval,
        )

    def follow_loads(
        self, zone: RawZone, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Like ``follow``, but for the tables in ``zone``. Streams their commit logs, so failed loads are never read."""
        table_names = ",".join(feed.raw_table for feed in self.feeds)
        commit_stream = read_path_stream(
            self.spark, f"{zone.path}/{{{table_names}}}/commits", "*.json"
        )

        def process_commits(batch_df: DataFrame, batch_id: int) -> None:
            versions_by_table = {feed.raw_table: [] for feed in self.feeds}
            for commit_path in (PurePosixPath(path) for (path,) in batch_df.collect()):
                versions_by_table[commit_path.parts[-3]].append(int(commit_path.stem))
            self._take_raw(
                batch_id,
                lambda feed: zone.added_by(feed, versions_by_table[feed.raw_table]),
            )

        return start(
            commit_stream.writeStream.foreachBatch(process_commits),
            f"{self.path}/checkpoint",
            trigger_interval,
        )

    def catch_up(self, data_dir: str) -> DataFrame:
        """Process all available data in the raw tables in ``data_dir`` and return the result."""
        self.follow(data_dir).awaitTermination()
        return self.read()

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def _take_raw(self, batch_id: int, get_raw_df: Callable[[Feed], DataFrame]) -> None:
        self.take(
            batch_id,
            *(
                current.drop_null_keys(staging.typed(get_raw_df(feed), feed), feed)
                for feed in self.feeds
            ),
        )
