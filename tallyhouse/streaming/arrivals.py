"""Load files as they arrive in the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.feeds import FEEDS
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.sources.loading import RawZone
from tallyhouse.streaming.runner import read_path_stream, start


def load_arrivals(
    landing: LandingFolder,
    zone: RawZone,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Watch the landing folder and load each micro-batch of new files into the raw tables.

    The stream only discovers paths. Each table tracks the files it has loaded, so replaying a batch after a crash
    is idempotent, and a corrupt file that has since been removed is not retried.
    """
    entities = ",".join(feed.entity for feed in FEEDS)
    path_stream = read_path_stream(
        landing.spark, f"{landing.folder.path}/{{{entities}}}", "*"
    )

    def load_batch(batch_df: DataFrame, _: int) -> None:
        files_df = landing.described(batch_df)
        zone.load_files(
            {
                feed: files_df.filter(
                    F.col("landed_path").startswith(f"{feed.entity}/")
                )
                for feed in FEEDS
            }
        )

    return start(
        path_stream.writeStream.foreachBatch(load_batch), checkpoint, trigger_interval
    )
