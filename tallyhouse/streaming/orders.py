"""Streaming jobs for current orders and deduplicated order line versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDER_HEADERS, ORDER_LINES
from tallyhouse.operators.joins import build_date_filter
from tallyhouse.streaming.runner import StreamJob
from tallyhouse.streaming.state import upsert_latest_records, read_latest_records


class CurrentOrders(StreamJob):
    """Maintain the latest version of every order."""

    feeds = (ORDER_HEADERS,)

    def take(self, batch_id: int, headers: DataFrame) -> None:
        upsert_latest_records(
            self.table("orders"), headers, ORDER_HEADERS, dated_by="ordered_at"
        )

    def read(self) -> DataFrame:
        return read_latest_records(self.table("orders"))


class LineVersions(StreamJob):
    """Maintain an append-only log of order line versions, deduplicated on content and update time.

    Each batch is deduplicated before the shuffle, so heavily duplicated rows cannot skew a single task. A duplicate
    has the same update time as its original, so only stored versions from the batch's update dates are compared.
    """

    feeds = (ORDER_LINES,)

    def take(self, batch_id: int, lines: DataFrame) -> None:
        table = self.table("versions")
        updated_on = F.col("updated_at").cast("date").alias("updated_on")
        versions_df = lines.select(
            *ORDER_LINES.content, ORDER_LINES.changed_at, updated_on
        ).distinct()
        if table.latest():
            existing_df = table.read().filter(
                F.isnull("updated_on")
                | build_date_filter(lines.select(updated_on), "updated_on")
            )
            join_condition = [
                versions_df[column].eqNullSafe(existing_df[column])
                for column in versions_df.columns
            ]
            versions_df = versions_df.join(existing_df, join_condition, "left_anti")
        table.append(versions_df)

    def read(self) -> DataFrame:
        return self.table("versions").read().drop("updated_on")
