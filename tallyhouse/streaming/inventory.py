"""Stock totals per day and location from the stream of inventory counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import INVENTORY
from tallyhouse.operators.joins import build_date_filter
from tallyhouse.reports.inventory import stock_totals
from tallyhouse.streaming.runner import StreamJob
from tallyhouse.streaming.state import upsert_latest_records


class InventoryTotals(StreamJob):
    """Maintain stock totals per day and location.

    The latest count for each key is stored, clustered by date. Each batch rereads and re-aggregates only its own dates.
    """

    feeds = (INVENTORY,)

    def take(self, batch_id: int, batch_df: DataFrame) -> None:
        counts_table = self.table("counts")
        totals_table = self.table("totals")
        is_affected_date = (
            build_date_filter(batch_df, "snapshot_date")
            if totals_table.latest()
            else F.lit(True)
        )
        upsert_latest_records(
            counts_table,
            batch_df,
            INVENTORY,
            dated_by="snapshot_date",
            look_within=lambda _: is_affected_date,
        )

        recomputed_df = (
            counts_table.read()
            .filter(is_affected_date)
            .groupBy("snapshot_date", "location_id")
            .agg(*stock_totals())
        )
        totals_table.overwrite(
            recomputed_df.unionByName(totals_table.read().filter(~is_affected_date))
            if totals_table.latest()
            else recomputed_df
        )

    def read(self) -> DataFrame:
        return self.table("totals").read()
