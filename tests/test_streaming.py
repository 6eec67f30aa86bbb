"""Streaming jobs must converge to the batch result regardless of batching, ordering, duplicates and restarts."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallyhouse.models import staging
from tallyhouse.sources.table import Table
from tallyhouse.streaming.history import CustomerHistory, ProductHistory
from tallyhouse.streaming.inventory import InventoryTotals
from tallyhouse.streaming.orders import CurrentOrders, LineVersions
from tallyhouse.streaming.sales import DailySales
from tests import made_up
from tests.support import NO_COALESCE_CONF, DuckDbReference, assert_same_rows, settings

JOBS = {
    "current_orders": CurrentOrders,
    "line_versions": LineVersions,
    "daily_sales_totals": DailySales,
    "inventory_totals": InventoryTotals,
    "customers_history": CustomerHistory,
    "products_history": ProductHistory,
}


class StreamJobHarness:
    """Writes a streaming job's input one file at a time and restarts the job on each run."""

    def __init__(self, spark, folder: Path, name: str):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.feeds = JOBS[name].feeds
        self.sent = {feed: [] for feed in self.feeds}
        for feed in self.feeds:
            (folder / f"in/{feed.raw_table}.parquet").mkdir(parents=True)

    def send(self, feed, rows):
        path = (
            self.folder / f"in/{feed.raw_table}.parquet/{len(self.sent[feed])}.parquet"
        )
        pq.write_table(made_up.raw_table(feed, rows), path)
        self.sent[feed] += rows

    def run(self):
        job = JOBS[self.name](self.spark, str(self.folder / "job"))
        job.follow(str(self.folder / "in"), files_per_batch=1).awaitTermination()
        assert_same_rows(
            job.read(),
            DuckDbReference(
                made_up.write_tables(self.folder / "sent", self.sent)
            ).result(self.name),
        )

    def forget_last_batch(self):
        """Delete the last checkpoint commit to simulate a crash between a micro-batch's writes and its commit."""
        commits_dir = self.folder / "job/checkpoint/commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
            *commits_dir.glob(f"{last_batch_id}.crc"),
        ):
            path.unlink(missing_ok=True)


def test_order_cancellation_reads_amounts_only_from_affected_file(
    spark, tmp_path, written_plans
):
    def build_batch(day: str, *rows_per_feed: list[dict]):
        for feed, rows in zip(DailySales.feeds, rows_per_feed):
            raw_table = made_up.raw_table(
                feed, made_up.delivery(feed, day, made_up.at(day), rows)
            )
            yield staging.typed(spark.createDataFrame(raw_table), feed)

    orders = [
        {"order_id": f"O{day}", "updated_at": f"2026-03-{day:02}"}
        for day in range(1, 29)
    ]
    headers = [
        order | {"order_ts": order["updated_at"], "status": "PAID"} for order in orders
    ]
    lines = [
        order | {"line_id": order["order_id"], "quantity": "2"} for order in orders
    ]
    job = DailySales(spark, str(tmp_path))
    with settings(spark, NO_COALESCE_CONF):
        job.take(0, *build_batch("2026-03-29", headers, lines))
    plans = written_plans(
        lambda: job.take(
            1, *build_batch("2026-03-30", [headers[0] | {"status": "CANCELLED"}], [])
        )
    )

    quantity_scans = " ".join(re.findall(r"FileScan .*ReadSchema: .*quantity", plans))
    scanned_files = set(re.findall(r"/lines/data/[^,\] ]*", quantity_scans))
    assert len(scanned_files) == 1 < len(job.table("lines").current().files)
    assert [row.units for row in job.read().orderBy("order_date").collect()] == [0] + [
        2
    ] * 27
