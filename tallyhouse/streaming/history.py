"""SCD Type 2 history from a stream of snapshots that may be late, duplicated or split across batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.dimensions import CUSTOMER, PRODUCT, VersionedDimension
from tallyhouse.models.stored import StoredHistory
from tallyhouse.operators.history import add_overlapping_snapshots
from tallyhouse.streaming.runner import StreamJob


class StreamingHistory(StreamJob):
    """Maintain the SCD Type 2 history of ``dimension``.

    A late snapshot can split any version, so all typed snapshots are retained. Each batch rereads only the snapshots
    for its own IDs, from its earliest delivery date onward, and rewrites only the versions that change.
    """

    dimension: VersionedDimension

    def take(self, batch_id: int, batch_df: DataFrame) -> None:
        snapshots_table = self.table("snapshots")
        version = snapshots_table.latest()
        if version is None or version.notes["batch_id"] != batch_id:
            version = snapshots_table.append(batch_df, batch_id=batch_id)

        added_files = snapshots_table.files_added_by(version.number)
        new_df = snapshots_table.read(version, added_files)
        existing_df = snapshots_table.read(version, version.files_except(added_files))
        min_delivery_date = new_df.agg(F.min("delivery_date")).first()[0] or date.max
        self._history().take(
            add_overlapping_snapshots(
                new_df, existing_df, self.dimension.id, min_delivery_date
            )
        )

    def read(self) -> DataFrame:
        return self._history().read()

    def _history(self) -> StoredHistory:
        return StoredHistory(self.table("history"), self.dimension)


class CustomerHistory(StreamingHistory):
    """Maintain the SCD Type 2 history of customers."""

    dimension = CUSTOMER
    feeds = (CUSTOMER.feed,)


class ProductHistory(StreamingHistory):
    """Maintain the SCD Type 2 history of products."""

    dimension = PRODUCT
    feeds = (PRODUCT.feed,)
