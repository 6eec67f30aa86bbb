"""Table-backed streaming state that holds the latest record for each key."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import Feed
from tallyhouse.models import current
from tallyhouse.operators.merge import AUDIT_COLUMNS, is_newer_by, upsert
from tallyhouse.sources.table import Table, TableVersion


def upsert_latest_records(
    table: Table, df: DataFrame, feed: Feed, dated_by: str, **options: Any
) -> TableVersion:
    """Upsert the typed rows that are newer than the stored row for their key. Replayed rows are a no-op.

    Rows are clustered by the date of the ``dated_by`` column. ``options`` are passed to ``upsert``.
    """
    cluster_date = F.col(dated_by).cast("date")
    return upsert(
        table,
        current.get_latest_records(df, feed),
        feed.key,
        is_newer_by(feed.recency),
        cluster_by=cluster_date,
        **options,
    )


def read_latest_records(table: Table) -> DataFrame:
    return table.read().drop(*AUDIT_COLUMNS)
