"""Row numbering and sampling for large tables, without moving all rows to a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.steps import CheckpointWriter
from tallyhouse.session import create_local_df

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


def ranked(
    df: DataFrame, order_by: list[Column | str], checkpoints: CheckpointWriter
) -> DataFrame:
    """Add ``rank``, a consecutive zero-based row number in ``order_by`` order."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoints.store(
        sorted_df.withColumn("rank", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_range", F.shiftright("rank", _ROW_INDEX_BITS))

    partition_sizes = sorted(indexed_df.groupBy("_range").count().collect())
    start_ranks = accumulate((size for _, size in partition_sizes), initial=0)
    offsets = [
        (partition_id, start - (partition_id << _ROW_INDEX_BITS))
        for (partition_id, _), start in zip(partition_sizes, start_ranks)
    ]
    offsets_df = F.broadcast(
        create_local_df(df.sparkSession, offsets, "_range long, _shift long")
    )
    ranked_df = indexed_df.join(offsets_df, "_range").withColumn(
        "rank", F.col("rank") + F.col("_shift")
    )
    return ranked_df.drop("_range", "_shift")


def sample_by_hash(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample at most ``sample_size`` of ``total_rows`` rows by the hash of ``key``, independently of file layout."""
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(max(total_rows, 1)))
    return (
        df.filter(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, key)
        .limit(sample_size)
    )
