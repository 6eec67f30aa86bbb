"""Column profiling for the raw tables, using one scan per table and constant memory per column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.raw import RawTables

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def profile_raw_tables(raw: RawTables) -> DataFrame:
    """Return exact row, null and blank counts, maximum length and an approximate distinct count per source column."""
    return union_all(_profile_feed(raw[feed], feed) for feed in FEEDS)


def _profile_feed(df: DataFrame, feed: Feed) -> DataFrame:
    stats_df = df.agg(
        F.array(*map(_build_column_stats, feed.source_columns)).alias("columns")
    )
    return stats_df.select(F.lit(feed.entity).alias("entity"), F.inline("columns"))


def _build_column_stats(name: str) -> Column:
    column = F.col(name)
    # HLL sketches ignore the empty string, which counts as a distinct value here.
    has_empty = (F.count_if(column == "") > 0).cast("int")
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(column.isNull()).alias("null_count"),
        F.count_if(F.trim(column) == "").alias("blank_count"),
        F.max(F.length(column)).alias("max_length"),
        (
            F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)) + has_empty
        ).alias("distinct_estimate"),
    )
