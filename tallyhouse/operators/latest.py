"""Deduplicate to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.records import alias_columns


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], recency: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``recency`` descending with nulls last.

    Spark plans ``row_number() = 1`` as a partial ``WindowGroupLimit`` before the shuffle, so each task emits at most
    one row per key regardless of the number of duplicates. Unlike an aggregate over a struct, this form also allows
    column pruning, so columns unused downstream are neither read nor cast.
    """
    recency_window = Window.partitionBy(*key).orderBy(*map(F.desc_nulls_last, recency))
    return (
        df.withColumn("_rank", F.row_number().over(recency_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def get_latest_with_counts(
    df: DataFrame,
    key: Sequence[str],
    recency: Sequence[str],
    content: Sequence[str] | None = None,
) -> DataFrame:
    """Return the same rows as ``get_latest_per_key``, with each key's input row count as ``_source_row_count``.

    If ``content`` columns are given, ``_version_count`` is the number of distinct contents per key. Duplicates are
    removed in a first aggregation, so no step has to collect the set of a key's versions.
    """
    columns = df.columns
    counts = {"_source_row_count": F.count("*")}
    if content is not None:
        version_key = list(dict.fromkeys([*key, *content]))
        df = get_latest_with_aggregates(df, version_key, recency, _copies=F.count("*"))
        counts = {"_source_row_count": F.sum("_copies"), "_version_count": F.count("*")}
    return get_latest_with_aggregates(df, key, recency, **counts).select(
        *columns, *counts
    )


def get_latest_with_aggregates(
    df: DataFrame, key: Sequence[str], recency: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's latest row by ``recency``, plus ``aggregates`` over all its rows, using map-side aggregation."""
    other_columns = [column for column in df.columns if column not in (*key, *recency)]
    aggregated_df = df.groupBy(*key).agg(
        *alias_columns(_kept=F.max(F.struct(*recency, *other_columns)), **aggregates)
    )
    return aggregated_df.select(*key, "_kept.*", *aggregates)
