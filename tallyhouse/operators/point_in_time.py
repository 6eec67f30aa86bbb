"""Point-in-time joins between facts and the dimension version in effect at each fact's timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import get_latest_per_key

_PERIOD_COLUMNS = ("effective_from", "effective_to")


def resolve_overlapping_periods(
    versions: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Split each key's ``[effective_from, effective_to)`` periods into non-overlapping ``[_from, _until)`` intervals.

    Source clocks can stall or run backwards, so periods may overlap. Each interval is assigned to the highest
    ``version_number`` that covers it. A key has at most one version per delivery date, which limits the size of its
    boundary array.
    """
    boundaries = (
        F.collect_set(column).over(Window.partitionBy(key))
        for column in _PERIOD_COLUMNS
    )
    start_index, end_index = (
        F.array_position("cuts", F.col(column)).cast("int")
        for column in _PERIOD_COLUMNS
    )
    intervals_df = (
        versions.filter("effective_from < effective_to")
        .withColumn("cuts", F.sort_array(F.array_union(*boundaries)))
        .withColumn("cut", F.explode(F.sequence(start_index, end_index - 1)))
        .selectExpr(
            key,
            "version_number AS _version",
            "cuts[cut - 1] AS _from",
            "cuts[cut] AS _until",
            *value_columns,
        )
    )
    return get_latest_per_key(intervals_df, [key, "_from"], ["_version"]).drop(
        "_version"
    )


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    timestamp_column: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Add ``value_columns`` from the version in effect at ``timestamp_column``, or nulls if there is none.

    Overlaps are resolved on the dimension side, so the join never fans out and needs no deduplication shuffle.
    """
    is_effective = (F.col("_from") <= F.col(timestamp_column)) & (
        F.col(timestamp_column) < F.col("_until")
    )
    return lookup_join(
        facts,
        resolve_overlapping_periods(versions, key, value_columns),
        key,
        where=is_effective,
    ).drop("_from", "_until")
