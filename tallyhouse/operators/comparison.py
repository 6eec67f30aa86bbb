"""Compare two states of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str], minor: Sequence[str] = ()
) -> DataFrame:
    """Return one row per changed key, with the key, ``change_type`` and the other columns of ``new_df``.

    The comparison is null-safe. ``change_type`` is 'insert', 'update' or 'delete', or 'touch' if only ``minor``
    columns differ. Deleted rows carry their old values.
    """
    values = F.struct(*(column for column in new_df.columns if column not in key))
    is_minor = (
        F.col("old").dropFields(*minor) == F.col("new").dropFields(*minor)
        if minor
        else F.lit(False)
    )
    change_type = F.when(F.isnull("old"), "insert").when(F.isnull("new"), "delete")
    change_type = change_type.when(is_minor, "touch").otherwise("update")
    return (
        old_df.select(*key, values.alias("old"))
        .join(new_df.select(*key, values.alias("new")), list(key), "full")
        .filter("old IS DISTINCT FROM new")
        .select(
            *key,
            change_type.alias("change_type"),
            F.coalesce("new", "old").alias("shown"),
        )
        .select(*key, "change_type", "shown.*")
    )
