"""Table maintenance between builds: compact small files and vacuum unreferenced ones. The data is unchanged."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import timedelta

from tallyhouse.models.facts import is_unresolved
from tallyhouse.parallel import parallel_map
from tallyhouse.plans.warehouse import (
    CURRENT_STATE_TABLES,
    FACT_DATE_COLUMNS,
    HISTORY_TABLES,
    TABLE_KEYS,
    ZERO_WRITE_COUNTS,
    Warehouse,
)
from tallyhouse.sources.files import written_file_registry

TARGET_FILE_BYTES = 128 << 20
RETENTION_PERIOD = timedelta(days=7)

# Sort order per table, chosen to co-locate rows that change together in the same files.
_SORT_COLUMNS = {
    **TABLE_KEYS,
    **{
        name: (feed.changed_at, *feed.key)
        for name, feed in CURRENT_STATE_TABLES.items()
    },
    **{
        name: ("is_current", dim.id)
        for dim in HISTORY_TABLES.values()
        for name in (dim.history_name, dim.table_name)
    },
    **{
        name: (date_column, *TABLE_KEYS[name])
        for name, date_column in FACT_DATE_COLUMNS.items()
    },
}


def run_maintenance(
    warehouse: Warehouse,
    target_file_bytes: int = TARGET_FILE_BYTES,
    kept_for: timedelta = RETENTION_PERIOD,
    tables: Iterable[str] = tuple(_SORT_COLUMNS),
) -> list[str]:
    """Compact the tables and delete files not referenced by any version within the ``kept_for`` retention period.

    Only files written by this process are deleted. Other expired files are returned for the operator to delete.
    Like a build, this must be the warehouse's only writer. An interrupted build still needs the files it
    superseded, so resume it within ``kept_for``.
    """

    def compact_and_list_expired_files(name: str) -> list[str]:
        _compact(warehouse, name, target_file_bytes)
        return warehouse.table(name).unreferenced_files(kept_for)

    return written_file_registry.remove_among(
        {
            path
            for paths in parallel_map(
                warehouse.spark, compact_and_list_expired_files, tables
            )
            for path in paths
        }
    )


def _compact(warehouse: Warehouse, name: str, target_file_bytes: int) -> None:
    """Rewrite files smaller than 75% of the target size, if doing so reduces the file count.

    Fact tables are range-partitioned by date, with unresolved rows clustered together as in a merge.
    """
    table = warehouse.table(name)
    base_version = table.current()
    small_files = {
        path: size
        for path, size in base_version.files.items()
        if 4 * size < 3 * target_file_bytes
    }
    n_files = max(math.ceil(sum(small_files.values()) / target_file_bytes), 1)
    if (
        n_files >= len(small_files)
        or base_version.notes.get("compacted_as") == base_version.number
    ):
        return

    sort_columns = _SORT_COLUMNS[name]
    leading_partition_exprs = [is_unresolved(name)] if name in FACT_DATE_COLUMNS else []
    compacted_df = (
        table.read(base_version, small_files)
        .repartitionByRange(n_files, *leading_partition_exprs, *sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    files = base_version.files_except(small_files) | table.write_files(compacted_df)
    table.publish(
        base_version,
        base_version.struct,
        files,
        compacted_as=base_version.number + 1,
        **ZERO_WRITE_COUNTS,
    )
