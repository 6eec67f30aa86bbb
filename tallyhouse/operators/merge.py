"""Copy-on-write merges into a stored table, rewriting only the files that contain an affected key.

Only keys are shuffled to find matching rows. Unmatched rows are copied to the new files without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.instants import timestamp_literal, monotonic_now_micros
from tallyhouse.functions.records import alias_columns
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.positions import POSITION, RowPositionIndex, RowBitmap
from tallyhouse.parallel import run_concurrently
from tallyhouse.session import COMPACT_PARQUET_OPTIONS, materialize
from tallyhouse.sources.files import ScratchFolder
from tallyhouse.sources.table import Table, TableVersion

INSERTED_AT = "_inserted_at"
UPDATED_AT = "_updated_at"
AUDIT_COLUMNS = (INSERTED_AT, UPDATED_AT)

# A task copies several files in sequence. Capping the output file size keeps their clusters from being merged.
_ROWS_PER_FILE = 1_000_000
# A task that sorts the full range of values writes smaller files, so that each file covers a narrow range.
_SORTED_ROWS_PER_FILE = 100_000


def upsert(
    table: Table,
    source_df: DataFrame,
    key: Sequence[str],
    update_when: Column | None = None,
    *,
    summed: Collection[str] = (),
    collapse: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    cluster_by: Column | None = None,
    sort_by: Column | None = None,
    look_within: Callable[[DataFrame], Column] | None = None,
    counted: Mapping[str, Callable[[str], Column]] | None = None,
    observed: Mapping[str, Column] | None = None,
    **notes: Any,
) -> TableVersion:
    """Upsert ``source_df``, which must have unique, non-null keys. New keys are inserted and nothing is deleted.

    An updated row gets a new ``_updated_at`` and keeps its ``_inserted_at``. New columns are appended to the table
    schema and remain null in rows that are not inserted or updated.

    Args:
        update_when: Condition for updating a stored row, in terms of ``old.<column>`` and ``new.<column>``.
            By default, matched rows are always updated.
        summed: Columns whose new value is added to the stored value, whether or not the row is updated.
        collapse: Deduplication function that allows duplicate keys in ``source_df``. It receives the source rows
            whose key is duplicated or already stored, and the matching stored rows, and returns one row per key.
        cluster_by: Expression whose equal values are co-located in the same files on the initial write. Choose one
            with low cardinality within a day's changes, because later merges write inserted and updated rows to
            separate files without repartitioning. With ``collapse``, the same applies to keys that occur only once
            in the initial write.
        sort_by: Alternative to ``cluster_by`` when the data is too large to shuffle. Each task of the initial write
            sorts its own partition and writes one file per range of values.
        look_within: Builds a predicate from the source rows that all matching stored rows satisfy. Used to skip
            files when searching for matches.
        counted: Named functions that build a condition from a column prefix. The number of table rows that satisfy
            each condition is recorded in the version metadata.
        observed: Named aggregates over the rewritten files, recorded in the version metadata.
        notes: Additional metadata for the new version.

    Returns:
        The new version, which records ``rows_inserted``, ``rows_updated``, ``row_count`` and the ``written_at``
        timestamp.
    """
    # Null audit timestamps mean "now" until the last step. Omitting the literal lets plans reuse generated code.
    null_audit_columns = dict.fromkeys(AUDIT_COLUMNS, F.lit(None).cast("timestamp"))
    merged_df = source_df.withColumns(null_audit_columns)
    base = (table.latest() or TableVersion.before_first()).with_columns_of(
        merged_df.schema
    )
    written_at, counted = (
        monotonic_now_micros(base.notes.get("written_at")),
        counted or {},
    )

    is_inserted = F.isnull(INSERTED_AT)
    is_written = F.isnull(UPDATED_AT)
    write_metrics = {
        "rows_inserted": F.count_if(is_inserted),
        "rows_updated": F.count_if(is_written & ~is_inserted),
    }
    count_deltas = {"row_count": F.count_if(is_inserted)} | {
        name: F.count_if(predicate("")) for name, predicate in counted.items()
    }

    with ScratchFolder(table.spark) as scratch:
        replaced_files: set[str] = set()
        passthrough_dfs: list[DataFrame] = []
        if base.files or collapse:
            staged_df = materialize(merged_df, scratch.path, **COMPACT_PARQUET_OPTIONS)
            target_df = table.read(base).filter(
                look_within(staged_df) if look_within and base.files else "true"
            )
            replace_when = None if summed or collapse else update_when
            row_index = RowPositionIndex(
                table.spark, [*base.files, *staged_df.inputFiles()]
            )
            positions_df = _find_matching_positions(
                row_index.added_to(target_df),
                row_index.added_to(staged_df),
                key,
                replace_when,
                bool(collapse),
            )
            bitmap = RowBitmap(row_index, positions_df, scratch.path)
            replaced_files = bitmap.files & base.files.keys()

            (inserted_df, matched_df), (old_df, unchanged_df) = bitmap.split(
                staged_df
            ), bitmap.split(table.read(base, replaced_files))
            if collapse:
                matched_df = collapse(
                    matched_df.drop(*AUDIT_COLUMNS), old_df
                ).withColumns(null_audit_columns)
            previous_flags = {
                f"_was_{name}": predicate("old.") for name, predicate in counted.items()
            }
            count_deltas |= {
                name: count_deltas[name] - F.count_if(f"_was_{name}")
                for name in counted
            }
            merged_df = _merge_rows(
                old_df,
                matched_df,
                key,
                "right" if collapse else "inner",
                update_when,
                summed,
                previous_flags,
            )
            inserted_df = merged_df.limit(0).unionByName(
                inserted_df, allowMissingColumns=True
            )
            passthrough_dfs = [
                inserted_df,
                unchanged_df.withColumns(
                    {
                        f"_was_{name}": predicate("")
                        for name, predicate in counted.items()
                    }
                ),
            ]
        if sort_by is not None:
            merged_df = merged_df.sortWithinPartitions(sort_by, *key)
        elif base.files:
            merged_df = (
                merged_df
                if cluster_by is None
                else merged_df.sortWithinPartitions(cluster_by, *key)
            )
        else:
            merged_df = rebalance_by_cluster(merged_df, cluster_by, key)
        merged_df = union_all([merged_df, *passthrough_dfs])

        # Collect metrics in the write stage, where a retried task is counted only once.
        observation = Observation()
        merged_df = merged_df.observe(
            observation,
            *alias_columns(**write_metrics, **count_deltas, **observed or {}),
        )
        output_df = merged_df.withColumns(
            {
                name: F.coalesce(name, timestamp_literal(written_at))
                for name in AUDIT_COLUMNS
            }
        )
        rows_per_file = (
            _ROWS_PER_FILE if base.files or sort_by is None else _SORTED_ROWS_PER_FILE
        )
        written_files = table.write_files(
            output_df.select(*base.struct.names), maxRecordsPerFile=rows_per_file
        )

    metrics = observation.get
    notes |= metrics | {
        name: base.notes.get(name, 0) + metrics[name] for name in count_deltas
    }
    files = (
        base.files_except(replaced_files) | written_files
        if replaced_files or metrics["rows_inserted"]
        else base.files
    )
    return table.publish(base, base.struct, files, written_at=written_at, **notes)


def any_column_changed(columns: Sequence[str]) -> Column:
    """Build an ``update_when`` condition that is true if any of ``columns`` changed, using null-safe comparison."""
    return _struct_from_alias("new", columns) != _struct_from_alias("old", columns)


def is_newer_by(recency: Sequence[str]) -> Column:
    """Build an ``update_when`` condition that is true if the new row sorts later by ``recency``, with nulls first."""
    return _struct_from_alias("new", recency) > _struct_from_alias("old", recency)


def replace_groups(
    table: Table,
    keys_df: DataFrame,
    source_df: DataFrame,
    cluster_by: Column | None = None,
    **notes: Any,
) -> TableVersion:
    """Delete the stored rows that match a row of ``keys_df`` on all its columns, and insert ``source_df``.

    Inserted rows are written to separate files. The metadata records these as ``changed_files``, and the new version
    number as ``changed_in``.
    """
    base = table.latest()
    replaced_files = _get_matched_files(
        _read_with_file_names(table, base).join(keys_df, keys_df.columns, "left_semi"),
        base,
    )
    unchanged_df = table.read(base, replaced_files).join(
        keys_df, keys_df.columns, "left_anti"
    )
    written_files, copied_files = run_concurrently(
        table.spark,
        lambda: table.write_files(rebalance_by_cluster(source_df, cluster_by)),
        lambda: (
            table.write_files(unchanged_df, maxRecordsPerFile=_ROWS_PER_FILE)
            if replaced_files
            else {}
        ),
    )
    notes |= {"changed_files": sorted(written_files), "changed_in": base.number + 1}
    return table.publish(
        base,
        source_df.schema,
        base.files_except(replaced_files) | copied_files | written_files,
        **notes,
    )


def read_filtered(
    table: Table, version: TableVersion, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read the rows selected by ``filter_fn``. In files with no matches, only the filter columns are scanned."""
    return filter_fn(
        table.read(
            version,
            _get_matched_files(
                filter_fn(_read_with_file_names(table, version)), version
            ),
        )
    )


def read_filtered_by_position(
    table: Table,
    version: TableVersion,
    filter_fn: Callable[[DataFrame], DataFrame],
    folder: str,
) -> DataFrame:
    """Like ``read_filtered``, but use a row bitmap stored under ``folder`` so only the filter columns are shuffled."""
    row_index = RowPositionIndex(table.spark, version.files)
    bitmap = RowBitmap(
        row_index, filter_fn(row_index.added_to(table.read(version))), folder
    )
    selected_df, _ = bitmap.split(table.read(version, bitmap.files))
    return selected_df


def rebalance_by_cluster(
    df: DataFrame, cluster_by: Column | None, sort_columns: Sequence[str] = ()
) -> DataFrame:
    """Rebalance and sort by ``cluster_by``, splitting skewed values across files and coalescing rare ones."""
    if cluster_by is None:
        return df
    rebalanced_df = df.withColumn("_cluster", cluster_by).hint("rebalance", "_cluster")
    return rebalanced_df.sortWithinPartitions("_cluster", *sort_columns).drop(
        "_cluster"
    )


def _read_with_file_names(table: Table, version: TableVersion) -> DataFrame:
    return table.read(version).withColumn("_file", F.col("_metadata.file_name"))


def _find_matching_positions(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    replace_when: Column | None,
    may_repeat: bool,
) -> DataFrame:
    """Return ``RowBitmap`` positions that select the target rows to replace and source rows with a unique, new key.

    A source row that matches a target row is emitted twice, so it cancels out in the bitmap. Only the key and the
    columns in ``replace_when`` are read. If the source is small, the target is not shuffled.
    """
    if may_repeat:
        # The join implies this filter. Applying it to both uses of the source lets them reuse one shuffle.
        source_df = source_df.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in key)
        )
        source_df = source_df.groupBy(*key).agg(
            F.when(F.count("*") == 1, F.max(POSITION)).alias(POSITION)
        )
    replaced_position = (
        F.col(f"old.{POSITION}")
        if replace_when is None
        else F.when(replace_when, F.col(f"old.{POSITION}"))
    )
    matched_df = target_df.alias("old").join(source_df.alias("new"), list(key))
    return source_df.select(POSITION).union(
        matched_df.select(F.explode(F.array(f"new.{POSITION}", replaced_position)))
    )


def _get_matched_files(matched_df: DataFrame, version: TableVersion) -> set[str]:
    file_names = {name for (name,) in matched_df.select("_file").distinct().collect()}
    return {path for path in version.files if path.rpartition("/")[2] in file_names}


def _merge_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    how: str,
    update_when: Column | None,
    summed: Collection[str],
    extra_columns: Mapping[str, Column],
) -> DataFrame:
    """Choose the target or source row for each key. Columns missing from the source keep their target values."""
    use_source = (
        F.lit(True) if update_when is None else F.isnull(f"old.{key[0]}") | update_when
    )
    column_exprs = {
        name: f"if(_takes_new, new.{name}, old.{name})"
        for name in source_df.columns
        if name not in key
    }
    column_exprs |= {
        name: f"ifnull(new.{name}, 0) + ifnull(old.{name}, 0)" for name in summed
    }
    column_exprs[INSERTED_AT] = f"old.{INSERTED_AT}"
    joined_df = target_df.alias("old").join(source_df.alias("new"), list(key), how)
    flagged_df = joined_df.select(
        "*", *alias_columns(_takes_new=use_source, **extra_columns)
    )
    return flagged_df.selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in target_df.columns),
        *extra_columns,
    )


def _struct_from_alias(alias: str, columns: Sequence[str]) -> Column:
    return F.struct(*(f"{alias}.{column}" for column in columns))
