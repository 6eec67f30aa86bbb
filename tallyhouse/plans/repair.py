"""Handle late-arriving dimensions: track unresolved facts and repoint facts that reference stale versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.records import any_of
from tallyhouse.models import facts
from tallyhouse.models.dimensions import CUSTOMER, PRODUCT, VersionedDimension
from tallyhouse.operators.joins import broadcast_if_small, union_all
from tallyhouse.operators.merge import AUDIT_COLUMNS, read_filtered_by_position
from tallyhouse.operators.positions import POSITION
from tallyhouse.plans.build import Build
from tallyhouse.plans.warehouse import (
    FACT_DATE_COLUMNS,
    TABLE_KEYS,
    INVENTORY_FACT,
    Warehouse,
)
from tallyhouse.session import COMPACT_PARQUET_OPTIONS, materialize
from tallyhouse.sources.files import ScratchFolder

_ORDER_LINES_FACT = "fct_order_lines"

# Columns each fact gets from its point-in-time dimension lookups. Margin is omitted because it is derived from cost.
_POINT_IN_TIME_COLUMNS = {
    "fct_order_lines": ("customer_key", "product_key", "cost_amount"),
    "fct_orders": ("customer_key",),
    "fct_inventory_snapshot": ("product_key", "on_hand_value_at_cost"),
}


def find_unresolved_lines(builds: Sequence[Build]) -> DataFrame:
    """Return the order lines that any build left with an unknown member key, and the first build to resolve each."""
    unresolved_df = union_all(
        build.read(_ORDER_LINES_FACT)
        .filter(facts.is_unresolved(_ORDER_LINES_FACT))
        .select("order_line_id", F.lit(build_number).alias("build"))
        for build_number, build in enumerate(builds, 1)
    )
    builds_per_line_df = unresolved_df.groupBy("order_line_id").agg(
        F.collect_list("build").alias("unresolved_after")
    )
    first_unknown_build = F.array_min("unresolved_after")
    resolved_builds = F.array_except(
        F.sequence(first_unknown_build, F.lit(len(builds))), "unresolved_after"
    )
    table = builds[-1].warehouse.table(_ORDER_LINES_FACT)
    version = builds[-1].version(_ORDER_LINES_FACT)
    line_ids_df = broadcast_if_small(
        unresolved_df,
        sum(
            build.version(_ORDER_LINES_FACT).notes["rows_unresolved"]
            for build in builds
        ),
    )
    with ScratchFolder(table.spark) as scratch:
        lines_df = read_filtered_by_position(
            table,
            version,
            lambda df: df.join(line_ids_df, "order_line_id", "left_semi"),
            scratch.path,
        )
        result_df = builds_per_line_df.join(lines_df, "order_line_id").select(
            "order_line_id",
            first_unknown_build.alias("first_unknown_build"),
            F.array_min(resolved_builds).alias("resolved_build"),
            "customer_id",
            "product_id",
            *_POINT_IN_TIME_COLUMNS[_ORDER_LINES_FACT],
        )
        return materialize(result_df, **COMPACT_PARQUET_OPTIONS)


def repoint(warehouse: Warehouse, fact_name: str) -> DataFrame:
    """Update a fact's dimension lookups from the current history, and return changed rows with old and new values.

    Builds leave a row on the dimension version it first matched, even if a late or backdated snapshot later changes
    which version was effective. The stored row has every column the lookup needs, so no raw data is read. Each
    dimension is checked using only the columns it requires, and only stale rows are read in full.
    """
    table = warehouse.table(fact_name)
    point_in_time_columns = _POINT_IN_TIME_COLUMNS[fact_name]
    dimensions = [
        dim for dim in (CUSTOMER, PRODUCT) if dim.key in point_in_time_columns
    ]

    def find_stale_positions(df: DataFrame) -> DataFrame:
        return union_all(
            _find_stale_fact_rows(warehouse, fact_name, df, [dim]).select(POSITION)
            for dim in dimensions
        ).distinct()

    with ScratchFolder(warehouse.spark) as scratch:
        stale_df = read_filtered_by_position(
            table, table.current(), find_stale_positions, scratch.path
        ).drop(*AUDIT_COLUMNS)
        repointed_df = materialize(
            _find_stale_fact_rows(warehouse, fact_name, stale_df, dimensions),
            **COMPACT_PARQUET_OPTIONS,
        )
    warehouse.merge(fact_name, repointed_df.select(*stale_df.columns))
    id_columns = dict.fromkeys([*TABLE_KEYS[fact_name], FACT_DATE_COLUMNS[fact_name]])
    old_and_new_columns = (
        column
        for name in point_in_time_columns
        for column in (f"old_{name}", F.col(name).alias(f"new_{name}"))
    )
    return repointed_df.select(*id_columns, *old_and_new_columns)


def _find_stale_fact_rows(
    warehouse: Warehouse,
    fact_name: str,
    fact_df: DataFrame,
    dimensions: Sequence[VersionedDimension],
) -> DataFrame:
    """Redo the ``dimensions`` lookups and return the rows whose values change. Stored values get an ``old_`` prefix."""
    df = fact_df.withColumnsRenamed(
        {name: f"old_{name}" for name in _POINT_IN_TIME_COLUMNS[fact_name]}
    )
    lookup_by_dimension = {
        CUSTOMER: facts.with_customer,
        PRODUCT: facts.valued if fact_name == INVENTORY_FACT else facts.costed,
    }
    for dim in dimensions:
        dimension_df = dim.dimension(warehouse.read(dim.history_name))
        df = lookup_by_dimension[dim](
            df,
            broadcast_if_small(
                dimension_df, warehouse.noted(dim.history_name, "row_count")
            ),
        )
    return df.filter(
        any_of(
            ~F.equal_null(f"old_{name}", name)
            for name in _POINT_IN_TIME_COLUMNS[fact_name]
            if name in df.columns
        )
    )
