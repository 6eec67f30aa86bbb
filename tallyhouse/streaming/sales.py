"""Daily sales from the order header and order line streams."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDER_HEADERS, ORDER_LINES
from tallyhouse.functions.arithmetic import MONEY_TYPE
from tallyhouse.models import facts
from tallyhouse.operators.joins import semi_join_on_key, union_all
from tallyhouse.operators.merge import read_filtered
from tallyhouse.parallel import parallel_map, run_concurrently
from tallyhouse.reports.sales import unless_cancelled
from tallyhouse.session import materialize
from tallyhouse.sources.files import ScratchFolder
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import StreamJob
from tallyhouse.streaming.state import upsert_latest_records, read_latest_records

# Maps each output total to the line-level measure it sums.
_MEASURES = {
    "units": "quantity",
    "gross_sales": "gross_amount",
    "discounts": "discount_amount",
    "net_sales": "net_amount",
}


class DailySales(StreamJob):
    """Maintain orders, units and sales per order date, restated when orders are cancelled, corrected or moved.

    The latest headers and lines are stored. Each batch retracts the previous contributions of the affected orders
    and adds their new ones. An order belongs to a single date, so even the distinct counts are additive. The totals
    record which versions of the two tables they reflect, which makes replaying a batch idempotent.
    """

    feeds = (ORDER_HEADERS, ORDER_LINES)

    def take(self, batch_id: int, new_headers: DataFrame, new_lines: DataFrame) -> None:
        orders_table, lines_table, totals_table = map(
            self.table, ("orders", "lines", "totals")
        )
        run_concurrently(
            self.spark,
            lambda: upsert_latest_records(
                orders_table, new_headers, ORDER_HEADERS, dated_by="ordered_at"
            ),
            lambda: upsert_latest_records(
                lines_table, new_lines, ORDER_LINES, dated_by="updated_at"
            ),
        )
        base = totals_table.latest()
        with ScratchFolder(self.spark) as scratch:
            if base is None:
                contributions_df = _compute_order_contributions(
                    read_latest_records(lines_table),
                    read_latest_records(orders_table),
                    1,
                )
            else:
                diffs = [
                    _VersionDiff(lines_table, base.notes["lines"]),
                    _VersionDiff(orders_table, base.notes["orders"]),
                ]
                replaced_lines = semi_join_on_key(
                    diffs[0].removed, new_lines, "order_line_id"
                )
                affected_keys = union_all(
                    df.select(facts.order_restatement_key())
                    for df in (new_headers, new_lines, replaced_lines)
                )
                affected_keys = materialize(affected_keys.distinct(), scratch.path)
                before_dfs, after_dfs = zip(
                    *parallel_map(
                        self.spark,
                        lambda diff: diff.within(affected_keys, scratch.path),
                        diffs,
                    )
                )
                contributions_df = union_all(
                    [
                        totals_table.read(base),
                        _compute_order_contributions(*before_dfs, -1),
                        _compute_order_contributions(*after_dfs, 1),
                    ]
                )

            sum_exprs = (
                F.sum(name).alias(name)
                for name in contributions_df.columns
                if name != "order_date"
            )
            daily_totals_df = (
                contributions_df.groupBy("order_date")
                .agg(*sum_exprs)
                .filter("lines > 0")
            )
            totals_table.overwrite(
                daily_totals_df,
                orders=orders_table.latest().number,
                lines=lines_table.latest().number,
            )

    def read(self) -> DataFrame:
        def finalize_total(name: str) -> Column:
            value = F.when(F.col(f"{name}_terms") > 0, F.col(name))
            return value.try_cast("bigint" if name == "units" else MONEY_TYPE).alias(
                name
            )

        return (
            self.table("totals")
            .read()
            .select(
                "order_date",
                "orders",
                "cancelled_orders",
                *map(finalize_total, _MEASURES),
            )
        )


class _VersionDiff:
    """A file-level diff between an earlier version of a table and the current one: shared, removed and added files."""

    def __init__(self, table: Table, from_version: int):
        before = table.version(from_version)
        after = table.current()
        new_files = after.files_except(before.files)
        self._table = table
        self._shared = replace(after, files=after.files_except(new_files))
        self.removed = table.read(after, before.files_except(after.files))
        self.added = table.read(after, new_files)

    def within(self, affected_keys: DataFrame, scratch_dir: str) -> list[DataFrame]:
        """Return the affected orders' rows before and after. Only order IDs are read from shared files with no match."""
        filter_affected = partial(facts.of_orders, affected_keys)
        unchanged_df = materialize(
            read_filtered(self._table, self._shared, filter_affected), scratch_dir
        )
        return [
            unchanged_df.unionByName(filter_affected(df))
            for df in (self.removed, self.added)
        ]


def _compute_order_contributions(
    lines: DataFrame, orders: DataFrame, sign: int
) -> DataFrame:
    """Return each order's contribution to its date's totals, multiplied by ``sign``.

    Each sum is paired with a count of its non-null inputs, because a sum over no inputs must be null.
    """
    aggregates = {"lines": F.count("*")}
    for name, measure in _MEASURES.items():
        aggregates[name] = F.sum(unless_cancelled(measure).cast(MONEY_TYPE))
        aggregates[f"{name}_terms"] = F.count(unless_cancelled(measure))
    is_cancelled = F.col("is_cancelled")
    return (
        facts.sales(lines, orders)
        .groupBy("order_date", "order_id", is_cancelled)
        .agg(*((agg_expr * sign).alias(name) for name, agg_expr in aggregates.items()))
        .select(
            "order_date",
            F.when(F.isnotnull("order_id") & ~is_cancelled, sign)
            .otherwise(0)
            .alias("orders"),
            F.when(is_cancelled, sign).otherwise(0).alias("cancelled_orders"),
            *aggregates,
        )
    )
