"""Helpers for building named columns and for expanding each row into zero or more output rows."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``agg`` and ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def explode_non_null_structs(structs: Iterable[Column]) -> Column:
    """Emit one row per non-null struct, with the struct's fields as columns."""
    return F.inline(F.array_compact(F.array(*structs)))


def format_sql_template(template: str) -> Column:
    """Interpolate the SQL expressions in a template such as ``'net {gross - discount}'``.

    The result is null if any expression is null.
    """
    parts = re.split(r"\{(.*?)\}", template)
    return F.concat(
        *(
            F.expr(part) if index % 2 else F.lit(part)
            for index, part in enumerate(parts)
            if part
        )
    )
