"""Sums and ratios of monetary amounts and quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data type of all derived monetary amounts.
MONEY_TYPE = "decimal(38,2)"


def sum_money(column: Column | str) -> Column:
    return F.sum(column).cast(MONEY_TYPE)


def sum_units(column: Column | str) -> Column:
    """Sum quantities, returning null on 64-bit overflow so that extreme values cannot fail an entire report.

    The sum is accumulated as a decimal because intermediate overflow would depend on row order.
    """
    quantity = F.col(column) if isinstance(column, str) else column
    return F.sum(quantity.cast("decimal(28,0)")).try_cast("bigint")


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide and round half away from zero. Return null if either operand is null, and 0 for a zero denominator.

    Decimal division implicitly rounds to six places, so rounding again would turn 0.0049996 into 0.01.
    Subtracting the remainder first truncates the quotient after one guard digit, which avoids double rounding.
    """
    scale_factor = 10 ** (digits + 1)
    scaled = numerator * scale_factor
    truncated = (scaled - scaled % denominator) / denominator / scale_factor
    return (
        F.when(denominator == 0, numerator * 0)
        .otherwise(F.round(truncated, digits))
        .cast(f"decimal(38,{digits})")
    )
