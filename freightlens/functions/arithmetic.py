"""Exact ratios and means.

Reports keep monetary amounts and durations as decimals, divide once at the end and round the
quotient exactly, so results are independent of partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    nullifzero,
    rint,
    try_divide,
    when,
)

_WIDE_DECIMAL = "decimal(38,6)"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def decimal_literal(number: float | Decimal) -> Column:
    """Return ``number`` as a decimal literal, avoiding floating-point representation error."""
    return lit(Decimal(str(number)))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Divide and round half away from zero. Return null if the denominator is zero.

    Integer division yields one guard digit, which alone determines the rounding. Rounding the
    result of a decimal division would cause double rounding.
    """
    scaled_quotient = call_function(
        "div",
        as_column(numerator).cast(_WIDE_DECIMAL) * 10 ** (decimals + 1),
        nullifzero(as_column(denominator).cast(_WIDE_DECIMAL)),
    )
    quotient = scaled_quotient * lit(Decimal(1).scaleb(-decimals - 1))
    return F.round(quotient, decimals).cast(f"decimal(18,{decimals})")


def percentage(part: Column | str, total: Column | str, decimals: int = 2) -> Column:
    return rounded_ratio(as_column(part).cast(_WIDE_DECIMAL) * 100, total, decimals)


def share_of_total(amount: Column | str) -> Column:
    """Return each row's percentage of the column total.

    The window is unpartitioned, so use this only on small, pre-aggregated reports.
    """
    return percentage(amount, F.sum(amount).over(Window.partitionBy()))


def rounded_mean(
    value: Column | str,
    decimals: int,
    weight: Column | str | None = None,
    unit: int = 1,
) -> Column:
    """Aggregate function: return the rounded mean of non-null values, divided by ``unit``.

    ``weight`` is an optional frequency weight for each row.
    """
    value = as_column(value)
    if weight is None:
        total, count = F.sum(value), F.count(value)
    else:
        total = weighted_sum(value, weight)
        count = F.sum(when(value.isNotNull(), as_column(weight)))
    return rounded_ratio(total, count.cast(_WIDE_DECIMAL) * unit, decimals)


def weighted_sum(value: Column | str, weight: Column | str) -> Column:
    """Aggregate function: return the sum of ``value * weight``."""
    return F.sum(as_column(value) * as_column(weight))


def float_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def ratio_half_even(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two integers and round half to even, returning a double.

    Scaling before dividing ensures that ties are exactly representable as doubles.
    """
    scale = 10.0**decimals
    return rint(try_divide(numerator * scale, denominator)).cast("bigint") / scale
