"""Column expressions for monetary amounts, ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    lit,
    pmod,
    rint,
    try_divide,
    when,
)

_MONEY_TYPE = "decimal(26,2)"


def to_money(name: str) -> Column:
    """Cast an amount to an exact decimal so that sums do not depend on row order.

    Amounts of 1e24 or more overflow and fail the query. Use ``split_money_overflow`` to avoid this.
    """
    return col(name).cast(_MONEY_TYPE)


def split_money_overflow(name: str) -> tuple[Column, Column]:
    """Return an amount as ``(decimal, null)``, or as ``(null, double)`` if it overflows the decimal type."""
    decimal_amount = col(name).try_cast(_MONEY_TYPE)
    return decimal_amount, when(decimal_amount.isNull(), col(name))


def sum_money(name: str) -> Column:
    """Sum amounts of any size as a double, with cent precision where possible. Return 0 if there are none."""
    decimal_amount, overflow_amount = split_money_overflow(name)
    return sum_or_zero(decimal_amount).cast("double") + sum_or_zero(overflow_amount)


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    return zero_if_null(F.sum(value))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` unrounded, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    return safe_divide(numerator.cast("double") * 100, denominator)


def divide_half_even(dividend: Column, divisor: Column, places: int) -> Column:
    """Round the exact quotient half to even, or return 0 unless the integer ``divisor`` is positive.

    ``dividend`` must have at most ``places`` decimal places. Rounding is based on the remainder, because
    dividing first would cause double rounding and give wrong results for quotients very close to a tie.
    """
    scaled = (dividend.cast("decimal(36,2)") * 10**places).cast("decimal(37,0)")
    remainder = pmod(scaled, divisor)
    floor = ((scaled - remainder) / divisor).cast("decimal(30,0)")
    round_up = (remainder * 2 > divisor) | (
        (remainder * 2 == divisor) & (floor % 2 != 0)
    )
    return when(
        divisor > 0, (floor + round_up.cast("int")).cast("double") / 10**places
    ).otherwise(0.0)


def format_rupees(amount: Column) -> Column:
    """Format an amount as ``Rs.64,002``, rounded half to even."""
    # Adding 0.0 normalizes negative zero to positive zero.
    return concat(lit("Rs."), format_number(rint(amount) + 0.0, 0))
