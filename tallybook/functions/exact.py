"""Exact arithmetic for monetary amounts and ratios.

A sum of doubles depends on task completion order, and floating-point error can make ties round the wrong
way. Amounts are therefore summed as integer cents, and ratios are rounded using integer arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, rint, when

from tallybook.functions.columns import ColumnOrName, column, total

# Below this magnitude, a double has enough precision to distinguish adjacent cent values.
_CENT_PRECISION_LIMIT = 1e13


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount to bigint cents, rounding its decimal value half away from zero: 1.005 gives 101.

    Amounts that are already whole cents (nearly all in practice) skip the much slower decimal cast.
    """
    amount = column(amount)
    rounded = rint(amount * 100)
    is_exact = (rounded / 100 == amount) & (F.abs(amount) < _CENT_PRECISION_LIMIT)
    return when(is_exact, rounded.cast("long")).otherwise(
        (amount.cast("decimal(19,2)") * 100).cast("long")
    )


def cents_to_amount(amount_cents: ColumnOrName) -> Column:
    """Convert cents to a double in the major currency unit."""
    return column(amount_cents) / 100


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate: sum the amounts after rounding each to cents, treating nulls as 0."""
    return cents_to_amount(total(cents(amount)))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def scaled_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 0
) -> Column:
    """Return the ratio of two integers times 10**scale as a bigint, rounded half away from zero.

    The result is null when the denominator is 0.
    """
    dividend = column(numerator).cast("decimal(38,0)") * 10**scale
    divisor = column(denominator).cast("decimal(38,0)")
    magnitude = integer_divide(
        F.abs(dividend) * 2 + F.abs(divisor), when(divisor != 0, F.abs(divisor) * 2)
    )
    return magnitude * when((dividend < 0) != (divisor < 0), -1).otherwise(1)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Return the exactly rounded ratio of two integers as a double, or null if the denominator is 0."""
    return scaled_ratio(numerator, denominator, scale) / 10**scale


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2
) -> Column:
    """Return 100 * numerator / denominator, rounded exactly, or null if the denominator is 0."""
    return scaled_ratio(numerator, denominator, scale + 2) / 10**scale


def divide_money(
    amount_cents: ColumnOrName, count: ColumnOrName, scale: int = 2
) -> Column:
    """Return cents divided by a count in the major currency unit, rounded exactly, or null if the count is 0."""
    return rounded_ratio(amount_cents, column(count) * 100, scale)


def decimal_midpoint(low: Column, high: Column) -> Column:
    """Average two doubles using decimal arithmetic where possible, so that 4.1 and -1.1 give exactly 1.5."""
    low_decimal = low.try_cast("decimal(33,16)")
    high_decimal = high.try_cast("decimal(33,16)")
    is_lossless = (low_decimal.cast("double") == low) & (
        high_decimal.cast("double") == high
    )
    return when(is_lossless, (low_decimal + high_decimal).cast("double") / 2).otherwise(
        low / 2 + high / 2
    )
