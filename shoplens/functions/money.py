"""Sums of money that don't depend on the order of the rows.

Prices are stored as doubles, and summing doubles gives results that differ
between runs and partitionings. An amount is therefore split into parts that are
summed by themselves: whole numbers of 1e-8, in two halves so that no sum runs
over, and for amounts from 1e7 to 1e31 a whole decimal. What these don't hold, such
as a ninth decimal place, a still larger amount or an infinite one, is summed as a
double. The parts meet when the final sum becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

UNITS = 1e8
HALF_BITS = 20
SMALL_BELOW, LARGE_BELOW = 1e7, 1e31
PARTS = {"high": "bigint", "low": "bigint", "whole": "decimal(38,0)", "rest": "double"}


def _column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def amount(price: Column | str, times: Column | int = 1) -> Column:
    """``price * times`` in parts that :func:`total` sums; NULL where the price is NULL or NaN or ``times`` is NULL."""
    price, times = _column(price).cast("double"), F.lit(times) if isinstance(times, int) else times
    value = price * times
    is_small, is_large = F.greatest(F.abs(price), F.abs(value)) < SMALL_BELOW, F.abs(value) < LARGE_BELOW
    whole = F.when(~is_small & is_large, value.try_cast("decimal(31,0)"))
    # Digits count as written: the price is brought to units before it is multiplied.
    of_price, left = F.rint(price * UNITS), value - whole.cast("double")
    units = F.when(is_small, of_price.try_cast("bigint") * times).when(is_large, F.rint(left * UNITS).try_cast("bigint")).otherwise(F.lit(0))
    return F.when(~F.isnan(price) & value.isNotNull(), F.struct(
        F.shiftright(units, HALF_BITS).alias("high"),
        units.bitwiseAND(F.lit((1 << HALF_BITS) - 1)).alias("low"),
        whole.alias("whole"),
        F.when(is_small, (price - of_price / UNITS) * times).when(is_large, F.lit(0.0)).otherwise(value).alias("rest"),
    ))


def line_value(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """The amount of one purchase line."""
    return amount(price, _column(quantity))


def total(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum of amounts, or of such sums, still in parts; over a window if one is given."""
    sums = {name: F.sum(_column(value)[name]) for name in PARTS}
    return F.struct(*[
        (part if window is None else part.over(window)).cast(PARTS[name]).alias(name) for name, part in sums.items()])


def as_double(summed: Column | str) -> Column:
    """A sum in parts as a double; NULL if nothing was summed."""
    part = _column(summed)
    units = part["high"].cast("decimal(19,0)") * F.lit(1 << HALF_BITS).cast("decimal(7,0)") + part["low"].cast("decimal(19,0)")
    return (units * F.expr("0.00000001BD")).cast("double") + F.coalesce(part["whole"].cast("double"), F.lit(0.0)) + part["rest"]


def money_sum(value: Column) -> Column:
    """Sum of amounts as a double."""
    return as_double(total(value))


def money_mean(value: Column) -> Column:
    """Mean of the amounts that are not NULL; NULL if there are none."""
    return F.try_divide(money_sum(value), F.count(value["rest"]).cast("double"))


def currency_label(amount: Column) -> Column:
    """Format an amount as ``$1,234.50``: rounded half up to cents, comma thousands.

    ``format_number`` rounds half to even, so the amount is rounded to cents as a
    decimal first (decimal rounding is half up).
    """
    cents = F.round(amount.try_cast("decimal(38,6)"), 2)
    return F.concat(F.lit("$"), F.format_number(cents, 2))
