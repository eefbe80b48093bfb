"""Column expressions shared by the loads and reports.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schema import MONEY


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """The integer ``yyyymmdd`` key of a date (null for a null date)."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_year(d: Column | str) -> Column:
    return F.year(col(d)).cast("int")


def order_month(d: Column | str) -> Column:
    """Year and month of a date as one number, such as 201503."""
    return (F.year(col(d)) * 100 + F.month(col(d))).cast("int")


def line_profit_exact(sale_price: Column | str, units_sold: Column | str, unit_cost: Column | str) -> Column:
    """``sale_price - units_sold * unit_cost`` in exact decimal arithmetic.

    ``sale_price`` is the line total, not a unit price.  A null input gives null.
    """
    return col(sale_price) - col(units_sold).cast("decimal(5,0)") * col(unit_cost)


def line_profit(sale_price: Column | str, units_sold: Column | str, unit_cost: Column | str) -> Column:
    """Line profit as warehouse money; null when an input is null or it does not fit."""
    return line_profit_exact(sale_price, units_sold, unit_cost).try_cast(MONEY)


def name_key(name: Column | str) -> Column:
    """A name compared the way the warehouse compares names: letter case and trailing
    spaces ignored; leading spaces and accents still count."""
    return F.lower(F.rtrim(col(name)))


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first last`` with one space; null when either part is null."""
    return F.concat(col(first), F.lit(" "), col(last))


def week_start(d: Column | str) -> Column:
    """The Monday of the week holding a date."""
    d = col(d)
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    n, d = col(numerator), col(denominator)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, counting null against a value as a difference."""
    return ~a.eqNullSafe(b)
