"""Monetary totals and ratios with consistent data types across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

TOTAL_TYPE = "decimal(22,2)"


def total(amount: Column | str) -> Column:
    """Return the exact sum of a monetary column, or null if there are no rows."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_money_or_zero(column_name: str) -> Column:
    """Return the exact sum, or zero. Amounts under a million are summed separately, as Spark adds them as integers."""
    narrow_cast = f"try_cast(`{column_name}` AS decimal(8,2))"
    small_sum = expr(f"sum({narrow_cast})")
    large_sum = expr(f"sum(`{column_name}`) FILTER (WHERE {narrow_cast} IS NULL)")
    return (amount_or_zero(small_sum) + amount_or_zero(large_sum)).cast(TOTAL_TYPE)


def amount_or_zero(amount: Column | str) -> Column:
    """Replace a null monetary amount with zero."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def count_or_zero(count: Column | str) -> Column:
    """Replace a null count with zero."""
    return coalesce(count, lit(0)).cast("bigint")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if the denominator is zero."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def _as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
