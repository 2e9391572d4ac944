"""Convert the exports' day numbers to dates and derive calendar attributes."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_format,
    lit,
    month,
    monthname,
    quarter,
    trunc,
    year,
)

# The date of day number 1.
DAY_ONE = date(2012, 1, 1)

# Day and week numbers above this are invalid. It also bounds the size of any group with one row per date.
MAX_DAY_NUMBER = 99_999

# Default run date for the predefined queries, fixed so that their results are reproducible.
EXAMPLE_RUN_DATE = date(2014, 2, 1)


def today() -> date:
    """Return the current UTC date, the default run date for a load."""
    return datetime.now(timezone.utc).date()


def day_to_date(day_number: Column, day_one: date = DAY_ONE) -> Column:
    """Convert a 1-based day number to a date."""
    return date_add(lit(day_one - timedelta(days=1)), day_number.try_cast("int"))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month, the cheapest key for grouping by month."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as year and month, such as ``2012-10``."""
    return date_format(date_col, "yyyy-MM")


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes that can be derived from the date alone."""
    return {
        "year": year(date_col),
        "month": month(date_col),
        "month_name": monthname(date_col),
        "quarter": quarter(date_col),
    }
