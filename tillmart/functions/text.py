"""Trim strings and detect missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, nullif, when

from tillmart.schemas import UNKNOWN_CATEGORY

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers written by spreadsheets, databases and numeric libraries.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def strip_text(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and no-break spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether a string is empty after trimming. Returns null for null input."""
    return strip_text(text) == ""


def fill_blank(text: Column, fill_value: str = UNKNOWN_CATEGORY) -> Column:
    """Trim a string and replace an empty result with ``fill_value``. Nulls are preserved."""
    return coalesce(
        nullif(strip_text(text), lit("")), when(text.isNotNull(), fill_value)
    )


def is_present(text: Column) -> Column:
    """Check that a raw value is not null, empty or an exact match for one of ``MISSING_MARKERS``."""
    return text.isNotNull() & ~text.isin("", *MISSING_MARKERS)
