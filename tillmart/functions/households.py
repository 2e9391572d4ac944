"""Column expressions for the household attributes used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_substr, when

from tillmart.schemas import HOUSEHOLD_ATTRIBUTES, UNKNOWN_ATTRIBUTE

# Income bands in ascending order, mapped to their lower bounds in thousands.
INCOME_BANDS = {"Under 100K": 0, "100-200K": 100, "200K+": 200}

SEGMENT_ATTRIBUTES = (*HOUSEHOLD_ATTRIBUTES, "income_band")


def fill_unknown(attribute: Column | str) -> Column:
    """Replace null with ``Unknown``. Blank strings are left unchanged."""
    return coalesce(attribute, lit(UNKNOWN_ATTRIBUTE))


def income_band(income_desc: Column | str) -> Column:
    """Map an income range such as ``100-139K`` to a band by its first number, or to ``Unknown`` if it has none."""
    income_thousands = regexp_substr(income_desc, lit("[0-9]+")).cast("double")
    band_cases = [
        when(income_thousands >= lower_bound, band)
        for band, lower_bound in reversed(INCOME_BANDS.items())
    ]
    return fill_unknown(coalesce(*band_cases))
