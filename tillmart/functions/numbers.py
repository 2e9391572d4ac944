"""Parse numbers and monetary amounts from raw strings.

Spark's casts accept invalid input (``NaN``, ``1d``, control characters) and reject valid padding (no-break spaces),
so the regexes below define the accepted formats. Malformed values become null instead of raising an error.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, octet_length, rint, when

from tillmart.functions.text import strip_text
from tillmart.schemas import MONEY_TYPE

_PADDING = r"\p{IsWhite_Space}*+"
WHOLE_NUMBER_PATTERN = rf"\A{_PADDING}[+-]?+[0-9]++{_PADDING}\z"
NUMBER_PATTERN = rf"\A{_PADDING}[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+{_PADDING}\z"


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign and optional surrounding whitespace."""
    return when(text.rlike(WHOLE_NUMBER_PATTERN), cast_validated_number(text, "bigint"))


def number(text: Column) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    value = cast_validated_number(text, "double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def parse_money(text: Column) -> Column:
    """Parse a monetary amount rounded to cents, returning null if it is malformed or overflows ``MONEY_TYPE``."""
    return round_money(number(text))


def cast_validated_number(text: Column, data_type: str) -> Column:
    """Cast an already validated numeric string to ``data_type`` without rechecking its format."""
    return coalesce(text.try_cast(data_type), strip_text(text).try_cast(data_type))


def cast_validated_money(text: Column) -> Column:
    """Cast an already validated string to ``MONEY_TYPE``. Most discounts are ``"0"``, which skips parsing.

    With a bare ``when``, Spark would push predicates on the amount into the branches and parse the string again.
    """
    return coalesce(
        when(text == "0", lit(0).cast(MONEY_TYPE)),
        round_money(cast_validated_number(text, "double")),
    )


def is_valid_integer(text: Column, value: Column) -> Column:
    """Check whether ``whole_number`` accepts ``text``, given its ``value`` from ``cast_validated_number``."""
    return value.isNotNull() & (
        _digit_count_matches_length(value, text, 18) | text.rlike(WHOLE_NUMBER_PATTERN)
    )


def is_valid_money(text: Column, amount: Column) -> Column:
    """Check whether ``parse_money`` accepts ``text``, given its ``amount`` from ``cast_validated_money``."""
    return amount.isNotNull() & ((text == "0") | text.rlike(NUMBER_PATTERN))


def is_plain_integer(text: Column, max_digits: int) -> Column:
    """Fast-path check for an integer with no surrounding characters and up to ``max_digits`` digits (at most 18)."""
    return _digit_count_matches_length(
        text.try_cast("bigint"), text, max_digits
    ) | text.rlike(rf"\A-?+[0-9]{{1,{max_digits}}}+\z")


def is_plain_amount(text: Column) -> Column:
    """Fast-path check for common monetary formats. It never accepts a malformed value."""
    return (text == "0") | text.rlike(r"\A-?+[0-9]{1,9}+(?:\.[0-9]++)?+\z")


def round_money(amount: Column) -> Column:
    """Convert a double to ``MONEY_TYPE``: scale to cents as a double, then round half to even, removing float noise."""
    cents = rint(amount * 100).try_cast("bigint").try_cast("decimal(12,0)")
    return (cents * lit(Decimal("0.01"))).cast(MONEY_TYPE)


def normalise_discount_sign(amount: Column) -> Column:
    """Make a discount non-positive, since point-of-sale systems sometimes record it as a positive amount."""
    return -F.abs(amount)


def _digit_count_matches_length(value: Column, text: Column, max_digits: int) -> Column:
    """Check whether the value's digit count equals the string's byte length: if so, it is all digits and needs no regex."""
    min_value_by_length = lit([0] + [10**exponent for exponent in range(1, max_digits)])
    return value >= get(min_value_by_length, octet_length(text) - 1)
