"""Tests for column expressions against Python reference implementations. All malformed inputs are synthetic."""

import csv
import io
import math
import random
import re
import sys
import unicodedata
from datetime import date
from decimal import Decimal

import pytest

from tests.building import AMOUNT_EDGE_CASES, INTEGER_EDGE_CASES
from tillmart.functions.numbers import number
from tillmart.functions.text import WHITE_SPACE


@pytest.fixture(scope="module")
def spellings():
    rng = random.Random(1)
    fuzz_inputs = [
        "".join(rng.choices("0019955.+-eE \xa0\x00d", k=rng.randint(1, 7)))
        for _ in range(4000)
    ]
    return [
        *INTEGER_EDGE_CASES,
        *AMOUNT_EDGE_CASES,
        str(-(2**63)),
        str(2**63 - 1),
        "9999999999.995",
        *fuzz_inputs,
    ]


def reference_parse_number(text):
    stripped = (text or "").strip(WHITE_SPACE)
    is_number = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", stripped, re.ASCII
    )
    return float(stripped) if is_number and math.isfinite(float(stripped)) else None


def reference_parse_integer(text):
    stripped = (text or "").strip(WHITE_SPACE)
    return (
        int(stripped)
        if re.fullmatch("[+-]?[0-9]+", stripped) and -(2**63) <= int(stripped) < 2**63
        else None
    )


def reference_parse_money(text):
    value = reference_parse_number(text)
    return (
        Decimal(round(value * 100)) / 100
        if value is not None and abs(value * 100) < 10**12 - 0.5
        else None
    )


def test_whitespace_matches_unicode_definition():
    separators = {
        chr(codepoint)
        for codepoint in range(sys.maxunicode)
        if unicodedata.category(chr(codepoint)).startswith("Z")
    }
    assert set(WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")
