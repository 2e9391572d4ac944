"""Synthetic text samples for the corpus tests."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
from tillmart.llm import queries

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wü".split()

TEXT_EDGE_CASES = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "It's 12,345.6!  They'LL   go\t\tnow \n \r\n end ",
    "ÉCOLE école İstanbul ΟΔΟΣ ß ẞ \u212a 日本語のテキスト 👩‍👩‍👧 e\u0301",
    "no\u00a0break \u2003 wide\x1c \x1f\x85 \x00 nul\x0b\x0c",
    "before<|endoftext|> after <|endoftext|>\n<s></s>",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, varied enough that texts from different seeds have no overlapping passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )
