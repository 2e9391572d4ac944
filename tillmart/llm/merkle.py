"""Merkle tree document fingerprints: equal roots mean equal texts, and differing branches locate the edits.

The leaves are newline-delimited paragraphs. A section ends at a blank line, and also after about every eighth
paragraph. These boundaries depend on the paragraph digest (content-defined chunking), so an insertion leaves other
sections unchanged. Each leaf also stores short sentence digests to locate edits within a changed paragraph.
Trees contain no text, so they can be stored and compared with later versions without the source document.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from itertools import islice
from struct import iter_unpack, pack
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from tillmart.llm.batches import map_text_batches

PARAGRAPHS_PER_SECTION = 8

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_PARAGRAPHS_TYPE = (
    "array<struct<digest: binary, start: bigint, end: bigint, sentences: binary>>"
)
TREE_TYPE = f"struct<root: string, sections: array<struct<digest: binary, paragraphs: {_PARAGRAPHS_TYPE}>>>"
COMPARISON_TYPE = f"struct<equal: boolean, likeness: double, removed: {_SPANS_TYPE}, added: {_SPANS_TYPE}>"

# Domain separation: each level has its own hash prefix, so leaf text can't be mistaken for an internal node.
_LEAF, _SECTION, _ROOT = b"\x00", b"\x01", b"\x02"

_SPACE_AFTER_SENTENCE = re.compile(rb" (?<=[.!?] )")
# Each sentence is packed as its 64-bit digest and its length in code points.
_SENTENCE_STRUCT_FORMAT = "<QI"
_TREES_PER_BATCH = 64


class _Comparison(NamedTuple):
    equal: bool
    likeness: float
    removed: list[tuple[int, int]]
    added: list[tuple[int, int]]


def merkle_tree(text: Column | str) -> Column:
    """Build a text's SHA-256 Merkle tree as a ``TREE_TYPE`` column, with a hex-encoded ``root``.

    Paragraph spans are zero-based, end-exclusive code point offsets. Null is treated as empty text, which has one
    empty paragraph. Each row gets one value, independent of other rows or duplicates.
    """
    return map_text_batches(
        lambda texts: [_build_tree(text_bytes) for text_bytes in texts], TREE_TYPE, text
    )


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Return the diff of two trees as a ``COMPARISON_TYPE`` column, or null if either tree is null.

    ``removed`` holds the spans of old sentences missing from the new text, and ``added`` the reverse. Matching
    sections and paragraphs are skipped. ``likeness`` is a similarity score from 0 to 1: the fraction of both texts
    outside those spans. Duplicate paragraphs and sentences are matched one-to-one, earliest first. Moved content
    still matches, so only ``equal`` distinguishes a reordered text from the original.
    """
    spark_type = DataType.fromDDL(COMPARISON_TYPE)
    arrow_type = to_arrow_type(spark_type)

    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        results = []
        for start in range(0, len(old_trees), _TREES_PER_BATCH):
            batch_slice = slice(start, start + _TREES_PER_BATCH)
            results += map(
                _compare,
                _arrow_to_python(old_trees[batch_slice]),
                _arrow_to_python(new_trees[batch_slice]),
            )
        return pa.array(results, arrow_type)

    return arrow_udf(compare, spark_type)(old, new)


def _build_tree(text: bytes) -> tuple:
    sections, paragraphs, start = [], [], 0
    lines = text.split(b"\n")
    for line_number, line in enumerate(lines, 1):
        digest = sha256(_LEAF + line).digest()
        end = start + len(line.decode(errors="replace"))
        paragraphs.append((digest, start, end, _pack_sentences(line)))
        start = end + 1
        if (
            line_number == len(lines)
            or not line.strip()
            or digest[0] % PARAGRAPHS_PER_SECTION == 0
        ):
            sections.append((_branch_digest(_SECTION, paragraphs), paragraphs))
            paragraphs = []
    return _branch_digest(_ROOT, sections).hex(), sections


def _pack_sentences(paragraph: bytes) -> bytes:
    sentences = _SPACE_AFTER_SENTENCE.split(paragraph)
    return b"".join(
        [
            pack(
                _SENTENCE_STRUCT_FORMAT,
                xxh3_64_intdigest(s),
                len(s.decode(errors="replace")),
            )
            for s in sentences
        ]
    )


def _branch_digest(level_prefix: bytes, children: list[tuple]) -> bytes:
    return sha256(level_prefix + b"".join(child[0] for child in children)).digest()


def _arrow_to_python(values: pa.Array) -> list:
    """Convert a nested Arrow array column by column, which is several times faster than Arrow's per-value conversion."""
    if pa.types.is_struct(values.type):
        names = values.type.names
        rows = [
            dict(zip(names, row, strict=True))
            for row in zip(*map(_arrow_to_python, values.flatten()), strict=True)
        ]
        return [
            row if valid else None
            for row, valid in zip(
                rows, _arrow_to_python(values.is_valid()), strict=True
            )
        ]
    if pa.types.is_list(values.type):
        items = iter(_arrow_to_python(values.flatten()))
        return [
            list(islice(items, length))
            for length in _arrow_to_python(values.value_lengths().fill_null(0))
        ]
    return values.to_numpy(zero_copy_only=False).tolist()


def _compare(old: dict | None, new: dict | None) -> _Comparison | None:
    if old is None or new is None:
        return None
    if old["root"] == new["root"]:
        return _Comparison(True, 1.0, [], [])
    old_leaves = _flatten_paragraphs(
        _find_unmatched_nodes(old["sections"], new["sections"])
    )
    new_leaves = _flatten_paragraphs(
        _find_unmatched_nodes(new["sections"], old["sections"])
    )
    old_only = _find_unmatched_nodes(old_leaves, new_leaves)
    new_only = _find_unmatched_nodes(new_leaves, old_leaves)
    removed = _find_unmatched_spans(old_only, new_only)
    added = _find_unmatched_spans(new_only, old_only)
    # Count each sentence's trailing space or newline so that blank lines and empty texts have non-zero weight.
    changed_chars = sum(end - start + 1 for start, end in removed + added)
    total_chars = sum(
        tree["sections"][-1]["paragraphs"][-1]["end"] + 1 for tree in (old, new)
    )
    return _Comparison(False, 1 - changed_chars / total_chars, removed, added)


def _find_unmatched_nodes(nodes: list[dict], other_nodes: list[dict]) -> list[dict]:
    remaining = Counter([node["digest"] for node in other_nodes])
    unmatched = []
    for node in nodes:
        if remaining.get(node["digest"]):
            remaining[node["digest"]] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _flatten_paragraphs(sections: list[dict]) -> list[dict]:
    return [paragraph for section in sections for paragraph in section["paragraphs"]]


def _find_unmatched_spans(
    paragraphs: list[dict], other_paragraphs: list[dict]
) -> list[tuple[int, int]]:
    """Return the spans of sentences missing from ``other_paragraphs``, merging adjacent spans."""
    remaining = Counter(
        iter_unpack(
            _SENTENCE_STRUCT_FORMAT,
            b"".join([other["sentences"] for other in other_paragraphs]),
        )
    )
    spans: list[tuple[int, int]] = []
    for paragraph in paragraphs:
        start = paragraph["start"]
        for sentence in iter_unpack(_SENTENCE_STRUCT_FORMAT, paragraph["sentences"]):
            end = start + sentence[1]
            if remaining.get(sentence):
                remaining[sentence] -= 1
            elif spans and spans[-1][1] + 1 == start:
                spans[-1] = spans[-1][0], end
            else:
                spans.append((start, end))
            start = end + 1
    return spans
