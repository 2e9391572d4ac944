"""Score document quality with a factorisation machine over hashed word, structural and metadata features.

Executors extract features from a bounded sample of the labelled documents, and the model is fitted to that sample.
The model has a fixed size of under 3 MB and scores each full text map-side, without a shuffle.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillmart.llm.batches import map_text_batches
from tillmart.llm.factorisation import (
    FactorisationMachine,
    SparseRow,
    fit_factorisation_machine,
)

MAX_EXAMPLES = 10_000
MIN_SCORE = 0.3

_WORD_SLOTS = 2**16
_METADATA_SLOTS = 2**12
_STRUCTURE_SLOTS = 32
_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    _PUNCTUATION.encode(),
    bytes(ord(char) for char in string.punctuation if char not in _PUNCTUATION),
)
_BYTE_CLASS_MASKS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES], np.int64
)
# Word features have unit L2 norm. Structural features are upweighted because they generalise to unseen vocabulary.
_STRUCTURE_SCALE = 4.0


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the categorical ``metadata`` expressions used to train it."""

    machine: FactorisationMachine
    metadata: Sequence[Column | str] = ()

    def score(self) -> Column:
        """Return the probability, from 0 to 1, that a row's ``text`` is high quality.

        Null text is scored as empty text. Null metadata is its own category, and categories unseen in training
        contribute nothing. Identical rows get identical scores, and no other columns are read.
        """
        machine = self.machine

        def score_batch(texts: list[bytes], metadata: list[list[int]]) -> np.ndarray:
            return machine.probabilities(_extract_feature_rows(texts, metadata))

        return map_text_batches(
            score_batch, "double", "text", _hash_metadata_features(self.metadata)
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a model to the documents that have a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    At most ``max_examples`` documents are sampled by id hash, so the model doesn't depend on row order or
    partitioning. Null labels and ids are ignored, multiple labels for an id are averaged, and documents are
    deduplicated by id. With no training examples, every score is 0.5.
    """
    mean_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    matched_labels = mean_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sample = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    content = struct("text", _hash_metadata_features(metadata).alias("metadata"))
    row_type = "struct<slots: array<int>, values: array<float>>"
    examples = (
        documents.select("doc_id", content.alias("content"))
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("content").alias("content"))
        .select(
            "doc_id",
            "label",
            map_text_batches(
                _extract_feature_rows, row_type, "content.text", col("content.metadata")
            ),
        )
        .toDF("doc_id", "label", "row")
        .toArrow()
        .sort_by("doc_id")
    )
    rows = [
        (row["slots"].values.to_numpy(), row["values"].values.to_numpy())
        for row in examples["row"]
    ]
    machine = fit_factorisation_machine(
        rows,
        examples["label"].to_numpy(),
        _WORD_SLOTS + _METADATA_SLOTS + _STRUCTURE_SLOTS,
    )
    return QualityModel(machine, tuple(metadata))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving all columns and duplicates."""
    return documents.filter(model.score() >= min_score)


def _hash_metadata_features(metadata: Sequence[Column | str]) -> Column:
    hashes = [xxhash64(lit(index), column) for index, column in enumerate(metadata)]
    return array(
        *[_WORD_SLOTS + pmod(hashed, lit(_METADATA_SLOTS)) for hashed in hashes]
    ).cast("array<int>")


def _extract_feature_rows(
    texts: list[bytes], metadata: list[list[int]]
) -> list[SparseRow]:
    return [
        _extract_features(text, slots)
        for text, slots in zip(texts, metadata, strict=True)
    ]


def _extract_features(text: bytes, metadata_slots: list[int]) -> SparseRow:
    """Build a sparse feature row, weighting words by the square root of their relative term frequency.

    Counts are aggregated by hash slot, so a row has at most one entry per word slot regardless of text length.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(crc32, words), np.uint32, len(words))
    word_slots, counts = np.unique(hashes % _WORD_SLOTS, return_counts=True)
    term_frequencies = counts / max(len(words), 1)
    structural_features = _extract_structural_features(text, words, term_frequencies)
    structure_slots = (
        _WORD_SLOTS + _METADATA_SLOTS + np.arange(len(structural_features))
    )
    slots = np.concatenate([word_slots, metadata_slots, structure_slots])
    values = np.concatenate(
        [np.sqrt(term_frequencies), np.ones(len(metadata_slots)), structural_features]
    )
    return slots.astype(np.int32), values.astype(np.float32)


def _extract_structural_features(
    text: bytes, words: list[bytes], term_frequencies: np.ndarray
) -> np.ndarray:
    """Return a bias term followed by character, word and line statistics, most of which are small for prose."""
    lines = Counter(filter(None, map(bytes.strip, text.split(b"\n"))))
    # Smooth the denominators with pseudocounts so that very short texts don't get extreme ratios.
    byte_count = len(text) + 50
    word_count = len(words) + 10
    line_count = lines.total() + 2
    byte_class_ratios = (
        _BYTE_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / byte_count
    )
    statistics = [
        term_frequencies.max(initial=0) * len(words) / word_count,
        (len(words) - len(term_frequencies)) / word_count / 2,
        sum(map(operator.eq, words, words[1:])) / word_count,
        math.log1p(byte_count / word_count) / 8,
        math.log1p(len(words)) / 32,
        (lines.total() - len(lines)) / line_count,
        sum(
            count
            for line, count in lines.items()
            if not line.endswith((b".", b"?", b'"'))
        )
        / line_count
        / 2,
    ]
    return np.concatenate(
        [
            [1.0],
            _STRUCTURE_SCALE * byte_class_ratios,
            _STRUCTURE_SCALE * np.array(statistics),
        ]
    )
