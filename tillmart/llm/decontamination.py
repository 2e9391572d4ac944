"""Detect benchmark contamination with a prefix-filtered set similarity join, using only DataFrame operations.

Each window of benchmark words is represented as a set of shingles with their offsets. A document span that meets the
containment threshold must contain one of the window's few rarest shingles, known as its prefix. The corpus is therefore
scanned twice: once to count the benchmark shingles, and once to match the prefixes. Length and position filters drop
candidates whose window would not fit in the document, and the rest are verified word by word.

Full texts are never shuffled. Benchmark shingle hashes are broadcast in blocks of bounded size, and the scan emits
only the few context words around each match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    collect_set,
    decode,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillmart.frames import union_by_name
from tillmart.llm.documents import document_key, utf8, exclude_documents
from tillmart.operators.joins import lookup_join
from tillmart.scratch import materialize

# A run of ASCII digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

SHINGLES_PER_BROADCAST = 5_000_000


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching benchmark passages and flagging a document as contaminated.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches a document
    span of equal length that has at least ``min_containment`` of its shingles at the same offsets, so 1 requires an
    exact word match. A document is contaminated if matching spans cover at least ``min_hit_percent`` of its words.
    """

    window_words: int = 13
    shingle_words: int = 5
    min_containment: float = 1.0
    min_hit_percent: float = 5

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "windows and shingles need a word, and min_containment must be above 0 and at most 1"
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    shingles_per_broadcast: int = SHINGLES_PER_BROADCAST,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` and matched ``spans`` per document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Spans are zero-based, end-exclusive word ranges and may
    overlap. The last column is the row's ``document_key``.

    Null or empty text has no words and is never contaminated. Items with a null id count towards hits but are omitted
    from ``item_ids``. Rows are deduplicated on id and text, so a duplicate or null id with different text is a separate
    document. Other columns are ignored, and an empty benchmark flags no documents.
    """
    windows = materialize(_build_benchmark_windows(benchmark, rule), "windows")
    shingles = materialize(_explode_window_shingles(windows), "shingles")
    widths = sorted(row.width for row in windows.select("width").distinct().collect())
    positions = _explode_word_positions(
        documents, widths or [rule.shingle_words], rule.window_words
    )

    shingle_counts = union_by_name(
        materialize(
            positions.join(block, "shingle", "left_semi").groupBy("shingle").count(),
            "shingle-counts",
        )
        for block in _split_broadcast_blocks(shingles, shingles_per_broadcast)
    )
    prefixes = materialize(
        _select_prefix_shingles(shingles, shingle_counts).join(windows, "window_id"),
        "prefixes",
    )
    candidates = union_by_name(
        materialize(_filter_candidate_positions(positions, block), "matches")
        for block in _split_broadcast_blocks(prefixes, shingles_per_broadcast)
    )
    hits = _verify_candidates(
        lookup_join(candidates.filter("matched"), prefixes, "shingle")
    )
    return _aggregate_hits_by_document(
        union_by_name(
            [candidates.filter("position = 0").select("key", "n_words"), hits]
        ),
        rule,
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns and any duplicate clean rows."""
    contaminated_keys = (
        find_contamination(documents, benchmark, rule)
        .filter("contaminated")
        .select("key")
    )
    return exclude_documents(documents, materialize(contaminated_keys, "contaminated"))


def _extract_normalised_words() -> Column:
    """Extract the words of ``text``, normalised for ASCII case-insensitive comparison.

    The UTF-8 bytes are decoded as Latin-1 and lowercased, which is many times faster than ``translate``. Apart from
    A-Z, this changes only the lead bytes of two-byte characters, which remain distinguishable by their length.
    """
    return regexp_extract_all(
        lower(decode(utf8("text"), "ISO-8859-1")), lit(WORD_PATTERN), 0
    )


def _shingle_hash(start: Column, width: Column, max_width: int) -> Column:
    """Hash ``width`` elements of ``words`` from ``start``. Null padding up to ``max_width`` doesn't affect the hash."""
    return xxhash64(
        width,
        *[
            when(width > offset, get("words", start + offset))
            for offset in range(max_width)
        ],
    )


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the distinct windows with their item ids, shingle ``width`` and ``hashes``, and required match count."""
    starts = sequence(lit(1), greatest(size("words") - rule.window_words + 1, lit(1)))
    width = least(size("words"), lit(rule.shingle_words))
    offsets = sequence(lit(0), size("words") - width)
    return (
        benchmark.select("item_id", _extract_normalised_words().alias("words"))
        .filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", "start", rule.window_words).alias("words"))
        .agg(collect_set("item_id").alias("item_ids"))
        .select(
            monotonically_increasing_id().alias("window_id"),
            col("words").alias("window"),
            "item_ids",
            width.alias("width"),
            transform(
                offsets, lambda offset: _shingle_hash(offset, width, rule.shingle_words)
            ).alias("hashes"),
            ceil(F.round(size(offsets) * rule.min_containment, 9)).alias("needed"),
        )
    )


def _explode_window_shingles(windows: DataFrame) -> DataFrame:
    prefix_length = size("hashes") - col("needed") + 1
    return windows.select(
        "window_id",
        prefix_length.alias("prefix_length"),
        posexplode("hashes").alias("offset", "shingle"),
    )


def _explode_word_positions(
    documents: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Return one row per word position and shingle width, with the ``context`` an overlapping window could cover.

    Texts with no words still get position 0. Codegen only evaluates the context slice for rows that pass the next join.
    """
    position = col("position")
    hashes = [_shingle_hash(position, lit(width), width) for width in widths]
    context_start = greatest(position - window_words + 1, lit(0))
    return (
        documents.select(
            document_key().alias("key"), _extract_normalised_words().alias("words")
        )
        .withColumn(
            "position",
            explode(sequence(lit(0), greatest(size("words") - widths[0], lit(0)))),
        )
        .withColumn(
            "shingle", hashes[0] if len(hashes) == 1 else explode(array(*hashes))
        )
        .select(
            "key",
            "position",
            "shingle",
            size("words").alias("n_words"),
            context_start.alias("context_start"),
            F.slice("words", context_start + 1, 2 * window_words - 1).alias("context"),
        )
    )


def _split_broadcast_blocks(shingles: DataFrame, block_size: int) -> list[DataFrame]:
    """Bucket the distinct hashes of a materialised table into broadcast blocks of up to roughly ``block_size`` rows."""
    num_blocks = max(math.ceil(shingles.count() / block_size), 1)
    hashes = shingles.select("shingle").distinct().withColumn("matched", lit(True))
    return [
        broadcast(hashes.filter(pmod("shingle", lit(num_blocks)) == block))
        for block in range(num_blocks)
    ]


def _select_prefix_shingles(
    shingles: DataFrame, shingle_counts: DataFrame
) -> DataFrame:
    """Select the rarest shingles of each window, then drop those that appear in no document."""
    by_frequency = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    return (
        lookup_join(shingles, shingle_counts, "shingle", "left")
        .withColumn("rank", row_number().over(by_frequency))
        .filter((col("rank") <= col("prefix_length")) & col("count").isNotNull())
        .select("window_id", "shingle", "offset")
    )


def _filter_candidate_positions(
    positions: DataFrame, prefix_hashes: DataFrame
) -> DataFrame:
    """Keep positions that match a prefix shingle, plus each document's first position to retain its word count."""
    return (
        positions.join(prefix_hashes, "shingle", "left")
        .filter(col("matched") | (col("position") == 0))
        .withColumn("context", when(col("matched"), col("context")))
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window is within the document's bounds and meets the containment threshold."""
    length = size("window")
    start = col("position") - col("offset")
    in_bounds = (
        (length <= col("n_words")) & (start >= 0) & (start + length <= col("n_words"))
    )

    def shingle_matches(index: Column) -> Column:
        document_shingle = F.slice(
            "context", start - col("context_start") + index, "width"
        )
        return document_shingle == F.slice("window", index, "width")

    match_count = size(
        F.filter(sequence(lit(1), length - col("width") + 1), shingle_matches)
    )
    span = struct(start.alias("start"), (start + length).alias("end"))
    return candidates.filter(when(in_bounds, match_count >= col("needed"))).select(
        "key", "n_words", "item_ids", span.alias("span")
    )


def _aggregate_hits_by_document(hits: DataFrame, rule: ContaminationRule) -> DataFrame:
    def accumulate_coverage(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        covered_words = acc["words"] + end - greatest(acc["end"], span["start"])
        return struct(end.alias("end"), covered_words.alias("words"))

    initial_coverage = struct(lit(0).alias("end"), lit(0).alias("words"))
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= rule.min_hit_percent * col("n_words")
    )
    return (
        hits.groupBy("key", col("n_words").cast("long").alias("n_words"))
        .agg(
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
            sort_array(collect_set("span")).alias("spans"),
        )
        .withColumn(
            "n_hit",
            aggregate("spans", initial_coverage, accumulate_coverage)["words"].cast(
                "long"
            ),
        )
        .select(
            "key.doc_id",
            "n_words",
            "n_hit",
            is_contaminated.alias("contaminated"),
            "item_ids",
            "spans",
            "key",
        )
    )
