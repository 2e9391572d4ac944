"""Token counting with a persistent cache, so each distinct text is encoded only once per tokenizer across runs.

The cache is a folder with one Parquet table of ``digest`` and ``n_tokens`` per tokenizer version. The tables are
append-only, so an interrupted, repeated or concurrent run can at worst write duplicate entries.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, unhex

from tillmart.llm.batches import (
    cut_into_words,
    sizes_to_offsets,
    map_text_batches,
    uncut,
)
from tillmart.llm.documents import or_empty, utf8
from tillmart.operators.joins import lookup_join
from tillmart.scratch import materialize
from tillmart.sources.files import list_folder, escape_glob_path

_TEXTS_PER_BATCH = 500


class TokenCounter(NamedTuple):
    """A function that counts the tokens in UTF-8 texts, with a version hash of everything that affects the counts."""

    version: str
    count: Callable[[list[bytes]], np.ndarray]


def load_counter(path: str) -> TokenCounter:
    """Load a token counter from a ``tokenizers`` file (.json) or a ``sentencepiece`` file (.model).

    Special tokens, truncation and padding are disabled. The version depends on the file content and library version.
    """
    content = Path(path).read_bytes()
    if path.endswith(".json"):
        library = tokenizers
        count_fn = _build_tokenizers_counter(content)
    elif path.endswith(".model"):
        library = sentencepiece
        count_fn = _build_sentencepiece_counter(content)
    else:
        raise ValueError(f"a tokenizer file ends in .json or .model: {path}")
    library_version = f"{library.__name__} {library.__version__}\n".encode()
    return TokenCounter(hashlib.sha256(library_version + content).hexdigest(), count_fn)


def count_tokens(
    documents: DataFrame,
    counter: TokenCounter,
    cache_folder: str,
    normalise: Callable[[Column], Column] = or_empty,
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes``, ``n_tokens`` and SHA-256 ``digest`` of its normalised text.

    Texts that are equal after ``normalise`` share a cache entry. The default only replaces null with the empty string
    (zero tokens), since any other change could alter a count. Only digests are joined to the cache. With few cache
    misses, only the uncached texts are shuffled; otherwise each task shuffles one copy of each of its texts.

    Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    table_path = f"{cache_folder}/tokenizer={counter.version}"
    texts = documents.select("doc_id", or_empty(normalise(col("text"))).alias("text"))
    texts = texts.withColumn("digest", unhex(sha2(utf8("text"), 256)))
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    digests = materialize(texts.select("doc_id", n_bytes, "digest"), "digests")

    uncached = (
        digests.select("digest")
        .distinct()
        .join(_read_cached_counts(spark, table_path), "digest", "left_anti")
    )
    cache_misses = materialize(uncached, "misses")
    if not cache_misses.isEmpty():
        new_texts = (
            texts.select("digest", "text")
            .dropDuplicates(["digest"])
            .join(cache_misses, "digest", "left_semi")
        )
        new_counts = new_texts.select(
            "digest",
            map_text_batches(counter.count, "bigint", "text").alias("n_tokens"),
        )
        new_counts.write.mode("append").parquet(table_path)

    counts = (
        _read_cached_counts(spark, table_path)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return lookup_join(digests, counts, "digest", "left").select(
        "doc_id", "n_bytes", "n_tokens", "digest"
    )


def _read_cached_counts(spark: SparkSession, table_path: str) -> DataFrame:
    paths = (
        [escape_glob_path(table_path)]
        if list_folder(spark, *table_path.rsplit("/", 1))
        else []
    )
    return spark.read.schema("digest binary, n_tokens bigint").parquet(*paths)


def _build_tokenizers_counter(content: bytes) -> Callable[[list[bytes]], np.ndarray]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    split_fn = cut_into_words if _supports_per_word_counting(tokenizer) else uncut

    def count_batch_tokens(texts: list[bytes]) -> np.ndarray:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        unique_segments, indices, offsets = split_fn(texts)
        token_counts = np.zeros(len(unique_segments), np.int64)
        for start in range(0, len(unique_segments), _TEXTS_PER_BATCH):
            batch_slice = slice(start, start + _TEXTS_PER_BATCH)
            encodings = tokenizer.encode_batch_fast(
                unique_segments[batch_slice].to_pylist(), add_special_tokens=False
            )
            token_counts[batch_slice] = list(map(len, encodings))
        return np.diff(sizes_to_offsets(token_counts[indices])[offsets])

    return count_batch_tokens


def _supports_per_word_counting(tokenizer: tokenizers.Tokenizer) -> bool:
    """Check whether per-word token counts sum to the text's count, so each distinct word can be encoded just once."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip or re.search(r"\s", token.content) for token in added_tokens
        )
    )


def _build_sentencepiece_counter(content: bytes) -> Callable[[list[bytes]], np.ndarray]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: np.array(
        [len(processor.encode(text.decode(errors="replace"))) for text in texts],
        np.int64,
    )
