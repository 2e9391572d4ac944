"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    regexp_extract,
    struct,
    translate,
    xxhash64,
)

from tillmart.frames import unique_column_name
from tillmart.operators.joins import lookup_join

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def utf8(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return or_empty(text).cast("binary")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if absent."""
    return regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, 2)


def document_key() -> Column:
    """Build a composite key that distinguishes documents with duplicate or null ids. Keys sort by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def exclude_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows whose ``document_key`` is in the single-column DataFrame ``keys``, preserving all columns."""
    key_col = unique_column_name("_key", documents)
    return lookup_join(
        documents.withColumn(key_col, document_key()),
        keys.toDF(key_col),
        key_col,
        "left_anti",
    ).drop(key_col)


def select_unique_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per ``document_key`` in the single-column DataFrame ``keys``, preserving all columns."""
    key_col = unique_column_name("_key", documents)
    # Match the other side's key type exactly so the join reuses the aggregate's partitioning and shuffles text only once.
    deduplicated = documents.withColumn(
        key_col, document_key().cast(keys.schema[0].dataType)
    ).dropDuplicates([key_col])
    return deduplicated.join(keys.toDF(key_col), key_col, "left_semi").drop(key_col)
