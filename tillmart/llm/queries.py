"""Run the corpus operators with their production settings on a directory of Parquet tables.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``labels``, each as ``<table>.parquet``. Vocabulary
files are read from the directory set by the ``TOKENIZER_DIR`` environment variable, unless one is passed explicitly.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    length,
    log2,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tillmart.llm.archive import (
    PAGE_ID_FIELD,
    REFERS_TO_PAGE_FIELD,
    archive_pages,
    read_archive,
)
from tillmart.llm.bpe import Vocabulary, encode_and_decode
from tillmart.llm.decontamination import find_contamination
from tillmart.llm.html_extraction import extract_main_text
from tillmart.llm.quality import MIN_SCORE, QualityModel, fit_quality_model
from tillmart.llm.simhash import find_near_duplicate_groups
from tillmart.llm.token_counts import count_tokens, load_counter
from tillmart.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tillmart.llm.warc import base32_sha1, extract_header_field
from tillmart.scratch import new_scratch_path

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024
LABEL_FOLDS = 5
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet table from the corpus directory, with all its columns."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarise the matched items."""
    contamination = find_contamination(
        *[
            read_corpus_table(spark, corpus_dir, name)
            for name in ("documents", "benchmark")
        ]
    )
    items_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("long")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        sha2(items_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession,
    corpus_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context length. Defaults to a new, empty cache."""
    counter = load_counter(_resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    documents = read_corpus_table(spark, corpus_dir, "documents")
    counts = count_tokens(
        documents, counter, cache_dir or new_scratch_path(spark, "token-cache")
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to similarity to rule-matched URLs."""
    return classify_urls(read_corpus_table(spark, corpus_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    model = quality_model(documents, read_corpus_table(spark, corpus_dir, "labels"))
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_main_text(read_corpus_table(spark, corpus_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def archived_pages(
    spark: SparkSession, corpus_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return each record's metadata."""
    pages = read_corpus_table(spark, corpus_dir, "pages")
    archive_path = archive_dir or new_scratch_path(spark, "archive")
    archive_pages(pages, archive_path)
    record = col("record")
    id_type = pages.schema["page_id"].dataType
    return read_archive(spark, archive_path).select(
        extract_header_field(record, PAGE_ID_FIELD).cast(id_type).alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1("payload").alias("payload_digest"),
        extract_header_field(record, "WARC-Type").alias("record_type"),
        extract_header_field(record, REFERS_TO_PAGE_FIELD)
        .cast(id_type)
        .alias("refers_to"),
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return tokenise_documents(read_corpus_table(spark, corpus_dir, "documents")).drop(
        "token_ids"
    )


def quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality model on four label folds, holding out the fifth for evaluation.

    The only metadata feature is the log2 bucket of ``n_chars``, if that column exists. Language and source are
    excluded because using them would drop entire categories of good text.
    """
    size_bucket = floor(log2(col("n_chars").try_cast("double") + 1))
    metadata = [size_bucket] if "n_chars" in documents.columns else []
    return fit_quality_model(documents, labels.filter(~_is_held_out()), metadata)


def tokenise_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's ``token_ids`` and token count, with SHA-256 digests of the packed ids and decoded bytes."""
    vocabulary = Vocabulary.from_file(
        _resolve_tokenizer_path(ENCODING_RANKS, tokenizer_dir)
    )
    return encode_and_decode(documents, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout fold. False for null ids, which have no label to hold out."""
    return (
        crc32(col("doc_id").cast("string").cast("binary")) % LABEL_FOLDS
    ).eqNullSafe(0)


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(
        tokenizer_dir or os.environ[TOKENIZER_FOLDER_VARIABLE], filename
    )
