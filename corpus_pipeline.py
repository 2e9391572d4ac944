"""Pretraining corpus pipeline: quality filtering, near-deduplication, benchmark decontamination and tokenisation.

Each stage takes the previous stage's output and the directory containing the ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.llm.decontamination import drop_contaminated
from tillmart.llm.quality import drop_low_quality
from tillmart.llm.queries import quality_model, read_corpus_table, tokenise_documents
from tillmart.llm.simhash import drop_near_duplicates
from tillmart.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled subset."""
    return drop_low_quality(
        docs, quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which less than 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests to verify that they decode to the original text."""
    return tokenise_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage.

    Null text is treated as empty throughout, and at most one document with no words is kept. Duplicate rows are
    reduced to one. Extra columns pass through all but the last stage, and empty input produces empty output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
