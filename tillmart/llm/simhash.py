"""Near-duplicate document detection with SimHash: similar texts have fingerprints with a small Hamming distance.

Texts are scanned once and never shuffled during the search. Fingerprints are deduplicated before the trie join in
``hamming``, and the near-duplicate groups are the connected components of the resulting edges.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from xxhash import xxh64_digest

from tillmart.llm.batches import map_text_batches
from tillmart.llm.documents import document_key, select_unique_documents
from tillmart.llm.hamming import BITS, find_hamming_edges
from tillmart.operators.graph import connected_components
from tillmart.operators.joins import lookup_join
from tillmart.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLES_PER_BATCH = 50_000


def simhash(text: Column | str, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a bigint: a bit is 1 if it is set in the XXH64 hash of more than half the shingles.

    Text is split on ASCII whitespace and ASCII-lowercased. Every occurrence of a shingle is counted. A text with fewer
    than ``shingle_size`` words forms a single shingle, and a null or blank text has fingerprint 0.
    """
    if shingle_size < 1:
        raise ValueError("a shingle needs a word")
    return map_text_batches(
        lambda texts: [_compute_fingerprint(doc, shingle_size) for doc in texts],
        "bigint",
        text,
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, so all blank texts share a group.
    Duplicate rows and rows with null ids are preserved, and a group with only null ids has a null ``component_id``.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = _fingerprint_documents(documents, shingle_size)
    clusters = materialize(
        _cluster_fingerprints(fingerprints, max_distance), "fingerprint-groups"
    )
    min_ids = clusters.groupBy("group").agg(F.min("first.doc_id").alias("component_id"))
    components = lookup_join(clusters.drop("first"), min_ids, "group").drop("group")
    return lookup_join(
        fingerprints.select("key.doc_id", "fingerprint"), components, "fingerprint"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicate_groups`` group, with all its columns.

    Null ids sort last, and ties on id are broken by a hash of the text. Any remaining ties are broken arbitrarily.
    """
    clusters = _cluster_fingerprints(
        _fingerprint_documents(documents, shingle_size), max_distance
    )
    return select_unique_documents(
        documents, clusters.groupBy("group").agg(F.min("first")).drop("group")
    )


def _fingerprint_documents(documents: DataFrame, shingle_size: int) -> DataFrame:
    fingerprints = documents.select(
        document_key().alias("key"), simhash("text", shingle_size).alias("fingerprint")
    )
    return materialize(fingerprints, "fingerprints")


def _cluster_fingerprints(df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its minimum document key (``first``) and cluster minimum (``group``)."""
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(F.min("key").alias("first")),
        "distinct-fingerprints",
    )
    components = connected_components(
        find_hamming_edges(distinct_df, max_distance), "a", "b"
    )
    return distinct_df.join(
        components.toDF("fingerprint", "group"), "fingerprint", "left"
    ).withColumn("group", coalesce("group", "fingerprint"))


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_size, len(words)))
        ],
        strict=False,
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )
