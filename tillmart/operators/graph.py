"""Iterative algorithms on undirected edge lists. Intermediate state is checkpointed to the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)

from tillmart.frames import cached
from tillmart.operators.joins import Lookup, lookup_join, star_join
from tillmart.scratch import materialize

LINKS_PER_SHARD = 50_000
_LINKS_PER_PARTITION = 2_000_000
_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node ID in its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor): each node merges into the neighbour with the lowest
    hash, and the process repeats on the contracted graph. The graph shrinks by a constant factor per iteration, so
    long chains need a logarithmic number of iterations and the first one dominates the cost.
    """
    mappings: list[DataFrame] = []
    remaining = _simplify_edges(edges.select(source, target).toDF("a", "b"))
    while not remaining.isEmpty():
        candidates = _symmetrize_edges(remaining).select(
            "a", explode(array("a", "b")).alias("choice")
        )
        representative = min_by("choice", xxhash64("choice", lit(len(mappings))))
        mapping = materialize(
            candidates.groupBy("a").agg(representative).toDF("node", "label"), "merges"
        )
        relabelled = star_join(
            remaining,
            *[Lookup(mapping.toDF(side, f"{side}_label"), side) for side in ("a", "b")],
        )
        remaining = _simplify_edges(
            relabelled.select("a_label", "b_label").toDF("a", "b")
        )
        mappings.append(mapping)

    labels = mappings.pop() if mappings else remaining.toDF("node", "label")
    for mapping in reversed(mappings):
        resolved = lookup_join(mapping, labels.toDF("label", "final"), "label", "left")
        labels = materialize(
            resolved.select("node", coalesce("final", "label").alias("label")), "labels"
        )
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, "label").select("node", "component")


def weighted_pagerank(
    edges: DataFrame,
    source: str,
    target: str,
    weight: str,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Return each ``node`` with its degree (``neighbours``) and PageRank ``score``. Each edge must be listed once.

    Links are partitioned and sorted once, so each iteration shuffles only scores. The links of a high-degree node
    are sharded and its score is replicated to each shard, which avoids partition skew.
    """
    directed = _symmetrize_edges(
        edges.select(source, target, weight).toDF("a", "b", "weight")
    )
    nodes = materialize(
        directed.groupBy(col("a").alias("node"))
        .agg(count("*").alias("neighbours"), F.sum("weight").alias("strength"))
        .withColumn("shards", ceil(col("neighbours") / links_per_shard)),
        "nodes",
    )
    node_count, link_count = nodes.agg(count("*"), F.sum("neighbours")).first()
    uniform_score = 1.0 / max(node_count, 1)
    links = star_join(
        directed,
        Lookup(
            nodes.select(
                col("node").alias("a"), "strength", col("shards").alias("sender_shards")
            ),
            "a",
        ),
        Lookup(nodes.select(col("node").alias("b"), "shards"), "b"),
    ).select(
        col("a").alias("sender"),
        pmod(xxhash64("b"), "sender_shards").alias("shard"),
        col("b").alias("node"),
        "shards",
        (col("weight") / col("strength")).alias("share"),
    )
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        (link_count or 0) // _LINKS_PER_PARTITION,
    )
    with cached(
        links.repartition(num_partitions, "sender", "shard").sortWithinPartitions(
            "sender", "shard"
        )
    ) as links:
        scores = nodes.withColumn("score", lit(uniform_score))
        shard_ids = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
        score = (1 - damping) * uniform_score + damping * F.sum(
            col("score") * col("share")
        )
        for iteration in range(1, iterations + 1):
            messages = scores.select(col("node").alias("sender"), "score", shard_ids)
            scores = (
                links.join(messages.hint("merge"), ["sender", "shard"])
                .groupBy("node", "shards")
                .agg(count("*").alias("neighbours"), score.alias("score"))
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores, "scores")
    return scores.select("node", "neighbours", "score")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges, and materialize the result."""
    ordered = (
        edges.select(least("a", "b"), greatest("a", "b"))
        .toDF("a", "b")
        .filter("a <> b")
    )
    return materialize(ordered.distinct(), "edges")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.withColumns({"a": col("b"), "b": col("a")}))
