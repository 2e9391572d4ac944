"""Link 64-bit fingerprints within a small Hamming distance using a binary trie self-join.

Two fingerprints within distance ``k`` match on at least one of any ``k + 1`` disjoint sets of bits. One trie is built
per set, with those bits in the top levels, so these levels only need exact matching. A Spark shuffle partitions on
them, and any subtrie too large for one task is split further in the same way. Each task then traverses pairs of nodes
in its subtries, accumulates their Hamming distance, and prunes pairs that exceed the maximum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from tillmart.frames import union_by_name
from tillmart.llm.batches import sizes_to_offsets, slice_by_size
from tillmart.operators.joins import HotKeys, lookup_join
from tillmart.scratch import materialize

BITS = 64
MAX_SUBTRIE_LEAVES = 100_000

_SUBTRIE_KEYS = ("top_bits", "prefix")
_NODE_PAIRS_PER_STEP = 20_000


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = MAX_SUBTRIE_LEAVES
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as the graph of all pairs within ``max_distance``.

    ``fingerprints`` must have distinct values in a bigint column ``fingerprint``. Each subtrie emits at most one edge
    per leaf instead of every close pair, so the output for a dense cluster is linear in its size.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["leaves"].value_lengths().to_numpy()
            for row_slice in slice_by_size(sizes, max_leaves):
                leaves = batch["leaves"][row_slice].flatten().to_numpy()
                roots = np.arange(len(leaves))
                for left, right in _find_close_leaf_pairs(
                    leaves, sizes_to_offsets(sizes[row_slice]), max_distance
                ):
                    roots = _union_components(roots, left, right)
                has_edge = leaves[roots] != leaves
                yield pa.record_batch(
                    {"a": leaves[has_edge], "b": leaves[roots[has_edge]]}
                )

    return (
        _partition_into_subtries(
            fingerprints.select("fingerprint"), max_distance, max_leaves
        )
        .groupBy(*_SUBTRIE_KEYS)
        .agg(sort_array(collect_list("fingerprint")).alias("leaves"))
        .filter(size("leaves") > 1)
        .select("leaves")
        .mapInArrow(build_edges, "a bigint, b bigint")
    )


def _partition_into_subtries(
    fingerprints: DataFrame, max_distance: int, max_leaves: int
) -> DataFrame:
    """Return one row per fingerprint and subtrie, keyed by the ``top_bits`` mask and the masked value."""
    pending, masks, finished = (
        fingerprints.withColumn("top_bits", _mask_literal(0)),
        [0],
        [],
    )
    is_splittable = BITS - bit_count("top_bits") > max_distance
    while True:
        child_masks = coalesce(
            *[
                when(col("top_bits") == mask, _child_masks(mask, max_distance))
                for mask in masks
            ]
        )
        leaves = pending.select("fingerprint", explode(child_masks).alias("top_bits"))
        leaves = leaves.withColumn(
            "prefix", col("fingerprint").bitwiseAND(col("top_bits"))
        )
        sizes = leaves.groupBy(*_SUBTRIE_KEYS).count()
        oversized = materialize(
            sizes.filter((col("count") > max_leaves) & is_splittable),
            "oversized-subtries",
        )
        masks = oversized.agg(collect_set("top_bits")).first()[0]
        if not masks:
            return union_by_name([*finished, leaves])
        hot_keys = HotKeys(leaves, _SUBTRIE_KEYS)
        finished.append(
            lookup_join(leaves, oversized, _SUBTRIE_KEYS, "left_anti", hot_keys)
        )
        pending = materialize(
            lookup_join(
                leaves, oversized, _SUBTRIE_KEYS, "left_semi", hot_keys
            ).distinct(),
            "crowded-leaves",
        )


def _child_masks(mask: int, max_distance: int) -> Column:
    """Split the unmasked bits round-robin into ``max_distance + 1`` sets and return ``mask`` extended by each set."""
    free_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
    num_sets = max_distance + 1
    return array(
        *[
            _mask_literal(mask | sum(1 << bit for bit in free_bits[i::num_sets]))
            for i in range(num_sets)
        ]
    )


def _mask_literal(bits: int) -> Column:
    return lit((bits + 2 ** (BITS - 1)) % 2**BITS - 2 ** (BITS - 1)).cast("long")


def _find_close_leaf_pairs(
    leaves: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of leaves within ``max_distance`` in each of the concatenated, sorted subtries.

    A node is represented by its range of leaves, and each step advances a chunk of node pairs by one bit. Chunks are
    traversed depth-first, which bounds memory use regardless of how many pairs match.
    """
    # Flipping the sign bit converts Spark's signed sort order to unsigned order without changing any distance.
    values = leaves.view(np.uint64) ^ np.uint64(1 << BITS - 1)
    prefix_sums_by_bit: dict[int, np.ndarray] = {}
    starts, ends = offsets[:-1], offsets[1:]
    stack = [(BITS - 1, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        bit, pairs = stack.pop()
        a, a_end, b, b_end, _ = pairs
        is_leaf_pair = (values[a] == values[a_end - 1]) & (
            values[b] == values[b_end - 1]
        )
        is_close = (
            is_leaf_pair
            & (a != b)
            & (np.bitwise_count(values[a] ^ values[b]) <= max_distance)
        )
        yield a[is_close], b[is_close]
        if is_leaf_pair.all():
            continue

        a, a_end, b, b_end, distances = pairs[:, ~is_leaf_pair]
        if bit not in prefix_sums_by_bit:
            prefix_sums_by_bit[bit] = sizes_to_offsets(
                values >> np.uint64(bit) & np.uint64(1)
            ).astype(np.int32)
        prefix_sums = prefix_sums_by_bit[bit]
        a_split = a_end - (prefix_sums[a_end] - prefix_sums[a])
        b_split = b_end - (prefix_sums[b_end] - prefix_sums[b])
        children = np.hstack(
            [
                [a, a_split, b, b_split, distances],
                [a_split, a_end, b_split, b_end, distances],
                [a, a_split, b_split, b_end, distances + 1],
                [a_split, a_end, b, b_split, distances + 1],
            ]
        )
        a, a_end, b, b_end, distances = children
        children = children[
            :, (a < a_end) & (b < b_end) & (a <= b) & (distances <= max_distance)
        ]
        for chunk_start in range(0, children.shape[1], _NODE_PAIRS_PER_STEP):
            stack.append(
                (bit - 1, children[:, chunk_start : chunk_start + _NODE_PAIRS_PER_STEP])
            )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left``, ``right`` pair and return the smallest index in each element's connected component."""
    while (disconnected := roots[left] != roots[right]).any():
        left = roots[left[disconnected]]
        right = roots[right[disconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
