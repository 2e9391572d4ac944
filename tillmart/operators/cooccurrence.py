"""Exact frequent itemset mining that avoids quadratic cost on very large baskets.

Baskets are never self-joined, and most pairs are never generated as rows. None of these optimisations affects results:

* Items in fewer than ``min_support`` baskets are pruned (the Apriori property of Agrawal and Srikant).
* Items that co-occur with a rare item are collected into one sorted array of bounded length. Only those that occur
  often enough are exploded: ``min_support`` times, minus the number of oversized baskets containing the rare item.
  Pairs of two common items recur, so they are aggregated map-side.
* Two items that share ``min_support`` baskets still co-occur if each skips its ``min_support - 1`` largest baskets
  (the prefix filter of Chaudhuri, Ganti and Kaushik). Oversized baskets therefore generate very few candidates, and
  are only probed afterwards to verify the candidates found elsewhere.
* The remaining items of an oversized basket are split into blocks, so no row or task holds the whole basket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from tillmart.frames import map_concurrently, union_by_name
from tillmart.operators.joins import Lookup, lookup_join, star_join
from tillmart.operators.ranking import top_per_group
from tillmart.scratch import materialize

# A basket with more than BLOCK_SIZE items is oversized. An item in more than RARE_SUPPORT baskets is common.
BLOCK_SIZE = 1_000
RARE_SUPPORT = 1_000

# Maximum number of baskets the prefix filter skips per item. Bounds the lookups needed to verify a candidate.
_MAX_SKIPPED_BASKETS = 16

_PAIR = ("item_1", "item_2")


@dataclass(frozen=True)
class Baskets:
    """Materialized (basket, item) ``contents``, with per-item ``support`` and per-basket ``sizes``."""

    contents: DataFrame
    support: DataFrame
    sizes: DataFrame

    @classmethod
    def of(cls, df: DataFrame, basket_column: str, item_column: str) -> Baskets:
        """Build baskets from ``df``, deduplicating the items within each basket."""
        contents = materialize(
            df.select(basket_column, item_column).toDF("basket", "item").distinct(),
            "basket-contents",
        )
        counts = [
            contents.groupBy("item").agg(F.count("*").alias("baskets")),
            contents.groupBy("basket").agg(F.count("*").alias("size")),
        ]
        return cls(
            contents,
            *map_concurrently(
                df.sparkSession,
                lambda count_df: materialize(count_df, "counts"),
                counts,
            ),
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return self.sizes.count()


def frequent_pairs(
    baskets: Baskets,
    min_support: int,
    block_size: int = BLOCK_SIZE,
    rare_support: int = RARE_SUPPORT,
) -> DataFrame:
    """Materialize the pairs ``item_1 < item_2`` in at least ``min_support`` baskets, with their ``baskets`` count."""
    frequent_items = baskets.support.filter(col("baskets") >= min_support)
    contents = lookup_join(baskets.contents, frequent_items, "item")
    oversized = baskets.sizes.filter(col("size") > block_size)
    if oversized.isEmpty():
        counts = _count_pairs_in_regular_baskets(
            contents, contents.limit(0), min_support, rare_support
        )
    else:
        oversized = materialize(oversized, "oversized")
        regular_contents = lookup_join(contents, oversized, "basket", "left_anti")
        oversized_contents = materialize(
            lookup_join(contents.drop("baskets"), oversized, "basket"),
            "oversized-contents",
        )
        regular_counts = _count_pairs_in_regular_baskets(
            regular_contents, oversized_contents, min_support, rare_support
        )
        counts = _add_oversized_basket_counts(
            regular_counts, oversized_contents, min_support, block_size
        )
    return materialize(counts.filter(col("baskets") >= min_support), "pairs")


def frequent_sets(baskets: Baskets, min_support: int, max_size: int) -> DataFrame:
    """Return sorted itemsets of 2 to ``max_size`` ``items`` that meet ``min_support``, with their ``baskets`` count.

    Itemsets are extended one item at a time. Within a basket, only frequent itemsets are extended, and only with
    items that are also frequent extensions of their prefix. All items remaining in a basket are frequent, so there
    are at most (mean basket size / minimum relative support) of them.
    """
    levels = [frequent_pairs(baskets, min_support)]
    paired_items = levels[0].select(explode(array(*_PAIR)).alias("item")).distinct()
    item_lists = _collect_item_lists(
        lookup_join(baskets.contents, paired_items, "item", "left_semi"), "basket"
    )
    projected = materialize(
        item_lists.filter(F.size("items") > 2).select("items"), "item-lists"
    )

    for size in range(3, max_size + 1):
        *prefix, last_item, new_item = [
            f"item_{position}" for position in range(1, size + 1)
        ]
        extensions = (
            levels[-1].groupBy(*prefix).agg(collect_list(last_item).alias("frequent"))
        )
        projected = (
            lookup_join(
                _explode_with_suffix(projected, prefix[-1]),
                extensions.filter(F.size("frequent") > 1),
                prefix,
            )
            .withColumn("items", sort_array(array_intersect("frequent", "items")))
            .drop("frequent")
        )
        candidates = _explode_with_suffix(projected, last_item).withColumn(
            new_item, explode("items")
        )
        counts = candidates.groupBy(*prefix, last_item, new_item).agg(
            F.count("*").alias("baskets")
        )
        levels.append(materialize(counts.filter(col("baskets") >= min_support), "sets"))
        if levels[-1].isEmpty():
            break
    return union_by_name(
        level.select(array(*level.columns[:-1]).alias("items"), "baskets")
        for level in levels
    )


def _count_pairs_in_regular_baskets(
    contents: DataFrame, oversized: DataFrame, min_support: int, rare_support: int
) -> DataFrame:
    """Count pairs in regular baskets, keeping a superset of those that could be frequent once ``oversized`` is added."""
    is_rare = col("baskets") <= rare_support
    item_lists = materialize(
        contents.groupBy("basket").agg(
            _sorted_items(is_rare).alias("items"),
            _sorted_items(~is_rare).alias("common"),
        ),
        "item-lists",
    )
    common_df = _explode_with_suffix(
        item_lists.select(col("common").alias("items")), "item_1"
    )

    partners = col("partners")
    cooccurrences = (
        _explode_with_suffix(item_lists, "item_1")
        .select("item_1", concat("items", "common").alias("partners"))
        .repartition("item_1")
        .groupBy("item_1")
        .agg(sort_array(flatten(collect_list(partners))).alias("partners"))
    )
    oversized_support = oversized.groupBy(col("item").alias("item_1")).agg(
        F.count("*").alias("in_large")
    )
    cutoff = greatest(min_support - 1 - coalesce("in_large", lit(0)), lit(0)).cast(
        "int"
    )
    # Keep the first n - too_few items of each run of n equal items. Runs of too_few or fewer are dropped entirely.
    repeated = F.filter(
        partners,
        lambda partner, index: partner == get(partners, index + col("too_few")),
    )
    rare_df = (
        cooccurrences.join(oversized_support, "item_1", "left")
        .withColumn("too_few", cutoff)
        .withColumn("items", repeated)
    )
    return union_by_name(
        [
            _count_pairs(common_df),
            _count_pairs(rare_df, already_counted=F.max("too_few")),
        ]
    )


def _add_oversized_basket_counts(
    counts: DataFrame, oversized: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    """Add the pair counts from oversized baskets to those from regular baskets."""
    skipped = top_per_group(
        oversized,
        ["item"],
        [desc("size"), "basket"],
        min(min_support - 1, _MAX_SKIPPED_BASKETS),
    )
    skipped = materialize(skipped.select("basket", "item"), "skipped")

    num_blocks = ceil(col("size") / block_size)
    remaining = oversized.join(skipped, ["basket", "item"], "left_anti")
    remaining = remaining.withColumns(
        {"blocks": num_blocks, "block": pmod(xxhash64("item"), num_blocks)}
    )
    blocks = materialize(
        _collect_item_lists(remaining, "basket", "blocks", "block"), "blocks"
    )

    remaining_counts = _count_pairs(
        union_by_name(
            [
                _explode_with_suffix(blocks.select("items"), "item_1"),
                _pair_across_blocks(blocks),
            ]
        )
    )
    candidates = materialize(_sum_counts(counts, remaining_counts), "candidates")
    return _add_skipped_basket_counts(candidates, skipped, oversized, min_support)


def _add_skipped_basket_counts(
    counts: DataFrame, skipped: DataFrame, oversized: DataFrame, min_support: int
) -> DataFrame:
    """Add counts from the baskets skipped by the prefix filter, for pairs that can still reach ``min_support``."""
    skipped_by_item = skipped.groupBy("item").agg(collect_list("basket"))
    joined = star_join(
        counts,
        *[
            Lookup(skipped_by_item.toDF(side, f"{side}_skipped"), side, "left")
            for side in _PAIR
        ],
    )
    unchecked = array_distinct(
        flatten(array_compact(array("item_1_skipped", "item_2_skipped")))
    )
    can_be_frequent = col("baskets") + F.size("unseen") >= min_support
    candidates = materialize(
        joined.select(*_PAIR, "baskets", unchecked.alias("unseen")).filter(
            can_be_frequent
        ),
        "hopeful",
    )
    confirmed = star_join(
        candidates.select(
            *_PAIR, explode("unseen").alias("basket"), lit(1).alias("baskets")
        ),
        *[
            Lookup(
                oversized.withColumnRenamed("item", side), ["basket", side], "left_semi"
            )
            for side in _PAIR
        ],
    )
    return _sum_counts(candidates, confirmed)


def _pair_across_blocks(blocks: DataFrame) -> DataFrame:
    """Pair each item in a block (``item_1``) with the ``items`` of every later block in the same basket."""
    later_blocks = explode(sequence(col("block") + 1, col("blocks") - 1)).alias("block")
    replicated = blocks.filter("block + 1 < blocks").select(
        "basket", col("items").alias("own"), later_blocks
    )
    return replicated.join(blocks, ["basket", "block"]).select(
        explode("own").alias("item_1"), "items"
    )


def _sorted_items(condition: Column) -> Column:
    return sort_array(collect_list(when(condition, col("item"))))


def _collect_item_lists(contents: DataFrame, *keys: str) -> DataFrame:
    return contents.groupBy(*keys).agg(_sorted_items(lit(True)).alias("items"))


def _explode_with_suffix(item_lists: DataFrame, item_column: str) -> DataFrame:
    """Explode the sorted ``items`` into ``item_column``, replacing ``items`` with the suffix after each item."""
    suffix = F.slice("items", col("_position") + 2, F.size("items"))
    exploded = posexplode("items").alias("_position", item_column)
    return (
        item_lists.select("*", exploded).withColumn("items", suffix).drop("_position")
    )


def _count_pairs(
    cooccurrences: DataFrame, already_counted: Column | int = 0
) -> DataFrame:
    """Count the pairs of ``item_1`` with each of its ``items``, putting the smaller item first."""
    pairs = cooccurrences.withColumn("item_2", explode("items"))
    counts = pairs.groupBy(*_PAIR).agg(
        (F.count("*") + already_counted).alias("baskets")
    )
    return counts.select(least(*_PAIR), greatest(*_PAIR), "baskets").toDF(
        *_PAIR, "baskets"
    )


def _sum_counts(*counts: DataFrame) -> DataFrame:
    return union_by_name(counts).groupBy(*_PAIR).agg(F.sum("baskets").alias("baskets"))
