"""Market basket analysis: basket summaries, product affinity and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, size

from tillmart.functions.measures import ratio, total
from tillmart.model.star import StarModel
from tillmart.operators.cooccurrence import Baskets, frequent_pairs, frequent_sets
from tillmart.operators.graph import weighted_pagerank
from tillmart.operators.joins import Lookup, star_join
from tillmart.schemas import UNKNOWN_CATEGORY


def basket_summary(model: StarModel) -> DataFrame:
    """Aggregate size, revenue and discounts per basket. Conflicting keys within a basket resolve to the minimum."""
    return model.sales.groupBy("basket_id").agg(
        *[F.min(key).alias(key) for key in ("household_key", "store_id", "date_key")],
        count("*").alias("lines"),
        count_distinct("product_id").alias("products"),
        F.sum("quantity").alias("units"),
        total("sales_value").alias("revenue"),
        (-total("retail_disc")).alias("shelf_discount"),
        (-total("coupon_disc")).alias("coupon_discount"),
    )


def product_pair_affinity(model: StarModel, min_baskets: int = 5) -> DataFrame:
    """Compute lift and confidence in both directions for product pairs in at least ``min_baskets`` baskets."""
    baskets = Baskets.of(model.purchases, "basket_id", "product_id")
    pairs = star_join(
        frequent_pairs(baskets, min_baskets).toDF(
            "product_a", "product_b", "pair_baskets"
        ),
        Lookup(baskets.support.toDF("product_a", "baskets_a"), "product_a"),
        Lookup(baskets.support.toDF("product_b", "baskets_b"), "product_b"),
    )
    return pairs.select(
        "product_a",
        "product_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        ratio("pair_baskets", "baskets_a").alias("confidence_ab"),
        ratio("pair_baskets", "baskets_b").alias("confidence_ba"),
        (
            ratio("pair_baskets", "baskets_a")
            * ratio(lit(baskets.count()), "baskets_b")
        ).alias("lift"),
    )


def product_copurchase_rank(
    model: StarModel, min_baskets: int = 5, iterations: int = 20
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by shared basket count."""
    edges = frequent_pairs(
        Baskets.of(model.purchases, "basket_id", "product_id"), min_baskets
    )
    return weighted_pagerank(
        edges, "item_1", "item_2", "baskets", iterations
    ).withColumnRenamed("node", "product_id")


def frequent_commodity_sets(
    model: StarModel, min_support: float = 0.01, max_size: int = 4
) -> DataFrame:
    """Find itemsets of two or more known commodities that meet ``min_support`` and occur in at least two baskets."""
    categorised_lines = model.describe_lines(model.purchases, "commodity_desc").filter(
        col("commodity_desc") != UNKNOWN_CATEGORY
    )
    baskets = Baskets.of(categorised_lines, "basket_id", "commodity_desc")
    basket_count = baskets.count()
    min_baskets = max(2, math.ceil(Fraction(str(min_support)) * basket_count))
    return frequent_sets(baskets, min_baskets, max_size).select(
        col("items").alias("commodities"),
        size("items").alias("set_size"),
        "baskets",
        ratio("baskets", lit(basket_count)).alias("support"),
    )
