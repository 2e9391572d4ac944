"""Approximate aggregations using fixed-size, mergeable sketches, for when exact results need too costly a shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from tillmart.frames import union_by_name
from tillmart.functions.dates import month_label, month_start
from tillmart.functions.measures import TOTAL_TYPE, total
from tillmart.model.star import StarModel

BASKET_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# 2^14 registers give HyperLogLog a standard error of 0.8% in at most 16 kB.
HLL_PRECISION = 14


def basket_value_quantiles(model: StarModel, rank_error: float = 0.001) -> DataFrame:
    """Estimate basket value quartiles and the 99th percentile per store and chain-wide (null ``store_id``).

    Each estimate is an observed basket value whose rank is off by at most ``rank_error`` times the basket count.
    """
    basket_values = model.sales.groupBy("store_id", "basket_id").agg(
        total("sales_value").alias("value")
    )
    estimates = percentile_approx(
        "value", list(BASKET_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    agg_exprs = [count("*").alias("baskets"), estimates.alias("estimates")]
    return union_by_name(
        [
            basket_values.groupBy("store_id").agg(*agg_exprs),
            basket_values.agg(*agg_exprs),
        ]
    ).select(
        "store_id",
        "baskets",
        *[
            get("estimates", index).cast(TOTAL_TYPE).alias(name)
            for index, name in enumerate(BASKET_QUANTILES)
        ],
    )


def frequent_products(model: StarModel, min_share: float = 0.002) -> DataFrame:
    """Find products on roughly ``min_share`` or more of sales lines, in one pass without grouping by product.

    The top-k sketch's count error is below ``min_share / 4`` of the total line count, so the result includes every
    product above ``min_share`` and none below ``min_share / 2``.
    """
    share_threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    sketch = call_function(
        "approx_top_k", col("product_id"), lit(top_k), lit(10 * top_k)
    )
    return (
        model.sales.agg(sketch.alias("commonest"), count("*").alias("total_lines"))
        .select(inline("commonest").alias("product_id", "approx_lines"), "total_lines")
        .filter(col("approx_lines") >= share_threshold * col("total_lines"))
    )


def build_monthly_reach_sketches(model: StarModel) -> DataFrame:
    """Count lines and build HyperLogLog sketches of distinct households and baskets per department and month."""
    return (
        model.describe_lines(model.sales, "department")
        .groupBy("department", month_start("date_key").alias("month_start"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("household_key", HLL_PRECISION).alias("households"),
            hll_sketch_agg("basket_id", HLL_PRECISION).alias("baskets"),
        )
    )


def estimate_reach_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct households and baskets per department by month, quarter, year and ``all``.

    Expects the output of ``build_monthly_reach_sketches``.
    """
    periods = array(
        month_label("month_start"),
        date_format("month_start", "yyyy-'Q'Q"),
        date_format("month_start", "yyyy"),
        lit("all"),
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("households", "baskets")
    ]
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("department", "period")
        .agg(F.sum("lines").alias("lines"), *estimates)
    )
