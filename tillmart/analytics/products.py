"""Product analytics: ABC classification, repurchase intervals, price elasticity and coupon families."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    when,
)

from tillmart.functions.measures import TOTAL_TYPE, ratio, total
from tillmart.model.star import StarModel
from tillmart.operators.graph import connected_components
from tillmart.operators.joins import lookup_join
from tillmart.operators.ranking import running_totals
from tillmart.scratch import materialize

COMMODITY_KEYS = ("department", "commodity_desc")


def product_abc_classes(
    model: StarModel,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products."""
    products = (
        model.sales.groupBy("product_id")
        .agg(total("sales_value").alias("revenue"))
        .filter("revenue > 0")
    )
    ranked = running_totals(
        products,
        [desc("revenue"), "product_id"],
        {"products": lit(1), "revenue": col("revenue")},
    )
    preceding = col("running_revenue") - col("revenue")
    grand_total = col("total_revenue").cast(TOTAL_TYPE)
    return ranked.select(
        "product_id",
        col("running_products").alias("position"),
        "revenue",
        col("running_revenue").cast(TOTAL_TYPE).alias("cumulative_revenue"),
        ratio("running_revenue", grand_total).alias("cumulative_share"),
        when(preceding < grand_total * a_share, "A")
        .when(preceding < grand_total * b_share, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def repurchase_intervals(model: StarModel) -> DataFrame:
    """Compute repeat buyer counts and the exact mean and median days between purchases for each commodity.

    Window partition sizes are bounded by the date range: they hold either a household's distinct purchase dates or
    a commodity's distinct gaps. The median is computed from the histogram of gaps.
    """
    household_window = Window.partitionBy(*COMMODITY_KEYS, "household_key").orderBy(
        "date_key"
    )
    purchases = model.describe_lines(model.purchases, *COMMODITY_KEYS)
    purchase_days = purchases.select(
        *COMMODITY_KEYS, "household_key", "date_key"
    ).distinct()
    histogram = (
        purchase_days.withColumns(
            {
                "gap": datediff("date_key", lag("date_key").over(household_window)),
                "visit": row_number().over(household_window),
            }
        )
        .groupBy(*COMMODITY_KEYS, "gap")
        .agg(
            count_if(col("visit") == 1).alias("buyers"),
            count_if(col("visit") == 2).alias("repeat_buyers"),
            count("gap").alias("gaps"),
        )
    )
    commodity_window = Window.partitionBy(*COMMODITY_KEYS)
    median_offset = 2 * F.sum("gaps").over(commodity_window.orderBy("gap")) - F.sum(
        "gaps"
    ).over(commodity_window)

    def min_gap_if(condition: Column) -> Column:
        return F.min(when(condition, col("gap")))

    return (
        histogram.withColumn("past_middle", median_offset)
        .groupBy(*COMMODITY_KEYS)
        .agg(
            *[F.sum(name).alias(name) for name in ("buyers", "repeat_buyers", "gaps")],
            ratio(F.sum(col("gap") * col("gaps")), F.sum("gaps")).alias(
                "mean_gap_days"
            ),
            (
                (
                    min_gap_if(col("past_middle") >= 0)
                    + min_gap_if(col("past_middle") > 0)
                )
                / 2
            ).alias("median_gap_days"),
        )
    )


def commodity_price_elasticity(model: StarModel, min_lines: int = 30) -> DataFrame:
    """Estimate price elasticity per commodity by OLS regression of log quantity on log(paid price / shelf price).

    A commodity must have at least ``min_lines`` paid purchases, including both discounted and full-price lines.
    """
    paid_lines = model.describe_lines(
        model.purchases.filter(col("sales_value") > 0), *COMMODITY_KEYS
    )
    log_price_ratio = ln(ratio("sales_value", col("sales_value") - col("retail_disc")))
    regression_stats = (
        paid_lines.withColumns({"x": log_price_ratio, "y": ln("quantity")})
        .groupBy(*COMMODITY_KEYS)
        .agg(
            count("*").alias("lines"),
            count_if(col("retail_disc") < 0).alias("discounted"),
            (F.min("quantity") < F.max("quantity")).alias("varies"),
            regr_slope("y", "x").alias("slope"),
            regr_intercept("y", "x").alias("intercept"),
            regr_r2("y", "x").alias("r_squared"),
        )
    )
    has_mixed_pricing = col("discounted").between(1, col("lines") - 1)
    return regression_stats.filter(
        (col("lines") >= min_lines) & has_mixed_pricing
    ).select(
        *COMMODITY_KEYS,
        "lines",
        when(col("varies"), col("slope")).otherwise(0.0).alias("elasticity"),
        "intercept",
        when(col("varies"), col("r_squared")).alias("r_squared"),
    )


def coupon_families(model: StarModel) -> DataFrame:
    """Group coupons that share products into connected components, each identified by its lowest coupon UPC.

    Each coupon of a product gets an edge only to that product's lowest coupon UPC (its anchor). This yields the same
    components as linking every pair, while bounding the edge count by the bridge table's row count.
    """
    coupon_products = materialize(
        model.coupon_links.select("coupon_upc", "product_id").distinct(), "covers"
    )
    anchors = materialize(
        coupon_products.groupBy("product_id").agg(F.min("coupon_upc").alias("anchor")),
        "anchors",
    )
    edges = materialize(
        lookup_join(coupon_products, anchors, "product_id")
        .groupBy("coupon_upc", "anchor")
        .agg(count("*").alias("products")),
        "coupon-links",
    )
    components = connected_components(edges, "coupon_upc", "anchor").toDF(
        "coupon_upc", "family_id"
    )

    # Count each product only under its anchor coupon to avoid double counting within a family.
    anchor_product_count = F.sum(
        when(col("coupon_upc") == col("anchor"), col("products"))
    ).alias("products")
    coupons = materialize(
        edges.groupBy("coupon_upc")
        .agg(anchor_product_count)
        .join(components, "coupon_upc", "left")
        .withColumn("family_id", coalesce("family_id", "coupon_upc")),
        "coupons",
    )
    families = coupons.groupBy("family_id").agg(
        count("*").alias("family_coupons"), F.sum("products").alias("family_products")
    )
    return lookup_join(coupons, families, "family_id").select(
        "coupon_upc", "family_id", "family_coupons", "family_products"
    )
