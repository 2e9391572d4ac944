"""Query entry points for the reports.

Each function takes a SparkSession and a folder of raw Parquet tables. Equivalent SQL queries are in ``sql/``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillmart.analytics import (
    baskets,
    coupon_matching,
    dashboard,
    estimates,
    growth,
    households,
    products,
    revenue,
    slicers,
)
from tillmart.model.star import StarModel

EXAMPLE_SLICE = {
    "year": 2013,
    "brand": "House",
    "income_band": "Under 100K",
    "campaign_type": "Personal",
}
EXAMPLE_SLICES = {
    "year": {"year": 2013},
    "offer": {"brand": "House", "campaign_type": "Personal"},
    "niche": {"year": 2012, "department": "GARDEN", "income_band": "100-200K"},
}


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return overall revenue, basket count, units and average basket value."""
    return revenue.sales_kpis(StarModel.from_folder(spark, folder))


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue, excluding the last month if it is incomplete."""
    return revenue.revenue_trend(StarModel.from_folder(spark, folder))


def month_over_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue with its month-over-month change."""
    return revenue.month_over_month(StarModel.from_folder(spark, folder))


def like_for_like_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly year-over-year growth for the chain and for stores with sales in both periods."""
    return growth.like_for_like_revenue(StarModel.from_folder(spark, folder))


def price_volume_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each department's monthly year-over-year change into volume, price and product range effects."""
    return growth.price_volume_effects(StarModel.from_folder(spark, folder))


def revenue_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department's revenue and share of the total."""
    return revenue.revenue_by_department(StarModel.from_folder(spark, folder))


def revenue_by_department_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 30 department-month combinations by revenue."""
    return revenue.revenue_by_department_month(StarModel.from_folder(spark, folder))


def top_commodities_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 commodities in each of the highest-revenue departments."""
    return revenue.top_commodities(StarModel.from_folder(spark, folder))


def top_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 stores by revenue."""
    return revenue.top_stores(StarModel.from_folder(spark, folder))


def store_rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's daily revenue with rolling and year-to-date totals."""
    return revenue.store_rolling_revenue(StarModel.from_folder(spark, folder))


def revenue_by_income_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by income band, excluding households with unknown income."""
    return revenue.revenue_by_segment(StarModel.from_folder(spark, folder))


def largest_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 30 sale lines by value with their date, product, store and household attributes."""
    return revenue.largest_sale_lines(StarModel.from_folder(spark, folder))


def revenue_slicer_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headline measures for every combination of the month, department and income slicers."""
    return slicers.revenue_slicer_cube(StarModel.from_folder(spark, folder))


def household_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each household."""
    return households.household_rfm(StarModel.from_folder(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return household retention for cohorts defined by first-purchase month."""
    return households.cohort_retention(StarModel.from_folder(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative share."""
    return products.product_abc_classes(StarModel.from_folder(spark, folder))


def repurchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return household repurchase interval statistics for each commodity."""
    return products.repurchase_intervals(StarModel.from_folder(spark, folder))


def commodity_price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each commodity's price elasticity of demand from retail discounts."""
    return products.commodity_price_elasticity(StarModel.from_folder(spark, folder))


def coupon_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group coupons into families connected by shared products."""
    return products.coupon_families(StarModel.from_folder(spark, folder))


def basket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per basket with its size, value and discounts."""
    return baskets.basket_summary(StarModel.from_folder(spark, folder))


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-purchased product pairs with confidence and lift."""
    return baskets.product_pair_affinity(StarModel.from_folder(spark, folder))


def product_copurchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return baskets.product_copurchase_rank(StarModel.from_folder(spark, folder))


def frequent_commodity_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent itemsets of two to four commodities bought in the same basket."""
    return baskets.frequent_commodity_sets(StarModel.from_folder(spark, folder))


def approx_basket_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quartiles and upper-tail quantiles of basket value per store and for the chain."""
    return estimates.basket_value_quantiles(StarModel.from_folder(spark, folder))


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent products in the sale lines, with approximate counts."""
    return estimates.frequent_products(StarModel.from_folder(spark, folder))


def sliced_dashboard_measures(
    spark: SparkSession, folder: str, filters: Mapping[str, object] = EXAMPLE_SLICE
) -> DataFrame:
    """Return the headline measures after applying slicer filters to both fact tables and both bridge tables."""
    return slicers.headline_measures(
        slicers.slice_model(StarModel.from_folder(spark, folder), filters)
    )


def sliced_dashboard_pages(
    spark: SparkSession,
    folder: str,
    slices: Mapping[str, slicers.Slicers] = EXAMPLE_SLICES,
) -> DataFrame:
    """Return all revenue page and campaign page metrics for each named slice."""
    return dashboard.compute_metrics_by_slice(
        StarModel.from_folder(spark, folder), slices
    )


def confirmed_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return redemptions that match a sale with a coupon discount on an eligible product."""
    model = StarModel.from_folder(spark, folder)
    discounts = coupon_matching.aggregate_coupon_discounts(model.sales)
    return coupon_matching.match_redemptions(
        model.redemptions.distinct(), discounts, model.silver["coupon"]
    )
