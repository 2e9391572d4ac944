"""Revenue breakdowns and trends. Revenue is the sum of ``sales_value``, including returns.

Sales are pre-aggregated by product or household before dimension joins, which bounds the rows per join key
regardless of skew. Calendar attributes are derived from the date instead of joined. Unpartitioned windows are
used only on monthly aggregates or top-k results.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    lag,
    last_day,
    lit,
    row_number,
    try_divide,
    unix_date,
    year,
)

from tillmart.functions.bits import count_distinct_bits
from tillmart.functions.dates import calendar_parts, month_start
from tillmart.functions.measures import TOTAL_TYPE, ratio, total
from tillmart.model.catalogue import product_states
from tillmart.model.star import StarModel
from tillmart.operators.joins import as_of_join, fits_broadcast, null_safe_join
from tillmart.operators.layout import filter_date_range
from tillmart.operators.ranking import top_per_group
from tillmart.schemas import UNKNOWN_ATTRIBUTE

# Exactly 52 weeks, so the prior-year comparison date falls on the same weekday.
PRIOR_YEAR_OFFSET_DAYS = 364


def sales_kpis(model: StarModel) -> DataFrame:
    """Return one row with total revenue, distinct baskets, units and average basket value."""
    totals = model.sales.agg(
        _sum_revenue(), _count_baskets(), F.sum("quantity").alias("units")
    )
    return totals.withColumn("average_basket", ratio("revenue", "baskets"))


def revenue_on(model: StarModel, day: date) -> DataFrame:
    """Return one row with the day's revenue (null if no sales). Scans of a stored fact table are pruned by date."""
    return filter_date_range(model.sales, day, day).agg(
        lit(day).alias("date_key"), _sum_revenue()
    )


def revenue_trend(model: StarModel, drop_partial: bool = True) -> DataFrame:
    """Return monthly revenue, baskets and trading days, excluding an incomplete last month by default.

    Completeness is based on the latest sale date in the unfiltered data, even for a sliced model.
    """
    monthly = model.sales.groupBy(month_start("date_key").alias("month_start")).agg(
        _sum_revenue(),
        _count_baskets(),
        count_distinct_bits(F.day("date_key")).alias("trading_days"),
        F.max("date_key").alias("last_sale"),
    )
    if drop_partial:
        if model.is_sliced:
            last_sale_date = model.trading_days.agg(F.max("date_key")).scalar()
        else:
            last_sale_date = F.max("last_sale").over(Window.partitionBy())
        monthly = monthly.withColumn(
            "is_complete", last_day("month_start") <= last_sale_date
        ).filter("is_complete")
    return monthly.withColumns(calendar_parts("month_start")).select(
        "year",
        "month",
        "revenue",
        "baskets",
        "trading_days",
        ratio("revenue", "baskets").alias("average_basket"),
    )


def month_over_month(model: StarModel) -> DataFrame:
    """Return monthly revenue with its absolute and percentage change from the previous month that had sales."""
    monthly = model.sales.groupBy(month_start("date_key").alias("month_start")).agg(
        _sum_revenue()
    )
    previous_revenue = lag("revenue").over(Window.orderBy("month_start"))
    change = col("revenue") - col("earlier")
    monthly_changes = monthly.withColumns(
        {**calendar_parts("month_start"), "earlier": previous_revenue}
    ).select(
        "year",
        "month",
        "month_name",
        "revenue",
        change.cast(TOTAL_TYPE).alias("mom_change"),
        F.round(try_divide(change * 100, "earlier"), 1)
        .cast("decimal(22,1)")
        .alias("mom_pct"),
    )
    return monthly_changes.orderBy("year", "month")


def revenue_by_product_attributes(
    model: StarModel, attributes: list[str], **periods: Column
) -> DataFrame:
    """Aggregate revenue for catalogued products by the given attributes and named date expressions."""
    per_product = (
        model.sales.withColumns(periods)
        .groupBy("product_id", *periods)
        .agg(_sum_revenue())
    )
    enriched = per_product.join(
        model.products.select("product_id", *attributes), "product_id"
    )
    return enriched.groupBy(*attributes, *periods).agg(
        total("revenue").alias("revenue")
    )


def revenue_by_department(model: StarModel) -> DataFrame:
    """Return each department's revenue and its share of total revenue from catalogued products."""
    departments = revenue_by_product_attributes(model, ["department"])
    return departments.withColumn("revenue_share", _revenue_share(departments))


def revenue_by_department_month(model: StarModel, limit: int | None = 30) -> DataFrame:
    """Return the top department-month combinations by descending revenue, or all of them if ``limit`` is None."""
    ranked = (
        revenue_by_product_attributes(
            model, ["department"], month_start=month_start("date_key")
        )
        .orderBy(desc("revenue"), asc_nulls_last("department"), "month_start")
        .withColumns(calendar_parts("month_start"))
        .select("department", "year", "month_name", "revenue")
    )
    return ranked if limit is None else ranked.limit(limit)


def top_commodities(
    model: StarModel, per_department: int = 5, limit: int | None = 30
) -> DataFrame:
    """Return each department's top commodities by revenue, highest-revenue departments first. Ties share a rank."""
    commodities = revenue_by_product_attributes(model, ["department", "commodity_desc"])
    departments = commodities.groupBy("department").agg(
        total("revenue").alias("department_revenue")
    )
    top_ranked = top_per_group(
        commodities, ["department"], [desc("revenue")], per_department, keep_ties=True
    )
    tie_breakers = map(asc_nulls_last, ["position", "department", "commodity_desc"])
    ranked = (
        null_safe_join(top_ranked, departments, ["department"])
        .orderBy(desc("department_revenue"), *tie_breakers)
        .select(
            "department", "commodity_desc", "revenue", col("position").alias("rank")
        )
    )
    return ranked if limit is None else ranked.limit(limit)


def revenue_by_department_as_sold(model: StarModel, updates: DataFrame) -> DataFrame:
    """Return monthly revenue by each product's department as of the sale date, using cleaned product updates."""
    daily = model.sales.groupBy("product_id", "date_key").agg(
        count("*").alias("lines"), _sum_revenue()
    )
    product_history = product_states(model.products, updates).select(
        "product_id", "valid_from", "department"
    )
    return (
        as_of_join(
            daily, product_history, "product_id", at="date_key", valid_from="valid_from"
        )
        .withColumns(calendar_parts("date_key"))
        .groupBy("department", "year", "month")
        .agg(F.sum("lines").alias("lines"), total("revenue").alias("revenue"))
    )


def top_stores(model: StarModel, limit: int = 10) -> DataFrame:
    """Return the top stores by revenue with their share of total chain revenue."""
    stores = model.sales.groupBy("store_id").agg(_sum_revenue())
    sort_order = [desc("revenue"), col("store_id")]
    position = row_number().over(Window.orderBy(*sort_order)).alias("position")
    top_ranked = stores.orderBy(*sort_order).limit(limit)
    return top_ranked.select("store_id", position, "revenue").withColumn(
        "revenue_share", _revenue_share(stores)
    )


def store_rolling_revenue(model: StarModel) -> DataFrame:
    """Return daily store revenue with rolling 7- and 28-day totals, a YTD total and revenue 52 weeks earlier."""
    store_window = Window.partitionBy("store_id").orderBy("day")
    store_year_window = Window.partitionBy("store_id", year("date_key")).orderBy("day")
    windows = {
        "revenue_7d": store_window.rangeBetween(-6, 0),
        "revenue_28d": store_window.rangeBetween(-27, 0),
        "revenue_ytd": store_year_window.rangeBetween(Window.unboundedPreceding, 0),
        "revenue_year_ago": store_window.rangeBetween(
            -PRIOR_YEAR_OFFSET_DAYS, -PRIOR_YEAR_OFFSET_DAYS
        ),
    }
    daily = (
        model.sales.groupBy("store_id", "date_key")
        .agg(_sum_revenue())
        .withColumn("day", unix_date("date_key"))
    )
    window_totals = {
        name: F.sum("revenue").over(window).cast(TOTAL_TYPE)
        for name, window in windows.items()
    }
    return daily.withColumns(window_totals).drop("day")


def revenue_by_segment(model: StarModel, attribute: str = "income_band") -> DataFrame:
    """Return household count, revenue and revenue share by a household attribute, excluding unknown values."""
    households = model.sales.groupBy("household_key").agg(_sum_revenue())
    segments = (
        model.describe(households, attribute)
        .filter(col(attribute) != UNKNOWN_ATTRIBUTE)
        .groupBy(attribute)
        .agg(count("*").alias("households"), total("revenue").alias("revenue"))
    )
    return segments.withColumn("revenue_share", _revenue_share(segments))


def largest_sale_lines(model: StarModel, limit: int = 30) -> DataFrame:
    """Return the highest-value sale lines for catalogued products, with product and household attributes."""
    detail_columns = [
        "date_key",
        "department",
        "commodity_desc",
        "store_id",
        "income_desc",
        "quantity",
    ]
    catalogue = model.products.select("product_id", "department", "commodity_desc")
    candidates = (
        model.sales if fits_broadcast(catalogue) else _prefilter_top_lines(model, limit)
    )
    return (
        model.describe_lines(candidates, "department", "commodity_desc", "income_desc")
        .select(*detail_columns, "sales_value")
        .orderBy(desc("sales_value"), *map(asc_nulls_last, detail_columns))
        .limit(limit)
    )


def sales_star(model: StarModel) -> DataFrame:
    """Return denormalised sale lines for catalogued products, with date, product and household attributes."""
    attributes = ["department", "commodity_desc", "brand", "age_desc", "income_desc"]
    keys = ["basket_id", "household_key", "product_id", "store_id"]
    enriched = model.describe_lines(model.sales, *attributes).withColumns(
        calendar_parts("date_key")
    )
    return enriched.select(
        "date_key",
        "year",
        "month",
        "month_name",
        *keys,
        *attributes,
        "quantity",
        "sales_value",
    )


def _prefilter_top_lines(model: StarModel, limit: int) -> DataFrame:
    """Avoid a full fact table shuffle by dropping lines below the top ``limit`` per-product maximum values."""
    top_products = (
        model.sales.groupBy("product_id")
        .agg(F.max("sales_value").alias("best"))
        .join(model.products, "product_id", "left_semi")
        .orderBy(desc("best"))
        .limit(limit)
    )
    product_count, threshold = top_products.agg(count("best"), F.min("best")).first()
    return (
        model.sales.filter(col("sales_value") >= threshold)
        if product_count == limit
        else model.sales
    )


def _revenue_share(group_totals: DataFrame) -> Column:
    return ratio("revenue", group_totals.agg(F.sum("revenue")).scalar())


def _sum_revenue() -> Column:
    return total("sales_value").alias("revenue")


def _count_baskets() -> Column:
    return count_distinct("basket_id").alias("baskets")
