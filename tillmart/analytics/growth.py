"""Year-over-year revenue analysis: like-for-like growth and price/volume decomposition.

A month is compared only if both it and the same month of the prior year are complete, so partial months at either end
of the data are not mistaken for growth or decline. A month is complete if the business traded every day, apart from
closures of at most ``MAX_CLOSED_DAYS`` consecutive days. An outlier date therefore cannot make a month complete.
"""

from __future__ import annotations

from calendar import monthrange
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, bit_or, col, count, count_if, expr, when

from tillmart.functions.bits import single_bit
from tillmart.functions.dates import month_label, month_start
from tillmart.functions.measures import TOTAL_TYPE, amount_or_zero, ratio, total
from tillmart.model.star import StarModel
from tillmart.scratch import materialize

MAX_CLOSED_DAYS = 4


def like_for_like_revenue(model: StarModel) -> DataFrame:
    """Compute monthly year-over-year growth for the whole chain and for stores that traded in both periods."""
    revenue = col("revenue")
    prior_revenue = col("revenue_year_ago")
    is_comparable = revenue.isNotNull() & prior_revenue.isNotNull()
    monthly_totals = (
        _compare_with_prior_year(model, model.sales, "store_id")
        .groupBy(month_label("month_start").alias("sale_month"))
        .agg(
            count(revenue).alias("stores"),
            count_if(is_comparable).alias("comparable_stores"),
            _sum_or_zero(revenue).alias("revenue"),
            _sum_or_zero(prior_revenue).alias("revenue_year_ago"),
            _sum_or_zero(when(is_comparable, revenue)).alias("comparable_revenue"),
            _sum_or_zero(when(is_comparable, prior_revenue)).alias(
                "comparable_year_ago"
            ),
        )
    )
    return monthly_totals.withColumns(
        {
            "growth": ratio("revenue", "revenue_year_ago") - 1,
            "like_for_like_growth": ratio("comparable_revenue", "comparable_year_ago")
            - 1,
        }
    )


def price_volume_effects(model: StarModel) -> DataFrame:
    """Decompose the year-over-year change in purchase revenue into three additive effects per department and month.

    For products bought in both periods, ``volume_effect`` is the change in units at the prior year's average price,
    truncated to whole cents, and ``price_effect`` is the remainder. All other products contribute to ``range_effect``.
    """
    revenue = col("revenue")
    prior_revenue = col("revenue_year_ago")
    volume_cents = expr(
        "revenue_year_ago * 100 * (units - units_year_ago) DIV units_year_ago"
    )
    product_totals = _compare_with_prior_year(model, model.purchases, "product_id")
    department_totals = (
        model.describe(
            product_totals.withColumn("volume", volume_cents.cast(TOTAL_TYPE) / 100),
            "department",
        )
        .groupBy("department", month_label("month_start").alias("sale_month"))
        .agg(
            _sum_or_zero(revenue).alias("revenue"),
            _sum_or_zero(prior_revenue).alias("revenue_year_ago"),
            _sum_or_zero(col("volume")).alias("volume_effect"),
            _sum_or_zero(revenue - prior_revenue - col("volume")).alias("price_effect"),
        )
    )
    residual = revenue - prior_revenue - col("volume_effect") - col("price_effect")
    return department_totals.withColumn("range_effect", residual.cast(TOTAL_TYPE))


def _compare_with_prior_year(model: StarModel, sales: DataFrame, key: str) -> DataFrame:
    """Join current and prior-year ``revenue`` and ``units`` per key and comparable month; null where no sales exist."""
    monthly_sales = materialize(
        sales.groupBy(key, month_start("date_key").alias("month_start")).agg(
            total("sales_value").alias("revenue"),
            F.sum("quantity").alias("units"),
            bit_or(single_bit(F.day("date_key"))).alias("days"),
        ),
        "monthly-sales",
    )
    complete_months = _get_complete_months(_get_trading_days(model, monthly_sales))
    comparable_months = [
        date(year, month, 1)
        for year, month in sorted(complete_months)
        if (year - 1, month) in complete_months
    ]
    prior_year = monthly_sales.select(
        key,
        add_months("month_start", 12).alias("month_start"),
        col("revenue").alias("revenue_year_ago"),
        col("units").alias("units_year_ago"),
    )
    return monthly_sales.join(prior_year, [key, "month_start"], "full").filter(
        col("month_start").isin(comparable_months)
    )


def _get_trading_days(model: StarModel, monthly_sales: DataFrame) -> list[date]:
    """Collect the chain-wide trading days. The result size is bounded by the calendar.

    Only a sliced model needs a separate query, since its own sales may not cover every trading day.
    """
    if model.is_sliced:
        return [day for (day,) in model.trading_days.collect()]
    monthly_masks = monthly_sales.groupBy("month_start").agg(bit_or("days")).collect()
    return [
        month.replace(day=day)
        for month, day_mask in monthly_masks
        for day in range(1, 32)
        if day_mask >> day & 1
    ]


def _get_complete_months(trading_days: list[date]) -> set[tuple[int, int]]:
    covered_days = set(trading_days)
    for prev_day, next_day in pairwise(sorted(trading_days)):
        if (next_day - prev_day).days <= MAX_CLOSED_DAYS + 1:
            covered_days.update(
                prev_day + timedelta(offset)
                for offset in range((next_day - prev_day).days)
            )
    days_per_month = Counter((day.year, day.month) for day in covered_days)
    return {
        month
        for month, day_count in days_per_month.items()
        if day_count == monthrange(*month)[1]
    }


def _sum_or_zero(amount: Column) -> Column:
    return amount_or_zero(F.sum(amount))
