"""Short-term forecasts of weekly revenue by department."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    try_divide,
    when,
)

from tillmart.analytics.revenue import revenue_by_product_attributes
from tillmart.frames import union_by_name
from tillmart.functions.measures import amount_or_zero
from tillmart.model.star import StarModel
from tillmart.operators.joins import null_safe_join
from tillmart.scratch import materialize

_BASELINE_WEEKS = 13


def forecast_department_revenue(
    model: StarModel,
    start: date,
    horizon_weeks: int = 8,
    half_life_weeks: float = 4.0,
    damping: float = 0.25,
) -> DataFrame:
    """Return forecast and actual weekly revenue for each department from ``start``.

    Fits a linear trend to each department's history by weighted least squares, with weights that halve every
    ``half_life_weeks``. The slope is scaled by ``damping`` when extrapolating. The fit has a closed form,
    so all departments are fitted in one aggregation.
    """
    weekly_df = materialize(_weekly_revenue(model, start), "weekly-revenue")
    week, revenue = col("week"), col("revenue")

    def ewma(value: Column) -> Column:
        weight = F.pow(2.0, week / half_life_weeks)
        return F.sum(weight * value) / F.sum(weight)

    slope = try_divide(
        ewma(week * revenue) - ewma(week) * ewma(revenue),
        ewma(week * week) - ewma(week) * ewma(week),
    )
    trends_df = (
        _build_capped_history(weekly_df)
        .groupBy("department")
        .agg(
            ewma(week).alias("centre"),
            ewma(revenue).alias("level"),
            coalesce(slope, lit(0.0)).alias("slope"),
        )
    )
    horizon_df = trends_df.withColumn(
        "week", explode(sequence(lit(0), lit(horizon_weeks - 1)))
    )
    forecast = col("level") + damping * col("slope") * (week - col("centre"))
    return null_safe_join(horizon_df, weekly_df, ["department", "week"], "left").select(
        "department",
        date_add(lit(start), week * 7).alias("week_start"),
        amount_or_zero("revenue").alias("actual_revenue"),
        greatest(forecast, lit(0.0)).alias("forecast_revenue"),
    )


def _weekly_revenue(model: StarModel, start: date) -> DataFrame:
    """Aggregate revenue by department and ``week``, where week 0 begins on ``start``."""
    return revenue_by_product_attributes(
        model, ["department"], week=floor(datediff("date_key", lit(start)) / 7)
    )


def _build_capped_history(weekly_df: DataFrame) -> DataFrame:
    """Return each department's revenue history from its first week, filling missing weeks with 0.

    Outliers are capped at Tukey's upper fence over recent weeks so that one bulk order doesn't skew the trend.
    """
    week, revenue = col("week"), col("revenue")
    history_df = weekly_df.filter(week < 0)
    spine_df = history_df.groupBy("department").agg(
        explode(sequence(F.min(week), lit(-1))).alias("week")
    )
    filled_df = (
        union_by_name([history_df, spine_df])
        .groupBy("department", "week")
        .agg(amount_or_zero(F.sum(revenue)).cast("double").alias("revenue"))
    )
    recent_revenue = when(week >= -_BASELINE_WEEKS, revenue)
    q1, q3 = (
        percentile(recent_revenue, p).over(Window.partitionBy("department"))
        for p in (0.25, 0.75)
    )
    return filled_df.withColumn("revenue", least(revenue, q3 + 1.5 * (q3 - q1)))
