"""Household RFM scoring and cohort retention.

Sales are aggregated by household first to avoid skew: even a card with a third of all sales lines becomes one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    months_between,
    unix_date,
)

from tillmart.functions.dates import month_start
from tillmart.functions.measures import TOTAL_TYPE, ratio, total
from tillmart.model.star import StarModel
from tillmart.operators.joins import Lookup, star_join
from tillmart.operators.ranking import running_totals
from tillmart.scratch import materialize


def household_rfm(model: StarModel, num_buckets: int = 5) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) values and scores for each household.

    Scores range from 1 to ``num_buckets``, based on the share of households that rank strictly lower.
    """
    households = materialize(
        model.sales.groupBy("household_key").agg(
            unix_date(F.max("date_key")).alias("last_day"),
            count_distinct("basket_id").alias("baskets"),
            total("sales_value").alias("revenue"),
        ),
        "households",
    )
    score_cols = {
        "last_day": "recency_score",
        "baskets": "frequency_score",
        "revenue": "monetary_score",
    }

    # Rank distinct values rather than households, so ties get the same score and frequent values reduce to one row.
    value_counts = (
        households.select(*[col(measure).cast(TOTAL_TYPE) for measure in score_cols])
        .unpivot([], list(score_cols), "measure", "value")
        .groupBy("measure", "value")
        .agg(count("*").alias("households"))
    )
    ranked = running_totals(
        value_counts, ["value"], {"households": col("households")}, within=["measure"]
    )
    score = expr(
        f"CAST(1 + {num_buckets:d} * (running_households - households) DIV total_households AS int)"
    )
    scores = materialize(
        ranked.select("measure", "value", score.alias("score")), "scores"
    )

    def build_score_lookup(measure: str) -> Lookup:
        value = (
            col("value").try_cast(households.schema[measure].dataType).alias(measure)
        )
        measure_scores = scores.filter(col("measure") == measure).select(
            value, col("score").alias(score_cols[measure])
        )
        return Lookup(measure_scores, measure)

    latest_day = households.agg(F.max("last_day")).scalar()
    return star_join(households, *map(build_score_lookup, score_cols)).select(
        "household_key",
        (latest_day - col("last_day")).alias("recency_days"),
        "baskets",
        "revenue",
        *score_cols.values(),
    )


def cohort_retention(model: StarModel) -> DataFrame:
    """Compute monthly retention and revenue for household cohorts defined by their first active month."""
    household_months = (
        model.sales.groupBy(
            "household_key", month_start("date_key").alias("month_start")
        )
        .agg(total("sales_value").alias("revenue"))
        .withColumn(
            "cohort_month",
            F.min("month_start").over(Window.partitionBy("household_key")),
        )
    )
    months_since = (
        months_between("month_start", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = household_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_households"), total("revenue").alias("revenue")
    )
    # Every household is active in its first month, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_households").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_households", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_households",
        "active_households",
        ratio("active_households", "cohort_households").alias("retention"),
        "revenue",
    )
