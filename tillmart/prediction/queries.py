"""Query entry points that run the predictive models on a folder of raw Parquet tables.

The default dates hold out the last weeks of a two-year export for backtesting, so results include both predictions
and actual outcomes. Pass today's date to predict future outcomes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmart.model.star import StarModel
from tillmart.prediction import (
    forecast,
    holdout,
    income,
    lapse,
    propensity,
    recommendations,
    segments,
)
from tillmart.scratch import new_output_path


def redemption_propensity(
    spark: SparkSession, folder: str, cutoff: date = date(2013, 5, 1)
) -> DataFrame:
    """Predict each enrolled household's redemption probability for campaigns starting on or after the cutoff."""
    examples_df = propensity.build_enrolment_examples(
        StarModel.from_folder(spark, folder), cutoff
    )
    model_path = new_output_path(spark, "propensity-model")
    propensity.train_propensity(examples_df, cutoff, model_path)
    return propensity.score_enrolments(examples_df, cutoff, model_path)


def household_lapse_risk(
    spark: SparkSession, folder: str, cutoff: date = date(2013, 9, 12)
) -> DataFrame:
    """Predict each household's churn risk for the 90 days after the cutoff."""
    return lapse.lapse_risk(StarModel.from_folder(spark, folder), cutoff)


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = date(2013, 9, 12)
) -> DataFrame:
    """Recommend ten products per household, excluding those it had purchased by the cutoff."""
    return recommendations.recommend_products(
        StarModel.from_folder(spark, folder), cutoff
    )


def department_revenue_forecast(
    spark: SparkSession, folder: str, start: date = date(2013, 10, 13)
) -> DataFrame:
    """Return each department's forecast and actual revenue for the eight weeks from ``start``."""
    return forecast.forecast_department_revenue(
        StarModel.from_folder(spark, folder), start
    )


def household_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster households by their share of spend in each department."""
    return segments.household_segments(StarModel.from_folder(spark, folder))


def income_band_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each household's income band from its purchase history."""
    return income.impute_income_bands(StarModel.from_folder(spark, folder))


def campaign_holdout_sample(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Sample a reproducible 10% control group, stratified by income band."""
    return holdout.holdout_sample(StarModel.from_folder(spark, folder), seed=seed)
