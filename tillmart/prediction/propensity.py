"""Coupon redemption propensity for households in upcoming campaigns. Training and scoring are separate jobs."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, datediff, least, lit

from tillmart.model.star import StarModel
from tillmart.operators.joins import lookup_join
from tillmart.prediction import features
from tillmart.prediction.regression import category, fit_regression, predict
from tillmart.scratch import materialize

_ENROLMENT_KEYS = ["campaign", "household_key"]


def build_enrolment_examples(model: StarModel, cutoff: date) -> DataFrame:
    """Materialize one example per enrolment in a known campaign, with its first redemption date, if any.

    Household features are computed as of the day before the campaign start or the cutoff, whichever is earlier.
    """
    enrolments_df = lookup_join(
        model.enrolments, model.campaigns, "campaign"
    ).withColumn("as_of", date_sub(least("start_date", lit(cutoff)), 1))
    enrolments_df = materialize(
        model.describe(enrolments_df, "income_band"), "enrolments"
    )
    shopping_df = features.with_shopping_history(
        enrolments_df, features.shopping_days(model)
    )
    coupons_df = features.with_coupon_history(
        enrolments_df.select(*_ENROLMENT_KEYS, "as_of"), model
    )
    redeemed_df = model.redemptions.groupBy(*_ENROLMENT_KEYS).agg(
        F.min("date_key").alias("first_redeemed")
    )
    examples_df = shopping_df.join(coupons_df, [*_ENROLMENT_KEYS, "as_of"]).join(
        redeemed_df, _ENROLMENT_KEYS, "left"
    )
    return materialize(
        examples_df.withColumns(_feature_columns()), "enrolment-examples"
    )


def train_propensity(examples_df: DataFrame, cutoff: date, model_path: str) -> None:
    """Train a logistic regression on campaigns that ended before the cutoff and save it to a new path."""
    train_df = examples_df.filter(col("end_date") < lit(cutoff))
    responded = coalesce(col("first_redeemed") < lit(cutoff), lit(False))
    fit_regression(
        train_df, responded, list(_feature_columns()), family="binomial", penalty=0.01
    ).save(model_path)


def score_enrolments(
    examples_df: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Return saved-model scores and actual responses for enrolments in campaigns starting on or after the cutoff."""
    upcoming_df = examples_df.filter(col("start_date") >= lit(cutoff))
    scored_df = predict(PipelineModel.load(model_path), upcoming_df, "score")
    return scored_df.select(
        *_ENROLMENT_KEYS, col("first_redeemed").isNotNull().alias("responded"), "score"
    )


def _feature_columns() -> dict[str, Column]:
    return {
        **features.shopping_features(),
        **features.coupon_features(),
        "log_run_days": features.log_size(datediff("end_date", "start_date")),
        "type_category": category("campaign_type"),
        "band_category": category("income_band"),
    }
