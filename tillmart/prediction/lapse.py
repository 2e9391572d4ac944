"""Household churn prediction, used to send win-back coupons before a household lapses."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, datediff, explode, lit

from tillmart.model.star import StarModel
from tillmart.prediction.features import (
    shopping_days,
    shopping_features,
    with_shopping_history,
)
from tillmart.prediction.regression import fit_regression, predict
from tillmart.scratch import materialize


def lapse_risk(
    model: StarModel, cutoff: date, horizon_days: int = 90, training_periods: int = 4
) -> DataFrame:
    """Predict the ``risk`` of no transactions in the next ``horizon_days`` for each household seen by the cutoff.

    Trains a logistic regression on earlier cutoffs whose label windows closed by ``cutoff``. ``lapsed`` is the
    observed outcome and is valid only if the data covers the full horizon.
    """
    activity_df = shopping_days(model)
    cutoffs = [
        cutoff - timedelta(days=horizon_days * lag)
        for lag in range(training_periods + 1)
    ]
    day_offset = datediff("date_key", "as_of")
    labels_df = (
        activity_df.withColumn("as_of", explode(lit(cutoffs)))
        .groupBy("household_key", "as_of")
        .agg(
            bool_or(day_offset <= 0).alias("is_known"),
            (~bool_or(day_offset.between(1, horizon_days))).alias("lapsed"),
        )
        .filter("is_known")
    )
    features = shopping_features()
    examples_df = materialize(
        with_shopping_history(labels_df, activity_df).withColumns(features),
        "lapse-examples",
    )
    is_current = col("as_of") == lit(cutoff)
    train_df = examples_df.filter(~is_current)
    scoring_df = examples_df.filter(is_current)
    fitted_model = fit_regression(
        train_df, col("lapsed"), list(features), family="binomial", penalty=0.01
    )
    return predict(fitted_model, scoring_df, "risk").select(
        "household_key", "recency_days", "lapsed", "risk"
    )
