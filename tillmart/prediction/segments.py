"""Household segmentation by share of spend across departments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tillmart.frames import map_concurrently
from tillmart.functions.measures import total
from tillmart.model.star import StarModel
from tillmart.operators.joins import lookup_join
from tillmart.operators.ranking import with_position
from tillmart.prediction.features import dense_array
from tillmart.prediction.regression import category
from tillmart.scratch import materialize


def department_profiles(model: StarModel) -> DataFrame:
    """Return each household's ``spend`` on catalogued products and its ``profile`` of spend shares by department."""
    paid_sales_df = model.describe_lines(
        model.sales.filter(col("sales_value") > 0), "department"
    )
    by_department = paid_sales_df.groupBy(
        "household_key", category("department").alias("department")
    )
    spend_df = materialize(
        by_department.agg(total("sales_value").alias("spend")), "department-spend"
    )
    departments_df = materialize(
        with_position(spend_df.select("department").distinct(), ["department"]),
        "departments",
    )
    entry = struct((col("position") - 1).cast("int"), "spend")
    households_df = (
        lookup_join(spend_df, departments_df, "department")
        .groupBy("household_key")
        .agg(
            total("spend").alias("spend"),
            map_from_entries(collect_list(entry)).alias("by_department"),
        )
    )
    amounts = dense_array(col("by_department"), departments_df.count())
    profile = transform(amounts, lambda amount: amount / col("spend").cast("double"))
    return households_df.select("household_key", "spend", profile.alias("profile"))


def household_segments(
    model: StarModel, num_segments: int = 6, seeds: tuple[int, ...] = (1, 2, 3)
) -> DataFrame:
    """Return each household's k-means ``segment`` and its Euclidean ``distance`` from the segment centroid.

    K-means converges to a local optimum, so it is run once per seed and the lowest-cost model is kept.
    """
    profiles_df = materialize(department_profiles(model), "profiles").withColumn(
        "features", array_to_vector("profile")
    )
    if profiles_df.isEmpty():
        return profiles_df.select(
            "household_key",
            "spend",
            lit(0).alias("segment"),
            lit(0.0).alias("distance"),
        )

    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=100, predictionCol="segment")
        for seed in seeds
    ]
    fitted_models = map_concurrently(
        profiles_df.sparkSession,
        lambda estimator: estimator.fit(profiles_df),
        estimators,
    )
    assigned_df = min(
        fitted_models, key=lambda fitted: fitted.summary.trainingCost
    ).transform(profiles_df)
    # One row per segment, so the centroids are small enough to broadcast.
    centroids_df = assigned_df.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squared_diffs = zip_with(
        "profile", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assigned_df.join(broadcast(centroids_df), "segment").select(
        "household_key", "spend", "segment", distance.alias("distance")
    )
