"""Holdout control groups for measuring campaign lift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tillmart.model.star import StarModel
from tillmart.operators.ranking import with_position


def holdout_sample(model: StarModel, share: float = 0.1, seed: int = 0) -> DataFrame:
    """Flag a sample of active households as ``is_control``, stratified by income band.

    Each band is ranked by a seeded hash of the household key and the top ``share`` is selected. The sample size is
    exact, and the result is deterministic for a given seed and set of active households.
    """
    hashed_df = model.households.select(
        "household_key",
        "income_band",
        xxhash64(lit(seed), "household_key").alias("lot"),
    )
    return with_position(
        hashed_df, ["lot", "household_key"], within=["income_band"]
    ).select(
        "household_key",
        "income_band",
        col("group_rows").alias("band_households"),
        (col("position") <= F.round(col("group_rows") * share)).alias("is_control"),
    )
