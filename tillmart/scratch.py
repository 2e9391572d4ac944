"""Output paths and intermediate tables on shared cluster storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillmart.sources.files import create_temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_ID = uuid.uuid4().hex


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique default output path for a job. Data written there is not cleaned up."""
    return f"{_shared_folder(spark)}/tillmart-{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for intermediate data, inside a per-run temporary folder that is deleted on exit."""
    run_folder = f"{_shared_folder(spark)}/tillmart-scratch-{_RUN_ID}"
    create_temporary_folder(spark, run_folder)
    return f"{run_folder}/{label}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate a DataFrame once by writing it to shared storage as Parquet and reading it back.

    This truncates the lineage, freezes non-deterministic values, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _local_mode_folder()


@cache
def _local_mode_folder() -> str:
    """Return the temporary folder used as a fallback for shared storage in local mode."""
    return tempfile.mkdtemp(prefix="tillmart-")
