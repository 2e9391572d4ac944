"""Helpers for streaming files from an inbox folder and applying each micro-batch to tables exactly once."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillmart.plans.layers import resolve_day_one
from tillmart.schemas import SourceTable
from tillmart.sources.releases import Draft, read_current_release

BatchJob = Callable[[DataFrame, Draft], None]


def read_inbox(
    spark: SparkSession,
    table: SourceTable,
    path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a raw table's Parquet files from ``path`` and its subfolders, using the declared schema."""
    reader = spark.readStream.schema(table.parquet_schema).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def resolve_stream_day_one(
    raw: DataFrame, folder: str, table: str, requested_day_one: date | None
) -> date:
    """Resolve the calendar date of day 1 for a new or resumed stream."""
    return resolve_day_one(
        read_current_release(raw.sparkSession, folder), table, requested_day_one
    )


def start_publishing(
    stream_df: DataFrame,
    folder: str,
    table: str,
    job: BatchJob,
    trigger_interval: str | None,
    day_one: date,
) -> StreamingQuery:
    """Start a query that runs ``job`` on each micro-batch and publishes its changes as one release.

    The batch ID is committed in the metadata of ``table``, which the job must write, so a batch replayed after a
    crash is detected and skipped. With a ``trigger_interval`` such as ``"5 minutes"``, the query keeps running;
    otherwise it processes the available data and stops. Restarting on the same folder resumes from the checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Avoid the micro-batch's session, where stateful queries disable adaptive query execution.
        spark = stream_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        draft = Draft(spark, folder)
        progress = draft.notes(table)
        if progress.get("stream", query_id) != query_id:
            raise RuntimeError(
                f"{table} in {folder} was written by a stream with another checkpoint"
            )
        if batch_id <= progress.get("batch", -1):
            # Stateful operators commit their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        job(batch_df, draft)
        draft.note(table, stream=query_id, batch=batch_id, day_one=day_one.isoformat())
        draft.publish()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/_checkpoints/{table}"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
