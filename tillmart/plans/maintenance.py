"""Compaction jobs that maintain read performance as tables accumulate appends."""

from __future__ import annotations

import logging
import math
from collections import Counter, defaultdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    input_file_name,
    lit,
    when,
)

from tillmart.frames import union_by_name
from tillmart.functions.dates import month_label
from tillmart.functions.measures import count_or_zero, total
from tillmart.operators.layout import (
    MONTH_PARTITION,
    cluster_by_date,
    repartition_by_month,
)
from tillmart.sources.files import DiskUsage, get_disk_usage
from tillmart.sources.releases import Draft, partition_of, write_of

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


def compact(spark: SparkSession, folder: str, max_fragments: int = 8) -> list[str]:
    """Compact partitions with more than ``max_fragments`` appended folders; return the names of changed tables.

    The initial load and earlier compaction outputs are skipped, so each row is rewritten at most once. Versioned
    tables are the exception: those folders are merged too, dropping superseded versions. Compaction is transparent to
    readers: ids and metadata are preserved, and streams resume where they left off. If a compaction and another job
    modify the same table concurrently, the later one fails with ``ConcurrentPublishError``.
    """
    draft = Draft(spark, folder)
    compacted = [
        name for name in list(draft) if _compact_table(draft, name, max_fragments)
    ]
    draft.publish()
    log.info("compacted %d tables in %s", len(compacted), folder)
    return compacted


def merge_small_files(
    spark: SparkSession, folder: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Merge small files in month-partitioned tables to about ``target_bytes``; return the names of changed tables.

    One write's files in a partition are eligible if they average under half the target size. Other files are skipped,
    as are partitions whose file count would not decrease. Rows and ids are preserved, the new files are published
    atomically, and the operation is idempotent.
    """
    if target_bytes < 1:
        raise ValueError("file_bytes must be positive")
    draft = Draft(spark, folder)
    partitioned_tables = [
        name
        for name, table in draft.stored.items()
        if table.partition_by == MONTH_PARTITION
    ]
    merged = [
        name
        for name in partitioned_tables
        if _merge_small_files(draft, name, target_bytes)
    ]
    draft.publish()
    log.info("merged the small files of %d tables in %s", len(merged), folder)
    return merged


def verify_compaction(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Reconcile a compacted sales fact by month: rows, distinct ids, revenue, unchanged rows and file counts."""
    combined_df = union_by_name(
        df.withColumns({"is_after": lit(is_after), "file": input_file_name()})
        for df, is_after in ((before_df, False), (after_df, True))
    )
    is_after = col("is_after")
    copies = col("copies")
    file_counts_df = (
        combined_df.select(MONTH_PARTITION, "is_after", "file")
        .distinct()
        .groupBy(MONTH_PARTITION)
        .agg(
            count_if(~is_after).alias("files_before"),
            count_if(is_after).alias("files_after"),
        )
    )
    # Repartition by id so that row matching and the distinct id count share one shuffle.
    line_stats_df = (
        combined_df.drop("file")
        .repartition("sale_id")
        .groupBy(*after_df.columns)
        .agg(count_if(is_after).alias("copies"), bool_or(~is_after).alias("was_stored"))
        .filter(copies > 0)
        .groupBy(MONTH_PARTITION)
        .agg(
            F.sum(copies).alias("lines"),
            count_distinct("sale_id").alias("sale_ids"),
            total(copies * col("sales_value")).alias("revenue"),
            F.sum(when(col("was_stored"), copies)).alias("kept_lines"),
        )
    )
    return (
        line_stats_df.join(file_counts_df, MONTH_PARTITION, "right")
        .withColumns(
            {name: count_or_zero(name) for name in ("lines", "sale_ids", "kept_lines")}
        )
        .withColumn(MONTH_PARTITION, month_label(MONTH_PARTITION))
        .withColumnRenamed(MONTH_PARTITION, "sale_month")
    )


def _merge_small_files(draft: Draft, name: str, target_bytes: int) -> bool:
    # Merged files compress better and may still look small. Rewrite them on their own only if the target size grows.
    target_already_applied = target_bytes <= draft.notes(name).get("file_bytes", 0)
    compacted_writes = (
        set(draft.stored[name].compactions) if target_already_applied else set()
    )
    to_rewrite, files_per_month = [], {}
    for month, fragments in _find_small_file_folders(draft, name, target_bytes).items():
        target_file_count = math.ceil(
            sum(usage.size for usage in fragments.values()) / target_bytes
        )
        is_compacted = len(fragments) == 1 and compacted_writes.issuperset(
            map(write_of, fragments)
        )
        if (
            target_file_count < sum(usage.files for usage in fragments.values())
            and not is_compacted
        ):
            to_rewrite += fragments
            files_per_month[month] = target_file_count
    if to_rewrite:
        draft.rewrite(
            name, to_rewrite, lambda df: repartition_by_month(df, files_per_month)
        )
        draft.note(name, file_bytes=target_bytes)
    return bool(to_rewrite)


def _find_small_file_folders(
    draft: Draft, name: str, target_bytes: int
) -> dict[date, dict[str, DiskUsage]]:
    """Return the disk usage of folders whose average file size is under half the target, grouped by month."""
    usage_by_month: dict[date, dict[str, DiskUsage]] = defaultdict(dict)
    for folder in draft.stored[name].folders:
        usage = get_disk_usage(draft.spark, f"{draft.folder}/{name}/{folder}")
        if 2 * usage.size < usage.files * target_bytes:
            usage_by_month[
                date.fromisoformat(
                    partition_of(folder).removeprefix(f"{MONTH_PARTITION}=")
                )
            ][folder] = usage
    return usage_by_month


def _compact_table(draft: Draft, name: str, max_fragments: int) -> bool:
    table = draft.stored[name]
    excluded_writes = (
        set() if table.key else {*map(write_of, table.folders[:1]), *table.compactions}
    )
    fragments = [
        folder for folder in table.folders if write_of(folder) not in excluded_writes
    ]
    fragments_per_partition = Counter(map(partition_of, fragments))
    to_rewrite = [
        folder
        for folder in fragments
        if fragments_per_partition[partition_of(folder)] > max_fragments
    ]
    if to_rewrite:
        draft.rewrite(name, to_rewrite, lambda df: _rebalance(df, table.partition_by))
    return bool(to_rewrite)


def _rebalance(df: DataFrame, partition_by: str | None) -> DataFrame:
    if partition_by == MONTH_PARTITION:
        return cluster_by_date(df)
    return df.hint("rebalance", *filter(None, [partition_by]))
