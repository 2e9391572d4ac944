"""SparkSession setup for the CLI and tests, and temporary config overrides for individual steps."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # An overflowing sum or cast must fail the job instead of publishing incorrect results.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Splitting skewed join keys, such as courtesy cards or staple products, is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches by department and month span a few thousand groups; by default Spark falls back to sorting beyond 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Avoid recompilation: a refresh or streaming micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state has one row per household and can outgrow the heap, so store it on disk with RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SCAN_TASKS_PER_CORE = 4

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_REF_COUNT_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession with the library's defaults. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("tillmart").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def unsorted_partition_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task write two output partitions concurrently instead of sorting its rows first."""
    # Spark falls back to sorting when the writer limit is reached, not when it is exceeded.
    return _temporary_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", 3)


@contextmanager
def bulk_load_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily scan files with several tasks per core and keep generated methods small enough to JIT-compile.

    Spark targets one task per core, but files rarely pack that evenly, and one extra task can double a stage's runtime.
    On wide tables, whole-stage codegen also produces methods over 8,000 bytes, which the JVM only interprets.
    """
    min_partitions = SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with (
        _temporary_setting(spark, "spark.sql.files.minPartitionNum", min_partitions),
        _temporary_setting(spark, "spark.sql.codegen.hugeMethodLimit", 8_000),
    ):
        yield


@contextmanager
def _temporary_setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Set a session-wide config value until the last overlapping context exits, unless the caller already set it."""
    with _REF_COUNT_LOCK:
        is_managed = (
            _setting_ref_counts[spark, key] > 0 or spark.conf.get(key, None) is None
        )
        if is_managed:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_managed:
            with _REF_COUNT_LOCK:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)
