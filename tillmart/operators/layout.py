"""Partitioning and clustering by date, so that date filters benefit from partition pruning and data skipping."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillmart.frames import get_shuffle_partitions, create_literal_df
from tillmart.functions.dates import DAY_ONE, month_start

# Partition column of date-clustered tables. Holds the first day of the row's month.
MONTH_PARTITION = "_month"

# Columns used, where present, to split a day with too many rows for one file.
_INTRADAY_COLUMNS = ("basket_id", "household_key", "store_id", "product_id")

# Range size bounds when row counts are known: large enough to justify a task and a file, small enough to sort in memory.
MIN_RANGE_ROWS = 100_000
MAX_RANGE_ROWS = 1_000_000


def with_month(df: DataFrame, date_column: str = "date_key") -> DataFrame:
    """Add the month partition column used by date-clustered tables."""
    return df.withColumn(MONTH_PARTITION, month_start(date_column))


def cluster_by_date(
    df: DataFrame,
    date_column: str = "date_key",
    rows_per_date: Mapping[date, int] | None = None,
) -> DataFrame:
    """Prepare ``df`` to be written partitioned by month, with each file sorted by date.

    Rows are evenly range-partitioned by date, so a file holds a few consecutive days or part of a high-volume day.
    Readers can then use Parquet statistics to skip the files, row groups and pages of other days.

    Computing the range bounds takes an extra pass over the data unless ``rows_per_date`` is provided. The counts
    can be approximate, since they affect only partitioning.
    """
    cluster_cols = [
        date_column,
        *[name for name in _INTRADAY_COLUMNS if name in df.columns],
    ]
    partitioned = (
        _repartition_by_date_range(df, cluster_cols, rows_per_date)
        if rows_per_date
        else df.repartitionByRange(*cluster_cols)
    )
    return with_month(partitioned, date_column).sortWithinPartitions(
        MONTH_PARTITION, date_column
    )


def repartition_by_month(
    df: DataFrame, files_per_month: Mapping[date, int], date_column: str = "date_key"
) -> DataFrame:
    """Repartition a date-clustered table so each month is rewritten as the given number of evenly sized files.

    Each month's rows are ordered by date and split into equal ranges, so a high-volume day can span several files.
    A row's hash determines its position within the day.
    """
    file_offsets = accumulate(files_per_month.values(), initial=0)
    months = create_literal_df(
        df.sparkSession,
        [
            (month, count, offset)
            for (month, count), offset in zip(
                files_per_month.items(), file_offsets, strict=False
            )
        ],
        f"{MONTH_PARTITION} date, files int, first_file int",
    )
    month_window = Window.partitionBy(MONTH_PARTITION)
    row_offset = (
        F.sum("count").over(month_window.orderBy(date_column)) - col("count")
    ).alias("earlier")
    day_stats = struct(
        "count",
        row_offset,
        F.sum("count").over(month_window).alias("of_month"),
        "files",
        "first_file",
    )
    daily_counts = (
        df.groupBy(MONTH_PARTITION, date_column).count().join(months, MONTH_PARTITION)
    )

    position = col("_day.earlier") + pmod(xxhash64(*df.columns), "_day.count")
    file_id = col("_day.first_file") + floor(
        position * col("_day.files") / col("_day.of_month")
    )
    # Safe to broadcast: there is only one row per date.
    return (
        df.join(
            broadcast(daily_counts.select(date_column, day_stats.alias("_day"))),
            date_column,
            "left",
        )
        .select(*df.columns, coalesce(file_id, lit(0)).cast("int").alias("_file"))
        .repartitionById(sum(files_per_month.values()), "_file")
        .drop("_file")
        .sortWithinPartitions(MONTH_PARTITION, date_column)
    )


def filter_date_range(
    df: DataFrame, start_date: date, end_date: date, date_column: str = "date_key"
) -> DataFrame:
    """Filter to an inclusive date range, pruning month partitions if the table has them."""
    if MONTH_PARTITION in df.columns:
        df = df.filter(
            col(MONTH_PARTITION).between(start_date.replace(day=1), end_date)
        )
    return df.filter(col(date_column).between(start_date, end_date))


def filter_dates(
    df: DataFrame, dates: Collection[date], date_column: str = "date_key"
) -> DataFrame:
    """Filter to the given dates, pruning month partitions if the table has them."""
    if MONTH_PARTITION in df.columns:
        df = df.filter(
            col(MONTH_PARTITION).isin(sorted({day.replace(day=1) for day in dates}))
        )
    # Passing Spark one SQL string is much faster than passing hundreds of individual literals.
    literals = ", ".join(f"DATE '{day}'" for day in sorted(dates)) or "NULL"
    return df.filter(f"`{date_column}` IN ({literals})")


def split_by_date(
    df: DataFrame, date_column: str, num_splits: int
) -> dict[str, DataFrame]:
    """Split ``df`` into consecutive, equal-length date ranges keyed by ``start..end``. Dates must not be null."""
    min_date, max_date = df.agg(F.min(date_column), F.max(date_column)).first()
    min_date, max_date = min_date or DAY_ONE, max_date or DAY_ONE
    length = timedelta(days=(max_date - min_date).days // num_splits + 1)
    periods = [
        (min_date + i * length, min_date + (i + 1) * length - timedelta(days=1))
        for i in range(num_splits)
    ]
    return {
        f"{start}..{end}": filter_date_range(df, start, end, date_column)
        for start, end in periods
    }


def _repartition_by_date_range(
    df: DataFrame, cluster_cols: list[str], rows_per_date: Mapping[date, int]
) -> DataFrame:
    """Range-partition evenly on the date in ``cluster_cols[0]``, positioning rows within a day by hash."""
    dates, counts = zip(*sorted(rows_per_date.items()), strict=True)
    total_rows = sum(counts)
    date_column = cluster_cols[0]
    num_ranges = max(
        math.ceil(total_rows / MAX_RANGE_ROWS),
        min(total_rows // MIN_RANGE_ROWS, get_shuffle_partitions(df)),
    )
    daily_counts = create_literal_df(
        df.sparkSession,
        zip(dates, counts, accumulate(counts, initial=0), strict=False),
        f"`{date_column}` date, _of_day bigint, _earlier bigint",
    )
    position = col("_earlier") + pmod(xxhash64(*cluster_cols), "_of_day")
    # Safe to broadcast: there is only one row per date.
    return (
        df.join(broadcast(daily_counts), date_column, "left")
        .select(
            *df.columns,
            coalesce(floor(position * num_ranges / total_rows), lit(0))
            .cast("int")
            .alias("_range"),
        )
        .repartitionById(num_ranges, "_range")
        .drop("_range")
    )
