"""Running totals and rankings for groups too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from tillmart.scratch import materialize


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum (``running_<name>``) and a group total (``total_<name>``) for each measure.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned, each partition is
    summed independently, and only the subtotals are combined. ``order_by`` must be unique within a group and the
    measures must not be null.
    """
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range bounds are sampled, so materialize to give both consumers below the same partitioning.
    partitioned = materialize(partitioned, "ranges").withColumn(
        "_part", struct(*within, "_range")
    )

    group_window = Window.partitionBy(*[col("_part")[name] for name in within])
    preceding_window = group_window.orderBy("_part._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_part")
        .agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])
        .select(
            "_part",
            *[
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"running_{name}"
                )
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in measures
            ],
        )
    )

    local_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"running_{name}": col(f"running_{name}") + F.sum(expr).over(local_window)
        for name, expr in measures.items()
    }
    return (
        partitioned.join(offsets, "_part")
        .withColumns(running_cols)
        .drop("_part", "_range")
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group (``position``) and the group's row count (``group_rows``)."""
    numbered = running_totals(df, order_by, {"rows": lit(1)}, within)
    return numbered.withColumnsRenamed(
        {"running_rows": "position", "total_rows": "group_rows"}
    )


def top_per_group(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    *,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``position``. With ``keep_ties``, tied rows share a rank.

    Spark applies the limit map-side, so only the top rows of a large group are shuffled.
    """
    rank_expr = rank() if keep_ties else row_number()
    position = rank_expr.over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)
