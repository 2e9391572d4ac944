"""Data profiling for flat tables: types, missing values, distributions, duplicates and frequent values.

Each profiler takes a mapping of table names to DataFrames and profiles all columns in one job. Values are counted before
parsing or ranking, so the expensive steps process each distinct value once and a skewed value is reduced to one row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillmart.frames import named, create_literal_df, union_by_name
from tillmart.functions.measures import count_or_zero
from tillmart.functions.numbers import number, whole_number
from tillmart.functions.text import is_blank, is_present
from tillmart.operators.ranking import running_totals, top_per_group
from tillmart.scratch import materialize

Tables = Mapping[str, DataFrame]

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_NAME_COLUMNS = ("table_name", "column_name")


def profile_columns(tables: Tables) -> DataFrame:
    """Return each column's table shape, inferred type, and counts of present, missing, distinct and numeric values.

    A whitespace-only value counts as both present and missing, because it exists in the source but has no content.
    """
    value = col("value")
    stats = (
        _value_counts(_unpivot_tables(tables))
        .groupBy("column_id")
        .agg(
            F.sum("occurrences").alias("row_count"),
            _count_rows_where(is_present(value)).alias("present_values"),
            _count_rows_where(~is_present(value) | is_blank(value)).alias(
                "missing_values"
            ),
            count_if(is_present(value)).alias("distinct_values"),
            _count_rows_where(number(value).isNotNull()).alias("numeric_values"),
            _count_rows_where(whole_number(value).isNotNull()).alias("whole_values"),
        )
    )
    present_count = col("present_values")
    inferred_type = (
        when(present_count == 0, "empty")
        .when(col("whole_values") == present_count, "integer")
        .when(col("numeric_values") == present_count, "decimal")
        .otherwise("text")
    )
    counts = [
        "row_count",
        "column_count",
        "present_values",
        "missing_values",
        "distinct_values",
        "numeric_values",
    ]
    return (
        _with_column_names(stats, tables)
        .fillna(0)
        .select(*_NAME_COLUMNS, *counts, inferred_type.alias("inferred_type"))
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast an all-string DataFrame's columns to bigint or double where all values parse; missing values become null.

    Types are inferred from a single aggregation of boolean flags, so no values are shuffled.
    """
    parsers = (whole_number, number)
    raw_columns = [named(name).cast("string") for name in df.columns]

    def check_parsers(column: Column) -> Column:
        return array(
            *[
                bool_and(when(is_present(column), parse(column).isNotNull()))
                for parse in parsers
            ]
        )

    def cast_column(column: Column, can_parse: list[bool | None]) -> Column:
        return (
            parsers[can_parse.index(True)](column)
            if any(can_parse)
            else when(is_present(column), column)
        )

    return df.select(
        *map(
            cast_column,
            raw_columns,
            df.agg(array(*map(check_parsers, raw_columns))).first()[0],
        )
    ).toDF(*df.columns)


def estimate_distinct(tables: Tables, precision: int = 14) -> DataFrame:
    """Return each column's exact count of present values and approximate distinct count, without shuffling values.

    The default HyperLogLog precision has a standard error of 0.8%.
    """

    def build_column_stats(name: str, data_type: str) -> Column:
        text = named(name).cast("string")
        value = (
            named(name)
            if data_type in ("int", "bigint")
            else when(is_present(text), xxhash64(text))
        )
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("present_values"),
            hll_sketch_estimate(hll_sketch_agg(value, precision)).alias(
                "approx_distinct"
            ),
        )

    return union_by_name(
        df.agg(
            array(*[build_column_stats(*column) for column in df.dtypes]).alias(
                "columns"
            )
        ).select(lit(table).alias("table_name"), inline("columns"))
        for table, df in tables.items()
    )


def summarise_numbers(tables: Tables) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact interpolated quartiles of each column's numeric values.

    Spark's built-in exact percentile collects a column's values in a single task. This ranks the distinct values across
    the cluster instead, and interpolates each quartile from the one or two rows that span its position.
    """
    value = col("value")
    occurrences = col("occurrences")
    value_counts = materialize(
        _value_counts(_unpivot_tables(tables))
        .groupBy("column_id", number(value).alias("value"))
        .agg(F.sum("occurrences").alias("occurrences")),
        "numbers",
    ).dropna()

    # Scale values down before summing to avoid overflow near the maximum double value.
    sum_scale = 2.0**64
    base_stats = value_counts.groupBy("column_id").agg(
        F.sum("occurrences").alias("value_count"),
        (
            F.sum(value / sum_scale * occurrences) / F.sum("occurrences") * sum_scale
        ).alias("mean"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    max_abs = greatest(F.abs("minimum"), F.abs("maximum"))
    deviation = coalesce(try_divide(value / 2 - col("mean") / 2, max_abs) * 2, lit(0.0))
    variance = try_divide(
        F.sum(deviation * deviation * occurrences), col("value_count") - 1
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("running_values") > position, value))

    def interpolate_quantile(probability: float) -> Column:
        position = (col("value_count") - 1) * probability
        weight = position - floor(position)
        return (
            value_at(floor(position)) * (1 - weight) + value_at(ceil(position)) * weight
        )

    stats = (
        running_totals(
            value_counts, ["value"], {"values": occurrences}, within=["column_id"]
        )
        .join(_broadcast_column_stats(base_stats), "column_id")
        .groupBy(*base_stats.columns)
        .agg(
            (sqrt(variance) * max_abs).alias("std_dev"),
            *[
                interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
        )
    )
    return _with_column_names(stats, tables).select(
        *_NAME_COLUMNS,
        count_or_zero("value_count").alias("value_count"),
        "mean",
        "std_dev",
        "minimum",
        *QUARTILES,
        "maximum",
    )


def profile_text_values(
    tables: Tables, max_values: int = 50, top_n: int = 5
) -> DataFrame:
    """Return value counts for each string column that isn't purely numeric.

    Columns with at most ``max_values`` distinct present values list all of them in sorted order; higher-cardinality
    columns list only the ``top_n`` most frequent.
    """
    string_tables = {
        table: df.select(
            *[named(name) for name, data_type in df.dtypes if data_type == "string"]
        )
        for table, df in tables.items()
    }
    counts = materialize(
        _value_counts(_unpivot_tables(string_tables)), "values"
    ).filter(is_present(col("value")))
    column_stats = counts.groupBy("column_id").agg(
        count("*").alias("distinct_values"),
        bool_or(number(col("value")).isNull()).alias("has_text"),
    )
    is_low_cardinality = col("distinct_values") <= max_values
    values = counts.join(
        _broadcast_column_stats(column_stats.filter("has_text")), "column_id"
    )
    sort_order = [when(~is_low_cardinality, col("occurrences")).desc(), "value"]
    top_values = top_per_group(
        values, ["column_id"], sort_order, max(max_values, top_n)
    ).filter(is_low_cardinality | (col("position") <= top_n))
    return _with_column_names(top_values, string_tables, "inner").select(
        *_NAME_COLUMNS, "position", "value", "occurrences", "distinct_values"
    )


def profile_duplicates(tables: Tables, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count each table's duplicate rows by key, or by all columns if it has no key. Nulls compare equal."""

    def count_duplicates(table: str, df: DataFrame) -> DataFrame:
        key_columns = keys.get(table)
        key_counts = df.groupBy(*map(named, key_columns or df.columns)).agg(
            count("*").alias("_copies")
        )
        group_size = col("_copies")
        return key_counts.agg(
            lit(table).alias("table_name"),
            lit("+".join(key_columns) if key_columns else "row").alias("checked_on"),
            count_or_zero(F.sum(group_size)).alias("total_rows"),
            count_or_zero(F.sum(group_size - 1)).alias("duplicate_rows"),
            count_if(group_size > 1).alias("repeated_groups"),
            count_or_zero(F.max(group_size)).alias("largest_group"),
        )

    return union_by_name(count_duplicates(table, df) for table, df in tables.items())


def _unpivot_tables(tables: Tables) -> DataFrame:
    """Unpivot to one row per value, cast to string, with a ``column_id`` that is sequential across all tables."""
    spark = next(iter(tables.values())).sparkSession
    unpivoted_dfs = [create_literal_df(spark, [], "column_id int, value string")]
    offset = 0
    for df in tables.values():
        if df.columns:
            values = df.select(
                posexplode(array(*[named(name).cast("string") for name in df.columns]))
            )
            unpivoted_dfs.append(
                values.select(
                    (col("pos") + offset).alias("column_id"), col("col").alias("value")
                )
            )
            offset += len(df.columns)
    return union_by_name(unpivoted_dfs)


def _with_column_names(
    stats: DataFrame, tables: Tables, how: str = "left"
) -> DataFrame:
    columns = [
        (table, name, len(df.columns))
        for table, df in tables.items()
        for name in df.columns
    ]
    column_metadata = create_literal_df(
        stats.sparkSession,
        [(column_id, *column) for column_id, column in enumerate(columns)],
        "column_id int, table_name string, column_name string, column_count int",
    )
    return column_metadata.join(stats, "column_id", how)


def _broadcast_column_stats(stats: DataFrame) -> DataFrame:
    """Broadcast per-column statistics, whose size is bounded by the number of columns regardless of row count."""
    return broadcast(stats)


def _value_counts(unpivoted_df: DataFrame) -> DataFrame:
    return unpivoted_df.groupBy("column_id", "value").agg(
        count("*").alias("occurrences")
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("occurrences")))
