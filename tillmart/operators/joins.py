"""Skew-aware joins between a large table and lookup tables of any size."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    last,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
)

from tillmart.frames import (
    named,
    get_shuffle_partitions,
    unique_column_name,
    union_by_name,
)

Keys = str | Sequence[str]


class Lookup(NamedTuple):
    """A lookup table with its join keys and join type (inner, left, left_semi or left_anti)."""

    table: DataFrame
    on: Keys
    how: str = "inner"


class HotKeys:
    """Detects hot join key values: those that would each fill more than half a shuffle partition.

    Values are counted lazily in a single pass, and the result can be reused for any join of the same rows or of rows
    derived from them. The number of hot values per key is less than twice the partition count, and only their hashes
    are collected to the driver. They affect only partitioning, never join results.
    """

    def __init__(self, rows: DataFrame, *keys: Keys):
        self._rows = rows
        self._keys = [sorted(_names(key)) for key in keys]

    def ways(self, join_keys: Keys) -> Column | None:
        """Return each row's number of salt buckets, for use on either side of a join on exactly these columns.

        A value gets one bucket per half partition of rows, rounded up to a power of two. Return None if none is hot.
        """
        key = sorted(_names(join_keys))
        if key not in self._keys or not (tiers := self._found[self._keys.index(key)]):
            return None
        hash_sql = self._hash(key)
        cases = [
            f"WHEN {hash_sql} IN ({', '.join(map(str, hashes))}) THEN {num_salts}"
            for num_salts, hashes in tiers.items()
        ]
        return expr(f"CASE {' '.join(cases)} ELSE 1 END")

    @cached_property
    def _found(self) -> list[dict[int, list[int]]]:
        """Hashes of each key's hot values, grouped by the number of salt buckets they need."""
        num_partitions = get_shuffle_partitions(self._rows)
        hashes = array(*[expr(self._hash(key)) for key in self._keys])
        counts = (
            self._rows.select(posexplode(hashes).alias("key", "value"))
            .groupBy("key", "value")
            .count()
        )
        threshold = counts.agg(
            greatest(F.sum("count") / (2 * num_partitions * len(self._keys)), lit(1))
        ).scalar()
        loads = counts.select("key", "value", (col("count") / threshold).alias("load"))
        hot_hashes = [defaultdict(list) for _ in self._keys]
        for key, value_hash, load in sorted(loads.filter("load > 1").collect()):
            hot_hashes[key][
                min(2 ** math.ceil(math.log2(load)), num_partitions)
            ].append(value_hash)
        return hot_hashes

    def _hash(self, key: list[str]) -> str:
        dtypes = dict(self._rows.dtypes)
        return f"xxhash64({', '.join(f'try_cast(`{name}` AS {dtypes[name]})' for name in key)})"


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a single lookup table with skew handling. See ``star_join``."""
    return star_join(rows, Lookup(table, on, how), hot=hot)


def star_join(
    rows: DataFrame, *lookups: Lookup, hot: HotKeys | None = None
) -> DataFrame:
    """Join ``rows`` to several lookup tables on keys it already contains, keeping its own columns first.

    Tables within Spark's broadcast threshold are broadcast. For larger tables, hot keys are salted in proportion to
    their row counts, and only the matching lookup rows are replicated. If ``hot`` is omitted, it is built from ``rows``.
    """
    hot = hot or HotKeys(rows, *[lookup.on for lookup in lookups])
    joined = rows
    for table, on, how in lookups:
        if fits_broadcast(table):
            joined = joined.join(broadcast(table), _names(on), how)
        elif (num_salts := hot.ways(on)) is None:
            joined = joined.join(table, _names(on), how)
        else:
            joined = _salted_join(joined, table, _names(on), how, num_salts)
    return joined.select(*map(named, dict.fromkeys(rows.columns + joined.columns)))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for a table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str
) -> DataFrame:
    """Join each row to the version of its key in effect on its ``at`` date, dropping rows with no such version.

    A null ``valid_from`` means no lower bound. Both sides are unioned and sorted once, which avoids join fan-out.
    Each side must have at most one row per key and date, so the number of dates bounds each window partition.
    """
    attributes = [name for name in versions.columns if name not in (key, valid_from)]
    timeline = union_by_name(
        [
            rows,
            versions.select(
                key, col(valid_from).alias(at), struct(*attributes).alias("_version")
            ),
        ]
    )
    is_left_row = col("_version").isNull()
    window = (
        Window.partitionBy(key)
        .orderBy(asc_nulls_first(at), is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn("_applies", last("_version", ignorenulls=True).over(window))
        .filter(is_left_row & col("_applies").isNotNull())
        .select(*rows.columns, "_applies.*")
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, num_salts: Column
) -> DataFrame:
    salt = unique_column_name("_salt", rows, table)
    # Salt by input partition ID: it distributes even identical rows and is deterministic across task retries.
    salted = rows.withColumn(salt, spark_partition_id() % num_salts)
    replicated = table.withColumn(salt, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, salt], how).drop(salt)


def _names(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
