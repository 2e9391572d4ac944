"""Dashboard slicers: filter the model by dimension attributes and pre-aggregate common filter combinations."""

from __future__ import annotations

import math
import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tillmart.analytics.campaigns import participation, response_counts
from tillmart.analytics.revenue import sales_kpis
from tillmart.frames import LazyTables, combine_aggregates, union_by_name
from tillmart.functions.dates import calendar_parts, month_label, month_start
from tillmart.functions.households import SEGMENT_ATTRIBUTES
from tillmart.functions.measures import total
from tillmart.model.star import StarModel
from tillmart.operators.joins import HotKeys, lookup_join
from tillmart.operators.layout import MONTH_PARTITION
from tillmart.schemas import DIMENSIONS, GOLD_TABLES
from tillmart.scratch import materialize

SLICER_DIMENSIONS = {
    **{
        attribute: dimension
        for dimension in DIMENSIONS
        for attribute in dimension.columns
    },
    "income_band": GOLD_TABLES["dim_household"],
}

SLICE_NUMBER = "slice_number"

Slicers = Mapping[str, object]

_CUBE_SLICERS = {
    "by_month": "month_start",
    "by_department": "department",
    "by_band": "income_band",
}
_CUBE_CELL_KEYS = [*_CUBE_SLICERS, *_CUBE_SLICERS.values()]


def slice_model(model: StarModel, slicers: Slicers) -> StarModel:
    """Filter fact and bridge tables to the given value, or list of values, for each dimension attribute.

    As in a dashboard, a slicer applies only to tables that reference its dimension: a brand filter does not affect
    redemptions. The result can be passed to any report. The campaign dimension is the only dimension filtered,
    because reports list campaigns even when they have no activity.
    """
    filters = _normalise_slicers(slicers)

    def filter_table(name: str) -> DataFrame:
        df = model.tables[name]
        if name == "dim_campaign":
            return df.filter(
                _build_slicer_predicate(
                    filters, {column: col(column) for column in df.columns}
                )
            )
        applicable_attrs = _get_applicable_attributes(name, filters)
        lookup_attrs = [
            attr
            for attr in applicable_attrs
            if _resolve_attribute_without_join(df, attr) is None
        ]
        # Apply filters that need no join first, so hot key detection scans only the filtered rows.
        for attr in applicable_attrs:
            if attr not in lookup_attrs:
                df = df.filter(
                    _resolve_attribute_without_join(df, attr).isin(filters[attr])
                )
        join_keys = {SLICER_DIMENSIONS[attr].primary_key for attr in lookup_attrs}
        hot_keys = (
            model.hot_sales_keys
            if name == "fact_sales" and lookup_attrs == applicable_attrs
            else HotKeys(df, *join_keys)
        )
        for attr in lookup_attrs:
            df = _filter_by_dimension(model, df, attr, filters[attr], hot_keys).select(
                *df.columns
            )
        return df

    return StarModel(
        LazyTables(GOLD_TABLES, filter_table),
        model.silver,
        is_sliced=model.is_sliced or bool(slicers),
    )


def sales_by_slice(model: StarModel, slices: Sequence[Slicers]) -> DataFrame:
    """Return the sale lines ``slice_model`` would select for each slice, tagged with a zero-based ``slice_number``.

    Sales are scanned once and joined to each dimension at most once, regardless of the number of slices.
    """
    slice_filters = list(map(_normalise_slicers, slices))
    sales = model.sales
    applicable_attrs = _get_applicable_attributes(
        "fact_sales", {attr for filters in slice_filters for attr in filters}
    )
    fact_exprs = {
        attr: expr
        for attr in applicable_attrs
        if (expr := _resolve_attribute_without_join(sales, attr)) is not None
    }
    lookup_attrs = [attr for attr in applicable_attrs if attr not in fact_exprs]

    candidates = sales.filter(
        reduce(
            operator.or_,
            [_build_slicer_predicate(filters, fact_exprs) for filters in slice_filters],
        )
    )
    hot_keys = (
        HotKeys(candidates, "product_id", "household_key")
        if model.raw is None
        else model.hot_sales_keys
    )
    enriched = model.describe(
        candidates,
        *[name for name in lookup_attrs if name in SEGMENT_ATTRIBUTES],
        hot=hot_keys,
    )
    attr_exprs = fact_exprs | {attr: col(attr) for attr in lookup_attrs}
    for dimension in DIMENSIONS:
        if names := [
            name
            for name in lookup_attrs
            if name in dimension.columns and name not in SEGMENT_ATTRIBUTES
        ]:
            # Prefix the columns to avoid a name collision: both sales and the date dimension have a week column.
            join_key, aliases = dimension.primary_key, {
                name: f"{dimension.name}_{name}" for name in names
            }
            lookup = (
                model.tables[dimension.name]
                .select(join_key, *names)
                .withColumnsRenamed(aliases)
            )
            enriched = lookup_join(enriched, lookup, join_key, "left", hot_keys)
            attr_exprs |= {name: col(column) for name, column in aliases.items()}

    slice_numbers = array(
        *[
            when(_build_slicer_predicate(filters, attr_exprs), i)
            for i, filters in enumerate(slice_filters)
        ]
    )
    return enriched.select(
        *sales.columns, explode(slice_numbers).alias(SLICE_NUMBER)
    ).dropna(subset=SLICE_NUMBER)


def headline_measures(model: StarModel) -> DataFrame:
    """Return one row with the headline measures of both dashboard pages, typically for a sliced model."""
    return combine_aggregates(
        sales_kpis(model),
        participation(model).agg(*response_counts()).drop("redemptions"),
        model.redemptions.agg(count("*").alias("redemptions")),
        model.coupon_links.agg(count("*").alias("coupon_links")),
    ).select(
        "revenue",
        "units",
        "baskets",
        "redemptions",
        "enrolled_households",
        "redeeming_households",
        "coupon_links",
    )


def revenue_slicer_cube(
    model: StarModel, rows_per_partition: int = 500_000
) -> DataFrame:
    """Build a month, department and income band cube of revenue, units and exact distinct baskets and households.

    Spark's ``cube`` would expand each line into 24 rows: eight grouping sets, each repeated for the sums and two
    distinct counts. Instead, pre-aggregate by basket and cell, and expand each slicer only once the data is reduced.

    Aggregations by basket or household use one partition per ``rows_per_partition`` sale lines. Spark would size
    partitions by compressed bytes, which greatly underestimates the memory these high-cardinality aggregations need.
    """
    num_partitions = max(
        math.ceil(model.most_lines / rows_per_partition),
        model.sales.sparkSession.sparkContext.defaultParallelism,
    )
    group_keys = ["basket_id", "household_key", *_CUBE_SLICERS.values()]
    basket_totals = materialize(
        model.describe_lines(model.sales, "department", "income_band")
        .withColumn("month_start", month_start("date_key"))
        .repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(total("sales_value").alias("revenue"), F.sum("quantity").alias("units")),
        "visits",
    )
    count_exprs = [F.sum(name).alias(name) for name in ("baskets", "households")]
    partial_aggs = union_by_name(
        [
            _count_baskets_per_cell(basket_totals, num_partitions),
            _count_households_per_cell(basket_totals, num_partitions),
        ]
    )
    cube = partial_aggs.groupBy(*_CUBE_CELL_KEYS).agg(
        *_sum_additive_measures(), *count_exprs
    )
    return cube.withColumn("month_start", month_label("month_start")).withColumnRenamed(
        "month_start", "sale_month"
    )


def _count_baskets_per_cell(basket_totals: DataFrame, num_partitions: int) -> DataFrame:
    """Count baskets per cube cell, grouped by their set of (month, income band) pairs, as nearly all have just one."""
    month_band_pairs = sort_array(
        collect_set(struct("month_start", "income_band"))
    ).alias("seen_in")
    basket_counts = (
        _expand_grouping_sets(
            basket_totals.repartition(num_partitions, "basket_id"), "by_department"
        )
        .groupBy("by_department", "department", "basket_id")
        .agg(month_band_pairs)
        .groupBy("by_department", "department", "seen_in")
        .agg(count("*").alias("baskets"))
    )
    return _expand_grouping_sets(
        basket_counts.select("*", inline("seen_in")), "by_month", "by_band"
    ).distinct()


def _count_households_per_cell(
    basket_totals: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute partial household counts, revenue and units per cube cell.

    Each household has one income band, so household counts are additive across bands, like revenue and units.
    """
    keys = ["household_key", *_CUBE_SLICERS.values()]
    per_household = (
        basket_totals.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(*_sum_additive_measures())
    )
    per_band = (
        _expand_grouping_sets(
            per_household.repartition(num_partitions, "household_key"),
            "by_month",
            "by_department",
        )
        .groupBy("by_month", "by_department", *_CUBE_SLICERS.values())
        .agg(
            *_sum_additive_measures(),
            count_distinct("household_key").alias("households"),
        )
    )
    return _expand_grouping_sets(per_band, "by_band")


def _expand_grouping_sets(df: DataFrame, *flags: str) -> DataFrame:
    """Replicate each row for every combination of slicer flags, setting an attribute to null when its flag is false."""
    for flag in flags:
        df = df.withColumn(flag, explode(lit([True, False])))
        df = df.withColumn(
            _CUBE_SLICERS[flag], when(col(flag), col(_CUBE_SLICERS[flag]))
        )
    return df


def _sum_additive_measures() -> list[Column]:
    return [total("revenue").alias("revenue"), F.sum("units").alias("units")]


def _normalise_slicers(slicers: Slicers) -> dict[str, list]:
    unknown = sorted(set(slicers) - set(SLICER_DIMENSIONS))
    if unknown:
        raise ValueError(f"no dimension has the attribute {', '.join(unknown)}")
    return {
        name: list(value) if isinstance(value, (list, tuple, set)) else [value]
        for name, value in slicers.items()
    }


def _get_applicable_attributes(table: str, attributes: Collection[str]) -> list[str]:
    foreign_keys = GOLD_TABLES[table].foreign_keys
    return sorted(
        attr
        for attr in attributes
        if SLICER_DIMENSIONS[attr].primary_key in foreign_keys
    )


def _build_slicer_predicate(
    filters: Mapping[str, list], attr_exprs: Mapping[str, Column]
) -> Column:
    """Combine the slicer filters with AND, ignoring attributes missing from ``attr_exprs``."""
    predicates = [
        attr_exprs[attr].isin(allowed)
        for attr, allowed in filters.items()
        if attr in attr_exprs
    ]
    return reduce(operator.and_, predicates, lit(True))


def _resolve_attribute_without_join(df: DataFrame, attribute: str) -> Column | None:
    """Return an expression that derives a dimension attribute from ``df``, or None if a join is required."""
    if attribute == SLICER_DIMENSIONS[attribute].primary_key:
        return col(attribute)
    # Calendar parts depend only on the month, so prefer the partition column to enable partition pruning.
    return calendar_parts(
        MONTH_PARTITION if MONTH_PARTITION in df.columns else "date_key"
    ).get(attribute)


def _filter_by_dimension(
    model: StarModel, df: DataFrame, attribute: str, values: list, hot_keys: HotKeys
) -> DataFrame:
    """Filter ``df`` to rows whose dimension attribute is in ``values``."""
    dimension = SLICER_DIMENSIONS[attribute]
    join_key = dimension.primary_key
    predicate = col(attribute).isin(values)
    if attribute in SEGMENT_ATTRIBUTES:
        return model.describe(df, attribute, hot=hot_keys).filter(predicate)
    return lookup_join(
        df,
        model.tables[dimension.name].filter(predicate).select(join_key),
        join_key,
        "left_semi",
        hot_keys,
    )
