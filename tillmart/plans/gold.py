"""Gold layer build using write-audit-publish: stage the star schema, validate it, then publish it atomically."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillmart.frames import (
    map_concurrently,
    replacing,
    create_literal_df,
    union_by_name,
    run_concurrently,
)
from tillmart.model.star import SALES_DERIVED_DIMENSIONS, StarModel, with_surrogate_key
from tillmart.operators.joins import HotKeys, fits_broadcast, lookup_join
from tillmart.operators.layout import MONTH_PARTITION, cluster_by_date
from tillmart.plans.layers import GOLD, SILVER, draft_layer, read_layer, quarantine_name
from tillmart.quality.constraints import ConstraintError, enforce_constraints
from tillmart.schemas import DIMENSION_OF_KEY, GOLD_TABLES, SOURCE_TABLES
from tillmart.scratch import materialize
from tillmart.session import bulk_load_settings
from tillmart.sources.releases import Draft, Release

log = logging.getLogger(__name__)

FK_VIOLATION = "_broken_key"

# Each table's foreign key to source master data. The other foreign keys are valid by construction.
_FOREIGN_KEYS_TO_CHECK = {
    "fact_sales": "product_id",
    "fact_coupon_redemption": "campaign",
    "bridge_campaign_household": "campaign",
    "bridge_coupon_product": "campaign",
}
_FACTS = ("fact_sales", "fact_coupon_redemption")
_ACTIVITY_DIMENSIONS = ("dim_date", "dim_household", "dim_store", "dim_coupon")

ProgressCallback = Callable[[str], None]


def build_gold(
    spark: SparkSession,
    root: str,
    *,
    strict: bool = False,
    on_written: ProgressCallback | None = None,
) -> DataFrame:
    """Rebuild gold from the published silver tables and return published and quarantined row counts per table.

    Rows that reference an unknown product or campaign are quarantined, or fail the build if ``strict`` is set.
    Any constraint violation raises ``ConstraintError`` and leaves the previous release in place.
    ``on_written`` is called with each table's name after it is written.
    """
    draft = _write_model(spark, root, strict, on_written)
    enforce_constraints(draft)
    return describe_gold(draft.publish())


def update_gold_incrementally(spark: SparkSession, root: str) -> DataFrame:
    """Update gold from silver incrementally, producing the same rows as ``build_gold``.

    If the only changes since gold was published are appended sales lines and redemptions, only those rows are read,
    validated and appended, and existing surrogate keys are preserved. Any other change triggers a full rebuild.
    """
    silver = read_layer(spark, root, SILVER)
    draft = draft_layer(spark, root, GOLD)
    increment = _get_incremental_model(
        silver, draft.notes("fact_sales").get("made_from")
    )
    if increment is None:
        return build_gold(spark, root)

    def apply_increment(name: str) -> DataFrame:
        if name in _FACTS:
            return _append_model_rows(draft, name, increment, strict=False)
        return _upsert_dimension(draft, name, increment.tables[name])

    names = _FACTS + _ACTIVITY_DIMENSIONS
    to_validate = dict(
        zip(names, map_concurrently(spark, apply_increment, names), strict=True)
    )
    enforce_constraints(replacing(draft, **to_validate))
    _record_lineage(draft, silver)
    return describe_gold(draft.publish())


def rebuild_strictly(spark: SparkSession, root: str) -> DataFrame:
    """Attempt a strict rebuild and report attempted, violating and currently published row counts per table."""
    draft = _write_model(spark, root, strict=True)
    violations: Counter[str] = Counter()
    try:
        enforce_constraints(draft)
        draft.publish()
    except ConstraintError as error:
        log.warning("gold was not replaced, %s", error)
        for (table, _, _), row_count in error.violations.items():
            violations[table] += row_count

    current = read_layer(spark, root, GOLD)
    results = map_concurrently(
        spark,
        lambda name: (
            name,
            draft.row_count(name),
            violations[name],
            not violations,
            current.row_count(name),
        ),
        GOLD_TABLES,
    )
    metrics_schema = "attempted_rows bigint, violating_rows bigint, rebuild_published boolean, current_rows bigint"
    return create_literal_df(spark, results, f"table_name string, {metrics_schema}")


def describe_gold(release: Release) -> DataFrame:
    """Return the published and quarantined row counts for each gold table in the release."""
    counts = map_concurrently(
        release.spark,
        lambda name: (
            name,
            release.row_count(name),
            release.row_count(quarantine_name(name)),
        ),
        GOLD_TABLES,
    )
    return create_literal_df(
        release.spark,
        counts,
        "table_name string, row_count bigint, rows_set_aside bigint",
    )


def append_with_surrogate_keys(
    draft: Draft,
    name: str,
    df: DataFrame,
    lines_per_date: Mapping[date, int] | None = None,
) -> DataFrame:
    """Append rows to a fact or bridge table with surrogate keys above the current maximum; return the written rows.

    Sales are clustered by date first. Keys are generated in the write tasks, after any shuffle, so a stage retry
    can't produce duplicates. The maximum key lookup scans only the data written by the previous append.
    """
    key, last_id = GOLD_TABLES[name].primary_key, 0
    if name in draft:
        metadata = draft.notes(name)
        appended_df = draft.rows_added(name, since=metadata.get("searched_folders", []))
        (max_id,) = (
            (draft[name] if appended_df is None else appended_df)
            .agg(F.max(key))
            .first()
        )
        last_id = max(max_id or 0, metadata.get("last_id", 0))
        draft.note(name, last_id=last_id, searched_folders=draft.stored[name].folders)

    partition_by = MONTH_PARTITION if name == "fact_sales" else None
    output_df = (
        cluster_by_date(df, rows_per_date=lines_per_date) if partition_by else df
    )
    return draft.append(
        name,
        with_surrogate_key(output_df, key, last_id).select(key, *output_df.columns),
        partition_by,
    )


def _write_model(
    spark: SparkSession,
    root: str,
    strict: bool,
    on_written: ProgressCallback | None = None,
) -> Draft:
    """Write all ten gold tables to a draft without validating or publishing it."""
    silver = read_layer(spark, root, SILVER)
    draft = draft_layer(spark, root, GOLD)
    model = StarModel.from_silver(silver)
    sales_tables = ["fact_sales", *SALES_DERIVED_DIMENSIONS.values()]

    def write(
        name: str,
        source: StarModel = model,
        lines_per_date: Mapping[date, int] | None = None,
    ) -> None:
        if name in _FOREIGN_KEYS_TO_CHECK:
            draft.start_over(name, quarantine_name(name))
            _append_model_rows(draft, name, source, strict, lines_per_date)
        else:
            draft.replace(name, source.tables[name])
        log.info("gold %s is written", name)
        if on_written:
            on_written(name)

    def write_sales_tables() -> None:
        sales_by_key = model.sales_per_key(list(SALES_DERIVED_DIMENSIONS))
        sales_model = model.with_dimensions_from(sales_by_key)
        lines_per_date = dict(
            sales_by_key["date_key"].select("date_key", "lines").dropna().collect()
        )
        map_concurrently(
            spark, lambda name: write(name, sales_model, lines_per_date), sales_tables
        )

    other_tables = [name for name in GOLD_TABLES if name not in sales_tables]
    with bulk_load_settings(spark):
        run_concurrently(
            spark,
            write_sales_tables,
            lambda: map_concurrently(spark, write, other_tables),
        )
    _record_lineage(draft, silver)
    return draft


def _append_model_rows(
    draft: Draft,
    name: str,
    model: StarModel,
    strict: bool,
    lines_per_date: Mapping[date, int] | None = None,
) -> DataFrame:
    """Append a model's rows to a fact or bridge table, quarantining foreign key violations unless ``strict``."""
    df = model.tables[name].drop(GOLD_TABLES[name].primary_key)
    key = _FOREIGN_KEYS_TO_CHECK[name]
    df, orphans_df = (
        (df, df.limit(0))
        if strict
        else _split_orphans(df, model.tables[DIMENSION_OF_KEY[key]], key)
    )
    draft.append(
        quarantine_name(name),
        orphans_df.withColumn(FK_VIOLATION, lit(key)).hint("rebalance"),
    )
    return append_with_surrogate_keys(draft, name, df, lines_per_date)


def _upsert_dimension(draft: Draft, name: str, updates_df: DataFrame) -> DataFrame:
    """Insert new members and return the full dimension. New sales may also lower an existing date's ``week_no``."""
    if name == "dim_date":
        by_date = union_by_name([draft[name], updates_df]).groupBy(
            *updates_df.drop("week_no").columns
        )
        draft.replace(name, by_date.agg(F.min("week_no").alias("week_no")))
    else:
        draft.append(
            name,
            updates_df.join(draft[name], GOLD_TABLES[name].primary_key, "left_anti"),
        )
    return draft[name]


def _split_orphans(
    df: DataFrame, dimension_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matched, orphaned) by whether their join key exists in the dimension.

    If the dimension is too large to broadcast, compute the missing keys first. There are usually few enough to
    broadcast, which avoids shuffling the fact table.
    """
    dim_keys_df = dimension_df.select(key)
    hot_keys = HotKeys(df, key)
    if fits_broadcast(dim_keys_df):
        return lookup_join(df, dim_keys_df, key, "left_semi"), lookup_join(
            df, dim_keys_df, key, "left_anti"
        )
    missing_df = materialize(
        df.select(key).distinct().join(dim_keys_df, key, "left_anti"), "missing-keys"
    )
    return lookup_join(df, missing_df, key, "left_anti", hot_keys), lookup_join(
        df, missing_df, key, "left_semi", hot_keys
    )


def _record_lineage(draft: Draft, silver: Release) -> None:
    draft.note(
        "fact_sales",
        made_from={name: table.folders for name, table in silver.stored.items()},
    )


def _get_incremental_model(
    silver: Release, lineage: dict[str, list[str]] | None
) -> StarModel | None:
    """Build a model from the sales lines and redemptions appended to silver; return None if anything else changed."""
    if lineage is None:
        return None
    increments = {}
    for table in SOURCE_TABLES.values():
        name = table.silver_name
        increments[name] = silver.rows_added(name, since=lineage[name])
        if increments[name] is None or not (
            table.has_arrival_date or silver.stored[name].folders == lineage[name]
        ):
            return None
    master_data = {
        name: silver[name] for name in ("products", "households", "campaign_desc")
    }
    return StarModel.from_silver(increments | master_data)
