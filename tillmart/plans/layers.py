"""Access to published warehouse tables. A warehouse is a root folder with one subfolder per layer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmart.frames import LazyTables
from tillmart.functions.dates import DAY_ONE
from tillmart.model.star import StarModel
from tillmart.quality.audits import column_catalog
from tillmart.schemas import GOLD_TABLES, TRANSACTIONS
from tillmart.sources.releases import Draft, Release, read_current_release

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
LAYERS = (BRONZE, SILVER, GOLD)

_QUARANTINE_PREFIX = "set_aside_"
_SEEN_FILES_PREFIX = "seen_files_"
_PENDING_PREFIX = "pending_"


class DayOneConflictError(ValueError):
    """Raised when the requested day-one date differs from the stored one, which would make dates inconsistent."""


def read_layer(spark: SparkSession, root: str, layer: str) -> Release:
    """Return a consistent snapshot of a layer's published tables, keyed by name."""
    return read_current_release(spark, f"{root}/{layer}")


def draft_layer(spark: SparkSession, root: str, layer: str) -> Draft:
    """Create a draft for the layer's next release."""
    return Draft(spark, f"{root}/{layer}")


def quarantine_name(table: str) -> str:
    """Return the name of the quarantine table: rejected rows in silver, foreign key violations in gold."""
    return _QUARANTINE_PREFIX + table


def seen_files_name(table: str) -> str:
    """Return the name of the table that tracks source files already processed for ``table``."""
    return _SEEN_FILES_PREFIX + table


def pending_name(table: str) -> str:
    """Return the name of the table that holds ingested bronze rows missing from the source export."""
    return _PENDING_PREFIX + table


def resolve_day_one(
    release: Release, table: str, requested: date | None = None
) -> date:
    """Return the date that day number 1 maps to in a table. It can be overridden only for a new table."""
    stored = release.notes(table).get("day_one")
    if stored and requested and stored != requested.isoformat():
        raise DayOneConflictError(
            f"day one of {table} in {release.folder} is {stored}, not {requested}"
        )
    return date.fromisoformat(stored) if stored else requested or DAY_ONE


def resolve_warehouse_day_one(
    spark: SparkSession, root: str, requested: date | None = None
) -> date:
    """Return the warehouse's day-one date by applying ``resolve_day_one`` to the silver transactions table."""
    return resolve_day_one(
        read_layer(spark, root, SILVER), TRANSACTIONS.silver_name, requested
    )


def get_data_tables(release: Release) -> dict[str, DataFrame]:
    """Return a layer's tables, excluding the quarantine, seen-files and pending tables."""
    return {
        name: release[name]
        for name in release
        if not name.startswith(
            (_QUARANTINE_PREFIX, _SEEN_FILES_PREFIX, _PENDING_PREFIX)
        )
    }


def read_published_model(spark: SparkSession, root: str) -> StarModel:
    """Return a snapshot of the published gold layer for reporting, unaffected by concurrent rebuilds."""
    return StarModel(LazyTables(GOLD_TABLES, read_layer(spark, root, GOLD).__getitem__))


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register each published table as a temp view named ``<layer>_<table>`` and return the view names."""
    views = {
        f"{layer}_{name}": df
        for layer in LAYERS
        for name, df in read_layer(spark, root, layer).items()
    }
    for name, df in views.items():
        df.createOrReplaceTempView(f"`{name}`")
    return list(views)


def describe_layer_columns(
    spark: SparkSession, root: str, layers: tuple[str, ...] = (BRONZE, SILVER)
) -> DataFrame:
    """List the column names and types of each layer's data tables, to verify that schemas were standardised."""
    return column_catalog(
        spark,
        {layer: get_data_tables(read_layer(spark, root, layer)) for layer in layers},
    )
