"""Predefined data profiling and audit queries.

Each function takes a SparkSession and a folder of raw Parquet tables. See ``sql/`` for the equivalent SQL queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.model.cleaning import clean_sources
from tillmart.model.star import StarModel
from tillmart.quality import audits, profiling
from tillmart.schemas import RECEIVED_ON, SOURCE_TABLES
from tillmart.sources.tables import read_sources, read_table


def raw_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inferred type, missing value count and exact distinct count of every raw column."""
    return profiling.profile_columns(_read_exported_columns(spark, folder))


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct count of every raw column."""
    return profiling.estimate_distinct(_read_exported_columns(spark, folder))


def profile_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of every numeric raw column."""
    numeric_tables = {
        name: df.select(
            *[
                column
                for column, kind in SOURCE_TABLES[name].fields.items()
                if kind.is_numeric
            ]
        )
        for name, df in read_sources(spark, folder).items()
    }
    return profiling.summarise_numbers(numeric_tables)


def profile_text_values(spark: SparkSession, folder: str) -> DataFrame:
    """List all values of each low-cardinality string column, and the five most frequent of each other string column."""
    return profiling.profile_text_values(_read_exported_columns(spark, folder))


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows in each raw table by its declared key, or by all columns if it has none."""
    keys = {name: table.key for name, table in SOURCE_TABLES.items()}
    return profiling.profile_duplicates(_read_exported_columns(spark, folder), keys)


def unreadable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the malformed raw values that would fail a strict load."""
    return audits.unreadable_values(read_sources(spark, folder))


def bronze_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the known raw defects: duplicate coupon rows, positive retail discounts and blank product fields."""
    return audits.bronze_audit(read_sources(spark, folder))


def silver_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether cleaning removed duplicates and positive discounts and filled blank categories."""
    return audits.silver_audit(clean_sources(read_sources(spark, folder)))


def gold_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the eleven referential integrity and sanity checks on the model before any rows are quarantined."""
    return audits.gold_report(StarModel.from_folder(spark, folder))


def uncatalogued_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products referenced by sales or coupons but missing from the catalogue."""
    return audits.uncatalogued_products(clean_sources(read_sources(spark, folder)))


def redemption_validity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid redemptions per campaign: duplicate, household not enrolled, coupon not issued or outside dates."""
    return audits.redemption_validity(clean_sources(read_sources(spark, folder)))


def delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each store's late-arriving transactions and the number of days until its daily totals stabilise."""
    return audits.delivery_lateness(
        clean_sources(read_sources(spark, folder))["transactions"]
    )


def _read_exported_columns(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        name: df.drop(RECEIVED_ON) for name, df in read_sources(spark, folder).items()
    }
