"""Readers for the Parquet source tables, each stored as ``<table>.parquet`` in a shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.frames import LazyTables
from tillmart.schemas import PRODUCTS, SOURCE_TABLES

PARQUET_SCHEMAS = {
    **{name: table.parquet_schema for name, table in SOURCE_TABLES.items()},
    "product_update": f"update_id bigint, {PRODUCTS.parquet_schema}, changed_on date",
    "landing_files": "file_id bigint, folder string, file_name string, content string, received_on date",
}


def read_table(
    spark: SparkSession, folder: str, name: str, *, further_columns: bool = False
) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if ``further_columns`` is set."""
    reader = spark.read if further_columns else spark.read.schema(PARQUET_SCHEMAS[name])
    return reader.parquet(f"{folder}/{name}.parquet")


def read_sources(
    spark: SparkSession, folder: str, *, further_columns: bool = False
) -> LazyTables:
    """Return a lazy mapping of the seven source tables, keyed by name."""
    return LazyTables(
        SOURCE_TABLES,
        lambda name: read_table(spark, folder, name, further_columns=further_columns),
    )
