"""Predefined queries for the silver and gold tables.

Each function takes a Spark session and a folder of raw Parquet tables. See ``sql/`` for the equivalent SQL queries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmart import schemas
from tillmart.functions.dates import EXAMPLE_RUN_DATE
from tillmart.model.cleaning import clean, add_processing_metadata
from tillmart.model.star import StarModel
from tillmart.sources.tables import read_table


def silver_transactions(
    spark: SparkSession, folder: str, run_date: date = EXAMPLE_RUN_DATE
) -> DataFrame:
    """Return typed transactions (sales only) with rounded amounts, normalised discount signs and calendar dates."""
    leading_cols = [
        "household_key",
        "basket_id",
        "product_id",
        "quantity",
        "sales_value",
        "store_id",
        "retail_disc",
    ]
    trailing_cols = [
        "trans_time",
        "week_no",
        "coupon_disc",
        "coupon_match_disc",
        "transaction_date",
    ]
    transactions = _silver(spark, folder, schemas.TRANSACTIONS, run_date)
    return transactions.select(
        *leading_cols, *trailing_cols, schemas.SOURCE_FILE, schemas.PROCESSED_AT
    )


def silver_products(
    spark: SparkSession, folder: str, run_date: date = EXAMPLE_RUN_DATE
) -> DataFrame:
    """Return the product catalogue with strings trimmed and blank categories filled in."""
    return _silver(spark, folder, schemas.PRODUCTS, run_date)


def silver_households(
    spark: SparkSession, folder: str, run_date: date = EXAMPLE_RUN_DATE
) -> DataFrame:
    """Return household demographics with every attribute as a trimmed string."""
    return _silver(spark, folder, schemas.DEMOGRAPHICS, run_date)


def silver_campaigns(
    spark: SparkSession, folder: str, run_date: date = EXAMPLE_RUN_DATE
) -> DataFrame:
    """Return valid campaigns with start and end days converted to calendar dates."""
    return _silver(spark, folder, schemas.CAMPAIGNS, run_date)


def silver_enrolments(
    spark: SparkSession, folder: str, run_date: date = EXAMPLE_RUN_DATE
) -> DataFrame:
    """Return valid enrolment rows, including duplicates."""
    return _silver(spark, folder, schemas.ENROLMENTS, run_date)


def silver_coupon(
    spark: SparkSession, folder: str, run_date: date = EXAMPLE_RUN_DATE
) -> DataFrame:
    """Return valid coupon rows, deduplicated."""
    return _silver(spark, folder, schemas.COUPONS, run_date)


def silver_redemptions(
    spark: SparkSession, folder: str, run_date: date = EXAMPLE_RUN_DATE
) -> DataFrame:
    """Return valid redemptions with calendar dates, including duplicates."""
    return _silver(spark, folder, schemas.REDEMPTIONS, run_date)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates with at least one sale or redemption."""
    return StarModel.from_folder(spark, folder).tables["dim_date"]


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return every product in the catalogue with its cleaned attributes."""
    return StarModel.from_folder(spark, folder).tables["dim_product"]


def dim_household(spark: SparkSession, folder: str) -> DataFrame:
    """Return every active household, with demographics where available."""
    return StarModel.from_folder(spark, folder).tables["dim_household"]


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stores with at least one sale."""
    return StarModel.from_folder(spark, folder).tables["dim_store"]


def dim_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listed campaigns with their type, start date and end date."""
    return StarModel.from_folder(spark, folder).tables["dim_campaign"]


def dim_coupon(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coupons that were issued or redeemed."""
    return StarModel.from_folder(spark, folder).tables["dim_coupon"]


def fact_coupon_redemption(spark: SparkSession, folder: str) -> DataFrame:
    """Return every redemption with its date and a surrogate key."""
    return StarModel.from_folder(spark, folder).tables["fact_coupon_redemption"]


def bridge_campaign_household(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bridge table mapping campaigns to their enrolled households."""
    return StarModel.from_folder(spark, folder).tables["bridge_campaign_household"]


def bridge_coupon_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bridge table mapping coupons to the catalogue products they cover in each campaign."""
    return StarModel.from_folder(spark, folder).tables["bridge_coupon_product"]


def _silver(
    spark: SparkSession, folder: str, table: schemas.SourceTable, run_date: date
) -> DataFrame:
    raw_df = read_table(spark, folder, table.name).drop(schemas.RECEIVED_ON)
    return add_processing_metadata(clean(raw_df, table), table, run_date)
