"""Query entry points for the jobs that write tables.

Each function takes a session and a folder of raw Parquet tables, writes to a new folder under the shared output
root, and returns the persisted result. See ``sql/`` for the equivalent SQL.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmart.analytics.estimates import estimate_reach_by_period
from tillmart.analytics.revenue import revenue_on
from tillmart.functions.dates import EXAMPLE_RUN_DATE
from tillmart.model.cleaning import clean
from tillmart.model.star import StarModel
from tillmart.operators.layout import MONTH_PARTITION, split_by_date
from tillmart.plans import daily_revenue, exports, maintenance
from tillmart.plans.gold import build_gold, rebuild_strictly
from tillmart.plans.layers import read_published_model
from tillmart.schemas import RECEIVED_ON, TRANSACTIONS
from tillmart.scratch import new_output_path, new_scratch_path
from tillmart.sources.releases import read_current_release
from tillmart.sources.tables import read_sources, read_table


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales fact table so that each row has a stable surrogate key."""
    sales_df = exports.publish_sales_by_date(
        StarModel.from_folder(spark, folder), new_output_path(spark, "sales")
    )
    return sales_df.drop(MONTH_PARTITION)


def single_day_revenue(
    spark: SparkSession, folder: str, day: date = date(2012, 10, 15)
) -> DataFrame:
    """Write the sales fact table clustered by date, then query one day's revenue without a full scan."""
    model = StarModel.from_folder(spark, folder)
    sales_df = exports.publish_sales_by_date(model, new_output_path(spark, "sales"))
    return revenue_on(model.replacing(fact_sales=sales_df), day)


def sales_star_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write sales joined to their dimensions as one denormalised table."""
    return exports.publish_sales_star(
        StarModel.from_folder(spark, folder), new_output_path(spark, "exports")
    )


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write all metrics for the dashboard's revenue and campaign pages."""
    return exports.publish_dashboard(
        StarModel.from_folder(spark, folder), new_output_path(spark, "exports")
    )


def approx_reach_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly sketches per department, then roll them up to estimate reach over longer periods."""
    monthly_df = exports.publish_monthly_reach(
        StarModel.from_folder(spark, folder), new_output_path(spark, "exports")
    )
    return estimate_reach_by_period(monthly_df)


def daily_revenue_late_merge(
    spark: SparkSession, folder: str, batches: int = 3
) -> DataFrame:
    """Build the daily store revenue table by merging transaction batches in arrival order."""
    output_path = new_output_path(spark, "daily-revenue")
    for period, batch_df in split_by_date(
        read_table(spark, folder, TRANSACTIONS.name), RECEIVED_ON, batches
    ).items():
        daily_revenue.merge_delivery(batch_df, output_path, period)
    return daily_revenue.read_daily_revenue(spark, output_path)
