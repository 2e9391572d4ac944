"""Table exports for downstream tools. Each atomically replaces the previous version and returns the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillmart.analytics.dashboard import compute_dashboard_metrics
from tillmart.analytics.estimates import build_monthly_reach_sketches
from tillmart.analytics.revenue import sales_star
from tillmart.model.star import StarModel
from tillmart.plans.gold import append_with_surrogate_keys
from tillmart.sources.releases import Draft


def publish_table(df: DataFrame, path: str, table_name: str) -> DataFrame:
    """Overwrite one table under ``path`` and return the published version."""
    draft = Draft(df.sparkSession, path)
    draft.replace(table_name, df)
    return draft.publish()[table_name]


def publish_sales_by_date(model: StarModel, path: str) -> DataFrame:
    """Publish the sales fact table clustered by date, for queries over short date ranges."""
    draft = Draft(model.sales.sparkSession, path)
    draft.start_over("fact_sales")
    append_with_surrogate_keys(draft, "fact_sales", model.sales)
    return draft.publish()["fact_sales"]


def publish_sales_star(model: StarModel, path: str) -> DataFrame:
    """Publish sales joined to their dimensions as one denormalized table for dashboard tools."""
    return publish_table(sales_star(model), path, "sales_star")


def publish_dashboard(model: StarModel, path: str) -> DataFrame:
    """Publish all metrics for the dashboard's revenue and campaign pages."""
    return publish_table(
        compute_dashboard_metrics(model).hint("rebalance"), path, "dashboard_figures"
    )


def publish_monthly_reach(model: StarModel, path: str) -> DataFrame:
    """Publish the sketches used to estimate distinct households and baskets per department over any period."""
    return publish_table(build_monthly_reach_sketches(model), path, "monthly_reach")
