"""Metrics for the revenue and campaign dashboard pages, as a single long-format table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from tillmart.analytics import campaigns, revenue
from tillmart.analytics.slicers import (
    SLICE_NUMBER,
    Slicers,
    sales_by_slice,
    slice_model,
)
from tillmart.frames import map_concurrently, union_by_name, run_concurrently
from tillmart.functions.measures import total
from tillmart.model.star import StarModel
from tillmart.scratch import materialize

_VISIT_KEYS = ["basket_id", "household_key", "store_id", "date_key"]


def compute_dashboard_metrics(model: StarModel) -> DataFrame:
    """Compute one ``value`` per ``measure`` and ``label``. Overall metrics have an empty label.

    Sales are scanned once and pre-aggregated by visit and by product, and the standard reports run on the aggregates.
    All metrics therefore use the same sales snapshot, at a fraction of the cost of one scan per report.
    """
    return _compute_page_metrics(model, _pre_aggregate_sales(model.sales))


def compute_metrics_by_slice(
    model: StarModel, slices: Mapping[str, Slicers]
) -> DataFrame:
    """Return the ``compute_dashboard_metrics`` output and a ``redemptions`` count per slice, keyed by ``slice_name``.

    Ranks and ratios are computed within each slice, while month completeness comes from the unsliced data. Sales are
    aggregated for all slices in one pass, so all metrics reflect the same snapshot of the model.
    """
    if not slices:
        raise ValueError("name at least one slice")
    spark = model.sales.sparkSession
    slice_names = list(slices)
    aggregates, dates = run_concurrently(
        spark,
        lambda: _pre_aggregate_sales(
            sales_by_slice(model, list(slices.values())), SLICE_NUMBER
        ),
        lambda: materialize(model.tables["dim_date"], "dashboard-dates"),
    )

    def compute_slice_metrics(name: str) -> DataFrame:
        sliced_model = slice_model(model.replacing(dim_date=dates), slices[name])
        page_metrics = _compute_page_metrics(
            sliced_model,
            aggregates.filter(col(SLICE_NUMBER) == slice_names.index(name)),
        )
        redemption_metric = _unpivot_measures(
            sliced_model.redemptions.groupBy().count(), lit(""), redemptions="count"
        )
        return materialize(
            union_by_name([page_metrics, redemption_metric]).select(
                lit(name).alias("slice_name"), "*"
            ),
            "slice-figures",
        )

    return union_by_name(map_concurrently(spark, compute_slice_metrics, slice_names))


def _compute_page_metrics(model: StarModel, aggregates: DataFrame) -> DataFrame:
    by_visit = model.replacing(fact_sales=aggregates.filter(col("product_id").isNull()))
    by_product = model.replacing(
        fact_sales=aggregates.filter(col("product_id").isNotNull())
    )
    campaign_type_metrics = campaigns.campaign_type_effectiveness(model)
    overall_label = lit("")
    month_label = format_string("%04d-%02d", "year", "month")
    kpis = revenue.sales_kpis(by_visit)
    return union_by_name(
        [
            _unpivot_measures(
                kpis, overall_label, **{name: name for name in kpis.columns}
            ),
            _unpivot_measures(
                campaigns.coupon_discount_share(by_product),
                overall_label,
                coupon_share="coupon_share",
            ),
            _unpivot_measures(
                revenue.revenue_trend(by_visit), month_label, month_revenue="revenue"
            ),
            _unpivot_measures(
                revenue.revenue_by_department(by_product),
                col("department"),
                department_revenue="revenue",
            ),
            _unpivot_measures(
                revenue.top_stores(by_visit), col("store_id"), store_revenue="revenue"
            ),
            _unpivot_measures(
                revenue.revenue_by_segment(by_visit),
                col("income_band"),
                band_revenue="revenue",
            ),
            _unpivot_measures(
                campaign_type_metrics.filter("is_total"),
                overall_label,
                redemption_rate="redemption_rate",
            ),
            _unpivot_measures(
                campaign_type_metrics.filter("NOT is_total"),
                col("campaign_type"),
                type_rate="redemption_rate",
                type_redemptions="redemptions",
            ),
            _unpivot_measures(
                campaigns.response_by_segment(model, ["income_band"]),
                col("segment"),
                band_rate="redemption_rate",
            ),
        ]
    )


def _pre_aggregate_sales(sales: DataFrame, *partition_cols: str) -> DataFrame:
    """Aggregate sales by visit and by product, and materialize the result. Visit rows have a null ``product_id``."""
    aggregates = sales.groupingSets(
        [[*_VISIT_KEYS, *partition_cols], ["product_id", *partition_cols]],
        *_VISIT_KEYS,
        "product_id",
        *partition_cols,
    ).agg(
        F.sum("quantity").alias("quantity"),
        *[
            total(name).alias(name)
            for name in ("sales_value", "coupon_disc", "coupon_match_disc")
        ],
    )
    return materialize(aggregates, "dashboard-sales", partition_by=partition_cols)


def _unpivot_measures(report: DataFrame, label: Column, **measures: str) -> DataFrame:
    value_cols = [
        col(column).cast("double").alias(measure)
        for measure, column in measures.items()
    ]
    unpivoted = report.select(label.cast("string").alias("label"), *value_cols).unpivot(
        "label", None, "measure", "value"
    )
    return unpivoted.select("measure", "label", "value")
