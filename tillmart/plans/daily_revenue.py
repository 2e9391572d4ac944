"""Daily store revenue, merged incrementally from each delivery so that late-arriving lines update earlier dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillmart.frames import cached, union_by_name
from tillmart.functions.measures import count_or_zero, total
from tillmart.model.cleaning import clean
from tillmart.operators.layout import MONTH_PARTITION, with_month
from tillmart.plans.layers import resolve_day_one
from tillmart.schemas import RECEIVED_ON, TRANSACTIONS
from tillmart.sources.merging import accumulate, append_unseen
from tillmart.sources.releases import Draft, read_current_release

DAILY_REVENUE = "daily_store_revenue"
_COUNTED_BASKETS = "counted_baskets"
_KEYS = ("date_key", "store_id")


def merge_delivery(
    raw_lines: DataFrame, path: str, delivery_id: str, day_one: date | None = None
) -> bool:
    """Idempotently merge a delivery of raw transaction lines. Return False if ``delivery_id`` was already merged.

    Distinct basket counts are not additive across deliveries, so counted baskets are tracked in a separate table.
    Both tables and the delivery ID are published atomically. The first delivery sets ``day_one`` for all later ones.
    """
    draft = Draft(raw_lines.sparkSession, path)
    day_one = resolve_day_one(draft, DAILY_REVENUE, day_one)
    merged_ids = draft.notes(DAILY_REVENUE).get("deliveries", [])
    if delivery_id in merged_ids:
        return False

    lines = clean(raw_lines, TRANSACTIONS, day_one).withColumnRenamed(
        "transaction_date", "date_key"
    )
    basket_totals = lines.groupBy(*_KEYS, "basket_id").agg(
        count("*").alias("lines"),
        total("sales_value").alias("revenue"),
        F.max(RECEIVED_ON).alias("last_received_on"),
    )
    agg_exprs = [
        F.sum("lines").alias("lines"),
        count_or_zero(F.sum("baskets")).alias("baskets"),
        total("revenue").alias("revenue"),
        F.max("last_received_on").alias("last_received_on"),
    ]
    with cached(with_month(basket_totals)) as baskets:
        basket_keys = baskets.select(*_KEYS, "basket_id", MONTH_PARTITION)
        new_baskets = append_unseen(
            draft, _COUNTED_BASKETS, basket_keys, narrow_by=["basket_id"]
        )
        changes = union_by_name(
            [baskets, new_baskets.withColumn("baskets", lit(1))]
        ).groupBy(*_KEYS, MONTH_PARTITION)
        accumulate(draft, DAILY_REVENUE, changes.agg(*agg_exprs), _KEYS, agg_exprs)
    draft.note(
        DAILY_REVENUE,
        deliveries=[*merged_ids, delivery_id],
        day_one=day_one.isoformat(),
    )
    draft.publish()
    return True


def read_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Read the current release's line count, distinct baskets, revenue and last arrival date per sale date and store."""
    return read_current_release(spark, path)[DAILY_REVENUE].drop(MONTH_PARTITION)
