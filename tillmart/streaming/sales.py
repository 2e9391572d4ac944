"""Streaming queries over raw transactions. Each query incrementally updates one output table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    size,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tillmart.frames import map_concurrently, union_by_name
from tillmart.functions.dates import today
from tillmart.functions.measures import amount_or_zero, total
from tillmart.model.cleaning import clean, add_processing_metadata, find_malformed_rows
from tillmart.operators.layout import with_month
from tillmart.plans.layers import quarantine_name
from tillmart.schemas import RECEIVED_ON, TRANSACTIONS
from tillmart.sources.merging import accumulate, append_unseen, upsert
from tillmart.sources.releases import Draft, Release
from tillmart.streaming.batches import start_publishing, resolve_stream_day_one

SILVER_LINES = TRANSACTIONS.silver_name
DISTINCT_LINES = "distinct_lines"
DEPARTMENT_REVENUE = "daily_department_revenue"
HOUSEHOLD_STATE = "household_state"


def clean_sale_lines(raw: DataFrame, day_one: date) -> DataFrame:
    """Clean a stream or batch of raw transactions and rename the transaction date to ``date_key``."""
    return clean(raw, TRANSACTIONS, day_one).withColumnRenamed(
        "transaction_date", "date_key"
    )


def start_silver_lines(
    raw: DataFrame, folder: str, every: str | None = None, day_one: date | None = None
) -> StreamingQuery:
    """Start a query that atomically appends cleaned lines to the silver table and malformed rows to quarantine."""
    day_one = resolve_stream_day_one(raw, folder, SILVER_LINES, day_one)

    def append_batch(batch_df: DataFrame, draft: Draft) -> None:
        outputs = {
            SILVER_LINES: clean(batch_df, TRANSACTIONS, day_one),
            quarantine_name(SILVER_LINES): find_malformed_rows(batch_df, TRANSACTIONS),
        }

        def write_table(name: str) -> None:
            draft.append(
                name, add_processing_metadata(outputs[name], TRANSACTIONS, today())
            )

        map_concurrently(batch_df.sparkSession, write_table, outputs)

    return start_publishing(raw, folder, SILVER_LINES, append_batch, every, day_one)


def summarise_arrivals(release: Release) -> DataFrame:
    """Return the silver line count, revenue, retail discount and quarantined row count per arrival date."""
    lines = release[SILVER_LINES].select(RECEIVED_ON, "sales_value", "retail_disc")
    quarantined = release[quarantine_name(SILVER_LINES)].select(RECEIVED_ON)
    return (
        union_by_name([lines, quarantined])
        .groupBy(RECEIVED_ON)
        .agg(
            count("sales_value").alias("lines"),
            amount_or_zero(F.sum("sales_value")).alias("revenue"),
            amount_or_zero(F.sum("retail_disc")).alias("retail_disc"),
            count_if(col("sales_value").isNull()).alias("quarantined"),
        )
    )


def start_distinct_lines(
    raw: DataFrame, folder: str, every: str | None = None, day_one: date | None = None
) -> StreamingQuery:
    """Start a query that appends deduplicated sale lines, no matter how often or how late duplicates arrive.

    Duplicates match on all twelve cleaned columns, including the date, so each batch is compared only with stored
    lines for the same dates. The table itself serves as the deduplication state across restarts.
    """
    day_one = resolve_stream_day_one(raw, folder, DISTINCT_LINES, day_one)
    columns = ["date_key" if name == "day" else name for name in TRANSACTIONS.fields]

    def append_new_lines(batch_df: DataFrame, draft: Draft) -> None:
        append_unseen(
            draft, DISTINCT_LINES, with_month(batch_df), narrow_by=["basket_id"]
        )

    return start_publishing(
        clean_sale_lines(raw, day_one).select(*columns),
        folder,
        DISTINCT_LINES,
        append_new_lines,
        every,
        day_one,
    )


def daily_sales(lines: DataFrame) -> DataFrame:
    """Return the line count, distinct basket count and revenue per sale date."""
    return lines.groupBy("date_key").agg(
        count("*").alias("lines"),
        count_distinct("basket_id").alias("baskets"),
        total("sales_value").alias("revenue"),
    )


def start_department_revenue(
    raw: DataFrame,
    products: DataFrame,
    folder: str,
    every: str | None = None,
    day_one: date | None = None,
) -> StreamingQuery:
    """Start a query that maintains line counts, revenue and late-arriving line counts per sale date and department.

    ``products`` must be the cleaned product catalogue.
    """
    day_one = resolve_stream_day_one(raw, folder, DEPARTMENT_REVENUE, day_one)
    keys = ["date_key", "department"]
    is_late = datediff(RECEIVED_ON, "date_key") > 1
    lines = clean_sale_lines(raw, day_one).select(
        "date_key",
        "product_id",
        lit(1).alias("lines"),
        col("sales_value").alias("revenue"),
        is_late.cast("int").alias("late_lines"),
    )
    aggs = [
        F.sum("lines").alias("lines"),
        total("revenue").alias("revenue"),
        F.sum("late_lines").alias("late_lines"),
    ]

    def update_totals(batch_df: DataFrame, draft: Draft) -> None:
        product_totals = batch_df.groupBy("date_key", "product_id").agg(*aggs)
        increments = (
            product_totals.join(
                products.select("product_id", "department"), "product_id"
            )
            .groupBy(*keys)
            .agg(*aggs)
        )
        accumulate(draft, DEPARTMENT_REVENUE, with_month(increments), keys, aggs)

    return start_publishing(
        lines, folder, DEPARTMENT_REVENUE, update_totals, every, day_one
    )


def start_household_state(
    raw: DataFrame, folder: str, every: str | None = None, day_one: date | None = None
) -> StreamingQuery:
    """Start a query that maintains each household's line count, revenue, shopping days and last visited store.

    All aggregates are order-independent, so a late-arriving line is counted without overwriting a more recent visit.
    Each household's set of dates is bounded by the calendar, and lines are partially aggregated before the shuffle.
    """
    day_one = resolve_stream_day_one(raw, folder, HOUSEHOLD_STATE, day_one)
    state = (
        clean_sale_lines(raw, day_one)
        .groupBy("household_key")
        .agg(
            count("*").alias("lines"),
            total("sales_value").alias("revenue"),
            size(collect_set("date_key")).alias("shopping_days"),
            F.min("date_key").alias("first_date"),
            F.max("date_key").alias("last_date"),
            F.max(struct("date_key", "trans_time", "store_id"))["store_id"].alias(
                "last_store_id"
            ),
        )
    )

    def upsert_state(updates_df: DataFrame, draft: Draft) -> None:
        upsert(draft, HOUSEHOLD_STATE, updates_df, ["household_key"])

    return start_publishing(
        state, folder, HOUSEHOLD_STATE, upsert_state, every, day_one
    )
