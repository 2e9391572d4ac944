"""Streaming queries over raw coupon redemptions. Each query incrementally updates one output table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillmart.analytics.coupon_matching import (
    REDEMPTION_KEYS,
    VISIT_KEYS,
    aggregate_coupon_discounts,
    match_redemptions,
)
from tillmart.frames import cached, map_concurrently, union_by_name, run_concurrently
from tillmart.functions.measures import count_or_zero, ratio, total
from tillmart.model.cleaning import clean
from tillmart.operators.layout import MONTH_PARTITION, with_month
from tillmart.schemas import REDEMPTIONS
from tillmart.scratch import materialize
from tillmart.sources.merging import accumulate, append_unseen, stored_matches, upsert
from tillmart.sources.releases import Draft
from tillmart.streaming.batches import start_publishing, resolve_stream_day_one
from tillmart.streaming.sales import clean_sale_lines

CAMPAIGN_RESPONSE = "campaign_response"
MATCHED_REDEMPTIONS = "matched_redemptions"

_ENROLMENT_KEYS = ["campaign", "household_key"]
_REDEEMERS = "redeemers"
_CAMPAIGN_TOTALS = "campaign_totals"
_DISCOUNTED_PRODUCTS = "discounted_products"
_DISTINCT_REDEMPTIONS = "distinct_redemptions"


def start_campaign_response(
    raw: DataFrame,
    enrolments: DataFrame,
    campaigns: DataFrame,
    folder: str,
    every: str | None = None,
    day_one: date | None = None,
) -> StreamingQuery:
    """Start a query that maintains redemption counts and rates for each of ``campaigns`` with a redemption.

    Enrolments are counted once at startup. Redeeming households are stored per campaign, and each batch adds only
    new ones to the totals. They are fully recounted only after a restart with different enrolments.
    """
    day_one = resolve_stream_day_one(raw, folder, CAMPAIGN_RESPONSE, day_one)
    enrolled = materialize(enrolments.select(*_ENROLMENT_KEYS), "enrolments")
    enrolment_counts = materialize(
        enrolled.groupBy("campaign").agg(count("*").alias("enrolled_households")),
        "campaign-sizes",
    )
    (checksum,) = enrolled.agg(bit_xor(xxhash64(*_ENROLMENT_KEYS))).first()

    def update_response(batch_df: DataFrame, draft: Draft) -> None:
        with cached(batch_df):
            _add_to_totals(batch_df, draft, enrolled, checksum)
        response = (
            draft[_CAMPAIGN_TOTALS]
            .join(campaigns, "campaign", "left_semi")
            .join(enrolment_counts, "campaign", "left")
            .select(
                "campaign",
                "redemptions",
                count_or_zero("enrolled_households").alias("enrolled_households"),
                "redeeming_households",
                ratio("redeeming_households", "enrolled_households").alias(
                    "redemption_rate"
                ),
                "first_redeemed",
                "last_redeemed",
            )
        )
        draft.replace(CAMPAIGN_RESPONSE, response)

    events = _clean_redemptions(raw, day_one).select(*_ENROLMENT_KEYS, "date_key")
    return start_publishing(
        events, folder, CAMPAIGN_RESPONSE, update_response, every, day_one
    )


def start_redemption_matching(
    raw_redemptions: DataFrame,
    raw_lines: DataFrame,
    coupon_links: DataFrame,
    folder: str,
    every: str | None = None,
    day_one: date | None = None,
) -> StreamingQuery:
    """Start a query that matches redemptions to sale lines with a coupon discount on an eligible product.

    Either side of the join can arrive arbitrarily late. Deduplicated redemptions and aggregated discounts are stored
    in tables partitioned by month, and matches are recomputed for the shopping days affected by each batch.
    """
    day_one = resolve_stream_day_one(raw_lines, folder, MATCHED_REDEMPTIONS, day_one)
    coupon_lines = (
        clean_sale_lines(raw_lines, day_one)
        .filter("coupon_disc < 0")
        .select(*VISIT_KEYS, "product_id", "coupon_disc")
    )
    events = with_month(
        union_by_name(
            [
                coupon_lines,
                _clean_redemptions(raw_redemptions, day_one).select(*REDEMPTION_KEYS),
            ]
        )
    )

    def upsert_matches(batch_df: DataFrame, draft: Draft) -> None:
        with cached(batch_df):
            run_concurrently(
                draft.spark,
                lambda: _store_discounts(batch_df, draft),
                lambda: _store_redemptions(batch_df, draft),
            )
            affected_dfs = map_concurrently(
                draft.spark,
                lambda name: materialize(
                    stored_matches(draft, name, batch_df, VISIT_KEYS), "affected"
                ),
                [_DISTINCT_REDEMPTIONS, _DISCOUNTED_PRODUCTS],
            )
        upsert(
            draft,
            MATCHED_REDEMPTIONS,
            with_month(match_redemptions(*affected_dfs, coupon_links)),
            REDEMPTION_KEYS,
        )

    return start_publishing(
        events, folder, MATCHED_REDEMPTIONS, upsert_matches, every, day_one
    )


def _add_to_totals(
    batch_df: DataFrame, draft: Draft, enrolled: DataFrame, checksum: int | None
) -> None:
    redeemers_to_count = append_unseen(
        draft, _REDEEMERS, batch_df.select(*_ENROLMENT_KEYS), narrow_by=_ENROLMENT_KEYS
    )
    prior_totals = [draft[_CAMPAIGN_TOTALS]] if _CAMPAIGN_TOTALS in draft else []
    if draft.notes(_CAMPAIGN_TOTALS).get("enrolments") != checksum:
        redeemers_to_count, prior_totals = draft[_REDEEMERS], [
            df.drop("redeeming_households") for df in prior_totals
        ]
    responders = enrolled.join(
        redeemers_to_count, _ENROLMENT_KEYS, "left_semi"
    ).withColumn("redeeming_households", lit(1))
    row_metrics = {
        "redemptions": lit(1),
        "first_redeemed": col("date_key"),
        "last_redeemed": col("date_key"),
    }
    totals = (
        union_by_name([responders, batch_df.withColumns(row_metrics), *prior_totals])
        .groupBy("campaign")
        .agg(
            *[
                count_or_zero(F.sum(name)).alias(name)
                for name in ("redemptions", "redeeming_households")
            ],
            F.min("first_redeemed").alias("first_redeemed"),
            F.max("last_redeemed").alias("last_redeemed"),
        )
    )
    draft.replace(_CAMPAIGN_TOTALS, totals)
    draft.note(_CAMPAIGN_TOTALS, enrolments=checksum)


def _store_discounts(events: DataFrame, draft: Draft) -> None:
    aggs = [F.sum("lines").alias("lines"), total("coupon_disc").alias("coupon_disc")]
    discounts = with_month(aggregate_coupon_discounts(events))
    accumulate(
        draft, _DISCOUNTED_PRODUCTS, discounts, [*VISIT_KEYS, "product_id"], aggs
    )


def _store_redemptions(events: DataFrame, draft: Draft) -> None:
    redemptions = events.filter(col("coupon_upc").isNotNull()).select(
        *REDEMPTION_KEYS, MONTH_PARTITION
    )
    append_unseen(draft, _DISTINCT_REDEMPTIONS, redemptions, narrow_by=VISIT_KEYS)


def _clean_redemptions(raw: DataFrame, day_one: date) -> DataFrame:
    return clean(raw, REDEMPTIONS, day_one).withColumnRenamed(
        "redemption_date", "date_key"
    )
