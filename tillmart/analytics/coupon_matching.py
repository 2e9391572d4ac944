"""Match coupon redemptions to discounted sales of eligible products for the same household and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillmart.frames import union_by_name
from tillmart.functions.measures import total
from tillmart.operators.joins import HotKeys, Lookup, lookup_join, star_join

VISIT_KEYS = ("household_key", "date_key")
REDEMPTION_KEYS = (*VISIT_KEYS, "coupon_upc", "campaign")
_COUPON_LINK_KEYS = ("product_id", "coupon_upc", "campaign")


def aggregate_coupon_discounts(sales: DataFrame) -> DataFrame:
    """Count coupon-discounted sales lines and sum their ``coupon_disc`` per household, date and product."""
    return (
        sales.filter(col("coupon_disc") < 0)
        .groupBy(*VISIT_KEYS, "product_id")
        .agg(count("*").alias("lines"), total("coupon_disc").alias("coupon_disc"))
    )


def match_redemptions(
    redemptions: DataFrame, discounts: DataFrame, coupon_links: DataFrame
) -> DataFrame:
    """Return the line count and discount for each redemption matching the output of ``aggregate_coupon_discounts``.

    Redemptions and links must be deduplicated. A popular product has thousands of coupons and a courtesy card has
    thousands of redemptions a day, so either fixed join order would cause excessive fan-out on some keys. Each discount
    row is therefore joined to the side with fewer matching rows, then filtered with a semi join against the other.
    """
    redemptions = redemptions.select(*REDEMPTION_KEYS)
    links = coupon_links.select(*_COUPON_LINK_KEYS)
    hot_keys = HotKeys(discounts, VISIT_KEYS, "product_id")
    with_counts = star_join(
        discounts,
        Lookup(
            redemptions.groupBy(*VISIT_KEYS).agg(count("*").alias("redeemed")),
            VISIT_KEYS,
        ),
        Lookup(
            links.groupBy("product_id").agg(count("*").alias("covering")), "product_id"
        ),
        hot=hot_keys,
    )
    has_fewer_redemptions = col("redeemed") <= col("covering")
    by_redemption = lookup_join(
        with_counts.filter(has_fewer_redemptions), redemptions, VISIT_KEYS, hot=hot_keys
    )
    by_link = lookup_join(
        with_counts.filter(~has_fewer_redemptions), links, "product_id", hot=hot_keys
    )
    # No salting needed: these join keys include the coupon, which spreads hot products and cards across partitions.
    matches = union_by_name(
        [
            by_redemption.join(links, list(_COUPON_LINK_KEYS), "left_semi"),
            by_link.join(redemptions, list(REDEMPTION_KEYS), "left_semi"),
        ]
    )
    return matches.groupBy(*REDEMPTION_KEYS).agg(
        F.sum("lines").alias("matched_lines"),
        (-total("coupon_disc")).alias("coupon_discount"),
    )
