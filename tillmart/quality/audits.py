"""Data quality audits that detect known defects in bronze, verify they are fixed in silver, and validate gold."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    inline,
    lit,
    struct,
    trim,
    when,
)

from tillmart.frames import combine_aggregates, create_literal_df, union_by_name
from tillmart.functions.measures import amount_or_zero, count_or_zero
from tillmart.functions.numbers import NUMBER_PATTERN, WHOLE_NUMBER_PATTERN, number
from tillmart.functions.text import is_blank
from tillmart.model.cleaning import parse_value, find_malformed_rows
from tillmart.model.star import StarModel
from tillmart.operators.joins import Lookup, star_join
from tillmart.quality.constraints import unmatched_keys
from tillmart.schemas import (
    COUPONS,
    GOLD_TABLES,
    RECEIVED_ON,
    SOURCE_TABLES,
    UNKNOWN_CATEGORY,
    Kind,
    SourceTable,
)

Tables = Mapping[str, DataFrame]

# Maps each check name in the gold report to the (table, foreign key column) it validates.
ORPHAN_CHECKS = {
    "orphan_product_fk": ("fact_sales", "product_id"),
    "orphan_household_fk": ("fact_sales", "household_key"),
    "orphan_store_fk": ("fact_sales", "store_id"),
    "orphan_date_fk": ("fact_sales", "date_key"),
    "orphan_redemption_coupon_fk": ("fact_coupon_redemption", "coupon_upc"),
    "orphan_redemption_campaign_fk": ("fact_coupon_redemption", "campaign"),
    "orphan_couponproduct_product_fk": ("bridge_coupon_product", "product_id"),
}

# Audited product columns, keyed by the suffix used in their metric names.
AUDITED_CATEGORIES = {
    "department": "department",
    "commodity": "commodity_desc",
    "sub_commodity": "sub_commodity_desc",
    "size": "curr_size_of_product",
}


def duplicate_audit(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row of ``total_rows``, ``distinct_rows`` and ``duplicate_rows`` for a key. Nulls compare equal."""
    key_counts = df.groupBy(*key_columns).agg(F.count("*").alias("_copies"))
    counts = key_counts.agg(
        count_or_zero(F.sum("_copies")).alias("total_rows"),
        F.count("*").alias("distinct_rows"),
    )
    return counts.withColumn("duplicate_rows", col("total_rows") - col("distinct_rows"))


def bronze_audit(bronze: Tables) -> DataFrame:
    """Summarise raw defects in one row: duplicate coupons, positive retail discounts and blank product categories."""
    raw_discount = col("retail_disc")
    may_be_positive = (raw_discount != "0") & ~raw_discount.startswith("-")
    discounts = (
        bronze["transaction_data"]
        .filter(may_be_positive)
        .select(number(raw_discount).alias("raw"))
    )
    blank_counts = [
        count_if(trim(name) == "").alias(f"blank_{suffix}")
        for suffix, name in AUDITED_CATEGORIES.items()
    ]
    return combine_aggregates(
        duplicate_audit(bronze["coupon"], list(COUPONS.fields)),
        discounts.filter("raw > 0").agg(
            F.count("*").alias("positive_rows"), F.max("raw").alias("max_retail_disc")
        ),
        bronze["product"].agg(*blank_counts),
    )


def silver_audit(silver: Tables) -> DataFrame:
    """Return one row counting any remaining duplicates and positive discounts, plus categories defaulted to unknown."""
    unknown_counts = [
        count_if(col(AUDITED_CATEGORIES[suffix]) == UNKNOWN_CATEGORY).alias(
            f"unknown_{suffix}"
        )
        for suffix in ("department", "size")
    ]
    coupon_stats = duplicate_audit(silver["coupon"], list(COUPONS.fields))
    return combine_aggregates(
        coupon_stats.select(col("total_rows").alias("coupon_rows"), "duplicate_rows"),
        silver["products"].agg(*unknown_counts),
        silver["transactions"].agg(
            F.count("*").alias("transaction_rows"),
            count_if(col("retail_disc") < 0).alias("discounted_rows"),
            count_if(col("retail_disc") > 0).alias("positive_rows"),
        ),
    )


def gold_report(model: StarModel) -> DataFrame:
    """Return the ``issues`` count of each referential integrity and sanity check, highest first, including zeros.

    Sales are scanned once and pre-aggregated by key value; all seven sales checks reuse those counts.
    """
    sanity_checks = {
        "negative_sales": col("sales_value") < 0,
        "negative_quantity": col("quantity") < 0,
        "positive_retail_disc": col("retail_disc") > 0,
    }
    count_exprs = [
        count_if(condition).alias(check) for check, condition in sanity_checks.items()
    ]
    counts_by_key = model.sales_per_key(
        GOLD_TABLES["fact_sales"].foreign_keys, *count_exprs
    )
    foreign_keys: dict[str, list[str]] = {}
    for table, column in ORPHAN_CHECKS.values():
        foreign_keys.setdefault(table, []).append(column)
    unmatched = unmatched_keys(
        model.with_dimensions_from(counts_by_key).tables, foreign_keys, counts_by_key
    )
    checks = create_literal_df(
        unmatched.sparkSession,
        [(check, *column) for check, column in ORPHAN_CHECKS.items()],
        "check_name string, table_name string, column_name string",
    )
    issues_by_column = unmatched.groupBy("table_name", "column_name").agg(
        F.sum("violations").alias("issues")
    )
    orphan_counts = checks.join(issues_by_column, ["table_name", "column_name"], "left")

    sanity_counts = [
        counts_by_key["date_key"].agg(
            *[F.sum(check).alias(check) for check in sanity_checks]
        ),
        model.products.agg(
            count_if(col("department") == UNKNOWN_CATEGORY).alias(
                "unknown_dept_products"
            )
        ),
    ]
    report = union_by_name(
        [
            orphan_counts,
            *[
                df.unpivot([], df.columns, "check_name", "issues")
                for df in sanity_counts
            ],
        ]
    )
    return report.select("check_name", count_or_zero("issues").alias("issues")).orderBy(
        desc("issues"), "check_name"
    )


def column_catalog(spark: SparkSession, layers: Mapping[str, Tables]) -> DataFrame:
    """List the name, type and position of every column in the given layers, ordered by layer, table and position."""
    return create_literal_df(
        spark,
        [
            (layer, table, name, data_type, position)
            for layer, tables in layers.items()
            for table, df in tables.items()
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ],
        "layer string, table_name string, column_name string, data_type string, ordinal_position int",
    ).orderBy("layer", "table_name", "ordinal_position")


def unreadable_values(sources: Tables) -> DataFrame:
    """Return each distinct raw value that would fail a strict load, with its failure reason and row count."""
    fields = union_by_name(
        _explode_malformed_rows(sources[name], table)
        for name, table in SOURCE_TABLES.items()
    )
    counts = fields.groupBy("table_name", "column_name", "kind", "raw_value").agg(
        F.count("*").alias("occurrences")
    )
    reasons = [
        when(col("kind") == kind.name, _parse_failure_reason(col("raw_value"), kind))
        for kind in Kind
        if kind.is_required
    ]
    parse_results = counts.select(
        "table_name",
        "column_name",
        "raw_value",
        coalesce(*reasons).alias("reason"),
        "occurrences",
    )
    return parse_results.filter(col("reason").isNotNull())


def uncatalogued_products(silver: Tables) -> DataFrame:
    """Find uncatalogued products referenced by sales or coupons. Any with sales will fail a strict gold build."""
    sales = silver["transactions"].select(
        "product_id", "sales_value", "transaction_date"
    )
    coupon_links = silver["coupon"].select(*COUPONS.fields).distinct()
    usage = (
        union_by_name([sales, coupon_links])
        .groupBy("product_id")
        .agg(
            F.count("transaction_date").alias("lines"),
            amount_or_zero(F.sum("sales_value")).alias("revenue"),
            F.min("transaction_date").alias("first_sold"),
            F.max("transaction_date").alias("last_sold"),
            F.count("coupon_upc").alias("coupon_links"),
        )
    )
    return usage.join(silver["products"], "product_id", "left_anti").withColumn(
        "blocks_build", col("lines") > 0
    )


def redemption_validity(silver: Tables) -> DataFrame:
    """Count invalid redemptions per campaign: duplicate, household not enrolled, coupon not issued or outside dates."""
    redemptions = (
        silver["coupon_redempt"]
        .groupBy("campaign", "household_key", "coupon_upc", "redemption_date")
        .agg(F.count("*").alias("copies"))
    )

    def build_flag_lookup(table: str, join_keys: list[str], flag_name: str) -> Lookup:
        return Lookup(
            silver[table].groupBy(*join_keys).agg(lit(True).alias(flag_name)),
            join_keys,
            "left",
        )

    def count_where(condition: Column) -> Column:
        return F.sum(col("copies") * condition.cast("int"))

    joined = star_join(
        redemptions,
        build_flag_lookup("campaign_table", ["campaign", "household_key"], "enrolled"),
        build_flag_lookup("coupon", ["campaign", "coupon_upc"], "issued"),
        Lookup(
            silver["campaign_desc"].select("campaign", "start_date", "end_date"),
            "campaign",
            "left",
        ),
    )
    return joined.groupBy("campaign").agg(
        bool_or(col("start_date").isNotNull()).alias("listed"),
        F.sum("copies").alias("redemptions"),
        F.sum(col("copies") - 1).alias("repeated"),
        count_where(col("enrolled").isNull()).alias("not_enrolled"),
        count_where(col("issued").isNull()).alias("not_issued"),
        count_where(
            ~col("redemption_date").between(col("start_date"), col("end_date"))
        ).alias("outside_dates"),
    )


def delivery_lateness(transactions: DataFrame, settled_percent: int = 99) -> DataFrame:
    """Summarise late-arriving silver transactions per store, to show which lag and how long daily totals keep changing.

    A line item is late if it arrives more than one day after the sale. ``days_until_settled`` is the exact delay within
    which ``settled_percent`` of line items arrive; it is computed from a histogram bounded in size by the date range.
    """
    delay, count = col("delay"), col("lines")
    histogram = transactions.groupBy(
        "store_id", datediff(RECEIVED_ON, "transaction_date").alias("delay")
    ).agg(F.count("*").alias("lines"), F.sum("sales_value").alias("revenue"))
    window = Window.partitionBy("store_id")
    is_settled = 100 * F.sum(count).over(
        window.orderBy(delay)
    ) >= settled_percent * F.sum(count).over(window)
    return (
        histogram.withColumn("is_settled", is_settled)
        .groupBy("store_id")
        .agg(
            F.sum(count).alias("lines"),
            count_or_zero(F.sum(when(delay > 1, count))).alias("late_lines"),
            amount_or_zero(F.sum(when(delay > 1, col("revenue")))).alias(
                "late_revenue"
            ),
            F.min(when(col("is_settled"), delay)).alias("days_until_settled"),
            F.max(delay).alias("longest_delay_days"),
        )
    )


def _explode_malformed_rows(raw_df: DataFrame, table: SourceTable) -> DataFrame:
    fields = [
        struct(
            lit(name).alias("column_name"),
            lit(table.fields[name].name).alias("kind"),
            col(name).cast("string").alias("raw_value"),
        )
        for name in table.required
    ]
    return find_malformed_rows(raw_df, table).select(
        lit(table.name).alias("table_name"), inline(array(*fields))
    )


def _parse_failure_reason(raw_value: Column, kind: Kind) -> Column:
    """Return the reason ``raw_value`` cannot be parsed as ``kind``, or null if it is valid."""
    matches_pattern = raw_value.rlike(
        NUMBER_PATTERN if kind is Kind.MONEY else WHOLE_NUMBER_PATTERN
    )
    return (
        when(raw_value.isNull(), "null")
        .when(is_blank(raw_value), "blank")
        .when(~matches_pattern, "malformed")
        .when(parse_value(raw_value, kind).isNull(), "out_of_range")
    )
