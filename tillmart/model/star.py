"""Star schema with six dimensions, two fact tables and two bridge tables, derived from the silver layer."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    monotonically_increasing_id,
    when,
)

from tillmart.frames import LazyTables, replacing, union_by_name
from tillmart.functions.dates import calendar_parts
from tillmart.functions.households import income_band, fill_unknown
from tillmart.model.cleaning import clean_sources
from tillmart.operators.joins import HotKeys, Lookup, lookup_join, star_join
from tillmart.schemas import (
    GOLD_TABLES,
    HOUSEHOLD_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    GoldTable,
)
from tillmart.scratch import materialize
from tillmart.sources.tables import read_sources

Silver = Mapping[str, DataFrame]

# Key column -> table name for the dimensions derived from transaction lines.
SALES_DERIVED_DIMENSIONS = {
    "date_key": "dim_date",
    "household_key": "dim_household",
    "store_id": "dim_store",
}


def dim_date(silver: Silver) -> DataFrame:
    """Return the dates with a sale or redemption. ``week_no`` is the retailer's week, null on dates with no sales."""
    sale_dates = silver["transactions"].select(
        col("transaction_date").alias("date_key"), "week_no"
    )
    redemption_dates = silver["coupon_redempt"].select(
        col("redemption_date").alias("date_key")
    )
    dates = (
        union_by_name([sale_dates, redemption_dates])
        .groupBy("date_key")
        .agg(F.min("week_no").alias("week_no"))
    )
    return dates.withColumns(calendar_parts("date_key"))


def dim_product(silver: Silver) -> DataFrame:
    """Return all products in the catalogue, including those with no sales."""
    return silver["products"]


def dim_household(silver: Silver) -> DataFrame:
    """Return households with a transaction, enrolment or redemption, filling missing attributes with ``Unknown``."""
    activity = [
        silver[name].select("household_key")
        for name in ("transactions", "campaign_table", "coupon_redempt")
    ]
    households = (
        union_by_name(activity)
        .distinct()
        .join(silver["households"], "household_key", "left")
    )
    return households.withColumns(
        {name: fill_unknown(name) for name in HOUSEHOLD_ATTRIBUTES}
    )


def dim_store(silver: Silver) -> DataFrame:
    """Return the distinct stores with at least one transaction."""
    return silver["transactions"].select("store_id").distinct()


def dim_campaign(silver: Silver) -> DataFrame:
    """Return the listed campaigns with their type and start and end dates."""
    return silver["campaign_desc"].withColumnRenamed("description", "campaign_type")


def dim_coupon(silver: Silver) -> DataFrame:
    """Return the distinct coupons that were issued or redeemed."""
    return union_by_name(
        silver[name].select("coupon_upc") for name in ("coupon", "coupon_redempt")
    ).distinct()


def fact_sales(silver: Silver) -> DataFrame:
    """Return all transaction lines, including duplicates."""
    return silver["transactions"].withColumnRenamed("transaction_date", "date_key")


def fact_coupon_redemption(silver: Silver) -> DataFrame:
    """Return all redemptions, whether or not the household was enrolled or the campaign was active."""
    return silver["coupon_redempt"].withColumnRenamed("redemption_date", "date_key")


def bridge_campaign_household(silver: Silver) -> DataFrame:
    """Return the distinct (campaign, household) enrolments."""
    return silver["campaign_table"].select("campaign", "household_key").distinct()


def bridge_coupon_product(silver: Silver) -> DataFrame:
    """Return the distinct coupon-product links per campaign, dropping products missing from the catalogue."""
    links = silver["coupon"].select("coupon_upc", "product_id", "campaign").distinct()
    return lookup_join(
        links, silver["products"].select("product_id"), "product_id", "left_semi"
    )


_BUILDERS: dict[str, Callable[[Silver], DataFrame]] = {
    "dim_date": dim_date,
    "dim_product": dim_product,
    "dim_household": dim_household,
    "dim_store": dim_store,
    "dim_campaign": dim_campaign,
    "dim_coupon": dim_coupon,
    "fact_sales": fact_sales,
    "fact_coupon_redemption": fact_coupon_redemption,
    "bridge_campaign_household": bridge_campaign_household,
    "bridge_coupon_product": bridge_coupon_product,
}


def with_surrogate_key(df: DataFrame, key_column: str, offset: int = 0) -> DataFrame:
    """Add a surrogate key with values greater than ``offset``, without a shuffle.

    Keys are unique but not consecutive, and may change between evaluations. Write the result to make them stable.
    """
    return df.withColumn(key_column, monotonically_increasing_id() + (offset + 1))


def conform_to_schema(df: DataFrame, table: GoldTable) -> DataFrame:
    """Select a gold table's declared columns in schema order, cast to their declared types.

    Only mismatched columns are cast, because a redundant alias prevents Spark from reusing a shuffle across a union.
    """
    dtypes = set(df.dtypes)
    return df.select(
        *[
            name if (name, dtype) in dtypes else col(name).cast(dtype)
            for name, dtype in table.columns.items()
        ]
    )


def derive_table(silver: Silver, name: str) -> DataFrame:
    """Build one gold table from the silver tables, without validating its keys."""
    table = GOLD_TABLES[name]
    df = _BUILDERS[name](silver)
    return conform_to_schema(
        with_surrogate_key(df, table.primary_key) if table.foreign_keys else df, table
    )


@dataclass(frozen=True)
class StarModel:
    """The ten gold tables used by all reports, either published or derived on the fly.

    A derived model also keeps its upstream ``silver`` and ``raw`` tables for queries that are cheaper to run there.
    If ``is_sliced`` is set, the facts cover only a subset of what the dimensions describe. ``swapped`` names the
    tables that have been overridden and are no longer derived from silver.
    """

    tables: Mapping[str, DataFrame]
    silver: Silver | None = None
    raw: Mapping[str, DataFrame] | None = None
    is_sliced: bool = False
    swapped: frozenset[str] = frozenset()

    @classmethod
    def from_silver(cls, silver: Silver) -> StarModel:
        """Build the model as lazy views over the silver tables, without quarantining any rows."""
        return cls(
            LazyTables(GOLD_TABLES, lambda name: derive_table(silver, name)), silver
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str) -> StarModel:
        """Build the model as lazy views over a directory of raw Parquet tables, cleaned on read."""
        raw = read_sources(spark, path)
        return replace(cls.from_silver(clean_sources(raw)), raw=raw)

    def sales_per_key(
        self, keys: Sequence[str], *agg_exprs: Column
    ) -> dict[str, DataFrame]:
        """Aggregate sales by each key in a single pass: ``lines``, minimum ``week_no`` and any ``agg_exprs``."""
        grouped_by = coalesce(*[when(grouping(key) == 0, key) for key in keys]).alias(
            "grouped_by"
        )
        summary = self.sales.groupingSets([[key] for key in keys], *keys).agg(
            grouped_by,
            count("*").alias("lines"),
            F.min("week_no").alias("week_no"),
            *agg_exprs,
        )
        materialized = materialize(summary, "sales-keys")
        return {key: materialized.filter(col("grouped_by") == key) for key in keys}

    def with_dimensions_from(self, sales_by_key: Mapping[str, DataFrame]) -> StarModel:
        """Rebuild the sales-derived dimensions from ``sales_per_key`` output, if both have the same source lines."""
        if (
            self.silver is None
            or self.is_sliced
            or self.swapped & {"fact_sales", *SALES_DERIVED_DIMENSIONS.values()}
        ):
            return self

        def build_dimension(key: str, name: str) -> DataFrame:
            summary = sales_by_key[key].withColumnRenamed(
                "date_key", "transaction_date"
            )
            return derive_table(replacing(self.silver, transactions=summary), name)

        return self.replacing(
            **{
                name: build_dimension(key, name)
                for key, name in SALES_DERIVED_DIMENSIONS.items()
            }
        )

    def replacing(self, **tables: DataFrame) -> StarModel:
        """Return a copy of the model with the given tables overridden."""
        return replace(
            self,
            tables=replacing(self.tables, **tables),
            swapped=self.swapped.union(tables),
        )

    @property
    def sales(self) -> DataFrame:
        return self.tables["fact_sales"].drop("sale_id")

    @property
    def purchases(self) -> DataFrame:
        """Sales lines with a positive quantity, which excludes returns."""
        return self.sales.filter(col("quantity") > 0)

    @property
    def trading_days(self) -> DataFrame:
        """Dates with at least one sale across the whole business, regardless of the current slice."""
        return (
            self.tables["dim_date"]
            .filter(col("week_no").isNotNull())
            .select("date_key")
        )

    @property
    def redemptions(self) -> DataFrame:
        return self.tables["fact_coupon_redemption"].drop("redemption_id")

    @property
    def enrolments(self) -> DataFrame:
        return self.tables["bridge_campaign_household"].drop("campaign_household_id")

    @property
    def coupon_links(self) -> DataFrame:
        return self.tables["bridge_coupon_product"].drop("coupon_product_id")

    @property
    def products(self) -> DataFrame:
        return self.tables["dim_product"]

    @property
    def campaigns(self) -> DataFrame:
        return self.tables["dim_campaign"]

    @property
    def households(self) -> DataFrame:
        """Active households with their attributes and income band."""
        return self.tables["dim_household"].withColumn(
            "income_band", income_band("income_desc")
        )

    @cached_property
    def most_lines(self) -> int:
        """Upper bound on the sales line count, used to size jobs. Counts raw rows where possible to skip cleaning."""
        use_raw = self.raw is not None and "fact_sales" not in self.swapped
        return (self.raw["transaction_data"] if use_raw else self.sales).count()

    @cached_property
    def hot_sales_keys(self) -> HotKeys:
        """Hot product and household keys in the sales data. Uses raw rows where available to skip cleaning."""
        return HotKeys(
            self.sales if self.raw is None else self.raw["transaction_data"],
            "product_id",
            "household_key",
        )

    def describe_lines(self, lines: DataFrame, *attributes: str) -> DataFrame:
        """Apply ``describe`` to sales fact rows, using the hot sales keys to handle skew."""
        return self.describe(lines, *attributes, hot=self.hot_sales_keys)

    def describe(
        self, df: DataFrame, *attributes: str, hot: HotKeys | None = None
    ) -> DataFrame:
        """Enrich ``df`` with product and household attributes. Pass ``hot`` unless it is already aggregated by key.

        Requesting a product attribute drops rows whose product is not in the catalogue. Unmatched households are kept.
        """
        product_cols = [name for name in attributes if name in PRODUCT_ATTRIBUTES]
        household_cols = [name for name in attributes if name not in PRODUCT_ATTRIBUTES]
        lookups = []
        if product_cols:
            lookups.append(
                Lookup(self.products.select("product_id", *product_cols), "product_id")
            )
        if household_cols:
            lookups.append(
                Lookup(
                    self._demographics().select("household_key", *household_cols),
                    "household_key",
                    "left",
                )
            )
        enriched = star_join(df, *lookups, hot=hot or HotKeys(df))
        return enriched.withColumns(
            {name: fill_unknown(name) for name in household_cols}
        )

    def _demographics(self) -> DataFrame:
        """Return household attributes, preferring silver because deriving the dimension requires a full sales scan."""
        households = (
            self.tables["dim_household"]
            if self.silver is None
            else self.silver["households"]
        )
        return households.withColumn("income_band", income_band("income_desc"))
