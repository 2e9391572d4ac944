"""Schemas and constraints for the source and gold tables.

These definitions drive cleaning, the value audits, the constraint checks and the database export, so a new
column or key only needs to be added here.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from enum import Enum, auto

SOURCE_FILE = "_source_file"
LOADED_AT = "_loaded_at"
PROCESSED_AT = "_processed_at"
RECEIVED_ON = "received_on"

# Default values for blank product categories and missing household attributes.
UNKNOWN_CATEGORY = "UNKNOWN"
UNKNOWN_ATTRIBUTE = "Unknown"

# Descriptive and monetary source columns, named after their lowercased headers.
PRODUCT_TEXT = (
    "department",
    "brand",
    "commodity_desc",
    "sub_commodity_desc",
    "curr_size_of_product",
)
PRODUCT_ATTRIBUTES = ("manufacturer", *PRODUCT_TEXT)
HOUSEHOLD_ATTRIBUTES = (
    "age_desc",
    "marital_status_code",
    "income_desc",
    "homeowner_desc",
    "hh_comp_desc",
    "household_size_desc",
    "kid_category_desc",
)
MONEY_COLUMNS = ("sales_value", "retail_disc", "coupon_disc", "coupon_match_disc")
MONEY_TYPE = "decimal(12,2)"


class Kind(Enum):
    """The logical type of a raw field, which determines how it is parsed."""

    ID = auto()
    OPTIONAL_ID = auto()
    WHOLE_NUMBER = auto()
    DAY = auto()
    WEEK = auto()
    MONEY = auto()
    TEXT = auto()
    CATEGORY = auto()

    @property
    def is_id(self) -> bool:
        return self in (Kind.ID, Kind.OPTIONAL_ID)

    @property
    def is_numeric(self) -> bool:
        return self not in (Kind.TEXT, Kind.CATEGORY)

    @property
    def is_required(self) -> bool:
        """Whether a missing or unparseable value in this field makes the whole row malformed."""
        return self.is_numeric and self is not Kind.OPTIONAL_ID


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A source table definition: its fields, expected unique key, and mapping of day-number columns to date columns."""

    name: str
    silver_name: str
    fields: dict[str, Kind]
    key: tuple[str, ...] = ()
    dates: dict[str, str] = field(default_factory=dict)
    has_arrival_date: bool = False

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def required(self) -> list[str]:
        return [name for name, kind in self.fields.items() if kind.is_required]

    @property
    def parquet_schema(self) -> str:
        """The DDL schema of the table's Parquet source: IDs as bigint, every other field as a raw string."""
        columns = [
            f"{name} {'bigint' if kind.is_id else 'string'}"
            for name, kind in self.fields.items()
        ]
        return ", ".join(
            [*columns, f"{RECEIVED_ON} date"] if self.has_arrival_date else columns
        )


TRANSACTIONS = SourceTable(
    "transaction_data",
    "transactions",
    {
        "household_key": Kind.ID,
        "basket_id": Kind.ID,
        "day": Kind.DAY,
        "product_id": Kind.ID,
        "quantity": Kind.WHOLE_NUMBER,
        "sales_value": Kind.MONEY,
        "store_id": Kind.ID,
        "retail_disc": Kind.MONEY,
        "trans_time": Kind.WHOLE_NUMBER,
        "week_no": Kind.WEEK,
        "coupon_disc": Kind.MONEY,
        "coupon_match_disc": Kind.MONEY,
    },
    dates={"day": "transaction_date"},
    has_arrival_date=True,
)
PRODUCTS = SourceTable(
    "product",
    "products",
    {
        "product_id": Kind.ID,
        "manufacturer": Kind.OPTIONAL_ID,
        **dict.fromkeys(PRODUCT_TEXT, Kind.CATEGORY),
    },
    key=("product_id",),
)
DEMOGRAPHICS = SourceTable(
    "hh_demographic",
    "households",
    {"household_key": Kind.ID, **dict.fromkeys(HOUSEHOLD_ATTRIBUTES, Kind.TEXT)},
    key=("household_key",),
)
CAMPAIGNS = SourceTable(
    "campaign_desc",
    "campaign_desc",
    {
        "campaign": Kind.ID,
        "description": Kind.TEXT,
        "start_day": Kind.DAY,
        "end_day": Kind.DAY,
    },
    key=("campaign",),
    dates={"start_day": "start_date", "end_day": "end_date"},
)
ENROLMENTS = SourceTable(
    "campaign_table",
    "campaign_table",
    {"description": Kind.TEXT, "household_key": Kind.ID, "campaign": Kind.ID},
    key=("household_key", "campaign"),
)
COUPONS = SourceTable(
    "coupon",
    "coupon",
    {"coupon_upc": Kind.ID, "product_id": Kind.ID, "campaign": Kind.ID},
)
REDEMPTIONS = SourceTable(
    "coupon_redempt",
    "coupon_redempt",
    {
        "household_key": Kind.ID,
        "day": Kind.DAY,
        "coupon_upc": Kind.ID,
        "campaign": Kind.ID,
    },
    dates={"day": "redemption_date"},
    has_arrival_date=True,
)

SOURCE_TABLES = {
    table.name: table
    for table in (
        TRANSACTIONS,
        PRODUCTS,
        DEMOGRAPHICS,
        CAMPAIGNS,
        ENROLMENTS,
        COUPONS,
        REDEMPTIONS,
    )
}


@dataclass(frozen=True, eq=False)
class GoldTable:
    """A star schema table definition. Its first column is the primary key.

    Each foreign key has the same name as the dimension key it references, and is always required.
    """

    name: str
    columns: dict[str, str]
    foreign_keys: tuple[str, ...] = ()
    required_attributes: tuple[str, ...] = ()

    @property
    def primary_key(self) -> str:
        return next(iter(self.columns))

    @property
    def required(self) -> tuple[str, ...]:
        return self.foreign_keys + self.required_attributes


DIMENSIONS = (
    GoldTable(
        "dim_date",
        {
            "date_key": "date",
            "year": "int",
            "month": "int",
            "month_name": "string",
            "quarter": "int",
            "week_no": "int",
        },
        required_attributes=("year", "month", "month_name", "quarter"),
    ),
    GoldTable(
        "dim_product",
        {
            "product_id": "bigint",
            "manufacturer": "bigint",
            **dict.fromkeys(PRODUCT_TEXT, "string"),
        },
    ),
    GoldTable(
        "dim_household",
        {"household_key": "bigint", **dict.fromkeys(HOUSEHOLD_ATTRIBUTES, "string")},
    ),
    GoldTable("dim_store", {"store_id": "bigint"}),
    GoldTable(
        "dim_campaign",
        {
            "campaign": "bigint",
            "campaign_type": "string",
            "start_date": "date",
            "end_date": "date",
        },
    ),
    GoldTable("dim_coupon", {"coupon_upc": "bigint"}),
)

FACTS_AND_BRIDGES = (
    GoldTable(
        "fact_sales",
        {
            "sale_id": "bigint",
            "household_key": "bigint",
            "product_id": "bigint",
            "store_id": "bigint",
            "date_key": "date",
            "basket_id": "bigint",
            "week_no": "int",
            "quantity": "bigint",
            **dict.fromkeys(MONEY_COLUMNS, MONEY_TYPE),
        },
        foreign_keys=("household_key", "product_id", "store_id", "date_key"),
    ),
    GoldTable(
        "fact_coupon_redemption",
        {
            "redemption_id": "bigint",
            "household_key": "bigint",
            "coupon_upc": "bigint",
            "campaign": "bigint",
            "date_key": "date",
        },
        foreign_keys=("household_key", "coupon_upc", "campaign", "date_key"),
    ),
    GoldTable(
        "bridge_campaign_household",
        {
            "campaign_household_id": "bigint",
            "campaign": "bigint",
            "household_key": "bigint",
        },
        foreign_keys=("campaign", "household_key"),
    ),
    GoldTable(
        "bridge_coupon_product",
        {
            "coupon_product_id": "bigint",
            "coupon_upc": "bigint",
            "product_id": "bigint",
            "campaign": "bigint",
        },
        foreign_keys=("coupon_upc", "product_id", "campaign"),
    ),
)

GOLD_TABLES = {table.name: table for table in DIMENSIONS + FACTS_AND_BRIDGES}
DIMENSION_OF_KEY = {table.primary_key: table.name for table in DIMENSIONS}
