"""Raw-to-silver cleaning: cast types, trim strings and drop malformed rows.

The rules are derived from each field's kind in ``tillmart.schemas``. Ids may be strings or integers, column names are
case-insensitive, and undeclared columns pass through. Apart from coupon deduplication, cleaning is one filter and one
projection, so it needs no shuffle and also works on streaming DataFrames.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, forall, lit, struct, when

from tillmart.frames import LazyTables, named
from tillmart.functions.dates import DAY_ONE, MAX_DAY_NUMBER, day_to_date
from tillmart.functions.numbers import (
    cast_validated_money,
    cast_validated_number,
    is_plain_amount,
    is_plain_integer,
    parse_money,
    normalise_discount_sign,
    is_valid_money,
    is_valid_integer,
    whole_number,
)
from tillmart.functions.text import fill_blank, strip_text
from tillmart.schemas import (
    COUPONS,
    LOADED_AT,
    PROCESSED_AT,
    SOURCE_FILE,
    SOURCE_TABLES,
    TRANSACTIONS,
    Kind,
    SourceTable,
)

FAILING_COLUMNS = "_failing_columns"
REJECTED_ROW = "_left_out_row"


def clean(raw_df: DataFrame, table: SourceTable, day_one: date = DAY_ONE) -> DataFrame:
    """Drop a raw table's malformed rows, cast its columns and convert day numbers to dates.

    For transactions, also normalise the retail discount sign and drop non-sales. For coupons, also deduplicate.
    """
    df = lowercase_columns(raw_df)
    untyped_ids = _untyped_id_columns(df, table)
    typed_df = (
        df.filter(_is_parsable_row(table, untyped_ids))
        .withColumns(_typed_values(table, untyped_ids, day_one))
        .withColumnsRenamed(table.dates)
    )
    if table is TRANSACTIONS:
        return drop_non_sales(typed_df).withColumn(
            "retail_disc", normalise_discount_sign(col("retail_disc"))
        )
    return deduplicate_rows(typed_df) if table is COUPONS else typed_df


def clean_or_mark_lines(raw_df: DataFrame, day_one: date = DAY_ONE) -> DataFrame:
    """Clean transaction lines like ``clean`` in a single pass, flagging rejected rows instead of dropping them.

    ``REJECTED_ROW`` is null for a valid line. For a malformed row or a non-sale it holds the raw row, and the other
    columns should be ignored.

    This is a single projection, so Spark parses each field once, in its own small generated method. A filter would be
    pushed down below it and parse the fields again, and a lambda would prevent whole-stage codegen with the scan.
    """
    df = lowercase_columns(raw_df)
    exprs = _typed_values(TRANSACTIONS, _untyped_id_columns(df, TRANSACTIONS), day_one)
    is_parsable = _all(
        (
            _parses_as(col(name).cast("string"), kind)
            if name in exprs
            else col(name).isNotNull()
        )
        for name, kind in TRANSACTIONS.fields.items()
    )
    is_valid_sale = is_parsable & _is_sale(exprs["quantity"], exprs["sales_value"])
    # Each struct field adds a null to every stored line, so pack the string columns into a single array field.
    string_cols = _text_columns(df)
    other_cols = [named(name) for name in df.columns if name not in string_cols]
    packed_strings = (
        array(*map(named, string_cols)).cast("array<string>").alias(REJECTED_ROW)
    )
    rejected_row = when(is_valid_sale, None).otherwise(
        struct(packed_strings, *other_cols)
    )
    typed_df = df.withColumns(
        {
            **exprs,
            "retail_disc": normalise_discount_sign(exprs["retail_disc"]),
            REJECTED_ROW: rejected_row,
        }
    )
    return typed_df.withColumnsRenamed(TRANSACTIONS.dates)


def extract_rejected_rows(rejected_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Reconstruct raw rows from the ``REJECTED_ROW`` column produced by ``clean_or_mark_lines``."""
    df = lowercase_columns(raw_df)
    rejected_row = col(REJECTED_ROW)
    string_cols = {
        name: rejected_row[REJECTED_ROW][position]
        for position, name in enumerate(_text_columns(df))
    }
    return rejected_df.select(
        *[string_cols.get(name, rejected_row[name]).alias(name) for name in df.columns]
    )


def clean_sources(
    sources: Mapping[str, DataFrame], day_one: date = DAY_ONE
) -> LazyTables:
    """Return the seven cleaned tables as lazy views over the raw tables, keyed by silver table name."""
    tables = {table.silver_name: table for table in SOURCE_TABLES.values()}
    return LazyTables(
        tables, lambda name: clean(sources[tables[name].name], tables[name], day_one)
    )


def find_malformed_rows(raw_df: DataFrame, table: SourceTable) -> DataFrame:
    """Return the raw rows that ``clean`` cannot parse, with their original values and the failing column names."""
    df = lowercase_columns(raw_df)
    malformed_df = df.filter(
        ~_is_parsable_row(table, _untyped_id_columns(df, table)).eqNullSafe(True)
    )
    return malformed_df.withColumn(FAILING_COLUMNS, _failing_columns(table))


def add_processing_metadata(
    df: DataFrame, table: SourceTable, run_date: date
) -> DataFrame:
    """Add the silver lineage columns (source file and run date) and drop the load date."""
    source_file = (
        col(SOURCE_FILE) if SOURCE_FILE in df.columns else lit(table.file_name)
    )
    return df.drop(LOADED_AT).withColumns(
        {SOURCE_FILE: source_file, PROCESSED_AT: lit(run_date.isoformat())}
    )


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def drop_non_sales(transactions: DataFrame) -> DataFrame:
    """Drop typed transaction lines whose quantity and sales value are both zero."""
    return transactions.filter(_is_sale(col("quantity"), col("sales_value")))


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows across source files, ignoring the lineage columns and keeping the minimum value of each."""
    lineage_cols = [name for name in (SOURCE_FILE, LOADED_AT) if name in df.columns]
    if not lineage_cols:
        return df.distinct()
    data_cols = [named(name) for name in df.columns if name not in lineage_cols]
    return df.groupBy(*data_cols).agg(
        *[F.min(name).alias(name) for name in lineage_cols]
    )


def parse_value(text: Column, kind: Kind) -> Column:
    """Parse a raw string as a number of the given kind. Return null if it is invalid."""
    if kind is Kind.MONEY:
        return parse_money(text)
    value = whole_number(text)
    return (
        when(value.between(-MAX_DAY_NUMBER, MAX_DAY_NUMBER), value)
        if kind in (Kind.DAY, Kind.WEEK)
        else value
    )


def _untyped_id_columns(df: DataFrame, table: SourceTable) -> frozenset[str]:
    """Return the id columns that are not yet bigint. Raise ``ValueError`` if a declared column is missing."""
    types = dict(df.dtypes)
    missing = [name for name in table.fields if name not in types]
    if missing:
        raise ValueError(f"{table.name} lacks the columns {', '.join(missing)}")
    return frozenset(
        name
        for name, kind in table.fields.items()
        if kind.is_id and types[name] != "bigint"
    )


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


def _is_sale(quantity: Column, sales_value: Column) -> Column:
    return (quantity != 0) | (sales_value != 0)


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def _is_plain_integer_field(text: Column, kind: Kind) -> Column:
    if kind is Kind.MONEY:
        return is_plain_amount(text)
    return is_plain_integer(
        text, len(str(MAX_DAY_NUMBER)) if kind in (Kind.DAY, Kind.WEEK) else 18
    )


def _all_parse_as(cols: list[Column], kind: Kind) -> Column:
    return forall(array(*cols), lambda text: parse_value(text, kind).isNotNull())


def _parses_as(text: Column, kind: Kind) -> Column:
    """Check whether ``parse_value`` would be non-null, reusing the expressions that ``_typed_values`` computes."""
    if kind is Kind.MONEY:
        return is_valid_money(text, cast_validated_money(text))
    value = cast_validated_number(text, "int" if kind is Kind.DAY else "bigint")
    is_valid = is_valid_integer(text, value)
    return (
        is_valid & value.between(-MAX_DAY_NUMBER, MAX_DAY_NUMBER)
        if kind in (Kind.DAY, Kind.WEEK)
        else is_valid
    )


# Cache these expressions: building them takes hundreds of JVM calls, and streams need them for every micro-batch.
@cache
def _is_parsable_row(table: SourceTable, untyped_ids: frozenset[str]) -> Column:
    """Build the row validation predicate. Nearly all rows pass a cheap fast-path check; only the rest are fully parsed.

    Running the full parse inside ``forall`` keeps the filter in its own generated class. Inlining it into the
    whole-stage codegen method would exceed the JVM's JIT method size limit and run four times slower.
    """
    by_kind: dict[Kind, list[Column]] = {}
    for name in table.required:
        if name in untyped_ids or not table.fields[name].is_id:
            by_kind.setdefault(table.fields[name], []).append(col(name).cast("string"))
    has_required_values = _all(col(name).isNotNull() for name in table.required)
    return has_required_values & _all(
        _all(_is_plain_integer_field(text, kind) for text in cols)
        | _all_parse_as(cols, kind)
        for kind, cols in by_kind.items()
    )


@cache
def _failing_columns(table: SourceTable) -> Column:
    def get_name_if_invalid(name: str) -> Column:
        return when(
            ~_all_parse_as([col(name).cast("string")], table.fields[name]), name
        )

    return array_compact(array(*map(get_name_if_invalid, table.required)))


@cache
def _typed_values(
    table: SourceTable, untyped_ids: frozenset[str], day_one: date
) -> dict[str, Column]:
    def convert_column(name: str, kind: Kind) -> Column:
        text = col(name).cast("string")
        match kind:
            case Kind.TEXT:
                return strip_text(text)
            case Kind.CATEGORY:
                return fill_blank(text)
            case Kind.OPTIONAL_ID:
                return whole_number(text)
            case Kind.MONEY:
                return cast_validated_money(text)
            case Kind.DAY:
                return day_to_date(cast_validated_number(text, "int"), day_one)
            case _:
                return cast_validated_number(text, "bigint")

    return {
        name: convert_column(name, kind)
        for name, kind in table.fields.items()
        if name in untyped_ids or not kind.is_id
    }
