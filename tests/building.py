"""Factories for raw test data. All data is synthetic, and malformed values are intentional."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillmart.schemas import (
    HOUSEHOLD_ATTRIBUTES,
    MONEY_COLUMNS,
    RECEIVED_ON,
    TRANSACTIONS,
)
from tillmart.sources.tables import PARQUET_SCHEMAS

RUN_DATE = date(2014, 2, 1)

_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string(), "date": pa.date32()}

INTEGER_EDGE_CASES = (
    None,
    "",
    " ",
    "NA",
    "1.0",
    "1e2",
    "+2",
    "-3",
    "007",
    " 4 ",
    "\xa05\t",
    "6\n",
    "\x017",
    "8\x1f",
    "1 2",
    "+",
    "\u0663",
    "0" * 40 + "9",
    "40000",
    "99999",
    "100000",
    "-100000",
    "9223372036854775808",
)
AMOUNT_EDGE_CASES = (
    None,
    "",
    "\t",
    "NaN",
    "inf",
    "Infinity",
    "3,49",
    "$2",
    "1d",
    "0x1p1",
    ".",
    "--1",
    "1e",
    ".5",
    "5.",
    "+1.25",
    " 2.50\xa0",
    "2.2e-16",
    "-2.2E-16",
    "0.004",
    "0.125",
    "1.015",
    "0.545",
    "1e3",
    "9999999999.99",
    "1e10",
    "1e999",
)


def date_for_day(day_number: int) -> date:
    """Convert a day number to a calendar date."""
    return date(2011, 12, 31) + timedelta(days=day_number)


def make_sales_line(
    household=1, basket=1, day=1, product=1, quantity=1, value=1, store=1, **overrides
) -> dict:
    """Build a transaction row."""
    return {
        "household_key": household,
        "basket_id": basket,
        "day": day,
        "product_id": product,
        "quantity": quantity,
        "sales_value": value,
        "store_id": store,
        "retail_disc": 0,
        "trans_time": 1200,
        "week_no": 1,
        "coupon_disc": 0,
        "coupon_match_disc": 0,
        RECEIVED_ON: date_for_day(2),
        **overrides,
    }


def make_product(
    product_id=1, department="PANTRY", commodity="TEA", brand="House", **overrides
) -> dict:
    """Build a product row, or a product update if ``update_id`` and ``changed_on`` are given."""
    return {
        "product_id": product_id,
        "manufacturer": 1,
        "department": department,
        "brand": brand,
        "commodity_desc": commodity,
        "sub_commodity_desc": "PLAIN",
        "curr_size_of_product": "1 KG",
        **overrides,
    }


def make_household(key=1, income="40-59K", **overrides) -> dict:
    """Build a household demographics row."""
    return {
        "household_key": key,
        **dict.fromkeys(HOUSEHOLD_ATTRIBUTES, "x"),
        "income_desc": income,
        **overrides,
    }


def make_campaign(
    campaign_id=1, campaign_type="Personal", start_day=1, end_day=10
) -> dict:
    """Build a campaign row."""
    return {
        "campaign": campaign_id,
        "description": campaign_type,
        "start_day": start_day,
        "end_day": end_day,
    }


def make_enrolment(household=1, campaign=1) -> dict:
    """Build a row enrolling a household in a campaign."""
    return {
        "description": " Personal",
        "household_key": household,
        "campaign": campaign,
    }


def make_coupon_link(coupon=1, product=1, campaign=1) -> dict:
    """Build a row linking a coupon to an eligible product in a campaign."""
    return {"coupon_upc": coupon, "product_id": product, "campaign": campaign}


def make_redemption(household=1, day=1, coupon=1, campaign=1, received_day=2) -> dict:
    """Build a coupon redemption row."""
    row = {
        "household_key": household,
        "day": day,
        "coupon_upc": coupon,
        "campaign": campaign,
    }
    return {**row, RECEIVED_ON: date_for_day(received_day)}


def make_landing_file(
    file_id: int, content: str, name="transaction_data.csv", received_day=2
) -> dict:
    """Build a landing file row."""
    return {
        "file_id": file_id,
        "folder": "inbox",
        "file_name": name,
        "content": content,
        RECEIVED_ON: date_for_day(received_day),
    }


def make_consistent_tables() -> dict[str, list[dict]]:
    """Build one row for each of the seven source tables, with valid foreign keys."""
    return {
        "transaction_data": [make_sales_line()],
        "product": [make_product()],
        "hh_demographic": [make_household()],
        "campaign_desc": [make_campaign()],
        "campaign_table": [make_enrolment()],
        "coupon": [make_coupon_link()],
        "coupon_redempt": [make_redemption()],
    }


def to_csv(rows: list[dict], columns: list[str] | None = None, **dialect) -> str:
    """Serialize rows to CSV text with an upper-case header."""
    columns = columns or [name for name in rows[0] if name != RECEIVED_ON]
    buffer = io.StringIO()
    records = [
        [name.upper() for name in columns],
        *[[row.get(name) for name in columns] for row in rows],
    ]
    csv.writer(buffer, **{"lineterminator": "\n", **dialect}).writerows(records)
    return buffer.getvalue()


def write_exports(folder: Path, **tables: list[dict]) -> str:
    """Write one CSV file per table."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        (folder / f"{name}.csv").write_bytes(to_csv(rows).encode())
    return str(folder)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using a raw table's schema, casting numbers in string columns to strings."""
    types = dict(column.split() for column in PARQUET_SCHEMAS[name].split(", "))

    def to_arrow_array(column: str) -> pa.Array:
        is_string = types[column] == "string"
        values = [
            str(row[column]) if is_string and row[column] is not None else row[column]
            for row in rows
        ]
        return pa.array(values, _ARROW_TYPES[types[column]])

    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({column: to_arrow_array(column) for column in types}), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every raw table to Parquet. Tables that are not provided are written empty."""
    for name in PARQUET_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables dense in edge cases: ties, skewed keys, nulls, duplicates and malformed values."""
    rng = random.Random(seed)

    def random_key(max_key: int) -> int | None:
        return rng.choices([None, 1, rng.randint(-2, max_key)], [1, 33, 66])[0]

    def maybe_corrupt(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.04 else value

    def random_sales_line() -> dict:
        day = rng.randrange(1, 712, 18)
        row = make_sales_line(
            random_key(40),
            random_key(250),
            day,
            random_key(45),
            rng.choice([0, 1, 1, 1, 2, 3, -1]),
            store=random_key(14),
        )
        row.update(
            sales_value=rng.choice(["0", "1", "2.5", "2.50", "4.99", "-1"]),
            retail_disc=rng.choice(["0", "0", "-0.5", "0.25"]),
            coupon_disc=rng.choice(["0", "0", "-0.3", "0.1"]),
            trans_time=rng.choice(["0930", "1000", "2215"]),
            week_no=day // 7 + rng.randint(0, 1),
            received_on=date_for_day(day + rng.choice([1, 1, 2, 300])),
        )
        row.update(
            {
                name: maybe_corrupt(row[name], INTEGER_EDGE_CASES)
                for name in ("day", "quantity", "trans_time", "week_no")
            }
        )
        return row | {
            name: maybe_corrupt(row[name], AMOUNT_EDGE_CASES) for name in MONEY_COLUMNS
        }

    def random_product(product_id: int, **overrides) -> dict:
        return make_product(
            product_id,
            rng.choice(
                [
                    "PANTRY",
                    "PANTRY",
                    " PANTRY\xa0",
                    "pantry",
                    "\t",
                    None,
                    "ÉPICERIE",
                    "\U0001f345",
                    "\uff21",
                ]
            ),
            rng.choice(
                ["TEA", "RICE", "JAM", "OILS, VINEGARS", "NA", "SOUP", "", None]
            ),
            rng.choice(["House", "House ", "Maker", None]),
            manufacturer=rng.choice([1, None]),
            sub_commodity_desc=rng.choice(
                [
                    '"NEW", BOXED',
                    "W\\ LID\\",
                    "TWO\nLINES",
                    "  ",
                    "#1",
                    f"KIND {product_id}",
                ]
            ),
            **overrides,
        )

    def random_landing_file(file_id: int) -> dict:
        columns = rng.sample(list(TRANSACTIONS.fields), rng.choice([12, 12, 12, 11]))
        columns += rng.choice([[], ["note", "day"]])
        rows = [
            random_sales_line() | {"note": 'a "b",\r\nc'}
            for _ in range(rng.choice([0, 3, 30]))
        ]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        text = to_csv(
            rows,
            columns,
            lineterminator=rng.choice(["\n", "\r\n", "\n\n"]),
            quoting=quoting,
        )
        content = rng.choice(
            [text, text, "\ufeff" + text, text.rstrip("\r\n"), text + "1,2\n", ""]
        )
        name = rng.choice(
            ["transaction_data.csv"] * 4
            + ["TRANSACTION_Data.csv", "causal_data.csv", "Product.csv", "a.CSV"]
        )
        return make_landing_file(file_id, content, name, rng.randint(700, 720))

    lines = [random_sales_line() for _ in range(2500)]
    updates = [
        random_product(
            random_key(50) or 2,
            update_id=update_id,
            changed_on=date_for_day(rng.randrange(1, 712, 90)),
        )
        for update_id in rng.sample(range(500), 70)
    ]
    updates += [
        {**row, "update_id": row["update_id"] + 500, "changed_on": date_for_day(400)}
        for row in updates[:15]
    ]
    files = [random_landing_file(file_id) for file_id in range(50)]
    incomes = [
        "Below 20K",
        "99K",
        "100-139K",
        " 199K\t",
        "0200K",
        "300K+",
        "9" * 400,
        "Unknown",
        "",
        None,
        "\u0663K",
    ]
    return {
        "transaction_data": lines
        + [
            {**row, RECEIVED_ON: date_for_day(rng.randint(1, 1000))}
            for row in lines[:200]
        ],
        "product": [random_product(product_id) for product_id in range(-1, 42)],
        "hh_demographic": [
            make_household(
                household_key,
                rng.choice(incomes),
                age_desc=rng.choice(["30-39", " 70+", " ", None]),
            )
            for household_key in rng.sample(range(50), 35)
        ],
        "campaign_desc": [
            make_campaign(1, "Personal", 100, 300),
            make_campaign(2, "\xa0Personal ", " 0250", 450),
            make_campaign(3, None, 500, 600),
            make_campaign(4, " ", 289, 289),
            make_campaign(5, "Backwards", 400, 300),
            make_campaign(6, "Unreadable", 1, ""),
            make_campaign(20, "Idle", 800, 900),
        ],
        "campaign_table": [
            make_enrolment(random_key(45), random_key(7)) for _ in range(160)
        ],
        "coupon": [
            make_coupon_link(random_key(30), random_key(45), random_key(7))
            for _ in range(70)
        ],
        "coupon_redempt": [
            make_redemption(
                random_key(48),
                maybe_corrupt(rng.randrange(1, 750, 18), INTEGER_EDGE_CASES),
                random_key(33),
                random_key(7),
                rng.randint(1, 900),
            )
            for _ in range(250)
        ],
        "product_update": updates + updates[:10],
        "landing_files": files
        + [
            {**file, "file_id": file["file_id"] + 100, RECEIVED_ON: date_for_day(720)}
            for file in files[:15]
        ],
    }
