"""Builders for shop test data. All rows are synthetic, including the corrupted lines."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.baskets import SLICE_SIZE, Baskets
from tillwise.sources.schemas import SOURCE_SCHEMAS, Schema
from tillwise.sources.till_files import HEADER

Tables = Mapping[str, Sequence[tuple]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def utc(*parts: int) -> datetime:
    """Build a UTC datetime from its components."""
    return datetime(*parts, tzinfo=timezone.utc)


def arrow_table(rows: Sequence[tuple], schema: Schema) -> pa.Table:
    """Convert rows to an Arrow table with the given schema."""
    columns = {
        name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
        for index, (name, data_type) in enumerate(schema.items())
    }
    return pa.table(columns)


def create_df(spark: SparkSession, rows: Sequence[tuple], **schema: str) -> DataFrame:
    """Create a DataFrame from rows with the given column types."""
    return spark.createDataFrame(arrow_table(rows, schema))


def create_purchases_df(
    spark: SparkSession, purchases: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Create a DataFrame with one purchase row for each product listed under a customer."""
    rows = [
        (customer, product, 1)
        for customer, products in purchases.items()
        for product in products
    ]
    return create_df(
        spark, rows, customerid="bigint", product_id="string", line_count="bigint"
    )


def create_baskets(
    spark: SparkSession,
    purchases: Mapping[int, Sequence[str]],
    slice_size: int = SLICE_SIZE,
) -> Baskets:
    """Create baskets from a mapping of customer IDs to products."""
    return Baskets.of(create_purchases_df(spark, purchases), slice_size=slice_size)


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a Parquet file using the source table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, SOURCE_SCHEMAS[table_name]), path)


def write_source_tables(source_dir: Path, tables: Tables) -> str:
    """Write all source tables to a directory and return its path. Omitted tables are empty."""
    for table_name in SOURCE_SCHEMAS:
        write_table(
            source_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(source_dir)


def small_shop_tables() -> Tables:
    """Return source tables with 25 sale lines whose rules can be verified by hand."""
    lines = [
        (1, 1, "A", 1),
        (1, 2, "B", 1),
        (1, 6, "F", 1),  # delivery charge
        (2, 1, "A", 1),  # second order from the same customer
        (2, 3, "C", 1),
        (3, 1, "A", 1),
        (3, 2, "B", -1),  # a return still counts as a purchase
        (3, 9, "I", 1),  # lower-case 'delivery' is an ordinary category
        (4, 1, "A", 1),
        (4, 2, "B", 1),
        (4, 3, "C", None),
        (5, 1, "A", 1),
        (5, 7, "G", 1),  # lookup entry is a unit_code, not a category_code
        (6, 1, "A", 1),
        (6, 8, "H", 1),  # null category
        (7, 4, "D", 50),  # one high-quantity line does not qualify a product as a seed
        (7, 5, "E", 1),
        (8, 10, "J", 1),
        (8, 10, "J", 1),  # two lines from one customer do qualify a product as a seed
        (8, 11, "K", 1),
        (9, 4, "D", 1),  # null customer number
        (10, 2, "B", 1),  # null order number
        (99, 1, "A", 1),  # no matching sale
        (11, 1, "A", 1),  # no matching contact
        (1, 99, "Z", 1),  # no matching inventory record
    ]
    product_names = (
        "Apples Bread Cheese Dates Eggs Freight Giftbox Honey Ice Jam Kale".split()
    )
    category_ids = [1, 1, 1, 1, 1, 2, 3, None, 4, 1, 1]
    contact_ids = [1, 1, 2, 3, 4, 5, 6, 7, 8, 4, 99]
    return {
        "sale_details": [(*line, None) for line in lines],
        "sales_master": [
            (sale_id, None if sale_id == 10 else f"S{sale_id}", contact_id, None)
            for sale_id, contact_id in enumerate(contact_ids, 1)
        ],
        "contacts_master": list(enumerate([1, 199, 200, 201, 202, 203, 204, None], 1)),
        "inventory_master": list(zip(range(1, 12), product_names, category_ids)),
        "lookup_master": [
            (1, "category_code", "FOOD"),
            (2, "category_code", "DELIVERY"),
            (3, "unit_code", "BOX"),
            (4, "category_code", "delivery"),
        ],
        "live_rules": [
            (3, "B", "A", None, None),
            (5, "B", "A", "2024-01-07 00:00:00", "2024-01-07 00:00:00"),
            (8, "Z, A", "B", "2024-01-07 00:00:00", "2024-01-07 00:00:00"),
        ],
    }


EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "\\N",
    " padded ",
    "007",
    'a,"b"',
    '"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "windows\r\nline\r",
    "\ttab",
    "#hash",
    "￥",
    "\U0001f388",
]

# Synthetic data: well-formed lines with edge-case values, and deliberately malformed lines.
EDGE_CASE_TILL_LINES = [
    "",
    " ",
    ",,,,,",
    '"","","","","",""',
    ",".join(HEADER),
    'T1,7,"2",P01,TOYS,"quoted ""twice"", with comma"',
    'T1,007,-0.50,"""",TOYS," padded "',
    "T1,7,1, P02 ,DELIVERY ,back\\slash\\",
    "#T2,C-7,1,P03,delivery,NULL",
    'T2,C-7,1,P03,TOYS,"never closed',
    'T2,C-7,1,P03,TOYS,stray " quote',
    'T2,C-7,1,P03,TOYS,"text"after',
    "T2,C-7,1.,P03,TOYS,x",
    "T2,C-7,.5,P03,TOYS,x",
    "T2,C-7,1e3,P03,TOYS,x",
    "T2,C-7, 1,P03,TOYS,x",
    "T2,C-7,٣,P03,TOYS,x",
    "T2,C-7,1,P03,TOYS",
    "T2,C-7,1,P03,TOYS,x,",
    "T2,C-7,1,P03,TOYS,bare return\r",
    'T2,C-7,1,P03,TOYS,"quoted\rreturn"',
    "T3,8,1,P04,,no category",
    "T3,8,1,P04,DELIVERY,freight",
    'T3,8,1,P04,TOYS,"' + 'long ""text"" ' * 4000 + '"',
]


def awkward_shop(seed: int = 7) -> Tables:
    """Generate random source tables that cover edge cases.

    Includes product bundles, trade accounts, nulls, unmatched join keys, duplicates, unusual
    strings and boundary timestamps.
    """
    rng = random.Random(seed)

    def maybe_replace(
        value: object, replacement: object = None, probability: float = 0.03
    ) -> object:
        return replacement if rng.random() < probability else value

    products = (
        [f"P{index:02d}" for index in range(150)] + EDGE_CASE_TEXTS + ["p01", " P01"]
    )
    bundles = [products[start : start + 5] for start in (1, 4, 10)] + [
        EDGE_CASE_TEXTS[:3]
    ]
    boundaries = [
        utc(2025, 7, 1),
        utc(2025, 10, 5),
        utc(2025, 12, 21),
        utc(2025, 12, 28),
    ]
    boundaries += [utc(2026, 1, 1), utc(2025, 10, 3), utc(1970, 1, 1), utc(2024, 4, 1)]
    boundaries += [utc(1500, 1, 1), utc(9000, 1, 1)]

    def generate_timestamp() -> datetime | None:
        boundary_time = rng.choice(boundaries) - timedelta(
            microseconds=rng.randrange(3)
        )
        random_time = utc(2025, 1, 1) + timedelta(minutes=rng.randrange(365 * 24 * 60))
        return maybe_replace(maybe_replace(random_time, boundary_time, 0.25))

    carts = list(enumerate(rng.sample(products, size) for size in (160, 100, 85, 60)))
    for _ in range(560):
        contact_id = rng.randrange(4, 170)
        bundle_items = [
            product for product in bundles[contact_id % 4] if rng.random() < 0.6
        ]
        extra_items = rng.sample(products[:90], 1) + ["P00"] * rng.randrange(3)
        carts.append((contact_id, bundle_items + extra_items))

    sales, lines = [], []
    for sale_id, (contact_id, cart) in enumerate(carts):
        sale_date = generate_timestamp()
        order_number = maybe_replace(
            maybe_replace(f"S{sale_id % 400}", rng.choice(EDGE_CASE_TEXTS))
        )
        is_trade = sale_id < 4
        sales.append(
            (
                sale_id,
                *(
                    ("S", contact_id)
                    if is_trade
                    else (order_number, maybe_replace(contact_id))
                ),
                sale_date,
            )
        )
        for product in cart:
            created_at = (
                sale_date + timedelta(hours=rng.choice((0, 24, 25)))
                if sale_date
                else generate_timestamp()
            )
            quantity = rng.choice((1, 1, 1, 2, 0.5, 0, -1, None, float("nan")))
            inventory_id = maybe_replace(
                maybe_replace(products.index(product), rng.randrange(200))
            )
            line_sale_id = maybe_replace(maybe_replace(sale_id, 9000), probability=0.01)
            line = (line_sale_id, inventory_id, maybe_replace(product), quantity)
            lines += [
                (*line, maybe_replace(created_at, generate_timestamp(), 0.2))
            ] * rng.choice((1, 1, 1, 2))
    rng.shuffle(lines)

    categories = ["TOYS", "FOOD", "TOYS", "", "delivery", "DELIVERY ", "DELIVERY", None]
    lookup_rows = [
        (index, "category_code", category) for index, category in enumerate(categories)
    ]
    lookup_rows += [
        (8, "CATEGORY_CODE", "FOOD"),
        (9, None, "FOOD"),
        (10, "ship_via", "DELIVERY"),
    ]
    return {
        "sale_details": lines,
        "sales_master": [*sales, (8000, "EMPTY", 5, None)],
        "contacts_master": [
            (contact_id, contact_id % 160 * 3 - 20 if contact_id % 45 < 44 else None)
            for contact_id in range(168)
        ],
        "inventory_master": [
            (
                inventory_id,
                maybe_replace(rng.choice(EDGE_CASE_TEXTS), probability=0.2),
                _category_of(inventory_id),
            )
            for inventory_id in range(190)
        ],
        "lookup_master": lookup_rows,
        "sale_changes": _generate_changes(rng),
        "till_exports": _generate_till_exports(rng, products[:12]),
        "live_rules": _generate_live_rules(
            rng, products[:16] + EDGE_CASE_TEXTS[:3] + ["RETIRED"]
        ),
    }


def _category_of(item_id: int) -> int | None:
    return (
        item_id % 6
        if item_id < 40 or item_id % 12
        else [6, 7, 8, 9, 10, 99, None][item_id // 12 % 7]
    )


def _generate_changes(rng: random.Random) -> list[tuple]:
    changes = []
    for change_id in range(80):
        operation = rng.choice(("insert", "update", "delete", "DELETE"))
        row = (rng.choice(("S1", "", None)), rng.randrange(170), None)
        sale_id = rng.choice([9000, *range(2, 50)])
        changes.append(
            (
                change_id,
                operation,
                sale_id,
                *((None,) * 3 if operation == "delete" else row),
            )
        )
    return rng.sample(changes + changes[::5], 96)


def _generate_till_exports(rng: random.Random, products: list[str]) -> list[tuple]:
    def generate_valid_lines() -> list[str]:
        customers = ("7", "007", "C-7", "8", "CASH")
        return [
            f"T9,{rng.choice(customers)},1,{rng.choice(products)},TOYS,x"
            for _ in range(8)
        ]

    files = {
        "plain.csv": [",".join(HEADER), *EDGE_CASE_TILL_LINES, *generate_valid_lines()],
        "padded näme=1%.csv": [" ,\t".join(HEADER), *generate_valid_lines()],
        "_header_like_a_record.csv": [
            "T9,7,1,P01,TOYS,x",
            "T9,7,1,P01,TOYS,x",
            *generate_valid_lines(),
        ],
        "blank/header.csv": ["", *generate_valid_lines()],
        "": ["Drawer, Shift"],
    }
    rows = [
        (filename, *line)
        for filename, lines in files.items()
        for line in enumerate(lines, 1)
    ]
    return rows + [
        ("headless.csv", *line) for line in enumerate(generate_valid_lines(), 5)
    ]


def _generate_live_rules(rng: random.Random, products: list[str]) -> list[tuple]:
    def generate_premise() -> str:
        return ", ".join(
            rng.choices(["P00"] * 6 + products, k=rng.choice((1, 1, 2, 3)))
        )

    timestamps = [None, "", "2025-02-30 00:00:00", "2025-6-1"]
    timestamps += ["2025-06-15 02:00:00", "2025-07-01 00:00:00"]
    ids = rng.sample(range(-5, 500), 150)
    return [
        (
            rule_id,
            generate_premise(),
            rng.choice(products),
            *rng.choices(timestamps, k=2),
        )
        for rule_id in ids
    ]
