"""Small retail datasets for tests. All names and corrupted values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.columns import create_literal_df
from tillhouse.sources.schemas import EXPORT_SCHEMAS
from tillhouse.storage.lake import Lake
from tillhouse.storage.table import Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Passes all validation rules. Customer 1 is one cent below the high-value threshold; customer 2 is exactly at it.
CLEAN_DATASETS = {
    "customers": [
        (1, "Ada Orlo", "North", "2024-01-01"),
        (2, "Bo Venn", "North", "2024-01-15"),
        (5_000_000_000, "Cy Marr", "South", "2024-02-01"),
    ],
    "products": [(10, "Lamp", "Home", 100.0), (20, "Ball", "Sports", 50.005)],
    "orders": [
        (100, 1, 10, "2024-03-01", 1, 49000.0, "paid"),
        (100, 1, 20, "2024-03-01", 2, 899.98, "paid"),
        (101, 1, 10, "2024-03-01", 1, 0.01, "paid"),
        (102, 1, 10, "2024-03-02", 1, 100.0, "paid"),
        (103, 2, 20, "2024-03-02", 5, 50000.0, "paid"),
        (104, 5_000_000_000, 10, "2024-04-03", 1, 100.455, "paid"),
        (105, 5_000_000_000, 10, "2024-04-03", 3, 300.0, "paid"),
        (106, 2, 10, "2024-04-04", 1, 100.0, "cancelled"),
    ],
    "events": [
        (1, 1, "2024-03-01 10:00:00", "view", 10),
        (2, 1, "2024-03-10 02:30:00", "purchase", None),
    ],
}

# The min and max dates (source-system sentinels for "unknown") and a date in the Julian-Gregorian cutover gap.
_EXTREME_DATES = ("0001-01-01", "1582-10-10", "9999-12-31")
_EXTREME_DATE_ORDERS = [
    (900, 1, product_id, day, 1, 10.0, "paid")
    for day in _EXTREME_DATES
    for product_id in (101, 102)
]
_EXTREME_DATE_EVENTS = [
    (900, 1, f"{day} {time}", event_type, 101)
    for day in _EXTREME_DATES
    for event_type in ("view", "add_to_cart", "purchase")
    for time in ("00:00:00", "23:59:59")
]


def create_export_df(
    spark: SparkSession, dataset: str, rows: Iterable[tuple]
) -> DataFrame:
    return create_literal_df(spark, rows, EXPORT_SCHEMAS[dataset])


def write_exports(output_dir: Path, **datasets: list[tuple]) -> str:
    """Write every export as Parquet, using an empty table for any dataset not provided."""
    for dataset, columns in EXPORT_SCHEMAS.items():
        schema = pa.schema(
            (name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()
        )
        records = [
            dict(zip(columns, row, strict=True)) for row in datasets.get(dataset, [])
        ]
        name = dataset if "_" in dataset else f"raw_{dataset}"
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def local_path(lake: Lake, relative_path: str = "") -> Path:
    return Path(urlparse(lake.root.path).path) / relative_path


def data_files(lake: Lake, table: Table, partition: str = "") -> set[Path]:
    files = local_path(lake, table.folder).rglob("*.parquet")
    return {file for file in files if partition in file.parent.name}


def generate_dirty_datasets(seed: int) -> dict[str, list[tuple]]:
    """Generate datasets with invalid values, duplicates and skew (about a third of rows on one customer)."""
    rng = random.Random(seed)

    def maybe_corrupt(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    def sample_customer_id() -> int:
        return 1 if rng.random() < 1 / 3 else rng.choice([*range(2, 27), -5, 2**63 - 1])

    def sample_product_id() -> int:
        return rng.choice([*range(101, 125), *range(101, 105), *range(101, 105), 2**40])

    def make_customer(key: int) -> tuple:
        name = rng.choice(
            ["Ann Lee", " ann  LEE", "Anne Lee", "Ёж Вал", "ёж вол", "", None, "Zö"]
        )
        region = maybe_corrupt(
            rng.choice(["North", "South", "north"]), None, "", " North"
        )
        day = maybe_corrupt(
            rng.choice(["2023-11-30", "2024-02-01"]), None, "2024-2-1", "2024-13-01"
        )
        return key, name, region, day

    def make_product(key: int) -> tuple:
        category = rng.choice(
            ["Home", "Home", "home ", "Décor", "Décor", "", "😀", "～"]
        )
        price = rng.choice([100.0, 100.0, 19.995, 0.001, 1e300, nan, None])
        name = maybe_corrupt(f"Item {key % 5}", None)
        return key, name, maybe_corrupt(category, None), maybe_corrupt(price, 0.0, -inf)

    def make_order(days: list[str]) -> tuple:
        day = rng.choice(days)
        order_id = 10 * days.index(day) + rng.randrange(11)
        return (
            maybe_corrupt(order_id, None, 2**63 - 1, -(2**63), (2**63 + 1) // 3),
            maybe_corrupt(sample_customer_id(), None, 999),
            maybe_corrupt(sample_product_id(), None, 0),
            maybe_corrupt(
                day, None, "", "2024-02-30", " 2024-03-01", "2024-03-01\n", "0000-01-01"
            ),
            maybe_corrupt(rng.randint(1, 3), None, 0, -1, 2**31, -(2**40)),
            maybe_corrupt(
                rng.choice([100.0, 100.455, 0.005, 9000.0]),
                None,
                nan,
                inf,
                -0.0,
                0.004,
                1e16,
            ),
            maybe_corrupt(
                "paid", None, "PAID", "paid ", "cancelled", "cancelled", "refunded"
            ),
        )

    def make_event(index: int) -> tuple:
        start = rng.choice([datetime(2024, 3, 9, 22), datetime(2024, 3, 10, 22)])
        start = maybe_corrupt(
            start, datetime(1969, 12, 31, 23), datetime(2024, 3, 11, 22)
        )
        event_time = start + timedelta(
            seconds=1800 * rng.randrange(7) + rng.choice([-1, 0, 0, 1])
        )
        return (
            maybe_corrupt(index // 2, None, 5, -(2**63)),
            maybe_corrupt(sample_customer_id() if index % 3 else 2, None, 999),
            maybe_corrupt(
                str(event_time), None, "", "2024-03-10 24:00:00", "2024-03-10T01:00:00"
            ),
            maybe_corrupt(
                rng.choice(["view", "view", "add_to_cart", "purchase"]),
                None,
                "View",
                "",
            ),
            maybe_corrupt(sample_product_id(), None, 0),
        )

    def make_change_log(rows: list[tuple], key_indices: set[int]) -> list[tuple]:
        changes = []
        for sequence, row in enumerate(rows):
            changed_at = datetime.fromisoformat(rng.choice(days)) + timedelta(
                days=rng.randrange(2), microseconds=-rng.randrange(2)
            )
            operation = rng.choice(["upsert", "upsert", "upsert", "DELETE", "delete"])
            if operation == "delete":
                row = tuple(
                    value if i in key_indices else None for i, value in enumerate(row)
                )
            if all(row[i] is not None for i in key_indices):
                changes.append((sequence, changed_at, operation, *row))
        return add_duplicates(changes)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    days = [
        "2001-01-01",
        "2023-11-30",
        "2024-02-22",
        "2024-02-29",
        "2024-03-07",
        "2024-03-27",
    ]
    customers = [
        (1, "Guest", "North", "2023-01-01"),
        *map(make_customer, [*range(2, 25), 2**63 - 1]),
    ]
    return {
        "customers": customers,
        "products": [make_product(key) for key in [*range(101, 123), 2**40]],
        "orders": add_duplicates([make_order(days) for _ in range(500)])
        + _EXTREME_DATE_ORDERS,
        "events": add_duplicates([make_event(index) for index in range(700)])
        + _EXTREME_DATE_EVENTS,
        "order_redelivery": [
            make_order(["2024-03-07", "2024-03-25", "2024-04-01"]) for _ in range(60)
        ],
        "order_changes": make_change_log(
            [make_order([*days, "2024-04-02"]) for _ in range(120)], {0, 2}
        ),
        "customer_changes": make_change_log(
            [make_customer(sample_customer_id()) for _ in range(70)] + customers[:9],
            {0},
        ),
        "product_changes": make_change_log(
            [make_product(sample_product_id()) for _ in range(50)], {0}
        ),
    }
