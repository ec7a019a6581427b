"""Synthetic shop data at any scale, for demos and load tests of the daily pipeline.

Values are derived from a hash of the row id and the seed, so generation runs in parallel and is
deterministic across clusters and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import conform
from tillhouse.functions.dates import format_timestamp
from tillhouse.sources.implied_events import derive_events
from tillhouse.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS, STATUS_MIX

# The sample shop's regions, categories, name parts, and the ranges of its ids, dates and prices.
REGIONS = ("Moscow", "Saint Petersburg", "Kazan", "Novosibirsk", "Yekaterinburg")
CATEGORIES = ("Electronics", "Furniture", "Home", "Stationery", "Sports")
SYLLABLES = ("ва", "го", "да", "зо", "ки", "ле", "ми", "но", "па", "ри", "су", "то")
FIRST_PRODUCT_ID = 1001
FIRST_REGISTRATION = date(2024, 1, 1)
REGISTRATION_DAYS = 121
FIRST_ORDER, ORDER_DAYS = date(2024, 5, 1), 61
LOWEST_PRICE, HIGHEST_PRICE = 300, 25000
MAX_QUANTITY = 5


@dataclass(frozen=True)
class SampleShop:
    """Generator for four synthetic exports that pass all data quality rules."""

    spark: SparkSession
    customer_count: int = 500
    product_count: int = 100
    order_count: int = 10_000
    seed: int = 42

    def customers(self) -> DataFrame:
        key = "customer_id"
        day_offset = self._draw(key, "registration", REGISTRATION_DAYS).cast("int")
        columns = {
            "customer_name": F.concat_ws(
                " ", self._word("given", 3), self._word("family", 4)
            ),
            "region": self._pick(key, "region", REGIONS),
            "registration_date": F.date_add(F.lit(FIRST_REGISTRATION), day_offset),
        }
        return conform(
            self._ids(key, 1, self.customer_count).withColumns(columns), CUSTOMERS
        )

    def products(self) -> DataFrame:
        key = "product_id"
        columns = {
            "product_name": F.format_string(
                "%s Item %d", self._pick(key, "name", CATEGORIES), key
            ),
            "category": self._pick(key, "category", CATEGORIES),
            "base_price": self._price_in_cents() / 100,
        }
        ids_df = self._ids(key, FIRST_PRODUCT_ID, self.product_count)
        return conform(ids_df.withColumns(columns), PRODUCTS)

    def orders(self) -> DataFrame:
        """Generate orders. Prices are derived from the product id, avoiding a products join."""
        key = "order_id"
        day_offset = self._draw(key, "day", ORDER_DAYS).cast("int")
        status_bucket = self._draw(key, "status", sum(STATUS_MIX.values()))
        bounds = zip(STATUS_MIX, accumulate(STATUS_MIX.values()))
        columns = {
            "customer_id": 1 + self._draw(key, "customer", self.customer_count),
            "product_id": FIRST_PRODUCT_ID
            + self._draw(key, "product", self.product_count),
            "order_date": F.date_add(F.lit(FIRST_ORDER), day_offset),
            "quantity": 1 + self._draw(key, "quantity", MAX_QUANTITY),
            "status": F.coalesce(
                *(F.when(status_bucket < bound, status) for status, bound in bounds)
            ),
        }
        orders_df = self._ids(key, 1, self.order_count).withColumns(columns)
        amount = self._price_in_cents() * F.col("quantity") / 100
        return conform(orders_df.withColumn("total_amount", amount), ORDERS)

    def events(self) -> DataFrame:
        return derive_events(self.orders()).withColumn(
            "event_time", format_timestamp("event_time")
        )

    def write(self, output_dir: str) -> None:
        """Write the four exports, failing if an export already exists."""
        for generate in (self.customers, self.products, self.orders, self.events):
            generate().write.parquet(f"{output_dir}/{generate.__name__}")

    def _ids(self, column: str, start: int, count: int) -> DataFrame:
        return self.spark.range(start, start + count).toDF(column)

    def _draw(self, key: str, salt: str, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(f"{self.seed}/{salt}"), key), F.lit(num_buckets))

    def _pick(self, key: str, salt: str, choices: Sequence[str]) -> Column:
        return F.lit(list(choices))[self._draw(key, salt, len(choices))]

    def _word(self, salt: str, num_syllables: int) -> Column:
        syllables = (
            self._pick("customer_id", f"{salt}{i}", SYLLABLES)
            for i in range(num_syllables)
        )
        return F.initcap(F.concat(*syllables))

    def _price_in_cents(self) -> Column:
        num_prices = 100 * (HIGHEST_PRICE - LOWEST_PRICE) + 1
        return 100 * LOWEST_PRICE + self._draw("product_id", "price", num_prices)
