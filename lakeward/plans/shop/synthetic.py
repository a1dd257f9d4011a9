"""Synthetic shop data of any size, for seeding a new lake.

Every value is derived from a hash of the seed, column label and row ID. Output is deterministic
for a given seed and row counts, regardless of partitioning or task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.dates import start_of_day
from lakeward.plans.shop.tables import QUANTITY_RANGE, STATUSES, Shop

# Product categories and value ranges, and the date range for generated timestamps.
CATEGORIES = ("Electronics", "Clothing", "Food", "Books", "Sports", "Home")
PRICE_RANGE = (5, 500)
STOCK_RANGE = (0, 1000)
PERIOD = (date(2023, 1, 1), date(2025, 1, 1))
# Row counts for the demo dataset.
DEMO_SIZES = {"customers": 500, "products": 100, "orders": 2000}

_COUNTRIES = "BE BR CA CH DE ES FR GB IT JP MA NL SN US".split()
_SYLLABLES = "ba cor del fi gan ju lo mer na pel ri sol ta vin".split()


@dataclass(frozen=True)
class _RandomColumnGenerator:
    """Generates uniform pseudorandom columns from ``id``, independent for each label."""

    seed: int

    def whole_number(self, label: str, low: int, high: int) -> Column:
        row_hash = F.xxhash64(F.lit(f"{self.seed} {label}"), "id")
        return low + F.pmod(row_hash, F.lit(high - low + 1))

    def choice(self, label: str, values: Sequence[str]) -> Column:
        return F.lit(list(values))[self.whole_number(label, 0, len(values) - 1)]

    def price_in_cents(self, label: str) -> Column:
        low, high = PRICE_RANGE
        return self.whole_number(label, 100 * low, 100 * high)

    def moment(self, label: str) -> Column:
        start, end = PERIOD
        offset_seconds = self.whole_number(
            label, 0, int((end - start).total_seconds()) - 1
        )
        return F.timestamp_add("SECOND", offset_seconds, start_of_day(start))

    def word(self, label: str, num_syllables: int, capital: bool = True) -> Column:
        first_syllables = (
            [syllable.title() for syllable in _SYLLABLES] if capital else _SYLLABLES
        )
        remaining_syllables = (
            self.choice(f"{label} {i}", _SYLLABLES) for i in range(1, num_syllables)
        )
        return F.concat(self.choice(label, first_syllables), *remaining_syllables)


def generate_shop(
    spark: SparkSession, customers: int, products: int, orders: int, seed: int = 42
) -> Shop:
    """Generate the shop tables with the given row counts and sequential IDs starting at 1."""
    if orders and not (customers and products):
        raise ValueError("orders need at least one customer and one product")
    rng = _RandomColumnGenerator(seed)
    return Shop(
        _generate_customers(spark.range(1, customers + 1), rng),
        _generate_products(spark.range(1, products + 1), rng),
        _generate_orders(spark.range(1, orders + 1), rng, customers, products),
    )


def _generate_customers(ids_df: DataFrame, rng: _RandomColumnGenerator) -> DataFrame:
    syllable_counts = {"first_name": 2, "last_name": 3}
    email_user = F.concat_ws(
        ".", *(rng.word(*spec, capital=False) for spec in syllable_counts.items()), "id"
    )
    return ids_df.select(
        F.col("id").alias("customer_id"),
        *(rng.word(name, count).alias(name) for name, count in syllable_counts.items()),
        F.concat(email_user, F.lit("@example.com")).alias("email"),
        rng.choice("country", _COUNTRIES).alias("country"),
        rng.word("city", 3).alias("city"),
        rng.moment("created_at").alias("created_at"),
    )


def _generate_products(ids_df: DataFrame, rng: _RandomColumnGenerator) -> DataFrame:
    return ids_df.select(
        F.col("id").alias("product_id"),
        F.concat_ws(" ", rng.word("brand", 2), rng.word("model", 3)).alias("name"),
        rng.choice("category", CATEGORIES).alias("category"),
        (rng.price_in_cents("price") / 100).alias("price"),
        rng.whole_number("stock", *STOCK_RANGE).cast("int").alias("stock"),
    )


def _generate_orders(
    ids_df: DataFrame,
    rng: _RandomColumnGenerator,
    num_customers: int,
    num_products: int,
) -> DataFrame:
    quantity = rng.whole_number("quantity", *QUANTITY_RANGE)
    unit_cents = rng.price_in_cents("unit_price")
    return ids_df.select(
        F.col("id").alias("order_id"),
        rng.whole_number("customer", 1, num_customers).alias("customer_id"),
        rng.whole_number("product", 1, num_products).alias("product_id"),
        quantity.cast("int").alias("quantity"),
        (unit_cents / 100).alias("unit_price"),
        (quantity * unit_cents / 100).alias("total_amount"),
        rng.choice("status", STATUSES).alias("status"),
        rng.moment("order_date").alias("order_date"),
    )
