"""The three shop tables and their allowed column values."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.sources.datasets import CUSTOMERS, ORDERS, PRODUCTS
from lakeward.sources.files import write_files

# Valid order statuses and the allowed quantity range per order.
STATUSES = ("COMPLETED", "PENDING", "CANCELLED", "REFUNDED")
QUANTITY_RANGE = (1, 10)


class Shop(NamedTuple):
    """Customers, products and orders, each with one row per ID."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame


def read_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Read the shop tables from ``data_dir``."""
    return Shop(
        *(table.read(spark, data_dir) for table in (CUSTOMERS, PRODUCTS, ORDERS))
    )


def write_shop(shop: Shop, data_dir: str) -> None:
    """Write the shop tables to ``data_dir``, where they must not already exist."""
    for df, table in zip(shop, (CUSTOMERS, PRODUCTS, ORDERS)):
        write_files(df, table.path(data_dir))


def is_completed() -> Column:
    """Match completed orders (case- and whitespace-sensitive); null if the status is null."""
    return F.col("status") == "COMPLETED"


def is_cancelled() -> Column:
    """Match cancelled orders (case- and whitespace-sensitive); null if the status is null."""
    return F.col("status") == "CANCELLED"
