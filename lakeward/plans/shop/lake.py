"""Shop data stored as Parquet and registered as external tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.dates import YEAR_MONTH, year_and_month
from lakeward.functions.money import to_cents, from_cents
from lakeward.operators.stacking import union_labelled
from lakeward.parallel import run_concurrently
from lakeward.plans.shop import reports
from lakeward.plans.shop.tables import Shop, is_cancelled
from lakeward.sources.catalog import ExternalTable, create_schema, drop_schema
from lakeward.sources.datasets import CUSTOMERS, ORDERS, PRODUCTS
from lakeward.sources.files import (
    overwrite_partitions,
    write_content_addressed,
    store_parquet_if_absent,
    write_files,
)
from lakeward.sources.inventory import list_files

log = logging.getLogger(__name__)

STORED_ORDERS_SCHEMA = f"{ORDERS.schema}, year int, month int"
REPORT_YEAR = 2024


@dataclass(frozen=True)
class ShopLake:
    """The ``customers``, ``products`` and ``orders`` tables of one schema, stored in ``folder``.

    ``editions`` holds each table's snapshot subfolder, allowing multiple versions to coexist.
    """

    spark: SparkSession
    folder: str
    schema_name: str = "shop"
    editions: tuple[str, ...] = ("", "", "")

    @property
    def tables(self) -> list[ExternalTable]:
        def build_table(snapshot: str, name: str, *table_args) -> ExternalTable:
            path = f"{self.folder}/{name}/{snapshot}".rstrip("/")
            return ExternalTable(self.spark, self.schema_name, name, path, *table_args)

        customers_snapshot, products_snapshot, orders_snapshot = self.editions
        return [
            build_table(customers_snapshot, "customers", CUSTOMERS.schema),
            build_table(products_snapshot, "products", PRODUCTS.schema),
            build_table(orders_snapshot, "orders", STORED_ORDERS_SCHEMA, YEAR_MONTH),
        ]

    def store(self, shop: Shop) -> None:
        """Write all three tables. Orders are partitioned by year and month (null if undated)."""
        self._write_each(shop, write_files)

    def with_editions_of(self, shop: Shop) -> "ShopLake":
        """Return a lake backed by content-addressed snapshots of ``shop``, written if absent."""
        return replace(
            self, editions=tuple(self._write_each(shop, write_content_addressed))
        )

    def register(self) -> None:
        """Create the schema and tables if missing, and point the tables at this lake's folders."""
        create_schema(
            self.spark, self.schema_name, f"{self.folder}/{self.schema_name}.db"
        )
        for table in self.tables:
            table.serve()

    def unregister(self) -> None:
        """Drop the tables and the schema without deleting the data files."""
        for table in self.tables:
            table.drop()
        drop_schema(self.spark, self.schema_name)

    def read(self) -> Shop:
        """Read the registered tables."""
        return Shop(*(table.read() for table in self.tables))

    def read_folders(self) -> Shop:
        """Read the Parquet files directly, whether or not the tables are registered."""
        return Shop(
            *(
                self.spark.read.schema(t.columns).parquet(t.location)
                for t in self.tables
            )
        )

    def relocate(self, folder: str) -> "ShopLake":
        """Copy the data to ``folder`` and re-register the same table names at that location."""
        relocated = replace(self, folder=folder)
        relocated.store(self.read())
        self.unregister()
        relocated.register()
        return relocated

    def row_counts(self) -> DataFrame:
        """Return the row count and id range of each registered table, per partition for orders."""

        def count_rows(table: ExternalTable) -> DataFrame:
            df = table.read()
            id_col = df.columns[0]
            counts = df.groupBy(*table.partition_by).agg(
                F.count("*").alias("nb_rows"),
                F.min(id_col).alias("min_id"),
                F.max(id_col).alias("max_id"),
            )
            null_partition_cols = [
                F.lit(None).cast("int").alias(name) for name in YEAR_MONTH
            ]
            partition_cols = table.partition_by or null_partition_cols
            return counts.select(*partition_cols, "nb_rows", "min_id", "max_id")

        return union_labelled(
            "table_name", {table.name: count_rows(table) for table in self.tables}
        )

    def files(self) -> DataFrame:
        """List each data file with its table, ``partition`` folder and size, without reading it."""

        def list_table_files(table: ExternalTable) -> DataFrame:
            depth = len(table.partition_by)
            folders = F.slice(F.split("path", "/"), -1 - depth, depth)
            partition = F.nullif(F.array_join(folders, "/"), F.lit("")).alias(
                "partition"
            )
            return list_files(self.spark, table.location).select(
                partition, "path", "bytes"
            )

        return union_labelled(
            "table_name", {table.name: list_table_files(table) for table in self.tables}
        )

    def _write_each(self, shop: Shop, write_fn: Callable) -> list:
        dfs = shop._replace(
            orders=shop.orders.withColumns(year_and_month("order_date"))
        )
        writes = (
            partial(write_fn, df, table.location, partition_by=table.partition_by)
            for df, table in zip(dfs, self.tables)
        )
        return run_concurrently(self.spark, *writes)


def load_lake(
    shop: Shop, root: str, schema_name: str, year: int = REPORT_YEAR
) -> dict[str, DataFrame]:
    """Write and register ``shop``, then build, write and return all reports from the stored tables.

    Table folders are content-addressed and only become visible once complete, so reloading the
    same data is a no-op. Changed data is written to a new folder and the table is repointed
    without being dropped. Cleanup of the old folder is left to the storage retention policy.
    """
    spark = shop.orders.sparkSession
    lake = ShopLake(spark, root, schema_name).with_editions_of(shop)
    lake.register()
    by_product, by_customer, by_month = reports.preaggregate_orders(lake.read())
    report_builders = {
        "overview": partial(reports.build_overview, by_product, by_customer, by_month),
        "row_counts": lake.row_counts,
        "top_countries": partial(reports.top_countries, by_customer),
        "top_categories": partial(reports.top_categories, by_product),
        "monthly_sales": partial(reports.monthly_sales, by_month.orders, year),
        "top_customers": partial(reports.top_spenders, by_customer),
    }

    def publish_report(name: str) -> DataFrame:
        return store_parquet_if_absent(
            report_builders[name](),
            f"{root}/reports/{year}-{'-'.join(lake.editions)}/{name}",
        )

    published = run_concurrently(
        spark, *(partial(publish_report, name) for name in report_builders)
    )
    log.info(
        "schema %s now serves %s, with reports %s",
        schema_name,
        lake.folder,
        list(report_builders),
    )
    return dict(zip(report_builders, published))


def correct_orders(corrected_orders: DataFrame, path: str) -> DataFrame:
    """Overwrite only the monthly partitions at ``path`` that are present in ``corrected_orders``.

    Return control totals for every month in the updated table.
    """
    overwrite_partitions(
        corrected_orders.withColumns(year_and_month("order_date")), path, YEAR_MONTH
    )
    stored_orders = corrected_orders.sparkSession.read.schema(
        STORED_ORDERS_SCHEMA
    ).parquet(path)
    monthly_totals = stored_orders.groupBy(*YEAR_MONTH).agg(
        F.count("*").alias("nb_rows"),
        F.count_if(is_cancelled()).alias("nb_cancelled"),
        F.sum(to_cents("total_amount")).alias("cents"),
    )
    return monthly_totals.withColumn("amount", from_cents("cents")).drop("cents")
