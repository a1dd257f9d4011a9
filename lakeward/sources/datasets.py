"""Input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Dataset:
    """A Parquet file or folder named ``<name>.parquet`` inside a data folder."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


CUSTOMERS = Dataset(
    "shop_customers",
    "customer_id bigint, first_name string, last_name string, email string, country string, "
    "city string, created_at timestamp_ntz",
)
PRODUCTS = Dataset(
    "shop_products",
    "product_id bigint, name string, category string, price double, stock int",
)
ORDERS = Dataset(
    "shop_orders",
    "order_id bigint, customer_id bigint, product_id bigint, quantity int, unit_price double, "
    "total_amount double, status string, order_date timestamp_ntz",
)
TRANSACTIONS = Dataset(
    "raw_transactions",
    "transaction_id bigint, event_date timestamp_ntz, amount_usd double, country string, "
    "user_id bigint, file_date date",
)
STAR_EXTRACT = Dataset(
    "star_source",
    "row_seq bigint, batch_no int, source11 string, source12 string, source21 string, "
    "source22 string, source23 string, source31 string, source32 string, source33 string, "
    "source41 string, source42 string",
)
ZONES = Dataset(
    "source_geo",
    "row_seq bigint, batch_no int, code_zone string, nom_zone string, type_zone string, "
    "population bigint, geom_wkt string",
)
REGIONS = Dataset(
    "geo_regions",
    "ordinal bigint, nom_region string, code_region string, geom_wkt string",
)
POINTS = Dataset(
    "geo_points", "id bigint, val1 string, longitude double, latitude double"
)
