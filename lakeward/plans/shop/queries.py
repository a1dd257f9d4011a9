"""Shop reports and jobs, run on the input tables in ``data_dir``."""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeward.operators.stacking import union_labelled
from lakeward.parallel import run_concurrently
from lakeward.plans.shop import cancellation, reports
from lakeward.plans.shop.audit import audit_orders
from lakeward.plans.shop.forecast import forecast_category_revenue
from lakeward.plans.shop.lake import REPORT_YEAR, ShopLake, load_lake
from lakeward.plans.shop.synthetic import generate_shop
from lakeward.plans.shop.tables import read_shop
from lakeward.sources.datasets import CUSTOMERS, ORDERS
from lakeward.sources.files import read_files, write_quoted_csv
from lakeward.sources.inventory import get_partition_stats
from lakeward.workspace import materialize, create_scratch_folder

log = logging.getLogger(__name__)

TRAINING_CUTOFF = date(2024, 7, 1)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, revenue and average value of completed orders per product category."""
    return reports.category_revenue(read_shop(spark, data_dir))


def cancellation_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of orders cancelled in each country with more than ten orders."""
    return reports.cancellation_rates(read_shop(spark, data_dir))


def top_countries_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by revenue from completed orders."""
    return reports.top_countries(read_shop(spark, data_dir))


def top_categories_not_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by revenue, excluding cancelled orders."""
    return reports.top_categories(read_shop(spark, data_dir))


def top_categories_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by revenue from completed orders."""
    return reports.top_categories(read_shop(spark, data_dir), completed_only=True)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by total spend on completed orders."""
    return reports.top_spenders(read_shop(spark, data_dir))


def monthly_sales_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales from completed orders for the report year."""
    return reports.monthly_sales(ORDERS.read(spark, data_dir), REPORT_YEAR)


def cumulative_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue from completed orders and its running total."""
    return reports.running_sales(ORDERS.read(spark, data_dir)).drop("nb_commandes")


def approx_order_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate order value percentiles per category, without sorting the orders."""
    return reports.basket_percentiles(read_shop(spark, data_dir))


def orders_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with missing values, foreign key violations or invalid values."""
    return audit_orders(read_shop(spark, data_dir))


def shop_input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input's row count and distribution across partitions, to detect data skew."""
    tables = read_shop(spark, data_dir)._asdict()
    return union_labelled(
        "table_name", {name: get_partition_stats(df) for name, df in tables.items()}
    )


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's revenue for the three months after the last completed order."""
    return forecast_category_revenue(read_shop(spark, data_dir))


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a cancellation model on orders before the cutoff, then score later orders."""
    model_path = f"{create_scratch_folder(spark, 'cancellation')}/model"
    scored = cancellation.train_and_score(
        read_shop(spark, data_dir), TRAINING_CUTOFF, model_path
    )
    log.info(
        "cancellation model on the later orders: %s", cancellation.evaluate(scored)
    )
    return scored


def lake_load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and register a new lake, write its reports and return the overview report."""
    root = create_scratch_folder(spark, "lake")
    return load_lake(read_shop(spark, data_dir), root, _new_schema_name())["overview"]


def lake_register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a new lake, relocate it and return the row counts of the relocated tables."""
    lake = ShopLake(spark, create_scratch_folder(spark, "lake"), _new_schema_name())
    lake.store(read_shop(spark, data_dir))
    lake.register()
    return lake.relocate(create_scratch_folder(spark, "moved-lake")).row_counts()


def lake_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new lake and list its data files without opening them."""
    lake = ShopLake(spark, create_scratch_folder(spark, "lake"))
    lake.store(read_shop(spark, data_dir))
    return lake.files()


def generate_shop_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a synthetic shop dataset with the input's row counts and return its orders."""
    row_counts = run_concurrently(
        spark, *(table.count for table in read_shop(spark, data_dir))
    )
    lake = ShopLake(spark, create_scratch_folder(spark, "synthetic-lake"))
    lake.store(generate_shop(spark, *row_counts))
    return lake.read_folders().orders


def csv_ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export customers to CSV and load them back into a typed table, preserving all values."""
    path = f"{create_scratch_folder(spark, 'csv')}/customers"
    write_quoted_csv(CUSTOMERS.read(spark, data_dir), path)
    return materialize(read_files(spark, path, "csv", CUSTOMERS.schema), "customers")


def _new_schema_name() -> str:
    return f"shop_{uuid.uuid4().hex}"
