"""Replay tables from ``data_dir`` through each streaming job in chunks and return its output."""

from pyspark.sql import DataFrame, SparkSession

from lakeward.functions.dates import YEAR_MONTH
from lakeward.plans.shop.reports import sales_metric_columns
from lakeward.plans.star.keys import to_business_keys, with_old_pk
from lakeward.plans.star.model import FACTS
from lakeward.plans.star.queries import copy_warehouse
from lakeward.plans.transactions.incremental import TransactionLedger
from lakeward.sources import datasets
from lakeward.sources.versioned import VersionedTable
from lakeward.streaming import jobs
from lakeward.streaming.replay import (
    assign_unordered_chunks,
    assign_ordered_chunks,
    replay,
)
from lakeward.workspace import create_scratch_folder


def stream_transactions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transactions in delivery date order and return the deduplicated table."""
    return _stream_into_ledger(spark, data_dir, with_totals=False).transactions.read()


def stream_transactions_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly euro totals and exact user counts, updated for late-arriving rows."""
    return _stream_into_ledger(spark, data_dir, with_totals=True).monthly.read()


def stream_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read and rejected per delivery date from a transaction stream."""
    raw_df = datasets.TRANSACTIONS.read(spark, data_dir)
    table = _create_scratch_table(spark, "ingest-metrics")
    replay(
        raw_df,
        assign_unordered_chunks(raw_df),
        lambda stream: jobs.track_ingest_metrics(stream, table),
    )
    return table.read()


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and average basket value per category from an order stream."""
    orders = datasets.ORDERS.read(spark, data_dir)
    table = _create_scratch_table(spark, "category-sales")
    products = datasets.PRODUCTS.read(spark, data_dir)
    replay(
        orders,
        assign_unordered_chunks(orders),
        lambda stream: jobs.track_sales(stream, products, table),
    )
    return table.read().select(
        *YEAR_MONTH, "category", *sales_metric_columns("revenu_total")
    )


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the extract into the star schema and return the facts with their business keys."""
    extract = datasets.STAR_EXTRACT.read(spark, data_dir)
    warehouse = copy_warehouse(spark, data_dir)
    replay(
        extract,
        assign_ordered_chunks(extract, "row_seq"),
        lambda stream: jobs.load_star(stream, warehouse),
    )
    star = warehouse.read()
    facts = with_old_pk(star[FACTS], warehouse.tables[FACTS].read(0))
    return to_business_keys(facts, star).drop("pk")


def stream_zone_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order updates and return the latest state, area and region of each zone."""
    zones = datasets.ZONES.read(spark, data_dir)
    table = _create_scratch_table(spark, "zone-states")
    regions = datasets.REGIONS.read(spark, data_dir)
    replay(
        zones,
        assign_unordered_chunks(zones),
        lambda stream: jobs.upsert_zones(stream, regions, table),
    )
    return table.read()


def stream_points_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streamed readings in France per region."""
    points = datasets.POINTS.read(spark, data_dir)
    table = _create_scratch_table(spark, "region-counts")
    regions = datasets.REGIONS.read(spark, data_dir)
    replay(
        points,
        assign_unordered_chunks(points),
        lambda stream: jobs.count_points(stream, regions, table),
    )
    return table.read()


def _stream_into_ledger(
    spark: SparkSession, data_dir: str, with_totals: bool
) -> TransactionLedger:
    raw_df = datasets.TRANSACTIONS.read(spark, data_dir)
    ledger = TransactionLedger(spark, create_scratch_folder(spark, "ledger"))
    chunk_id = assign_ordered_chunks(raw_df, "unix_date(file_date)")
    replay(
        raw_df,
        chunk_id,
        lambda stream: jobs.clean_transactions(stream, ledger, with_totals),
    )
    return ledger


def _create_scratch_table(spark: SparkSession, purpose: str) -> VersionedTable:
    return VersionedTable(spark, create_scratch_folder(spark, purpose))
