"""Streaming jobs. Each applies the logic of its batch counterpart to every micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakeward.functions.dates import YEAR_MONTH
from lakeward.functions.money import CENTS_TYPE, percentage
from lakeward.operators.merge import MergeRule, merge_into
from lakeward.operators.sizing import repartition_if_small
from lakeward.plans.points.placing import count_per_region
from lakeward.plans.points.projecting import located
from lakeward.plans.shop.reports import (
    SALES_SUMS,
    completed_orders_with_month,
    aggregate_sales_by_dimension,
)
from lakeward.plans.star.load import StarWarehouse
from lakeward.plans.transactions.incremental import TransactionLedger
from lakeward.plans.zones.measures import with_size
from lakeward.plans.zones.reading import (
    quarantine_unusable,
    standardise_deliveries,
    with_projected_shape,
    get_zone_quarantine,
)
from lakeward.plans.zones.regions import index_regions, with_region
from lakeward.plans.zones.settings import DEFAULTS, ZoneSettings
from lakeward.sources.versioned import Progress, VersionedTable
from lakeward.streaming.sinks import (
    accumulate_totals,
    for_each_batch,
    upsert_aggregates,
)

INGEST_SCHEMA = (
    "file_date date, rows_read bigint, rows_rejected bigint, pct_rejected double, "
    "last_event timestamp_ntz"
)
SALES_SCHEMA = (
    "year int, month int, category string, nb_commandes bigint, nb_amounts bigint, "
    f"cents {CENTS_TYPE}"
)
ZONE_STATE_SCHEMA = (
    "code_zone string, row_seq bigint, nom_zone string, population bigint, aire_m2 double, "
    "code_region string"
)
REGION_COUNT_SCHEMA = "ordinal bigint, code_region string, nb_points bigint"


def clean_transactions(
    raw_df: DataFrame, ledger: TransactionLedger, refresh_totals: bool = True
) -> DataStreamWriter:
    """Append new transactions to the ledger and optionally refresh the monthly totals.

    IDs are deduplicated against the ledger itself, so duplicates are detected even months later.
    """

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        ledger.add(batch_df, progress)
        if refresh_totals:
            ledger.refresh_totals()

    return for_each_batch(raw_df, ledger.root, process_batch)


def track_ingest_metrics(raw_df: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Track row counts with and without an event date, and the latest event, per ``file_date``."""
    counts_df = raw_df.groupBy("file_date").agg(
        F.count("event_date").alias("rows_read"),
        F.count_if(F.isnull("event_date")).alias("rows_rejected"),
        F.max("event_date").alias("last_event"),
    )
    metrics_df = counts_df.withColumn(
        "pct_rejected", percentage("rows_rejected", "rows_read")
    )
    return upsert_aggregates(
        metrics_df, table.create_if_missing(INGEST_SCHEMA), "file_date"
    )


def track_sales(
    orders: DataFrame, products: DataFrame, table: VersionedTable
) -> DataStreamWriter:
    """Maintain counts and revenue in cents for completed orders, per month and category."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return aggregate_sales_by_dimension(
            completed_orders_with_month(batch_df),
            products,
            "product_id",
            "category",
            *YEAR_MONTH,
        )

    pruned_orders = orders.select("product_id", "total_amount", "status", "order_date")
    table.create_if_missing(SALES_SCHEMA)
    return accumulate_totals(
        pruned_orders, aggregate_batch, table, (*YEAR_MONTH, "category"), SALES_SUMS
    )


def load_star(extract: DataFrame, warehouse: StarWarehouse) -> DataStreamWriter:
    """Merge extract rows into the star schema. Rows must arrive in ``row_seq`` order."""
    return for_each_batch(extract, warehouse.root, warehouse.load)


def upsert_zones(
    deliveries: DataFrame,
    regions: DataFrame,
    table: VersionedTable,
    settings: ZoneSettings = DEFAULTS,
) -> DataStreamWriter:
    """Upsert the usable row with the highest ``row_seq`` per zone. Rows may arrive out of order."""
    state_schema = table.create_if_missing(ZONE_STATE_SCHEMA).read().schema
    quarantine = get_zone_quarantine(table.spark, f"{table.path}/quarantine")
    region_index = index_regions(regions, settings)
    rule = MergeRule(
        ("code_zone",), "incoming.row_seq > stored.row_seq", latest_by="row_seq"
    )

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        zones = with_projected_shape(
            quarantine_unusable(standardise_deliveries(batch_df, settings), quarantine),
            settings,
        )
        merge_into(
            table,
            with_size(with_region(zones, region_index)).to(state_schema),
            rule,
            progress,
        )

    return for_each_batch(deliveries, table.path, process_batch)


def count_points(
    points: DataFrame,
    regions: DataFrame,
    table: VersionedTable,
    settings: ZoneSettings = DEFAULTS,
) -> DataStreamWriter:
    """Maintain running counts of the points in each region and of those outside all regions."""
    region_index = index_regions(regions, settings)
    return accumulate_totals(
        located(points, settings).select("x", "y"),
        lambda batch_df: count_per_region(repartition_if_small(batch_df), region_index),
        table.create_if_missing(REGION_COUNT_SCHEMA),
        ("ordinal",),
        ("nb_points",),
    )
