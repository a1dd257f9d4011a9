"""Transaction reports and jobs over the input tables in ``data_dir``."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.dates import YEAR_MONTH, year_and_month
from lakeward.operators.sizing import repartition_if_small
from lakeward.operators.stacking import union_labelled
from lakeward.parallel import run_concurrently
from lakeward.plans.transactions import audience, deliveries
from lakeward.plans.transactions.cleaning import (
    clean_transactions,
    get_or_create_monthly_table,
    monthly_totals,
)
from lakeward.plans.transactions.etl import (
    MonthlyLoadConfig,
    load_monthly_totals,
    load_with_counters,
)
from lakeward.sources import files
from lakeward.sources.datasets import TRANSACTIONS
from lakeward.sources.inventory import summarize_files
from lakeward.sources.versioned import VersionedTable, get_latest_commits
from lakeward.workspace import materialize, create_scratch_folder

log = logging.getLogger(__name__)

LOADED_MONTH = "date=2024-01-*"


def land_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Export the raw table partitioned by delivery date and return the root path."""
    root = create_scratch_folder(spark, "raw")
    files.write_date_partitions(TRANSACTIONS.read(spark, data_dir), root)
    return root


def transactions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated transactions, deduplicated, with their year, month and EUR amount."""
    return clean_transactions(TRANSACTIONS.read(spark, data_dir))


def transactions_monthly_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one month of date partitions into a new monthly table and return its rows."""
    config = MonthlyLoadConfig(
        land_deliveries(spark, data_dir),
        create_scratch_folder(spark, "monthly"),
        LOADED_MONTH,
    )
    return load_monthly_totals(spark, config).read()


def transactions_etl_metered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every date partition into a new monthly table and return the run's counters."""
    config = MonthlyLoadConfig(
        land_deliveries(spark, data_dir), create_scratch_folder(spark, "monthly")
    )
    return load_with_counters(spark, config)


def append_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the totals of each delivery month to a table, preserving the output of every run."""
    table = get_or_create_monthly_table(spark, create_scratch_folder(spark, "monthly"))
    raw = TRANSACTIONS.read(spark, data_dir)
    # The final, empty batch represents the following month, which has no deliveries yet.
    batches = [
        *deliveries.split_by_period(raw, deliveries.by_month),
        raw.filter(F.lit(False)),
    ]
    appended_counts = table.append_each(
        [monthly_totals(clean_transactions(batch)) for batch in batches]
    )
    log.info("monthly totals appended by each run: %s", appended_counts)
    return table.read()


def monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile totals for the months and countries that received data after month-end close."""
    return deliveries.reconcile_closed_months(transactions_clean(spark, data_dir))


def approx_monthly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals with estimated users, avoiding an exact distinct count's shuffle."""
    return audience.estimate_users(
        audience.build_monthly_summaries(transactions_clean(spark, data_dir))
    )


def approx_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly user summaries and estimate users per month, year, country and overall."""
    summaries = audience.build_monthly_summaries(transactions_clean(spark, data_dir))
    return audience.roll_up_users(materialize(summaries, "user-summaries"))


def read_dated_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per partition, taking the delivery date from the folder name."""
    root = land_deliveries(spark, data_dir)
    folders = files.list_date_partitions(spark, root)
    return deliveries.daily_delays(
        files.read_folders(spark, root, folders, TRANSACTIONS.schema)
    )


def raw_formats_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw data through each format with schema inference; return control totals."""
    raw = repartition_if_small(TRANSACTIONS.read(spark, data_dir))
    root = create_scratch_folder(spark, "formats")

    def round_trip(file_format: str) -> DataFrame:
        path = f"{root}/{file_format}"
        files.write_files(raw, path, file_format)
        reloaded = files.read_with_schema_check(
            spark, path, file_format, TRANSACTIONS.schema
        )
        return deliveries.daily_control_totals(reloaded)

    control_totals = run_concurrently(
        spark, *(partial(round_trip, name) for name in files.FORMATS)
    )
    return union_labelled("file_format", dict(zip(files.FORMATS, control_totals)))


def table_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the deliveries in half-month batches and list the table's last five commits."""
    table = VersionedTable(
        spark, create_scratch_folder(spark, "raw")
    ).create_if_missing(TRANSACTIONS.schema)
    raw = TRANSACTIONS.read(spark, data_dir)
    table.append_each(deliveries.split_by_period(raw, deliveries.by_half_month))
    return get_latest_commits(table)


def table_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deliveries partitioned by event month and count rows, files and bytes per partition."""
    with_month = TRANSACTIONS.read(spark, data_dir).withColumns(
        year_and_month("event_date")
    )
    return summarize_files(
        materialize(with_month, "by-event-month", YEAR_MONTH), YEAR_MONTH
    )
