"""Monthly ETL job: read raw date partitions and upsert the monthly totals."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.expressions import sum_or_zero
from lakeward.functions.money import percentage
from lakeward.operators.merge import merge_into
from lakeward.parallel import run_concurrently
from lakeward.plans.transactions.cleaning import (
    EUR_PER_USD,
    MONTHLY_UPSERT,
    clean_transactions,
    get_or_create_monthly_table,
    monthly_totals,
)
from lakeward.sources.datasets import TRANSACTIONS
from lakeward.sources.files import list_date_partitions, read_folders
from lakeward.sources.inventory import summarize_files
from lakeward.sources.versioned import VersionedTable, get_latest_commits
from lakeward.workspace import materialize_measured

log = logging.getLogger(__name__)

COUNTERS = (
    "rows_read",
    "rows_rejected",
    "pct_rejected",
    "rows_kept",
    "rows_written",
    "total_eur",
    "files_opened",
)


@dataclass(frozen=True)
class MonthlyLoadConfig:
    """Settings for loading partitions under ``raw_root`` into the monthly table at ``target``."""

    raw_root: str
    target: str
    pattern: str = "date=*"
    file_format: str = "parquet"
    rate: float = EUR_PER_USD
    multi_line: bool = True


def load_monthly_totals(
    spark: SparkSession, config: MonthlyLoadConfig
) -> VersionedTable:
    """Upsert the totals of the selected partitions in one commit. The load is idempotent."""
    totals = monthly_totals(clean_transactions(_read_raw(spark, config), config.rate))
    return _upsert(totals, config)


def load_with_counters(spark: SparkSession, config: MonthlyLoadConfig) -> DataFrame:
    """Run the load, log the state of the table and return one row of counters.

    The counters are aggregated from the data, so task retries cannot inflate them.
    """
    raw = _read_raw(spark, config)
    (totals, output_counts), input_counts = run_concurrently(
        spark,
        lambda: materialize_measured(
            monthly_totals(clean_transactions(raw, config.rate)),
            "monthly-totals",
            rows_kept=sum_or_zero("nb_transactions"),
            rows_written=F.count("*"),
        ),
        lambda: _count_input_rows(raw),
    )
    table = _upsert(totals, config)
    file_stats, commits = run_concurrently(
        spark,
        lambda: summarize_files(table.read()).first(),
        lambda: get_latest_commits(table).collect(),
    )
    log.info("%s holds %s; last commits: %s", table.path, file_stats, commits)
    counts = {
        name: F.lit(count).cast("bigint")
        for name, count in (input_counts | output_counts).items()
    }
    return (
        table.read()
        .agg(F.sum("total_eur").alias("total_eur"))
        .withColumns(counts)
        .withColumn("pct_rejected", percentage("rows_rejected", "rows_read"))
        .select(*COUNTERS)
    )


def _count_input_rows(raw: DataFrame) -> dict[str, int]:
    per_file = raw.groupBy("_metadata.file_path").agg(
        F.count("event_date").alias("dated"),
        F.count_if(F.isnull("event_date")).alias("undated"),
    )
    totals = per_file.agg(
        sum_or_zero("dated").alias("rows_read"),
        sum_or_zero("undated").alias("rows_rejected"),
        F.count("*").alias("files_opened"),
    )
    return totals.first().asDict()


def _read_raw(spark: SparkSession, config: MonthlyLoadConfig) -> DataFrame:
    folders = list_date_partitions(spark, config.raw_root, config.pattern)
    log.info("%d folders of %s match %s", len(folders), config.raw_root, config.pattern)
    return read_folders(
        spark,
        config.raw_root,
        folders,
        TRANSACTIONS.schema,
        config.file_format,
        config.multi_line,
    )


def _upsert(totals: DataFrame, config: MonthlyLoadConfig) -> VersionedTable:
    table = get_or_create_monthly_table(totals.sparkSession, config.target)
    merge = merge_into(table, totals, MONTHLY_UPSERT)
    log.info("upserted %s: %s", table.path, merge.stats)
    return table
