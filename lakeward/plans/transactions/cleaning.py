"""Clean and deduplicate raw transactions, and aggregate them into monthly totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.dates import YEAR_MONTH, year_and_month
from lakeward.operators.dedup import keep_first
from lakeward.operators.merge import MergeRule
from lakeward.sources.datasets import TRANSACTIONS
from lakeward.sources.versioned import VersionedTable

EUR_PER_USD = 0.92

# Keep a resent transaction's earliest delivery; the other columns are deterministic tie-breakers.
DEDUP_ORDER_COLUMNS = ("file_date", "event_date", "amount_usd", "country", "user_id")
CLEAN_SCHEMA = f"{TRANSACTIONS.schema}, year int, month int, amount_eur double"

MONTHLY_KEYS = (*YEAR_MONTH, "country")
MONTHLY_SCHEMA = (
    "year int, month int, country string, total_eur double, unique_users bigint"
)
MONTHLY_UPSERT = MergeRule(MONTHLY_KEYS, match_nulls=True)


def clean_transactions(raw: DataFrame, rate: float = EUR_PER_USD) -> DataFrame:
    """Drop undated rows, deduplicate by ID (nulls match) and add year, month and EUR amount."""
    deduped = keep_first(
        raw.filter(F.isnotnull("event_date")), ["transaction_id"], DEDUP_ORDER_COLUMNS
    )
    return deduped.withColumns(
        {**year_and_month("event_date"), "amount_eur": deduped.amount_usd * rate}
    )


def monthly_totals(transactions: DataFrame) -> DataFrame:
    """Compute EUR total, distinct users and clean transaction count per event month and country."""
    return transactions.groupBy(*MONTHLY_KEYS).agg(
        F.sum("amount_eur").alias("total_eur"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count("*").alias("nb_transactions"),
    )


def get_or_create_monthly_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open or create the monthly totals table at ``path``, partitioned by year and month."""
    return VersionedTable(spark, path).create_if_missing(MONTHLY_SCHEMA, YEAR_MONTH)
