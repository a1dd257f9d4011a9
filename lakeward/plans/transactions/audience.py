"""Approximate distinct user counts from HLL sketches, which can be merged, unlike exact counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.expressions import sum_or_zero
from lakeward.functions.sketches import estimate_distinct_count, distinct_sketch
from lakeward.plans.transactions.cleaning import MONTHLY_KEYS


def build_monthly_summaries(transactions: DataFrame) -> DataFrame:
    """Aggregate by month and country: exact count, EUR total and bounded-size ``users`` sketch."""
    return transactions.groupBy(*MONTHLY_KEYS).agg(
        F.count("*").alias("nb_transactions"),
        F.sum("amount_eur").alias("total_eur"),
        distinct_sketch("user_id").alias("users"),
    )


def estimate_users(summaries: DataFrame) -> DataFrame:
    """Replace the sketch from ``build_monthly_summaries`` with its distinct count estimate."""
    return summaries.withColumn("approx_users", F.hll_sketch_estimate("users")).drop(
        "users"
    )


def roll_up_users(summaries: DataFrame) -> DataFrame:
    """Roll up summaries to transaction and estimated user counts by month, year and country.

    The grand total ('all') uses a global aggregation because, unlike a grouping set, it returns
    a row even for empty input.
    """
    aggregations = (
        sum_or_zero("nb_transactions").alias("nb_transactions"),
        estimate_distinct_count("users").alias("approx_users"),
    )
    grain = (
        F.when(F.grouping("month") == 0, "month")
        .when(F.grouping("year") == 0, "year")
        .otherwise("country")
    )
    groups = summaries.groupingSets(
        [["year", "month"], ["year"], ["country"]], *MONTHLY_KEYS
    )
    grand_total = summaries.agg(F.lit("all").alias("grain"), *aggregations)
    return (
        groups.agg(grain.alias("grain"), *aggregations)
        .unionByName(grand_total, allowMissingColumns=True)
        .select("grain", *MONTHLY_KEYS, "nb_transactions", "approx_users")
    )
