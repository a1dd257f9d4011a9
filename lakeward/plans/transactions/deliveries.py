"""Control totals, arrival delays and closed-month reconciliation for raw deliveries."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.operators.sizing import is_small_input
from lakeward.plans.transactions.cleaning import MONTHLY_KEYS
from lakeward.workspace import materialize

# Maps a delivery date to the start date of its period.
Period = Callable[[Column], Column]


def by_month(day: Column) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(day, "month")


def by_half_month(day: Column) -> Column:
    """Return the start of the half-month: the 1st for days 1 to 15, otherwise the 16th."""
    return F.date_add(by_month(day), F.when(F.day(day) > 15, 15).otherwise(0))


def list_delivery_periods(raw: DataFrame, period: Period) -> list[tuple[date, date]]:
    """Return the first and last delivery date of each non-empty period, oldest first."""
    day = F.col("file_date")
    date_ranges = raw.groupBy(period(day)).agg(F.min(day), F.max(day))
    return sorted((first, last) for _, first, last in date_ranges.collect())


def split_by_period(raw: DataFrame, period: Period) -> list[DataFrame]:
    """Return one DataFrame per period, oldest first.

    Large inputs are materialized once, partitioned by period.
    """
    periods = list_delivery_periods(raw, period)
    with_period = raw.withColumn("period", period(F.col("file_date")))
    if not is_small_input(raw):
        with_period = materialize(with_period, "periods", ["period"])
    return [
        with_period.filter(with_period.period == period(F.lit(day))).drop("period")
        for day, _ in periods
    ]


def daily_control_totals(raw: DataFrame) -> DataFrame:
    """Compute control totals per delivery date, for reconciling copies of the same deliveries."""
    return raw.groupBy("file_date").agg(
        F.count("*").alias("nb_rows"),
        F.count_distinct("transaction_id").alias("nb_ids"),
        F.count_if(F.isnull("event_date")).alias("nb_undated"),
        F.count_distinct("country").alias("nb_countries"),
        F.sum("amount_usd").alias("total_usd"),
        F.max("event_date").alias("last_event"),
    )


def daily_delays(raw: DataFrame) -> DataFrame:
    """Compute late, early and undated row counts and the maximum delay per delivery date."""
    delay = F.datediff("file_date", F.col("event_date").cast("date"))
    return raw.groupBy("file_date").agg(
        F.count("*").alias("nb_rows"),
        F.count_if(delay.isNull()).alias("nb_undated"),
        F.count_if(delay > 0).alias("nb_late"),
        F.count_if(delay < 0).alias("nb_early"),
        F.max(delay).alias("max_delay_days"),
    )


def reconcile_closed_months(transactions: DataFrame) -> DataFrame:
    """Compare month-end and final totals where clean transactions arrived after month end."""
    is_late = F.col("file_date") > F.last_day("event_date")
    # Pre-aggregate by user to compute both distinct counts without doubling the rows.
    per_user = transactions.groupBy(*MONTHLY_KEYS, "user_id").agg(
        F.count_if(is_late).alias("nb_late"),
        F.bool_or(~is_late).alias("seen_in_time"),
        F.sum(F.when(~is_late, F.col("amount_eur"))).alias("closed_eur"),
        F.sum("amount_eur").alias("final_eur"),
    )
    totals = per_user.groupBy(*MONTHLY_KEYS).agg(
        F.sum("nb_late").alias("nb_late"),
        F.sum("closed_eur").alias("closed_eur"),
        F.sum("final_eur").alias("final_eur"),
        F.count_if(F.col("seen_in_time") & F.isnotnull("user_id")).alias(
            "closed_users"
        ),
        F.count("user_id").alias("final_users"),
    )
    return totals.filter(F.col("nb_late") > 0)
