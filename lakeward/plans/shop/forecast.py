"""Revenue forecasts based on linear trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.money import is_finite
from lakeward.plans.shop.reports import completed_orders_with_month
from lakeward.plans.shop.tables import Shop
from lakeward.workspace import materialize_measured


def forecast_category_revenue(shop: Shop, months_ahead: int = 3) -> DataFrame:
    """Fit a least-squares trend to each category's monthly revenue and extrapolate it.

    All categories use the same date range, from the first to the last month with a completed order.
    Months without sales count as 0. They contribute nothing to the two sums used in the fit, so
    no gap filling is needed.
    """
    monthly, month_range = materialize_measured(
        _monthly_revenue(shop),
        "monthly-revenue",
        first=F.zeroifnull(F.min("month_no")),
        last=F.zeroifnull(F.max("month_no")),
    )
    first_month = month_range["first"]
    last_month = month_range["last"]
    num_months = last_month - first_month + 1
    t_mean = (num_months - 1) / 2
    sum_of_squares = num_months * (num_months**2 - 1) / 12

    month_no = F.col("month_no")
    t = month_no - first_month
    slope = (
        F.sum((t - t_mean) * F.col("revenue")) / sum_of_squares
        if sum_of_squares
        else F.lit(0.0)
    )
    coefficients = monthly.groupBy("category").agg(
        (F.sum("revenue") / num_months - slope * t_mean).alias("intercept"),
        slope.alias("slope"),
    )
    forecast_months = F.sequence(
        F.lit(last_month + 1), F.lit(last_month + months_ahead), F.lit(1)
    )
    return coefficients.withColumn("month_no", F.explode(forecast_months)).select(
        "category",
        F.floor(month_no / 12).cast("int").alias("year"),
        (month_no % 12 + 1).alias("month"),
        "intercept",
        "slope",
        (F.col("intercept") + F.col("slope") * t).alias("forecast"),
    )


def _monthly_revenue(shop: Shop) -> DataFrame:
    amount = F.when(is_finite("total_amount"), F.col("total_amount")).otherwise(0.0)
    return (
        completed_orders_with_month(shop.orders)
        .groupBy(
            "product_id", (12 * F.col("year") + F.col("month") - 1).alias("month_no")
        )
        .agg(F.sum(amount).alias("revenue"))
        .join(shop.products, "product_id")
        .groupBy("category", "month_no")
        .agg(F.sum("revenue").alias("revenue"))
    )
