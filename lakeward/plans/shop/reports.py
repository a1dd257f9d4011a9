"""Sales KPI reports.

Orders are pre-aggregated by product or customer before being joined to the dimension table. This
avoids join key skew, whether or not the dimension is small enough for Spark to broadcast.
Amounts are summed as integer cents; null and non-finite amounts are ignored.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.dates import YEAR_MONTH, start_of_day, year_and_month
from lakeward.functions.money import (
    to_cents,
    from_cents,
    is_finite,
    mean_from_cents,
    percentage,
)
from lakeward.operators.joins import lookup_join
from lakeward.operators.sizing import is_small_input
from lakeward.operators.stacking import union_labelled
from lakeward.parallel import run_concurrently
from lakeward.plans.shop.tables import Shop, is_cancelled, is_completed
from lakeward.workspace import materialize

SALES_SUMS = ("nb_commandes", "nb_amounts", "cents")
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def aggregate_sales(orders: DataFrame, *keys: str) -> DataFrame:
    """Aggregate orders into ``nb_commandes``, ``nb_amounts`` (valid amounts) and ``cents``.

    The result can replace the raw orders in any report that needs only the ``keys`` columns.
    """
    if "cents" in orders.columns:
        return orders.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in SALES_SUMS)
        )
    return (
        orders.select(*keys, to_cents("total_amount").alias("cents"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("nb_commandes"),
            F.count("cents").alias("nb_amounts"),
            F.sum("cents").alias("cents"),
        )
    )


def aggregate_sales_by_dimension(
    orders: DataFrame,
    dimension_df: DataFrame,
    join_key: str,
    label_col: str,
    *group_cols: str,
) -> DataFrame:
    """Aggregate sales by a dimension's ``label_col``, excluding orders with no matching key."""
    return aggregate_sales(
        aggregate_sales(orders, join_key, *group_cols).join(dimension_df, join_key),
        label_col,
        *group_cols,
    )


def sales_metric_columns(revenue_alias: str) -> list[Column]:
    """Return order count, revenue and average order value columns for aggregated sales."""
    return [
        F.col("nb_commandes"),
        from_cents("cents").alias(revenue_alias),
        mean_from_cents("cents", "nb_amounts").alias("panier_moyen"),
    ]


def completed_orders_with_month(orders: DataFrame) -> DataFrame:
    """Return completed orders with a non-null date, adding ``year`` and ``month`` if missing."""
    completed_df = orders.filter(is_completed() & F.isnotnull("order_date"))
    if set(YEAR_MONTH) <= set(orders.columns):
        return completed_df
    return completed_df.withColumns(year_and_month("order_date"))


def category_revenue(shop: Shop) -> DataFrame:
    """Return sales metrics for completed orders per category, highest revenue first."""
    completed_df = shop.orders.filter(is_completed())
    sales_df = aggregate_sales_by_dimension(
        completed_df, shop.products, "product_id", "category"
    )
    return _sort_by_measure(
        sales_df.select("category", *sales_metric_columns("revenu_total")),
        "revenu_total",
    )


def cancellation_rates(shop: Shop, order_threshold: int = 10) -> DataFrame:
    """Rank countries with over ``order_threshold`` orders by percent cancelled, highest first."""
    order_count = F.col("nb_commandes") if "cents" in shop.orders.columns else F.lit(1)
    customer_counts_df = shop.orders.groupBy("customer_id").agg(
        F.sum(order_count).alias("total"),
        F.sum(F.when(is_cancelled(), order_count).otherwise(0)).alias("annulations"),
    )
    rates_df = (
        customer_counts_df.join(shop.customers, "customer_id")
        .groupBy("country")
        .agg(F.sum("total").alias("total"), F.sum("annulations").alias("annulations"))
        .filter(F.col("total") > order_threshold)
        .withColumn("taux_annulation", percentage("annulations", "total"))
    )
    return _sort_by_measure(rates_df, "taux_annulation")


def top_countries(shop: Shop, count: int = 10) -> DataFrame:
    """Return the top customer countries by revenue from completed orders."""
    completed_df = shop.orders.filter(is_completed())
    sales_df = aggregate_sales_by_dimension(
        completed_df, shop.customers, "customer_id", "country"
    )
    return _sort_by_measure(
        sales_df.select("country", *sales_metric_columns("ca_total")), "ca_total"
    ).limit(count)


def top_categories(
    shop: Shop, completed_only: bool = False, count: int = 5
) -> DataFrame:
    """Return the top categories by revenue from non-cancelled (or only completed) orders."""
    filtered_df = shop.orders.filter(
        is_completed() if completed_only else ~is_cancelled()
    )
    sales_df = aggregate_sales_by_dimension(
        filtered_df, shop.products, "product_id", "category"
    )
    report_df = sales_df.select(
        "category",
        F.col("nb_commandes").alias("nb_ventes"),
        from_cents("cents").alias("revenu"),
    )
    return _sort_by_measure(report_df, "revenu").limit(count)


def top_spenders(shop: Shop, count: int = 5) -> DataFrame:
    """Return the top customers by spend on completed orders, grouped by ID rather than name."""
    spending_df = aggregate_sales(shop.orders.filter(is_completed()), "customer_id")
    report_df = spending_df.join(shop.customers, "customer_id").select(
        "customer_id",
        F.concat("first_name", F.lit(" "), "last_name").alias("client"),
        "country",
        "nb_commandes",
        from_cents("cents").alias("depenses_totales"),
    )
    return _sort_by_measure(report_df, "depenses_totales").limit(count)


def monthly_sales(orders: DataFrame, year: int) -> DataFrame:
    """Return monthly sales metrics for completed orders in ``year``, omitting empty months."""
    order_date = F.col("order_date")
    start, end = (start_of_day(f"{y:04d}-01-01") for y in (year, year + 1))
    # The date range skips row groups in unpartitioned files; `year` prunes lake partitions.
    in_year = (order_date >= start) & (order_date < end) & (F.col("year") == year)
    sales_df = aggregate_sales(
        completed_orders_with_month(orders).filter(in_year), *YEAR_MONTH
    )
    return sales_df.select(*YEAR_MONTH, *sales_metric_columns("ca")).orderBy(
        *YEAR_MONTH
    )


def running_sales(orders: DataFrame) -> DataFrame:
    """Return completed order count, revenue and cumulative revenue per month.

    The window is unpartitioned, but its input has only one row per calendar month.
    """
    cumulative_window = Window.orderBy(*YEAR_MONTH).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        aggregate_sales(completed_orders_with_month(orders), *YEAR_MONTH)
        .withColumn("cents_so_far", F.sum("cents").over(cumulative_window))
        .select(
            *YEAR_MONTH,
            "nb_commandes",
            from_cents("cents").alias("ca_mensuel"),
            from_cents("cents_so_far").alias("ca_cumule"),
        )
    )


def basket_percentiles(shop: Shop, accuracy: int = 2000) -> DataFrame:
    """Return approximate p50, p90 and p99 of completed order values per category.

    Each is an actual amount from the category, with a relative rank error of about 1 / ``accuracy``.
    """
    completed_df = shop.orders.filter(is_completed() & is_finite("total_amount"))
    categories_df = shop.products.select("product_id", "category")
    estimates = F.percentile_approx(
        "total_amount", list(PERCENTILES.values()), accuracy
    )
    return (
        lookup_join(
            completed_df.select("product_id", "total_amount"),
            categories_df,
            ["product_id"],
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("nb_commandes"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def preaggregate_orders(shop: Shop) -> list[Shop]:
    """Return three shops with orders aggregated by status and by product, customer or month.

    Any number of reports then needs only three scans of the orders. Small inputs are returned as is.
    """
    if is_small_input(shop.orders):
        return [shop] * 3
    month = F.trunc("order_date", "month").cast("timestamp_ntz")
    orders = shop.orders.withColumn("order_date", month)
    aggregates = (
        aggregate_sales(orders, key, "status")
        for key in ("product_id", "customer_id", "order_date")
    )
    materialized = run_concurrently(
        orders.sparkSession, *(partial(materialize, df, "sales") for df in aggregates)
    )
    return [shop._replace(orders=summary_df) for summary_df in materialized]


def build_overview(by_product: Shop, by_customer: Shop, by_month: Shop) -> DataFrame:
    """Union category revenue, cancellation rates and running monthly sales, labelled by report."""
    rates_df = cancellation_rates(by_customer)
    running_df = running_sales(by_month.orders)
    month = F.format_string("%04d-%02d", *YEAR_MONTH)
    reports = {
        "category": category_revenue(by_product),
        "country": rates_df.select(
            "country", "total", F.lit(None).cast("double"), "taux_annulation"
        ),
        "month": running_df.select(month, "nb_commandes", "ca_mensuel", "ca_cumule"),
    }
    columns = ("label", "nb_commandes", "amount", "measure")
    return union_labelled(
        "report", {name: df.toDF(*columns) for name, df in reports.items()}
    )


def _sort_by_measure(report_df: DataFrame, measure: str) -> DataFrame:
    """Sort by ``measure`` descending, then by the first column, with nulls last in both."""
    return report_df.orderBy(
        F.desc_nulls_last(measure), F.asc_nulls_last(report_df.columns[0])
    )
