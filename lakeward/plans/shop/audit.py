"""Data quality checks to run on orders before reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.expressions import sum_or_zero
from lakeward.functions.money import is_finite
from lakeward.operators.checks import check_rows
from lakeward.operators.quality import find_missing_keys
from lakeward.operators.stacking import union_all
from lakeward.plans.shop.tables import QUANTITY_RANGE, STATUSES, Shop

HALF_A_CENT = 0.005


def audit_orders(shop: Shop) -> DataFrame:
    """Count the orders that fail each of nine checks. An order may fail more than one."""
    has_finite_amounts = is_finite("unit_price") & is_finite("total_amount")
    amount_diff = F.abs(F.col("total_amount") - F.col("quantity") * F.col("unit_price"))
    failure_conditions = {
        "null_customer": F.isnull("customer_id"),
        "null_product": F.isnull("product_id"),
        "null_date": F.isnull("order_date"),
        "null_amount": F.isnull("total_amount"),
        "unknown_status": F.isnull("status") | ~F.col("status").isin(*STATUSES),
        "bad_quantity": ~F.col("quantity").between(*QUANTITY_RANGE),
        "amount_mismatch": has_finite_amounts & (amount_diff > HALF_A_CENT),
    }
    counts = (
        shop.orders.agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            )
        ),
        _count_orders_with_unknown_ids(shop.orders, shop.customers, "customer_id").toDF(
            "unknown_customer"
        ),
        _count_orders_with_unknown_ids(shop.orders, shop.products, "product_id").toDF(
            "unknown_product"
        ),
    )
    return union_all(map(check_rows, counts))


def _count_orders_with_unknown_ids(
    orders: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    missing_keys = find_missing_keys(orders.filter(F.isnotnull(key)), dimension, [key])
    return missing_keys.agg(sum_or_zero("nb_source_rows"))
