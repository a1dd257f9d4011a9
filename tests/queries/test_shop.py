from bisect import bisect_left, bisect_right
from decimal import Decimal
from pathlib import Path

import pytest

from lakeward.plans.shop import plain_sql, queries
from tests.support import tables
from tests.support.compare import assert_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.revenue_by_category, plain_sql.REVENUE_BY_CATEGORY),
        (queries.cancellation_rate_by_country, plain_sql.CANCELLATION_RATE_BY_COUNTRY),
        (queries.top_countries_by_revenue, plain_sql.TOP_COUNTRIES_BY_REVENUE),
        (queries.top_categories_not_cancelled, plain_sql.TOP_CATEGORIES_NOT_CANCELLED),
        (queries.top_categories_completed, plain_sql.TOP_CATEGORIES_COMPLETED),
        (queries.top_customers, plain_sql.TOP_CUSTOMERS),
        (queries.monthly_sales_of_year, plain_sql.MONTHLY_SALES_OF_YEAR),
        (queries.cumulative_monthly_revenue, plain_sql.CUMULATIVE_MONTHLY_REVENUE),
        (queries.orders_quality_audit, plain_sql.ORDERS_QUALITY_AUDIT),
        (queries.lake_load_and_report, plain_sql.LAKE_OVERVIEW),
        (queries.lake_register_tables, plain_sql.LAKE_ROW_COUNTS),
        (queries.csv_ingest_customers, plain_sql.ALL_CUSTOMERS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_result_equals_plain_sql_exactly(spark, data_dir, duck, query, sql):
    assert_rows(query(spark, data_dir), duck(sql), within=0)


def test_file_listing_matches_files_on_disk(spark, awkward_dir):
    rows = queries.lake_file_listing(spark, awkward_dir).collect()
    rows_by_path = {Path(row.path.removeprefix("file:")): row for row in rows}
    lake_root = next(
        path.parents[1] for path, row in rows_by_path.items() if row.partition is None
    )
    assert set(rows_by_path) == set(lake_root.rglob("*.parquet"))
    for path, row in rows_by_path.items():
        assert path.parent == lake_root / row.table_name / (row.partition or "")
        assert path.stat().st_size == row.bytes


def test_input_profile_counts_all_rows(spark, data_dir):
    profile = queries.shop_input_profile(spark, data_dir).fillna(0).collect()
    assert sorted(row.table_name for row in profile) == [
        "customers",
        "orders",
        "products",
    ]
    for name, num_rows, num_partitions, max_rows in profile:
        assert (
            max_rows
            <= num_rows
            == len(tables.read(data_dir, f"shop_{name}"))
            <= num_partitions * max_rows
        )


def test_forecast_matches_fit_over_full_calendar(spark, data_dir, duck):
    expected = duck(plain_sql.CATEGORY_REVENUE_FORECAST)
    max_forecast = max((abs(row["forecast"]) for row in expected), default=1)
    assert_rows(
        queries.category_revenue_forecast(spark, data_dir),
        expected,
        max_forecast * 1e-12,
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir, duck):
    groups = duck("""
        SELECT category, list(total_amount ORDER BY total_amount) AS amounts
        FROM shop_orders JOIN shop_products USING (product_id)
        WHERE status = 'COMPLETED' AND isfinite(total_amount) GROUP BY category""")
    amounts = {group["category"]: group["amounts"] for group in groups}
    rows = queries.approx_order_percentiles(spark, data_dir).collect()
    assert dict(row[:2] for row in rows) == {
        name: len(values) for name, values in amounts.items()
    }
    for row in rows:
        sorted_amounts = amounts[row.category]
        tolerance = 0.005 * row.nb_commandes + 1
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(sorted_amounts, value) + 1
            max_rank = bisect_right(sorted_amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(sorted_amounts)
                <= max_rank + tolerance
            )


def test_cancellation_model_scores_every_held_out_order(spark, data_dir, duck):
    scored_df = queries.cancellation_model(spark, data_dir)
    held_out_orders = duck("""
        SELECT order_id, status = 'CANCELLED' AS cancelled
        FROM shop_orders WHERE order_date >= '2024-07-01'""")
    assert_rows(scored_df.drop("cancel_probability"), held_out_orders)
    assert all(0 <= row.cancel_probability <= 1 for row in scored_df.collect())


def test_cancellation_model_auc_and_calibration_on_held_out_orders(spark, sample_root):
    rows = (
        queries.cancellation_model(spark, str(sample_root / "sf0.01"))
        .dropna()
        .collect()
    )
    negative_scores = sorted(
        row.cancel_probability for row in rows if not row.cancelled
    )
    positive_scores = [row.cancel_probability for row in rows if row.cancelled]
    concordant_pairs = sum(
        bisect_left(negative_scores, score) for score in positive_scores
    )
    assert concordant_pairs / (len(negative_scores) * len(positive_scores)) >= 0.68
    assert (
        abs(sum(negative_scores) + sum(positive_scores) - len(positive_scores))
        / len(rows)
        <= 0.04
    )


def test_generated_orders_match_input_row_counts_and_stay_in_range(spark, data_dir):
    num_customers, num_products, num_orders = (
        len(tables.read(data_dir, f"shop_{name}"))
        for name in ("customers", "products", "orders")
    )
    rows = queries.generate_shop_data(spark, data_dir).collect()
    assert sorted(row.order_id for row in rows) == list(range(1, num_orders + 1))
    for row in rows:
        assert (
            1 <= row.customer_id <= num_customers
            and 1 <= row.product_id <= num_products
        )
        assert (
            1 <= row.quantity <= 10
            and 5 <= row.unit_price == round(row.unit_price, 2) <= 500
        )
        assert Decimal(str(row.total_amount)) == row.quantity * Decimal(
            str(row.unit_price)
        )
        assert (row.year, row.month) == (row.order_date.year, row.order_date.month)
        assert row.year in (2023, 2024)
    assert {row.status for row in rows} <= {
        "COMPLETED",
        "PENDING",
        "CANCELLED",
        "REFUNDED",
    }
