"""Tests for the physical plan properties that the reports need in order to scale."""

import pytest

from lakeward.plans.points import queries as points
from lakeward.plans.shop import queries as shop
from lakeward.plans.shop import reports
from lakeward.plans.shop.lake import ShopLake
from lakeward.plans.shop.synthetic import generate_shop
from lakeward.plans.star import queries as star
from lakeward.plans.transactions import queries as transactions
from lakeward.plans.zones import queries as zones
from tests.support.compare import get_executed_plan, collect_sorted_tuples
from tests.support.settings import session_settings


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_executed_plan(shop.revenue_by_category(spark, awkward_dir))
    assert "EqualTo(status,COMPLETED)" in plan
    assert "struct<product_id:bigint,total_amount:double,status:string>" in plan
    assert "struct<product_id:bigint,category:string>" in plan


def test_monthly_sales_prunes_partitions_by_year(spark, tmp_path):
    lake = ShopLake(spark, str(tmp_path))
    lake.store(generate_shop(spark, 1, 1, 4))
    plan = get_executed_plan(reports.monthly_sales(lake.read_folders().orders, 2024))
    assert "= 2024" in plan.partition("PartitionFilters")[2].partition("]")[0]


def test_generated_rows_are_independent_of_parallelism(spark):
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "1"}):
        single_task_rows = list(
            map(collect_sorted_tuples, generate_shop(spark, 20, 10, 50))
        )
    assert (
        list(map(collect_sorted_tuples, generate_shop(spark, 20, 10, 50)))
        == single_task_rows
    )


@pytest.mark.parametrize(
    "query",
    [
        shop.top_customers,
        shop.orders_quality_audit,
        transactions.monthly_reconciliation,
        star.dq_dashboard,
        zones.zone_validity,
    ],
)
def test_report_plans_avoid_python_udfs_cross_joins_and_broadcasts(
    spark, awkward_dir, as_if_large, query
):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "Broadcast")
    )
