"""Check that each streaming query, restarted after every input chunk, matches a single batch run."""

from collections import Counter

import pytest

from lakeward.plans.shop import plain_sql as shop_sql
from lakeward.plans.transactions import plain_sql as transaction_sql
from lakeward.streaming import queries
from tests.support import geometry, zone_model
from tests.support.compare import assert_rows
from tests.support.star_model import StarModel


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.stream_transactions_clean, transaction_sql.CLEAN_TRANSACTIONS),
        (queries.stream_transactions_monthly, transaction_sql.MONTHLY_TOTALS),
        (queries.stream_ingest_metrics, transaction_sql.DAILY_INGEST_COUNTERS),
        (queries.stream_category_revenue, shop_sql.MONTHLY_REVENUE_BY_CATEGORY),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_result_equals_plain_sql(spark, data_dir, duck, query, sql):
    assert_rows(query(spark, data_dir), duck(sql))


def test_star_load(spark, data_dir):
    model = StarModel(data_dir)
    model.load(model.extract)
    assert_rows(
        queries.stream_star_load(spark, data_dir), model.facts_with_business_keys()
    )


def test_zone_upsert(spark, data_dir):
    expected = [
        {
            name: getattr(zone, name)
            for name in ("code_zone", "row_seq", "nom_zone", "population")
        }
        | {"aire_m2": round(geometry.area(zone.shape.metric), 2)}
        | {"code_region": zone_model.get_first_region(data_dir, zone).code_region}
        for zone in zone_model.get_current_zones(data_dir)
    ]
    assert_rows(queries.stream_zone_upsert(spark, data_dir), expected, within=0.0101)


def test_points_per_region(spark, data_dir):
    _, coordinates = zone_model.points(data_dir)
    assigned_regions = [(None, None)] * len(coordinates)
    for region in reversed(zone_model.regions(data_dir)):
        for i in zone_model.find_points_within_distance(coordinates, region.shape, 0)[
            0
        ]:
            assigned_regions[i] = (region.ordinal, region.code_region)
    expected = [
        {"ordinal": ordinal, "code_region": code, "nb_points": count}
        for (ordinal, code), count in Counter(assigned_regions).items()
    ]
    assert_rows(queries.stream_points_per_region(spark, data_dir), expected)
