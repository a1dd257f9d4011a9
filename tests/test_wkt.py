import pytest

from lakeward.functions.wkt import format_shape, parse_shape
from lakeward.operators.columns import with_columns_evaluated_once
from lakeward.operators.stacking import create_local_dataframe
from tests.support.tables import polygon_wkt, wavy_circle

TRIANGLE = "POLYGON ((0 0, 1 0, 1 1, 0 0))"
PARSEABLE_WKT = {
    "polygon((0 0,1 0,1 1,0 0))": TRIANGLE,
    " \tPolygon\n( ( 0  0 ,1\t0,\r\n1 1 , 0.0 0. ) ) \n": TRIANGLE,
    "POLYGON((-0 +0, 1e0 .0, 10E-1 1., 0 -0.0))": TRIANGLE,
    "MULTIPOLYGON(((0 0,1 0,1 1,0 0)))": TRIANGLE,
    "POLYGON((-0.0000001 0.000098, 180 0, -180 89.9999994, -0.0000001 0.000098))": (
        "POLYGON ((0 0.000098, 180 0, -180 89.999999, 0 0.000098))"
    ),
    "MULTIPOLYGON ( ( (0 0,9 0,9 9,0 0) , (5 1,6 1,6 2,5 1) ) , ( (0 5,1 5,1 6,0 5) ) )": (
        "MULTIPOLYGON (((0 0, 9 0, 9 9, 0 0), (5 1, 6 1, 6 2, 5 1)), ((0 5, 1 5, 1 6, 0 5)))"
    ),
}
# Synthetic test inputs that are deliberately malformed or unsupported.
UNPARSEABLE_WKT = [
    None,
    "",
    "POLYGON EMPTY",
    "POLYGON (())",
    "POINT (1 2)",
    "POLYGON ((0 0, 1 0, 1 1, 0 0)",
    "POLYGON ((0 0, 1 0, 1 1, 0 0)) x",
    "POLYGON ((0 0, 1 0, 1 1, 0 0,))",
    "POLYGON (((0 0, 1 0, 1 1, 0 0)))",
    "MULTIPOLYGON ((0 0, 1 0, 1 1, 0 0))",
    "POLYGON ((0 0, 1 0, 0 0))",
    "POLYGON ((0 0, 1 0, 1 1, 0 1))",
    "POLYGON ((0 0 0, 1 0 0, 1 1 0, 0 0 0))",
    "POLYGON ((0,5 0,5, 1 0, 1 1, 0,5 0,5))",
    "POLYGON ((0 0, NaN 0, 1 1, 0 0))",
    "POLYGON ((0 0, 1e999 0, 1 1, 0 0))",
    "POLYGON ((0 0, 180.1 0, 1 1, 0 0))",
    "POLYGON ((0 0, 1 0, 1 90, 0 0))",
    "POLYGON ((0 0, 9 0, 9 9, 0 0), (5 1, 6 1, 6 2))",
]


def round_trip_wkt(spark, wkts):
    wkt_df = create_local_dataframe(spark, [[wkt] for wkt in wkts], "text string")
    shapes_df = with_columns_evaluated_once(wkt_df, shape=parse_shape("text"))
    return dict(shapes_df.select("text", format_shape("shape", 6)).collect())


def test_round_trip_produces_canonical_wkt(spark):
    assert round_trip_wkt(spark, PARSEABLE_WKT) == PARSEABLE_WKT


def test_unparseable_wkt_returns_null_without_raising(spark):
    assert round_trip_wkt(spark, UNPARSEABLE_WKT) == dict.fromkeys(UNPARSEABLE_WKT)


@pytest.mark.parametrize("cut_off", [False, True])
def test_long_wkt_is_parsed_unless_truncated(spark, cut_off):
    wkt = polygon_wkt(wavy_circle(2, 46, 1, 60_000))[: -1 if cut_off else None]
    result = round_trip_wkt(spark, [wkt])[wkt]
    assert result is None if cut_off else result.count(",") == 60_000
