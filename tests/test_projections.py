import pytest

from lakeward.functions.epsg import crs
from lakeward.operators.geo.reproject import reproject
from lakeward.operators.stacking import create_local_dataframe


def points(spark, *coords):
    return create_local_dataframe(spark, coords, "longitude double, latitude double")


# Projection origins, and worked examples from the EPSG and Ordnance Survey guidance notes.
@pytest.mark.parametrize(
    ("source", "target", "place", "expected", "metres"),
    [
        (4326, 2154, (3, 46.5), (700_000, 6_600_000), 1e-6),
        (4326, 3946, (3, 46), (1_700_000, 5_200_000), 1e-6),
        (4326, 3034, (10, 52), (4_000_000, 2_800_000), 1e-6),
        (4326, 3785, (2.35, 48.85), (261_600.803364, 6_249_447.752791), 1e-6),
        (4326, 3857, (0, 0), (0, 0), 0),
        (4326, 32731, (3, 0), (500_000, 10_000_000), 1e-6),
        (4326, 32631, (0, 0), (166_021.443, 0), 1e-3),
        (4326, 32631, (3, 45), (500_000, 4_982_950.400), 1e-3),
        (4258, 3035, (5, 50), (3_962_799.45, 2_999_718.85), 0.01),
        (4277, 27700, (0.5, 50.5), (577_274.99, 69_740.50), 0.02),
        (4326, 27700, (1.71607397, 52.65800783), (651_409.80, 313_177.45), 5),
    ],
)
def test_reproject_matches_reference_coordinates(
    spark, source, target, place, expected, metres
):
    actual = reproject(points(spark, place), source, f"EPSG:{target}").first()
    assert (actual.x, actual.y) == pytest.approx(expected, abs=metres)


@pytest.mark.parametrize(
    "code", [2154, 3034, 3035, 3395, 3857, 3949, 4230, 23031, 25831, 27700]
)
def test_round_trip_through_two_crs_preserves_coordinates(spark, code):
    reprojected_df = reproject(
        points(spark, (2.35, 48.85), (-4.5, 51.9), (9.5, 41.4)), 4326, code
    )
    utm_df = reproject(reprojected_df, code, 32631, ("x", "y"), ("east", "north"))
    for row in reproject(
        utm_df, 32631, 4326, ("east", "north"), ("lon", "lat")
    ).collect():
        assert (row.lon, row.lat) == pytest.approx(
            (row.longitude, row.latitude), abs=1e-7
        )


def test_unprojectable_points_are_retained_with_null_coordinates(spark):
    coords = [
        (None, 1),
        (1, None),
        (float("nan"), 1),
        (181, 0),
        (0, 90),
        (0, -90),
        (0, 1e300),
    ]
    actual = reproject(points(spark, *coords), 4326, 3857).select("x", "y").collect()
    assert actual == [(None, None)] * len(coords)


def test_rejects_unknown_epsg_code():
    with pytest.raises(ValueError, match="EPSG:32661"):
        crs(32661)
