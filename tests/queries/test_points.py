import numpy as np
import pytest

from lakeward.plans.points import queries
from tests.support import tables


def project_to_epsg3035(longitude, latitude):
    """Project a point to EPSG:3035 using Snyder's oblique azimuthal equal-area formulas."""
    a, e = 6378137.0, np.sqrt(0.00669438002290)
    sines = np.sin(np.radians([latitude, 52, 90]))
    q = sines / (1 - (e * sines) ** 2) + np.arctanh(e * sines) / e
    (beta, beta0), dlon = np.arcsin(q[:2] / q[2]), np.radians(longitude - 10)
    radius = a * np.sqrt((1 - e**2) * q[2] / 2)
    d = (
        a
        * np.cos(np.radians(52))
        / np.sqrt(1 - (e * sines[1]) ** 2)
        / radius
        / np.cos(beta0)
    )
    cos_product = np.cos(beta) * np.cos(dlon)
    b = radius * np.sqrt(
        2 / (1 + np.sin(beta0) * np.sin(beta) + np.cos(beta0) * cos_product)
    )
    north = np.cos(beta0) * np.sin(beta) - np.sin(beta0) * cos_product
    return 4_321_000 + b * d * np.cos(beta) * np.sin(dlon), 3_210_000 + b / d * north


def test_reprojection_keeps_all_rows_and_converts_valid_coordinates(spark, data_dir):
    rows = queries.points_reproject_any_crs(spark, data_dir).collect()
    assert len(rows) == len(tables.read(data_dir, "geo_points"))
    for row in rows:
        has_coordinates = None not in (row.longitude, row.latitude)
        is_valid = (
            has_coordinates and abs(row.longitude) <= 180 and abs(row.latitude) <= 90
        )
        assert (row.x is not None) == (row.y is not None) == is_valid
        if is_valid and abs(row.longitude - 10) < 90:
            expected = project_to_epsg3035(row.longitude, row.latitude)
            assert (row.x, row.y) == pytest.approx(expected, abs=0.1)
