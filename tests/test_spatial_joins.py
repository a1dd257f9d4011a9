"""Spatial joins checked against brute-force results, on shapes of very different sizes."""

import random
from itertools import product

import numpy as np
import pytest

from lakeward.functions.expressions import make_struct
from lakeward.functions.shapes import reproject_shape
from lakeward.operators.geo.clustering import cluster_shapes
from lakeward.operators.geo.coverage import estimate_covered_area
from lakeward.operators.geo.kmeans import find_centres
from lakeward.operators.stacking import create_local_dataframe
from lakeward.plans.zones import reading
from lakeward.workspace import materialize
from tests.support import geometry
from tests.support.tables import box, polygon_wkt, wavy_circle

# Shapes are defined in units of 1024 m, which keeps integer coordinates exact and on cell boundaries.
UNIT = 1024
PROBES = list(product(np.arange(-6, 9, 0.49), [0.02, 0.12, 0.3, 5]))


def create_shapes_df(spark, wkts, id_col):
    wkt_df = create_local_dataframe(
        spark, enumerate(wkts), f"{id_col} int, geom_wkt string"
    )
    scaled = reproject_shape(
        "shape", (lambda point: make_struct(x=UNIT * point["x"], y=UNIT * point["y"]),)
    )
    shapes_df = reading.repaired(reading.filter_parseable(wkt_df)).select(
        id_col, scaled.alias("outline")
    )
    return materialize(shapes_df, "shapes")


def parse_scaled_border(wkt):
    return geometry.parse_wkt(wkt).border * UNIT


@pytest.fixture(scope="module")
def mixed(spark):
    """Return WKT and a DataFrame of polygons 100 m to 60 km wide, some with holes or many vertices."""
    rng = random.Random(4)
    wkts = []
    for radius, num_vertices in (
        [(0.05, 5)] * 30 + [(0.4, 120)] * 8 + [(3, 300), (8, 900), (30, 12)]
    ):
        x, y = rng.uniform(-4, 4) + radius, rng.uniform(-4, 4)
        rings = [
            wavy_circle(x, y, ring_radius, num_vertices)
            for ring_radius in (radius, radius * 0.6)
        ]
        wkts.append(polygon_wkt(*rings[: rng.choice([1, 2])]))
    return wkts, create_shapes_df(spark, wkts, "id")


def test_clusters_dense_shapes_without_enumerating_all_pairs(spark):
    point_sql = "named_struct('x', id % 250 + {}D, 'y', id div 250 + {}D)".format
    triangle_sql = f"array(array(array({point_sql(0, 0)}, {point_sql(9, 0)}, {point_sql(0, 9)}, {point_sql(0, 0)})))"
    shapes_df = spark.range(50_000).selectExpr("id", f"{triangle_sql} AS outline")
    cluster_sizes = (
        cluster_shapes(shapes_df, "outline", 500).groupBy("cluster").count().collect()
    )
    assert [size for _, size in cluster_sizes] == [50_000]


def test_covered_area_counts_overlaps_once_and_excludes_holes(spark):
    covers = [
        polygon_wkt(box(0, 0, 4, 4), box(1, 1, 2, 2)),
        *[polygon_wkt(box(3, 0, 6, 4)[::-1])] * 3,
    ]
    targets = [
        polygon_wkt(box(-9, -9, 9, 9)),
        polygon_wkt(box(0, 0, 9, 1.5)),
        polygon_wkt(box(7, 7, 8, 8)),
    ]
    input_dfs = create_shapes_df(spark, covers, "i"), create_shapes_df(
        spark, targets, "j"
    )
    coverage_df = estimate_covered_area(*input_dfs, "j", "outline", 25)
    areas = [area / UNIT**2 for _, area in sorted(coverage_df.collect())]
    assert areas == pytest.approx([23, 8.5, 0], rel=0.002)


@pytest.mark.parametrize("count", [1, 5, 16, 17])
def test_finds_one_centre_per_distinct_point_up_to_sixteen(spark, count):
    points = [(0.1 * 3**i, 7.7) for i in range(count)] * 3
    centres = find_centres(
        create_local_dataframe(spark, points, "x double, y double")
    ).collect()
    assert len({(row.x, row.y) for row in centres}) == min(count, 16)
    assert sum(row.nb_points for row in centres) == len(points)
