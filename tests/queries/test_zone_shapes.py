"""Tests for zone queries that process each source row independently."""

import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from lakeward.plans.zones import queries
from tests.support import geometry, zone_model
from tests.support.compare import assert_rows

# Allow one unit in the last output decimal place for values on a rounding boundary.
COLUMN_TOLERANCES = {
    "aire_m2": 0.0101,
    "perimetre_m": 0.0101,
    "aire_km2": 1.01e-6,
    "centroide_lon": 1.01e-8,
    "centroide_lat": 1.01e-8,
    **{f"bbox_{bound}": 1.01e-4 for bound in ("minx", "miny", "maxx", "maxy")},
}


def expected_zone_metrics(data_dir, row):
    """Return the expected value of every deterministic output column for a usable zone row."""
    boundary = row.shape.metric
    region = zone_model.get_first_region(data_dir, row)
    area = round(geometry.area(boundary), 2)
    lon, lat = zone_model.centroid(row.shape)
    bbox = (
        round(float(bound), 4)
        for bound in (*boundary.min((0, 1)), *boundary.max((0, 1)))
    )
    return vars(row) | {
        "aire_m2": area,
        "aire_km2": float(
            (Decimal(str(area)) / 10**6).quantize(Decimal("1e-6"), ROUND_HALF_UP)
        ),
        "perimetre_m": round(geometry.length(boundary), 2),
        "centroide_lon": lon,
        "centroide_lat": lat,
        "in_box": geometry.in_france(lon, lat),
        **dict(zip(("bbox_minx", "bbox_miny", "bbox_maxx", "bbox_maxy"), bbox)),
        "nom_region": region.nom_region,
        "code_region": region.code_region,
        "nb_regions": len(zone_model.find_intersecting_regions(data_dir)[row.row_seq]),
        "crs_calcul": "EPSG:2154",
        "crs_stockage": "EPSG:4326",
    }


def assert_zone_metrics(df, data_dir):
    expected = (
        expected_zone_metrics(data_dir, row) for row in zone_model.usable(data_dir)
    )
    assert_rows(
        df,
        [{name: row[name] for name in df.columns} for row in expected],
        COLUMN_TOLERANCES,
    )


def pair_with_source_rows(df, source_rows):
    """Pair each result row with its source row, asserting a one-to-one match on ``row_seq``."""
    rows = sorted(df.collect())
    assert [row.row_seq for row in rows] == [source.row_seq for source in source_rows]
    return list(zip(rows, source_rows))


def test_vertices_are_numbered_and_projected(spark, data_dir):
    result = queries.zone_vertices_lambert93(spark, data_dir)
    expected = [
        (
            row.row_seq,
            polygon_no,
            ring_no,
            vertex_no,
            *map(float, point),
            *geometry.to_lambert93(point).tolist(),
        )
        for row in zone_model.get_parseable_zones(data_dir)
        for polygon_no, polygon in enumerate(row.shape.polygons, start=1)
        for ring_no, ring in enumerate(polygon, start=1)
        for vertex_no, point in enumerate(ring, start=1)
    ]
    expected_dicts = [dict(zip(result.columns, row)) for row in expected]
    assert_rows(result, expected_dicts, {"x": 1e-6, "y": 1e-6})


def test_validity(spark, data_dir):
    result = queries.zone_validity(spark, data_dir)
    for row, source in pair_with_source_rows(
        result, zone_model.get_parseable_zones(data_dir)
    ):
        crossings = sum(crosses for *_, crosses in source.shape.contacts)
        assert row[1:] == (source.code_zone, source.shape.is_valid, crossings)
