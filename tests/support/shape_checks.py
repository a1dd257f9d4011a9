"""Assertions for repaired, simplified and buffered WKT that do not require specific vertices."""

from itertools import pairwise

import numpy as np
import pytest

from tests.support import geometry


def assert_repaired_shape(source, wkt):
    result = geometry.parse_wkt(wkt)
    assert result.is_valid, wkt
    for measure in (geometry.area, geometry.length):
        assert measure(result.border) == pytest.approx(
            measure(source.border), rel=1e-7, abs=1e-15
        )
    assert geometry.edge_distances(result.border.mean(1), source.border).max() < 1e-11


def assert_simplified_shape(valid_wkt, wkt, tolerance=0.0001):
    original = geometry.parse_wkt(valid_wkt)
    simplified = geometry.parse_wkt(wkt)
    assert simplified.is_valid, wkt
    for old_polygon, new_polygon in zip(
        original.polygons, simplified.polygons, strict=True
    ):
        for old_ring, new_ring in zip(old_polygon, new_polygon, strict=True):
            retained_indices = [0]
            for point in new_ring[1:]:
                retained_indices.append(old_ring.index(point, retained_indices[-1] + 1))
            points = np.array(old_ring, float)
            for first, last in pairwise(retained_indices):
                chord = points[None, [first, last]]
                assert (
                    geometry.edge_distances(points[first:last], chord).max()
                    <= tolerance + 1e-12
                )


def assert_buffer(source, wkt, distance=500):
    """Assert that the buffer boundary is at ``distance`` (within 1%) and encloses closer points."""
    result = geometry.parse_wkt(wkt)
    assert result.is_valid, wkt
    boundary = np.concatenate([result.metric[:, 0], result.metric.mean(1)])
    assert (
        np.abs(geometry.distances(boundary, source.metric) - distance).max()
        <= distance / 100
    )

    rng = np.random.default_rng(1)
    vertices = source.metric[rng.integers(len(source.metric), size=200), 0]
    samples = vertices + rng.uniform(-2 * distance, 2 * distance, vertices.shape)
    distances = geometry.distances(samples, source.metric)
    unambiguous = np.abs(distances - distance) > distance / 100
    assert (geometry.contains_points(result.metric, samples) == (distances < distance))[
        unambiguous
    ].all()
