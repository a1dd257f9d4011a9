"""Geometry measurements and transformations, using array functions that need no shuffle.

A *shape* is an array of polygons, a polygon is an array of rings with its shell first, and a ring
is a closed array of ``struct<x, y>`` points.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeward.functions.expressions import (
    ColumnOrName,
    array_sum,
    as_column,
    let,
    make_struct,
    cache_per_application,
)
from lakeward.functions.plane import Box, Edge, Point
from lakeward.functions.projections import Steps

SHAPE_TYPE = "array<array<array<struct<x: double, y: double>>>>"


def map_rings(shape: ColumnOrName, func: Callable[..., Column]) -> Column:
    """Apply ``func(ring)`` or ``func(ring, index)`` to each ring. Shells have index 0."""
    return F.transform(shape, lambda polygon: F.transform(polygon, func))


def map_adjacent_pairs(
    items: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each pair of consecutive elements in a non-empty array."""
    num_pairs = F.size(items) - 1
    return F.zip_with(F.slice(items, 1, num_pairs), F.slice(items, 2, num_pairs), func)


def map_edges(ring: Column, func: Callable[[Edge], Column]) -> Column:
    """Apply ``func`` to each edge of a ring."""
    return map_adjacent_pairs(
        ring, lambda a, b: func(Edge(a["x"], a["y"], b["x"], b["y"]))
    )


def map_all_edges(shape: ColumnOrName, func: Callable[[Edge], Column]) -> Column:
    """Apply ``func`` to each edge of a shape and return the results as a flat array."""
    return F.flatten(F.transform(F.flatten(shape), lambda ring: map_edges(ring, func)))


@cache_per_application
def reproject_shape(shape: ColumnOrName, steps: Steps) -> Column:
    """Apply the projection ``steps`` to every point of ``shape``."""
    return map_rings(shape, lambda ring: reduce(F.transform, steps, ring))


def flatten_points(shape: ColumnOrName) -> Column:
    """Return all points of a shape as a flat array, including each ring's closing point."""
    return F.flatten(F.flatten(shape))


def bounding_box(points: Column) -> Box:
    """Return the bounding box of an array of points."""
    xs, ys = points["x"], points["y"]
    return Box(F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys))


def contains_point(edges: Column, point: Point) -> Column:
    """Test containment by ray casting (even-odd rule). Boundary points may give either result."""
    return (
        F.size(F.filter(edges, lambda edge: Edge.of(edge).crosses_ray(point))) % 2 == 1
    )


def is_on_boundary(edges: Column, point: Point) -> Column:
    """Return whether the point lies exactly on one of the edges."""
    return F.exists(edges, lambda edge: Edge.of(edge).holds(point))


def signed_area(ring: Column) -> Column:
    """Return the signed area of a ring, positive if it is counter-clockwise.

    Uses a triangle fan from the first point, since absolute map coordinates would lose
    centimetre precision.
    """
    doubled_areas = let(
        ring[0],
        lambda origin: map_edges(ring, lambda edge: edge.turn(Point.of(origin))),
    )
    return array_sum(doubled_areas) / 2


@cache_per_application
def orient_rings(shape: ColumnOrName) -> Column:
    """Orient each ring of a valid shape so that the interior is on its left."""

    def orient_ring(ring: Column, ring_index: Column) -> Column:
        return F.when((signed_area(ring) > 0) == (ring_index == 0), ring).otherwise(
            F.reverse(ring)
        )

    return map_rings(shape, orient_ring)


@cache_per_application
def area(shape: ColumnOrName) -> Column:
    """Return the area of a valid shape, regardless of ring orientation."""

    def area_contribution(ring: Column, ring_index: Column) -> Column:
        return _ring_sign(ring_index) * F.abs(signed_area(ring))

    return array_sum(F.flatten(map_rings(shape, area_contribution)))


@cache_per_application
def perimeter(shape: ColumnOrName) -> Column:
    """Return the total length of all rings, including holes."""
    return array_sum(
        map_all_edges(shape, lambda edge: F.hypot(edge.direction.x, edge.direction.y))
    )


@cache_per_application
def centroid(shape: ColumnOrName) -> Column:
    """Return the centroid of a valid shape as a point, or null if it has no polygons."""

    def triangle_moments(edge: Edge) -> Column:
        mass = edge.tail.cross(edge.head)
        return make_struct(
            mass=mass, x=mass * (edge.x1 + edge.x2), y=mass * (edge.y1 + edge.y2)
        )

    def compute_centroid(origin: Column) -> Column:
        def ring_moments(ring: Column, ring_index: Column) -> Column:
            def sum_moments(triangles: Column) -> Column:
                sums = {
                    field: array_sum(triangles[field]) for field in ("mass", "x", "y")
                }
                return make_struct(weight=_ring_sign(ring_index), **sums)

            translated = F.transform(
                ring, lambda point: (Point.of(point) - Point.of(origin)).packed()
            )
            return let(
                let(translated, lambda points: map_edges(points, triangle_moments)),
                sum_moments,
            )

        def centroid_from_moments(moments: Column) -> Column:
            def signed_sum(field: str) -> Column:
                signed = F.transform(
                    moments, lambda m: m["weight"] * F.sign(m["mass"]) * m[field]
                )
                return array_sum(signed)

            x, y = (
                origin[axis] + F.try_divide(signed_sum(axis), 3 * signed_sum("mass"))
                for axis in "xy"
            )
            return make_struct(x=x, y=y)

        return let(F.flatten(map_rings(shape, ring_moments)), centroid_from_moments)

    return F.when(F.size(shape) > 0, let(as_column(shape)[0][0][0], compute_centroid))


def _ring_sign(ring_index: Column) -> Column:
    """Return 1 for a shell, which adds area, and -1 for a hole, which subtracts it."""
    return F.when(ring_index == 0, 1.0).otherwise(-1.0)
