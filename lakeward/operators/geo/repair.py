"""Repair invalid shapes using the even-odd fill rule.

Spark has no built-in function for tracing rings through split edges, so this runs in a UDF. A
sweep over the whole batch first selects the few shapes that may need repair.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeward.functions.validity import GRID_SCALE
from lakeward.operators.geo import arrays
from lakeward.operators.geo.slices import map_shapes

# Points are snapped to an integer grid, where Python integers make every predicate exact.
Point = tuple[int, int]
Edge = tuple[Point, Point]

# Snapping an intersection to the grid can create a new crossing in a thin sliver, so results are
# rechecked until they are valid. Reaching this limit without converging raises an error.
_MAX_RECHECKS = 100


def repair(shape: str) -> Column:
    """Return a valid version of the ``shape`` column, whose coordinates are in degrees.

    Valid shapes are unchanged, and shapes with no area become empty.
    """
    return F.coalesce(repaired_shape_or_null(shape), shape)


def repaired_shape_or_null(shape: str) -> Column:
    """Repair the ``shape`` column like ``repair``, but return null for already valid shapes."""
    return map_shapes(shape, _repair_batch)


def mend_invalid(shapes: pa.Array) -> dict[int, arrays.Polygons]:
    """Return the repaired polygons of each invalid shape, keyed by its index in the batch."""
    points, (nb_polygons, nb_rings, ring_sizes) = arrays.flatten_points_array(shapes)
    points, (ring, position) = np.rint(points * GRID_SCALE), arrays.members(ring_sizes)
    shape_of_ring = arrays.members(nb_polygons)[0].repeat(nb_rings)
    edge_starts = np.flatnonzero((position[1:] > 0) & (points[1:] != points[:-1]))
    edges = points[edge_starts[:, None] + [0, 1]]
    shape = shape_of_ring[ring[edge_starts]]

    # A single ring with no self-intersections is valid. All other shapes must be traced.
    is_single_ring = np.bincount(shape_of_ring)[shape] == 1
    edge_pairs_by_shape = {
        i: [] for i in np.setdiff1d(shape_of_ring, shape[is_single_ring]).tolist()
    }
    for a, b in arrays.contacts(
        edges, shape, arrays.ring_neighbour_indices(ring[edge_starts], 1)
    ).T:
        pair = (
            tuple((int(end.real), int(end.imag)) for end in edges[i]) for i in (a, b)
        )
        edge_pairs_by_shape.setdefault(int(shape[a]), []).append(tuple(pair))
    repaired = {
        i: _repair_shape(shapes[i].as_py(), pairs)
        for i, pairs in edge_pairs_by_shape.items()
    }
    return {i: polygons for i, polygons in repaired.items() if polygons is not None}


def _repair_batch(shapes: pa.Array) -> pa.Array:
    repaired = mend_invalid(shapes)
    pending, rechecks = list(repaired), count()
    while pending:
        if next(rechecks) == _MAX_RECHECKS:
            raise ArithmeticError(
                f"the repair of the shape at {shapes[pending[0]][0][0][0]} cycles"
            )
        new_repairs = mend_invalid(
            arrays.shapes_to_arrow([repaired[i] for i in pending])
        )
        pending = [pending[i] for i in new_repairs]
        repaired.update(zip(pending, new_repairs.values()))
    repaired_positions = dict(zip(repaired, count()))
    take_indices = pa.array(map(repaired_positions.get, range(len(shapes))), pa.int64())
    return arrays.shapes_to_arrow(list(repaired.values())).take(take_indices)


def _repair_shape(
    shape: list, edge_pairs: list[tuple[Edge, Edge]]
) -> arrays.Polygons | None:
    """Repair ``shape`` given its intersecting ``edge_pairs``, or return None if it is valid.

    A shape is valid if no edges cross and tracing its boundary reproduces its rings.
    """
    split_points = defaultdict(set)
    for a, b in edge_pairs:
        intersections = _intersection_points(a, b)
        split_points[a].update(intersections)
        split_points[b].update(intersections)
    noded = [
        [_insert_intersection_points(ring, split_points) for ring in polygon]
        for polygon in shape
    ]
    boundary = set()
    for p, q in (
        segment for polygon in noded for ring in polygon for segment in pairwise(ring)
    ):
        boundary ^= {(min(p, q), max(p, q))}

    def as_array(ring: list[Point]) -> np.ndarray:
        return np.array([complex(*point) for point in ring])

    def canonicalize(polygons: arrays.Polygons) -> list:
        return sorted(
            (shell, sorted(holes))
            for shell, *holes in (
                [np.sort(ring[1:]).tobytes() for ring in p] for p in polygons
            )
        )

    traced = arrays.assemble_polygons(
        map(as_array, _trace_simple_rings(_build_successor_map(boundary)))
    )
    is_unchanged = canonicalize(traced) == canonicalize(
        [list(map(as_array, polygon)) for polygon in noded]
    )
    if is_unchanged and not any(
        _straddles_line(a, b) and _straddles_line(b, a) for a, b in edge_pairs
    ):
        return None
    return [
        [ring.real / GRID_SCALE + 1j * (ring.imag / GRID_SCALE) for ring in polygon]
        for polygon in traced
    ]


def _orientation(edge: Edge, point: Point) -> int:
    (x1, y1), (x2, y2) = edge
    return (x2 - x1) * (point[1] - y1) - (y2 - y1) * (point[0] - x1)


def _straddles_line(line: Edge, edge: Edge) -> bool:
    """Return whether the endpoints of ``edge`` lie on opposite sides of ``line``."""
    return _orientation(line, edge[0]) * _orientation(line, edge[1]) < 0


def _intersection_points(a: Edge, b: Edge) -> list[Point]:
    """Return the intersection points of two edges that are known to intersect.

    The arithmetic is exact, so all edges through a point get the same result.
    """
    start = _orientation(b, a[0])
    end = _orientation(b, a[1])
    if start == end:
        return sorted((*a, *b))[1:3]
    fraction = Fraction(start, start - end)
    return [tuple(round(low + fraction * (high - low)) for low, high in zip(*a))]


def _insert_intersection_points(
    ring: list[dict], split_points: dict[Edge, set[Point]]
) -> list[Point]:
    """A ring on the grid, without doubled points but with those where its edges are met."""
    vertices = [
        (round(point["x"] * GRID_SCALE), round(point["y"] * GRID_SCALE))
        for point in ring
    ]
    nodes = vertices[:1]
    for tail, head in pairwise(vertices):
        nodes += sorted(
            {head, *split_points[tail, head]} - {tail},
            key=lambda node: math.dist(tail, node),
        )
    return nodes


def _build_successor_map(boundary: set[Edge]) -> dict[Edge, Edge]:
    """Orient each segment with the interior on its left, and map it to the next segment.

    Incoming and outgoing segments alternate around a vertex, so casting one ray from the
    westernmost vertex of a connected component determines the orientation of all its segments.
    """
    angles = defaultdict(list)
    for segment in boundary:
        for p, q in (segment, segment[::-1]):
            angles[p].append((math.atan2(q[1] - p[1], q[0] - p[0]), q))
    adjacency = {
        p: [q for _, q in sorted(neighbours)] for p, neighbours in angles.items()
    }

    successors, visited = {}, set()
    for start in sorted(adjacency):
        if start in visited:
            continue
        scanline_edges = (
            e for e in boundary if (e[0][1] > start[1]) != (e[1][1] > start[1])
        )
        crossings = sum(
            _orientation(e, start) * (e[1][1] - e[0][1]) < 0 for e in scanline_edges
        )
        pending = [
            (
                (adjacency[start][0], start)
                if crossings % 2
                else (start, adjacency[start][0])
            )
        ]
        while pending:
            tail, head = pending.pop()
            incoming_index = adjacency[head].index(tail)
            successors[tail, head] = head, adjacency[head][incoming_index - 1]
            if head not in visited:
                visited.add(head)
                pending += [
                    (head, neighbour)
                    for neighbour in adjacency[head][(incoming_index + 1) % 2 :: 2]
                ]
    return successors


def _trace_simple_rings(successors: dict[Edge, Edge]) -> Iterator[list[Point]]:
    """Traverse the segments, yielding a closed ring whenever the path revisits a vertex."""
    for segment in sorted(successors):
        path = {segment[0]: None}
        while segment in successors:
            point = segment[1]
            segment = successors.pop(segment)
            if point in path:
                ring = [point]
                while point in path:
                    ring.append(path.popitem()[0])
                yield ring[::-1]
            path[point] = None
