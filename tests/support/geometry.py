"""Brute-force reference geometry: slow, exact where it matters, and independent of the library."""

import math
import re
from collections import Counter
from fractions import Fraction
from functools import cache, cached_property
from itertools import pairwise, permutations

import numpy as np

_A, _F = 6378137.0, 1 / 298.257222101
_E = math.sqrt(2 * _F - _F**2)


def _t(phi):
    ratio = (1 - _E * np.sin(phi)) / (1 + _E * np.sin(phi))
    return np.tan(np.pi / 4 - phi / 2) / ratio ** (_E / 2)


def _m(phi):
    return math.cos(phi) / math.sqrt(1 - (_E * math.sin(phi)) ** 2)


_PHI0, _PHI1, _PHI2 = np.radians([46.5, 44, 49])
_N = math.log(_m(_PHI1) / _m(_PHI2)) / math.log(_t(_PHI1) / _t(_PHI2))
_C = _A * _m(_PHI1) / (_N * _t(_PHI1) ** _N)
_APEX_NORTHING = 6_600_000 + _C * _t(_PHI0) ** _N


def to_lambert93(points):
    """Project degrees to Lambert-93 metres for an array whose last axis is (x, y)."""
    lon, lat = np.moveaxis(np.asarray(points, float), -1, 0)
    rho = _C * _t(np.radians(lat)) ** _N
    theta = _N * np.radians(lon - 3)
    return np.stack(
        [700_000 + rho * np.sin(theta), _APEX_NORTHING - rho * np.cos(theta)], -1
    )


def to_degrees(x, y):
    t = (math.hypot(x - 700_000, _APEX_NORTHING - y) / _C) ** (1 / _N)
    phi = 0.0
    for _ in range(20):
        ratio = (1 - _E * math.sin(phi)) / (1 + _E * math.sin(phi))
        phi = math.pi / 2 - 2 * math.atan(t * ratio ** (_E / 2))
    return 3 + math.degrees(
        math.atan2(x - 700_000, _APEX_NORTHING - y) / _N
    ), math.degrees(phi)


def in_france(lon, lat):
    return None not in (lon, lat) and -5.5 <= lon <= 10 and 41 <= lat <= 52


@cache
def parse_wkt(text):
    """Parse polygon or multipolygon WKT into a ``Shape``, or return None if it is unparseable."""
    match = re.fullmatch(r"\s*(MULTI)?POLYGON\s*(\(.*\))\s*", text or "", re.I | re.S)
    if not match:
        return None
    body = re.sub(r"\s*([(),])\s*", r"\1", match[2] if match[1] else f"({match[2]})")
    if not (body.startswith("(((") and body.endswith(")))")):
        return None
    try:
        polygons = [
            [
                [_parse_point(point) for point in ring.split(",")]
                for ring in part.split("),(")
            ]
            for part in body[3:-3].split(")),((")
        ]
    except ValueError:
        return None
    closed = all(
        len(ring) >= 4 and ring[0] == ring[-1] for part in polygons for ring in part
    )
    return Shape(polygons) if closed else None


def _parse_point(text):
    x, y = map(Fraction, text.split())
    if abs(x) > 180 or abs(y) >= 90:
        raise ValueError(text)
    return x, y


def _orientation(p, q, r):
    return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])


def _intersect_edges(a, b):
    """Return the intersection points of two edges and whether they properly cross.

    Overlapping edges return both endpoints of the overlap.
    """
    start = _orientation(*b, a[0])
    end = _orientation(*b, a[1])
    if start * end < 0 and _orientation(*a, b[0]) * _orientation(*a, b[1]) < 0:
        return {tuple(p + (q - p) * start / (start - end) for p, q in zip(*a))}, True
    pairs = [(a, b[0]), (a, b[1]), (b, a[0]), (b, a[1])]
    return {
        p
        for edge, p in pairs
        if min(edge) <= p <= max(edge) and _orientation(*edge, p) == 0
    }, False


def _contains_point(edges, point):
    x, y = point
    spanning = ((p, q) for p, q in edges if (p[1] > y) != (q[1] > y))
    return (
        sum(x < p[0] + (q[0] - p[0]) * (y - p[1]) / (q[1] - p[1]) for p, q in spanning)
        % 2
        == 1
    )


def _midpoint(p, q):
    return (p[0] + q[0]) / 2, (p[1] + q[1]) / 2


class Shape:
    """A multipolygon whose rings hold the exact coordinates given in the WKT."""

    def __init__(self, polygons):
        self.polygons = polygons
        self.rings = {
            (p, r): [(a, b) for a, b in pairwise(ring) if a != b]
            for p, part in enumerate(polygons)
            for r, ring in enumerate(part)
        }
        self.points = [point for part in polygons for ring in part for point in ring]

    @cached_property
    def contacts(self):
        """Edge intersections as (ring, ring, edge, edge, points, crosses) tuples.

        Consecutive edges that only share their common vertex are excluded.
        """
        edges = [
            (key, *entry)
            for key, ring in self.rings.items()
            for entry in enumerate(ring)
        ]
        endpoints = np.array([edge for *_, edge in edges], float).reshape(-1, 2, 2)
        min_le_max = (endpoints.min(1)[:, None] <= endpoints.max(1)[None]).all(-1)
        intersections = []
        for i, j in zip(*np.nonzero(np.triu(min_le_max & min_le_max.T, 1))):
            (ring_a, index_a, a), (ring_b, index_b, b) = edges[i], edges[j]
            points, crosses = _intersect_edges(a, b)
            adjacent = ring_a == ring_b and index_b - index_a in (
                1,
                len(self.rings[ring_a]) - 1,
            )
            if len(points) > adjacent:
                intersections.append((ring_a, ring_b, a, b, points, crosses))
        return intersections

    def pieces(self, key):
        """Yield the edges of one ring, split at every intersection point."""
        for edge in self.rings[key]:
            nodes = (
                p
                for _, _, a, b, points, _ in self.contacts
                if edge in (a, b)
                for p in points
            )
            yield from pairwise(sorted({*edge, *nodes}, reverse=edge[0] > edge[1]))

    @cached_property
    def is_valid(self):
        if any(len(ring) < 3 for ring in self.rings.values()):
            return False
        if any(
            a == b or crosses or len(pts) > 1
            for a, b, _, _, pts, crosses in self.contacts
        ):
            return False
        return self._nested_properly() and self._connected()

    def _nested_properly(self):
        samples = {
            key: [_midpoint(*segment) for segment in self.pieces(key)]
            for key in self.rings
        }
        if not self.contacts:
            samples = {key: points[:1] for key, points in samples.items()}
        for (p, r), (q, s) in permutations(self.rings, 2):
            if p == q and r > 0:
                if any(
                    _contains_point(self.rings[q, s], point) != (s == 0)
                    for point in samples[p, r]
                ):
                    return False
            elif p != q and s == 0:
                other = [
                    edge
                    for key, ring in self.rings.items()
                    if key[0] == q
                    for edge in ring
                ]
                if any(_contains_point(other, point) for point in samples[p, r]):
                    return False
        return True

    def _connected(self):
        """Check that each polygon's interior is connected.

        The graph of rings and touch points must be acyclic, so pruning leaves must empty it.
        """
        links = {
            (ring, (ring[0], point))
            for a, b, _, _, points, _ in self.contacts
            if a[0] == b[0]
            for ring in (a, b)
            for point in points
        }
        while links:
            degree = Counter(node for link in links for node in link)
            leaves = {link for link in links if min(degree[node] for node in link) == 1}
            if not leaves:
                return False
            links -= leaves
        return True

    @cached_property
    def border(self):
        """Boundary edges under the even-odd rule, in degrees, with the interior on the left."""
        segments = {key: list(self.pieces(key)) for key in self.rings}
        counts = Counter(
            frozenset(segment) for ring in segments.values() for segment in ring
        )
        edges = [tuple(segment) for segment, count in counts.items() if count % 2]
        eps = Fraction(1, 10**40)

        def is_interior_on_left(p, q):
            x, y = _midpoint(p, q)
            return _contains_point(
                edges, (x - eps * (q[1] - p[1]), y + eps * (q[0] - p[0]))
            )

        chains = (
            [[edge] for edge in edges]
            if self.contacts
            else filter(None, segments.values())
        )
        directed = [
            (chain, 1 if is_interior_on_left(*chain[0]) else -1) for chain in chains
        ]
        return np.array(
            [e[::step] for chain, step in directed for e in chain], float
        ).reshape(-1, 2, 2)

    @property
    def usable(self):
        return len(self.border) > 0

    @cached_property
    def metric(self):
        return to_lambert93(self.border)


def _cross(a, b):
    return a[..., 0] * b[..., 1] - a[..., 1] * b[..., 0]


def area(border):
    local = border - border[:1, :1]
    return float(_cross(local[:, 0], local[:, 1]).sum() / 2)


def length(border):
    return float(np.linalg.norm(border[:, 1] - border[:, 0], axis=-1).sum())


def centre(border):
    local = border - border[0, 0]
    weights = _cross(local[:, 0], local[:, 1])
    return border[0, 0] + weights @ local.sum(1) / (3 * weights.sum())


def edge_distances(points, border):
    """Return the distance from each point to the nearest edge."""
    offset = points[:, None] - border[:, 0]
    direction = border[:, 1] - border[:, 0]
    t = (
        (offset * direction).sum(-1) / np.maximum((direction**2).sum(-1), 1e-300)
    ).clip(0, 1)
    return np.linalg.norm(offset - t[..., None] * direction, axis=-1).min(1)


def contains_points(border, points):
    start = border[:, 0] - points[:, None]
    end = border[:, 1] - points[:, None]
    winding_numbers = (
        np.arctan2(_cross(start, end), (start * end).sum(-1)).sum(1) / math.tau
    )
    return np.rint(winding_numbers) != 0


def distances(points, border):
    """Return the distance from each point to the shape, or zero for points inside it."""
    return np.where(contains_points(border, points), 0, edge_distances(points, border))


def borders_cross(a, b):
    def separates_endpoints(edges, others):
        direction = (edges[:, 1] - edges[:, 0])[:, None]
        first, second = (
            _cross(direction, others[:, end] - edges[:, None, 0]) for end in (0, 1)
        )
        return first * second < 0

    return bool((separates_endpoints(a, b) & separates_endpoints(b, a).T).any())


def distance_between(a, b):
    if borders_cross(a, b):
        return 0.0
    return float(min(distances(a[:, 0], b).min(), distances(b[:, 0], a).min()))


def lies_within(a, b):
    """Check that ``a`` is within ``b``, sampling just inside ``a`` and just outside ``b``."""

    def offset_midpoints(border, metres):
        direction = border[:, 1] - border[:, 0]
        normal = (
            direction[:, ::-1]
            * [-1, 1]
            / np.linalg.norm(direction, axis=-1, keepdims=True)
        )
        return border.mean(1) + metres * normal

    inside = contains_points(b, offset_midpoints(a, 1e-5))
    outside = contains_points(a, offset_midpoints(b, -1e-5))
    return not borders_cross(a, b) and inside.all() and not outside.any()


def douglas_peucker(points, tolerance):
    """Return the number of vertices retained by standard Douglas-Peucker simplification."""
    if len(points) < 3:
        return len(points)
    deviations = edge_distances(points[1:-1], points[None, [0, -1]])
    if deviations.max() <= tolerance:
        return 2
    idx = deviations.argmax() + 1
    return (
        sum(
            douglas_peucker(part, tolerance)
            for part in (points[: idx + 1], points[idx:])
        )
        - 1
    )
