"""Convert nested Arrow lists of points to flat NumPy arrays for vectorized batch processing.

Points are represented as complex numbers.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

Polygons = list[list[np.ndarray]]


def flatten_points_array(nested: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the flattened points and the list sizes at each nesting level, outermost first."""
    sizes = []
    while not pa.types.is_struct(nested.type):
        sizes.append(nested.value_lengths().fill_null(0).to_numpy())
        nested = nested.flatten()
    x, y = (axis.to_numpy() for axis in nested.flatten())
    return x + 1j * y, sizes


def build_nested_array(points: np.ndarray, sizes: Sequence[Sequence[int]]) -> pa.Array:
    """Build a nested Arrow array of points; the inverse of ``flatten_points_array``."""
    nested = pa.StructArray.from_arrays([points.real, points.imag], ["x", "y"])
    for level in reversed(sizes):
        nested = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(level)).astype(np.int32), nested
        )
    return nested


def shapes_to_arrow(shapes: Sequence[Polygons]) -> pa.Array:
    """Convert shapes whose rings are NumPy arrays to an Arrow array."""
    polygons = [polygon for shape in shapes for polygon in shape]
    rings = [ring for polygon in polygons for ring in polygon]
    sizes = [list(map(len, level)) for level in (shapes, polygons, rings)]
    return build_nested_array(np.concatenate([[], *rings]), sizes)


def members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each flattened item's parent list index and position in the list."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(sizes) - sizes)[parent_indices],
    )


def ring_neighbour_indices(ring_ids: np.ndarray, step: int) -> np.ndarray:
    """Return the index of each item's next (``step`` 1) or previous (-1) neighbour in its ring."""
    sizes = np.bincount(ring_ids)
    neighbours = np.arange(len(ring_ids)) + step
    wrap_indices = np.flatnonzero(
        np.diff(ring_ids, append=-1) if step > 0 else np.diff(ring_ids, prepend=-1)
    )
    neighbours[wrap_indices] -= step * sizes[ring_ids[wrap_indices]]
    return neighbours


def cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.real * b.imag - a.imag * b.real


def winding_number(starts: np.ndarray, ends: np.ndarray, point: complex) -> int:
    """Return the number of times the edges wind counter-clockwise around the point."""
    return round(np.angle((ends - point) * (starts - point).conj()).sum() / (2 * np.pi))


def contacts(
    edges: np.ndarray, shape_ids: np.ndarray, next_edge: np.ndarray
) -> np.ndarray:
    """Return a 2 x N array of the index pairs of intersecting edges within each shape.

    Consecutive edges that only share an endpoint are excluded.
    """

    def straddles(line: np.ndarray, other: np.ndarray) -> np.ndarray:
        start_side, end_side = (
            cross(directions[line], endpoints[other] - edges[line, 0])
            for endpoints in edges.T
        )
        return start_side * end_side <= 0

    directions = edges[:, 1] - edges[:, 0]
    (west, east), (south, north) = (
        np.sort(axis, axis=1).T for axis in (edges.real, edges.imag)
    )
    order = np.lexsort((west, shape_ids))
    # Complex numbers sort by their real part first.
    sweep_ends = np.searchsorted(
        (shape_ids + 1j * west)[order], (shape_ids + 1j * east)[order], "right"
    )
    active = np.arange(len(order))
    offset = 1
    intersections = [np.empty((2, 0), int)]
    while len(active := active[active + offset < sweep_ends[active]]):
        a = order[active]
        b = order[active + offset]
        offset = offset + 1
        overlaps_y = (south[a] <= north[b]) & (south[b] <= north[a])
        a, b = a[overlaps_y], b[overlaps_y]
        is_candidate = (next_edge[a] != b) & (next_edge[b] != a)
        rotation = directions[a] * directions[b].conj()
        is_candidate |= (cross(directions[a], directions[b]) == 0) & (rotation.real < 0)
        a, b = a[is_candidate], b[is_candidate]
        intersections.append(np.stack([a, b])[:, straddles(a, b) & straddles(b, a)])
    return np.hstack(intersections)


def assemble_polygons(rings: Iterable[np.ndarray]) -> Polygons:
    """Assemble polygons from closed, non-crossing rings oriented with the interior on the left.

    Rounding can flip a sliver's orientation. No shell contains such a ring, so it becomes a shell.
    """
    rings_by_area = [
        (cross(ring[:-1] - ring[0], ring[1:] - ring[0]).sum(), ring) for ring in rings
    ]
    rings_by_area.sort(key=lambda item: item[0])
    polygons = [[ring] for signed_area, ring in rings_by_area if signed_area > 0]
    for hole in (ring for signed_area, ring in rings_by_area if signed_area < 0):
        # A vertex of the hole may touch its shell, but an edge midpoint cannot.
        enclosing_polygons = (
            p
            for p in polygons
            if winding_number(p[0][:-1], p[0][1:], hole[:2].mean()) > 0
        )
        if polygon := next(enclosing_polygons, None):
            polygon.append(hole)
        else:
            polygons.append([hole[::-1]])
    return polygons[::-1]
