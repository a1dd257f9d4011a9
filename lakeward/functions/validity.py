"""Shape validation under the OGC Simple Features rules, treating degrees as planar coordinates.

Each shape is validated within its own row, so no shuffle is needed. Coordinates are first snapped
to a grid of 1e-12 degrees. This makes their differences exact, so points that are collinear as
written are detected as collinear.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeward.functions.expressions import (
    ColumnOrName,
    as_column,
    let,
    make_struct,
    cache_per_application,
)
from lakeward.functions.plane import Edge, Point
from lakeward.functions.shapes import bounding_box, map_edges, signed_area

GRID_DECIMALS = 12
GRID_SCALE = 10.0**GRID_DECIMALS


@cache_per_application
def check_validity(shape: ColumnOrName) -> Column:
    """Return a struct of ``is_valid`` and ``nb_crossings``, the number of crossing edge pairs."""
    shape = as_column(shape)

    def validate_edges(rings: Column, edges: Column) -> Column:
        def build_result(intersections: Column) -> Column:
            crossings = F.filter(
                intersections, lambda pair: F.size(pair["points"]) == 0
            )
            return make_struct(
                is_valid=_satisfies_validity_rules(rings, edges, intersections),
                nb_crossings=F.size(crossings),
            )

        return let(_find_edge_intersections(edges), build_result)

    def validate_rings(rings: Column) -> Column:
        return let(
            _sort_edges_west_to_east(rings), lambda edges: validate_edges(rings, edges)
        )

    valid_result = make_struct(is_valid=F.lit(True), nb_crossings=F.lit(0))
    return F.when(_is_star_shaped(shape), valid_result).when(
        shape.isNotNull(), let(_snap_rings_to_grid(shape), validate_rings)
    )


def _is_star_shaped(shape: Column) -> Column:
    """Check for a single ring that winds once, monotonically, around its bounding box centre.

    Most shapes take this fast path.
    """
    ring = shape[0][0]
    bbox = bounding_box(ring)
    # Cross products must be large enough to keep their sign after snapping to the grid.
    tolerance = 20 / GRID_SCALE * bbox.longest_side

    def winds_once_around(point: Column) -> Column:
        origin = Point.of(point)
        cross_products = map_edges(
            ring, lambda e: F.when((e.x1 != e.x2) | (e.y1 != e.y2), e.turn(origin))
        )
        crosses_upward = map_edges(
            ring, lambda e: (e.y1 <= origin.y) & (e.y2 > origin.y)
        )
        margin = let(
            cross_products,
            lambda values: F.greatest(F.array_min(values), -F.array_max(values)),
        )
        is_monotonic = F.coalesce(margin > tolerance, F.lit(False))
        return is_monotonic & (F.size(F.array_remove(crosses_upward, False)) == 1)

    centre = make_struct(x=(bbox.west + bbox.east) / 2, y=(bbox.south + bbox.north) / 2)
    return (F.size(F.flatten(shape)) == 1) & let(centre, winds_once_around)


def _snap_rings_to_grid(shape: Column) -> Column:
    """Snap each ring to the grid and drop consecutive duplicate points.

    Returns one struct per ring with its ``polygon`` index, ``hole`` flag and ``points``.
    """

    def snap_point(point: Column) -> Column:
        # Adding 0.0 normalizes negative zero.
        return Point(
            *(F.rint(point[axis] * GRID_SCALE) + 0.0 for axis in "xy")
        ).packed()

    def drop_consecutive_duplicates(points: Column) -> Column:
        return F.filter(
            points, lambda point, i: ~point.eqNullSafe(F.get(points, i - 1))
        )

    def snap_polygon(polygon: Column, polygon_index: Column) -> Column:
        def snap_ring(ring: Column, ring_index: Column) -> Column:
            points = let(F.transform(ring, snap_point), drop_consecutive_duplicates)
            return make_struct(
                polygon=polygon_index, hole=ring_index > 0, points=points
            )

        return F.transform(polygon, snap_ring)

    return F.flatten(F.transform(shape, snap_polygon))


def _sort_edges_west_to_east(rings: Column) -> Column:
    """Return all edges, sorted from west to east.

    Each edge has its bounding box, its ``ring`` index, its index in that ring (``at``) and the
    index of the following edge (``next``).
    """

    def build_ring_edges(ring: Column, ring_index: Column) -> Column:
        points = ring["points"]
        num_edges = F.size(points) - 1

        def build_edge(head: Column, i: Column) -> Column:
            edge = Edge(points[i]["x"], points[i]["y"], head["x"], head["y"])
            indices = {"ring": ring_index, "at": i, "next": (i + 1) % num_edges}
            return make_struct(**edge.box.columns(), **edge.columns(), **indices)

        return F.transform(F.slice(points, 2, num_edges), build_edge)

    return F.sort_array(F.flatten(F.transform(rings, build_ring_edges)))


def _find_edge_intersections(edges: Column) -> Column:
    """Find edge pairs ``a`` and ``b`` that intersect other than by being adjacent in a ring.

    ``points`` holds their touch points: none if they cross and two if they overlap. Each edge is
    compared only with later edges that start within its x range, found by binary search.
    """
    exponents = F.sequence(F.log2(F.size(edges) + 1).cast("int"), F.lit(0), F.lit(-1))
    powers_of_two = F.transform(
        exponents, lambda exponent: F.pow(F.lit(2), exponent).cast("int")
    )

    def sweep_edges(steps: Column) -> Column:
        def find_intersections(a: Column, index: Column) -> Column:
            def binary_search_step(last_index: Column, step: Column) -> Column:
                overlaps_x = F.get(edges, last_index + step)["west"] <= a["east"]
                return F.when(overlaps_x, last_index + step).otherwise(last_index)

            def build_intersection(b: Column) -> Column:
                return make_struct(a=a, b=b, points=Edge.of(a).touch_points(Edge.of(b)))

            candidates = F.slice(
                edges, index + 2, F.aggregate(steps, index, binary_search_step) - index
            )
            return F.transform(
                F.filter(candidates, lambda b: _edges_intersect(a, b)),
                build_intersection,
            )

        return F.flatten(F.transform(edges, find_intersections))

    return let(powers_of_two, sweep_edges)


def _edges_intersect(a: Column, b: Column) -> Column:
    edge_a, edge_b = Edge.of(a), Edge.of(b)
    overlaps_y = (b["south"] <= a["north"]) & (a["south"] <= b["north"])
    are_adjacent = ((a["next"] == b["at"]) | (b["next"] == a["at"])) & (
        a["ring"] == b["ring"]
    )
    return overlaps_y & F.when(are_adjacent, edge_a.opposes(edge_b)).otherwise(
        edge_a.meets(edge_b)
    )


def _satisfies_validity_rules(
    rings: Column, edges: Column, intersections: Column
) -> Column:
    def is_invalid_intersection(pair: Column) -> Column:
        return (F.size(pair["points"]) != 1) | (pair["a"]["ring"] == pair["b"]["ring"])

    has_valid_topology = _has_valid_nesting(
        rings, edges, intersections
    ) & _interiors_are_connected(rings, intersections)
    return (
        F.when(F.exists(rings, lambda ring: F.size(ring["points"]) < 4), False)
        .when(F.exists(intersections, is_invalid_intersection), False)
        .when(F.size(rings) > 1, has_valid_topology)
        .otherwise(True)
    )


def _has_valid_nesting(rings: Column, edges: Column, intersections: Column) -> Column:
    """Check that holes are inside their own shell, polygons do not overlap, and no rings cross.

    A west-to-east scanline must exit each polygon it enters before entering another. Since no
    edges cross, it is enough to check the scanlines just above each ring's lowest point and just
    above and below each touch point.
    """

    def make_scanlines(ys: Column, y_offset: float) -> Column:
        return F.transform(
            F.array_distinct(ys), lambda y: make_struct(y=y, side=F.lit(y_offset))
        )

    def find_crossings(scanline: Column, interior_on_left: Column) -> Column:
        def build_crossing(edge_struct: Column) -> Column:
            edge = Edge.of(edge_struct)
            inverse_slope = edge.direction.x / edge.direction.y
            return make_struct(
                x=F.rint(edge.x1 + (scanline["y"] - edge.y1) * inverse_slope),
                lean=scanline["side"] * inverse_slope,
                enters=(edge.y2 < edge.y1) == interior_on_left[edge_struct["ring"]],
                polygon=rings[edge_struct["ring"]]["polygon"],
            )

        scan_y = scanline["y"] + scanline["side"]
        crossed_edges = F.filter(
            edges, lambda edge: (edge["south"] < scan_y) & (edge["north"] > scan_y)
        )
        return F.sort_array(F.transform(crossed_edges, build_crossing))

    def check_scanlines(interior_on_left: Column) -> Column:
        return F.forall(
            scanlines,
            lambda line: let(
                find_crossings(line, interior_on_left), _crossings_alternate
            ),
        )

    min_ys = F.transform(rings, lambda ring: F.array_min(ring["points"]["y"]))
    touch_ys = F.flatten(intersections["points"])["y"]
    scanlines = F.concat(
        make_scanlines(F.concat(min_ys, touch_ys), 0.5), make_scanlines(touch_ys, -0.5)
    )
    orientations = F.transform(
        rings, lambda ring: (signed_area(ring["points"]) > 0) != ring["hole"]
    )
    return let(orientations, check_scanlines)


def _crossings_alternate(walls: Column) -> Column:
    def is_expected_crossing(crossing: Column, i: Column) -> Column:
        exits_same_polygon = ~crossing["enters"] & (
            crossing["polygon"] == walls[i - 1]["polygon"]
        )
        return F.when(i % 2 == 0, crossing["enters"]).otherwise(exits_same_polygon)

    return ~F.array_contains(F.transform(walls, is_expected_crossing), False)


def _interiors_are_connected(rings: Column, intersections: Column) -> Column:
    """Check that no cycle of touching rings disconnects a polygon's interior.

    Rings are merged into connected components, one touch point at a time. If there is no cycle, a
    point shared by k rings reduces the number of components by k - 1.
    """

    def to_ring_touch(intersection: Column) -> Column:
        a = intersection["a"]["ring"]
        b = intersection["b"]["ring"]
        location = make_struct(
            polygon=rings[a]["polygon"], points=intersection["points"]
        )
        same_polygon = rings[a]["polygon"] == rings[b]["polygon"]
        return F.when(same_polygon, make_struct(place=location, rings=F.array(a, b)))

    def group_by_location(touches: Column) -> Column:
        def rings_at(location: Column) -> Column:
            matching_touches = F.filter(
                touches, lambda touch: touch["place"] == location
            )
            return F.array_distinct(F.flatten(matching_touches["rings"]))

        return F.transform(F.array_distinct(touches["place"]), rings_at)

    def merge_components(labels: Column, ring_group: Column) -> Column:
        def relabel(label: Column) -> Column:
            is_connected = F.exists(
                ring_group, lambda ring_index: labels[ring_index] == label
            )
            return F.when(is_connected, labels[ring_group[0]]).otherwise(label)

        return F.transform(labels, relabel)

    def is_acyclic(ring_groups: Column) -> Column:
        components = F.array_distinct(
            F.aggregate(
                ring_groups, F.transform(rings, lambda _, i: i), merge_components
            )
        )
        return F.size(rings) - F.size(components) == F.size(
            F.flatten(ring_groups)
        ) - F.size(ring_groups)

    return let(
        let(
            F.array_compact(F.transform(intersections, to_ring_touch)),
            group_by_location,
        ),
        is_acyclic,
    )
