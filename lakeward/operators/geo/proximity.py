"""Exact distance joins: pairs of nearby shapes, and the nearest shape to each point.

The distance between two known vertices is an upper bound, and the distance between two bounding
boxes is a lower bound. Together they prune most edges before any exact distance is computed. Edges
are exploded rather than iterated in a lambda, which keeps the inner loop in generated code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.expressions import make_struct, cache_per_application
from lakeward.functions.plane import Box, Edge, Point
from lakeward.operators.columns import with_columns_evaluated_once
from lakeward.operators.geo.index import GridIndex, candidate_pairs, index_points
from lakeward.operators.geo.overlay import one_lies_in_other, piece_holds_point
from lakeward.operators.geo.pieces import SIDES
from lakeward.workspace import materialize

_FACING_SIDES = (
    ("west", "east"),
    ("south", "north"),
    ("east", "west"),
    ("north", "south"),
)
# Pad upper bounds slightly: distances to a vertex and to an edge through it can round differently.
_TOLERANCE_FACTOR = 1 + 1e-9


def find_nearby_shape_pairs(shapes: GridIndex, grouped: bool = False) -> DataFrame:
    """Return keys ``a`` < ``b`` and ``distance`` for shape pairs within twice the index margin.

    The distance is 0 when the shapes touch, overlap or one contains the other. With ``grouped``,
    multiple shapes may share a key: distances are then computed between groups, and shapes in the
    same group are not compared.
    """
    (key,) = shapes.keys
    max_distance_sq = (2 * shapes.margin) ** 2
    a = F.col(f"a_{key}")
    b = F.col(f"b_{key}")
    box_a = Box.named("a_")
    box_b = Box.named("b_")
    is_candidate = (a < b) & (box_a.squared_gap(box_b) <= max_distance_sq)
    pairs = candidate_pairs(
        shapes, shapes, is_candidate, across=key if grouped else None
    )

    offsets = (
        Point.named(f"a_{side_a}_tip.") - Point.named(f"b_{side_b}_tip.")
        for side_a, side_b in _FACING_SIDES
    )
    upper_bound = F.least(
        F.lit(max_distance_sq), *(offset.squared_length for offset in offsets)
    )
    # If one shape contains the other, use the same edge on both sides so that the distance is 0.
    edges_a = F.when(one_lies_in_other(), F.slice("b_edges", 1, 1)).otherwise(
        F.col("a_edges")
    )
    edge_box_a = Edge.named("mine.").box
    edge_box_b = Edge.named("theirs.").box
    return (
        with_columns_evaluated_once(pairs, own_edges=edges_a, bound=upper_bound)
        .withColumn("mine", F.explode("own_edges"))
        .filter(edge_box_a.squared_gap(box_b) <= F.col("bound"))
        .withColumn("theirs", F.explode("b_edges"))
        .filter(edge_box_a.squared_gap(edge_box_b) <= F.col("bound"))
        .groupBy(a.alias("a"), b.alias("b"))
        .agg(F.min(_squared_edge_distance("mine", "theirs")).alias("squared"))
        .filter(F.col("squared") <= max_distance_sq)
        .select("a", "b", F.sqrt("squared").alias("distance"))
    )


def find_nearest_shapes(points: DataFrame, shapes: GridIndex) -> DataFrame:
    """Return the key and ``distance`` of the nearest shape for each distinct ``x`` and ``y``.

    Only shapes within the index margin are considered. The distance is 0 inside a shape, and ties
    go to the smaller key. The first join resolves points inside a shape and computes an upper
    bound on the distance for the rest. The second computes edge distances only for those remaining
    points, and only within that bound.
    """
    (key,) = shapes.keys
    max_distance_sq = shapes.margin**2
    point = Point.named("a_")
    point_cols = (point.x.alias("x"), point.y.alias("y"))
    box_distance_sq = point.box.squared_gap(Box.named("b_"))
    vertex_distance_sq = F.least(
        *((point - Point.named(f"b_{side}_tip.")).squared_length for side in SIDES)
    )
    distinct_points = materialize(points.select("x", "y").distinct(), "places")
    pairs = candidate_pairs(
        index_points(distinct_points), shapes, box_distance_sq <= max_distance_sq
    )
    classified = (
        with_columns_evaluated_once(
            pairs,
            holder=F.when(
                (box_distance_sq == 0) & piece_holds_point(), F.col(f"b_{key}")
            ),
        )
        .groupBy(*point_cols)
        .agg(F.min("holder").alias(key), F.min(vertex_distance_sq).alias("bound"))
        .withColumn(
            "bound", F.least(F.lit(max_distance_sq), F.col("bound") * _TOLERANCE_FACTOR)
        )
    )
    classified = materialize(classified, "screened-places")
    inside = classified.filter(F.isnotnull(key)).select(
        "x", "y", key, F.lit(0.0).alias("distance")
    )

    outside = index_points(classified.filter(F.isnull(key)).drop(key))
    return inside.union(
        candidate_pairs(outside, shapes, box_distance_sq <= F.col("a_bound"))
        .withColumn("edge", F.explode("b_edges"))
        .withColumn("squared", Edge.named("edge.").squared_distance_to(point))
        .filter(F.col("squared") <= F.col("a_bound"))
        .groupBy(*point_cols)
        .agg(
            F.min(make_struct(squared=F.col("squared"), key=F.col(f"b_{key}"))).alias(
                "best"
            )
        )
        .select("x", "y", "best.key", F.sqrt("best.squared"))
    )


@cache_per_application
def _squared_edge_distance(a: str, b: str) -> Column:
    return Edge.named(f"{a}.").squared_distance(Edge.named(f"{b}."))
