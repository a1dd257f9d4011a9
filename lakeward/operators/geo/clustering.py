"""Single-linkage clustering of shapes by distance."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.operators.components import connected_components, relabel
from lakeward.operators.geo.index import index_shapes
from lakeward.operators.geo.proximity import find_nearby_shape_pairs


def cluster_shapes(df: DataFrame, shape: str, distance: float) -> DataFrame:
    """Add a ``cluster`` label shared by shapes connected through neighbours within ``distance``.

    Enumerating all nearby pairs would take quadratic time in dense areas. Shapes whose first
    vertices fall in the same or adjacent small grid cells are always within range, so they are
    merged first without comparison. Distances are then computed only between the resulting groups.

    ``df`` is scanned several times, so it should be materialized.
    """
    cell_size = 0.999 * distance / math.sqrt(8)
    cell_x, cell_y = (F.floor(F.col(shape)[0][0][0][axis] / cell_size) for axis in "xy")

    def corner_key(dx: int, dy: int) -> Column:
        return F.concat_ws(" ", cell_x + dx, cell_y + dy)

    # Cells are adjacent exactly when they share a corner, so linking each cell's four is enough.
    gridded_df = df.withColumn("cluster", corner_key(0, 0))
    corner_edges_df = gridded_df.select(
        "cluster",
        F.explode(F.array(corner_key(0, 1), corner_key(1, 0), corner_key(1, 1))),
    )
    preclustered_df = relabel(
        gridded_df,
        "cluster",
        connected_components(corner_edges_df.toDF("a", "b").distinct()),
    )

    shapes_df = preclustered_df.select("cluster", shape).distinct()
    index = index_shapes(shapes_df, ["cluster"], shape, distance / 2)
    nearby_pairs_df = find_nearby_shape_pairs(index, grouped=True)
    return relabel(preclustered_df, "cluster", connected_components(nearby_pairs_df))
