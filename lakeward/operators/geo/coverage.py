"""Estimate the area of target shapes covered by other shapes, counting overlaps once.

The estimate uses parallel scanlines. Each boundary crossing changes the number of covering shapes
by one, and a running sum along the scanline gives its covered intervals. Shapes are never compared
pairwise, so dense areas cost no more than sparse ones.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.expressions import make_struct, cache_per_application
from lakeward.functions.plane import Edge
from lakeward.functions.shapes import reproject_shape, map_all_edges, orient_rings

# Scanline angle in radians, chosen so that east-west boundaries are not parallel to the scanlines.
_SCANLINE_SLANT = 0.4
# Crossings are quantized to this many steps per line spacing, which bounds the rows per scanline.
_STEPS_PER_SPACING = 20


def estimate_covered_area(
    covers_df: DataFrame, targets_df: DataFrame, key: str, shape: str, spacing: float
) -> DataFrame:
    """Return the ``key`` and estimated ``covered_area`` of each target.

    Both inputs must hold valid shapes in metres. Targets that no scanline intersects are omitted.
    The error along a boundary is at most half the ``spacing`` either way and largely cancels out.
    """
    depth_changes_df = (
        _find_scanline_crossings(covers_df, [], shape, spacing)
        .groupBy("line", "step")
        .agg(F.sum("enters").alias("covers_added"))
        .filter(F.col("covers_added") != 0)
    )
    target_crossings_df = _find_scanline_crossings(targets_df, [key], shape, spacing)

    scanline_window = Window.partitionBy("line").orderBy("step")
    running_window = scanline_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    depth_before = F.sum("covers_added").over(running_window) - F.zeroifnull(
        "covers_added"
    )
    covered_length = F.when(
        depth_before > 0, F.col("step") - F.lag("step").over(scanline_window)
    ).otherwise(0)
    # A target's covered length is the cumulative coverage at each exit minus that at each entry.
    target_covered_steps = F.sum(-F.col("enters") * F.col("covered"))
    return (
        depth_changes_df.unionByName(target_crossings_df, allowMissingColumns=True)
        .withColumn("stretch", covered_length)
        .withColumn("covered", F.sum("stretch").over(scanline_window))
        .filter(F.isnotnull("enters"))
        .groupBy(key)
        .agg(
            (target_covered_steps * (spacing**2 / _STEPS_PER_SPACING)).alias(
                "covered_area"
            )
        )
    )


def _find_scanline_crossings(
    df: DataFrame, keys: Sequence[str], shape: str, spacing: float
) -> DataFrame:
    """Return each crossing's ``line`` and ``step``, with ``enters`` 1 on entry and -1 on exit."""
    edge = Edge.named()
    first_line = F.floor(edge.box.south) + 1
    last_line = F.floor(edge.box.north)
    x = edge.x1 + edge.direction.x * (F.col("line") - edge.y1) / edge.direction.y
    return (
        df.select(*keys, F.inline(_edges_in_scanline_coordinates(shape, spacing)))
        .filter(first_line <= last_line)
        .withColumn("line", F.explode(F.sequence(first_line, last_line)))
        .select(
            *keys,
            "line",
            F.floor(x * _STEPS_PER_SPACING).alias("step"),
            F.when(edge.y2 < edge.y1, 1).otherwise(-1).alias("enters"),
        )
    )


@cache_per_application
def _edges_in_scanline_coordinates(shape: str, spacing: float) -> Column:
    """Return the edges, interior on the left, in coordinates where scanline n lies at y = n."""
    cos = math.cos(_SCANLINE_SLANT) / spacing
    sin = math.sin(_SCANLINE_SLANT) / spacing

    def rotate_and_scale(point: Column) -> Column:
        x, y = point["x"], point["y"]
        return make_struct(x=cos * x + sin * y, y=cos * y - sin * x)

    return map_all_edges(
        reproject_shape(orient_rings(shape), (rotate_and_scale,)), Edge.packed
    )
