"""Reproject point columns between coordinate reference systems."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.epsg import crs
from lakeward.functions.expressions import make_struct, cache_per_application
from lakeward.functions.projections import Crs, Step, Steps


def reproject(
    points: DataFrame,
    source: int | str | Crs,
    target: int | str | Crs,
    input_cols: tuple[str, str] = ("longitude", "latitude"),
    output_cols: tuple[str, str] = ("x", "y"),
) -> DataFrame:
    """Reproject ``input_cols`` into ``output_cols``, both in (east, north) axis order.

    No rows are dropped. Both outputs are null if a coordinate is null or NaN, the longitude or
    latitude is out of range, or the target CRS cannot represent the point.
    """
    source, target = crs(source), crs(target)
    bounds_check = (
        _null_if_out_of_bounds
        if target.shows_poles
        else _null_if_polar_or_out_of_bounds
    )
    steps = (*source.inverse, bounds_check, *target.forward, _null_if_not_finite)
    return transform_coordinates(points, steps, input_cols, output_cols)


def transform_coordinates(
    points: DataFrame,
    steps: Steps,
    input_cols: tuple[str, str],
    output_cols: tuple[str, str],
) -> DataFrame:
    """Apply projection ``steps`` to a pair of coordinate columns, without range validation."""
    x, y = (F.col(name).cast("double") for name in input_cols)
    points = points.withColumn("_point", make_struct(x=x, y=y))
    for step in steps:
        points = points.withColumn("_point", _apply_step(step, "_point"))
    results = {name: F.col("_point")[axis] for name, axis in zip(output_cols, "xy")}
    return points.withColumns(results).drop("_point")


@cache_per_application
def _apply_step(step: Step, point: str) -> Column:
    return step(F.col(point))


def _null_if_out_of_bounds(point: Column) -> Column:
    return F.when((F.abs(point["x"]) <= 180) & (F.abs(point["y"]) <= 90), point)


def _null_if_polar_or_out_of_bounds(point: Column) -> Column:
    return F.when((F.abs(point["x"]) <= 180) & (F.abs(point["y"]) < 90), point)


def _null_if_not_finite(point: Column) -> Column:
    return F.when(F.abs(point["x"]) + F.abs(point["y"]) < math.inf, point)
