"""Spatial joins of points (from ``located``) with zones (from ``get_latest_zones``) and regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.operators.geo.index import GridIndex, index_points, index_shapes
from lakeward.operators.geo.overlay import points_in_shapes
from lakeward.operators.geo.proximity import find_nearest_shapes
from lakeward.operators.geo.tagging import tag_points
from lakeward.operators.joins import lookup_join
from lakeward.workspace import materialize


def count_per_zone(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Count points and distinct labels in each zone, boundary included. Empty zones get 0.

    Identical geometries are deduplicated before the spatial join, and their zones share the counts.
    """
    geometry_hash = F.sha2(F.to_json("projected"), 256).alias("outline")
    hashed_zones = materialize(
        zones.select("code_zone", "type_zone", "projected", geometry_hash), "zones"
    )
    geometries = hashed_zones.select("outline", "projected").dropDuplicates(["outline"])
    index = index_shapes(geometries, ["outline"], "projected")
    counts = (
        points_in_shapes(index_points(points.select("val1", "x", "y")), index)
        .groupBy("outline")
        .agg(
            F.count("*").alias("nb_points"), F.count_distinct("val1").alias("nb_labels")
        )
    )
    return (
        lookup_join(hashed_zones.drop("projected"), counts, ["outline"], "left")
        .drop("outline")
        .fillna(0)
    )


def with_nearest_zone(
    points: DataFrame, zones: DataFrame, max_distance: float
) -> DataFrame:
    """Add the nearest zone's ``code_zone`` and ``distance_m``; null beyond ``max_distance`` metres.

    The smallest code breaks ties, so only that zone is measured among those of identical geometry.
    """
    geometries = zones.groupBy("projected").agg(F.min("code_zone").alias("code_zone"))
    nearest = find_nearest_shapes(
        points, index_shapes(geometries, ["code_zone"], "projected", max_distance)
    )
    return lookup_join(
        points, nearest.withColumnRenamed("distance", "distance_m"), ["x", "y"], "left"
    )


def count_per_region(points: DataFrame, regions: GridIndex) -> DataFrame:
    """Count points per non-empty region. Unmatched points are grouped under a null ``ordinal``."""
    tagged_points = tag_points(points.select("x", "y"), regions)
    return tagged_points.groupBy("ordinal", "code_region").agg(
        F.count("*").alias("nb_points")
    )
