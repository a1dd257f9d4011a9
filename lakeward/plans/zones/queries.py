"""Zone jobs and analyses over the input tables in ``data_dir``, using default settings."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.shapes import area, flatten_points
from lakeward.functions.validity import GRID_DECIMALS, check_validity
from lakeward.functions.wkt import format_shape, is_multipolygon
from lakeward.operators.columns import with_columns_evaluated_once
from lakeward.operators.geo.reproject import transform_coordinates
from lakeward.parallel import run_concurrently
from lakeward.plans.zones import reading
from lakeward.plans.zones.settings import DEFAULTS
from lakeward.sources.datasets import REGIONS, ZONES
from lakeward.workspace import create_scratch_folder

log = logging.getLogger(__name__)


def zone_vertices_lambert93(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parseable geometry's raw vertices, numbered from 1, with Lambert-93 metres."""
    vertices = (
        reading.filter_parseable(ZONES.read(spark, data_dir))
        .select("row_seq", F.posexplode("written").alias("polygon", "rings"))
        .select("*", F.posexplode("rings").alias("ring", "points"))
        .select("*", F.posexplode("points").alias("point", "place"))
        .select(
            "row_seq",
            *(
                (F.col(part) + 1).alias(f"{part}_no")
                for part in ("polygon", "ring", "point")
            ),
            F.col("place.x").alias("longitude"),
            F.col("place.y").alias("latitude"),
        )
    )
    projection_steps = DEFAULTS.projection.forward
    return transform_coordinates(
        vertices, projection_steps, ("longitude", "latitude"), ("x", "y")
    )


def zone_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validity and self-intersection count of each parseable geometry."""
    validated = with_columns_evaluated_once(
        reading.filter_parseable(ZONES.read(spark, data_dir)),
        verdict=check_validity("written"),
    )
    return validated.select("row_seq", "code_zone", "verdict.*")


def zone_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired geometries with polygon and hole counts and area in square degrees."""
    return reading.repaired(
        reading.filter_parseable(ZONES.read(spark, data_dir))
    ).select(
        "row_seq",
        F.size("shape").alias("nb_polygons"),
        (F.size(F.flatten("shape")) - F.size("shape")).alias("nb_holes"),
        area("shape").alias("area_deg2"),
        format_shape("shape", GRID_DECIMALS).alias("repaired_wkt"),
    )


def _zones_and_regions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return ZONES.read(spark, data_dir), REGIONS.read(spark, data_dir)
