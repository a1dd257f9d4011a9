"""Jobs for geolocated readings, run on the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.geo.kmeans import find_centres
from lakeward.operators.geo.reproject import transform_coordinates, reproject
from lakeward.plans.points import placing
from lakeward.plans.zones.reading import get_latest_zones
from lakeward.plans.zones.settings import DEFAULTS
from lakeward.sources.datasets import POINTS, ZONES
from lakeward.sources.versioned import VersionedTable
from lakeward.workspace import create_scratch_folder


def points_reproject_any_crs(
    spark: SparkSession, data_dir: str, source_epsg: int = 4326, target_epsg: int = 3035
) -> DataFrame:
    """Reproject each point to ``x`` and ``y`` in the target CRS, LAEA Europe by default."""
    reprojected = reproject(POINTS.read(spark, data_dir), source_epsg, target_epsg)
    epsg_codes = {"source_crs": source_epsg, "target_crs": target_epsg}
    return reprojected.withColumns(
        {name: F.lit(f"EPSG:{code}") for name, code in epsg_codes.items()}
    )
