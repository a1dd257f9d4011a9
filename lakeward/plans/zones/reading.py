"""Parse, repair and project zone geometries from raw WKT.

A row is *parseable* if its ``geom_wkt`` parses, and *usable* if the repaired geometry has area.
Up to three geometry columns are added: ``written`` (as parsed), ``shape`` (repaired) and
``projected`` (repaired and projected to metres).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.epsg import crs
from lakeward.functions.expressions import make_struct
from lakeward.functions.projections import Step
from lakeward.functions.shapes import bounding_box, reproject_shape, flatten_points
from lakeward.functions.sql import quote_identifier
from lakeward.functions.text import is_blank
from lakeward.functions.validity import GRID_DECIMALS
from lakeward.functions.wkt import format_shape, parse_shape
from lakeward.operators.checks import verdict
from lakeward.operators.columns import with_columns_evaluated_once
from lakeward.operators.dedup import keep_latest
from lakeward.operators.geo.repair import repair, repaired_shape_or_null
from lakeward.operators.sizing import repartition_if_small
from lakeward.operators.stacking import create_local_dataframe
from lakeward.plans.zones.settings import DEFAULTS, ZoneSettings
from lakeward.sources.datasets import ZONES
from lakeward.sources.quarantine import Quarantine
from lakeward.workspace import materialize

# The repair grid is sized for degrees. Scaling metres by a power of two loses no precision.
_APPROX_METRES_PER_DEGREE = 2.0**17


def standardise_deliveries(deliveries: DataFrame, settings: ZoneSettings) -> DataFrame:
    """Map the key column to ``code_zone`` and the geometry, in degrees, to ``geom_wkt``.

    Geometries in another CRS are repaired before reprojection, while their edges are straight.
    Unusable ones keep their WKT, prefixed with the CRS name so that they fail to parse downstream.
    """
    code, wkt = (
        F.col(quote_identifier(name))
        for name in (settings.key_column, settings.geometry_column)
    )
    standardised_df = deliveries.withColumns(
        {"code_zone": code.cast("string"), "geom_wkt": wkt}
    )
    to_degrees = crs(settings.source_crs).inverse
    if not to_degrees:
        return standardised_df

    def scale_by(factor: Column) -> Step:
        return lambda point: make_struct(x=point["x"] * factor, y=point["y"] * factor)

    bbox = bounding_box(flatten_points("_given"))
    unit = F.col("_unit")
    in_metres = F.greatest(*map(F.abs, bbox.columns().values())) > 180
    repaired_df = with_columns_evaluated_once(
        repartition_if_small(standardised_df),
        _given=parse_shape("geom_wkt", to_degrees),
        _unit=F.when(in_metres, _APPROX_METRES_PER_DEGREE).otherwise(1.0),
        _small=reproject_shape("_given", (scale_by(1 / unit),)),
        _valid=repair("_small"),
    )
    converted_wkt = format_shape("_valid", GRID_DECIMALS, (scale_by(unit), *to_degrees))
    unusable_wkt = F.when(
        ~is_blank("geom_wkt"), F.concat(F.lit(f"{settings.source_crs};"), "geom_wkt")
    )
    converted_df = repaired_df.withColumn(
        "geom_wkt", F.coalesce(converted_wkt, unusable_wkt)
    )
    return converted_df.drop("_given", "_unit", "_small", "_valid")


def parse_geometries(df: DataFrame) -> DataFrame:
    """Parse ``geom_wkt`` into ``written``, which is null where parsing fails."""
    return with_columns_evaluated_once(
        repartition_if_small(df), written=parse_shape("geom_wkt")
    )


def filter_parseable(df: DataFrame) -> DataFrame:
    """Return the rows whose WKT parses, with the parsed geometry in ``written``."""
    return parse_geometries(df).filter(F.isnotnull("written"))


def repaired(df: DataFrame) -> DataFrame:
    """Add the repaired ``shape`` column to parsed rows, unless it already exists."""
    return (
        df
        if "shape" in df.columns
        else with_columns_evaluated_once(df, shape=repair("written"))
    )


def with_projected_shape(df: DataFrame, settings: ZoneSettings = DEFAULTS) -> DataFrame:
    """Add ``projected`` to parsed rows. Geometries are repaired in degrees before projection."""
    return with_columns_evaluated_once(
        repaired(df), projected=reproject_shape("shape", settings.projection.forward)
    )


def usable(df: DataFrame, settings: ZoneSettings = DEFAULTS) -> DataFrame:
    """Return the rows whose repaired geometry has area, with all three geometry columns."""
    return with_projected_shape(filter_parseable(df), settings).filter(has_area())


def has_area() -> Column:
    """Check whether the repaired ``shape`` has a non-zero area."""
    return F.size("shape") > 0


def get_latest_zones(
    deliveries: DataFrame, settings: ZoneSettings = DEFAULTS
) -> DataFrame:
    """Return the latest usable row for each non-blank code, with its ``projected`` geometry."""
    usable_df = usable(deliveries.filter(~is_blank("code_zone")), settings)
    zones = usable_df.select(
        "code_zone", "row_seq", "type_zone", "population", "projected"
    )
    return keep_latest(zones, ["code_zone"], "row_seq")


def quarantine_unparseable(deliveries: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Return the successfully parsed rows that have a code, and quarantine the rest."""
    return _quarantine_rejected(
        parse_geometries(deliveries).withColumn("reason", _rejection_reason()),
        quarantine,
    )


def quarantine_unusable(
    deliveries: DataFrame, quarantine: Quarantine, require_code: bool = True
) -> DataFrame:
    """Return the usable rows, parsed and repaired, and quarantine the rest."""
    # Most geometries need no repair, so leave ``shape`` null for those to avoid storing them twice.
    repaired_df = with_columns_evaluated_once(
        parse_geometries(deliveries), shape=repaired_shape_or_null("written")
    )
    reason = _rejection_reason(require_code).when(~has_area(), "no_area")
    valid_df = _quarantine_rejected(
        repaired_df.withColumn("reason", reason), quarantine
    )
    return valid_df.withColumn("shape", F.coalesce("shape", "written"))


def get_zone_quarantine(spark: SparkSession, path: str) -> Quarantine:
    """Return the quarantine table for rejected zone rows at ``path``."""
    return Quarantine(spark, path, ZONES.schema, "row_seq")


@dataclass(frozen=True)
class IngestResult:
    """Ingested rows with their ``verdict``, and a one-row report that fails if no row parses."""

    rows: DataFrame
    report: DataFrame


def ingest_zones(deliveries: DataFrame, path: str) -> IngestResult:
    """Validate raw rows and write them to ``path``, partitioned by ``verdict``, in a single pass.

    ``verdict=ok`` holds the accepted rows with their parsed geometry and its polygon, ring and
    point counts. The other partitions hold the quarantined rows with their original WKT.
    """
    validated_df = parse_geometries(deliveries).withColumn(
        "verdict", _rejection_reason().otherwise("ok")
    )
    arrays_to_count = {
        "nb_polygons": F.col("written"),
        "nb_rings": F.flatten("written"),
        "nb_points": flatten_points("written"),
    }
    is_accepted = F.col("verdict") == "ok"
    output_df = validated_df.withColumns(
        {
            name: F.when(is_accepted, F.size(array))
            for name, array in arrays_to_count.items()
        }
    )
    spark = deliveries.sparkSession
    observation = Observation()
    output_df.observe(observation, F.count("written").alias("nb")).write.parquet(
        path, partitionBy="verdict"
    )
    stored_df = (
        spark.read.schema(output_df.schema).parquet(path).select(*output_df.columns)
    )
    report = create_local_dataframe(
        spark, [("some_readable", observation.get["nb"])], "test string, valeur bigint"
    )
    return IngestResult(stored_df, report.select("*", verdict(F.col("valeur") > 0)))


def _rejection_reason(require_code: bool = True) -> Column:
    """Return the rejection reason for a parsed row, or null if it can be loaded."""
    return (
        F.when(is_blank("geom_wkt"), "no_geometry")
        .when(is_blank("code_zone") & F.lit(require_code), "no_code")
        .when(F.isnull("written"), "unreadable")
    )


def _quarantine_rejected(validated_df: DataFrame, quarantine: Quarantine) -> DataFrame:
    rejected_wkt = F.when(F.isnotnull("reason"), F.col("geom_wkt"))
    materialized_df = materialize(
        validated_df.withColumn("geom_wkt", rejected_wkt), "parsed-zones"
    )
    quarantine.add(materialized_df.filter(F.isnotnull("reason")))
    return materialized_df.filter(F.isnull("reason")).drop("reason", "geom_wkt")
