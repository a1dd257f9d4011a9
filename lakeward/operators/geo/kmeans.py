"""K-means clustering of 2D points with deterministic initialization."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lakeward.functions.expressions import cache_per_application
from lakeward.functions.plane import Point
from lakeward.operators.stacking import create_local_dataframe
from lakeward.workspace import materialize

Centre = tuple[float, float]


class _Cluster(NamedTuple):
    """Statistics for one cluster: point count, squared error and mean offset from its centre."""

    centre: Centre
    points: int
    error: float
    dx: float
    dy: float

    @property
    def mean(self) -> Centre:
        return self.centre[0] + self.dx, self.centre[1] + self.dy

    @property
    def gain(self) -> float:
        """The reduction in squared error from moving the centre to the cluster mean."""
        return self.points * (self.dx**2 + self.dy**2)


def find_centres(
    points: DataFrame, grid_size: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Cluster ``points`` by ``x`` and ``y`` and return ``grid_size`` squared centres.

    If there are fewer distinct points than that, return one centre per distinct point.

    Lloyd's algorithm is initialized with the cell means of a regular grid, so the result is never
    worse than that grid. It stops when another iteration would reduce the error by less than the
    relative ``tolerance``. Each iteration is one scan that returns a row per centre, without
    shuffling the points. No cluster is left empty.
    """
    coords = materialize(points.select("x", "y"), "places")
    nb_centres, centres = _grid_means(coords, grid_size)
    clusters = []
    while centres:
        if len(centres) < nb_centres:
            centres += _find_farthest_points(coords, centres, nb_centres - len(centres))
        clusters = _collect_cluster_stats(coords, sorted(centres))
        gain = sum(c.gain for c in clusters)
        error = sum(c.error for c in clusters)
        if len(clusters) == nb_centres and gain <= tolerance * error:
            break
        centres = [cluster.mean for cluster in clusters]
    return create_local_dataframe(
        points.sparkSession,
        [
            (cluster_no, *c.centre, c.points, c.error)
            for cluster_no, c in enumerate(clusters, start=1)
        ],
        "cluster_no int, x double, y double, nb_points bigint, squared_error double",
    )


def _grid_means(points: DataFrame, grid_size: int) -> tuple[int, list[Centre]]:
    """Return the target number of centres and the mean of each non-empty grid cell."""
    approx_distinct = F.approx_count_distinct(F.xxhash64("x", "y"))
    bounds = (F.min("x"), F.max("x"), F.min("y"), F.max("y"))
    nb_distinct, west, east, south, north = points.agg(approx_distinct, *bounds).first()
    if not nb_distinct:
        return 0, []
    if nb_distinct < 4 * grid_size**2:
        nb_distinct = points.distinct().count()
    cells = (
        F.least(
            F.width_bucket(axis, F.lit(low), F.lit(high), grid_size), F.lit(grid_size)
        )
        for axis, low, high in (("x", west, east), ("y", south, north))
    )
    means = points.groupBy(*cells).agg(F.avg("x").alias("x"), F.avg("y").alias("y"))
    return min(nb_distinct, grid_size**2), sorted(
        (row.x, row.y) for row in means.collect()
    )


def _group_by_nearest_centre(points: DataFrame, centres: list[Centre]) -> GroupedData:
    """Add ``offset`` and ``error``, then group by ``nearest`` centre. Ties go to the first one."""
    xs, ys = (F.lit(list(axis)) for axis in zip(*centres))
    return (
        points.withColumns({"xs": xs, "ys": ys})
        .withColumn("squares", _squared_distances(len(centres)))
        .withColumn("error", F.array_min("squares"))
        .withColumn(
            "nearest", F.array_position("squares", F.col("error")).cast("int") - 1
        )
        .withColumn("offset", _offset_from_centre(F.col("nearest")).packed())
        .groupBy("nearest")
    )


@cache_per_application
def _squared_distances(nb_centres: int) -> Column:
    return F.array(
        *(_offset_from_centre(index).squared_length for index in range(nb_centres))
    )


def _offset_from_centre(centre_index: Column | int) -> Point:
    return Point.named() - Point(F.col("xs")[centre_index], F.col("ys")[centre_index])


def _collect_cluster_stats(points: DataFrame, centres: list[Centre]) -> list[_Cluster]:
    stats = _group_by_nearest_centre(points, centres).agg(
        F.count("*"), F.sum("error"), F.avg("offset.x"), F.avg("offset.y")
    )
    return sorted(
        _Cluster(centres[nearest], *metrics) for nearest, *metrics in stats.collect()
    )


def _find_farthest_points(
    points: DataFrame, centres: list[Centre], count: int
) -> list[Centre]:
    """Return up to ``count`` new centres: the farthest point in each highest-error cluster."""
    farthest = _group_by_nearest_centre(points, centres).agg(
        F.sum("error").alias("spread"),
        F.max(F.struct("error", "x", "y")).alias("place"),
    )
    highest_error = (
        farthest.filter(F.col("spread") > 0)
        .orderBy(F.desc("spread"), "nearest")
        .limit(count)
    )
    return [(row.place.x, row.place.y) for row in highest_error.collect()]
