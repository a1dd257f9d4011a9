"""Row-by-row reference model of the zone tables in plain Python."""

from functools import cache
from types import SimpleNamespace

import numpy as np

from tests.support import geometry, tables


def is_blank(text):
    return not (text or "").strip(" \t\r\n")


@cache
def _read_with_shapes(data_dir, table, order):
    rows = sorted(tables.read(data_dir, table), key=lambda row: row[order])
    return [
        SimpleNamespace(**row, shape=geometry.parse_wkt(row["geom_wkt"]))
        for row in rows
    ]


def read_source_zones(data_dir):
    return _read_with_shapes(data_dir, "source_geo", "row_seq")


def get_parseable_zones(data_dir):
    return [row for row in read_source_zones(data_dir) if row.shape]


def usable(data_dir):
    return [row for row in get_parseable_zones(data_dir) if row.shape.usable]


def regions(data_dir):
    rows = _read_with_shapes(data_dir, "geo_regions", "ordinal")
    return [row for row in rows if row.shape and row.shape.usable]


def batches(data_dir):
    batch_numbers = sorted({row.batch_no for row in read_source_zones(data_dir)})
    return {
        n: [row for row in read_source_zones(data_dir) if row.batch_no == n]
        for n in batch_numbers
    }


def get_latest_by_code(rows):
    """Return the last row for each non-blank zone code, sorted by code."""
    by_code = {row.code_zone: row for row in rows if not is_blank(row.code_zone)}
    return [by_code[code] for code in sorted(by_code)]


def get_current_zones(data_dir):
    return get_latest_by_code(usable(data_dir))


def centroid(shape):
    return tuple(
        round(angle, 8) for angle in geometry.to_degrees(*geometry.centre(shape.metric))
    )


def is_outside_france(shape):
    return shape.usable and not geometry.in_france(*centroid(shape))


def find_pairs_within_distance(left, right, max_distance):
    """Yield (left row, right row, distance) for shapes at most ``max_distance`` metres apart."""
    bbox_min = (
        np.array([row.shape.metric.min((0, 1)) for row in right]).reshape(-1, 2)
        - max_distance
    )
    bbox_max = (
        np.array([row.shape.metric.max((0, 1)) for row in right]).reshape(-1, 2)
        + max_distance
    )
    for left_index, left_row in enumerate(left):
        border = left_row.shape.metric
        overlaps = (border.max((0, 1)) >= bbox_min) & (border.min((0, 1)) <= bbox_max)
        for right_index in np.flatnonzero(overlaps.all(1)):
            if left is not right or left_index < right_index:
                distance = geometry.distance_between(
                    border, right[right_index].shape.metric
                )
                if distance <= max_distance:
                    yield left_row, right[right_index], distance


@cache
def find_neighbours(data_dir):
    zones = get_current_zones(data_dir)
    return list(find_pairs_within_distance(zones, zones, 500))


@cache
def find_intersecting_regions(data_dir):
    """Map each usable zone's ``row_seq`` to the regions it intersects, lowest ordinal first."""
    regions_by_row_seq = {row.row_seq: [] for row in usable(data_dir)}
    for zone, region, _ in find_pairs_within_distance(
        usable(data_dir), regions(data_dir), 0
    ):
        regions_by_row_seq[zone.row_seq].append(region)
    return regions_by_row_seq


def get_first_region(data_dir, zone):
    null_region = SimpleNamespace(nom_region=None, code_region=None)
    return next(iter(find_intersecting_regions(data_dir)[zone.row_seq]), null_region)


@cache
def points(data_dir):
    """Return the point rows in France and their Lambert-93 coordinates in metres."""
    rows = [SimpleNamespace(**row) for row in tables.read(data_dir, "geo_points")]
    rows = [row for row in rows if geometry.in_france(row.longitude, row.latitude)]
    lon_lat = np.array([(row.longitude, row.latitude) for row in rows]).reshape(-1, 2)
    return rows, geometry.to_lambert93(lon_lat)


def find_points_within_distance(coords, shape, max_distance):
    """Return indices and distances of ``coords`` at most ``max_distance`` metres from a shape."""
    bbox_min = shape.metric.min((0, 1)) - max_distance
    bbox_max = shape.metric.max((0, 1)) + max_distance
    candidate_indices = np.flatnonzero(
        ((coords >= bbox_min) & (coords <= bbox_max)).all(1)
    )
    distances = geometry.distances(coords[candidate_indices], shape.metric)
    return (
        candidate_indices[distances <= max_distance],
        distances[distances <= max_distance],
    )
