"""Well-known text (WKT) parsing and formatting, using built-in string and array functions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeward.functions.expressions import (
    ColumnOrName,
    as_column,
    let,
    make_struct,
    cache_per_application,
)
from lakeward.functions.projections import Steps
from lakeward.functions.shapes import bounding_box, reproject_shape


def _list_pattern(item: str) -> str:
    # Possessive quantifiers avoid backtracking and recursion, however many points a ring has.
    return rf"\(\s*+{item}\s*+(?:,\s*+{item}\s*+)*+\)"


_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_POLYGON_PATTERN = _list_pattern(
    _list_pattern(rf"{_NUMBER_PATTERN}\s++{_NUMBER_PATTERN}")
)
_MULTIPOLYGON_PATTERN = _list_pattern(_POLYGON_PATTERN)
_WKT_PATTERN = rf"\A\s*+(?:(?i:POLYGON)\s*+{_POLYGON_PATTERN}|(?i:MULTIPOLYGON)\s*+{_MULTIPOLYGON_PATTERN})\s*+\z"
_CONTROL_WHITESPACE_PATTERN = r"[\t-\r]"
_POLYGON_SEPARATOR_PATTERN = r"\) *+\) *+,"
_RING_PATTERN = r"\( *+([^()]++)"

# Below this magnitude, Spark uses scientific notation when casting a double to a string.
_SCIENTIFIC_NOTATION_THRESHOLD = 0.001


@cache_per_application
def parse_shape(text: ColumnOrName, to_degrees: Steps = ()) -> Column:
    """Parse the WKT in ``text`` into a shape, or return null if it is malformed or unsupported.

    Accepts a 2D POLYGON or MULTIPOLYGON with any case and spacing. Coordinates must be valid
    degrees, excluding the poles, and rings must be closed and have at least four points. A shape in
    another coordinate system keeps its coordinates; ``to_degrees`` is applied only for validation.
    """

    def null_if_malformed(shape: Column) -> Column:
        in_degrees = reproject_shape(shape, to_degrees) if to_degrees else shape
        return F.when(F.forall(F.flatten(in_degrees), _is_well_formed_ring), shape)

    normalized_text = F.regexp_replace(text, _CONTROL_WHITESPACE_PATTERN, " ")
    polygons = F.transform(
        F.split(normalized_text, _POLYGON_SEPARATOR_PATTERN), _parse_polygon
    )
    return F.when(as_column(text).rlike(_WKT_PATTERN), let(polygons, null_if_malformed))


def is_multipolygon(text: ColumnOrName) -> Column:
    """Return whether the declared WKT type is MULTIPOLYGON, regardless of the polygon count."""
    return as_column(text).rlike(r"(?i)\A\s*MULTI")


@cache_per_application
def format_shape(
    shape: ColumnOrName,
    decimals: int,
    steps: Steps = (),
    multi: ColumnOrName | None = None,
) -> Column:
    """Apply the projection ``steps`` and return normalized WKT, or null if there are no polygons.

    Numbers have at most ``decimals`` decimal places and no exponent, trailing zeros or negative
    zero. A single polygon is written as a MULTIPOLYGON only where ``multi`` is true.
    """

    def round_point(point: Column) -> Column:
        scale = 10.0**decimals
        return make_struct(
            x=F.rint(point["x"] * scale) / scale, y=F.rint(point["y"] * scale) / scale
        )

    def format_point(point: Column) -> Column:
        return F.concat_ws(
            " ", *(_format_number(point[axis], decimals) for axis in "xy")
        )

    def format_ring(ring: Column) -> Column:
        return _format_list(
            reduce(F.transform, (*steps, round_point), ring), format_point
        )

    def format_polygon(polygon: Column) -> Column:
        return _format_list(polygon, format_ring)

    is_multi = (
        F.size(shape) > 1 if multi is None else (F.size(shape) > 1) | as_column(multi)
    )
    wkt = F.concat(
        F.when(is_multi, "MULTIPOLYGON (").otherwise("POLYGON "),
        F.concat_ws(", ", F.transform(shape, format_polygon)),
        F.when(is_multi, ")").otherwise(""),
    )
    return F.when(F.size(shape) > 0, wkt)


def _parse_polygon(text: Column) -> Column:
    rings = F.regexp_extract_all(text, F.lit(_RING_PATTERN), 1)
    return F.transform(
        rings, lambda ring: F.transform(F.split(ring, ","), _parse_point)
    )


def _parse_point(text: Column) -> Column:
    x, y = (
        F.substring_index(F.trim(text), " ", count).cast("double") for count in (1, -1)
    )
    return make_struct(x=x, y=y)


def _is_well_formed_ring(ring: Column) -> Column:
    bbox = bounding_box(ring)
    in_bounds = (
        (bbox.west >= -180)
        & (bbox.east <= 180)
        & (bbox.south > -90)
        & (bbox.north < 90)
    )
    return (F.size(ring) >= 4) & (ring[0] == F.element_at(ring, -1)) & in_bounds


def _format_number(number: Column, decimals: int) -> Column:
    """Format a number, preferring casts as they are several times faster than ``format_number``."""
    return (
        F.when(number == F.rint(number), number.cast("bigint").cast("string"))
        .when(F.abs(number) >= _SCIENTIFIC_NOTATION_THRESHOLD, number.cast("string"))
        .otherwise(F.rtrim(F.format_number(number, decimals), F.lit("0")))
    )


def _format_list(items: Column, text: Callable[[Column], Column]) -> Column:
    return F.concat(F.lit("("), F.concat_ws(", ", F.transform(items, text)), F.lit(")"))
