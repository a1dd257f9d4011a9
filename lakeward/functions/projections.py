"""Map projections and datum shifts as column expressions.

A coordinate transformation is a sequence of struct-to-struct steps. The first step's input and the
last step's output have fields ``x`` (east) and ``y`` (north). The same steps apply to coordinate
columns and to the vertices of a geometry, and each intermediate result is evaluated only once.

Formulas: Snyder, Map Projections, A Working Manual (1987); Karney, Transverse Mercator with an
accuracy of a few nanometers (2011).
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeward.functions.expressions import make_struct

Step = Callable[[Column], Column]
Steps = tuple[Step, ...]
Pair = tuple[float, float]
Triple = tuple[float, float, float]

# Coefficients of n, n^2, ... (n is the third flattening) in the terms sin 2a, sin 4a, ... of three
# series: conformal to geodetic latitude, and conformal to rectifying coordinates and back.
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45, 2704 / 315),
    (0, 0, 56 / 15, -136 / 35, -1262 / 105),
    (0, 0, 0, 4279 / 630, -332 / 35),
    (0, 0, 0, 0, 4174 / 315),
)
_CONFORMAL_TO_RECTIFYING = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_RECTIFYING_TO_CONFORMAL = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360),
    (0, -1 / 48, -1 / 15, 437 / 1440),
    (0, 0, -17 / 480, 37 / 840),
    (0, 0, 0, -4397 / 161280),
)


@dataclass(frozen=True)
class Crs:
    """A coordinate reference system, defined by transformation steps from and to WGS84 degrees."""

    forward: Steps = ()
    inverse: Steps = ()
    shows_poles: bool = True

    def then(self, projection: "Crs") -> "Crs":
        """Return the CRS that applies ``projection`` to this datum's geographic coordinates."""
        return Crs(
            self.forward + projection.forward,
            projection.inverse + self.inverse,
            projection.shows_poles,
        )


@dataclass(frozen=True)
class Ellipsoid:
    """A reference ellipsoid: equatorial radius in metres and flattening (0 for a sphere)."""

    radius: float
    flattening: float

    @property
    def eccentricity(self) -> float:
        return math.sqrt(self.flattening * (2 - self.flattening))

    @property
    def third_flattening(self) -> float:
        return self.flattening / (2 - self.flattening)

    def series(self, coefficients: Sequence[Sequence[float]]) -> dict[int, float]:
        """Evaluate the coefficient of each harmonic 2, 4, 6, ... for this ellipsoid."""
        n = self.third_flattening
        return {
            2
            * order: sum(factor * n**power for power, factor in enumerate(row, start=1))
            for order, row in enumerate(coefficients, start=1)
        }

    def parallel_radius(self, latitude: float) -> float:
        phi = math.radians(latitude)
        return (
            self.radius
            * math.cos(phi)
            / math.sqrt(1 - (self.eccentricity * math.sin(phi)) ** 2)
        )

    def isometric(self, latitude: float) -> float:
        phi, e = math.radians(latitude), self.eccentricity
        return math.asinh(math.tan(phi)) - e * math.atanh(e * math.sin(phi))

    def isometric_column(self, latitude: Column) -> Column:
        """Convert latitude in degrees to isometric latitude, which is exactly 0 at the equator."""
        phi, e = F.radians(latitude), self.eccentricity
        spherical_psi = F.when(latitude == 0, 0.0).otherwise(
            F.ln(F.tan(math.pi / 4 + phi / 2))
        )
        return spherical_psi - e * F.atanh(e * F.sin(phi)) if e else spherical_psi

    def to_geodetic(self, point: Column) -> Column:
        """Convert ``y`` from conformal latitude in radians to geodetic latitude in degrees."""
        latitude = _add_harmonics(point["y"], self.series(_CONFORMAL_TO_GEODETIC))
        return make_struct(x=point["x"], y=F.degrees(latitude))


def mercator(ellipsoid: Ellipsoid) -> Crs:
    """Build a Mercator projection with true scale at the equator (Web Mercator on a sphere)."""
    radius = ellipsoid.radius

    def to_metres(point: Column) -> Column:
        northing = radius * ellipsoid.isometric_column(point["y"])
        return make_struct(x=radius * F.radians(point["x"]), y=northing)

    def to_conformal(point: Column) -> Column:
        return make_struct(
            x=F.degrees(point["x"] / radius), y=F.atan(F.sinh(point["y"] / radius))
        )

    return Crs((to_metres,), (to_conformal, ellipsoid.to_geodetic), shows_poles=False)


def conformal_conic(
    ellipsoid: Ellipsoid, parallels: Pair, origin: Pair, offset: Pair
) -> Crs:
    """Build a Lambert conformal conic projection with two northern standard ``parallels``.

    ``offset`` is the false easting and northing at ``origin``.
    """
    radii = [ellipsoid.parallel_radius(latitude) for latitude in parallels]
    psi1, psi2 = (ellipsoid.isometric(latitude) for latitude in parallels)
    cone_constant = math.log(radii[0] / radii[1]) / (psi2 - psi1)
    rho_equator = radii[0] * math.exp(cone_constant * psi1) / cone_constant
    apex_x = offset[0]
    apex_y = offset[1] + rho_equator * math.exp(
        -cone_constant * ellipsoid.isometric(origin[1])
    )

    def to_polar(point: Column) -> Column:
        rho = rho_equator * F.exp(
            -cone_constant * ellipsoid.isometric_column(point["y"])
        )
        return make_struct(
            angle=cone_constant * F.radians(point["x"] - origin[0]), rho=rho
        )

    def to_metres(polar: Column) -> Column:
        angle, rho = polar["angle"], polar["rho"]
        return make_struct(x=apex_x + rho * F.sin(angle), y=apex_y - rho * F.cos(angle))

    def to_conformal(point: Column) -> Column:
        east = point["x"] - apex_x
        south = apex_y - point["y"]
        return make_struct(
            x=origin[0] + F.degrees(F.atan2(east, south) / cone_constant),
            y=F.atan(F.sinh(F.ln(F.hypot(east, south) / rho_equator) / -cone_constant)),
        )

    return Crs(
        (to_polar, to_metres), (to_conformal, ellipsoid.to_geodetic), shows_poles=False
    )


def transverse_mercator(
    ellipsoid: Ellipsoid, scale: float, origin: Pair, offset: Pair
) -> Crs:
    """Build a transverse Mercator projection whose central meridian passes through ``origin``.

    ``scale`` is the scale factor on that meridian and ``offset`` is the false easting and northing.
    """
    n = ellipsoid.third_flattening
    alpha = ellipsoid.series(_CONFORMAL_TO_RECTIFYING)
    scaled_radius = scale * ellipsoid.radius / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    chi = math.atan(math.sinh(ellipsoid.isometric(origin[1])))
    x0 = offset[0]
    y0 = offset[1] - scaled_radius * (
        chi + sum(c * math.sin(k * chi) for k, c in alpha.items())
    )

    def to_isometric(point: Column) -> Column:
        psi = ellipsoid.isometric_column(point["y"])
        return make_struct(lam=F.radians(point["x"] - origin[0]), psi=psi)

    def to_transverse(point: Column) -> Column:
        lam, psi = point["lam"], point["psi"]
        return make_struct(
            x=F.atanh(F.sin(lam) / F.cosh(psi)), y=F.atan2(F.sinh(psi), F.cos(lam))
        )

    def to_metres(point: Column) -> Column:
        return make_struct(
            x=x0 + scaled_radius * point["x"], y=y0 + scaled_radius * point["y"]
        )

    def from_metres(point: Column) -> Column:
        return make_struct(
            x=(point["x"] - x0) / scaled_radius, y=(point["y"] - y0) / scaled_radius
        )

    def to_conformal(point: Column) -> Column:
        x, y = point["x"], point["y"]
        longitude = _wrap_longitude(origin[0], F.atan2(F.sinh(x), F.cos(y)))
        return make_struct(x=longitude, y=F.asin(F.sin(y) / F.cosh(x)))

    from_rectifying = _complex_harmonics(ellipsoid.series(_RECTIFYING_TO_CONFORMAL))
    return Crs(
        (to_isometric, to_transverse, _complex_harmonics(alpha), to_metres),
        (from_metres, from_rectifying, to_conformal, ellipsoid.to_geodetic),
        shows_poles=False,
    )


def azimuthal_equal_area(ellipsoid: Ellipsoid, origin: Pair, offset: Pair) -> Crs:
    """Build a Lambert azimuthal equal-area projection centred on a non-polar ``origin``.

    ``offset`` is the false easting and northing at ``origin``.
    """
    e = ellipsoid.eccentricity

    def zone_area(sin_lat: float) -> float:
        return sin_lat / (1 - (e * sin_lat) ** 2) + math.atanh(e * sin_lat) / e

    beta0 = math.asin(zone_area(math.sin(math.radians(origin[1]))) / zone_area(1))
    sin0, cos0 = math.sin(beta0), math.cos(beta0)
    authalic_radius = ellipsoid.radius * math.sqrt((1 - e**2) * zone_area(1) / 2)
    scale_correction = ellipsoid.parallel_radius(origin[1]) / (authalic_radius * cos0)
    x_scale = authalic_radius * scale_correction
    y_scale = authalic_radius / scale_correction

    def to_authalic(point: Column) -> Column:
        sin_lat = F.sin(F.radians(point["y"]))
        area = sin_lat / (1 - (e * sin_lat) ** 2) + F.atanh(e * sin_lat) / e
        return make_struct(
            lam=F.radians(point["x"] - origin[0]), sine=area / zone_area(1)
        )

    def to_local(point: Column) -> Column:
        lam, sin_beta = point["lam"], point["sine"]
        east = _cos_from_sin(sin_beta) * F.sin(lam)
        radial = _cos_from_sin(sin_beta) * F.cos(lam)
        return make_struct(
            east=east,
            north=cos0 * sin_beta - sin0 * radial,
            up=sin0 * sin_beta + cos0 * radial,
        )

    def to_metres(local: Column) -> Column:
        scale = F.sqrt(F.try_divide(F.lit(2.0), 1 + local["up"]))
        easting = x_scale * local["east"] * scale
        northing = y_scale * local["north"] * scale
        return make_struct(x=offset[0] + easting, y=offset[1] + northing)

    def from_metres(point: Column) -> Column:
        x = (point["x"] - offset[0]) / x_scale
        y = (point["y"] - offset[1]) / y_scale
        rho_squared = x * x + y * y
        inverse_scale = F.sqrt(1 - rho_squared / 4)
        return make_struct(
            east=x * inverse_scale, north=y * inverse_scale, up=1 - rho_squared / 2
        )

    def from_local(local: Column) -> Column:
        north, up = local["north"], local["up"]
        sin_beta = sin0 * up + cos0 * north
        radial = cos0 * up - sin0 * north
        longitude = _wrap_longitude(origin[0], F.atan2(local["east"], radial))
        return make_struct(x=longitude, y=F.atan2(sin_beta, _cos_from_sin(sin_beta)))

    def from_authalic(point: Column) -> Column:
        harmonics = {
            2: e**2 / 3 + 31 * e**4 / 180 + 517 * e**6 / 5040,
            4: 23 * e**4 / 360 + 251 * e**6 / 3780,
            6: 761 * e**6 / 45360,
        }
        return make_struct(
            x=point["x"], y=F.degrees(_add_harmonics(point["y"], harmonics))
        )

    return Crs(
        (to_authalic, to_local, to_metres), (from_metres, from_local, from_authalic)
    )


def helmert_datum_shift(
    local_ellipsoid: Ellipsoid,
    global_ellipsoid: Ellipsoid,
    translation_metres: Triple,
    rotation_arcsec: Triple = (0, 0, 0),
    scale_ppm: float = 0,
) -> Crs:
    """Build the geographic CRS of a local datum from its Helmert parameters.

    The parameters transform the local datum to the global one (position vector convention).
    """

    def helmert_step(sign: int) -> Step:
        tx, ty, tz = (sign * shift for shift in translation_metres)
        rx, ry, rz = (sign * math.radians(angle / 3600) for angle in rotation_arcsec)
        scale = 1 + sign * scale_ppm / 1e6

        def transform(point: Column) -> Column:
            x, y, z = point["x"], point["y"], point["z"]
            return make_struct(
                x=tx + scale * (x - rz * y + ry * z),
                y=ty + scale * (y + rz * x - rx * z),
                z=tz + scale * (z - ry * x + rx * y),
            )

        return transform

    return Crs(
        (
            *_to_geocentric(global_ellipsoid),
            helmert_step(-1),
            *_from_geocentric(local_ellipsoid),
        ),
        (
            *_to_geocentric(local_ellipsoid),
            helmert_step(1),
            *_from_geocentric(global_ellipsoid),
        ),
    )


def _to_geocentric(ellipsoid: Ellipsoid) -> Steps:
    radius = ellipsoid.radius
    axis_ratio = 1 - ellipsoid.flattening

    def to_reduced(point: Column) -> Column:
        return make_struct(
            lam=F.radians(point["x"]),
            u=F.atan(axis_ratio * F.tan(F.radians(point["y"]))),
        )

    def to_cartesian(point: Column) -> Column:
        lam, u = point["lam"], point["u"]
        rho = radius * F.cos(u)
        return make_struct(
            x=rho * F.cos(lam), y=rho * F.sin(lam), z=radius * axis_ratio * F.sin(u)
        )

    return to_reduced, to_cartesian


def _from_geocentric(ellipsoid: Ellipsoid) -> Steps:
    """Return the steps from geocentric to geodetic coordinates.

    Uses Bowring's formula, which needs no iteration for points near the ellipsoid surface.
    """
    axis_ratio = 1 - ellipsoid.flattening
    a_e2 = ellipsoid.radius * ellipsoid.eccentricity**2

    def to_reduced(point: Column) -> Column:
        x, y, z = point["x"], point["y"], point["z"]
        rho = F.hypot(x, y)
        return make_struct(
            x=F.degrees(F.atan2(y, x)), z=z, ring=rho, u=F.atan2(z, axis_ratio * rho)
        )

    def to_degrees(point: Column) -> Column:
        numerator = point["z"] + a_e2 / axis_ratio * F.sin(point["u"]) ** 3
        denominator = point["ring"] - a_e2 * F.cos(point["u"]) ** 3
        return make_struct(x=point["x"], y=F.degrees(F.atan2(numerator, denominator)))

    return to_reduced, to_degrees


def _add_harmonics(angle: Column, harmonics: Mapping[int, float]) -> Column:
    return sum((c * F.sin(k * angle) for k, c in harmonics.items() if c), angle)


def _complex_harmonics(harmonics: Mapping[int, float]) -> Step:
    def step(point: Column) -> Column:
        x, y = point["x"], point["y"]
        return make_struct(
            x=sum((c * F.cos(k * y) * F.sinh(k * x) for k, c in harmonics.items()), x),
            y=sum((c * F.sin(k * y) * F.cosh(k * x) for k, c in harmonics.items()), y),
        )

    return step


def _wrap_longitude(central_meridian: float, offset_radians: Column) -> Column:
    return F.pmod(central_meridian + F.degrees(offset_radians) + 180, F.lit(360)) - 180


def _cos_from_sin(sin_lat: Column) -> Column:
    """Return a latitude's cosine from its sine, which rounding may push just above 1 at the poles."""
    return F.sqrt(F.abs(1 - sin_lat * sin_lat))
