"""Registry of supported coordinate reference systems (CRS) by EPSG code."""

from lakeward.functions.projections import (
    Crs,
    Ellipsoid,
    azimuthal_equal_area,
    conformal_conic,
    mercator,
    helmert_datum_shift,
    transverse_mercator,
)

# Ellipsoids, datum shifts and projection parameters from the EPSG dataset.
WGS84_ELLIPSOID = Ellipsoid(6378137.0, 1 / 298.257223563)
GRS80 = Ellipsoid(6378137.0, 1 / 298.257222101)
AIRY_1830 = Ellipsoid(6377563.396, 1 / 299.3249646)
INTERNATIONAL_1924 = Ellipsoid(6378388.0, 1 / 297)

WGS84 = Crs()
WEB_MERCATOR = mercator(Ellipsoid(6378137.0, 0.0))
LAMBERT_93 = conformal_conic(GRS80, (44, 49), (3, 46.5), (700_000, 6_600_000))
ED50 = helmert_datum_shift(INTERNATIONAL_1924, WGS84_ELLIPSOID, (-87, -98, -121))
OSGB36 = helmert_datum_shift(
    AIRY_1830,
    WGS84_ELLIPSOID,
    (446.448, -125.157, 542.06),
    (0.15, 0.247, 0.842),
    -20.489,
)

_CRS_BY_EPSG_CODE = {
    2154: LAMBERT_93,
    3034: conformal_conic(GRS80, (35, 65), (10, 52), (4_000_000, 2_800_000)),
    3035: azimuthal_equal_area(GRS80, (10, 52), (4_321_000, 3_210_000)),
    3395: mercator(WGS84_ELLIPSOID),
    3785: WEB_MERCATOR,
    3857: WEB_MERCATOR,
    4171: WGS84,
    4230: ED50,
    4258: WGS84,
    4269: WGS84,
    4277: OSGB36,
    4326: WGS84,
    27700: OSGB36.then(
        transverse_mercator(AIRY_1830, 0.9996012717, (-2, 49), (400_000, -100_000))
    ),
}


def crs(code: int | str | Crs) -> Crs:
    """Look up the CRS for a code such as ``2154`` or ``'EPSG:2154'``; a ``Crs`` is returned as is.

    RGF93, ETRS89 and NAD83 are treated as WGS84, which is accurate to about 1-2 metres. An unlisted
    CRS can be built from its parameters with ``lakeward.functions.projections``.
    """
    if isinstance(code, Crs):
        return code
    epsg_code = int(str(code).upper().removeprefix("EPSG:"))
    prefix, zone = divmod(epsg_code, 100)
    if epsg_code in _CRS_BY_EPSG_CODE:
        return _CRS_BY_EPSG_CODE[epsg_code]
    if prefix in (326, 327) and 1 <= zone <= 60:
        return _utm(WGS84_ELLIPSOID, zone, south=prefix == 327)
    if (prefix == 258 and 28 <= zone <= 37) or (prefix == 269 and 1 <= zone <= 23):
        return _utm(GRS80, zone)
    if prefix == 230 and 28 <= zone <= 38:
        return ED50.then(_utm(INTERNATIONAL_1924, zone))
    if prefix == 39 and 42 <= zone <= 50:
        return _french_conic_zone(zone)
    raise ValueError(f"EPSG:{epsg_code} is not a known coordinate system")


def _utm(ellipsoid: Ellipsoid, zone: int, south: bool = False) -> Crs:
    offset = (500_000, 10_000_000 if south else 0)
    return transverse_mercator(ellipsoid, 0.9996, (6 * zone - 183, 0), offset)


def _french_conic_zone(latitude: int) -> Crs:
    offset = (1_700_000, (latitude - 41) * 1_000_000 + 200_000)
    return conformal_conic(
        GRS80, (latitude - 0.75, latitude + 0.75), (3, latitude), offset
    )
