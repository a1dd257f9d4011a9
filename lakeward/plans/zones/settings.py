"""Configuration for the zone jobs."""

from dataclasses import dataclass

from lakeward.functions.epsg import crs
from lakeward.functions.extent import FRANCE, Extent
from lakeward.functions.projections import Crs

STORAGE_CRS = "EPSG:4326"


@dataclass(frozen=True)
class ZoneSettings:
    """Zone job settings. The defaults target France and use Lambert-93 for measurements.

    ``key_column``, ``geometry_column`` and ``source_crs`` describe the input data.
    """

    metric_crs: str = "EPSG:2154"
    buffer_metres: float = 500.0
    tolerance_degrees: float = 0.0001
    extent: Extent = FRANCE
    key_column: str = "code_zone"
    geometry_column: str = "geom_wkt"
    source_crs: str = STORAGE_CRS

    @property
    def projection(self) -> Crs:
        return crs(self.metric_crs)


DEFAULTS = ZoneSettings()
