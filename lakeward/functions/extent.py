"""Expected geographic extent of the input data."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Extent(NamedTuple):
    """A bounding box in WGS84 degrees."""

    west: float
    south: float
    east: float
    north: float

    def holds(self, longitude: str, latitude: str) -> Column:
        """Test whether a point is within the bounds, inclusive. Null and NaN never match."""
        in_longitude_range = F.col(longitude).between(self.west, self.east)
        return in_longitude_range & F.col(latitude).between(self.south, self.north)


# Mainland France and Corsica, with a margin.
FRANCE = Extent(-5.5, 41.0, 10.0, 52.0)
