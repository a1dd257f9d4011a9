"""Date and timestamp column expressions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

YEAR_MONTH = ("year", "month")


def year_and_month(timestamp_col: str) -> dict[str, Column]:
    """Extract ``year`` and ``month`` from a date or timestamp column, for ``withColumns``."""
    return {"year": F.year(timestamp_col), "month": F.month(timestamp_col)}


def start_of_day(day: date | str) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``, independent of the session time zone."""
    return F.lit(str(day)).cast("timestamp_ntz")
