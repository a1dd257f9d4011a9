"""Predicates for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(column: str) -> Column:
    """Check if a value is null, empty, or only spaces, tabs and line breaks. Never returns null."""
    return F.isnull(column) | F.col(column).rlike(r"\A[ \t\r\n]*+\z")
