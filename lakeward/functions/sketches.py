"""Bounded-size HyperLogLog sketches for distinct counts that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeward.functions.expressions import ColumnOrName

# 2^15 registers: about 16 kB at most and a standard error near 0.6%. Small sets stay almost exact.
_PRECISION = 15


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate the non-null values of ``column`` into a HyperLogLog sketch."""
    # Hash first to support any data type and to count empty strings, which the sketch would skip.
    return F.hll_sketch_agg(F.when(F.isnotnull(column), F.xxhash64(column)), _PRECISION)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Aggregate a group's sketches into an estimate of their combined distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, allowDifferentLgConfigK=True))
