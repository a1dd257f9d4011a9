"""Helpers for composing column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import lru_cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def make_struct(**fields: Column) -> Column:
    """Build a struct column from the given named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality: null equals only null, and the result is never null."""
    return ~F.equal_null(left, right)


def sum_or_zero(counts: ColumnOrName) -> Column:
    """Sum counts across rows, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(counts), F.lit(0))


def array_sum(array_col: Column) -> Column:
    """Sum the elements of an array of doubles."""
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def cache_per_application[**Args, Built](
    build: Callable[Args, Built],
) -> Callable[Args, Built]:
    """Memoize ``build`` per Spark application, keyed by column names and settings.

    Every term of an expression requires a JVM call, and a geometry formula has hundreds of terms.
    Without caching, a streaming job would repeat those calls for every micro-batch.
    """

    @lru_cache(maxsize=32)
    def cached_build(_spark_context: SparkContext, *args, **kwargs) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Args.args, **kwargs: Args.kwargs) -> Built:
        if any(isinstance(value, Column) for value in (*args, *kwargs.values())):
            return build(*args, **kwargs)
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
