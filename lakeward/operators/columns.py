"""Helpers for derived columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns in order, each evaluated exactly once per row.

    Spark inlines an ordinary column's expression into the filters, join conditions and lambdas
    that use it. That is harmless for arithmetic, but would parse or repair a shape again on
    every use. The output of a single-row generator is never inlined.
    """
    for name, expr in columns.items():
        df = df.select("*", F.explode(F.array(expr)).alias(name))
    return df
