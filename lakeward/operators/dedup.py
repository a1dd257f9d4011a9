"""Deduplicate rows by key, using an explicit rule to select the row to keep.

These operators use aggregations rather than window functions, so each task partially aggregates
its rows before the shuffle and a skewed key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], sequence_col: str) -> DataFrame:
    """Return the row with the highest ``sequence_col`` value for each key."""
    value_cols = [name for name in df.columns if name not in keys]
    return _aggregate_per_key(df, keys, F.max_by(F.struct(*value_cols), sequence_col))


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by`` (ascending, nulls last). Null is a valid key."""
    sort_exprs = [expr for name in order_by for expr in (F.isnull(name), name)]
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return _aggregate_per_key(df, keys, F.min(F.struct(*sort_exprs, *value_cols)))


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows, raising an error at evaluation time if any key is duplicated."""
    value_cols = [name for name in df.columns if name not in keys]
    message = F.concat(
        F.lit("several incoming rows have the key "), F.to_json(F.struct(*keys))
    )
    is_unique = F.when(F.count("*") == 1, True).otherwise(F.raise_error(message))
    selected_row = F.first(F.struct(*value_cols)).alias("_kept")
    return _unpack_selected_row(
        df.groupBy(*keys).agg(selected_row, is_unique.alias("_alone")).filter("_alone"),
        df,
    )


def _aggregate_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return _unpack_selected_row(df.groupBy(*keys).agg(agg_expr.alias("_kept")), df)


def _unpack_selected_row(grouped_df: DataFrame, source_df: DataFrame) -> DataFrame:
    keys = grouped_df.columns
    return grouped_df.select(
        *(name if name in keys else f"_kept.{name}" for name in source_df.columns)
    )
