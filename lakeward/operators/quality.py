"""Data quality checks for a source dataset and its target table.

Each check returns all offending keys or rows. Lookup inputs are deduplicated first, so duplicate
keys never cause join fan-out beyond the size of the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.expressions import (
    any_of,
    is_distinct_from,
    make_struct,
    sum_or_zero,
)
from lakeward.functions.text import is_blank
from lakeward.operators.joins import lookup_join, many_to_many_join
from lakeward.operators.stacking import union_labelled
from lakeward.workspace import materialize

MAX_TEXT_LENGTH = 255


def find_missing_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source keys missing from ``target``, with ``nb_source_rows``. Nulls never match."""
    source_counts = source.groupBy(*keys).agg(F.count("*").alias("nb_source_rows"))
    return source_counts.join(target.select(*keys).distinct(), list(keys), "left_anti")


def find_unmatched_rows(
    df: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no matching key in ``reference``, including duplicates."""
    return lookup_join(df, reference.select(*keys).distinct(), keys, "left_anti")


def find_foreign_key_violations(
    df: DataFrame, reference: DataFrame, foreign_key: Sequence[str]
) -> DataFrame:
    """Return rows whose foreign key is missing from ``reference``. Keys with nulls are ignored."""
    return find_unmatched_rows(
        df.dropna(subset=list(foreign_key)), reference, foreign_key
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once, with their row count ``nb``."""
    return df.groupBy(*keys).agg(F.count("*").alias("nb")).filter(F.col("nb") > 1)


def find_conflicting_keys(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return keys with multiple ``value_cols`` combinations, and their maximum ``sequence_col``."""
    last_sequence_col = f"last_{sequence_col}"
    variants = df.groupBy(*keys, *value_cols).agg(
        F.count("*").alias("nb_rows"), F.max(sequence_col).alias(last_sequence_col)
    )
    per_key = variants.groupBy(*keys).agg(
        F.sum("nb_rows").alias("nb_rows"),
        F.count("*").alias("nb_variants"),
        F.max(last_sequence_col).alias(last_sequence_col),
    )
    return per_key.filter(F.col("nb_variants") > 1)


def profile_text(df: DataFrame, limit: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Count null, blank and overlong values per column in one scan. Lengths are in code points."""

    def profile_column(name: str) -> Column:
        return make_struct(
            column_name=F.lit(name),
            nb_rows=F.count("*"),
            nb_null=F.count_if(F.isnull(name)),
            nb_blank=F.count_if(F.isnotnull(name) & is_blank(name)),
            nb_long=F.count_if(F.length(name) > limit),
            max_length=F.max(F.length(name)),
        )

    profiles = df.agg(F.array(*map(profile_column, df.columns)).alias("profiles"))
    return profiles.select(F.inline("profiles"))


def find_long_values(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    limit: int = MAX_TEXT_LENGTH,
) -> DataFrame:
    """Return ``id_cols``, ``column_name`` and length ``lg`` for values longer than ``limit``."""
    lengths = df.select(*id_cols, *(F.length(name).alias(name) for name in columns))
    return lengths.unpivot(list(id_cols), list(columns), "column_name", "lg").filter(
        F.col("lg") > limit
    )


def find_mismatched_pairs(
    source: DataFrame,
    target: DataFrame,
    key: str,
    column_map: Mapping[str, str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return source-target row pairs that match on ``key`` but differ in a compared column.

    ``column_map`` maps source columns to target columns, and comparisons are null-safe. Each source
    row is compared with the deduplicated target values, and only mismatches are joined back to the
    target rows, so matching duplicates cause no fan-out. See ``skew_aware_join`` for
    ``keys_from``.
    """
    variant_cols = [key, *column_map.values()]
    joined = lookup_join(
        source, target.select(*variant_cols).distinct(), [key], keys_from=keys_from
    )
    mismatches = joined.filter(
        any_of(is_distinct_from(src, tgt) for src, tgt in column_map.items())
    )
    # Join on structs because their fields are compared null-safely, which the variants require.
    mismatches = materialize(mismatches, "differences").withColumn(
        "_variant", F.struct(*variant_cols)
    )
    keyed_target = target.withColumn("_held", F.struct(*variant_cols)).drop(
        *variant_cols
    )
    return many_to_many_join(mismatches, keyed_target, {"_variant": "_held"}).drop(
        "_variant", "_held"
    )


def find_mismatched_values(
    source: DataFrame, target: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Run ``find_mismatched_pairs`` on shared ``columns`` and return one row per mismatched value.

    Other columns are kept alongside ``column_name``, ``source_value`` and ``stored_value``.
    """
    aliases = {name: f"_stored_{name}" for name in columns}
    value_pairs = (
        make_struct(
            column_name=F.lit(name), source_value=F.col(name), stored_value=F.col(alias)
        )
        for name, alias in aliases.items()
    )
    return (
        find_mismatched_pairs(source, target.withColumnsRenamed(aliases), key, aliases)
        .select("*", F.inline(F.array(*value_pairs)))
        .filter(is_distinct_from("source_value", "stored_value"))
        .drop(*columns, *aliases.values())
    )


def count_mismatched_pairs(
    source: DataFrame, target: DataFrame, key: str, column: str
) -> DataFrame:
    """Count source-target row pairs that share ``key`` but differ in ``column``, as ``anomalies``.

    Avoids a join by subtracting matching pairs from total pairs per key, both products of counts.
    """
    sides = {False: source.select(key, column), True: target.select(key, column)}
    source_count = F.col("sent")
    target_count = F.col("held")
    return (
        union_labelled("is_stored", sides)
        .filter(F.isnotnull(key))
        .groupBy(key, column)
        .agg(
            F.count_if(~F.col("is_stored")).alias("sent"),
            F.count_if("is_stored").alias("held"),
        )
        .groupBy(key)
        .agg(
            (
                F.sum(source_count) * F.sum(target_count)
                - F.sum(source_count * target_count)
            ).alias("differing")
        )
        .agg(sum_or_zero("differing").alias("anomalies"))
    )
