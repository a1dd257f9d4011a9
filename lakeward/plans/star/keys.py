"""Lookups between business keys and surrogate keys.

Duplicate keys resolve to the minimum matching value, so the joins never fan out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.operators.joins import lookup_join
from lakeward.plans.star.model import DIMENSIONS, FACTS, Star

DIMENSION_KEYS = tuple(dimension.key for dimension in DIMENSIONS)


def select_fact_columns(extract: DataFrame) -> DataFrame:
    """Select the extract columns needed for the fact table."""
    return extract.select("row_seq", FACTS.key, *FACTS.attributes, *DIMENSION_KEYS)


def to_surrogate_keys(extract: DataFrame, star: Star) -> DataFrame:
    """Replace dimension business keys with foreign keys, dropping rows with any unmatched key."""
    joined_df = facts_df = select_fact_columns(extract)
    for table in DIMENSIONS:
        lookup_df = (
            star[table].groupBy(table.key).agg(F.min("pk").alias(table.foreign_key))
        )
        joined_df = lookup_join(joined_df, lookup_df, [table.key], keys_from=facts_df)
    return joined_df.drop(*DIMENSION_KEYS)


def to_business_keys(facts_df: DataFrame, star: Star) -> DataFrame:
    """Replace foreign keys with dimension business keys, using null for unmatched keys."""
    joined_df = facts_df
    for table in DIMENSIONS:
        lookup_df = (
            star[table]
            .groupBy("pk")
            .agg(F.min(table.key))
            .toDF(table.foreign_key, table.key)
        )
        joined_df = lookup_join(
            joined_df, lookup_df, [table.foreign_key], "left", keys_from=star[FACTS]
        )
    return joined_df.drop(*FACTS.links)


def with_old_pk(df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Add ``old_pk`` after ``pk``: the same key if it exists in ``previous_df``, otherwise null."""
    existing_keys_df = (
        previous_df.select("pk").distinct().withColumn("old_pk", F.col("pk"))
    )
    return lookup_join(df, existing_keys_df, ["pk"], "left").select(
        "pk", "old_pk", *df.columns[1:]
    )


def with_old_pk_from_merge(merged_df: DataFrame) -> DataFrame:
    """Add ``old_pk`` like ``with_old_pk``, using a merge's ``merge_action`` to avoid the join."""
    old_pk = F.when(F.col("merge_action") != "insert", F.col("pk")).alias("old_pk")
    return merged_df.select("pk", old_pk, *merged_df.columns[1:])
