"""Detailed star schema audit findings: the keys, rows and values that fail each check.

String comparisons are case-sensitive, whitespace-sensitive and null-safe.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.expressions import is_distinct_from, make_struct
from lakeward.functions.sketches import estimate_distinct_count, distinct_sketch
from lakeward.operators import quality
from lakeward.operators.checks import passing_at_zero
from lakeward.operators.joins import lookup_join
from lakeward.operators.stacking import create_local_dataframe, union_labelled
from lakeward.plans.star.keys import select_fact_columns
from lakeward.plans.star.model import DIMENSIONS, FACTS, TABLES, Star, StarTable

TABLE_KEY = ("table_name", "business_key")


def compute_volume_gap(extract: DataFrame, star: Star) -> DataFrame:
    """Compare distinct counts of source business keys and stored surrogate keys per table."""
    surrogate_keys_df = stored_keys(star).select("table_name", "pk").toDF(*TABLE_KEY)
    keys_df = union_labelled(
        "is_stored", {False: get_source_keys(extract), True: surrogate_keys_df}
    )
    is_stored = F.col("is_stored")
    has_key = F.isnotnull("business_key")
    counts_df = (
        keys_df.groupBy(*keys_df.columns)
        .count()
        .groupBy("table_name")
        .agg(
            F.count_if(has_key & ~is_stored).alias("nb_lignes_source"),
            F.count_if(has_key & is_stored).alias("nb_lignes_dest"),
            F.sum(F.when(is_stored, F.col("count"))).alias("nb_rows"),
        )
    )
    gap = F.col("nb_lignes_source") - F.col("nb_lignes_dest")
    return passing_at_zero(
        _fill_missing_table_counts(counts_df).withColumn("ecart", gap), "ecart"
    )


def estimate_volumes(extract: DataFrame, star: Star) -> DataFrame:
    """Estimate distinct source, stored and combined keys per table without shuffling the keys."""
    keys_by_side = {False: get_source_keys(extract), True: stored_keys(star).drop("pk")}
    sketches_df = (
        union_labelled("is_stored", keys_by_side)
        .groupBy("table_name", "is_stored")
        .agg(
            F.count("*").alias("nb_rows"), distinct_sketch("business_key").alias("keys")
        )
    )
    is_stored = F.col("is_stored")
    key_sketch = F.col("keys")
    estimates_df = sketches_df.groupBy("table_name").agg(
        F.sum(F.when(is_stored, F.col("nb_rows"))).alias("nb_rows"),
        estimate_distinct_count(F.when(~is_stored, key_sketch)).alias("source_keys"),
        estimate_distinct_count(F.when(is_stored, key_sketch)).alias("stored_keys"),
        estimate_distinct_count(key_sketch).alias("all_keys"),
    )
    return _fill_missing_table_counts(estimates_df)


def missing_keys(extract: DataFrame, star: Star) -> DataFrame:
    """Return source business keys that are missing from the target tables."""
    return quality.find_missing_keys(
        get_source_keys(extract), stored_keys(star), TABLE_KEY
    )


def find_orphan_rows(extract: DataFrame, star: Star) -> DataFrame:
    """Return stored rows whose business key is not in the extract."""
    return quality.find_unmatched_rows(
        stored_keys(star), get_source_keys(extract), TABLE_KEY
    )


def find_broken_foreign_keys(star: Star) -> DataFrame:
    """Return one row per fact and non-null foreign key with no matching dimension row."""
    foreign_keys_df = star[FACTS].unpivot(
        ["pk", FACTS.key], list(FACTS.links), "fk_column", "fk_value"
    )
    keys_by_fk = {
        table.foreign_key: star[table].select("pk").toDF("fk_value")
        for table in DIMENSIONS
    }
    valid_keys_df = union_labelled("fk_column", keys_by_fk)
    return quality.find_foreign_key_violations(
        foreign_keys_df, valid_keys_df, valid_keys_df.columns
    )


def duplicate_keys(star: Star) -> DataFrame:
    """Return duplicate surrogate and business keys within each table."""
    keys_df = union_per_table(
        lambda t: star[t].unpivot([], ["pk", t.key], "column_name", "key_value")
    )
    return quality.find_duplicate_keys(keys_df, keys_df.columns)


def profile_columns(star: Star) -> DataFrame:
    """Count null, blank and over-length values in every stored column."""
    return union_per_table(lambda table: quality.profile_text(star[table]))


def long_values(star: Star) -> DataFrame:
    """Return the column, row keys and length of each attribute value over the length limit."""

    def check_table(table: StarTable) -> DataFrame:
        violations_df = quality.find_long_values(
            star[table], ["pk", table.key], table.attributes
        )
        return violations_df.select("column_name", "pk", business_key(table), "lg")

    return union_per_table(check_table)


def find_dimension_mismatches(extract: DataFrame, star: Star) -> DataFrame:
    """Return attributes that differ between extract and dimension rows with the same key."""

    def check_table(table: StarTable) -> DataFrame:
        source_df = extract.select("row_seq", table.key, *table.attributes)
        mismatches_df = quality.find_mismatched_values(
            source_df, star[table], table.key, table.attributes
        )
        return mismatches_df.withColumnRenamed(table.key, "business_key")

    return union_per_table(check_table, DIMENSIONS).select(
        "row_seq",
        "table_name",
        "pk",
        "business_key",
        "column_name",
        "source_value",
        "stored_value",
    )


def find_fact_mismatches(extract: DataFrame, star: Star) -> DataFrame:
    """Return extract rows whose stored fact has a different state or different foreign keys.

    A duplicated key yields one output row per stored row. Duplicates are carried as counts and
    exploded only for mismatches, so the cost stays proportional to the output size.
    """
    source_state_col, target_state_col = state_cols = (
        "source12_source",
        "source12_dest1",
    )
    joined_df = source_df = select_fact_columns(extract).withColumnRenamed(
        "source12", source_state_col
    )
    column_pairs = {source_state_col: target_state_col}
    flag_names = ["source12_differs"]
    for table in DIMENSIONS:
        expected_df = star[table].groupBy(table.key, "pk").count()
        expected_df = expected_df.toDF(
            table.key, f"pk_{table.name}", f"copies_{table.name}"
        )
        joined_df = lookup_join(
            joined_df, expected_df, [table.key], keys_from=source_df
        )
        column_pairs[f"pk_{table.name}"] = table.foreign_key
        flag_names.append(f"{table.foreign_key}_differs")

    facts_df = star[FACTS].withColumnRenamed("source12", target_state_col)
    mismatches_df = quality.find_mismatched_pairs(
        joined_df, facts_df, FACTS.key, column_pairs, keys_from=source_df
    )
    for table in DIMENSIONS:
        mismatches_df = mismatches_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), f"copies_{table.name}"))
        )
    mismatch_flags = (
        is_distinct_from(*pair).alias(name)
        for name, pair in zip(flag_names, column_pairs.items())
    )
    return mismatches_df.select(
        "row_seq", "pk", FACTS.key, *state_cols, *mismatch_flags
    )


def find_source_conflicts(extract: DataFrame) -> DataFrame:
    """Return business keys with conflicting values within a single batch."""

    def build_source_struct(table: StarTable) -> Column:
        values = F.array(
            *table.attributes, *(dimension.key for dimension in table.dimensions)
        )
        return make_struct(
            table_name=F.lit(table.name), business_key=F.col(table.key), sent=values
        )

    source_df = extract.select(
        "batch_no", "row_seq", F.inline(F.array(*map(build_source_struct, TABLES)))
    )
    keyed_df = source_df.filter(F.isnotnull("business_key"))
    return quality.find_conflicting_keys(
        keyed_df, ["batch_no", *TABLE_KEY], ["sent"], "row_seq"
    )


def get_source_keys(
    extract: DataFrame, tables: Sequence[StarTable] = TABLES
) -> DataFrame:
    """Return ``table_name`` and ``business_key`` per extract row and table in a single scan."""
    keys_df = extract.select(*(F.col(table.key).alias(table.name) for table in tables))
    return keys_df.unpivot([], None, *TABLE_KEY)


def stored_keys(star: Star) -> DataFrame:
    """Return ``table_name``, ``pk`` and ``business_key`` for every stored row."""
    return union_per_table(lambda table: star[table].select("pk", business_key(table)))


def union_per_table(
    build_df: Callable[[StarTable], DataFrame], tables: Sequence[StarTable] = TABLES
) -> DataFrame:
    """Union the results of ``build_df`` for each table, with a leading ``table_name`` column."""
    return union_labelled(
        "table_name", {table.name: build_df(table) for table in tables}
    )


def business_key(table: StarTable) -> Column:
    return F.col(table.key).alias("business_key")


def _fill_missing_table_counts(counts_df: DataFrame) -> DataFrame:
    """Add zero counts for tables missing from ``counts_df``."""
    table_names = [[table.name] for table in TABLES]
    tables_df = create_local_dataframe(
        counts_df.sparkSession, table_names, "table_name string"
    )
    return tables_df.join(counts_df, "table_name", "left").fillna(0)
