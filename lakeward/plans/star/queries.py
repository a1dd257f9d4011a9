"""Star schema load and audit queries over the input tables in ``data_dir``.

Loads write to copies of the stored tables; audits are read-only.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from lakeward.operators.stacking import union_in_stages
from lakeward.parallel import run_concurrently
from lakeward.plans.star import audit, findings, history, keys
from lakeward.plans.star.load import StarWarehouse
from lakeward.plans.star.model import (
    ACCOUNTS,
    DIMENSIONS,
    FACTS,
    TABLES,
    StarTable,
    read_star,
)
from lakeward.plans.star.repair import repair_star
from lakeward.plans.star.reporting import facts_by_label
from lakeward.sources.datasets import STAR_EXTRACT
from lakeward.workspace import create_scratch_folder


def copy_warehouse(
    spark: SparkSession, data_dir: str, tables: Sequence[StarTable] = TABLES
) -> StarWarehouse:
    """Create a scratch warehouse initialized from the stored tables."""
    return StarWarehouse(spark, create_scratch_folder(spark, "star"), data_dir, tables)


def star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full extract and return the facts with their dimensions' business keys."""
    warehouse = copy_warehouse(spark, data_dir)
    merges = warehouse.load(STAR_EXTRACT.read(spark, data_dir))
    facts = keys.with_old_pk_from_merge(merges[FACTS].rows()).drop("merge_action")
    return keys.to_business_keys(facts, warehouse.read())


def star_load_and_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full extract and return the five-level audit of the result."""
    warehouse = copy_warehouse(spark, data_dir)
    return audit.load_and_audit(warehouse, STAR_EXTRACT.read(spark, data_dir)).checks


def star_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair duplicate keys and broken foreign keys, and report the outcome per business key."""
    return repair_star(copy_warehouse(spark, data_dir))


def merge_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the three dimensions and return every row with its merge action."""
    warehouse = copy_warehouse(spark, data_dir, DIMENSIONS)
    merges = warehouse.merge_dimensions(STAR_EXTRACT.read(spark, data_dir))

    def get_merged_rows(table: StarTable) -> DataFrame:
        first_attr, second_attr, *_ = (
            *map(F.col, table.attributes),
            F.lit(None).cast("string"),
        )
        return keys.with_old_pk_from_merge(merges[table].rows()).select(
            "pk",
            "old_pk",
            findings.business_key(table),
            first_attr.alias("attr1"),
            second_attr.alias("attr2"),
            "merge_action",
        )

    return findings.union_per_table(get_merged_rows, DIMENSIONS)


def merge_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the facts, using the stored dimensions, and return each with its merge action."""
    warehouse = copy_warehouse(spark, data_dir)
    extract = STAR_EXTRACT.read(spark, data_dir)
    merge, _ = run_concurrently(
        spark,
        lambda: warehouse.merge_facts(extract),
        lambda: warehouse.set_aside_keyless(extract),
    )
    return keys.with_old_pk_from_merge(merge.rows())


def resolve_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve business keys to surrogate keys, keeping extract rows that match all dimensions."""
    return keys.to_surrogate_keys(
        STAR_EXTRACT.read(spark, data_dir), read_star(spark, data_dir)
    )


def merge_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one batch at a time and count the inserted, updated and unchanged rows per merge."""
    return history.load_batches(
        copy_warehouse(spark, data_dir), STAR_EXTRACT.read(spark, data_dir)
    )


def merge_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting source rows within a batch, where a merge must choose one."""
    return findings.find_source_conflicts(STAR_EXTRACT.read(spark, data_dir))


def merge_replay_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dimensions twice and return table version statistics to verify idempotency."""
    warehouse = copy_warehouse(spark, data_dir, DIMENSIONS)
    passes = history.replay_dimensions(warehouse, STAR_EXTRACT.read(spark, data_dir))
    return history.compute_version_stats(warehouse, passes).withColumnRenamed(
        "step", "pass_no"
    )


def read_table_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every batch into the accounts table, then read it as of the second batch."""
    warehouse = copy_warehouse(spark, data_dir, [ACCOUNTS])
    steps = history.merge_batches(
        warehouse, STAR_EXTRACT.read(spark, data_dir), ACCOUNTS
    )
    version = max((step.after.version for step in steps[:2]), default=0)
    accounts = warehouse.tables[ACCOUNTS]
    return keys.with_old_pk(accounts.read(version), accounts.read(0))


def table_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every batch into the accounts table and diff each version against the previous one."""
    warehouse = copy_warehouse(spark, data_dir, [ACCOUNTS])
    steps = history.merge_batches(
        warehouse, STAR_EXTRACT.read(spark, data_dir), ACCOUNTS
    )
    return history.get_changed_rows(warehouse, ACCOUNTS, steps).withColumnRenamed(
        "step", "batch_no"
    )


def dq_volume_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's surrogate key count with the extract's business key count."""
    return findings.compute_volume_gap(
        STAR_EXTRACT.read(spark, data_dir), read_star(spark, data_dir)
    )


def approx_volume_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the volume check with sketches, for when exact key counts are too slow."""
    extract = STAR_EXTRACT.read(spark, data_dir)
    return findings.estimate_volumes(extract, read_star(spark, data_dir))


def dq_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys in the extract that are missing from their target table."""
    return findings.missing_keys(
        STAR_EXTRACT.read(spark, data_dir), read_star(spark, data_dir)
    )


def dq_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that are no longer in the extract."""
    return findings.find_orphan_rows(
        STAR_EXTRACT.read(spark, data_dir), read_star(spark, data_dir)
    )


def dq_broken_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the fact table that match no dimension row."""
    return findings.find_broken_foreign_keys(read_star(spark, data_dir))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate and business keys in each table."""
    return findings.duplicate_keys(read_star(spark, data_dir))


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank and overlong values in each stored column."""
    return findings.profile_columns(read_star(spark, data_dir))


def dq_long_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored attribute values longer than 255 characters."""
    return findings.long_values(read_star(spark, data_dir))


def dq_dimension_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attribute values that differ between the extract and the dimensions."""
    extract = STAR_EXTRACT.read(spark, data_dir)
    return findings.find_dimension_mismatches(extract, read_star(spark, data_dir))


def dq_fact_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose state or dimension references differ from the extract."""
    return findings.find_fact_mismatches(
        STAR_EXTRACT.read(spark, data_dir), read_star(spark, data_dir)
    )


def dq_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pass or fail for the seven main data quality checks on the stored star schema."""
    return audit.build_dashboard(
        STAR_EXTRACT.read(spark, data_dir), read_star(spark, data_dir)
    )
