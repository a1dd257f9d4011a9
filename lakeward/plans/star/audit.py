"""Pass/fail audit reports for the star schema. See ``findings`` for row-level details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.expressions import sum_or_zero
from lakeward.operators import quality
from lakeward.operators.checks import (
    StoredReport,
    check_rows,
    passing_at_zero,
    store_report,
)
from lakeward.operators.stacking import union_all, union_labelled
from lakeward.plans.star import findings
from lakeward.plans.star.history import (
    VersionPair,
    compute_version_stats,
    get_current_snapshots,
)
from lakeward.plans.star.load import StarWarehouse
from lakeward.plans.star.model import ACCOUNTS, DIMENSIONS, FACTS, TABLES, Star

# Check names shown on the dashboard.
VOLUME_CHECK = "dest2 - volumétrie"
PK_UNIQUE_CHECK = "dest2 - unicité PK"
PK_NOT_NULL_CHECK = "dest2 - PK non NULL"
FK_VALID_CHECK = "dest1 - FK {dimension} valides"
STATE_ACCURACY_CHECK = "dest1 - exactitude source12"


def build_dashboard(extract: DataFrame, star: Star) -> DataFrame:
    """Return anomaly counts for the seven main data quality checks, sorted by check name."""
    source_count_df = extract.agg(F.count_distinct(ACCOUNTS.key).alias("surplus"))
    negated_target_count_df = star[ACCOUNTS].agg(-F.count("*"))
    volume_df = source_count_df.union(negated_target_count_df).agg(
        F.abs(F.sum("surplus")).alias(VOLUME_CHECK)
    )

    pk_counts_df = star[ACCOUNTS].groupBy("pk").count()
    pk_checks_df = pk_counts_df.agg(
        F.count_if(F.col("count") > 1).alias(PK_UNIQUE_CHECK),
        sum_or_zero(F.when(F.isnull("pk"), F.col("count"))).alias(PK_NOT_NULL_CHECK),
    )

    fk_check_names = {
        table.foreign_key: FK_VALID_CHECK.format(dimension=table.name)
        for table in DIMENSIONS
    }
    fk_checks_df = findings.find_broken_foreign_keys(star).agg(
        *(
            F.count_if(F.col("fk_column") == fk).alias(name)
            for fk, name in fk_check_names.items()
        )
    )

    accuracy_df = _count_state_mismatches(extract, star).toDF(STATE_ACCURACY_CHECK)
    return union_all(
        map(check_rows, (volume_df, pk_checks_df, fk_checks_df, accuracy_df))
    ).orderBy("test")


def load_and_audit(warehouse: StarWarehouse, extract: DataFrame) -> StoredReport:
    """Load the star schema, run a five-level audit and store the report alongside the tables.

    1. Volume: dimension row count minus distinct dimension keys in the extract.
    2. Referential integrity: foreign keys with no matching dimension row.
    3. Quality: duplicate business keys.
    4. Accuracy: matching extract and fact row pairs whose states differ.
    5. Idempotence: rows that change when the same extract is loaded a second time.
    """
    warehouse.load(extract)
    star = warehouse.read()
    after_load = get_current_snapshots(warehouse)
    warehouse.load(extract)
    after_replay = get_current_snapshots(warehouse)

    dimension_row_count = sum(after_load[table].total_records for table in DIMENSIONS)
    dimension_keys_df = findings.get_source_keys(extract, DIMENSIONS)
    duplicates_df = quality.find_duplicate_keys(
        findings.stored_keys(star), findings.TABLE_KEY
    )
    replay_stats_df = compute_version_stats(
        warehouse, [VersionPair(t, 2, after_load[t], after_replay[t]) for t in TABLES]
    )
    checks_by_level = {
        1: dimension_keys_df.agg(
            dimension_row_count - F.count_distinct(*findings.TABLE_KEY)
        ),
        2: findings.find_broken_foreign_keys(star).agg(F.count("*")),
        3: duplicates_df.agg(F.count("*")),
        4: _count_state_mismatches(extract, star),
        5: replay_stats_df.agg(
            F.sum(F.col("updates") + F.col("rows_after") - F.col("rows_before"))
        ),
    }
    anomaly_counts = {
        level: df.toDF("anomalies") for level, df in checks_by_level.items()
    }
    report_df = passing_at_zero(union_labelled("audit_level", anomaly_counts))
    return store_report(report_df, f"{warehouse.root}/audits")


def _count_state_mismatches(extract: DataFrame, star: Star) -> DataFrame:
    return quality.count_mismatched_pairs(extract, star[FACTS], FACTS.key, "source12")
