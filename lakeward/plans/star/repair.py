"""Star schema repair: restore unique business and surrogate keys and referential integrity."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.operators.checks import passing_at_zero, require_passed, store_report
from lakeward.operators.dedup import keep_first
from lakeward.operators.joins import lookup_join
from lakeward.operators.quality import find_foreign_key_violations, find_duplicate_keys
from lakeward.operators.stacking import union_all, union_labelled
from lakeward.parallel import run_concurrently
from lakeward.plans.star.keys import to_business_keys
from lakeward.plans.star.load import StarWarehouse
from lakeward.plans.star.model import DIMENSIONS, FACTS, TABLES, Star, StarTable
from lakeward.sources.versioned import VersionedTable
from lakeward.workspace import materialize

QUARANTINE_SCHEMA = "table_name string, reason string, old_row string, nb_rows bigint"


def repair_star(warehouse: StarWarehouse) -> DataFrame:
    """Repair and validate the four tables, and report the outcome for each business key.

    Each business key keeps its first row in sort order. If several then share a surrogate key, the
    smallest business key retains it and the others get new ones. A foreign key is remapped to the
    smallest business key that had that surrogate key, or set to null if there was none. Rows are
    saved to ``repair_quarantine`` before being dropped or changed. Nothing is committed if the
    tables are already valid, and an interrupted repair is resumed by the next run.
    """
    spark, tables = warehouse.spark, warehouse.tables
    quarantine = VersionedTable(spark, f"{warehouse.root}/repair_quarantine")
    checkpoint = quarantine.create_if_missing(QUARANTINE_SCHEMA).snapshot().progress
    current = {
        table.name: stored.snapshot().version for table, stored in tables.items()
    }
    # The quarantine commit records the table versions a repair started from. Only those versions
    # can still resolve the foreign keys of tables the repair has not committed yet.
    versions = checkpoint if _is_repair_incomplete(warehouse, checkpoint) else current
    original = {
        table: stored.read(versions[table.name]) for table, stored in tables.items()
    }

    dedup_tasks = (
        partial(_deduplicate_by_business_key, table, original[table])
        for table in TABLES
    )
    deduped = dict(zip(TABLES, run_concurrently(spark, *dedup_tasks)))
    repaired = deduped | {FACTS: _remap_foreign_keys(deduped[FACTS], original, deduped)}
    quarantine_rows = {
        table.name: _build_quarantine_rows(table, original, deduped[table])
        for table in TABLES
    }
    if versions is checkpoint or quarantine.append(
        union_labelled("table_name", quarantine_rows), versions
    ):
        pending = (
            table for table in TABLES if current[table.name] == versions[table.name]
        )
        run_concurrently(
            spark,
            *(partial(tables[table].overwrite, repaired[table]) for table in pending),
        )

    committed = warehouse.read()
    require_passed(
        store_report(
            _build_repair_checks(committed), f"{warehouse.root}/repairs"
        ).checks,
        "repair",
    )
    repaired[FACTS] = to_business_keys(repaired[FACTS], committed)
    return union_labelled(
        "table_name",
        {t.name: _build_repair_report(t, rows) for t, rows in repaired.items()},
    )


def _is_repair_incomplete(warehouse: StarWarehouse, checkpoint: dict[str, int]) -> bool:
    """Return whether any table is still at its pre-repair version and no load has run since."""
    snapshots = {
        table.name: stored.snapshot() for table, stored in warehouse.tables.items()
    }
    new_operations = [
        snapshot.operation
        for name, snapshot in snapshots.items()
        if snapshot.version != checkpoint.get(name)
    ]
    return len(new_operations) < len(snapshots) and set(new_operations) <= {"overwrite"}


def _deduplicate_by_business_key(table: StarTable, rows: DataFrame) -> DataFrame:
    """Keep each key's first row in sort order, with final ``pk``, ``old_pk`` and ``nb_removed``."""
    first_rows = keep_first(
        rows, [table.key], [name for name in rows.columns if name != table.key]
    )
    removed_counts = rows.groupBy(table.key).agg((F.count("*") - 1).alias("nb_removed"))
    deduped = materialize(first_rows.join(removed_counts, table.key), "kept-rows")
    pk_owners = deduped.groupBy("pk").agg(F.min(table.key).alias("owner"))
    final_pk = F.when(F.col(table.key) == F.col("owner"), F.col("pk")).otherwise(
        _generate_surrogate_key(table)
    )
    rekeyed = lookup_join(deduped, pk_owners, ["pk"]).withColumns(
        {"old_pk": F.col("pk"), "pk": final_pk}
    )
    return materialize(rekeyed.drop("owner"), "repaired-rows")


def _generate_surrogate_key(table: StarTable) -> Column:
    """Generate a name-based UUID, so that rerunning a repair produces the same key."""
    digest = F.md5(F.to_json(F.array(F.lit(table.name), table.key, "pk")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def _remap_foreign_keys(facts: DataFrame, original: Star, deduped: Star) -> DataFrame:
    remapped = with_business_keys = materialize(
        to_business_keys(facts, original), "named-facts"
    )
    for table in DIMENSIONS:
        key_mapping = deduped[table].select(
            table.key, F.col("pk").alias(table.foreign_key)
        )
        remapped = lookup_join(
            remapped, key_mapping, [table.key], "left", keys_from=with_business_keys
        ).drop(table.key)
    return materialize(remapped, "relinked-facts")


def _build_quarantine_rows(
    table: StarTable, original: Star, deduped: DataFrame
) -> DataFrame:
    columns = original[table].columns
    with_original_pk = deduped.withColumns(
        {"pk": F.col("old_pk"), "is_reissued": F.expr("pk != old_pk")}
    )

    def tag_rows(rows: DataFrame, reason: str, weight: int = 1) -> DataFrame:
        old_row = F.to_json(F.struct(*columns)).alias("old_row")
        return rows.select(
            F.lit(reason).alias("reason"), old_row, F.lit(weight).alias("each")
        )

    parts = [
        tag_rows(original[table], "business key stored twice"),
        tag_rows(with_original_pk, "business key stored twice", weight=-1),
        tag_rows(with_original_pk.filter("is_reissued"), "pk belongs to another key"),
    ]
    for dimension in table.dimensions:
        dangling = _find_dangling_references(
            with_original_pk, dimension, original[dimension]
        )
        parts.append(tag_rows(dangling, f"{dimension.foreign_key} leads nowhere"))
    counts = (
        union_all(parts)
        .groupBy("reason", "old_row")
        .agg(F.sum("each").alias("nb_rows"))
    )
    return counts.filter("nb_rows > 0")


def _find_dangling_references(
    facts: DataFrame, dimension: StarTable, rows: DataFrame
) -> DataFrame:
    foreign_key = dimension.foreign_key
    return find_foreign_key_violations(
        facts, rows.select(F.col("pk").alias(foreign_key)), [foreign_key]
    )


def _build_repair_checks(star: Star) -> DataFrame:
    violations = {
        f"{table.name}_{key}_repeated": find_duplicate_keys(rows, [key])
        for table, rows in star.items()
        for key in ("pk", table.key)
    }
    violations |= {
        f"{t.foreign_key}_broken": _find_dangling_references(star[FACTS], t, star[t])
        for t in DIMENSIONS
    }
    counts = {
        check: rows.agg(F.count("*").alias("anomalies"))
        for check, rows in violations.items()
    }
    return passing_at_zero(union_labelled("test", counts))


def _build_repair_report(table: StarTable, rows: DataFrame) -> DataFrame:
    def get_dimension_key(dimension: StarTable) -> Column:
        key = F.col(dimension.key) if table is FACTS else F.lit(None).cast("string")
        return key.alias(dimension.key)

    return rows.select(
        F.col(table.key).alias("business_key"),
        "pk",
        "old_pk",
        F.expr("pk != old_pk").alias("pk_reissued"),
        "nb_removed",
        *map(get_dimension_key, DIMENSIONS),
    )
