"""Reports on a published star schema, accessing its tables only by catalog name."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.expressions import sum_or_zero
from lakeward.operators.joins import skew_aware_join, lookup_join
from lakeward.operators.sizing import should_broadcast
from lakeward.plans.star.model import ACCOUNTS, ARTICLES, FACTS, SITES
from lakeward.workspace import materialize_measured

# The attribute to group facts by in each dimension: town, article family and site label.
LABELS = {ACCOUNTS: "source23", ARTICLES: "source33", SITES: "source42"}
# Per-row broadcast overhead, excluding the row's text, which is stored as both key and value.
_ROW_BYTES = 96


def facts_by_label(spark: SparkSession, prefix: str) -> DataFrame:
    """Count facts and distinct documents per dimension ``label`` in the tables with ``prefix``.

    Dimension rows sharing a surrogate key use their minimum label; unmatched foreign keys get a
    null label. Facts are pre-aggregated by foreign key before the dimension join. Only documents
    with multiple facts could be double-counted this way, so their keys are kept through the join.
    """
    facts = _with_duplicate_key(spark.table(prefix + FACTS.name))
    fk_columns = [
        F.col(table.foreign_key).alias(label) for table, label in LABELS.items()
    ]
    foreign_keys = facts.unpivot(
        [FACTS.key, "repeated"], fk_columns, "column_name", "pk"
    )
    fk_counts = foreign_keys.groupBy("column_name", "pk", "repeated").agg(
        F.count("*").alias("nb_facts"),
        (F.count(FACTS.key) - F.count("repeated")).alias("nb_lone"),
    )
    labelled = lookup_join(
        fk_counts,
        _read_dimension_labels(spark, prefix),
        ["column_name", "pk"],
        "left",
        keys_from=foreign_keys.filter(F.isnotnull("repeated")),
    )
    return labelled.groupBy("column_name", "label").agg(
        sum_or_zero("nb_facts").alias("nb_facts"),
        (sum_or_zero("nb_lone") + F.count_distinct("repeated")).alias("nb_documents"),
    )


def _with_duplicate_key(facts: DataFrame) -> DataFrame:
    """Add ``repeated``: the document key if multiple facts share it, otherwise null."""
    key_counts = (
        facts.dropna(subset=FACTS.key)
        .groupBy(F.col(FACTS.key).alias("repeated"))
        .count()
    )
    duplicate_keys, metrics = materialize_measured(
        key_counts.filter("count > 1").drop("count"),
        "repeated-documents",
        size=sum_or_zero(2 * F.octet_length("repeated") + _ROW_BYTES),
    )
    if should_broadcast(metrics["size"], facts):
        return facts.join(
            F.broadcast(duplicate_keys), F.col(FACTS.key) == F.col("repeated"), "left"
        )
    return skew_aware_join(facts, duplicate_keys, {FACTS.key: "repeated"}, "left")


def _read_dimension_labels(spark: SparkSession, prefix: str) -> DataFrame:
    """Return the minimum ``label`` per ``column_name`` and ``pk``."""
    label_dfs = (
        spark.table(prefix + table.name).select(F.lit(label), "pk", label)
        for table, label in LABELS.items()
    )
    all_labels = reduce(DataFrame.union, label_dfs).toDF("column_name", "pk", "label")
    return all_labels.groupBy("column_name", "pk").agg(F.min("label").alias("label"))
