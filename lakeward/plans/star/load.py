"""Load the star schema from the source extract."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.expressions import any_of
from lakeward.operators.dedup import keep_latest
from lakeward.operators.merge import Merge, merge_into
from lakeward.parallel import run_concurrently
from lakeward.plans.star.keys import select_fact_columns, to_surrogate_keys
from lakeward.plans.star.model import DIMENSIONS, FACTS, TABLES, Star, StarTable
from lakeward.sources.datasets import STAR_EXTRACT
from lakeward.sources.quarantine import Quarantine
from lakeward.sources.versioned import Progress, VersionedTable
from lakeward.workspace import materialize

log = logging.getLogger(__name__)

Merges = dict[StarTable, Merge]


def select_dimension_rows(extract: DataFrame, dimension: StarTable) -> DataFrame:
    """Select a dimension's columns from the extract, excluding rows with a null business key."""
    keyed_df = extract.filter(F.isnotnull(dimension.key))
    return keyed_df.select("row_seq", dimension.key, *dimension.attributes)


class StarWarehouse:
    """The four versioned star schema tables and their quarantine, stored under ``root``.

    Missing tables are created empty or cloned from the ``start_from`` data directory. Each table
    commits atomically and merges are idempotent, so a load interrupted between commits can be
    completed by rerunning it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        start_from: str | None = None,
        tables: Sequence[StarTable] = TABLES,
    ):
        def open_table(table: StarTable) -> VersionedTable:
            versioned_table = VersionedTable(spark, f"{root}/{table.name}")
            if start_from is None:
                return versioned_table.create_if_missing(table.dataset.schema)
            return versioned_table.clone_if_missing(
                table.dataset.path(start_from), table.dataset.schema
            )

        self.spark = spark
        self.root = root
        self.tables = dict(
            zip(
                tables,
                run_concurrently(spark, *(partial(open_table, t) for t in tables)),
            )
        )
        self.quarantine = Quarantine(
            spark, f"{root}/quarantine", STAR_EXTRACT.schema, "row_seq"
        )

    def publish(self, prefix: str) -> "StarWarehouse":
        """Register the tables in the catalog with a name ``prefix`` such as ``'sales.'``."""
        for table, versioned_table in self.tables.items():
            versioned_table.publish_as(prefix + table.name)
        return self

    def read(self) -> Star:
        """Read the latest committed version of each table."""
        return {
            table: versioned_table.read()
            for table, versioned_table in self.tables.items()
        }

    def load(self, extract: DataFrame, progress: Progress | None = None) -> Merges:
        """Upsert the dimensions, then the facts that reference them.

        All dimension keys in the extract exist by the time facts are merged. Facts can therefore
        be deduplicated before the dimension lookups, keeping each document's latest row with no
        null keys.
        """
        valid_facts_df = select_fact_columns(extract).dropna(
            subset=[table.key for table in TABLES]
        )
        latest_facts_df = keep_latest(valid_facts_df, [FACTS.key], "row_seq")
        merges, latest_facts_df = run_concurrently(
            self.spark,
            partial(self.merge_dimensions, extract, progress=progress),
            partial(materialize, latest_facts_df, "winning-facts"),
        )
        # The key lookups never fan out, so the merge does not need to deduplicate again.
        rule = replace(FACTS.merge_rule, latest_by=None)
        merges[FACTS] = merge_into(
            self.tables[FACTS], self._linked(latest_facts_df), rule, progress
        )
        log.info(
            "star load: %s",
            {table.name: merge.stats for table, merge in merges.items()},
        )
        return merges

    def merge_dimensions(
        self,
        extract: DataFrame,
        dimensions: Sequence[StarTable] = DIMENSIONS,
        progress: Progress | None = None,
    ) -> Merges:
        """Merge the dimensions concurrently while quarantining rows with a null business key."""
        merge_tasks = (
            partial(self.merge_dimension, extract, table, progress)
            for table in dimensions
        )
        _, *merges = run_concurrently(
            self.spark, partial(self.set_aside_keyless, extract), *merge_tasks
        )
        return dict(zip(dimensions, merges))

    def merge_dimension(
        self, extract: DataFrame, dimension: StarTable, progress: Progress | None = None
    ) -> Merge:
        """Upsert one dimension from the extract in a single commit."""
        source_df = select_dimension_rows(extract, dimension)
        return merge_into(
            self.tables[dimension], source_df, dimension.merge_rule, progress
        )

    def merge_facts(
        self, extract: DataFrame, progress: Progress | None = None
    ) -> Merge:
        """Upsert the facts that match a committed row in all three dimensions."""
        return merge_into(
            self.tables[FACTS], self._linked(extract), FACTS.merge_rule, progress
        )

    def set_aside_keyless(self, extract: DataFrame) -> int:
        """Quarantine rows with a null business key; their non-null dimension keys still load."""
        null_checks = {f"null {table.key}": F.isnull(table.key) for table in TABLES}
        reason = F.concat_ws(
            ", ",
            *(F.when(is_null, message) for message, is_null in null_checks.items()),
        )
        invalid_df = extract.filter(any_of(null_checks.values()))
        return self.quarantine.add(invalid_df.withColumn("reason", reason))

    def _linked(self, extract: DataFrame) -> DataFrame:
        dimensions = {table: self.tables[table].read() for table in DIMENSIONS}
        return to_surrogate_keys(extract.filter(F.isnotnull(FACTS.key)), dimensions)
