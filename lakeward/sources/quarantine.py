"""A quarantine table for input rows rejected by a load."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class Quarantine:
    """A table of rejected rows in their original ``schema``, each with a rejection ``reason``.

    ``row_id`` names the column that uniquely identifies a row within a delivery. Writes are
    idempotent: rerunning a load does not create duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, row_id: str):
        self._table = VersionedTable(spark, path).create_if_missing(
            f"{schema}, reason string"
        )
        self._row_id = row_id

    def add(self, rejected_df: DataFrame) -> int:
        """Append the rows that are not already quarantined and return the number added."""
        if self._table.snapshot().total_records:
            existing_df = self.read()
            content = F.struct(*existing_df.columns)
            existing_keys = existing_df.select(self._row_id, content.alias("_content"))
            incoming_df = rejected_df.to(existing_df.schema).withColumn(
                "_content", content
            )
            rejected_df = incoming_df.join(
                existing_keys, existing_keys.columns, "left_anti"
            )
        added_count = self._table.append(rejected_df)
        log.info("%d rows set aside in %s", added_count, self._table.path)
        return added_count

    def read(self) -> DataFrame:
        return self._table.read()
