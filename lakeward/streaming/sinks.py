"""Exactly-once writes from a stream into versioned tables.

On restart, Spark may rerun its last micro-batch. Each table records the batch id in the same
commit as the rows, so it can detect a batch that is already committed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lakeward.operators.merge import MergeRule, additive_merge_rule, merge_into
from lakeward.sources.versioned import Progress, VersionedTable
from lakeward.workspace import scratch_scope

# Spark stores the running query's id in this property. It is stable for the checkpoint's lifetime.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def for_each_batch(
    stream: DataFrame, root: str, load_batch: Callable[[DataFrame, Progress], object]
) -> DataStreamWriter:
    """Call ``load_batch`` with each micro-batch and the progress that its commits should record."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            load_batch(
                batch_df,
                {
                    batch_df.sparkSession.sparkContext.getLocalProperty(
                        _QUERY_ID_PROPERTY
                    ): batch_id
                },
            )

    return stream.writeStream.option(
        "checkpointLocation", f"{root}/checkpoint"
    ).foreachBatch(process_batch)


def accumulate_totals(
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: VersionedTable,
    keys: tuple[str, ...],
    sum_columns: Sequence[str],
) -> DataStreamWriter:
    """Apply ``aggregate`` to each micro-batch and add its ``sum_columns`` to those in ``table``.

    Within a micro-batch, Spark can aggregate before a join and re-plan to handle skew, neither of
    which a streaming plan allows.
    """
    rule = additive_merge_rule(keys, sum_columns)

    def merge_batch(batch_df: DataFrame, progress: Progress) -> None:
        merge_into(table, aggregate(batch_df), rule, progress)

    return for_each_batch(stream, table.path, merge_batch)


def upsert_aggregates(
    aggregated_df: DataFrame, table: VersionedTable, *keys: str
) -> DataStreamWriter:
    """Keep ``table`` in sync with a streaming aggregation by upserting the updated groups."""
    rule = MergeRule(keys, match_nulls=True)

    def upsert_batch(updates_df: DataFrame, _: Progress) -> None:
        # Even an already committed batch must be consumed, or Spark would not save its state.
        merge_into(table, updates_df, rule)

    return for_each_batch(aggregated_df, table.path, upsert_batch).outputMode("update")
