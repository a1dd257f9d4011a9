"""Globally ordered prefix sums and row indices, without moving all rows to a single partition."""

import json
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeward.functions.expressions import ColumnOrName
from lakeward.workspace import materialize_measured


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[ColumnOrName], weight: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of the integer ``weight`` over all earlier rows in ``order_by``.

    Rows are range-partitioned and sorted, and each task computes a local prefix sum. Only one total
    per partition is collected to the driver, to offset the later partitions. The partitions are
    materialized so that executor loss cannot change their boundaries.
    """
    partitioned = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_weight": weight.cast("long"), "_range": F.spark_partition_id()})
    )
    schema = (
        StructType(list(partitioned.schema))
        .add("_through", "long")
        .add("_closes", "boolean")
    )
    local_sums, metrics = materialize_measured(
        partitioned.mapInArrow(_compute_partition_prefix_sums, schema.toNullable()),
        "ranges",
        totals=F.collect_list(F.when(F.col("_closes"), F.struct("_range", "_through"))),
    )
    totals = dict(metrics["totals"])
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<long>")[
        F.col("_range")
    ]
    return local_sums.select(
        *df.columns, (offset + F.col("_through") - F.col("_weight")).alias(output_col)
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a zero-based row index sorted by ``order_by``, which must uniquely identify each row."""
    return with_exclusive_prefix_sum(df, order_by, F.lit(1), output_col)


def _compute_partition_prefix_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        inclusive_sums = total + np.cumsum(batch["_weight"].to_numpy())
        total = inclusive_sums[-1]
        is_last_row = np.zeros(len(batch), bool)
        is_last_row[-1] = next_batch is None
        batch_with_sums = batch.append_column("_through", pa.array(inclusive_sums))
        yield batch_with_sums.append_column("_closes", pa.array(is_last_row))
