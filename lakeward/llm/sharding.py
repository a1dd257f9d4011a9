"""Shard a corpus by stratified interleaving, preserving its source distribution in every shard.

Each source's rows are shuffled by a seeded hash and spaced evenly over the interval from 0 to 1.
Sorting all rows by that fraction interleaves the sources, so any contiguous range, including any
shard or part of a shard, has approximately the same source distribution as the full corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.expressions import sum_or_zero
from lakeward.llm.frames import deduplicate_by_key
from lakeward.llm.ordering import with_row_index
from lakeward.operators.joins import lookup_join
from lakeward.workspace import materialize_measured

_NUM_PHASES = 2**30


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, stratum_col: str = "source"
) -> DataFrame:
    """Return each ``doc_id`` with its ``text``, stratum, ``shard`` and zero-based ``slot`` in it.

    Shard sizes differ by at most one row. Assignments depend on the seed but not on input
    partitioning. Null is a regular stratum. Text content is ignored, so null, long and duplicate
    texts get no special handling. With fewer rows than shards, some shards are empty. See
    ``deduplicate_by_key`` for how null ids, duplicate ids and extra columns are handled.
    """
    if num_shards < 1:
        raise ValueError("there has to be at least one shard")
    docs = deduplicate_by_key(docs, "doc_id", "text", stratum_col)
    assignments = _assign_shard_slots(
        docs.select("doc_id", F.col(stratum_col).alias("stratum")), num_shards, seed
    )
    return docs.join(assignments, "doc_id")


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write rows to new ``shard=N`` partitions, with file name order matching slot order.

    Each shard is written by as many tasks as its size requires.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _assign_shard_slots(docs: DataFrame, num_shards: int, seed: int) -> DataFrame:
    hashed = docs.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    shuffled = with_row_index(hashed, ["stratum", "draw", "doc_id"], "rank")
    strata = shuffled.groupBy("stratum").agg(
        F.min("rank").alias("first"), F.count("*").alias("members")
    )
    strata, metrics = materialize_measured(
        strata, "strata", total=sum_or_zero("members")
    )

    # Give each source its own phase offset, or all tiny sources would land in the middle shard.
    phase = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(_NUM_PHASES)) / _NUM_PHASES
    fraction = (F.col("rank") - F.col("first") + phase) / F.col("members")
    with_fraction = lookup_join(shuffled, strata, ["stratum"], match_nulls=True).select(
        "doc_id", fraction.alias("fraction")
    )
    num_rows = max(metrics["total"], 1)
    shard = F.expr(f"cast(place * {num_shards} div {num_rows} as int)")
    shard_start = F.expr(
        f"(cast(shard as long) * {num_rows} + {num_shards - 1}) div {num_shards}"
    )
    return (
        with_row_index(with_fraction, ["fraction", "doc_id"], "place")
        .withColumn("shard", shard)
        .select("doc_id", "shard", (F.col("place") - shard_start).alias("slot"))
    )
