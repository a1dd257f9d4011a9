"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeward.operators.dedup import keep_first
from lakeward.operators.joins import lookup_join
from lakeward.operators.sizing import is_small_input, repartition_if_small
from lakeward.workspace import materialize, materialize_measured

# Narrow numeric tables are broadcast up to this size; larger ones use a shuffle join.
BROADCAST_SETTING = "spark.lakeward.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
# Upper bound on the size of each value, and on per-row overhead, in a broadcast hash table.
_BYTES_PER_VALUE = 32
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH = "2m"
_VECTORED_READS_SETTING = "parquet.hadoop.vectored.io.enabled"


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``key`` and ``columns``, keeping one row per key. Applied to every operator's input.

    Other columns are dropped to avoid name collisions, and rows with a null key are ignored. For
    duplicate keys, the first row ordered by ``columns`` (nulls last) is kept. Duplicates are
    resolved once and materialized separately from the rows with unique keys.
    Also disables Parquet vectored reads for the session, unless they were explicitly enabled.
    """
    _disable_vectored_reads(df.sparkSession)
    df = df.select(F.col(key).cast("long"), *columns).filter(F.isnotnull(key))
    if df.agg(F.count(key) > F.count_distinct(key)).first()[0]:
        duplicate_keys = NarrowTable(
            df.groupBy(key).count().filter("count > 1").select(key), "repeated"
        )
        deduplicated = keep_first(
            duplicate_keys.join_to(df, [key], "left_semi"), [key], columns
        )
        df = duplicate_keys.join_to(df, [key], "left_anti").union(
            materialize(deduplicated, "settled")
        )
    return repartition_if_small(df) if is_small_input(df) else df


def map_texts(df: DataFrame, func: Callable, schema: str | StructType) -> DataFrame:
    """Run ``mapInArrow`` on wide rows, limiting the session's Arrow batch size if it is unset.

    By default a batch holds tens of megabytes, and several copies of it are kept off-heap.
    """
    conf = df.sparkSession.conf
    conf.set(_ARROW_BATCH_SETTING, conf.get(_ARROW_BATCH_SETTING, _ARROW_BATCH))
    return df.mapInArrow(func, schema)


class NarrowTable:
    """A narrow numeric table, materialized and counted to avoid shuffling a join's wide side."""

    def __init__(self, df: DataFrame, label: str):
        self.rows, metrics = materialize_measured(df, label, rows_stored=F.count("*"))
        max_bytes = int(
            df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
        )
        self._fits = (
            metrics["rows_stored"] * (len(df.columns) + 1) * _BYTES_PER_VALUE
            <= max_bytes
        )

    def join_to(
        self, wide_df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``wide_df`` to this table: broadcast if small, else shuffle with hot keys salted."""
        if self._fits:
            return wide_df.join(F.broadcast(self.rows), list(keys), how)
        return lookup_join(wide_df, self.rows, keys, how)


def keep_documents(docs: DataFrame, included: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``included``."""
    doc_ids = NarrowTable(included.select("doc_id").distinct(), "chosen")
    return doc_ids.join_to(docs, ["doc_id"], "left_semi")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded``."""
    doc_ids = NarrowTable(excluded.select("doc_id"), "rejected")
    return doc_ids.join_to(docs, ["doc_id"], "left_anti")


def with_group_representative(
    df: DataFrame,
    group_col: str,
    member_col: str,
    agg_func: Callable[[str], Column],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the ``F.min`` or ``F.max`` of ``member_col`` within each row's group.

    Groups are salted across all partitions to avoid skew, so only the partial aggregate of each
    salt bucket is compared.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(
        "_part", F.pmod(F.xxhash64(member_col), F.lit(num_partitions))
    )
    partials = salted.groupBy(group_col, "_part").agg(
        agg_func(member_col).alias(output_col)
    )
    representatives = partials.withColumn(
        output_col, agg_func(output_col).over(Window.partitionBy(group_col))
    )
    return salted.join(representatives, [group_col, "_part"]).drop("_part")


def collect_most_frequent(
    counts_df: DataFrame, count_col: str, max_rows: int
) -> pa.Table:
    """Collect up to ``max_rows`` rows with the highest ``count_col``, using a power-of-two cutoff.

    Unlike a sort followed by a limit, this never gathers more than ``max_rows`` rows on one node.
    """
    bit_length = F.length(F.bin(count_col))
    min_bit_length, total_rows = 65, 0
    for num_bits, row_count in sorted(
        counts_df.groupBy(bit_length).count().collect(), reverse=True
    ):
        total_rows += row_count
        if total_rows > max_rows:
            break
        min_bit_length = num_bits
    return counts_df.filter(bit_length >= min_bit_length).toArrow()


def _disable_vectored_reads(spark: SparkSession) -> None:
    """Disable Parquet vectored reads unless they were explicitly enabled.

    A vectored read loads all texts of a row group through one off-heap buffer. Each thread in the
    I/O pool retains its buffer, so executor memory use grows from scan to scan.
    """
    default = spark.conf.get(f"spark.hadoop.{_VECTORED_READS_SETTING}", "false")
    spark.conf.set(
        _VECTORED_READS_SETTING, spark.conf.get(_VECTORED_READS_SETTING, default)
    )
