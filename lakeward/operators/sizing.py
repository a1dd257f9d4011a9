"""Size estimates from query plan statistics, for decisions that must not trigger a Spark job.

PySpark exposes these statistics only as ``explain("cost")`` text, so they are read from the JVM.
That access is confined to this module.
"""

from pyspark.sql import DataFrame, SparkSession

# Up to this input size in bytes, skew mitigation costs more than it can save.
SMALL_INPUT_SETTING = "spark.lakeward.smallInputBytes"
_SMALL_INPUT_BYTES = 32 * 2**20
# Minimum input size that justifies a separate task, regardless of per-row cost.
_MIN_TASK_BYTES = 32 * 2**10
# Maximum lookup size to broadcast in order to avoid shuffling a larger input.
_MAX_LOOKUP_BYTES = 64 * 2**20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df``. Inputs of unknown size count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative when broadcasts are off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast join threshold."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= get_broadcast_threshold(df.sparkSession)


def should_broadcast(lookup_bytes: float, df: DataFrame) -> bool:
    """Return whether to broadcast a lookup of at most ``lookup_bytes`` when joining it to ``df``.

    Spark's threshold guards against bad estimates. A known size may exceed it, up to a fixed cap,
    if shuffling ``df`` would move more data. Nothing is broadcast when broadcasting is disabled.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    return lookup_bytes <= threshold or (
        threshold > 0
        and lookup_bytes <= min(estimate_input_bytes(df), _MAX_LOOKUP_BYTES)
    )


def is_small_input(df: DataFrame, num_tasks: int = 1) -> bool:
    """Return whether the input of ``df`` is within ``num_tasks`` times the small-input limit."""
    limit = int(df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(_SMALL_INPUT_BYTES)))
    return estimate_input_bytes(df) <= num_tasks * limit


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    An input large enough to occupy all cores with its own splits is not shuffled. Partitioning by
    ``keys`` lets a later aggregation on those keys avoid a second shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, estimate_input_bytes(df) // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1 and is_small_input(df, num_cores)
        else df
    )
