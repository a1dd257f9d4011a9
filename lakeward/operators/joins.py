"""Equi-joins that handle data skew by salting hot keys."""

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.expressions import all_of
from lakeward.operators.sizing import (
    fits_broadcast,
    is_small_input,
    estimate_input_bytes,
)

# Both ratios are relative to the average shuffle partition size. A key that reaches the first is
# hot, and is split into salt buckets sized by the second, small enough to hash out evenly.
_HOT_KEY_PARTITION_RATIO = 1 / 4
_SALT_BUCKET_PARTITION_RATIO = 1 / 16
# The sample only decides which keys are salted. Every row takes part in the join either way.
_TARGET_SAMPLE_BYTES = 4 * 2**20
_MIN_SAMPLE_FRACTION = 1e-4
_MIN_SAMPLE_OCCURRENCES = 10
# Fewer row pairs than this do not justify the overhead of a separate task.
_PAIRS_PER_TASK = 20_000
# Up to this many matches per row, input splits are a good proxy for a join's cost.
_LOW_FANOUT_THRESHOLD = 16


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    how: str = "inner",
    *,
    where: Column | None = None,
    match_nulls: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join on ``{left column: right column}`` pairs of the same type, and on ``where`` if given.

    The two sides must not share column names. Salting is skipped if the right side can be
    broadcast or the left side fits in one task. Otherwise the left rows of each hot key are split
    into salt buckets in proportion to its frequency, and the matching right rows are replicated to
    each bucket. Adaptive query execution (AQE) cannot replace this: it splits neither full outer
    joins nor joins whose other side comes directly from an aggregation.

    ``keys_from`` is a cheaper DataFrame with the same keys as ``left`` to use for hot key
    detection, such as the table at the start of a chain of joins.
    """
    key_source = left if keys_from is None else keys_from
    if how == "full" and (where is not None or keys_from is not None):
        raise ValueError("a full join takes neither `where` nor `keys_from`")
    skip_salting = is_small_input(key_source) or (
        how != "full" and fits_broadcast(right)
    )
    salt_buckets = {} if skip_salting else detect_hot_keys(key_source, list(on))
    return salted_join(
        left, right, on, how, salt_buckets, where=where, match_nulls=match_nulls
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run ``skew_aware_join`` on identically named keys, keeping the key columns of ``df``."""
    on = {key: f"_lookup_{key}" for key in keys}
    renamed = lookup.withColumnsRenamed(on)
    joined = skew_aware_join(
        df, renamed, on, how, match_nulls=match_nulls, keys_from=keys_from
    )
    return joined.drop(*on.values())


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    where: Column | None = None,
    right_fits_broadcast: bool = False,
) -> DataFrame:
    """Run an inner join partitioned by row pair count, since small inputs can have high fan-out.

    Both sides are counted per key. Hot keys are salted on both sides: each row is assigned one
    bucket on its own side and replicated to every bucket of the other. The number of tasks is set
    explicitly so that AQE does not coalesce them. If the right side is known to fit in a
    broadcast, only the left side needs repartitioning.
    """
    spark = left.sparkSession
    cores = spark.sparkContext.defaultParallelism
    condition = _build_join_condition(on, match_nulls=False) & (
        F.lit(True) if where is None else where
    )
    if right_fits_broadcast and is_small_input(left):
        # Repartitioning a small input across all cores is cheaper than counting it.
        return left.repartition(cores).join(F.broadcast(right), condition)

    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)
    key_stats = _count_pairs_per_key(left, right, on).take(
        _max_hot_keys(partitions) + 1
    )
    _, total_left_rows, _, total_cost = key_stats[0] if key_stats else (None, 0, 0, 0)
    tasks = min(math.ceil(total_cost / _PAIRS_PER_TASK), partitions)
    if right_fits_broadcast:
        should_repartition = (
            tasks > 1 and total_cost > _LOW_FANOUT_THRESHOLD * total_left_rows
        )
        return (left.repartition(tasks) if should_repartition else left).join(
            F.broadcast(right), condition
        )
    if tasks <= 1:
        return left.join(right.hint("merge"), condition)

    cost_per_task = total_cost / tasks
    left_buckets = {}
    right_buckets = {}
    for key, left_count, right_count, cost in key_stats[1:]:
        if cost >= cost_per_task * _HOT_KEY_PARTITION_RATIO:
            target_buckets = cost / (cost_per_task * _SALT_BUCKET_PARTITION_RATIO)
            left_buckets[key] = math.ceil(
                min(
                    math.sqrt(target_buckets * (left_count + 1) / (right_count + 1)),
                    target_buckets,
                )
            )
            right_buckets[key] = math.ceil(target_buckets / left_buckets[key])
    left = left.withColumn("_slice", _salt(left, on, left_buckets))
    right = right.withColumn("_own_slice", _salt(right, on.values(), right_buckets))
    left = left.withColumn("_partner", _explode_salts(on, right_buckets))
    right = right.withColumn("_for_slice", _explode_salts(on.values(), left_buckets))
    joined = left.repartition(tasks, *on, "_slice", "_partner").join(
        right.repartition(tasks, *on.values(), "_for_slice", "_own_slice").hint(
            "merge"
        ),
        condition & F.expr("_slice = _for_slice and _partner = _own_slice"),
    )
    return joined.drop("_slice", "_partner", "_for_slice", "_own_slice")


def prefilter_by_keys(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    match_nulls: bool = False,
) -> DataFrame:
    """Return a superset of the ``stored`` rows whose key appears in ``incoming``.

    A small batch is applied as a semi-join filter, so a large table is scanned but not shuffled.
    """
    if not is_small_input(stored) and fits_broadcast(
        incoming_keys := incoming.select(*keys)
    ):
        return lookup_join(
            stored, incoming_keys, keys, "left_semi", match_nulls=match_nulls
        )
    return stored


def filter_new_keys(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    match_nulls: bool = False,
) -> DataFrame:
    """Return the rows of ``incoming``, assumed unique per key, whose key is not in ``stored``."""
    existing_keys = prefilter_by_keys(
        stored.select(*keys), incoming, keys, match_nulls
    ).distinct()
    on = {key: f"_known_{key}" for key in keys}
    return incoming.join(
        existing_keys.withColumnsRenamed(on),
        _build_join_condition(on, match_nulls),
        "left_anti",
    )


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Sample ``df`` and map the hash of each hot key to the number of salt buckets it needs."""
    fraction = min(
        max(
            _TARGET_SAMPLE_BYTES / max(estimate_input_bytes(df), 1),
            _MIN_SAMPLE_FRACTION,
        ),
        1.0,
    )
    sample = df.select(_key_hash(keys).alias("key")).sample(fraction, seed=1)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys_by_frequency = sample.rollup("key").count().orderBy(F.desc("count"))
    counts = dict(keys_by_frequency.limit(_max_hot_keys(partitions) + 1).collect())
    rows_per_partition = counts.pop(None, 0) / partitions
    return {
        key: math.ceil(count / (rows_per_partition * _SALT_BUCKET_PARTITION_RATIO))
        for key, count in counts.items()
        if count
        >= max(rows_per_partition * _HOT_KEY_PARTITION_RATIO, _MIN_SAMPLE_OCCURRENCES)
    }


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    how: str,
    salt_buckets: Mapping[int, int],
    *,
    where: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Run the salted join used by ``skew_aware_join``.

    ``salt_buckets`` is the result of ``detect_hot_keys`` on ``left``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    condition = _build_join_condition(on, match_nulls)
    if where is not None:
        condition &= where
    if not salt_buckets:
        return left.join(right, condition, how)

    copies = _salt_bucket_count(on.values(), salt_buckets)
    if not match_nulls:
        copies = F.when(all_of(map(F.isnotnull, on.values())), copies).otherwise(1)
    joined = left.withColumn("_salt", _salt(left, on, salt_buckets)).join(
        right.withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1))),
        condition & (F.col("_salt") == F.col("_copy")),
        how,
    )
    if how == "full":
        # Hot keys are known to exist on the left, so unmatched replicas are salting artifacts.
        joined = joined.filter(F.isnotnull("_salt") | (copies == 1))
    return joined.drop("_salt", "_copy")


def _count_pairs_per_key(
    left: DataFrame, right: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Return each key's left and right row counts and its join cost (pairs plus input rows).

    The grand total comes first, followed by the keys in descending order of cost.
    """
    sides = left.select(_key_hash(on), F.lit(1.0), F.lit(0.0)).toDF(
        "key", "lefts", "rights"
    )
    sides = sides.union(right.select(_key_hash(on.values()), F.lit(0.0), F.lit(1.0)))
    counts = [F.sum(side).alias(side) for side in ("lefts", "rights")]
    cost = F.expr("sum(lefts * rights + lefts + rights) as work")
    per_key = sides.groupBy("key").agg(*counts)
    return per_key.rollup("key").agg(*counts, cost).orderBy(F.desc("work"), "key")


def _max_hot_keys(partitions: int) -> int:
    """Return the maximum number of keys that can reach the hot key threshold."""
    return math.ceil(partitions / _HOT_KEY_PARTITION_RATIO)


def _salt(
    df: DataFrame, keys: Collection[str], salt_buckets: Mapping[int, int]
) -> Column:
    """Return a hash-based salt that, unlike a random one, is stable across task retries.

    The partition ID spreads identical rows, and the row values spread rows within a partition.
    """
    hashable_cols = (name for name, dtype in df.dtypes if "map<" not in dtype)
    return F.pmod(
        F.xxhash64(F.spark_partition_id(), *hashable_cols),
        _salt_bucket_count(keys, salt_buckets),
    )


def _explode_salts(keys: Collection[str], salt_buckets: Mapping[int, int]) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("long"), _salt_bucket_count(keys, salt_buckets) - 1)
    )


def _build_join_condition(on: Mapping[str, str], match_nulls: bool) -> Column:
    pairs = ((F.col(left), F.col(right)) for left, right in on.items())
    return all_of(a.eqNullSafe(b) if match_nulls else a == b for a, b in pairs)


def _key_hash(keys: Collection[str]) -> Column:
    """Hash the key columns with their null flags, because Spark's hash skips null values."""
    return F.xxhash64(*keys, *map(F.isnull, keys))


def _salt_bucket_count(
    keys: Collection[str], salt_buckets: Mapping[int, int]
) -> Column:
    if not salt_buckets:
        return F.lit(1)
    key_hash = _key_hash(keys)
    bucket_counts = F.map_from_arrays(
        F.lit(list(salt_buckets)), F.lit(list(salt_buckets.values()))
    )
    return F.when(key_hash.isin(*salt_buckets), bucket_counts[key_hash]).otherwise(1)
