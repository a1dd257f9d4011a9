"""First level of the Jaccard join: assign documents to pivot regions by prefix filtering.

Random pivots cannot partition a whole corpus, since nearly every text is at distance 1 from all
of them. Instead, each shingle's pivot is the first document that contains it, and shingles are
ordered globally from rare to common. Two matching documents overlap so much that their rarest
shared shingle is among roughly the rarest fifth of each. Assigning a document to the pivots of just
that prefix therefore co-locates it with all its matches. A document with enough unique shingles
is not assigned to any region.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.arrays import find_runs, slice_text_batches
from lakeward.llm.frames import collect_most_frequent, map_texts
from lakeward.llm.shingles import shingle_sets
from lakeward.workspace import materialize

# Hashing uses about 25 times as much memory as the input text.
SLICE_BYTES = 2**19
# Pack the shingles of several slices together so that each shard gets fewer, larger rows.
_SLICES_PER_PACK = 8

_SHINGLES_PER_SHARD = 2**20
# Each shard is sorted in buckets, each holding all postings for a subset of its keys.
_SHARD_PARTS = 8
# Sample to detect hot shingles that would skew a shard. Their counts are estimated from the sample,
# which affects only efficiency: no match is lost as long as all documents use the same order.
_SAMPLE_FRACTION = 0.01
_MIN_OCCURRENCES = 5
_MAX_HOT_SHINGLES = 2**19


def assign_initial_regions(
    docs: DataFrame,
    doc_sizes: DataFrame,
    total_shingles: int,
    width: int,
    threshold_pct: int,
) -> DataFrame:
    """Return ``region``, ``doc_id`` and ``n_shingles`` per pivot and document in ``doc_sizes``."""
    spark = docs.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(math.ceil(total_shingles / _SHINGLES_PER_SHARD), 2 * num_partitions)
    hot = spark.sparkContext.broadcast(_find_hot_shingles(docs, width))

    def count_frequencies(postings: pa.Table) -> pa.Table:
        return _count_document_frequencies(postings, hot.value)

    shared_shingles = (
        map_texts(
            docs,
            partial(_build_postings, width, shards, hot),
            "shard int, keys binary, steps binary",
        )
        .groupBy("shard")
        .applyInArrow(
            count_frequencies, "doc_id long, holders long, region long, shingles long"
        )
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), F.desc("region")
    )
    return (
        shared_shingles.join(doc_sizes, "doc_id")
        .groupBy("doc_id", "n_shingles", "holders", "region")
        .agg(F.sum("shingles").alias("shingles"))
        .withColumn("from_here", F.sum("shingles").over(frequency_window))
        .filter(100 * F.col("from_here") >= threshold_pct * F.col("n_shingles"))
        .select("region", "doc_id", "n_shingles")
        .distinct()
    )


def _find_hot_shingles(docs: DataFrame, width: int) -> pa.Table:
    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingles in _iter_shingle_occurrences(batches, width):
            yield pa.record_batch({"doc_id": doc_ids, "key": shingles.astype(np.int32)})

    sampled = map_texts(
        docs.sample(_SAMPLE_FRACTION, seed=1), explode_shingles, "doc_id long, key int"
    )
    doc_freqs = sampled.groupBy("key").agg(
        F.round(F.count("*") / _SAMPLE_FRACTION).cast("long").alias("holders"),
        F.min("doc_id").alias("region"),
    )
    frequent = materialize(
        doc_freqs.filter(F.col("holders") >= _MIN_OCCURRENCES / _SAMPLE_FRACTION),
        "shingles",
    )
    return collect_most_frequent(
        frequent, "holders", _MAX_HOT_SHINGLES
    ).combine_chunks()


def _iter_shingle_occurrences(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    def hash_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        doc_shingles = shingle_sets(batch["text"], width)
        return batch["doc_id"].to_numpy().repeat(
            list(map(len, doc_shingles))
        ), np.concatenate(doc_shingles)

    slices = map(hash_shingles, slice_text_batches(batches, SLICE_BYTES))
    while occurrences := tuple(
        map(np.concatenate, zip(*islice(slices, _SLICES_PER_PACK)))
    ):
        yield occurrences


def _build_postings(
    width: int, shards: int, hot: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack postings by shard, using half of a shingle's hash for the shard and half as the key.

    Hot shingles are sharded by document id instead, to avoid skew. Ids are delta-encoded so that
    they compress well.
    """
    for doc_ids, shingles in _iter_shingle_occurrences(batches, width):
        keys = shingles.astype(np.int32)
        is_hot = pc.is_in(pa.array(keys), hot.value["key"]).to_numpy(
            zero_copy_only=False
        )
        shard_ids = np.where(is_hot, doc_ids, (shingles >> 32).view(np.int64)) % shards
        shard_ids = shard_ids.astype(np.min_scalar_type(shards))
        order = shard_ids.argsort(kind="stable")
        indices_by_shard = [
            order[start : start + size]
            for start, size in zip(*find_runs(shard_ids[order]))
        ]
        for chunk in batched(indices_by_shard, math.ceil(shards / _SLICES_PER_PACK)):
            id_deltas = (np.diff(doc_ids[indices], prepend=0) for indices in chunk)
            yield pa.record_batch(
                {
                    "shard": pa.array(
                        shard_ids[[indices[0] for indices in chunk]], pa.int32()
                    ),
                    "keys": pa.array(
                        [keys[indices].tobytes() for indices in chunk], pa.binary()
                    ),
                    "steps": pa.array(
                        [deltas.tobytes() for deltas in id_deltas], pa.binary()
                    ),
                }
            )


def _count_document_frequencies(postings: pa.Table, hot: pa.Table) -> pa.Table:
    """Count a shard's shared shingles by document, document frequency (``holders``) and pivot."""
    keys = np.frombuffer(b"".join(postings["keys"].to_pylist()), np.int32)
    id_deltas = (
        np.frombuffer(buffer, np.int64) for buffer in postings["steps"].to_pylist()
    )
    doc_ids = np.concatenate([deltas.cumsum() for deltas in id_deltas])
    buckets = keys % _SHARD_PARTS
    hot_buckets = hot["key"].to_numpy() % _SHARD_PARTS
    shared_postings = pa.concat_tables(
        _find_shared_postings(
            keys[buckets == bucket],
            doc_ids[buckets == bucket],
            hot.filter(hot_buckets == bucket),
        )
        for bucket in np.unique(buckets)
    )
    grouped = shared_postings.group_by(shared_postings.column_names, use_threads=False)
    return grouped.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "shingles"}
    )


def _find_shared_postings(
    keys: np.ndarray, doc_ids: np.ndarray, hot: pa.Table
) -> pa.Table:
    """Return the postings whose key occurs in more than one document.

    Each row has the ``doc_id``, the key's document frequency (``holders``) and pivot (``region``).
    """
    order = keys.argsort()
    keys, doc_ids = keys[order], doc_ids[order]
    starts, local_counts = find_runs(keys)
    doc_freqs = local_counts.copy()
    pivots = np.minimum.reduceat(doc_ids, starts)

    hot_indices = (
        keys[starts].searchsorted(hot["key"].to_numpy()).clip(max=len(starts) - 1)
    )
    is_present = keys[starts[hot_indices]] == hot["key"].to_numpy()
    doc_freqs[hot_indices[is_present]] = hot["holders"].to_numpy()[is_present]
    pivots[hot_indices[is_present]] = hot["region"].to_numpy()[is_present]

    is_shared = doc_freqs > 1
    columns = {
        "doc_id": doc_ids[is_shared.repeat(local_counts)],
        "holders": doc_freqs[is_shared].repeat(local_counts[is_shared]),
        "region": pivots[is_shared].repeat(local_counts[is_shared]),
    }
    return pa.table(columns)
