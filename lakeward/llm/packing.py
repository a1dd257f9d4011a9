"""Pack documents into training sequences with bulk-synchronous best-fit bin packing.

Each iteration range-sorts the pending chunks together with the gaps (free space) in the open
sequences, largest first, and matches them like parentheses: a gap opens a pair and a chunk closes
the most recent unmatched one. That gap is the chunk's successor: the smallest one that fits it and
was not taken by a higher-ranked chunk. Gaps then shrink by the size of their assigned chunks, and
unmatched chunks carry over to the next iteration.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.arrays import lengths_to_offsets, span_indices, slice_text_batches
from lakeward.llm.frames import map_texts, deduplicate_by_key
from lakeward.llm.ordering import with_row_index, with_exclusive_prefix_sum
from lakeward.llm.tokens import TextEncoder
from lakeward.workspace import materialize

# Tokenizing uses many times the text's size in memory, on a worker that also holds the vocabulary.
_SLICE_BYTES = 2**19


def chunk_documents(docs: DataFrame, encoder: TextEncoder, capacity: int) -> DataFrame:
    """Tokenize documents into chunks: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` tokens are split, into full chunks plus a remainder.
    Null or empty text encodes to just the end token. See ``deduplicate_by_key`` for how null ids,
    duplicate ids and extra columns are handled.
    """
    return map_texts(
        deduplicate_by_key(docs, "doc_id", "text"),
        partial(_tokenize_and_chunk, encoder, capacity),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``doc_id`` and ``piece`` identify a chunk and break ties, so the result is independent of input
    partitioning. Existing ``sequence_id`` and ``offset`` columns are replaced; all others pass
    through. Empty input produces no sequences. A ``length`` outside 1 to ``capacity`` is an error.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    key_cols = ["doc_id", "piece"]
    ranked = with_row_index(
        chunks.select(*key_cols, "length"), [F.desc("length"), *key_cols], "id"
    )
    sizes = ranked.select(
        F.lit(True).alias("is_piece"), "id", F.col("length").alias("size")
    )
    end_offset = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("id"))
    assignments = ranked.join(_pack_best_fit(sizes, capacity), "id").select(
        *key_cols, "sequence_id", (end_offset - F.col("length")).alias("offset")
    )
    return chunks.join(materialize(assignments, "places"), key_cols)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per sequence, keeping chunk ``doc_ids`` and ``lengths`` for masking."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _pack_best_fit(state: DataFrame, capacity: int) -> DataFrame:
    """Map each chunk ``id`` to a ``sequence_id``. Rows of ``state`` are pending chunks or gaps."""
    spark = state.sparkSession
    assignments = [spark.range(0).withColumn("sequence_id", F.col("id"))]
    num_sequences = 0
    while True:
        chunk_counts, gap_counts = _count_by_size(state, capacity)
        if not chunk_counts.any():
            return reduce(DataFrame.union, assignments)
        max_length = int(np.flatnonzero(chunk_counts)[-1])
        num_new = _min_new_sequences(chunk_counts, gap_counts, max_length)
        new_gaps = spark.range(num_sequences, num_sequences + num_new).select(
            F.lit(False), "id", F.lit(capacity)
        )
        num_sequences += num_new
        matches = materialize(
            _match_chunks_to_gaps(_split_large_gaps(state.union(new_gaps), max_length)),
            "packing",
        )
        assignments.append(
            matches.filter("is_piece and sequence_id >= 0").select("id", "sequence_id")
        )
        state = _next_packing_state(matches)


def _count_by_size(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk counts and gap counts, each indexed by size."""
    size = F.when(F.col("size").between(1, capacity), F.col("size"))
    histograms = np.zeros((2, capacity + 1), np.int64)
    for is_chunk, size, count in state.groupBy("is_piece", size).count().collect():
        if size is None:
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        histograms[int(is_chunk), size] = count
    return histograms[1], histograms[0]


def _min_new_sequences(
    chunk_counts: np.ndarray, gap_counts: np.ndarray, max_length: int
) -> int:
    """Return a lower bound on the new sequences needed for chunks over half of ``max_length``.

    Shorter chunks do not open sequences yet; they are deferred to fill gaps left by longer ones.
    """
    capacity = len(chunk_counts) - 1
    sizes = np.arange(capacity + 1)
    lower_bound = 0
    for size in np.flatnonzero((chunk_counts > 0) & (2 * sizes > max_length)):
        by_count = (chunk_counts[size:].sum() - gap_counts @ (sizes // size)) / (
            capacity // size
        )
        by_volume = (chunk_counts - gap_counts)[size:] @ sizes[size:] / capacity
        lower_bound = max(lower_bound, by_count, by_volume)
    return int(np.ceil(lower_bound))


def _split_large_gaps(state: DataFrame, max_length: int) -> DataFrame:
    """Split gaps that fit several chunks of ``max_length``, so one iteration can fill them."""
    num_splits = F.greatest(F.expr(f"size div {max_length}"), F.lit(1))
    exploded = state.select(
        "*", num_splits.alias("shares"), F.explode(F.sequence(F.lit(0), num_splits - 1))
    )
    return exploded.select(
        "is_piece", "id", F.expr("(size + col) div shares").alias("size")
    )


def _match_chunks_to_gaps(state: DataFrame) -> DataFrame:
    """Add ``sequence_id`` to each gap and matched chunk. It is null for unmatched chunks."""
    delta = F.when(F.col("is_piece"), -1).otherwise(1)
    with_depth = with_exclusive_prefix_sum(
        state, [F.desc("size"), "is_piece", "id"], delta, "depth"
    )
    # Gaps and chunks alternate within each nesting level, with at most one of each per size.
    level = F.col("depth") + F.greatest(delta, F.lit(0))
    gap_id = F.lag("id").over(
        Window.partitionBy(level).orderBy(F.desc("size"), "is_piece")
    )
    sequence_id = F.when(F.col("is_piece"), gap_id).otherwise(F.col("id"))
    return with_depth.select(*state.columns, sequence_id.alias("sequence_id"))


def _next_packing_state(matches: DataFrame) -> DataFrame:
    free_space = F.sum(
        F.when(F.col("is_piece"), -F.col("size")).otherwise(F.col("size"))
    )
    gaps = (
        matches.filter("sequence_id >= 0")
        .groupBy("sequence_id")
        .agg(free_space.alias("room"))
    )
    pending = matches.filter("sequence_id is null").drop("sequence_id")
    return pending.union(
        gaps.filter("room > 0").select(F.lit(False), "sequence_id", "room")
    )


def _tokenize_and_chunk(
    encoder: TextEncoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slice_text_batches(batches, _SLICE_BYTES):
        ids, doc_lengths = encoder.encode(docs["text"])
        chunk_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(docs)), chunk_counts)
        chunk_indices = span_indices(np.zeros_like(chunk_counts), chunk_counts)
        lengths = np.minimum(
            doc_lengths[doc_indices] - chunk_indices * capacity, capacity
        )
        offsets = (lengths_to_offsets(lengths) * ids.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(chunk_indices), buffers),
            }
        )
