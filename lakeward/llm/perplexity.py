"""Quality filtering by document perplexity under a language model trained on trusted text."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.arrays import lengths_to_offsets, value_counts, slice_text_batches
from lakeward.llm.families import find_duplicates
from lakeward.llm.frames import (
    collect_most_frequent,
    map_texts,
    deduplicate_by_key,
    exclude_documents,
)
from lakeward.llm.kneser_ney import MAX_ORDER, VOCAB_SIZE, KneserNey
from lakeward.llm.repeats import ByteShingles
from lakeward.operators.joins import lookup_join
from lakeward.workspace import materialize

# Two bytes that never occur in UTF-8 mark the beginning and end of a text.
_BEGIN, _END = b"\xfe", b"\xff"
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
# Costs (negative log probabilities) are integer millionths of a nat, so sums are order-independent.
_COST_UNITS_PER_NAT = 10**6
_SLICE_BYTES = 2**20


def train(trusted_docs: DataFrame, order: int = 5) -> KneserNey:
    """Train a byte-level n-gram model on the full ``text`` of one document per duplicate group.

    Without deduplication the model would memorize heavily duplicated text, inflating the perplexity
    of everything else in that language. Only duplicates confirmed by ``find_duplicates`` are
    dropped. With no training text, the model is uniform over all bytes.
    """
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"the order has to be from 2 to {MAX_ORDER}")
    texts = deduplicate_by_key(trusted_docs, "doc_id", "text")
    deduplicated = exclude_documents(texts, find_duplicates(texts))
    return KneserNey.from_counts(_count_ngrams(deduplicated, order), order)


def score_perplexity(
    docs: DataFrame, model: KneserNey, hot_grams: int = 2**19
) -> DataFrame:
    """Score each full text: ``doc_id``, ``n_bytes``, per-byte ``perplexity`` and ``n_looped``.

    Each distinct n-gram's cost is computed once by joining with the model's shards. Up to
    ``hot_grams`` of the most frequent n-grams, which would be hot keys in a join with the
    documents, are broadcast and summed map-side. The rest are joined. Null text is treated as
    empty, so only its end marker is predicted. See ``deduplicate_by_key`` for how null ids,
    duplicate ids and extra columns are handled.
    """
    return _compute_perplexities(
        deduplicate_by_key(docs, "doc_id", "text"), model, hot_grams
    )


def classify(
    docs: DataFrame,
    model: KneserNey,
    quantile: float = 0.75,
    tolerance: float = 2.0,
    hot_grams: int = 2**19,
    max_repetition_ratio: float = 0.5,
) -> DataFrame:
    """Return the ``score_perplexity`` columns plus ``lang``, ``threshold`` and a ``kept`` flag.

    Each language's threshold is ``tolerance`` times the given ``quantile`` of its documents'
    perplexities, counting each duplicate group once at its mean. A tolerance of 1 drops a fixed
    fraction; a higher one lets a clean corpus pass intact. Null is treated as a separate language.
    The threshold is inclusive, and documents with null or empty text are rejected.

    A common word repeated many times has low perplexity under any n-gram model, so a document is
    also rejected if ``n_looped`` exceeds ``max_repetition_ratio`` times its length in bytes.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text", "lang")
    duplicates = find_duplicates(docs.drop("lang"))
    scores = _compute_perplexities(docs.drop("lang"), model, hot_grams)
    scores = materialize(docs.drop("text").join(scores, "doc_id"), "perplexities")
    # Bucket perplexities in 0.1% steps so each language's histogram stays small at any scale.
    bucket = F.round(F.avg(F.round(1000 * F.log("perplexity")))) / 1000
    members = scores.where("n_bytes > 0").join(duplicates, "doc_id", "left")
    groups = members.groupBy("lang", F.coalesce("family", "doc_id")).agg(
        bucket.alias("step")
    )
    histogram = groups.groupBy("lang", "step").count()
    threshold = tolerance * F.exp(F.percentile("step", quantile, F.col("count")))
    thresholds = histogram.groupBy("lang").agg(threshold.alias("threshold"))
    with_threshold = lookup_join(scores, thresholds, ["lang"], "left", match_nulls=True)
    is_repetitive = F.col("n_looped") > max_repetition_ratio * F.col("n_bytes")
    return with_threshold.withColumn(
        "kept", F.expr("n_bytes > 0 and perplexity <= threshold") & ~is_repetitive
    )


def _compute_perplexities(
    texts: DataFrame, model: KneserNey, hot_grams: int
) -> DataFrame:
    cost = F.round(-F.log("probability") * _COST_UNITS_PER_NAT).cast("long")
    ngrams = model.with_probability(_count_ngrams(texts, model.order))
    costs = materialize(
        ngrams.select("gram", "count", cost.alias("cost")), "gram-costs"
    )
    hot_costs = (
        collect_most_frequent(costs, "count", hot_grams)
        .to_pandas()
        .set_index("gram")["cost"]
    )
    hot_costs = texts.sparkSession.sparkContext.broadcast(hot_costs)
    partial_costs = map_texts(
        texts,
        partial(_add_hot_costs, model.order, hot_costs),
        "doc_id long, n_bytes long, n_looped long, cost long, other_grams array<long>",
    )
    partial_costs = materialize(partial_costs, "document-costs")
    cold_ngrams = partial_costs.select("doc_id", F.explode("other_grams").alias("gram"))
    cold_costs = lookup_join(cold_ngrams, costs.drop("count"), ["gram"]).drop("gram")
    n_bytes = F.sum("n_bytes")
    return (
        partial_costs.drop("other_grams")
        .unionByName(cold_costs, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            n_bytes.alias("n_bytes"),
            F.exp(F.sum("cost") / _COST_UNITS_PER_NAT / (n_bytes + 1)).alias(
                "perplexity"
            ),
            F.sum("n_looped").alias("n_looped"),
        )
    )


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    batch_counts = map_texts(
        texts.select("text"),
        partial(_count_batch_ngrams, order),
        "gram long, count long",
    )
    return materialize(
        batch_counts.groupBy("gram").agg(F.sum("count").alias("count")), "grams"
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end marker, and each text's offsets into them."""
    raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    padded = b"".join(_BEGIN * (order - 1) + text + _END for text in raw).translate(
        _DIGITS_TO_ZERO
    )
    windows = np.ndarray(len(padded) - order + 1, "<i8", padded + bytes(8), strides=1)
    is_target = np.frombuffer(padded, np.uint8)[order - 1 :] != _BEGIN[0]
    ngrams = (windows & VOCAB_SIZE**order - 1)[is_target]
    return ngrams, lengths_to_offsets([len(text) + 1 for text in raw])


def _count_batch_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slice_text_batches(batches, 2 * _SLICE_BYTES):
        ngrams, counts = value_counts(_extract_ngrams(docs["text"], order)[0])
        yield pa.record_batch({"gram": ngrams, "count": counts})


def _add_hot_costs(
    order: int, hot: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slice_text_batches(batches, _SLICE_BYTES):
        ngrams, offsets = _extract_ngrams(docs["text"], order)
        lookup_indices = hot.value.index.get_indexer(ngrams)
        costs = np.append(hot.value.to_numpy(), 0)[lookup_indices]
        cold_indices = np.flatnonzero(lookup_indices < 0)
        cold_offsets = cold_indices.searchsorted(offsets).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": np.diff(offsets) - 1,
                "n_looped": ByteShingles(docs["text"]).looped(),
                "cost": np.add.reduceat(costs, offsets[:-1]),
                "other_grams": pa.ListArray.from_arrays(
                    cold_offsets, ngrams[cold_indices]
                ),
            }
        )
