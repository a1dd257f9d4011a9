"""Check that Python workers bound their memory use outside the executor heap and lose no rows."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from lakeward.llm import first_regions, jaccard, packing, queries
from lakeward.llm.shingles import shingle_sets
from tests.llm.corpus import generate_text

MB = 2**20
TEXTS = [generate_text(seed, 400) for seed in range(50)]
COPIES = 60
HOT_KEYS = pa.table(
    {"key": pa.array([-3], pa.int32()), "holders": [900], "region": [-1]}
)


@pytest.fixture
def batches():
    """Return about 8 MB of text in Arrow batches sized like those a Spark task receives."""
    docs = pa.table({"doc_id": range(COPIES * len(TEXTS)), "text": TEXTS * COPIES})
    return docs.to_batches(800)


def measure_peak_memory(func):
    """Call ``func`` and return its result and its peak Python and NumPy memory use in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_shingling_uses_bounded_memory(batches):
    output_batches, peak = measure_peak_memory(
        lambda: list(jaccard._compute_shingle_sets(5, batches))
    )
    expected = [
        shingles.tobytes() for shingles in shingle_sets(pa.array(TEXTS), 5)
    ] * COPIES
    assert pa.Table.from_batches(output_batches)["shingles"].to_pylist() == expected
    assert peak < 10 * MB


def test_all_postings_are_emitted_in_small_batches_with_few_rows(batches):
    num_shards = 100
    output_batches = list(
        first_regions._build_postings(
            5, num_shards, SimpleNamespace(value=HOT_KEYS), batches
        )
    )
    rows = pa.Table.from_batches(output_batches).to_pylist()
    doc_ids = np.concatenate(
        [np.frombuffer(row["steps"], np.int64).cumsum() for row in rows]
    )
    sizes = list(map(len, shingle_sets(pa.array(TEXTS), 5)))
    assert np.bincount(doc_ids).tolist() == sizes * COPIES
    assert len(rows) <= 3 * num_shards
    assert max(batch.nbytes for batch in output_batches) < 2 * MB


def test_full_shard_frequency_count_uses_bounded_memory():
    keys = np.arange(-(2**19), 2**19, dtype=np.int32).reshape(1024, -1)
    keys[9, :100] = keys[7, :100]
    deltas = (np.diff(np.full(1024, doc_id), prepend=0) for doc_id in range(1024))
    postings = pa.table(
        {"keys": list(map(bytes, keys)), "steps": list(map(bytes, deltas))}
    )
    frequencies, peak = measure_peak_memory(
        lambda: first_regions._count_document_frequencies(postings, HOT_KEYS)
    )
    actual = sorted(tuple(row.values()) for row in frequencies.to_pylist())
    assert actual == [(7, 2, 7, 100), (9, 2, 7, 100), (511, 900, -1, 1)]
    assert peak < 3 * postings.nbytes


def test_tokenize_and_chunk_uses_bounded_memory(spark, batches, plain_ids):
    encoder = queries.load_text_encoder(spark, end_id=0)
    encoder.encode(pa.array(TEXTS))
    output_batches, peak = measure_peak_memory(
        lambda: list(packing._tokenize_and_chunk(encoder, 2048, batches))
    )
    expected = [
        np.array([*plain_ids(text), 0], "<u4").tobytes() for text in TEXTS
    ] * COPIES
    assert pa.Table.from_batches(output_batches)["ids"].to_pylist() == expected
    assert peak < 20 * MB
