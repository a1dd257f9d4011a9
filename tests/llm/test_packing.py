import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from lakeward.llm import packing, queries
from lakeward.operators.stacking import create_local_dataframe
from tests.support.compare import collect_sorted_tuples


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_packed(rows, capacity, spare):
    """Assert no gaps or overflow, and at most a fraction ``spare`` more sequences than best-fit decreasing."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    assert len(sequence_lengths) <= (1 + spare) * best_fit_decreasing(
        [row.length for row in rows], capacity
    )


def expected_chunks(texts, encode, capacity):
    for doc_id, text in sorted(texts.items()):
        token_ids = np.array([*encode(text), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def create_chunks_df(spark, lengths):
    rows = [(doc_id, 0, length, "old") for doc_id, length in enumerate(lengths)]
    return create_local_dataframe(
        spark, rows, "doc_id long, piece int, length long, offset string"
    )


def test_sequences_contain_all_tokens_at_assigned_offsets(spark, corpus, plain_ids):
    chunks_df = packing.chunk_documents(
        corpus.docs, queries.load_text_encoder(spark, end_id=0), 128
    )
    packed_df = packing.pack_chunks(chunks_df, 128)
    rows = packed_df.collect()
    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert sorted(row[:5] for row in rows) == list(
        expected_chunks(corpus.texts, plain_ids, 128)
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )
    assert_packed(rows, 128, spare=0.002)


def test_packs_many_small_equal_length_chunks_tightly(spark):
    assert_packed(
        packing.pack_chunks(
            create_chunks_df(spark, [1] * 5000 + [3] * 1000), 2048
        ).collect(),
        2048,
        0,
    )


def test_packing_is_independent_of_partitioning(spark, request):
    rng = random.Random(1)
    chunks_df = create_chunks_df(
        spark, [rng.choice([100, 60, rng.randint(20, 100)]) for _ in range(600)]
    )
    packed_df = packing.pack_chunks(chunks_df, 100)
    assert_packed(packed_df.collect(), 100, spare=0)
    request.getfixturevalue("without_broadcasts")
    assert collect_sorted_tuples(
        packing.pack_chunks(chunks_df.repartition(5), 100)
    ) == collect_sorted_tuples(packed_df)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        packing.pack_chunks(create_chunks_df(spark, [5, length]), 10)


def test_query_packs_as_tightly_as_single_node_baseline(
    spark, sample_dir, sample_texts, plain_ids
):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_chunks(sample_texts, plain_ids, 2048)
    ]
    assert sorted(row[:5] for row in rows) == expected
    assert_packed(rows, 2048, spare=0.003)
