import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeward.llm import queries
from lakeward.llm.grammar import Grammar, compress
from lakeward.llm.token_store import TokenStore
from lakeward.llm.tokens import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(spark, vocabulary):
    rng = random.Random(1)
    path = f"{os.environ['TOKENIZER_DIR']}/{vocabulary}"
    symbols = [*"aAstS'.,<|>= \n1éÉİΣ中̸́̊̇ wWiIjJ", "'ll", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(symbols, k=rng.randrange(12))) for _ in range(5000)
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
        for text in texts
    ]
    encoder = TextEncoder(spark, path, end_id=7)
    for _ in ("new words", "remembered words"):
        ids, lengths = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, lengths.cumsum()[:-1])
        ] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=300), st.data()
)
def test_any_slice_round_trips_through_compression(ids, data):
    grammar = Grammar.from_columns(compress(np.array(ids, np.uint32), 2).to_columns())
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_compression_builds_nested_rules():
    constant = compress(np.zeros(2**16, np.uint32), 2)
    periodic = compress(np.tile(np.arange(500), 64), 4)
    assert constant.rule_lengths.tolist() == [2**level for level in range(1, 16)]
    assert len(constant.sequence) == 2 and len(periodic.sequence) < 200


def test_shard_supports_symbols_beyond_uint16_range():
    ids = np.tile(np.arange(70_000, dtype=np.uint32), 4)
    grammar = Grammar.from_columns(compress(ids, 2).to_columns())
    assert (grammar.expand(0, len(ids)) == ids).all() and len(grammar.sequence) < 100


def test_store_reads_all_documents_and_arbitrary_spans(
    spark, tmp_path, corpus, plain_ids
):
    encoder = queries.load_text_encoder(spark, end_id=2)
    store = TokenStore(spark, str(tmp_path)).write(
        corpus.docs, encoder, shard_bytes=600
    )
    token_stream, expected = [], []
    for doc_id, text in sorted(corpus.texts.items()):
        expected.append((doc_id, len(token_stream), packed([*plain_ids(text), 2])))
        token_stream += [*plain_ids(text), 2]
    assert sorted(store.read().collect()) == expected
    for start, stop in [(5, 9000), (len(token_stream) + 1, len(token_stream) + 9)]:
        parts = sorted(store.read_span(start, stop).collect())
        assert b"".join(part.ids for part in parts) == packed(token_stream[start:stop])


def test_prose_compresses_below_two_bytes_per_token(plain_ids):
    ids = np.array(plain_ids(generate_text(1, 50_000)), np.uint32)
    assert sum(map(len, compress(ids, 6).to_columns().values())) < 1.6 * len(ids)


def test_query_returns_checksums_of_decompressed_tokens(
    spark, sample_dir, sample_texts, plain_ids
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = [*plain_ids(text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert sorted(queries.compressed_tokens(spark, sample_dir).collect()) == expected
