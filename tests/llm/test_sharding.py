import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakeward.llm import queries
from lakeward.llm.ordering import with_exclusive_prefix_sum
from lakeward.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import create_documents_df
from tests.support.compare import collect_sorted_tuples


def assert_balanced_and_contiguous(rows, num_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert sum(map(len, slots)) == len(rows)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_prefix_sum_carries_across_range_partitions(spark, as_if_large):
    df = spark.range(1000).select("id", (F.col("id") % 7 - 3).alias("step"))
    actual = sorted(
        with_exclusive_prefix_sum(df, [F.desc("id")], F.col("step"), "before").collect()
    )
    assert [row.before for row in actual] == [
        sum(j % 7 - 3 for j in range(i + 1, 1000)) for i in range(1000)
    ]


def test_edge_case_documents_are_assigned_once_with_more_shards_than_rows(corpus):
    rows = assign_shards(corpus.docs, 50).collect()
    assert {row.doc_id: row.text for row in rows} == corpus.texts and len(rows) == len(
        corpus.texts
    )
    assert_balanced_and_contiguous(rows, 50)


def test_shards_are_stratified_by_source(spark, request, tmp_path):
    source_counts = {"hot": 1500, "warm": 401, None: 97, "rare": 7}
    sources = [*Counter(source_counts).elements(), *(f"lone {i}" for i in range(70))]
    docs = create_documents_df(
        spark, [(i, "same", None, source) for i, source in enumerate(sources)]
    )
    sharded_df = assign_shards(docs, 7)
    rows = sharded_df.collect()
    assert_balanced_and_contiguous(rows, 7)
    counts = Counter((row.source, row.shard) for row in rows)
    for source, total in source_counts.items():
        assert all(
            abs(counts[source, shard] - total / 7) <= 1 + total / 250
            for shard in range(7)
        )
    assert len({row.shard for row in rows if row.source not in source_counts}) == 7

    request.getfixturevalue("without_broadcasts")
    assert collect_sorted_tuples(
        assign_shards(docs.repartition(3), 7)
    ) == collect_sorted_tuples(sharded_df)
    assert collect_sorted_tuples(
        assign_shards(docs, 7, seed=1)
    ) != collect_sorted_tuples(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=3/*.parquet"))
    stored_slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert stored_slots == list(range(sum(row.shard == 3 for row in rows)))


def test_query_returns_checksum_for_each_sharded_document(
    spark, sample_dir, sample_texts
):
    rows = queries.stratified_shards(spark, sample_dir).collect()
    assert sorted((*row[:4], row.grown_shard) for row in rows) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in sorted(sample_texts.items())
    ]
    assert_balanced_and_contiguous(rows, 8)
