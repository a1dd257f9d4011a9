import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeward.llm.frames import deduplicate_by_key
from lakeward.workspace import materialize
from tests.llm.corpus import create_documents_df
from tests.support.settings import session_settings

ROWS = [
    (1, "b"),
    (1, "a"),
    (1, None),
    (2, None),
    (2, None),
    (3, "c"),
    (4, None),
    (None, "d"),
]
DEDUPLICATED_ROWS = [(1, "a"), (2, None), (3, "c"), (4, None)]
VECTORED_READS = "parquet.hadoop.vectored.io.enabled"


def get_direct_memory_bytes(spark):
    """Return the bytes used by the JVM's off-heap direct buffers."""
    java_lang = spark._jvm.java.lang
    bean_class = java_lang.Class.forName("java.lang.management.BufferPoolMXBean")
    pools = java_lang.management.ManagementFactory.getPlatformMXBeans(bean_class)
    return sum(pool.getMemoryUsed() for pool in pools if pool.getName() == "direct")


@pytest.fixture(scope="module")
def resent(spark):
    return materialize(create_documents_df(spark, ROWS), "resent")


def test_deduplication_avoids_shuffle_with_few_duplicate_ids(spark, resent, capsys):
    with session_settings(spark, {"spark.lakeward.smallInputBytes": "0"}):
        deduplicated_df = deduplicate_by_key(resent, "doc_id", "text")
    deduplicated_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted(deduplicated_df.collect()) == DEDUPLICATED_ROWS


def test_deduplication_gives_same_result_without_broadcast(resent, without_broadcasts):
    assert (
        sorted(deduplicate_by_key(resent, "doc_id", "text").collect())
        == DEDUPLICATED_ROWS
    )


def test_reading_texts_does_not_retain_row_group_off_heap(spark, tmp_path):
    rng, total_bytes = random.Random(1), 2**26
    texts = [rng.randbytes(512).hex() for _ in range(total_bytes // 1024)]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "texts.parquet", compression="none")
    baseline_bytes = get_direct_memory_bytes(spark)
    docs = deduplicate_by_key(
        spark.newSession().read.parquet(str(tmp_path)), "doc_id", "text"
    )
    assert docs.selectExpr("sum(length(text))").first()[0] == total_bytes
    assert get_direct_memory_bytes(spark) - baseline_bytes < total_bytes / 4


@pytest.mark.parametrize("name", [VECTORED_READS, f"spark.hadoop.{VECTORED_READS}"])
def test_explicitly_enabled_vectored_reads_are_not_overridden(spark, name):
    session = spark.newSession()
    session.conf.set(name, "true")
    deduplicate_by_key(session.range(1), "id")
    assert session.conf.get(VECTORED_READS, "true") == "true"
