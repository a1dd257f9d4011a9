"""Recovery and idempotency of jobs that fail mid-run and are restarted."""

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from lakeward.operators.merge import MergeRule, MergeStats, merge_into
from lakeward.operators.stacking import create_local_dataframe
from lakeward.plans.star.load import StarWarehouse
from lakeward.plans.star.model import ACCOUNTS, FACTS
from lakeward.plans.star.repair import repair_star
from lakeward.sources.datasets import STAR_EXTRACT
from lakeward.sources.files import write_files
from lakeward.sources.versioned import VersionedTable
from lakeward.streaming import jobs
from lakeward.streaming.replay import read_inbox_stream
from lakeward.streaming.sinks import accumulate_totals
from tests.support.compare import collect_sorted_tuples


def create_input_stream(spark, base_dir, rows, schema):
    write_files(create_local_dataframe(spark, rows, schema), f"{base_dir}/inbox/0")
    return read_inbox_stream(spark, f"{base_dir}/inbox", schema)


def run_available_now(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


def crash_after_next_commit(table, writer):
    """Fail the stream after the table commit but before Spark marks the micro-batch complete."""
    original_commit = table.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table, "commit", commit_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped"):
            run_available_now(writer)


def test_task_retries_do_not_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    def create_flaky_df(num_rows):
        return spark.range(num_rows, numPartitions=2).mapInArrow(
            fail_first_attempt, "id bigint"
        )

    table = VersionedTable(spark, tmp_path).create_if_missing("pk string, id bigint")
    assert (
        table.append(create_flaky_df(50_000).selectExpr("uuid() AS pk", "id")) == 50_000
    )
    result = merge_into(
        table, create_flaky_df(80_000), MergeRule(("id",), surrogate_key="pk")
    )
    assert result.stats == MergeStats(50_000, 80_000, 30_000, 50_000, 0)
    counts = table.read().selectExpr(
        "count(*)", "count(DISTINCT id)", "count(DISTINCT pk)"
    )
    assert counts.first() == (80_000,) * 3


def test_replayed_micro_batch_is_applied_exactly_once(spark, tmp_path):
    schema = "code string, amount bigint"
    table = VersionedTable(spark, tmp_path / "totals").create_if_missing(schema)
    stream = create_input_stream(spark, tmp_path, [("a", 5)], schema)
    writer = accumulate_totals(
        stream, lambda batch_df: batch_df, table, ("code",), ["amount"]
    )
    crash_after_next_commit(table, writer)
    write_files(
        create_local_dataframe(spark, [("a", 1)], schema), f"{tmp_path}/inbox/1"
    )
    run_available_now(writer)
    assert collect_sorted_tuples(table.read()) == [("a", 6)]


def test_star_stream_preserves_surrogate_keys_after_crash_between_commits(
    spark, tmp_path
):
    extract = [(1, 1, *"abcdefghij"), (2, 1, *[None] * 10)]
    warehouse = StarWarehouse(spark, f"{tmp_path}/star")
    writer = jobs.load_star(
        create_input_stream(spark, tmp_path, extract, STAR_EXTRACT.schema), warehouse
    )
    crash_after_next_commit(warehouse.tables[ACCOUNTS], writer)
    tables_at_crash = warehouse.read()
    assert tables_at_crash[FACTS].isEmpty()

    run_available_now(writer)
    (account,), (fact,) = (
        warehouse.read()[table].collect() for table in (ACCOUNTS, FACTS)
    )
    assert fact.fk_dest2 == account.pk == tables_at_crash[ACCOUNTS].first().pk
    assert warehouse.quarantine.read().count() == 1


def test_repair_remaps_foreign_keys_after_crash_before_fact_write(
    spark, tmp_path, monkeypatch
):
    def fail_overwrite(_):
        raise InterruptedError

    warehouse = StarWarehouse(spark, str(tmp_path))
    initial_rows = {
        ACCOUNTS: [
            ("p", "a", None, None),
            ("p", "b", None, None),
            ("q", "b", None, None),
        ],
        FACTS: [("f", "q", "nowhere", None, "document", None)],
    }
    for table, rows in initial_rows.items():
        warehouse.tables[table].append(
            create_local_dataframe(spark, rows, table.dataset.schema)
        )
    monkeypatch.setattr(warehouse.tables[FACTS], "overwrite", fail_overwrite)
    with pytest.raises(InterruptedError):
        repair_star(warehouse)

    restarted = StarWarehouse(spark, str(tmp_path))
    for _ in range(2):
        fact = repair_star(restarted).filter("table_name = 'dest1'").first()
        assert (fact.source21, fact.source31) == ("b", None)
        assert [
            restarted.tables[table].snapshot().version for table in initial_rows
        ] == [2, 2]
    quarantined_df = VersionedTable(spark, tmp_path / "repair_quarantine").read()
    assert collect_sorted_tuples(quarantined_df.drop("old_row")) == [
        ("dest1", "fk_dest3 leads nowhere", 1),
        ("dest2", "business key stored twice", 1),
        ("dest2", "pk belongs to another key", 1),
    ]
