"""Commits, time travel and merges on versioned tables."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeward.operators.changes import count_changes, diff_rows
from lakeward.operators.merge import (
    MergeRule,
    MergeStats,
    any_column_changed,
    merge_into,
    merge_rows,
    prepare_merge,
)
from lakeward.operators.stacking import create_local_dataframe
from lakeward.sources.quarantine import Quarantine
from lakeward.sources.versioned import (
    ConcurrentCommitError,
    StagedCommit,
    UnknownVersionError,
    VersionedTable,
    get_latest_commits,
)
from lakeward.workspace import materialize_measured
from tests.support.compare import UUID, get_executed_plan, collect_sorted_tuples
from tests.support.settings import session_settings
from tests.support.traffic import capture_execution_metrics

SCHEMA = "code string, amount int"
UPSERT_RULE = MergeRule(("code",), any_column_changed("amount"))


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "a table").create_if_missing(SCHEMA)


def test_time_travel_reads_every_version(table, rows):
    assert table.append(rows(("a", 1))) == 1
    pinned_df = table.read()
    table.append(rows(("b", 2)))
    table.overwrite(rows(("c", 3)))
    assert collect_sorted_tuples(pinned_df) == [("a", 1)]
    assert [table.read(version).count() for version in range(4)] == [0, 1, 2, 1]
    latest, previous = get_latest_commits(table, 2).collect()
    assert (latest.operation, latest.files_deleted, latest.total_records) == (
        "overwrite",
        2,
        1,
    )
    assert collect_sorted_tuples(table.read_snapshot(previous.snapshot_id)) == [
        ("a", 1),
        ("b", 2),
    ]


def test_reader_resolves_latest_version(spark, table):
    existing_reader = VersionedTable(spark, table.path)
    for version in range(1, 12):
        table.commit(StagedCommit(table.snapshot()), "append", {}, 0)
        assert VersionedTable(spark, table.path).snapshot().version == version
        assert version % 5 or existing_reader.snapshot().version == version


@pytest.mark.parametrize("partition_by", [[], ["code"]])
def test_published_table_reflects_latest_commit_from_any_writer(
    spark, tmp_path, rows, partition_by
):
    path = tmp_path / "it's here"
    table_name = f"published.amounts_{len(partition_by)}"
    VersionedTable(spark, path).create_if_missing(SCHEMA, partition_by).publish_as(
        table_name
    )
    assert (
        spark.table(table_name).isEmpty()
        and spark.table(table_name).dtypes == rows().dtypes
    )
    writer = VersionedTable(spark, path)
    writer.append(rows(("a, b", 1), (None, 1)))
    writer.append(rows(("c", 1)))
    pending_merge = prepare_merge(writer, rows(("c", 2)), UPSERT_RULE)
    assert dict(spark.sql(f"SELECT * FROM {table_name}").collect()) == {
        "a, b": 1,
        None: 1,
        "c": 1,
    }
    pending_merge.commit()
    assert dict(spark.newSession().table(table_name).collect()) == {
        "a, b": 1,
        None: 1,
        "c": 2,
    }


def test_reading_unknown_version_raises(spark, table, tmp_path):
    for read in (lambda: table.read(1), lambda: table.read_snapshot(-1)):
        with pytest.raises(UnknownVersionError):
            read()
    with pytest.raises(UnknownVersionError):
        VersionedTable(spark, tmp_path / "missing").read()


def test_empty_input_commits_nothing(table, rows):
    table.append(rows(("a", 1)))
    assert table.append(rows()) == 0
    assert merge_into(table, rows(), UPSERT_RULE).stats == MergeStats(1, 1, 0, 0, 0)
    assert table.snapshot().version == 1


def test_noop_merge_does_not_rewrite_files(table, rows):
    for _ in range(2):
        merge_into(table, rows(("a", 1)), UPSERT_RULE)
    assert table.read(2).inputFiles() == table.read(1).inputFiles()
    assert (table.snapshot().files_added, table.snapshot().total_records) == (0, 1)


def test_row_diff_detects_changes_between_versions(rows, any_size):
    before_df = rows(
        ("gone", 1), ("gone", 1), ("mixed", 1), ("mixed", 2), ("moved", 1), ("moved", 2)
    )
    after_df = rows(
        ("mixed", 1), ("mixed", 2), ("moved", 2), ("moved", 2), ("new", None)
    )
    counts = count_changes(
        diff_rows(before_df, after_df, ["code"]), [], ["code"]
    ).first()
    assert counts.asDict() == {"updates": 1, "new_pairs": 1, "lost_pairs": 1}


def test_writes_with_same_batch_id_are_idempotent(table, rows):
    sum_rule = MergeRule(
        ("code",), on_update={"amount": "stored.amount + incoming.amount"}
    )
    for _ in range(2):
        table.append(rows(("a", 1)), {"feed": 0})
        merge_into(table, rows(("a", 10)), sum_rule, {"feed": 1})
    assert collect_sorted_tuples(table.read()) == [("a", 11)]


def test_uncommitted_files_are_invisible_and_conflicting_commit_fails(
    spark, table, rows
):
    pending_merge = prepare_merge(table, rows(("a", 1)), UPSERT_RULE)
    concurrent_writer = VersionedTable(spark, table.path)
    assert concurrent_writer.read().isEmpty()
    concurrent_writer.append(rows(("b", 2)))
    with pytest.raises(ConcurrentCommitError):
        pending_merge.commit()
    assert collect_sorted_tuples(table.read()) == [("b", 2)]


def test_merge_reports_action_for_each_row(table, rows, any_size):
    table.append(rows(("same", 1), ("twice", 1), ("twice", 2), ("to null", 1)))
    table.append(rows(("absent", 1)))
    result = merge_into(
        table, rows(("same", 1), ("twice", 2), ("to null", None), ("", 5)), UPSERT_RULE
    )
    assert result.stats == MergeStats(5, 6, inserts=1, updates=2, unchanged=2)
    assert collect_sorted_tuples(result.rows()) == [
        ("", 5, "insert"),
        ("absent", 1, "keep"),
        ("same", 1, "unchanged"),
        ("to null", None, "update"),
        ("twice", 2, "unchanged"),
        ("twice", 2, "update"),
    ]
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        result.rows().drop("merge_action")
    )
    assert table.snapshot().total_records == 6


def test_merge_can_be_previewed_without_table(rows):
    preview_df = merge_rows(
        rows(("a", 1), ("b", 1)), rows(("b", 2), ("c", 3)), UPSERT_RULE
    )
    assert collect_sorted_tuples(preview_df) == [
        ("a", 1, "keep"),
        ("b", 2, "update"),
        ("c", 3, "insert"),
    ]


def test_merging_small_source_does_not_shuffle_large_target(spark, table, rows):
    table.append(rows(("a", 1), ("a", 2), ("b", 1), (None, 1)))
    source_df = rows(("a", 2), ("c", 3), (None, 4))
    rule = replace(UPSERT_RULE, match_nulls=True)
    with session_settings(spark, {"spark.lakeward.smallInputBytes": "0"}):
        merged_df = merge_rows(table.read(), source_df, rule)
    assert "SortMergeJoin" not in get_executed_plan(merged_df)
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        merge_rows(table.read(), source_df, rule)
    )


def test_merge_into_large_table_reuses_unaffected_files(
    spark, tmp_path, rows, as_if_large
):
    table = VersionedTable(spark, tmp_path).create_if_missing(SCHEMA, ["code"])
    table.append(rows(("a b/c%", 1), ("kept", 1), (None, 1)))
    merge_into(
        table, rows(("a b/c%", 2), (None, 3)), MergeRule(("code",), match_nulls=True)
    )
    (reused_file,) = set(table.read(1).inputFiles()) & set(table.read(2).inputFiles())
    assert "code=kept" in reused_file
    assert dict(table.read().collect()) == {"a b/c%": 2, "kept": 1, None: 3}


def test_merge_can_rewrite_subset_of_files_in_directory(
    spark, table, rows, as_if_large
):
    table.append(
        spark.range(4000, numPartitions=4).selectExpr(
            "string(id) AS code", "0 AS amount"
        )
    )
    for code in ("5", "1005"):
        merge_into(table, rows((code, 1)), UPSERT_RULE)
        assert table.snapshot().files_deleted == 1
    assert len(set(table.read(1).inputFiles()) & set(table.read().inputFiles())) == 2
    totals = (
        table.read()
        .selectExpr("count(*)", "count(DISTINCT code)", "sum(amount)")
        .first()
    )
    assert totals == (table.snapshot().total_records, 4000, 2)


def test_merge_writes_only_changed_files(spark, tmp_path, table, rows, any_size):
    table.append(
        spark.range(8000, numPartitions=8).selectExpr(
            "string(id) AS code", "0 AS amount"
        )
    )
    rows_across_files = [(str(code), 0) for code in range(0, 8000, 80)]

    def run_merge(*source_rows):
        files_before = set(tmp_path.rglob("*.parquet"))
        result = merge_into(table, rows(*source_rows), UPSERT_RULE)
        num_files_written = len(set(tmp_path.rglob("*.parquet")) - files_before)
        action_counts = dict(result.rows().groupBy("merge_action").count().collect())
        assert (
            action_counts.pop("keep") == 7900
            and num_files_written == table.snapshot().files_added
        )
        return (
            action_counts,
            table.snapshot().files_deleted,
            table.snapshot().records_added,
        )

    assert run_merge(*rows_across_files) == ({"unchanged": 100}, 0, 0)
    assert run_merge(*rows_across_files, ("new", 1)) == (
        {"unchanged": 100, "insert": 1},
        0,
        1,
    )
    rows_with_update = (("0", 5), ("new", 1), *rows_across_files[1:])
    assert run_merge(*rows_with_update) == ({"unchanged": 100, "update": 1}, 1, 1000)


def test_merge_prunes_unused_columns_when_computing_actions(
    spark, tmp_path, monkeypatch, any_size
):
    def materialize_spy(df, *args, **aggregates):
        plans.append(get_executed_plan(df))
        return materialize_measured(df, *args, **aggregates)

    plans = []
    wide_df = spark.range(2).selectExpr("string(id) code", "0 amount", "'long' note")
    table = VersionedTable(spark, tmp_path).create_if_missing(f"{SCHEMA}, note string")
    table.append_each([wide_df, wide_df])
    monkeypatch.setattr(
        "lakeward.operators.merge.materialize_measured", materialize_spy
    )
    merge_into(table, wide_df, UPSERT_RULE)
    assert (
        "ReadSchema: struct<code:string,amount:int,_tmp_metadata_row_index:bigint>"
        in plans[0]
    )


def test_large_merge_writes_files_with_disjoint_key_ranges(spark, table, as_if_large):
    merge_into(
        table,
        spark.range(4000).selectExpr("md5(string(id)) code", "0 amount"),
        UPSERT_RULE,
    )
    key_ranges_df = (
        table.read().groupBy("_metadata.file_path").agg(F.min("code"), F.max("code"))
    )
    bounds = [
        code
        for row in sorted(row[1:] for row in key_ranges_df.collect())
        for code in row
    ]
    assert len(bounds) > 2 and bounds == sorted(bounds)


def create_incompressible_rows(spark, num_rows):
    """Return a DataFrame with a 512-byte payload per row that resists shuffle compression."""
    payload = F.concat(
        *(F.sha2(F.expr(f"string(4 * id + {i})"), 512) for i in range(4))
    )
    df = spark.range(num_rows, numPartitions=2).withColumn("note", payload)
    return df.selectExpr("string(id) code", "0 amount", "note")


def test_merge_copies_unmatched_target_rows_without_shuffle(spark, tmp_path):
    table = VersionedTable(spark, tmp_path).create_if_missing(f"{SCHEMA}, note string")
    table.append(target_df := create_incompressible_rows(spark, 10_000))
    source_df = target_df.filter("int(code) % 100 = 0").withColumn("amount", F.lit(1))
    large_input_conf = {
        "spark.lakeward.smallInputBytes": "0",
        "spark.sql.autoBroadcastJoinThreshold": "1",
    }
    sum_rule = replace(
        UPSERT_RULE, on_update={"amount": "stored.amount + incoming.amount"}
    )
    with session_settings(spark, large_input_conf), capture_execution_metrics(
        spark
    ) as metrics:
        assert merge_into(table, source_df, sum_rule).stats.updates == 100
    assert 0 < metrics.shuffled_bytes < 10_000 * 512 / 5
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        target_df.filter("int(code) % 100 > 0").union(source_df)
    )


def test_key_validation_does_not_reshuffle_large_source(spark, tmp_path, as_if_large):
    table = VersionedTable(spark, tmp_path).create_if_missing(f"{SCHEMA}, note string")
    for expected in (
        MergeStats(0, 5000, 5000, 0, 0),
        MergeStats(5000, 5000, 0, 0, 5000),
    ):
        with capture_execution_metrics(spark) as metrics:
            assert (
                merge_into(
                    table, create_incompressible_rows(spark, 5000), UPSERT_RULE
                ).stats
                == expected
            )
        assert 0 < metrics.shuffled_bytes < 1.5 * 5000 * 512


@pytest.mark.parametrize("held", [[], [("a", 0)]])
@pytest.mark.parametrize(
    ("incoming", "message"),
    [([("a", 1), ("a", 2)], "several incoming rows"), ([(None, 1)], "null merge key")],
)
def test_large_merge_rejects_duplicate_or_null_keys(
    table, rows, as_if_large, held, incoming, message
):
    table.append(rows(*held))
    with pytest.raises(PySparkException, match=message):
        merge_into(table, rows(*incoming), UPSERT_RULE)
    assert table.snapshot().version == len(held)


def test_single_file_write_does_not_collapse_join_into_one_task(spark, tmp_path):
    def measure_peak_task_memory(num_partitions):
        table = VersionedTable(spark, tmp_path / num_partitions).create_if_missing(
            SCHEMA
        )
        ids_df = spark.range(4000, numPartitions=2)
        table.append(ids_df.selectExpr("string(id) code", "0 amount"))
        conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.lakeward.smallInputBytes": str(2**20),
        }
        with session_settings(spark, conf), capture_execution_metrics(spark) as metrics:
            merge_into(
                table,
                ids_df.selectExpr("string(id) code", "int(id % 2) amount"),
                UPSERT_RULE,
            )
        assert (
            table.snapshot().nb_files,
            table.read().filter("amount = 1").count(),
        ) == (1, 2000)
        return metrics.most_task_memory

    assert 0 < measure_peak_task_memory("16") < 2 * measure_peak_task_memory("2")


def test_merge_actions_align_with_rows_in_large_files(spark, table, any_size):
    ids_df = spark.range(30_000, numPartitions=2)
    table.append(ids_df.selectExpr("string(id) code", "0 amount"))
    in_source = "id % 3 > 0 AND id NOT BETWEEN 4000 AND 9000"
    is_changed = "id % 3 = 1"
    source_df = ids_df.filter(in_source).selectExpr(
        "string(id) code", f"int({is_changed}) amount"
    )
    action_expr = f"CASE WHEN NOT ({in_source}) THEN 'keep' WHEN {is_changed} THEN 'update' ELSE 'unchanged' END"
    expected_df = ids_df.selectExpr(
        "string(id)", f"int({in_source} AND {is_changed})", action_expr
    )
    assert collect_sorted_tuples(
        merge_into(table, source_df, UPSERT_RULE).rows()
    ) == collect_sorted_tuples(expected_df)


def test_surrogate_keys_are_stable_across_updates(spark, tmp_path, rows):
    table = VersionedTable(spark, tmp_path).create_if_missing(f"pk string, {SCHEMA}")
    rule = MergeRule(("code",), surrogate_key="pk")
    merge_into(table, rows(("a", 1)), rule)
    inserted_row = table.read().first()
    merge_into(table, rows(("a", 2)), rule)
    assert UUID.fullmatch(inserted_row.pk) and table.read().first() == (
        inserted_row.pk,
        "a",
        2,
    )


@pytest.mark.parametrize(
    ("incoming", "message"),
    [([("a", 1), ("a", 2)], "several incoming rows"), ([(None, 1)], "null merge key")],
)
def test_merge_rejects_duplicate_or_null_keys_without_committing(
    table, rows, incoming, message
):
    with pytest.raises(PySparkException, match=message):
        merge_into(table, rows(*incoming), UPSERT_RULE)
    assert table.snapshot().version == 0


def test_merge_into_clone_does_not_modify_original(spark, tmp_path, rows):
    source_path = str(tmp_path / "source")
    rows(("a", 1)).write.parquet(source_path)
    clone = VersionedTable(spark, tmp_path / "clone").clone_if_missing(
        source_path, SCHEMA
    )
    merge_into(clone, rows(("a", 2)), UPSERT_RULE)
    assert (
        collect_sorted_tuples(clone.read()),
        collect_sorted_tuples(spark.read.parquet(source_path)),
    ) == ([("a", 2)], [("a", 1)])


def test_quarantine_deduplicates_rows_across_batches(spark, tmp_path, rows):
    quarantine = Quarantine(spark, tmp_path, SCHEMA, "amount")
    for batch in ([(None, 1)], [(None, 1), ("a", 2)], [("b", 2)]):
        assert quarantine.add(rows(*batch).selectExpr("*", "'why' AS reason")) == 1
    assert collect_sorted_tuples(quarantine.read()) == [
        ("a", 2, "why"),
        ("b", 2, "why"),
        (None, 1, "why"),
    ]
