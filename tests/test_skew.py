"""Operators that must handle data skew, where one key accounts for much of a table."""

import random

import pytest
from pyspark.sql import functions as F

from lakeward.operators.components import connected_components
from lakeward.operators.dedup import keep_latest, keep_first
from lakeward.operators.joins import skew_aware_join, detect_hot_keys, many_to_many_join
from lakeward.operators.stacking import create_local_dataframe
from lakeward.plans.star import findings
from lakeward.plans.star.model import TABLES
from lakeward.sources.datasets import STAR_EXTRACT
from lakeward.workspace import materialize
from tests.support.compare import get_executed_plan, collect_sorted_tuples
from tests.support.settings import session_settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are identical and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id END"
    return spark.range(3000, numPartitions=16).selectExpr(
        f"{key_expr} AS k", f"{key_expr} % 7 AS v"
    )


@pytest.fixture
def names(spark):
    keys = [0, 0, None, 1, 2, *range(2900, 3100)]
    return create_local_dataframe(
        spark, [(key, i) for i, key in enumerate(keys)], "key bigint, name int"
    )


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_salted_join_matches_plain_join(as_if_large, skewed, names, how, match_nulls):
    salted_df = skew_aware_join(
        skewed, names, {"k": "key"}, how, match_nulls=match_nulls
    )
    expected_df = skewed.join(
        names, F.expr("k <=> key" if match_nulls else "k = key"), how
    )
    assert "_salt" in get_executed_plan(salted_df)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(expected_df)


def test_hot_key_is_distributed_across_partitions(as_if_large, skewed, names):
    joined_df = skew_aware_join(
        skewed, names.dropDuplicates(["key"]), {"k": "key"}, "full"
    )
    by_partition = joined_df.withColumn("task", F.spark_partition_id()).groupBy("task")
    assert (
        max(
            count
            for _, count in by_partition.agg(F.count_if(F.col("k") == 0)).collect()
        )
        <= 500
    )


def test_detects_all_hot_keys_with_many_shuffle_partitions(spark):
    df = spark.range(60_000).selectExpr("id % 1500 AS k")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "400"}):
        assert len(detect_hot_keys(df, ["k"])) == 1500


def test_many_to_many_join_matches_plain_join(skewed):
    right_df = skewed.selectExpr("k AS key", "v AS w")
    condition = F.expr("k != 7")
    sliced_df = many_to_many_join(skewed, right_df, {"k": "key"}, condition)
    expected_df = skewed.join(right_df, F.expr("k = key") & condition)
    assert sliced_df.columns == expected_df.columns and "_slice" in get_executed_plan(
        sliced_df
    )
    assert collect_sorted_tuples(
        sliced_df.groupBy("k").count()
    ) == collect_sorted_tuples(expected_df.groupBy("k").count())


def test_small_right_side_is_broadcast_without_salting(spark, skewed, names):
    plan = get_executed_plan(skew_aware_join(skewed, names, {"k": "key"}))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_deduplication_uses_partial_aggregation_before_shuffle(skewed):
    for deduplicated_df in (
        keep_latest(skewed, ["k"], "v"),
        keep_first(skewed, ["k"], ["v"]),
    ):
        assert "partial_" in get_executed_plan(deduplicated_df).partition("Exchange")[2]


def test_audit_avoids_join_explosion_on_identical_rows(spark, any_size):
    def create_duplicate_rows(schema):
        column_names = (column.split()[0] for column in schema.split(","))
        return spark.range(200_000).select(
            *(F.lit("same").alias(name) for name in column_names)
        )

    extract_df = create_duplicate_rows(STAR_EXTRACT.schema)
    star = {
        table: materialize(create_duplicate_rows(table.dataset.schema), "copies")
        for table in TABLES
    }
    assert findings.find_fact_mismatches(extract_df, star).isEmpty()
    assert findings.find_dimension_mismatches(extract_df, star).isEmpty()


def test_connected_components_handles_long_chains_and_high_degree_nodes(
    spark, as_if_large
):
    edges = [(i, i + 1) for i in range(300)]
    edges += [(1000, leaf) for leaf in range(1001, 2000)] + [
        (5000, 5000),
        (6000, 6001),
    ] * 2
    random.Random(1).shuffle(edges)
    labels = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    components = [range(301), range(1000, 2000), [5000], [6000, 6001]]
    assert sorted(labels) == [node for component in components for node in component]
    for component in components:
        (label,) = {labels[node] for node in component}
        assert label in component
