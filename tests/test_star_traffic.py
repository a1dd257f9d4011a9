"""Shuffle volume of star schema loads and reports."""

import pytest

from lakeward.plans.star.load import StarWarehouse
from lakeward.plans.star.model import DIMENSIONS, FACTS
from lakeward.plans.star.reporting import LABELS, facts_by_label
from lakeward.workspace import materialize
from tests.support.settings import session_settings
from tests.support.traffic import capture_execution_metrics

NB_FACTS = 6000


@pytest.fixture
def warehouse(spark, tmp_path):
    return StarWarehouse(spark, str(tmp_path))


def test_load_deduplicates_documents_only_once(spark, warehouse):
    dimension_cols = (
        name for table in DIMENSIONS for name in (table.key, *table.attributes)
    )
    source_df = spark.range(NB_FACTS).selectExpr(
        "id row_seq",
        "1 batch_no",
        "string(id) source11",
        "sha2(string(id), 512) source12",
        *(f"'same' {name}" for name in dimension_cols),
    )
    warehouse.load(extract_df := materialize(source_df, "extract"))
    large_input_conf = {
        "spark.lakeward.smallInputBytes": "0",
        "spark.sql.autoBroadcastJoinThreshold": "32k",
    }
    with session_settings(spark, large_input_conf), capture_execution_metrics(
        spark
    ) as metrics:
        assert warehouse.load(extract_df)[FACTS].stats.unchanged == NB_FACTS
    # Four shuffles: one to deduplicate, one to detect hot keys, and two to join with existing facts.
    assert 0 < metrics.shuffled_rows < 4.5 * NB_FACTS


def test_report_aggregates_facts_before_joining(spark, warehouse, as_if_large):
    for table in DIMENSIONS:
        column_exprs = (
            f"string(id % 2) {name}" for name in (table.key, *table.attributes)
        )
        warehouse.tables[table].append(
            spark.range(4).selectExpr("string(id) pk", *column_exprs)
        )
    # The first ten facts share a document key, the next has a null key, and every fifth is orphaned.
    document_expr = (
        "CASE WHEN id < 10 THEN 'shared' WHEN id > 10 THEN string(id) END source11"
    )
    fk_exprs = (f"string(id % 5) {name}" for name in FACTS.links)
    facts_df = spark.range(NB_FACTS).selectExpr(
        "string(id) pk", *fk_exprs, document_expr, "'open' source12"
    )
    warehouse.publish("counted_").tables[FACTS].append(facts_df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        with capture_execution_metrics(spark) as metrics:
            report = facts_by_label(spark, "counted_").collect()
    expected_counts = [("0", 2400, 2396), ("1", 2400, 2397), (None, 1200, 1199)]
    assert len(report) == 9
    assert set(report) == {
        (name, *row) for name in LABELS.values() for row in expected_counts
    }
    assert 0 < metrics.shuffled_rows < 1.5 * NB_FACTS
