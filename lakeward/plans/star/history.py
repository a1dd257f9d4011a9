"""Star schema load history, derived from merge statistics and table snapshots."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.operators.batches import split_batches
from lakeward.operators.changes import count_changes, diff_rows
from lakeward.operators.merge import STATS_SCHEMA
from lakeward.operators.stacking import create_local_dataframe, union_in_stages
from lakeward.plans.star.load import StarWarehouse
from lakeward.plans.star.model import DIMENSIONS, StarTable
from lakeward.sources.versioned import Snapshot


class VersionPair(NamedTuple):
    """Two snapshots of a table to compare, identified by a caller-defined step number."""

    table: StarTable
    number: int
    before: Snapshot
    after: Snapshot


def get_current_snapshots(warehouse: StarWarehouse) -> dict[StarTable, Snapshot]:
    """Return the current snapshot of each table."""
    return {
        table: versioned_table.snapshot()
        for table, versioned_table in warehouse.tables.items()
    }


def load_batches(warehouse: StarWarehouse, extract: DataFrame) -> DataFrame:
    """Load batches sequentially and return the statistics for each merge."""
    stats_rows = [
        (batch_no, table.name, *astuple(merge.stats))
        for batch_no, batch_df in split_batches(extract).items()
        for table, merge in warehouse.load(batch_df).items()
    ]
    return create_local_dataframe(
        warehouse.spark, stats_rows, f"batch_no int, table_name string, {STATS_SCHEMA}"
    )


def merge_batches(
    warehouse: StarWarehouse, extract: DataFrame, dimension: StarTable
) -> list[VersionPair]:
    """Merge each batch into a dimension separately, returning one version pair per ``batch_no``."""
    versioned_table = warehouse.tables[dimension]
    steps = []
    for batch_no, batch_df in split_batches(extract).items():
        before = versioned_table.snapshot()
        warehouse.merge_dimension(batch_df, dimension)
        steps.append(
            VersionPair(dimension, batch_no, before, versioned_table.snapshot())
        )
    return steps


def replay_dimensions(
    warehouse: StarWarehouse, extract: DataFrame, num_passes: int = 2
) -> list[VersionPair]:
    """Merge the extract into the dimensions repeatedly; return version pairs numbered by pass."""
    snapshots = [get_current_snapshots(warehouse)]
    for _ in range(num_passes):
        warehouse.merge_dimensions(extract)
        snapshots.append(get_current_snapshots(warehouse))
    return [
        VersionPair(table, pass_no, before[table], after[table])
        for pass_no, (before, after) in enumerate(pairwise(snapshots), start=1)
        for table in DIMENSIONS
    ]


def resume_load(
    warehouse: StarWarehouse,
    extract: DataFrame,
    initial_snapshots: Mapping[StarTable, Snapshot],
) -> DataFrame:
    """Resume an interrupted load and report per-table changes since ``initial_snapshots``.

    ``rows_changed`` counts the initial rows that differ in the final snapshot. ``pks_lost`` counts
    the (pk, business key) pairs that existed at the interruption but are missing afterwards.
    """
    interrupted_snapshots = get_current_snapshots(warehouse)
    warehouse.load(extract)
    final_snapshots = get_current_snapshots(warehouse)
    overall_step, resume_step = 1, 2
    steps = [
        VersionPair(
            table, overall_step, initial_snapshots[table], final_snapshots[table]
        )
        for table in final_snapshots
    ]
    steps += [
        VersionPair(
            table, resume_step, interrupted_snapshots[table], final_snapshots[table]
        )
        for table in final_snapshots
    ]

    def get_step_metric(step_no: int, metric: str) -> Column:
        return F.max(F.when(F.col("step") == step_no, F.col(metric)))

    return (
        compute_version_stats(warehouse, steps)
        .groupBy("table_name")
        .agg(
            get_step_metric(overall_step, "rows_before").alias("rows_before"),
            get_step_metric(resume_step, "rows_before").alias("rows_at_stop"),
            get_step_metric(overall_step, "rows_after").alias("rows_after"),
            get_step_metric(overall_step, "updates").alias("rows_changed"),
            get_step_metric(resume_step, "lost_pairs").alias("pks_lost"),
        )
    )


def get_changed_rows(
    warehouse: StarWarehouse, table: StarTable, steps: Sequence[VersionPair]
) -> DataFrame:
    """Return the rows of ``table`` inserted or updated at each step, with old and new values."""
    current_snapshot = warehouse.tables[table].snapshot()
    changes_df = _diff_versions(
        warehouse, steps or [VersionPair(table, 0, current_snapshot, current_snapshot)]
    )
    value_cols = (
        F.col(side)["values"][i].alias(f"{side}_{name}")
        for side in ("old", "new")
        for i, name in enumerate(table.values)
    )
    return changes_df.filter(F.col("change_type") != "same").select(
        "step", F.col("business_key").alias(table.key), "change_type", *value_cols
    )


def compute_version_stats(
    warehouse: StarWarehouse, steps: Sequence[VersionPair]
) -> DataFrame:
    """Count rows before and after, updates, and added/removed (pk, business key) pairs per step."""
    row_counts_df = create_local_dataframe(
        warehouse.spark,
        [
            (s.table.name, s.number, s.before.total_records, s.after.total_records)
            for s in steps
        ],
        "table_name string, step int, rows_before bigint, rows_after bigint",
    )
    group_cols = ["table_name", "step"]
    change_counts_df = count_changes(
        _diff_versions(warehouse, steps), group_cols, ["pk", "business_key"]
    )
    return row_counts_df.join(change_counts_df, group_cols, "left").fillna(0)


def _diff_versions(warehouse: StarWarehouse, steps: Sequence[VersionPair]) -> DataFrame:
    """Diff all version pairs in one join, skipping unchanged files shared by both snapshots."""

    def read_changed_files(
        step: VersionPair, snapshot: Snapshot, other: Snapshot
    ) -> DataFrame:
        df = warehouse.tables[step.table].read_part(
            snapshot, snapshot.paths_not_in(other)
        )
        return df.select(
            F.lit(step.table.name).alias("table_name"),
            F.lit(step.number).alias("step"),
            "pk",
            F.col(step.table.key).alias("business_key"),
            F.array(*step.table.values).alias("values"),
        )

    return diff_rows(
        union_in_stages(
            [read_changed_files(step, step.before, step.after) for step in steps]
        ),
        union_in_stages(
            [read_changed_files(step, step.after, step.before) for step in steps]
        ),
        ["table_name", "step", "pk", "business_key"],
    )
