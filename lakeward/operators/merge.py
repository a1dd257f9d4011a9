"""MERGE (upsert) as an outer join: update matched rows, insert new keys, keep everything else.

Each row's action is determined first, reading only the stored columns that the rule references.
Inserted and updated rows are written sorted by key. The remaining rows of any file with an update
are copied without a shuffle, and all other files are left untouched.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.expressions import any_of
from lakeward.functions.sql import quote_identifier
from lakeward.operators.dedup import keep_latest, require_unique
from lakeward.operators.joins import skew_aware_join, filter_new_keys
from lakeward.operators.sizing import fits_broadcast, is_small_input, should_broadcast
from lakeward.sources.filesystem import normalize_path
from lakeward.sources.versioned import StagedCommit, Paths, Progress, VersionedTable
from lakeward.workspace import materialize, materialize_measured

ACTIONS = ("insert", "update", "unchanged", "keep")
STATS_SCHEMA = "rows_before bigint, rows_after bigint, inserts bigint, updates bigint, unchanged bigint"

# The file path and row index uniquely identify a stored row, even among duplicates.
_ROW_LOCATION_COLUMNS = {
    "_file": "_metadata.file_path",
    "_position": "_metadata.row_index",
}
# Each stored row's action is encoded in two bits. A block packs the actions of consecutive rows of
# one file into 64-bit words, and its size estimate includes room for the file name.
_BITMAP_ACTIONS = ["keep", "unchanged", "update"]
_ROWS_PER_WORD = 32
_ROWS_PER_BLOCK = 4096
_BYTES_PER_BLOCK = _ROWS_PER_BLOCK // 4 + 512


@dataclass(frozen=True)
class MergeRule:
    """Merge configuration. SQL expressions refer to the two sides as ``stored`` and ``incoming``.

    keys: the merge key columns. Every stored row with the key is matched, including duplicates.
    update_when: the condition under which a matched row is updated.
    latest_by: the ordering used to deduplicate incoming keys; without it duplicates fail the merge.
    surrogate_key: a column that gets a UUID on insert and never changes afterwards.
    on_insert, on_update: per-column expressions that override the incoming value.
    match_nulls: whether keys use null-safe equality; without it null keys fail the merge.
    """

    keys: tuple[str, ...]
    update_when: str = "true"
    latest_by: str | None = None
    surrogate_key: str | None = None
    on_insert: Mapping[str, str] = field(default_factory=dict)
    on_update: Mapping[str, str] = field(default_factory=dict)
    match_nulls: bool = False


def any_column_changed(*columns: str) -> str:
    """Build a null-safe ``update_when`` condition that is true if any of ``columns`` changed."""
    names = map(quote_identifier, columns)
    return " OR ".join(
        f"stored.{name} IS DISTINCT FROM incoming.{name}" for name in names
    )


def additive_merge_rule(keys: Sequence[str], sum_cols: Sequence[str]) -> MergeRule:
    """Build a rule that adds the incoming ``sum_cols`` to the stored values.

    Null values are ignored in the sum, and null keys match each other.
    """

    def build_sum_sql(name: str) -> str:
        return (
            f"coalesce(stored.{name} + incoming.{name}, stored.{name}, incoming.{name})"
        )

    update_exprs = {name: build_sum_sql(quote_identifier(name)) for name in sum_cols}
    return MergeRule(tuple(keys), on_update=update_exprs, match_nulls=True)


@dataclass(frozen=True)
class MergeStats:
    """Row counts of one merge. ``updates`` and ``unchanged`` count matched stored rows."""

    rows_before: int
    rows_after: int
    inserts: int
    updates: int
    unchanged: int


@dataclass(frozen=True)
class Merge:
    """A staged merge whose files are written but not visible to readers until it is committed.

    ``counts`` holds the row count per action. ``matched`` holds the locations of matched but
    unchanged stored rows, or is None if all matched rows are in the staged commit.
    """

    table: VersionedTable
    draft: StagedCommit
    untouched: Paths
    counts: Mapping[str, int] = field(default_factory=dict)
    matched: DataFrame | None = None

    @property
    def stats(self) -> MergeStats:
        rows_before = self.draft.base.total_records
        inserts, updates, unchanged, _ = (self.counts.get(name, 0) for name in ACTIONS)
        return MergeStats(
            rows_before, rows_before + inserts, inserts, updates, unchanged
        )

    def commit(self, progress: Progress | None = None) -> "Merge":
        """Commit the result as one table version, reusing the existing files if no row changed.

        A merge with no incoming rows does not create a version.
        """
        stats, base = self.stats, self.draft.base
        if stats.inserts or stats.updates:
            untouched_rows = stats.rows_after - self.draft.counts["rows"]
            self.table.commit(
                self.draft, "merge", self.untouched, untouched_rows, progress
            )
        elif stats.unchanged:
            self.table.commit(
                StagedCommit(base), "merge", base.paths, base.total_records, progress
            )
        return self

    def rows(self) -> DataFrame:
        """Return the full table after the merge, with each row's ``merge_action``."""
        base = self.draft.base
        untouched = self.table.read_part(base, self.untouched)
        if self.matched is None:
            untouched = untouched.withColumn("merge_action", F.lit("keep"))
        else:
            labelled = (
                _with_row_location(untouched)
                .join(self.matched, list(_ROW_LOCATION_COLUMNS), "left")
                .drop(*_ROW_LOCATION_COLUMNS)
            )
            untouched = labelled.fillna({"merge_action": "keep"})
        return self.table.read_part(
            base, self.draft.paths, "merge_action string"
        ).union(untouched)


def merge_into(
    table: VersionedTable,
    incoming: DataFrame,
    rule: MergeRule,
    progress: Progress | None = None,
    from_files: bool = False,
) -> Merge:
    """Upsert ``incoming`` in one commit, unless the batch in ``progress`` is already committed.

    Set ``from_files`` if the rows are read directly from files, such as a whole staging table, and
    so do not need to be materialized.
    """
    base = table.snapshot()
    if base.includes(progress):
        return Merge(table, StagedCommit(base), base.paths)
    return prepare_merge(table, incoming, rule, from_files).commit(progress)


def prepare_merge(
    table: VersionedTable,
    incoming: DataFrame,
    rule: MergeRule,
    from_files: bool = False,
) -> Merge:
    """Write the files of a merge without committing them."""
    base = table.snapshot()
    stored = table.read_part(base, base.paths)
    counters = {name: F.count_if(F.col("merge_action") == name) for name in ACTIONS}

    def stage_full_rewrite(merged: DataFrame) -> Merge:
        metrics = (counter.alias(name) for name, counter in counters.items())
        staged = table.write_draft(base, merged, *metrics)
        return Merge(table, staged, {}, staged.counts)

    if base.nb_files < 2 and is_small_input(stored) and is_small_input(incoming):
        # With at most one small file, a selective rewrite saves nothing.
        return stage_full_rewrite(merge_rows(stored, incoming, rule))
    if not base.paths and not rule.latest_by:
        # Initial load: one shuffle both range-partitions the files and detects duplicate keys.
        if not from_files:
            incoming = materialize(incoming, "merge-incoming", compact=True)
        merged = merge_rows(stored, incoming.repartitionByRange(*rule.keys), rule)
        return stage_full_rewrite(merged.sortWithinPartitions(*rule.keys))

    has_known_size = from_files and not rule.latest_by
    incoming = _deduplicate_incoming(
        incoming, rule, measured=not (has_known_size or is_small_input(stored))
    )
    joined = _join_with_merge_action(_with_row_location(stored), incoming, rule).filter(
        "merge_action != 'keep'"
    )
    change_set, counts = materialize_measured(
        _build_change_set(joined, stored, rule),
        "merge-decisions",
        compact=True,
        files=F.collect_set(F.when(F.col("merge_action") == "update", F.col("_file"))),
        last_position=F.max("_position"),
        **counters,
    )
    files, staged = list(map(normalize_path, counts["files"])), StagedCommit(base)
    if files or counts["insert"]:
        carryover = _get_carryover_rows(
            table.read_part(base, files), change_set, counts, base.total_records
        )
        staged = table.write_draft(
            base, _build_rewritten_rows(carryover, change_set, rule)
        )
    matched = change_set.filter("merge_action = 'unchanged'").select(
        *_ROW_LOCATION_COLUMNS, "merge_action"
    )
    return Merge(table, staged, table.paths_without(base, files), counts, matched)


def merge_rows(stored: DataFrame, incoming: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the merged rows with their ``merge_action``, without writing anything."""
    return _apply_merge_actions(
        _join_with_merge_action(stored, _deduplicate_incoming(incoming, rule), rule),
        stored,
        rule,
    )


def _with_row_location(stored: DataFrame) -> DataFrame:
    return stored.withColumns(
        {name: F.col(source) for name, source in _ROW_LOCATION_COLUMNS.items()}
    )


def _join_with_merge_action(
    stored: DataFrame, incoming: DataFrame, rule: MergeRule
) -> DataFrame:
    return _join_stored_and_incoming(stored, incoming, rule).withColumn(
        "merge_action", _merge_action_expr(rule)
    )


def _apply_merge_actions(
    joined: DataFrame, stored: DataFrame, rule: MergeRule
) -> DataFrame:
    columns = (_merged_column_sql(name, dtype, rule) for name, dtype in stored.dtypes)
    return joined.selectExpr(*columns, "merge_action")


def _build_change_set(
    joined: DataFrame, stored: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return each row's new values (null if unchanged), merge action and row location.

    The action expression is repeated because referencing its alias would prevent column pruning,
    making Spark read and shuffle entire stored rows.
    """

    def build_new_value(name: str, dtype: str) -> Column:
        insert_expr, update_expr = map(F.expr, _insert_and_update_exprs(name, rule))
        return (
            F.when(F.isnull("_is_stored"), insert_expr)
            .otherwise(update_expr)
            .cast(dtype)
            .alias(name)
        )

    values = F.struct(*(build_new_value(name, dtype) for name, dtype in stored.dtypes))
    changes = F.when(_merge_action_expr(rule) != "unchanged", values).alias("changes")
    return joined.select(changes, "merge_action", *_ROW_LOCATION_COLUMNS).select(
        "changes.*", "merge_action", *_ROW_LOCATION_COLUMNS
    )


def _build_rewritten_rows(
    carryover: DataFrame, change_set: DataFrame, rule: MergeRule
) -> DataFrame:
    """Union the updated and inserted rows with the ``carryover`` rows of the rewritten files."""
    changed = change_set.filter("merge_action != 'unchanged'")
    if is_small_input(carryover) and is_small_input(changed):
        # Coalescing would run every partition of the join, with its buffers, in the write task.
        return changed.drop(*_ROW_LOCATION_COLUMNS).union(carryover).repartition(1)
    range_partitioned = changed.repartitionByRange(
        *rule.keys, "_position"
    ).sortWithinPartitions(*rule.keys)
    return range_partitioned.drop(*_ROW_LOCATION_COLUMNS).union(carryover)


def _get_carryover_rows(
    touched: DataFrame, change_set: DataFrame, counts: Mapping, table_rows: int
) -> DataFrame:
    """Return the rows of the ``touched`` files that are not updated, with their ``merge_action``.

    The rows are shuffled only if the action bitmap (two bits per row) is too large to broadcast.
    """
    if not (files := counts["files"]):
        return touched.withColumn("merge_action", F.lit("keep"))
    block = F.expr(f"_position div {_ROWS_PER_BLOCK}").alias("_block")
    word = F.expr(f"int(_position % {_ROWS_PER_BLOCK} div {_ROWS_PER_WORD})")
    shift = F.expr(f"int(_position % {_ROWS_PER_WORD} * 2)")
    action_code = F.array_position(F.lit(_BITMAP_ACTIONS), F.col("merge_action")) - 1
    word_indices = F.sequence(F.lit(0), F.lit(_ROWS_PER_BLOCK // _ROWS_PER_WORD - 1))
    bitmaps = (
        change_set.filter(F.col("_file").isin(files))
        .groupBy("_file", block, word.alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", action_code, shift)).alias("bits"))
        .groupBy("_file", "_block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("_words")
        )
        .withColumn(
            "_words", F.transform(word_indices, lambda i: F.try_element_at("_words", i))
        )
    )
    max_rows = min(table_rows, len(files) * counts["last_position"])
    if should_broadcast(
        (max_rows // _ROWS_PER_BLOCK + len(files)) * _BYTES_PER_BLOCK, touched
    ):
        bitmaps = F.broadcast(bitmaps)
    joined = (
        _with_row_location(touched)
        .select("*", block)
        .join(bitmaps, ["_file", "_block"], "left")
    )
    bits = F.call_function(
        "shiftright", F.coalesce(F.get("_words", word), F.lit(0)), shift
    )
    action = F.get(F.lit(_BITMAP_ACTIONS), bits.bitwiseAND(3).cast("int")).alias(
        "merge_action"
    )
    return joined.select(*touched.columns, action).filter("merge_action != 'update'")


def _join_stored_and_incoming(
    stored: DataFrame, incoming: DataFrame, rule: MergeRule
) -> DataFrame:
    """Full outer join the rows as ``stored`` and ``incoming`` structs, null where unmatched."""
    on = {key: f"_incoming_{key}" for key in rule.keys}
    location_cols = [name for name in _ROW_LOCATION_COLUMNS if name in stored.columns]
    target = stored.select(F.struct("*").alias("stored"), *rule.keys, *location_cols)
    target = target.withColumn("_is_stored", F.lit(True))
    source = incoming.select(
        F.struct("*").alias("incoming"), *_cast_keys_to_stored_types(stored, rule)
    )
    renamed = source.withColumnsRenamed(on)
    if is_small_input(stored) or not fits_broadcast(source):
        return skew_aware_join(
            target, renamed, on, "full", match_nulls=rule.match_nulls
        )
    # A full join cannot broadcast. A left join plus an anti join can, avoiding a table shuffle.
    matched = skew_aware_join(target, renamed, on, "left", match_nulls=rule.match_nulls)
    unmatched = filter_new_keys(source, stored, rule.keys, rule.match_nulls)
    return matched.unionByName(unmatched, allowMissingColumns=True)


def _merge_action_expr(rule: MergeRule) -> Column:
    action = F.when(F.isnull("incoming"), "keep")
    if not rule.match_nulls:
        # A null key never matches, so its row would be inserted again on every run.
        has_null_key = any_of(F.isnull(F.col("incoming")[key]) for key in rule.keys)
        action = action.when(
            has_null_key, F.raise_error("an incoming row has a null merge key")
        )
    return (
        action.when(F.isnull("_is_stored"), "insert")
        .when(F.expr(rule.update_when), "update")
        .otherwise("unchanged")
    )


def _insert_and_update_exprs(name: str, rule: MergeRule) -> tuple[str, str]:
    """Return the SQL expressions for a column's value on insert and on update."""
    stored, incoming = (
        f"{side}.{quote_identifier(name)}" for side in ("stored", "incoming")
    )
    if name == rule.surrogate_key:
        return "uuid()", stored
    return rule.on_insert.get(name, incoming), rule.on_update.get(name, incoming)


def _merged_column_sql(name: str, dtype: str, rule: MergeRule) -> str:
    insert_expr, update_expr = _insert_and_update_exprs(name, rule)
    return f"""
        CAST(CASE merge_action
                  WHEN 'insert' THEN {insert_expr}
                  WHEN 'update' THEN {update_expr}
                  ELSE stored.{quote_identifier(name)}
             END AS {dtype}) AS {quote_identifier(name)}"""


def _deduplicate_incoming(
    incoming: DataFrame, rule: MergeRule, measured: bool = False
) -> DataFrame:
    """Keep the latest row per key if ``rule.latest_by`` is set; otherwise require unique keys.

    With ``measured``, the batch is materialized so that its size shows whether it can be broadcast.
    Uniqueness is checked afterwards, in the shuffle that the join needs anyway.
    """
    if rule.latest_by:
        incoming = keep_latest(incoming, rule.keys, rule.latest_by)
    if measured:
        incoming = materialize(incoming, "merge-incoming")
    return incoming if rule.latest_by else require_unique(incoming, rule.keys)


def _cast_keys_to_stored_types(stored: DataFrame, rule: MergeRule) -> list[Column]:
    return [
        F.col(key).cast(stored.schema[key].dataType).alias(key) for key in rule.keys
    ]
