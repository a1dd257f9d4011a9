from collections import Counter, defaultdict
from copy import deepcopy

import pytest

from lakeward.plans.star import plain_sql, queries
from tests.support.compare import UUID, assert_estimates, assert_rows, collect_dicts
from tests.support.star_model import DIMENSIONS, KEYS, VALUES, StarModel


@pytest.fixture
def model(data_dir):
    return StarModel(data_dir)


def validate_and_drop_pk(df):
    """Assert that each ``pk`` is unchanged or a new unique UUID, and return the rows without it."""
    rows = collect_dicts(df)
    new_pks = [row["pk"] for row in rows if row["old_pk"] is None]
    assert len(set(new_pks)) == len(new_pks) and all(map(UUID.fullmatch, new_pks))
    assert all(row["old_pk"] in (None, row.pop("pk")) for row in rows)
    return rows


def select_columns(rows, *columns):
    return [{column: row[column] for column in columns} for row in rows]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.dq_volume_gap, plain_sql.VOLUME_GAP),
        (queries.dq_missing_keys, plain_sql.MISSING_KEYS),
        (queries.dq_orphan_rows, plain_sql.ORPHAN_ROWS),
        (queries.dq_broken_foreign_keys, plain_sql.BROKEN_FOREIGN_KEYS),
        (queries.dq_duplicate_keys, plain_sql.DUPLICATE_KEYS),
        (queries.dq_column_profile, plain_sql.COLUMN_PROFILE),
        (queries.dq_long_values, plain_sql.LONG_VALUES),
        (queries.dq_dimension_mismatches, plain_sql.DIMENSION_MISMATCHES),
        (queries.dq_fact_mismatches, plain_sql.FACT_MISMATCHES),
        (queries.dq_dashboard, plain_sql.DASHBOARD),
        (queries.merge_source_conflicts, plain_sql.SOURCE_CONFLICTS),
        (queries.resolve_foreign_keys, plain_sql.RESOLVED_FOREIGN_KEYS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_result_equals_plain_sql(spark, data_dir, duck, query, sql):
    assert_rows(query(spark, data_dir), duck(sql))


def test_volume_estimates_are_within_tolerance(spark, data_dir, model):
    exact = []
    for name, key in KEYS.items():
        source_keys = {row[key] for row in model.extract} - {None}
        stored_keys = {row[key] for row in model.rows[name]}
        counts = {
            "source_keys": len(source_keys),
            "stored_keys": len(stored_keys),
            "all_keys": len(source_keys | stored_keys),
        }
        exact.append({"table_name": name, "nb_rows": len(model.rows[name]), **counts})
    assert_estimates(
        queries.approx_volume_gap(spark, data_dir), exact, list(counts), 0.03
    )


def test_star_load(spark, data_dir, model):
    model.load(model.extract)
    assert_rows(
        validate_and_drop_pk(queries.star_load(spark, data_dir)),
        model.facts_with_business_keys(),
    )


def test_merge_dimensions(spark, data_dir, model):
    model.load(model.extract)
    expected = [
        {
            "table_name": name,
            "old_pk": row["old_pk"],
            "business_key": row[KEYS[name]],
            "attr1": row[VALUES[name][0]],
            "attr2": None if name == "dest4" else row[VALUES[name][1]],
            "merge_action": row["merge_action"],
        }
        for name in DIMENSIONS
        for row in model.rows[name]
    ]
    assert_rows(
        validate_and_drop_pk(queries.merge_dimensions(spark, data_dir)), expected
    )


def test_merge_fact(spark, data_dir, model):
    model.merge("dest1", model.extract)
    columns = (
        "old_pk",
        "fk_dest2",
        "fk_dest3",
        "fk_dest4",
        "source11",
        "source12",
        "merge_action",
    )
    expected = select_columns(model.rows["dest1"], *columns)
    assert_rows(validate_and_drop_pk(queries.merge_fact(spark, data_dir)), expected)


def test_merge_statistics(spark, data_dir, model):
    expected = [
        {
            "batch_no": batch_no,
            "table_name": name,
            "rows_before": actions.total() - actions["insert"],
            "rows_after": actions.total(),
            "inserts": actions["insert"],
            "updates": actions["update"],
            "unchanged": actions["unchanged"],
        }
        for batch_no, batch in model.batches().items()
        for name, actions in model.load(batch).items()
    ]
    assert_rows(queries.merge_statistics(spark, data_dir), expected)


def test_merge_replay_check(spark, data_dir, model):
    expected = [
        {
            "table_name": name,
            "pass_no": pass_no,
            "rows_before": actions.total() - actions["insert"],
            "rows_after": actions.total(),
            "updates": actions["update"],
            "new_pairs": actions["insert"],
            "lost_pairs": 0,
        }
        for pass_no in (1, 2)
        for name, actions in model.load(model.extract).items()
        if name in DIMENSIONS
    ]
    assert_rows(queries.merge_replay_check(spark, data_dir), expected)


def test_read_table_version(spark, data_dir, model):
    for batch in list(model.batches().values())[:2]:
        model.merge("dest2", batch)
    expected = select_columns(
        model.rows["dest2"], "old_pk", "source21", "source22", "source23"
    )
    assert_rows(
        validate_and_drop_pk(queries.read_table_version(spark, data_dir)), expected
    )


def test_table_version_diff(spark, data_dir, model):
    expected = []
    for batch_no, batch in model.batches().items():
        old_rows = dict(enumerate(deepcopy(model.rows["dest2"])))
        model.merge("dest2", batch)
        expected += [
            {
                "batch_no": batch_no,
                "source21": row["source21"],
                "change_type": row["merge_action"],
            }
            | {
                f"old_{column}": old_rows.get(i, {}).get(column)
                for column in VALUES["dest2"]
            }
            | {f"new_{column}": row[column] for column in VALUES["dest2"]}
            for i, row in enumerate(model.rows["dest2"])
            if row["merge_action"] in ("insert", "update")
        ]
    assert_rows(queries.table_version_diff(spark, data_dir), expected)


def test_star_load_and_audit(spark, data_dir, model):
    model.load(model.extract)
    rows, facts = model.rows, model.rows["dest1"]
    source_keys = {
        name: {row[key] for row in model.extract} - {None} for name, key in KEYS.items()
    }
    pks = {name: {row["pk"] for row in rows[name]} | {None} for name in DIMENSIONS}
    key_counts = Counter(
        (name, row[key]) for name, key in KEYS.items() for row in rows[name]
    )
    states = defaultdict(list)
    for fact in facts:
        states[fact["source11"]].append(fact["source12"])
    anomaly_counts = [
        sum(len(rows[name]) - len(source_keys[name]) for name in DIMENSIONS),
        sum(
            fact[f"fk_{name}"] not in pks[name] for fact in facts for name in DIMENSIONS
        ),
        sum(occurrences > 1 for occurrences in key_counts.values()),
        sum(
            state != row["source12"]
            for row in model.extract
            for state in states[row["source11"]]
        ),
        0,
    ]
    expected = [
        {"audit_level": level, "anomalies": count, "statut": "ECHEC" if count else "OK"}
        for level, count in enumerate(anomaly_counts, start=1)
    ]
    assert_rows(queries.star_load_and_audit(spark, data_dir), expected)


def test_repair(spark, data_dir, model):
    resolved_facts = dict(
        zip(map(id, model.rows["dest1"]), model.facts_with_business_keys())
    )
    expected = []
    for name, key in KEYS.items():
        rows_by_key, used_pks = defaultdict(list), set()
        for row in model.rows[name]:
            rows_by_key[row[key]].append(row)
        for business_key, rows in sorted(rows_by_key.items()):
            retained = min(
                rows, key=lambda row: [(cell is None, cell) for cell in row.values()]
            )
            dim_keys = [
                resolved_facts.get(id(retained), {}).get(KEYS[dim])
                for dim in DIMENSIONS
            ]
            expected.append(
                (
                    name,
                    business_key,
                    retained["pk"],
                    retained["pk"] in used_pks,
                    len(rows) - 1,
                    *dim_keys,
                )
            )
            used_pks.add(retained["pk"])
    result = queries.star_repair(spark, data_dir).collect()
    assert sorted(row[:2] + row[3:] for row in result) == sorted(expected)
    assert len({(row.table_name, row.pk) for row in result}) == len(result)
    for row in result:
        assert UUID.fullmatch(row.pk) if row.pk_reissued else row.pk == row.old_pk
