"""Helpers for comparing a DataFrame with expected rows."""

import math
import re

import pytest

UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def collect_dicts(frame):
    return [row.asDict() for row in frame.collect()]


def collect_sorted_tuples(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def get_executed_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def assert_rows(actual, expected, within=1e-7):
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    ``within`` is the absolute tolerance for floats, given as a number or a dict keyed by column.
    Columns with a nonzero tolerance also allow a relative error of 1e-12.
    """
    actual = actual if isinstance(actual, list) else collect_dicts(actual)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx(value, name, within)
                for name, value in expected_row.items()
            }


def assert_estimates(actual, expected, approx_columns, rel_tol):
    """Like ``assert_rows``, but ``approx_columns`` may be off by a relative ``rel_tol`` or by up to 2."""

    def drop_estimates(row):
        return {
            name: value for name, value in row.items() if name not in approx_columns
        }

    datasets = (collect_dicts(actual), expected)
    sorted_datasets = [
        sorted(rows, key=lambda row: _sort_key(drop_estimates(row)))
        for rows in datasets
    ]
    assert_rows(*([drop_estimates(row) for row in rows] for rows in sorted_datasets))
    for actual_row, expected_row in zip(*sorted_datasets):
        for name in approx_columns:
            assert actual_row[name] == pytest.approx(
                expected_row[name], rel=rel_tol, abs=min(expected_row[name], 2)
            )


def _approx(value, column, within):
    abs_tol = within.get(column, 0) if isinstance(within, dict) else within
    if not isinstance(value, float) or not abs_tol:
        return value
    return pytest.approx(value, rel=1e-12, abs=abs_tol, nan_ok=True)


def _sort_key(row):
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    floats = (value for value in row.values() if isinstance(value, float))
    return non_floats, [
        (1, 0) if math.isnan(value) else (0, round(value, 4)) for value in floats
    ]
