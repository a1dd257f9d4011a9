"""Shared fixtures. Tests that use ``data_dir`` run once for each set of input tables."""

import os
from pathlib import Path

import duckdb
import pytest

from lakeward.session import build_session
from tests.support import tables
from tests.support.settings import LARGE_TABLE_SETTINGS, session_settings

pytest.register_assert_rewrite("tests.support.compare", "tests.support.shape_checks")

# `awkward` (edge cases) and `empty` are generated; other names are folders in TEST_DATA_DIR.
TABLE_SETS = os.environ.get("TEST_TABLE_SETS", "sf0.001,awkward").split(",")
# When set, every query uses the large-input code paths regardless of its input size.
ALWAYS_LARGE = bool(os.environ.get("TEST_AS_IF_LARGE"))

_QUICK_START = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        # Retry a failed task once, to mimic a cluster.
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            # Tests run many short jobs, so favor fast JIT compilation over optimized code.
            "spark.driver.extraJavaOptions": _QUICK_START,
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            **(LARGE_TABLE_SETTINGS if ALWAYS_LARGE else {}),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths (salting, shuffles, file pruning) on small inputs."""
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return tables.write(
        tmp_path_factory.mktemp("awkward"), tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=TABLE_SETS)
def data_dir(request):
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(f"{request.param}_dir")
    return str(request.getfixturevalue("sample_root") / request.param)


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield a function that runs DuckDB SQL on the input tables and returns the rows as dicts."""
    with duckdb.connect() as connection:
        for name in tables.SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )

        def run_query(sql):
            result = connection.sql(sql)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]

        yield run_query
