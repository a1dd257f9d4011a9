"""Catalog views over an explicit set of Parquet folders and files."""

import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lakeward.functions.sql import quote_identifier, string_literal

# Splits a path into a prefix and a suffix that is safe to use inside glob braces.
_GLOB_SAFE_SUFFIX = re.compile(r"(\w+://[^/]*/.*?)(?<=/)([\w=./-]+)")


def create_or_replace_view(
    spark: SparkSession,
    name: str,
    schema: str,
    paths: Iterable[str],
    base_path: str | None = None,
) -> None:
    """Create or replace a view over exactly ``paths`` in a single statement.

    ``name`` may be schema-qualified. Partition columns are derived from the folder names under
    ``base_path``.
    """
    declared_schema = StructType.fromDDL(schema)
    fields = [
        (quote_identifier(field.name), field.dataType.simpleString())
        for field in declared_schema
    ]
    columns = ", ".join(
        f"CAST({column} AS {dtype}) AS {column}" for column, dtype in fields
    )
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in fields
    )
    options = f"WITH ('basePath' = {string_literal(base_path)})" if base_path else ""
    scans = [
        f"SELECT {columns} FROM parquet.{quote_identifier(pattern)} {options}"
        for pattern in _build_globs(paths)
    ]
    query = " UNION ALL ".join(scans) or f"SELECT {null_columns} WHERE false"

    *namespace, _ = parts = list(map(quote_identifier, name.split(".")))
    if namespace:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {'.'.join(namespace)}")
    spark.sql(f"CREATE OR REPLACE VIEW {'.'.join(parts)} AS {query}")


def _build_globs(paths: Iterable[str]) -> list[str]:
    """Build the fewest globs that match exactly ``paths``, so that many commits share one scan."""
    suffixes_by_prefix = defaultdict(list)
    ungrouped_paths = []
    for path in paths:
        if match := _GLOB_SAFE_SUFFIX.fullmatch(path):
            suffixes_by_prefix[match[1]].append(match[2])
        else:
            ungrouped_paths.append(path)
    return ungrouped_paths + [
        f"{prefix}{{{','.join(suffixes)}}}"
        for prefix, suffixes in suffixes_by_prefix.items()
    ]
