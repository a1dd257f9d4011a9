"""Helpers for creating and unioning the DataFrames that make up report tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeward.workspace import materialize

_BRANCHES_PER_PLAN = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_in_stages(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union many DataFrames, materializing them in batches to keep each query plan small."""
    while len(dfs) > _BRANCHES_PER_PLAN:
        dfs = [
            materialize(union_all(batch), "parts")
            for batch in batched(dfs, _BRANCHES_PER_PLAN)
        ]
    return union_all(dfs)


def union_labelled(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union ``dfs``, adding each DataFrame's mapping key as a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side job metadata, such as one row per table or batch.

    Converting through Arrow produces a local relation of known size that needs no Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
