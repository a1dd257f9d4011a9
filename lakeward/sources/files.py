"""File I/O for raw CSV, JSON and Parquet, date partitions and partitioned Parquet tables."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeward.sources.filesystem import FileSystem, ScratchFolder

FORMATS = ("csv", "json", "parquet")

# By default, Spark truncates timestamps to milliseconds in text formats.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# RFC 4180 quoting. A null is an empty field and an empty string is a pair of quotes.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "csv": {**_CSV_DIALECT, **_TIMESTAMP_FORMAT_OPTIONS},
    "json": {"ignoreNullFields": "false", **_TIMESTAMP_FORMAT_OPTIONS},
    "parquet": {"compression": "snappy"},
}


def cluster_for_writing(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance ``rows`` by the partition columns; Spark splits large partitions across tasks."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def write_files(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    append: bool = False,
    **options: str,
) -> None:
    """Write ``rows`` to a new folder, or add them to an existing one with ``append``."""
    _check_format(file_format)
    cluster_for_writing(rows, partition_by).write.save(
        path,
        format=file_format,
        mode="append" if append else "errorifexists",
        partitionBy=list(partition_by),
        **(_WRITE_OPTIONS[file_format] | options),
    )


def write_quoted_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files, each with a header, quoting all strings and leaving nulls unquoted.

    Spark's CSV writer either quotes nulls too or quotes only the strings that require it.
    """

    def quote(text: Column) -> Column:
        return F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )

    def join_fields(fields: Iterable[Column]) -> Column:
        return F.array_join(F.array(*fields), ",", null_replacement="")

    header = join_fields(quote(F.lit(name)) for name in rows.columns)
    values = join_fields(
        quote(rows[name]) if dtype == "string" else rows[name].cast("string")
        for name, dtype in rows.dtypes
    )
    # The lower 33 bits of this ID are the row index within a task, and each task writes one file.
    is_first_row = F.monotonically_increasing_id() % 2**33 == 0
    lines = rows.select(F.concat_ws("\n", F.when(is_first_row, header), values))
    lines.write.option("maxRecordsPerFile", 0).text(path)


def store_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back."""
    write_files(rows, path, partition_by=partition_by, **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_parquet_if_absent(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` unless ``path`` exists, then read it. Output is staged until complete."""
    spark = rows.sparkSession
    if not FileSystem(spark, path).exists(path):
        with _staged_write(rows, path.rpartition("/")[0]) as publish:
            publish(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_content_addressed(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> str:
    """Write ``rows`` to a subfolder named by their order-independent hash, and return the name.

    If ``folder`` already holds the same content, the rows are scanned but not rewritten.
    """
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))
    hash_chunk_sums = (
        F.sum(F.shiftrightunsigned(row_hash, shift) % 2**22) for shift in (0, 22, 44)
    )
    content_hash = F.substring(
        F.sha2(F.concat_ws(" ", F.count("*"), *hash_chunk_sums), 256), 1, 16
    ).alias("name")
    fs = FileSystem(rows.sparkSession, folder)
    if fs.exists(folder) and fs.exists(
        f"{folder}/{(digest := rows.agg(content_hash).first().name)}"
    ):
        return digest
    observation = Observation()
    observed_df = cluster_for_writing(rows, partition_by).observe(
        observation, content_hash
    )
    with _staged_write(observed_df, folder, partition_by) as publish:
        publish(f"{folder}/{observation.get['name']}")
    return observation.get["name"]


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the Parquet partitions present in ``rows`` (dynamic partition overwrite)."""
    if not partition_by:
        raise ValueError("replacing partitions needs partition columns")
    cluster_for_writing(rows, partition_by).write.save(
        path,
        format="parquet",
        mode="overwrite",
        partitionBy=list(partition_by),
        partitionOverwriteMode="dynamic",
        **_WRITE_OPTIONS["parquet"],
    )


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: str | None = None,
    **options: str,
) -> DataFrame:
    """Read raw files with the given ``schema``, or infer one if it is omitted.

    The read fails if a CSV header does not match the given schema. CSV values may span lines, so
    each file is read by one task; pass ``multiLine="false"`` to split large files that have no
    multiline values.
    """
    return _build_reader(spark, file_format).load(path, schema=schema, **options)


def read_with_schema_check(
    spark: SparkSession, path: str, file_format: str, schema: str
) -> DataFrame:
    """Validate the inferred columns of raw files against ``schema``, then read with its types.

    Text formats are parsed directly into those types. Casting from the inferred types would drop
    the leading zeros of a code such as 004 and shift timestamps in a DST gap of the session time
    zone by an hour.
    """
    inferred_df = read_files(spark, path, file_format)
    conformed_df = conform_to_schema(inferred_df, schema)
    if file_format == "parquet" or not inferred_df.columns:
        return conformed_df
    file_schema = StructType(
        [conformed_df.schema[name] for name in inferred_df.columns]
    )
    return read_files(spark, path, file_format, file_schema.toDDL()).select(
        *conformed_df.columns
    )


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Check that ``rows`` have exactly the columns of ``schema`` and cast them to its types."""
    expected = StructType.fromDDL(schema)
    if sorted(rows.columns) != sorted(expected.names):
        if not rows.columns and rows.isEmpty():
            return rows.sparkSession.createDataFrame([], expected)
        raise ValueError(f"expected columns {expected.names}, found {rows.columns}")
    return rows.select(*(F.col(field.name).cast(field.dataType) for field in expected))


def write_date_partitions(
    rows: DataFrame, root: str, file_format: str = "parquet"
) -> None:
    """Append to ``date=yyyy-MM-dd`` partitions; ``file_date`` is stored only in the folder name."""
    write_files(
        rows.withColumnRenamed("file_date", "date"), root, file_format, ["date"], True
    )


def list_date_partitions(
    spark: SparkSession, root: str, pattern: str = "date=*"
) -> list[str]:
    """List the partition folder names under ``root`` that match ``pattern``, oldest first."""
    return [
        path.rpartition("/")[2]
        for path in FileSystem(spark, root).glob(f"{root}/{pattern}")
    ]


def read_folders(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    schema: str,
    file_format: str = "parquet",
    multi_line: bool = True,
) -> DataFrame:
    """Read the given date partitions, deriving the ``file_date`` column from the folder names.

    Disabling ``multi_line`` splits large CSV files across tasks, but values must not span lines.
    """
    declared_schema = StructType.fromDDL(schema)
    file_schema = StructType(
        [field for field in declared_schema if field.name != "file_date"]
    )
    paths = [f"{root}/{folder}" for folder in folders]
    reader = _build_reader(spark, file_format, multi_line).schema(
        file_schema.add("date", "date")
    )
    rows = reader.load(paths, basePath=root) if paths else reader.load([])
    return rows.withColumnRenamed("date", "file_date").selectExpr(
        *declared_schema.names
    )


@contextmanager
def _staged_write(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> Iterator[Callable[[str], None]]:
    """Stage Parquet output under ``folder`` and yield a function that moves it to its final path."""
    staging = ScratchFolder(rows.sparkSession, folder, "_draft")
    try:
        write_options = {"partitionBy": list(partition_by), **_WRITE_OPTIONS["parquet"]}
        rows.write.parquet(f"{staging.path}/rows", **write_options)
        yield partial(staging.publish, f"{staging.path}/rows")
    finally:
        staging.remove()


def _build_reader(
    spark: SparkSession, file_format: str, multi_line: bool = True
) -> DataFrameReader:
    _check_format(file_format)
    reader = spark.read.format(file_format)
    if file_format != "csv":
        return reader
    # The parser replaces unquoted empty fields with nullValue. A sentinel that matches no real
    # value ensures that only those become null and quoted empty strings are preserved.
    return reader.options(
        **_CSV_DIALECT,
        nullValue=f"null-{uuid.uuid4()}",
        multiLine=multi_line,
        enforceSchema="false",
        inferSchema="true",
        mode="FAILFAST",
    )


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(f"unknown file format {file_format!r}; choose from {FORMATS}")
