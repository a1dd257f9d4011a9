"""File listings and file and partition statistics for stored data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.expressions import sum_or_zero


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` and ``bytes`` of every data file under ``folder`` without opening it.

    Markers, checksums and other names starting with a dot or an underscore are excluded.
    """
    files = spark.read.load(folder, format="binaryFile", recursiveFileLookup="true")
    return files.select("path", F.col("length").alias("bytes"))


def get_file_stats(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return ``path``, ``bytes`` and ``nb_rows`` for each file that contributes rows to ``df``."""
    file_cols = (
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("bytes"),
    )
    return df.groupBy(*group_by, *file_cols).agg(F.count("*").alias("nb_rows"))


def get_partition_stats(df: DataFrame) -> DataFrame:
    """Count the rows, non-empty Spark partitions and rows in the largest partition, as one row."""
    partition_counts = df.groupBy(F.spark_partition_id()).count()
    return partition_counts.agg(
        sum_or_zero("count").alias("nb_rows"),
        F.count("*").alias("nb_partitions"),
        F.max("count").alias("largest_partition_rows"),
    )


def summarize_files(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``get_file_stats``, per partition if ``group_by`` lists the partition columns."""
    return (
        get_file_stats(df, group_by)
        .groupBy(*group_by)
        .agg(
            sum_or_zero("nb_rows").alias("nb_rows"),
            F.count("*").alias("nb_files"),
            F.sum("bytes").alias("total_bytes"),
            F.max("bytes").alias("largest_bytes"),
        )
    )
