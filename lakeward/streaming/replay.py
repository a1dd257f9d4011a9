"""File stream sources, and backfills that replay a stored table through a streaming job."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lakeward.sources.filesystem import FileSystem
from lakeward.workspace import create_scratch_folder

DEFAULT_NUM_CHUNKS = 3


def read_inbox_stream(
    spark: SparkSession,
    inbox: str,
    schema: str | StructType,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read the Parquet folders moved into ``inbox`` as a stream.

    ``batch_bytes`` processes a backlog in micro-batches of about that size. Batches are split at
    file boundaries, so use it only for jobs that do not depend on row order.
    """
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.schema(schema).options(**options).parquet(f"{inbox}/*")


def assign_unordered_chunks(
    df: DataFrame, num_chunks: int = DEFAULT_NUM_CHUNKS
) -> Column:
    """Return chunk ids that distribute rows by a hash of all columns."""
    return F.pmod(F.xxhash64(*df.columns), F.lit(num_chunks))


def assign_ordered_chunks(
    df: DataFrame, order_expr: str, num_chunks: int = DEFAULT_NUM_CHUNKS
) -> Column:
    """Return chunk ids that increase with the numeric SQL ``order_expr``; ties share a chunk."""
    probabilities = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = df.selectExpr(f"{order_expr} AS position").approxQuantile(
        "position", probabilities, 0.01
    )
    return sum(
        ((F.expr(order_expr) > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )


def replay(
    df: DataFrame, chunk_id: Column, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Replay ``df`` in chunks. The job stops after each chunk and resumes from its checkpoint.

    Each chunk is a folder that can hold multiple files, so it is read in parallel.
    """
    spark = df.sparkSession
    root = create_scratch_folder(spark, "replay")
    fs = FileSystem(spark, root)
    chunked_df = df.withColumn("piece", F.format_string("%06d", chunk_id))
    chunked_df.write.partitionBy("piece").parquet(f"{root}/waiting")
    fs.make_folder(f"{root}/inbox")
    writer = job(read_inbox_stream(spark, f"{root}/inbox", df.schema)).trigger(
        availableNow=True
    )
    for i, folder in enumerate(fs.glob(f"{root}/waiting/piece=*")):
        fs.publish(folder, f"{root}/inbox/{i}")
        writer.start().awaitTermination()
