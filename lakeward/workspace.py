"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lakeward.sources.files import store_parquet
from lakeward.sources.filesystem import ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without dictionary encoding, coordinates are written twice as fast, and file size is a better
# estimate of the memory needed to broadcast the data.
_SCRATCH_OPTIONS = {"parquet.enable.dictionary": "false"}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeward-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that lasts until the application or active ``scratch_scope`` exits."""
    folder = ScratchFolder(spark, get_shared_root(spark), purpose)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created in this block on exit, so streams do not accumulate them."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize(
    rows: DataFrame,
    purpose: str,
    partition_by: Sequence[str] = (),
    compact: bool = False,
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to compute them once and truncate lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner size statistics.
    ``compact`` uses zstd to save disk space, but makes file size a worse estimate of memory use.
    """
    path = f"{create_scratch_folder(rows.sparkSession, purpose)}/rows"
    codec_options = {"compression": "zstd"} if compact else {}
    return store_parquet(rows, path, partition_by, **_SCRATCH_OPTIONS, **codec_options)


def materialize_measured(
    rows: DataFrame, purpose: str, compact: bool = False, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return them with global ``aggregates`` computed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed_df, purpose, compact=compact), observation.get
