"""Versioned Parquet tables with atomic commits and time travel.

Each load is written to its own folder. It is committed by publishing a small JSON snapshot, which
lists the table's folders, under the next version number. Files that no snapshot references, such
as those left by a failed run, are never read. Nothing is ever deleted.

Detecting concurrent commits relies on atomic renames. On storage without them, use a single
writer per table.
"""

import json
import secrets
import time
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeward.parallel import run_concurrently
from lakeward.sources.files import cluster_for_writing
from lakeward.sources.filesystem import FileSystem, normalize_path
from lakeward.sources.views import create_or_replace_view

# Maps each writer name to its last committed batch ID.
Progress = Mapping[str, int]
# Maps folders to file counts. Files are listed individually only for partially included folders.
Paths = Mapping[str, int]

_DRAFT = "draft_id="
_HISTORY_SCHEMA = (
    "version int, snapshot_id bigint, committed_at bigint, operation string, files_added bigint, "
    "files_deleted bigint, records_added bigint, total_records bigint"
)


class UnknownVersionError(LookupError):
    """The table or the requested version does not exist."""


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first; none of this load's data is visible."""


@dataclass(frozen=True)
class Snapshot:
    """A table version and the summary of the commit that created it."""

    schema: str
    partition_by: Sequence[str] = ()
    paths: Paths = field(default_factory=dict, repr=False)
    progress: Progress = field(default_factory=dict)
    version: int = 0
    snapshot_id: int = 0
    committed_at: int = 0
    operation: str = "create"
    files_added: int = 0
    files_deleted: int = 0
    records_added: int = 0
    total_records: int = 0

    @property
    def nb_files(self) -> int:
        return sum(self.paths.values())

    def paths_not_in(self, other: "Snapshot") -> list[str]:
        return [path for path in self.paths if path not in other.paths]

    def includes(self, progress: Progress | None) -> bool:
        """Return whether the batch identified by ``progress`` is already committed."""
        return bool(progress) and all(
            self.progress.get(writer, -1) >= batch_id
            for writer, batch_id in progress.items()
        )


@dataclass(frozen=True)
class StagedCommit:
    """Files staged on top of ``base`` that are not yet visible to readers."""

    base: Snapshot
    paths: Paths = field(default_factory=dict)
    counts: Mapping[str, int] = field(default_factory=Counter)


class VersionedTable:
    """A versioned Parquet table stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._fs = FileSystem(spark, self.path)
        self._newest: Snapshot | None = None

    def exists(self) -> bool:
        return self._fs.exists(self._snapshot_path(0))

    def create_if_missing(
        self, schema: str, partition_by: Sequence[str] = ()
    ) -> "VersionedTable":
        """Create an empty table at version 0 if the table does not exist."""
        if not self.exists():
            self._publish(Snapshot(schema, list(partition_by)))
        return self

    def clone_if_missing(self, parquet_path: str, schema: str) -> "VersionedTable":
        """Create a shallow clone of unpartitioned Parquet files, which are never modified."""
        if not self.exists():
            df = self.spark.read.schema(schema).parquet(parquet_path)
            files = dict.fromkeys(_list_input_files(df), 1)
            self._publish(
                Snapshot(
                    schema, paths=files, operation="clone", total_records=df.count()
                )
            )
        return self

    def publish_as(self, name: str) -> "VersionedTable":
        """Register the table as a catalog view that is refreshed whenever any writer commits."""
        self._fs.make_folder(f"{self.path}/names/{name}")
        self._show(self.snapshot())
        return self

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot for ``version``, or the latest one by default."""
        if version is not None:
            return self._load(version)
        latest_version = self._last_version_from(
            self._newest.version if self._newest else 0
        )
        if self._newest is None or self._newest.version < latest_version:
            self._newest = self._load(latest_version)
        return self._newest

    def read(self, version: int | None = None) -> DataFrame:
        """Read one version of the table; later commits do not affect the returned DataFrame."""
        snapshot = self.snapshot(version)
        return self.read_part(snapshot, snapshot.paths)

    def read_snapshot(self, snapshot_id: int) -> DataFrame:
        """Read the table as of the commit that ``history`` lists under ``snapshot_id``."""
        commit = self.history().filter(F.col("snapshot_id") == snapshot_id).first()
        if commit is None:
            raise UnknownVersionError(f"{self.path} has no snapshot {snapshot_id}")
        return self.read(commit.version)

    def read_part(
        self, snapshot: Snapshot, paths: Collection[str], extra_schema: str = ""
    ) -> DataFrame:
        """Read the given folders or files. ``extra_schema`` declares additional stored columns."""
        schema = StructType.fromDDL(
            f"{snapshot.schema}, {extra_schema}" if extra_schema else snapshot.schema
        )
        reader = self.spark.read.schema(schema)
        if not paths:
            return reader.parquet().limit(0)
        if snapshot.partition_by:
            partitioned_df = reader.option("basePath", f"{self.path}/data").parquet(
                *paths
            )
            return partitioned_df.select(*schema.names)
        return reader.parquet(*paths)

    def paths_without(self, snapshot: Snapshot, files: Collection[str]) -> Paths:
        """Return the paths of ``snapshot``, excluding ``files``."""
        affected_paths = snapshot.paths.keys() & {*files, *map(_parent_dir, files)}
        unaffected_paths = {
            path: count
            for path, count in snapshot.paths.items()
            if path not in affected_paths
        }
        remaining_files = set(
            _list_input_files(self.read_part(snapshot, affected_paths))
        ).difference(files)
        return unaffected_paths | dict.fromkeys(sorted(remaining_files), 1)

    def history(self, since: int = 0) -> DataFrame:
        """Return a summary of each commit, starting at version ``since``."""
        files = [
            self._snapshot_path(version)
            for version in range(since, self.snapshot().version + 1)
        ]
        commits = self.spark.read.schema(_HISTORY_SCHEMA).json(files)
        return commits.withColumn("committed_at", F.timestamp_micros("committed_at"))

    def append(self, df: DataFrame, progress: Progress | None = None) -> int:
        """Append ``df`` in a single commit and return the number of rows added.

        The commit is skipped if ``df`` is empty or the batch in ``progress`` is already committed.
        """
        base = self.snapshot()
        if base.includes(progress):
            return 0
        return self._commit_append(self._write_conformed(base, df), progress)

    def append_each(self, dfs: Sequence[DataFrame]) -> list[int]:
        """Append several DataFrames, writing them concurrently and committing them in order."""
        base = self.snapshot()
        writes = (partial(self._write_conformed, base, df) for df in dfs)
        staged_commits = run_concurrently(self.spark, *writes)
        return [
            self._commit_append(replace(staged, base=self.snapshot()))
            for staged in staged_commits
        ]

    def overwrite(self, df: DataFrame) -> int:
        """Replace the table's contents with ``df`` in a new version and return the row count."""
        base = self.snapshot()
        staged = self._write_conformed(base, df)
        return self.commit(staged, "overwrite", {}, 0).total_records

    def write_draft(
        self, base: Snapshot, df: DataFrame, *metrics: Column
    ) -> StagedCommit:
        """Stage ``df`` without committing it, observing its row count and ``metrics``.

        Metrics are collected in the write stage, where Spark accepts each task's result only once.
        """
        folder = f"{self.path}/data/{_DRAFT}{uuid.uuid4()}"
        observation = Observation()
        clustered_df = cluster_for_writing(df, base.partition_by)
        clustered_df.observe(
            observation, F.count("*").alias("rows"), *metrics
        ).write.parquet(folder, partitionBy=list(base.partition_by), compression="zstd")
        if not observation.get["rows"]:
            return StagedCommit(base, {}, observation.get)
        written_files = _list_input_files(
            self.spark.read.schema(base.schema).parquet(folder)
        )
        return StagedCommit(
            base, Counter(map(_parent_dir, written_files)), observation.get
        )

    def commit(
        self,
        staged: StagedCommit,
        operation: str,
        retained_paths: Paths,
        retained_records: int,
        progress: Progress | None = None,
    ) -> Snapshot:
        """Commit ``staged`` and the ``retained_paths`` of its base as the version after that base."""
        base = staged.base
        return self._publish(
            replace(
                base,
                version=base.version + 1,
                operation=operation,
                paths={**retained_paths, **staged.paths},
                progress={**base.progress, **(progress or {})},
                files_added=sum(staged.paths.values()),
                files_deleted=base.nb_files - sum(retained_paths.values()),
                records_added=staged.counts["rows"],
                total_records=retained_records + staged.counts["rows"],
            )
        )

    def _write_conformed(self, base: Snapshot, df: DataFrame) -> StagedCommit:
        return self.write_draft(base, df.to(StructType.fromDDL(base.schema)))

    def _commit_append(
        self, staged: StagedCommit, progress: Progress | None = None
    ) -> int:
        if staged.counts["rows"]:
            self.commit(
                staged, "append", staged.base.paths, staged.base.total_records, progress
            )
        return staged.counts["rows"]

    def _publish(self, snapshot: Snapshot) -> Snapshot:
        # Keep commit timestamps non-decreasing, even if the clock moves back between commits.
        now = max(time.time_ns() // 1000, snapshot.committed_at)
        new_snapshot = replace(
            snapshot, snapshot_id=secrets.randbits(63), committed_at=now
        )
        try:
            self._fs.publish_text(
                self._snapshot_path(new_snapshot.version),
                json.dumps(asdict(new_snapshot)),
            )
        except FileExistsError as error:
            message = f"{self.path} already has a version {new_snapshot.version}"
            raise ConcurrentCommitError(message) from error
        self._newest = new_snapshot
        self._show(new_snapshot)
        return new_snapshot

    def _show(self, snapshot: Snapshot) -> None:
        base_path = f"{self.path}/data" if snapshot.partition_by else None
        for folder in self._fs.glob(f"{self.path}/names/*"):
            view_name = folder.rpartition("/")[2]
            create_or_replace_view(
                self.spark, view_name, snapshot.schema, snapshot.paths, base_path
            )

    def _last_version_from(self, version: int) -> int:
        """Find the latest version by exponential search; contiguous versions need no listing."""
        step = 1
        while step:
            found = self._fs.exists(self._snapshot_path(version + step))
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        return version

    def _load(self, version: int) -> Snapshot:
        path = self._snapshot_path(version)
        if not self._fs.exists(path):
            raise UnknownVersionError(f"{self.path} has no version {version}")
        return Snapshot(**json.loads(self._fs.read_text(path)))

    def _snapshot_path(self, version: int) -> str:
        return f"{self.path}/snapshots/{version:010d}.json"


def get_latest_commits(table: VersionedTable, count: int = 5) -> DataFrame:
    """Return the latest ``count`` commits, newest first, excluding table creation."""
    commits = table.history(since=max(table.snapshot().version - count, 0) + 1)
    return (
        commits.withColumnRenamed("version", "commit_no")
        .orderBy(F.desc("commit_no"))
        .limit(count)
    )


def _list_input_files(df: DataFrame) -> list[str]:
    return sorted(map(normalize_path, df.inputFiles()))


def _parent_dir(file: str) -> str:
    return file.rpartition("/")[0]
