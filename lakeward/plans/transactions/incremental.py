"""Incremental updates of the monthly totals that are safe to interrupt and rerun."""

import json
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.dates import YEAR_MONTH
from lakeward.operators.joins import filter_new_keys
from lakeward.operators.merge import additive_merge_rule, merge_into
from lakeward.operators.sizing import is_small_input
from lakeward.plans.transactions.cleaning import (
    CLEAN_SCHEMA,
    EUR_PER_USD,
    MONTHLY_KEYS,
    clean_transactions,
    get_or_create_monthly_table,
)
from lakeward.sources.datasets import TRANSACTIONS
from lakeward.sources.files import list_date_partitions, read_folders
from lakeward.sources.filesystem import FileSystem
from lakeward.sources.versioned import Progress, Snapshot, VersionedTable
from lakeward.workspace import materialize_measured, scratch_scope

log = logging.getLogger(__name__)

USERS_SCHEMA = "year int, month int, country string, user_id bigint"


class TransactionLedger:
    """Deduplicated transactions and their monthly totals, stored under ``root``.

    ``users`` tracks the users seen per month and country, so distinct counts can be updated
    additively. Deliveries must be loaded oldest first and in whole days, since the first record
    for each ID is kept. Both steps are idempotent, so rerun them to recover from any interruption.
    """

    def __init__(self, spark: SparkSession, root: str, rate: float = EUR_PER_USD):
        self.spark = spark
        self.root = root
        self.rate = rate
        self.transactions = VersionedTable(spark, f"{root}/transactions")
        self.transactions.create_if_missing(CLEAN_SCHEMA, YEAR_MONTH)
        self.users = VersionedTable(spark, f"{root}/users")
        self.users.create_if_missing(USERS_SCHEMA, YEAR_MONTH)
        self.monthly = get_or_create_monthly_table(spark, f"{root}/monthly")

    @scratch_scope()
    def add(self, raw: DataFrame, progress: Progress | None = None) -> int:
        """Append the transactions that are not stored yet and return their count.

        For large tables, only row groups that overlap the incoming ID range are read.
        """
        incoming = clean_transactions(raw, self.rate)
        existing = self.transactions.read()
        key = "transaction_id"
        if not is_small_input(existing):
            incoming, id_range = materialize_measured(
                incoming, "arrived", low=F.min(key), high=F.max(key)
            )
            existing = existing.filter(
                F.col(key).between(id_range["low"], id_range["high"]) | F.isnull(key)
            )
        new_transactions = filter_new_keys(incoming, existing, [key], match_nulls=True)
        return self.transactions.append(new_transactions, progress)

    @scratch_scope()
    def refresh_totals(self) -> None:
        """Update the monthly totals, reading only transactions added since the last refresh.

        Each commit of the totals records the ``transactions`` and ``users`` versions it covers.
        """
        latest = self.transactions.snapshot()
        checkpoint = self.monthly.snapshot().progress
        if latest.version == checkpoint.get("transactions", 0):
            return
        new_transactions = _read_rows_added_since(
            self.transactions, checkpoint.get("transactions", 0), latest
        )
        self._note_users(new_transactions)
        users_snapshot = self.users.snapshot()
        new_users = _read_rows_added_since(
            self.users, checkpoint.get("users", 0), users_snapshot
        )
        increments = (
            new_transactions.select(*MONTHLY_KEYS, "amount_eur")
            .unionByName(new_users, allowMissingColumns=True)
            .groupBy(*MONTHLY_KEYS)
            .agg(
                F.sum("amount_eur").alias("total_eur"),
                F.count("user_id").alias("unique_users"),
            )
        )
        rule = additive_merge_rule(MONTHLY_KEYS, ("total_eur", "unique_users"))
        progress = {"transactions": latest.version, "users": users_snapshot.version}
        merge_into(self.monthly, increments, rule, progress)

    def _note_users(self, transactions: DataFrame) -> None:
        keys = [*MONTHLY_KEYS, "user_id"]
        month_key = F.expr("100 * year + month")
        incoming = transactions.select(*keys).filter(F.isnotnull("user_id")).distinct()
        existing = self.users.read()
        if not is_small_input(existing):
            incoming, metrics = materialize_measured(
                incoming, "users", months=F.collect_set(month_key)
            )
            existing = existing.filter(month_key.isin(metrics["months"]))
        self.users.append(filter_new_keys(incoming, existing, keys, match_nulls=True))


def _read_rows_added_since(
    table: VersionedTable, version: int, latest: Snapshot
) -> DataFrame:
    return table.read_part(latest, latest.paths_not_in(table.snapshot(version)))


class FolderLoader:
    """Loads date partition folders under ``raw_root`` into a ledger and tracks those processed."""

    def __init__(
        self,
        ledger: TransactionLedger,
        raw_root: str,
        file_format: str = "parquet",
        multi_line: bool = True,
    ):
        self.ledger = ledger
        self.raw_root = raw_root
        self._layout = (TRANSACTIONS.schema, file_format, multi_line)
        self._journal = f"{ledger.root}/finished-folders"
        self._fs = FileSystem(ledger.spark, self._journal)

    def run(self, pattern: str = "date=*") -> list[str]:
        """Load the unprocessed folders that match ``pattern`` and return their names."""
        folders = self.pending(pattern)
        if folders:
            self.load(folders)
            self.mark_done(folders)
        return folders

    def pending(self, pattern: str = "date=*") -> list[str]:
        """List the unprocessed folders that match ``pattern``, oldest first."""
        entries = self._fs.glob(f"{self._journal}/run-*.json")
        processed = {
            name for entry in entries for name in json.loads(self._fs.read_text(entry))
        }
        available = list_date_partitions(self.ledger.spark, self.raw_root, pattern)
        return [name for name in available if name not in processed]

    def load(self, folders: Sequence[str]) -> None:
        """Load the folders into the ledger and refresh its totals. This is idempotent."""
        raw = read_folders(self.ledger.spark, self.raw_root, folders, *self._layout)
        added_count = self.ledger.add(raw)
        self.ledger.refresh_totals()
        log.info("%d folders brought %d new transactions", len(folders), added_count)

    def mark_done(self, folders: Sequence[str]) -> None:
        """Mark the folders as processed so that later runs skip them."""
        entry = f"{self._journal}/run-{uuid.uuid4().hex}.json"
        self._fs.publish_text(entry, json.dumps(list(folders)))
