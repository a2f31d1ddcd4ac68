"""Atomic multi-table transactions.

New rows are first staged under ``_pending``. The commit is a single rename of a small manifest that
lists the partitions to replace. Those partitions are then truncated and the staged files moved in.
A failure before the commit leaves the tables unchanged. After the commit, readers already see the
new state, and the next job completes any remaining steps.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.schemas import RAW_EVENTS, TableSpec
from funnelmart.sources import files
from funnelmart.sources.tables import (
    MAIN_SHARD,
    SHARD,
    PartitionFilter,
    Table,
    empty_partitions,
)

_PENDING = "_pending"
# Commit states, in order. The manifest's file name records the current state.
_DRAFT = "draft"
_COMMITTED = "committed"
_EMPTIED = "emptied"
_DONE = "done"


def _find_pending_commits(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Return the staging directory and state of any incomplete commit. There is at most one."""
    manifest_paths = files.find(
        spark, root, f"{_PENDING}/*/{{{_COMMITTED},{_EMPTIED}}}"
    )
    return [tuple(f"{root}/{path}".rsplit("/", 1)) for path in manifest_paths]


def _read_commit_manifest(
    spark: SparkSession, folder: str, state: str
) -> dict[str, list[str]]:
    return json.loads(files.read_bytes(spark, f"{folder}/{state}"))


def complete_commits(spark: SparkSession, root: str) -> None:
    """Move a committed transaction's staged files into place. Every step is idempotent."""
    for staging_dir, state in _find_pending_commits(spark, root):
        manifest = _read_commit_manifest(spark, staging_dir, state)
        if state == _COMMITTED:
            empty_partitions(
                spark, (f"{root}/{partition}" for partition in manifest["old"])
            )
            files.move(
                spark, f"{staging_dir}/{_COMMITTED}", f"{staging_dir}/{_EMPTIED}"
            )
        for partition in manifest["new"]:
            files.move_into(spark, f"{staging_dir}/{partition}", f"{root}/{partition}")
        files.move(spark, f"{staging_dir}/{_EMPTIED}", f"{staging_dir}/{_DONE}")


def truncate_uncommitted_writes(spark: SparkSession, root: str) -> None:
    """Truncate raw events staged by loads that were killed before committing."""
    for staging_dir in files.find(spark, root, f"{_PENDING}/*"):
        staging_table = Table(spark, f"{root}/{staging_dir}", RAW_EVENTS)
        if staging_table.folders():
            staging_table.replace(staging_table.frame([]))


class TransactionalTable(Table):
    """A table written through transactions. Reads see a commit in full, even before its files are moved into place."""

    def compact(self) -> None:
        """Compact each stream's shards, named ``<stream>@<micro-batch>``, within each batch.

        The latest shard is excluded because its micro-batch may be replayed.
        """
        shards_by_stream = defaultdict(dict)
        for partition_path in self.folders() if self.spec.appendable else ():
            stream, _, batch_id = partition_path.partition("@")
            shards_by_stream[stream][int(batch_id or 0)] = partition_path
        for shards in shards_by_stream.values():
            finalized = [
                partition_path for _, partition_path in sorted(shards.items())[:-1]
            ]
            if len(finalized) > 1:
                with Transaction(self.spark, self.root) as transaction:
                    transaction.replace(
                        self.spec,
                        self._open(finalized),
                        finalized,
                        self._value_in(finalized[-1], SHARD),
                    )

    def _scan(self, scope: PartitionFilter) -> DataFrame:
        for staging_dir, state in _find_pending_commits(self.spark, self.root):
            old_paths = (
                _read_commit_manifest(self.spark, staging_dir, state)["old"]
                if state == _COMMITTED
                else []
            )
            live_paths = [
                path
                for path in self._find(scope)
                if f"{self.spec.layer}/{self.spec.name}/{path}" not in old_paths
            ]
            return self._open(live_paths).unionByName(
                Table(self.spark, staging_dir, self.spec)._scan(scope)
            )
        return super()._scan(scope)


class Transaction:
    """A context manager that commits its writes atomically on success and discards them if the block raises."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._folder = f"{root}/{_PENDING}/{uuid.uuid4().hex}"
        self._partitions: dict[str, list[str]] = {"old": [], "new": []}

    def __enter__(self) -> "Transaction":
        return self

    def replace(
        self,
        spec: TableSpec,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        shard: str = MAIN_SHARD,
    ) -> DataFrame:
        """Stage ``rows`` to replace a table's ``partitions`` (all by default) and return the staged rows."""
        staging_table = Table(self._spark, self._folder, spec)
        staging_table.append(rows, F.lit(shard))
        old_paths = (
            Table(self._spark, self._root, spec).folders()
            if partitions is None
            else partitions
        )
        for manifest_key, paths in (
            ("old", old_paths),
            ("new", staging_table.folders()),
        ):
            self._partitions[manifest_key].extend(
                [f"{spec.layer}/{spec.name}/{path}" for path in paths]
            )
        return staging_table.read()

    def commit(self) -> None:
        """Write the manifest and rename it. The rename is the atomic commit point."""
        files.write_bytes(
            self._spark,
            f"{self._folder}/{_DRAFT}",
            json.dumps(self._partitions).encode(),
        )
        files.move(
            self._spark, f"{self._folder}/{_DRAFT}", f"{self._folder}/{_COMMITTED}"
        )

    def __exit__(self, exc_type: type[BaseException] | None, *exc_details) -> None:
        try:
            if exc_type is None:
                self.commit()
                complete_commits(self._spark, self._root)
        finally:
            if not _find_pending_commits(self._spark, self._root):
                files.remove(self._spark, self._folder)
