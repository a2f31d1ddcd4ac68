"""Storage layouts that keep incremental writes cheap regardless of table size."""

import re
from collections.abc import Collection, Mapping, Sequence
from copy import copy
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelmart.functions.values import isin_null_safe
from funnelmart.operators.joins import join_skewed, semi_join_by_hash
from funnelmart.operators.ranking import first_per_key
from funnelmart.runtime import get_partition_values
from funnelmart.schemas import BIGINT, DATE, STRING, columns
from funnelmart.sources import files
from funnelmart.sources.tables import (
    DATA_FILE_GLOB,
    MAIN_SHARD,
    SHARD,
    Match,
    PartitionFilter,
    Table,
)

MAX_EDITIONS = 16
OWN_FOLDER_ROWS = 50_000
MERGED_FILE_ROWS = 2_000_000


class UpsertTable(Table):
    """A merge-on-read table: each write adds a delta as a new ``edition``, and reads take the latest row per key.

    Above ``MAX_EDITIONS``, compaction starts at the oldest edition that is no larger than all newer ones
    combined. A large old edition is therefore rewritten only once an equal volume of new data has arrived.
    """

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(self._scan({}))

    def count(self) -> int:
        """Count distinct keys, avoiding the sort needed to find each key's latest edition."""
        keys_df = self._scan({}).select(*self.spec.key)
        return (keys_df.distinct() if len(self._editions()) > 1 else keys_df).count()

    def read_shard(self, value: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest rows whose ``shard_by`` column equals ``value``.

        If ``keys_df`` is given, filter to those keys by hash, which may let a few false positives through.
        """
        shard_filter = (F.col(SHARD) == self._shard_of(F.lit(value))) & (
            F.col(self.spec.shard_by) == value
        )
        rows = self._scan({}).filter(shard_filter)
        return self._current(
            rows if keys_df is None else semi_join_by_hash(rows, keys_df, self.spec.key)
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows`` as a new edition. Existing rows are read or rewritten only if this triggers compaction."""
        self._write(self._arranged(self._laid_out(self._checked(rows))), "overwrite")
        editions = self._editions()
        if len(editions) > MAX_EDITIONS:
            sizes = [
                files.size(self.spark, f"{self.path}/edition={edition}")
                for edition in editions
            ]
            start_indices = (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            )
            self._fold(editions[next(start_indices, -2) :])

    def merge(
        self, rows: DataFrame, order_by: Sequence[Column], conflict_filter: Column
    ) -> None:
        """Upsert the first row by ``order_by`` for each key in ``rows``.

        Existing rows matching ``conflict_filter`` are ranked alongside the incoming rows. Parquet
        statistics usually show that none match, in which case ``rows`` is read and shuffled only once.
        """
        column_names = self.spec.schema.names
        key_columns = self.spec.key
        candidates_df = rows.select(*column_names)
        existing_df = self._scan({}).filter(conflict_filter).select(*column_names)
        if not existing_df.isEmpty():
            candidates_df = candidates_df.union(
                semi_join_by_hash(existing_df, rows, key_columns)
            )
        self.upsert(first_per_key(candidates_df, key_columns, order_by))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        old_editions = self._editions()
        self._write(self._arranged(self._laid_out(self._checked(rows))), "overwrite")
        self._drop(old_editions)

    def compact(self) -> None:
        """Compact all editions into one so that reads need no shuffle."""
        if len(editions := self._editions()) > 1:
            self._fold(editions)

    def _fold(self, editions: list[int]) -> None:
        """Compact ``editions`` into one, keeping the first edition's number so that directories are reused."""
        compacted_df = self._laid_out(self._current(self._scan({"edition": editions})))
        self._write(self._arranged(compacted_df), "overwrite")
        self._drop(editions)
        for folder in self._find({"edition": [editions[-1] + 1]}):
            shard = folder.partition("/")[2]
            files.move_into(
                self.spark,
                f"{self.path}/{folder}",
                f"{self.path}/edition={editions[0]}/{shard}",
            )

    def _drop(self, editions: list[int]) -> None:
        """Truncate ``editions`` oldest first, so that an interruption never exposes a superseded row."""
        for edition in editions:
            self._empty([f"edition={edition}"])

    def _editions(self) -> list[int]:
        return sorted(
            {int(self._value_in(folder, "edition")) for folder in self._find({})}
        )

    def _current(self, rows: DataFrame) -> DataFrame:
        latest_df = (
            first_per_key(rows, self.spec.key, [F.desc("edition")])
            if len(self._editions()) > 1
            else rows
        )
        return latest_df.select(*self.spec.schema.names)

    def _shard_of(self, value: Column) -> Column:
        dedicated_shards = (
            F.when(value.isin(*values), "-".join(values))
            for values in self.spec.own_shards
        )
        return F.coalesce(*dedicated_shards, F.lit(MAIN_SHARD))

    def _levels(self) -> StructType:
        return columns(edition=BIGINT, shard=STRING)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        shard = (
            self._shard_of(F.col(self.spec.shard_by))
            if self.spec.shard_by
            else F.lit(MAIN_SHARD)
        )
        return rows.withColumns(
            {"edition": F.lit(max(self._editions(), default=0) + 1), SHARD: shard}
        )

    def _view(self, base_table: str) -> str:
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(self.spec.key)} ORDER BY edition DESC)"
        return (
            f"(SELECT *, {row_number_sql} AS place FROM {base_table}) WHERE place = 1"
        )


class DatedTable(Table):
    """Events partitioned by batch, with a dedicated partition for each day with at least ``OWN_FOLDER_ROWS`` rows.

    A batch's remaining days share one partition, sorted by event date. Reading one day thus skips most
    other data, and late events or clock skew do not produce many small files.
    """

    _day_sizes: Mapping[date | None, int] | None = None
    _gathers_days = True

    def expecting(self, row_counts_by_day: Mapping[date | None, int]) -> "DatedTable":
        """Return a copy that uses the estimated row counts per day instead of counting on write."""
        table = copy(self)
        table._day_sizes = row_counts_by_day
        return table

    def as_they_come(self) -> "DatedTable":
        """Return a copy that skips the shuffle on write, for input already clustered by day."""
        table = copy(self)
        table._gathers_days = False
        return table

    def read(self, **scope: Collection) -> DataFrame:
        """Read the rows for the given batches or event dates."""
        rows = super().read(**scope)
        return (
            rows.filter(isin_null_safe("event_date", scope["event_date"]))
            if "event_date" in scope
            else rows
        )

    def days(self, **scope: Collection) -> set[date | None]:
        """Return the distinct event dates in scope."""
        return (
            get_partition_values(self.read(**scope), "event_date")
            if self.folders(**scope)
            else set()
        )

    def replace(self, rows: DataFrame, **scope: Collection) -> None:
        """Overwrite the data in scope with ``rows``, which must all fall within that scope."""
        if "event_date" in scope:
            other_days_df = (
                super()
                .read(**scope)
                .filter(~isin_null_safe("event_date", scope["event_date"]))
            )
            rows = rows.unionByName(other_days_df)
        super().replace(rows, **scope)

    def insert(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files."""
        self._write(self._arranged(self._laid_out(rows)), "append")

    def discard(self, match: Match, **scope: Collection) -> None:
        """Delete the rows in scope selected by ``match``. The remaining rows are already clustered by day."""
        Table.discard(self.as_they_come(), match, **scope)

    def compact(self) -> None:
        """Rewrite each batch whose file names show that it was produced by multiple writes."""
        for batch in self.batches():
            file_paths = self._find({"ingestion_date": [batch]}, DATA_FILE_GLOB)
            if (
                len({re.search(r"/part-\d+-([^.]+)", path)[1] for path in file_paths})
                > 1
            ):
                self.replace(self.read(ingestion_date=[batch]), ingestion_date=[batch])

    def _levels(self) -> StructType:
        return columns(ingestion_date=DATE, own_day=DATE)

    def _find(
        self, scope: PartitionFilter, suffix: str = "", depth: int | None = None
    ) -> list[str]:
        scope = dict(scope)
        if (days := scope.pop("event_date", None)) is not None:
            scope["own_day"] = days and {*days, None}
        return super()._find(scope, suffix, depth)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        row_counts = self._day_sizes
        if row_counts is None:
            row_counts = dict(
                rows.groupBy("event_date")
                .count()
                .filter(F.col("count") >= OWN_FOLDER_ROWS)
                .collect()
            )
        high_volume_days = {
            day for day, row_count in row_counts.items() if row_count >= OWN_FOLDER_ROWS
        }
        return rows.withColumn(
            "own_day",
            F.when(isin_null_safe("event_date", high_volume_days), F.col("event_date")),
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(*self._stored_schema.names)
        clustered_df = (
            rows.hint("rebalance", "ingestion_date", "event_date")
            if self._gathers_days
            else rows
        )
        return clustered_df.sortWithinPartitions(*self._partition_by, "event_date")

    def _view(self, base_table: str) -> str:
        return base_table


class LogTable(Table):
    """A streaming append log with one ``piece`` partition per micro-batch, and per day if partitioned by date.

    ``compact`` rewrites a day's partitions as one merged partition with their highest ``piece`` number.
    It immediately supersedes them, along with anything a replayed micro-batch writes in their place,
    so a failure before they are truncated cannot produce duplicates.
    """

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, so that replays do not produce duplicates."""
        self.replace(
            rows.withColumn("micro_batch", F.lit(batch_id)),
            state=["fresh"],
            piece=[batch_id],
        )

    def read_with_files(self) -> DataFrame:
        """Read all rows, adding each row's source file path as ``file``."""
        return self.read().withColumn("file", F.input_file_name())

    def compact(self) -> None:
        """Compact only the days with fresh partitions, targeting ``MERGED_FILE_ROWS`` rows per file."""
        visible_partitions = self._visible({})
        days_to_compact = {
            self._day_of(folder)
            for folder in visible_partitions
            if not self._is_merged(folder)
        }
        if days_to_compact:
            rows = self._open(
                [
                    folder
                    for folder in visible_partitions
                    if self._day_of(folder) in days_to_compact
                ]
            )
            rows = rows.withColumn(
                "_day", F.struct(*self.spec.partition_by, F.lit(0).alias("any"))
            )
            num_buckets = F.ceil(F.count("*") / MERGED_FILE_ROWS).alias("_lanes")
            day_stats_df = rows.groupBy("_day").agg(
                F.max("piece").alias("piece"), num_buckets
            )
            merged_df = join_skewed(
                rows.drop("piece"), day_stats_df, ["_day"]
            ).withColumn("state", F.lit("merged"))
            bucket = F.pmod(F.xxhash64(*self.spec.schema.names), "_lanes")
            self._write(
                merged_df.repartition("_day", bucket).select(
                    *self._stored_schema.names
                ),
                "overwrite",
            )
        self._empty_hidden()

    def discard(self, match: Match, **scope: Collection) -> None:
        """Delete the rows selected by ``match``, including any copies in superseded partitions."""
        self._empty_hidden()
        super().discard(match, **scope)

    def _empty_hidden(self) -> None:
        visible_partitions = self._visible({})
        if self._find({"state": ["fresh"]}, DATA_FILE_GLOB) and all(
            map(self._is_merged, visible_partitions)
        ):
            self._empty(["state=fresh"])
        self._empty(self.folders() - visible_partitions)

    def _is_merged(self, folder: str) -> bool:
        return self._value_in(folder, "state") == "merged"

    def _day_of(self, folder: str) -> tuple[str, ...]:
        return tuple(folder.split("/")[1:-1])

    def _visible(self, scope: PartitionFilter) -> set[str]:
        def get_version(folder: str) -> tuple[int, bool]:
            return int(self._value_in(folder, "piece")), self._is_merged(folder)

        folders = sorted(self.folders(**scope), key=get_version)
        last_merged = {
            self._day_of(folder): get_version(folder)
            for folder in folders
            if self._is_merged(folder)
        }
        return {
            folder
            for folder in folders
            if get_version(folder) >= last_merged.get(self._day_of(folder), (0, False))
        }

    def _scan(self, scope: PartitionFilter) -> DataFrame:
        return self._open(self._visible(scope))

    def _levels(self) -> StructType:
        return columns(
            state=STRING, **dict.fromkeys(self.spec.partition_by, DATE), piece=BIGINT
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {"state": F.lit("fresh"), "piece": F.col("micro_batch")}
        )

    def _view(self, base_table: str) -> str:
        superseded_sql = ", ".join(map(repr, self.folders() - self._visible({})))
        return (
            f"{base_table} WHERE {self._folder_sql()} NOT IN ({superseded_sql})"
            if superseded_sql
            else base_table
        )
