"""Tables stored as directories of partitioned Parquet files.

Every change is a dynamic partition overwrite or an append. Spark commits the new files only after
all tasks have succeeded, so a job may read the table it overwrites, and executor loss, a job failure
or a key violation leaves the table unchanged. Assumes a single writer at a time.
"""

import hashlib
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelmart.errors import KeyViolation
from funnelmart.functions.values import all_not_null
from funnelmart.operators import joins
from funnelmart.operators.ranking import top_per_key
from funnelmart.runtime import get_partition_values, run_concurrently, create_small_df
from funnelmart.schemas import STRING, WriteDistribution, TableSpec, columns
from funnelmart.sources import files

SHARD = "shard"
MAIN_SHARD = "main"
DATA_FILE_GLOB = "/part-*"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_KEY_VIOLATION_PATTERN = r"refuses a (?:null|repeated) key: \{.*\}"
# Rows are narrow, so Parquet's default would put millions into one row group. Smaller row groups let
# several tasks read one file, and let a chunk of landed lines be read without scanning adjacent chunks.
# Event IDs are hex strings, which zstd compresses by half and snappy does not compress at all.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "parquet.block.row.count.limit": "250000",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

PartitionFilter = dict[str, Collection]
# Filters stored rows using a join of the given type, "left_semi" or "left_anti".
Match = Callable[[DataFrame, str], DataFrame]


def empty_partitions(spark: SparkSession, paths: Iterable[str]) -> None:
    """Truncate partitions with a static overwrite, since a dynamic overwrite cannot empty a partition."""

    def truncate_partition(path: str) -> None:
        empty_df = spark.range(0, numPartitions=1).withColumn(SHARD, F.col("id"))
        empty_df.write.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", partitionBy=SHARD
        )

    run_concurrently(spark, *(partial(truncate_partition, path) for path in paths))


class Table:
    """A partitioned Parquet table.

    Methods accept a partition filter (``scope``) as keyword arguments: ``read(date_key=days)`` lists
    and reads only the partitions for those days. Without a scope, they apply to the whole table.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.root = root
        self.spec = spec
        self.path = f"{root}/{spec.layer}/{spec.name}"
        partition_schema = self._levels()
        self._partition_by = partition_schema.names
        self._stored_schema = StructType(
            [
                *spec.schema,
                *(field for field in partition_schema if field not in spec.schema),
            ]
        )

    def read(self, **scope: Collection) -> DataFrame:
        """Read the rows in scope, or return an empty DataFrame if the table has not been written yet."""
        return self._scan(scope).select(*self.spec.schema.names)

    def count(self) -> int:
        """Count the rows returned by ``read``."""
        return self.read().count()

    def read_appended(self) -> DataFrame:
        """Read the rows added by ``append``, including their ``shard`` column."""
        return self._scan({}).filter(F.col(SHARD) != MAIN_SHARD)

    def read_except(self, shard: str, **scope: Collection) -> DataFrame:
        """Read the rows in scope from an appendable table, excluding ``shard``."""
        return (
            self._scan(scope)
            .filter(F.col(SHARD) != shard)
            .select(*self.spec.schema.names)
        )

    def folders(self, **scope: Collection) -> set[str]:
        """Return the non-empty partition directories in scope, relative to the table path."""
        return {path.rpartition("/")[0] for path in self._find(scope, DATA_FILE_GLOB)}

    def fingerprint(self, **scope: Collection) -> str:
        """Return a hash of the data file paths in scope, which changes on every write to that scope."""
        return hashlib.sha256(
            " ".join(sorted(self._find(scope, DATA_FILE_GLOB))).encode()
        ).hexdigest()

    def dates(self, column: str, **scope: Collection) -> set[date | None]:
        """List a date partition column's values, including truncated partitions, without reading any data."""
        depth = 1 + max(map(self._partition_by.index, [column, *scope]))
        return self._dates_in(self._find(scope, depth=depth), column)

    def filled(self, column: str, **scope: Collection) -> set[date | None]:
        """List a date partition column's values for non-empty partitions, without reading any data."""
        return self._dates_in(self.folders(**scope), column)

    def batches(self, **scope: Collection) -> list[date]:
        """Return the ingestion dates that currently have rows, oldest first."""
        return sorted(self.filled("ingestion_date", **scope))

    def frame(self, rows: Iterable[Sequence]) -> DataFrame:
        """Create a single-partition DataFrame with this table's schema from metadata rows in column order."""
        return create_small_df(self.spark, rows, self.spec.schema).coalesce(1)

    def replace(self, rows: DataFrame, **scope: Collection) -> None:
        """Overwrite the data in scope with ``rows``, which must all fall within that scope."""
        self._swap(
            self._laid_out(self._checked(rows)),
            lambda: set(self._find(scope, DATA_FILE_GLOB)),
        )

    def append(self, rows: DataFrame, shard: Column) -> None:
        """Add ``rows`` to an appendable table as ``shard``. Writing the same shard again overwrites it."""
        self._write(self._arranged(rows.withColumn(SHARD, shard)), "overwrite")

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows`` by key, rewriting the affected partitions."""
        rows = rows.select(*self.spec.schema.names)
        merged_df = joins.upsert(
            self._neighbours(rows), self._checked(rows), self.spec.key
        )
        self._write(self._arranged(self._laid_out(merged_df)), "overwrite")

    def insert_missing(self, rows: DataFrame) -> None:
        """Append the rows whose key is not yet in the table, leaving existing files unchanged."""
        # Avoid an anti-join: Spark would push it below the key validation, which must see every input row.
        existing_keys_df = self._neighbours(rows).select(
            *self.spec.key, F.lit(True).alias("_known")
        )
        new_df = (
            self._checked(rows)
            .join(existing_keys_df, list(self.spec.key), "left")
            .filter(F.col("_known").isNull())
        )
        self._write(self._arranged(self._laid_out(new_df)), "append")

    def discard(self, match: Match, **scope: Collection) -> None:
        """Delete the rows in scope selected by ``match``, rewriting only the affected partitions."""
        if not self.folders(**scope):
            return
        affected_partitions = get_partition_values(
            match(self._scan(scope), "left_semi"), F.expr(self._folder_sql())
        )

        def list_affected_files() -> set[str]:
            return {
                path
                for path in self._find(scope, DATA_FILE_GLOB)
                if path.rpartition("/")[0] in affected_partitions
            }

        if affected_partitions:
            self._swap(
                match(self._open(affected_partitions), "left_anti"), list_affected_files
            )

    def compact(self) -> None:
        """Compact small files left by incremental writes. A no-op here, as plain partitions are written in full."""

    def register(self) -> None:
        """Register the table and its current partitions in the Spark SQL catalog as ``<layer>.<name>``."""
        table_name = f"{self.spec.layer}.{self.spec.name}"
        view_source = self._view(f"{table_name}_files")
        base_table = f"{table_name}_files" if view_source else table_name
        location = (
            files.qualify_path(self.spark, self.path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.spec.layer} LOCATION '{location.rpartition('/')[0]}'"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {base_table} ({self._stored_schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(self._partition_by)}) LOCATION '{location}'"
        )
        self.spark.catalog.recoverPartitions(base_table)
        if view_source:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {table_name} AS SELECT {', '.join(self.spec.schema.names)} FROM {view_source}"
            )

    def _levels(self) -> StructType:
        """Return the partition schema, outermost column first."""
        schema = StructType([self.spec.schema[name] for name in self.spec.partition_by])
        return (
            columns(schema, shard=STRING)
            if self.spec.appendable or not schema.fields
            else schema
        )

    def _view(self, base_table: str) -> str | None:
        """Return the FROM clause of the view over ``base_table``, or ``None`` if no view is needed."""
        return None

    def _checked(self, rows: DataFrame) -> DataFrame:
        """Add a lazy check that fails the write on a null or duplicate key, if the table enforces its key."""
        key_columns = self.spec.key
        if not self.spec.enforced:
            return rows
        violation = F.when(~all_not_null(*key_columns), "null").when(
            F.col("_holder") > 1, "repeated"
        )
        key_json = F.to_json(F.struct(*key_columns), {"ignoreNullFields": "false"})
        error_expr = F.raise_error(
            F.concat(F.lit("refuses a "), violation, F.lit(" key: "), key_json)
        )
        ranked_df = top_per_key(rows, key_columns, key_columns, 2, "_holder")
        return ranked_df.filter(
            F.when(violation.isNull(), True).otherwise(error_expr)
        ).drop("_holder")

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns that are not part of the table's logical schema."""
        return rows.withColumn(SHARD, F.lit(MAIN_SHARD))

    def _arranged(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(*self._stored_schema.names)
        if self.spec.files is WriteDistribution.ONE_PER_PARTITION:
            return rows.repartition(
                self.spark.sparkContext.defaultParallelism, *self._partition_by
            )
        return (
            rows.hint("rebalance", *self._partition_by)
            if self.spec.files is WriteDistribution.REBALANCED
            else rows
        )

    def _neighbours(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows in the top-level partitions affected by ``rows``."""
        return self.read(
            **{
                column: get_partition_values(rows, column)
                for column in self.spec.partition_by[:1]
            }
        )

    def _folder_sql(self) -> str:
        segments = (
            f"'{name}=' || coalesce(string({name}), '{_NULL_PARTITION}')"
            for name in self._partition_by
        )
        return " || '/' || ".join(segments)

    def _find(
        self, scope: PartitionFilter, suffix: str = "", depth: int | None = None
    ) -> list[str]:
        """List the partition directories in scope down to ``depth`` levels, or their contents matching ``suffix``."""
        if unknown_columns := set(scope) - set(self._partition_by):
            raise ValueError(
                f"{self.spec.label} is not partitioned by {sorted(unknown_columns)}"
            )
        if any(not values for values in scope.values()):
            return []
        value_globs = {
            column: "{"
            + ",".join(
                _NULL_PARTITION if value is None else str(value) for value in values
            )
            + "}"
            for column, values in scope.items()
        }
        pattern = "/".join(
            f"{column}={value_globs.get(column, '*')}"
            for column in self._partition_by[:depth]
        )
        return files.find(self.spark, self.path, pattern + suffix)

    def _value_in(self, path: str, column: str) -> str:
        return path.split("/")[self._partition_by.index(column)].partition("=")[2]

    def _dates_in(self, paths: Iterable[str], column: str) -> set[date | None]:
        partition_values = {self._value_in(path, column) for path in paths}
        return {
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in partition_values
        }

    def _scan(self, scope: PartitionFilter) -> DataFrame:
        partitions = self._find(scope)
        return self._open([""] if partitions and not scope else partitions)

    def _open(self, partitions: Collection[str]) -> DataFrame:
        if not partitions:
            return create_small_df(self.spark, [], self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*(f"{self.path}/{partition}" for partition in partitions))

    def _swap(self, rows: DataFrame, list_files: Callable[[], set[str]]) -> None:
        """Overwrite with ``rows``, then truncate listed partitions that received no rows and so kept stale files."""
        old_files = list_files()
        self._write(self._arranged(rows), "overwrite")
        if old_files:
            self._empty({path.rpartition("/")[0] for path in old_files & list_files()})

    def _write(self, rows: DataFrame, mode: str) -> None:
        try:
            rows.write.mode(mode).options(**_WRITE_OPTIONS).partitionBy(
                *self._partition_by
            ).parquet(self.path)
        except Exception as exc:
            if violation := re.search(_KEY_VIOLATION_PATTERN, str(exc)):
                raise KeyViolation(f"{self.spec.label} {violation[0]}") from None
            raise

    def _empty(self, partitions: Iterable[str]) -> None:
        empty_partitions(
            self.spark, (f"{self.path}/{partition}" for partition in partitions)
        )
