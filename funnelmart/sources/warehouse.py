"""A warehouse of Parquet tables under a single root directory."""

from collections.abc import Collection

from pyspark.sql import SparkSession

from funnelmart.schemas import ALL_TABLES, StorageLayout, TableSpec
from funnelmart.sources import files
from funnelmart.sources.layouts import DatedTable, LogTable, UpsertTable
from funnelmart.sources.tables import Table
from funnelmart.sources.transaction import (
    TransactionalTable,
    Transaction,
    complete_commits,
)

_TABLE_TYPES = {
    StorageLayout.PLAIN: Table,
    StorageLayout.COMMITTED: TransactionalTable,
    StorageLayout.UPSERTED: UpsertTable,
    StorageLayout.DATED: DatedTable,
    StorageLayout.LOG: LogTable,
}


class Warehouse:
    """The tables under a root directory, accessed by spec, e.g. ``warehouse[DIM_ITEM]``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def __getitem__(self, spec: TableSpec) -> Table:
        return _TABLE_TYPES[spec.layout](self.spark, self.root, spec)

    def exists(self) -> bool:
        """Return whether the root directory contains any of the ``raw``, ``stg`` or ``dm`` layers."""
        return bool(files.find(self.spark, self.root, "{raw,stg,dm}"))

    def recover(self) -> "Warehouse":
        """Complete any load that was interrupted after its commit. Jobs call this before writing."""
        complete_commits(self.spark, self.root)
        return self

    def transaction(self) -> Transaction:
        """Start an atomic multi-table transaction."""
        return Transaction(self.spark, self.root)

    def create_tables(self, specs: Collection[TableSpec] = ALL_TABLES) -> "Warehouse":
        """Create any missing layer and table directories."""
        existing_tables = set(files.find(self.spark, self.root, "*/*"))
        for spec in specs:
            if f"{spec.layer}/{spec.name}" not in existing_tables:
                files.make_folder(self.spark, self[spec].path)
        return self

    def register(self, specs: Collection[TableSpec] = ALL_TABLES) -> None:
        """Register the tables in the Spark SQL catalog under names such as ``dm.fact_daily_events``."""
        self.create_tables(specs)
        for spec in specs:
            self[spec].register()
