"""Warehouse table definitions: schemas, keys and storage layouts."""

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
PRICE = DecimalType(12, 2)
SMALLINT = ShortType()
STRING = StringType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by the named columns."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in types.items()),
        ]
    )


class WriteDistribution(Enum):
    """How rows are distributed across tasks before a write."""

    AS_THEY_COME = auto()  # no shuffle, since each task writes to few partitions
    REBALANCED = auto()  # cluster rows by partition and split large partitions
    ONE_PER_PARTITION = auto()  # for partitions whose size does not grow with traffic


class StorageLayout(Enum):
    """The directory layout of a table's data."""

    PLAIN = auto()  # one directory per partition
    COMMITTED = auto()  # like PLAIN, but updated in multi-table transactions
    UPSERTED = (
        auto()
    )  # one directory per write; the latest record for each key takes precedence
    DATED = (
        auto()
    )  # per batch, one directory for each high-volume date and one for all other dates
    LOG = auto()  # one directory per micro-batch, until compaction


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The definition of a table stored as Parquet in ``<warehouse>/<layer>/<name>``.

    If ``enforced`` is set, writes with null or duplicate ``key`` values are rejected. An upserted table
    is split into shards: one for each group of ``shard_by`` values listed in ``own_shards``, and
    a main shard for all other rows. The partitions of an ``appendable`` table are also sharded, so
    that a stream can append to a partition without rewriting it.
    """

    layer: str
    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    shard_by: str | None = None
    own_shards: tuple[tuple[str, ...], ...] = ()
    appendable: bool = False
    files: WriteDistribution = WriteDistribution.AS_THEY_COME
    layout: StorageLayout = StorageLayout.PLAIN
    enforced: bool = False

    @property
    def label(self) -> str:
        """The name used in reports, such as ``raw_events`` or ``dim_item``."""
        return self.name if self.layer == "dm" else f"{self.layer}_{self.name}"


BATCH_PARTITION_COLUMNS = ("ingestion_date",)

RAW_EVENTS = TableSpec(
    "raw",
    "events",
    columns(
        timestamp=BIGINT,
        visitorid=STRING,
        event=STRING,
        itemid=BIGINT,
        transactionid=STRING,
        ingestion_date=DATE,
    ),
    partition_by=BATCH_PARTITION_COLUMNS,
    appendable=True,
    layout=StorageLayout.COMMITTED,
)
RAW_ITEM_PROPERTIES = TableSpec(
    "raw",
    "item_properties",
    columns(
        timestamp=BIGINT,
        itemid=BIGINT,
        property=STRING,
        value=STRING,
        ingestion_date=DATE,
    ),
    partition_by=BATCH_PARTITION_COLUMNS,
    appendable=True,
    layout=StorageLayout.COMMITTED,
)
RAW_CATEGORY_TREE = TableSpec(
    "raw",
    "category_tree",
    columns(categoryid=BIGINT, parentid=BIGINT, ingestion_date=DATE),
    partition_by=BATCH_PARTITION_COLUMNS,
    layout=StorageLayout.COMMITTED,
)
INGESTION_STATE = TableSpec(
    "raw",
    "ingestion_state",
    columns(file_name=STRING, last_row=BIGINT, completed=BOOLEAN, updated_at=TIMESTAMP),
    key=("file_name",),
    layout=StorageLayout.COMMITTED,
)

STG_EVENTS = TableSpec(
    "stg",
    "events",
    columns(
        event_id=STRING,
        visitor_id=STRING,
        event_type=STRING,
        item_id=BIGINT,
        transaction_id=STRING,
        event_ts=TIMESTAMP_NTZ,
        event_date=DATE,
        ingestion_date=DATE,
        event_ms=BIGINT,
    ),
    key=("event_id",),
    partition_by=("ingestion_date", "event_date"),
    layout=StorageLayout.DATED,
)
# Sharded by property, so that building the item dimension only scans the category rows.
STG_ITEM_PROPERTIES = TableSpec(
    "stg",
    "item_properties",
    columns(
        item_id=BIGINT,
        property=STRING,
        value=STRING,
        property_ts=TIMESTAMP_NTZ,
        source_timestamp=BIGINT,
        ingestion_date=DATE,
    ),
    key=("item_id", "property"),
    shard_by="property",
    own_shards=(("categoryid",), ("price", "available")),
    layout=StorageLayout.UPSERTED,
    enforced=True,
)
STG_CATEGORY_TREE = TableSpec(
    "stg",
    "category_tree",
    columns(category_id=BIGINT, parent_id=BIGINT, ingestion_date=DATE),
    key=("category_id",),
    enforced=True,
)

DIM_DATE = TableSpec(
    "dm",
    "dim_date",
    columns(
        date_key=DATE,
        year=SMALLINT,
        quarter=SMALLINT,
        month=SMALLINT,
        month_name=STRING,
        week_of_year=SMALLINT,
        day_of_month=SMALLINT,
        day_name=STRING,
    ),
    key=("date_key",),
    enforced=True,
)
DIM_ITEM = TableSpec(
    "dm",
    "dim_item",
    columns(
        item_id=BIGINT,
        category_id=BIGINT,
        parent_category_id=BIGINT,
        updated_at=TIMESTAMP_NTZ,
    ),
    key=("item_id",),
    layout=StorageLayout.UPSERTED,
    enforced=True,
)
FACT_DAILY_EVENTS = TableSpec(
    "dm",
    "fact_daily_events",
    columns(
        date_key=DATE,
        event_type=STRING,
        total_events=BIGINT,
        unique_visitors=BIGINT,
        unique_items=BIGINT,
    ),
    key=("date_key", "event_type"),
    partition_by=("date_key",),
    files=WriteDistribution.ONE_PER_PARTITION,
    enforced=True,
)
FACT_ITEM_DAILY = TableSpec(
    "dm",
    "fact_item_daily",
    columns(
        date_key=DATE,
        item_id=BIGINT,
        views=BIGINT,
        add_to_cart=BIGINT,
        transactions=BIGINT,
    ),
    key=("date_key", "item_id"),
    partition_by=("date_key",),
    files=WriteDistribution.REBALANCED,
    enforced=True,
)

DIM_VISITOR = TableSpec(
    "dm",
    "dim_visitor",
    columns(
        visitor_id=STRING,
        first_day=DATE,
        last_day=DATE,
        active_days=BIGINT,
        n_items=BIGINT,
        views=BIGINT,
        add_to_cart=BIGINT,
        transactions=BIGINT,
        n_orders=BIGINT,
        last_purchase_day=DATE,
    ),
    key=("visitor_id",),
    enforced=True,
)
ITEM_CATALOG = TableSpec(
    "dm",
    "item_catalog",
    columns(
        item_id=BIGINT,
        title=STRING,
        brand=STRING,
        category_id=BIGINT,
        price=PRICE,
        available=BOOLEAN,
        n_properties=BIGINT,
    ),
    key=("item_id",),
)
ITEM_PROPERTY_HISTORY = TableSpec(
    "dm",
    "item_property_history",
    columns(
        item_id=BIGINT,
        property=STRING,
        version=BIGINT,
        value=STRING,
        valid_from_ms=BIGINT,
        valid_to_ms=BIGINT,
    ),
    key=("item_id", "property", "version"),
)

LANDED_LINES = TableSpec(
    "landing",
    "lines",
    columns(file_name=STRING, record_no=BIGINT, line=STRING, first_piece=INT),
    partition_by=("file_name", "first_piece"),
)
LANDED_FILES = TableSpec(
    "landing",
    "files",
    columns(
        file_name=STRING,
        header=STRING,
        n_pieces=INT,
        fingerprint=STRING,
        n_lines=BIGINT,
    ),
    key=("file_name",),
)

REJECTED_LINES = TableSpec(
    "quarantine",
    "csv_lines",
    columns(
        file_name=STRING,
        record_no=BIGINT,
        bad_column=STRING,
        line=STRING,
        ingestion_date=DATE,
    ),
    partition_by=("ingestion_date", "file_name"),
)
REJECTED_EVENTS = TableSpec(
    "quarantine",
    "events",
    columns(RAW_EVENTS.schema, reason=STRING),
    partition_by=BATCH_PARTITION_COLUMNS,
)
REJECTED_PROPERTIES = TableSpec(
    "quarantine",
    "item_properties",
    columns(RAW_ITEM_PROPERTIES.schema, reason=STRING),
    partition_by=BATCH_PARTITION_COLUMNS,
)
REJECTED_CATEGORIES = TableSpec(
    "quarantine",
    "category_tree",
    columns(RAW_CATEGORY_TREE.schema, reason=STRING),
    partition_by=BATCH_PARTITION_COLUMNS,
)
REJECTED_CATEGORY_VALUES = TableSpec(
    "quarantine",
    "category_values",
    columns(item_id=BIGINT, value=STRING, ingestion_date=DATE),
    partition_by=BATCH_PARTITION_COLUMNS,
)

LOAD_RANGES = TableSpec(
    "ops",
    "load_ranges",
    columns(
        run_date=DATE,
        file_name=STRING,
        start_row=BIGINT,
        last_row=BIGINT,
        completed=BOOLEAN,
    ),
    key=("run_date", "file_name"),
    layout=StorageLayout.COMMITTED,
)
FULL_LOADS = TableSpec(
    "ops",
    "full_loads",
    columns(table_name=STRING, run_date=DATE, loaded_at=TIMESTAMP),
    key=("table_name", "run_date"),
    partition_by=("table_name", "run_date"),
    layout=StorageLayout.COMMITTED,
)
# Event dates that a batch covered before it was corrected. They are recomputed whenever the batch is reprocessed.
STALE_EVENT_DATES = TableSpec(
    "ops",
    "vacated_days",
    columns(ingestion_date=DATE, event_date=DATE),
    partition_by=BATCH_PARTITION_COLUMNS,
)
AUDIT_FINDINGS = TableSpec(
    "ops",
    "audit_findings",
    columns(table_name=STRING, finding=STRING, n_rows=BIGINT, row=STRING),
    partition_by=("table_name",),
)
RUNS = TableSpec(
    "ops",
    "runs",
    columns(run_date=DATE, mode=STRING, status=STRING, updated_at=TIMESTAMP),
    key=("run_date",),
    partition_by=("run_date",),
)
CHECK_RESULTS = TableSpec(
    "ops",
    "check_results",
    columns(
        ingestion_date=DATE,
        check_name=STRING,
        observed=BIGINT,
        expected=BIGINT,
        passed=BOOLEAN,
    ),
    key=("ingestion_date", "check_name"),
    partition_by=BATCH_PARTITION_COLUMNS,
)
TABLE_SIZES = TableSpec(
    "ops",
    "table_sizes",
    columns(ingestion_date=DATE, table_name=STRING, n_rows=BIGINT),
    key=("ingestion_date", "table_name"),
    partition_by=BATCH_PARTITION_COLUMNS,
)

RAW_TABLES = (RAW_EVENTS, RAW_ITEM_PROPERTIES, RAW_CATEGORY_TREE)
STAGING_TABLES = (STG_EVENTS, STG_ITEM_PROPERTIES, STG_CATEGORY_TREE)
MART_TABLES = (DIM_DATE, DIM_ITEM, FACT_DAILY_EVENTS, FACT_ITEM_DAILY)
# Loads do not update these tables. Each is rebuilt by its own report query.
REPORT_TABLES = (DIM_VISITOR, ITEM_CATALOG, ITEM_PROPERTY_HISTORY)
QUARANTINE_TABLES = (
    REJECTED_LINES,
    REJECTED_EVENTS,
    REJECTED_PROPERTIES,
    REJECTED_CATEGORIES,
    REJECTED_CATEGORY_VALUES,
)
METADATA_TABLES = (
    INGESTION_STATE,
    LANDED_LINES,
    LANDED_FILES,
    LOAD_RANGES,
    FULL_LOADS,
    STALE_EVENT_DATES,
    RUNS,
    CHECK_RESULTS,
    TABLE_SIZES,
    AUDIT_FINDINGS,
)
ALL_TABLES = (
    *RAW_TABLES,
    *STAGING_TABLES,
    *MART_TABLES,
    *REPORT_TABLES,
    *QUARANTINE_TABLES,
    *METADATA_TABLES,
)
