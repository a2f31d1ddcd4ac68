"""Queries that exercise warehouse maintenance: data erasure, batch rollback, audits and expected write failures."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.errors import KeyViolation
from funnelmart.functions.shop import funnel_sums
from funnelmart.functions.times import epoch_ms_to_date
from funnelmart.functions.values import all_not_null
from funnelmart.jobs import audit, corrections, ingest, maintenance, runs, transform
from funnelmart.operators.joins import union_all, union_with_label
from funnelmart.operators.ranking import first_per_key
from funnelmart.plans import checks, marts, staging
from funnelmart.queries.loading import CORRECTED_EVENTS_SUBQUERY
from funnelmart.queries.shared_sql import (
    DELIVERY_CTES,
    SHOP_CTES,
    event_ctes,
    item_ctes,
)
from funnelmart.queries.shop import DELIVERY_DATE, Shop
from funnelmart.runtime import (
    materialize,
    get_partition_values,
    run_concurrently,
    create_small_df,
)
from funnelmart.schemas import (
    DIM_DATE,
    DIM_ITEM,
    FACT_DAILY_EVENTS,
    FACT_ITEM_DAILY,
    INGESTION_STATE,
    RAW_EVENTS,
    RAW_ITEM_PROPERTIES,
    RAW_TABLES,
    REJECTED_EVENTS,
    STG_CATEGORY_TREE,
    STG_EVENTS,
    STG_ITEM_PROPERTIES,
    TableSpec,
)
from funnelmart.sources.tables import Table
from funnelmart.sources.transaction import Transaction
from funnelmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_RAW_EVENT_DATE_EXPR = "make_timestamp(timestamp // 1000 * 1000000)::DATE"
ERASE_VISITORS_SQL = f"""
WITH remaining AS (FROM raw_events ANTI JOIN erasure_requests USING (visitorid)), {event_ctes("remaining")},
tallies AS (
    SELECT {_RAW_EVENT_DATE_EXPR} AS date_key, 1 AS was FROM raw_events
    UNION ALL BY NAME SELECT date_key, 1 AS raw FROM event_rows
    UNION ALL BY NAME SELECT date_key, 1 AS stg FROM staged
    UNION ALL BY NAME SELECT date_key, 1 AS items FROM item_days
    UNION ALL BY NAME SELECT date_key, total_events AS n, if(event_type = 'view', unique_visitors, 0) AS seen
                      FROM type_days)
SELECT date_key, count(was) - count(raw) AS erased_rows, count(raw) AS raw_rows, count(stg) AS staged_rows,
       count(raw) - coalesce(sum(n), 0)::BIGINT AS quarantined_rows, count(items) AS item_rows,
       coalesce(sum(n), 0)::BIGINT AS total_events, coalesce(sum(seen), 0)::BIGINT AS viewers
FROM tallies GROUP BY date_key"""


def erase_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the erasure requests and return daily counts of deleted raw rows and of the remaining event data."""
    shop = Shop(spark, folder)
    warehouse = shop.warehouse(RAW_EVENTS)
    transform.apply_event_batches(warehouse, warehouse[RAW_EVENTS].batches())

    def count_rows_by_date(spec: TableSpec, count_name: str) -> DataFrame:
        date_cols = {
            STG_EVENTS: F.col("event_date"),
            FACT_ITEM_DAILY: F.col("date_key"),
        }
        date_col = date_cols.get(spec, epoch_ms_to_date("timestamp"))
        return (
            warehouse[spec]
            .read()
            .groupBy(date_col.alias("date_key"))
            .agg(F.count("*").alias(count_name))
        )

    initial_counts_df = materialize(
        count_rows_by_date(RAW_EVENTS, "erased_rows"), "raw-days"
    )
    maintenance.erase_visitors(warehouse, shop.table("erasure_requests"))

    viewers = F.when(F.col("event_type") == "view", F.col("unique_visitors")).alias(
        "viewers"
    )
    counts_df = union_all(
        [
            initial_counts_df,
            count_rows_by_date(RAW_EVENTS, "raw_rows").withColumn(
                "erased_rows", -F.col("raw_rows")
            ),
            count_rows_by_date(STG_EVENTS, "staged_rows"),
            count_rows_by_date(REJECTED_EVENTS, "quarantined_rows"),
            count_rows_by_date(FACT_ITEM_DAILY, "item_rows"),
            warehouse[FACT_DAILY_EVENTS]
            .read()
            .select("date_key", "total_events", viewers),
        ]
    )
    return (
        counts_df.groupBy("date_key")
        .agg(*(F.sum(name).alias(name) for name in counts_df.columns[1:]))
        .fillna(0)
    )


RETRACT_BATCH_SQL = f"""
WITH retracted AS (
    SELECT min(ingestion_date) AS ingestion_date
    FROM (SELECT ingestion_date FROM raw_events UNION SELECT ingestion_date FROM raw_item_properties
          ORDER BY 1 DESC LIMIT 2)),
{event_ctes("(FROM raw_events ANTI JOIN retracted USING (ingestion_date))")},
{item_ctes("(FROM raw_item_properties ANTI JOIN retracted USING (ingestion_date))")},
held AS (SELECT item_id, ingestion_date FROM current_values UNION ALL BY NAME FROM item_days)
SELECT item_id, count(ingestion_date) AS n_properties, count(date_key) AS active_days,
       coalesce(sum(views), 0)::BIGINT AS views, coalesce(sum(add_to_cart), 0)::BIGINT AS add_to_cart,
       coalesce(sum(transactions), 0)::BIGINT AS transactions, max(ingestion_date) AS last_property_batch,
       category_id, parent_category_id, updated_at
FROM held LEFT JOIN items USING (item_id) GROUP BY ALL"""


def retract_batch(
    spark: SparkSession, folder: str, batch: date | None = None
) -> DataFrame:
    """Roll back ``batch`` (by default the second-to-last) and summarize the remaining data for each item."""
    warehouse = Shop(spark, folder).warehouse(*RAW_TABLES)
    if batches := runs.list_raw_batches(warehouse):
        transform.apply_batches(warehouse, batches)
        corrections.retract_batch(warehouse, batch or batches[-2:][0])
    remaining_df = union_all(
        [warehouse[STG_ITEM_PROPERTIES].read(), warehouse[FACT_ITEM_DAILY].read()]
    )
    totals_df = remaining_df.groupBy("item_id").agg(
        F.count("property").alias("n_properties"),
        F.count("date_key").alias("active_days"),
        *funnel_sums(),
        F.max("ingestion_date").alias("last_property_batch"),
    )
    return totals_df.fillna(0).join(warehouse[DIM_ITEM].read(), "item_id", "left")


_AUDITED_TABLES = {
    "stg_events": "staged",
    "stg_item_properties": "current_values",
    "stg_category_tree": "tree",
    "dim_date": "(SELECT DISTINCT date_key FROM counted)",
    "dim_item": "items",
    "fact_daily_events": "type_days",
    "fact_item_daily": "item_days",
}
_AUDITED_ROWS_AS_JSON = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, to_json(r)::VARCHAR AS content FROM {relation} r"
    for name, relation in _AUDITED_TABLES.items()
)
_STAGED_PROPERTIES_SUBQUERY = (
    "(FROM raw_item_properties QUALIFY ingestion_date < max(ingestion_date) OVER ())"
)
WAREHOUSE_AUDIT_SQL = f"""
WITH found AS (WITH {event_ctes()}, {item_ctes(_STAGED_PROPERTIES_SUBQUERY)} {_AUDITED_ROWS_AS_JSON}),
wanted AS (WITH {event_ctes(CORRECTED_EVENTS_SUBQUERY)}, {item_ctes()} {_AUDITED_ROWS_AS_JSON}),
paired AS (SELECT table_name, found.content AS s, wanted.content AS e
           FROM found FULL JOIN wanted USING (table_name, content))
SELECT table_name, count(s) AS stored_rows, count(e) AS expected_rows, count(e) FILTER (s IS NULL) AS missing_rows,
       count(s) FILTER (e IS NULL) AS surplus_rows, missing_rows + surplus_rows = 0 AS passed
FROM (SELECT unnest({list(_AUDITED_TABLES)}) AS table_name) LEFT JOIN paired USING (table_name) GROUP BY table_name"""


def warehouse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit a warehouse in which the latest property batch and the resent events have not been staged."""
    shop = Shop(spark, folder)
    warehouse = shop.warehouse(*RAW_TABLES)
    run_concurrently(
        spark,
        partial(
            transform.apply_event_batches, warehouse, warehouse[RAW_EVENTS].batches()
        ),
        partial(
            transform.apply_item_batches,
            warehouse,
            warehouse[RAW_ITEM_PROPERTIES].batches()[:-1],
        ),
    )
    ingest.replace_batches(warehouse[RAW_EVENTS], shop.table("resent_events"))
    return audit.audit(warehouse)


class _InjectedStorageError(OSError):
    """A simulated storage failure, used for fault injection."""


class _FaultyTransaction(Transaction):
    """A transaction that raises when writing the ``failing`` table, or otherwise on commit."""

    failing: TableSpec

    def replace(self, spec: TableSpec, *args) -> DataFrame:
        if spec is self.failing:
            raise _InjectedStorageError(f"{spec.label} cannot be written")
        return super().replace(spec, *args)

    def commit(self) -> None:
        raise _InjectedStorageError("the commit record cannot be written")


class _FaultyWarehouse(Warehouse):
    def __init__(self, warehouse: Warehouse, failing_spec: TableSpec):
        super().__init__(warehouse.spark, warehouse.root)
        self._failing = failing_spec

    def transaction(self) -> Transaction:
        transaction = _FaultyTransaction(self.spark, self.root)
        transaction.failing = self._failing
        return transaction


def _snapshot_raw_layer(warehouse: Warehouse, attempt: int) -> DataFrame:
    """Snapshot the current row count of each raw batch and the saved ingestion offsets."""
    entry = F.col("ingestion_date").cast("string").alias("entry")
    counts_by_table = {
        spec.label: warehouse[spec].read().groupBy(entry).count() for spec in RAW_TABLES
    }
    offsets_df = (
        warehouse[INGESTION_STATE]
        .read()
        .drop("updated_at")
        .toDF("entry", "count", "completed")
    )
    snapshot_df = union_with_label(
        counts_by_table | {INGESTION_STATE.name: offsets_df}, "table_name"
    ).withColumnRenamed("count", "n_rows")
    return materialize(
        snapshot_df.select(F.lit(attempt).alias("attempt"), "*"), "raw-layer"
    )


LOAD_ALL_OR_NOTHING_SQL = f"""
WITH {DELIVERY_CTES},
batches AS (
    SELECT table_name, ingestion_date::VARCHAR AS entry, count(*) AS n_rows, NULL::BOOLEAN AS completed
    FROM ({" UNION ALL ".join(f"SELECT '{t.label}' AS table_name, ingestion_date FROM {t.label}" for t in RAW_TABLES)})
    GROUP BY ALL),
chunks AS (
    SELECT if(file_name = 'events', 'raw_events', 'raw_item_properties') AS table_name, '2016-03-01' AS entry,
           count(*) - count(bad_column) AS n_rows, NULL::BOOLEAN
    FROM records WHERE file_name <> 'category_tree' AND record_no <= 150000 GROUP BY 1)
SELECT unnest([1, 2]) AS attempt, *
FROM (FROM batches UNION ALL SELECT 'ingestion_state', file_name, last_row, completed FROM ingestion_state)
UNION ALL SELECT 3, * FROM batches ANTI JOIN chunks USING (table_name, entry)
UNION ALL SELECT 3, * FROM chunks WHERE n_rows > 0
UNION ALL SELECT 3, 'ingestion_state', file_name, least(n_lines, 150000), n_lines <= 150000 FROM file_lengths"""


def load_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the raw layer after each of three load attempts to show that loads are atomic.

    A full load fails on its last table, an incremental load with reset fails when saving its offsets,
    and the incremental load is then retried successfully.
    """
    shop = Shop(spark, folder)
    warehouse = shop.warehouse(*RAW_TABLES, INGESTION_STATE)
    delivery = shop.unpack_delivery()
    full_load = partial(
        ingest.load_full, folder=delivery, batch=DELIVERY_DATE, rules=shop.rules
    )
    incremental_load = partial(
        ingest.load_next_chunk,
        folder=delivery,
        batch=DELIVERY_DATE,
        reset=True,
        rules=shop.rules,
    )
    snapshots = []
    for attempt, (load, failing_spec) in enumerate(
        [
            (full_load, RAW_TABLES[-1]),
            (incremental_load, INGESTION_STATE),
            (incremental_load, None),
        ],
        1,
    ):
        try:
            load(
                _FaultyWarehouse(warehouse, failing_spec) if failing_spec else warehouse
            )
        except _InjectedStorageError as exc:
            log.warning("attempt %d failed: %s", attempt, exc)
        snapshots.append(_snapshot_raw_layer(warehouse, attempt))
    return union_all(snapshots)


_ATTEMPTS_SCHEMA = (
    "table_name STRING, ingestion_date DATE, attempt INT, offered_rows BIGINT, null_key_rows BIGINT, "
    "duplicate_keys BIGINT, accepted BOOLEAN, stored_rows BIGINT"
)


def _try_write(table: Table, rows: DataFrame) -> bool:
    try:
        (table.insert_missing if table.spec is DIM_DATE else table.upsert)(rows)
    except KeyViolation as exc:
        log.info("%s", exc)
        return False
    return True


def _attempt_batch_writes(
    table: Table, dfs_by_batch: dict[date, DataFrame]
) -> list[tuple]:
    """Try to write each batch as is. If it is rejected, drop null keys, deduplicate by key and retry."""
    key, attempts = table.spec.key, []
    for batch, batch_df in sorted(dfs_by_batch.items()):
        for attempt, candidate_df in enumerate(
            [
                batch_df,
                first_per_key(
                    batch_df.filter(all_not_null(*key)), key, batch_df.columns
                ),
            ],
            1,
        ):
            steps = checks.check_primary_key(candidate_df, key).head, partial(
                _try_write, table, candidate_df
            )
            key_stats, accepted = run_concurrently(table.spark, *steps)
            attempts.append(
                (
                    table.spec.label,
                    batch,
                    attempt,
                    *key_stats[:3],
                    accepted,
                    table.read().count(),
                )
            )
            if accepted:
                break
    return attempts


ENFORCE_KEYS_ON_WRITE_SQL = f"""
WITH {SHOP_CTES},
offered AS (
    SELECT 'stg_item_properties' AS table_name, ingestion_date, itemid || ' ' || property AS k FROM raw_item_properties
    UNION ALL SELECT 'stg_category_tree', ingestion_date, categoryid::VARCHAR FROM raw_category_tree
    UNION ALL SELECT DISTINCT 'dim_date', ingestion_date, date_key::VARCHAR FROM event_rows),
keyed AS (SELECT *, count(*) AS n, ingestion_date = min(ingestion_date) OVER (PARTITION BY table_name, k) AS is_new
          FROM offered GROUP BY table_name, ingestion_date, k),
writes AS (
    SELECT table_name, ingestion_date, sum(n)::BIGINT AS n_rows, count(k) AS n_keys, count(k) FILTER (is_new) AS n_new,
           coalesce(sum(n) FILTER (k IS NULL), 0)::BIGINT AS n_null, count(k) FILTER (n > 1) AS n_twice,
           n_null + n_twice = 0 AS sound,
           (sum(n_new) OVER (PARTITION BY table_name ORDER BY ingestion_date))::BIGINT AS n_after
    FROM keyed GROUP BY table_name, ingestion_date)
SELECT table_name, ingestion_date, 1 AS attempt, n_rows AS offered_rows, n_null AS null_key_rows,
       n_twice AS duplicate_keys, sound AS accepted, n_after - if(sound, 0, n_new) AS stored_rows
FROM writes
UNION ALL SELECT table_name, ingestion_date, 2, n_keys, 0, 0, true, n_after FROM writes WHERE NOT sound"""


def enforce_keys_on_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write uncleaned batches to three tables with primary keys and report each attempt's outcome and row counts."""
    shop = Shop(spark, folder)
    warehouse = shop.warehouse()
    sources = {
        STG_ITEM_PROPERTIES: (shop.raw_item_properties, staging.as_staged_properties),
        STG_CATEGORY_TREE: (
            shop.raw_category_tree,
            lambda rows: rows.toDF(*STG_CATEGORY_TREE.schema.names),
        ),
        DIM_DATE: (
            shop.event_rows.withColumnRenamed("event_date", "date_key"),
            marts.dim_date,
        ),
    }

    def write_batches(spec: TableSpec) -> list[tuple]:
        raw_df, to_target_schema = sources[spec]
        batches = get_partition_values(raw_df, "ingestion_date")
        return _attempt_batch_writes(
            warehouse[spec],
            {
                batch: to_target_schema(raw_df.filter(raw_df.ingestion_date == batch))
                for batch in batches
            },
        )

    results = run_concurrently(
        spark, *(partial(write_batches, spec) for spec in sources)
    )
    return create_small_df(
        spark,
        [attempt for attempts in results for attempt in attempts],
        _ATTEMPTS_SCHEMA,
    )
