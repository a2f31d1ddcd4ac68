"""Queries that ingest a CSV delivery into the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.functions.values import any_of
from funnelmart.jobs import ingest
from funnelmart.operators.joins import union_all, union_with_label
from funnelmart.queries.shared_sql import DELIVERY_CTES
from funnelmart.queries.shop import DELIVERY_DATE, Shop
from funnelmart.schemas import (
    INGESTION_STATE,
    LANDED_LINES,
    LOAD_RANGES,
    RAW_CATEGORY_TREE,
    RAW_EVENTS,
    RAW_ITEM_PROPERTIES,
    RAW_TABLES,
    REJECTED_LINES,
)
from funnelmart.sources.delivery import (
    EVENTS,
    INCREMENTAL_SOURCES,
    PROPERTIES,
    open_delivery,
)

SCAN_EVENTS_CSV_SQL = (
    f"WITH {DELIVERY_CTES} SELECT * EXCLUDE ingestion_date FROM delivered_events"
)


def scan_events_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid records from the events file, casting columns by header name."""
    shop = Shop(spark, folder)
    valid_records = ingest.validate_files(
        shop.warehouse(),
        shop.unpack_delivery([EVENTS]),
        DELIVERY_DATE,
        [EVENTS],
        shop.rules,
    )
    return valid_records[RAW_EVENTS].select(*EVENTS.fields)


SCAN_SOURCES_SQL = f"""
WITH {DELIVERY_CTES} SELECT file_name, timestamp, itemid, property, value, ingestion_date FROM delivered_properties"""


def scan_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid records from both property files as one batch, parsing each file with its own header."""
    shop = Shop(spark, folder)
    valid_records = ingest.validate_files(
        shop.warehouse(),
        shop.unpack_delivery(PROPERTIES),
        DELIVERY_DATE,
        PROPERTIES,
        shop.rules,
    )
    return valid_records[RAW_ITEM_PROPERTIES].select(
        "file_name", *RAW_ITEM_PROPERTIES.schema.names
    )


CSV_REJECTS_SQL = f"WITH {DELIVERY_CTES} SELECT file_name, record_no, bad_column, line FROM records WHERE bad_column NOTNULL"


def csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return records that would fail a strict load, with their file name, record number and invalid column."""
    shop = Shop(spark, folder)
    warehouse = shop.warehouse()
    ingest.validate_files(
        warehouse, shop.unpack_delivery(), DELIVERY_DATE, rules=shop.rules
    )
    return warehouse[REJECTED_LINES].read().drop("ingestion_date")


LOAD_FULL_SQL = f"""
WITH {DELIVERY_CTES},
loaded AS (
    SELECT 'raw_events' AS table_name, ingestion_date, itemid AS id FROM delivered_events
    UNION ALL SELECT 'raw_item_properties', ingestion_date, itemid FROM delivered_properties),
earlier AS (
    SELECT 'raw_events' AS table_name, ingestion_date, itemid AS id FROM raw_events
    UNION ALL SELECT 'raw_item_properties', ingestion_date, itemid FROM raw_item_properties
    UNION ALL SELECT 'raw_category_tree', ingestion_date, categoryid FROM raw_category_tree)
SELECT table_name, ingestion_date, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM (FROM loaded UNION ALL FROM earlier ANTI JOIN loaded USING (table_name)) GROUP BY ALL"""


def load_full(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full reload, skipping the static file, and count rows and distinct IDs per raw table and batch."""
    shop = Shop(spark, folder)
    warehouse = shop.warehouse(*RAW_TABLES)
    delivery = shop.unpack_delivery(INCREMENTAL_SOURCES)
    ingest.load_full(
        warehouse, delivery, DELIVERY_DATE, skip_static=True, rules=shop.rules
    )
    id_columns = {
        RAW_EVENTS: "itemid",
        RAW_ITEM_PROPERTIES: "itemid",
        RAW_CATEGORY_TREE: "categoryid",
    }
    raw_tables = {
        spec.label: warehouse[spec].read().withColumnRenamed(name, "id")
        for spec, name in id_columns.items()
    }
    return (
        union_with_label(raw_tables, "table_name")
        .groupBy("table_name", "ingestion_date")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_ids"))
    )


INGEST_CHUNK_SQL = f"""
WITH {DELIVERY_CTES}
SELECT file_name, record_no, ceil(record_no / 150000)::BIGINT AS chunk_number, record_no = n_lines AS at_end, line
FROM numbered_lines JOIN file_lengths USING (file_name)"""


def ingest_chunk(spark: SparkSession, folder: str) -> DataFrame:
    """Land the incremental files and return each line with its record number and daily chunk number."""
    shop = Shop(spark, folder)
    warehouse = shop.warehouse()
    delivery = shop.unpack_delivery(INCREMENTAL_SOURCES)
    record_counts = ingest.land_files(
        warehouse,
        open_delivery(spark, delivery, INCREMENTAL_SOURCES, shop.rules.multiline),
    )
    eof_conditions = (
        (F.col("file_name") == name) & (F.col("record_no") == count)
        for name, count in record_counts.items()
    )
    at_end = any_of(eof_conditions).alias("at_end")
    return (
        warehouse[LANDED_LINES]
        .read()
        .select("file_name", "record_no", ingest.chunk_number(), at_end, "line")
    )


RESUME_INGEST_SQL = f"""
WITH {DELIVERY_CTES},
open_files AS (
    SELECT file_name, n_lines, greatest(coalesce(last_row, 0), 0) AS consumed
    FROM file_lengths LEFT JOIN ingestion_state USING (file_name) WHERE completed IS NOT TRUE)
SELECT f.file_name, consumed + count(record_no) AS last_row, consumed + count(record_no) >= n_lines AS completed,
       count(record_no) AS lines_taken, count(record_no) - count(bad_column) AS rows_loaded,
       max(timestamp) FILTER (bad_column IS NULL) AS max_timestamp
FROM open_files f
LEFT JOIN records r ON r.file_name = f.file_name AND record_no - consumed BETWEEN 1 AND 150000
GROUP BY f.file_name, consumed, n_lines
UNION ALL
SELECT file_name, last_row, completed, 0, 0, NULL FROM ingestion_state ANTI JOIN open_files USING (file_name)"""


def resume_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run one daily load from the extract's saved offsets and return the new offsets and load metrics per file."""
    shop = Shop(spark, folder)
    warehouse = shop.warehouse(INGESTION_STATE)
    load_result = ingest.load_next_chunk(
        warehouse,
        shop.unpack_delivery(INCREMENTAL_SOURCES),
        DELIVERY_DATE,
        rules=shop.rules,
    )
    line_counts = (
        warehouse[LOAD_RANGES]
        .read()
        .selectExpr("file_name", "last_row - start_row AS lines_taken")
    )
    load_metrics = (
        union_all(load_result.records.values())
        .groupBy("file_name")
        .agg(
            F.count("*").alias("rows_loaded"), F.max("timestamp").alias("max_timestamp")
        )
    )
    return (
        warehouse[INGESTION_STATE]
        .read()
        .drop("updated_at")
        .join(line_counts, "file_name", "left")
        .join(load_metrics, "file_name", "left")
        .fillna(0, ["lines_taken", "rows_loaded"])
    )


CORRECTED_EVENTS_SUBQUERY = "(FROM raw_events ANTI JOIN resent_events USING (ingestion_date) UNION ALL FROM resent_events)"
REPLACE_BATCH_SQL = f"SELECT * FROM {CORRECTED_EVENTS_SUBQUERY}"


def replace_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the original batches with their resent versions and return the updated raw events table."""
    shop = Shop(spark, folder)
    table = shop.warehouse(RAW_EVENTS)[RAW_EVENTS]
    ingest.replace_batches(table, shop.table("resent_events"))
    return table.read()
