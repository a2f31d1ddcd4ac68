"""Data quality checks and diagnostic queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.functions.times import Period
from funnelmart.plans import checks, monitoring, staging
from funnelmart.plans.dashboard import DEFAULT_PERIOD
from funnelmart.queries.shared_sql import FUNNEL_COUNTS, IN_PERIOD, SHOP_CTES
from funnelmart.queries.shop import open_shop
from funnelmart.runtime import materialize
from funnelmart.schemas import RAW_TABLES, STG_EVENTS, STRING

_BATCH_EVENTS_CTE = """
batch_events AS (SELECT DISTINCT ingestion_date, ms, visitor_id, item_id, coalesce(transaction_id, '') AS txn
                 FROM event_rows),
batches AS (SELECT DISTINCT ingestion_date FROM raw_events)"""

DQ_EVENT_COUNTS_MATCH_SQL = f"""
WITH {SHOP_CTES}, {_BATCH_EVENTS_CTE}
SELECT ingestion_date, count(*) FILTER (is_staged) AS observed, count(*) FILTER (NOT is_staged) AS expected,
       observed = expected AS passed
FROM (SELECT ingestion_date, true AS is_staged FROM staged UNION ALL SELECT ingestion_date, false FROM batch_events)
GROUP BY ingestion_date"""


def dq_event_counts_match(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored staging row counts with distinct raw event counts for each raw batch."""
    shop = open_shop(spark, folder)
    staged_events = shop.warehouse(STG_EVENTS)[STG_EVENTS].read()
    return checks.event_counts_match(shop.raw_events, staged_events).filter(
        F.col("expected") > 0
    )


DQ_EVENT_TS_NOT_NULL_SQL = f"""
WITH {SHOP_CTES}, {_BATCH_EVENTS_CTE}
SELECT batches.ingestion_date, count(staged.ingestion_date) AS staged_rows, staged_rows - count(ms) AS observed,
       0::BIGINT AS expected, observed = 0 AS passed
FROM batches LEFT JOIN staged ON staged.ingestion_date = batches.ingestion_date GROUP BY batches.ingestion_date"""


def dq_event_ts_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged events with a null timestamp in each batch."""
    shop = open_shop(spark, folder)
    return checks.fill_missing_batches(
        shop.raw_events, checks.event_ts_not_null(shop.stg_events)
    )


DQ_FACT_DAILY_POPULATED_SQL = f"""
WITH {SHOP_CTES}, {_BATCH_EVENTS_CTE},
days AS (
    SELECT batch, (SELECT min(ingestion_date) FROM counted WHERE counted.date_key = touched.date_key) AS since
    FROM (SELECT DISTINCT ingestion_date AS batch, date_key FROM staged) touched)
SELECT ingestion_date, count(batch) AS impacted_days,
       count(batch) FILTER (since IS NULL OR since >= batch) AS missing_before,
       count(batch) FILTER (since IS NULL OR since > batch) AS observed, 0::BIGINT AS expected, observed = 0 AS passed
FROM batches LEFT JOIN days ON batch = ingestion_date GROUP BY ingestion_date"""


def dq_fact_daily_populated(spark: SparkSession, folder: str) -> DataFrame:
    """Count each batch's impacted dates and those missing from the daily fact table before and after the batch."""
    shop = open_shop(spark, folder)
    by_day = shop.stg_events.groupBy("ingestion_date", "event_date")
    batch_days = materialize(
        by_day.agg(F.bool_or(staging.is_countable()).alias("counted")), "batch-days"
    )
    countable_by_day = batch_days.filter("counted").groupBy(
        F.col("event_date").alias("date_key")
    )
    first_batch_by_day = countable_by_day.agg(F.min("ingestion_date").alias("since"))
    fact_days = first_batch_by_day.join(shop.fact_daily_events, "date_key", "left_semi")
    return checks.fill_missing_batches(
        shop.raw_events, checks.fact_daily_populated(batch_days, fact_days)
    )


DQ_PRIMARY_KEY_SQL = f"""
WITH {SHOP_CTES}, {_BATCH_EVENTS_CTE},
candidate_keys AS (
    SELECT 'stg_events' AS table_name, false AS has_null, count(*) AS n
    FROM batch_events GROUP BY concat_ws('::', ms, visitor_id, item_id, txn)
    UNION ALL SELECT 'stg_category_tree', categoryid IS NULL, count(*) FROM raw_category_tree GROUP BY categoryid
    UNION ALL SELECT 'stg_item_properties', itemid IS NULL OR property IS NULL, 1
              FROM raw_item_properties GROUP BY itemid, property
    UNION ALL SELECT 'dim_date', date_key IS NULL, 1 FROM event_rows GROUP BY date_key
    UNION ALL SELECT 'fact_daily_events', date_key IS NULL OR event_type IS NULL, 1
              FROM event_rows GROUP BY date_key, event_type
    UNION ALL SELECT 'fact_item_daily', date_key IS NULL OR item_id IS NULL, 1
              FROM event_rows GROUP BY date_key, item_id
    UNION ALL SELECT unnest(['stg_events', 'stg_category_tree', 'stg_item_properties', 'dim_date', 'fact_daily_events',
                             'fact_item_daily']), true, 0)
SELECT table_name, sum(n)::BIGINT AS candidate_rows, (sum(n) FILTER (has_null))::BIGINT AS null_key_rows,
       count(*) FILTER (n > 1 AND NOT has_null) AS duplicate_keys, null_key_rows + duplicate_keys = 0 AS passed
FROM candidate_keys GROUP BY table_name"""


def dq_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null and duplicate primary keys that the raw data would produce in each table."""
    shop = open_shop(spark, folder)
    return checks.check_warehouse_keys(
        shop.raw_events, shop.raw_item_properties, shop.raw_category_tree
    )


DQ_UNCATEGORIZED_CAUSES_SQL = f"""
WITH {SHOP_CTES}
SELECT CASE WHEN item_id NOT IN (SELECT item_id FROM items) THEN 'no_dimension_row'
            WHEN category_id IS NULL THEN 'no_category'
            WHEN category_id NOT IN (SELECT category_id FROM tree) THEN 'unknown_category'
            WHEN parent_category_id IS NULL THEN 'root_category' ELSE 'has_parent' END AS cause,
       count(DISTINCT item_id) AS n_items, {FUNNEL_COUNTS}
FROM counted LEFT JOIN items USING (item_id) GROUP BY cause"""


def dq_uncategorized_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate funnel metrics by the reason an item has no parent category."""
    shop = open_shop(spark, folder)
    return monitoring.uncategorized_causes(
        shop.item_activity, shop.dim_item, shop.stg_category_tree
    )


DQ_STALE_PROPERTIES_SQL = f"""
WITH {SHOP_CTES}
SELECT item_id, property, d.value AS daily_value, d.source_timestamp AS daily_timestamp,
       d.ingestion_date AS daily_batch, f.value AS full_value, f.source_timestamp AS full_timestamp
FROM current_values d JOIN newest_values f USING (item_id, property) WHERE d.value IS DISTINCT FROM f.value"""


def dq_stale_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Find properties whose current value differs between daily incremental loads and a full load."""
    return monitoring.find_stale_properties(
        open_shop(spark, folder).raw_item_properties
    )


DQ_RAW_COLUMN_PROFILE_SQL = "\nUNION ALL".join(
    f"""
SELECT '{spec.label}' AS table_name, ingestion_date, '{field.name}' AS column_name, count(*) AS n_rows,
       count(*) - count(cell) AS n_null, count(*) FILTER (text = '') AS n_empty, count(DISTINCT cell) AS n_distinct,
       max(length(text))::INT AS max_length
FROM (SELECT ingestion_date, "{field.name}" AS cell, if({field.dataType == STRING}, cell::VARCHAR, NULL) AS text
      FROM {spec.label})
GROUP BY ingestion_date"""
    for spec in RAW_TABLES
    for field in spec.schema
    if field.name != "ingestion_date"
)


def dq_raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column per batch."""
    return monitoring.profile_columns(open_shop(spark, folder).raw_tables)


DQ_DAILY_VOLUME_ANOMALIES_SQL = f"""
WITH {SHOP_CTES},
grid AS (
    SELECT day::DATE AS date_key, unnest(['view', 'addtocart', 'transaction']) AS event_type
    FROM generate_series(DATE '2015-04-24', DATE '2015-10-01', INTERVAL 1 DAY) days(day)),
series AS (
    SELECT date_key, event_type, coalesce(total_events, 0) AS n, avg(n) OVER week AS baseline_mean,
           stddev_pop(n) OVER week AS baseline_stddev, sum(n) OVER week AS s, sum(n * n) OVER week AS q
    FROM grid LEFT JOIN type_days USING (date_key, event_type)
    WINDOW week AS (PARTITION BY event_type ORDER BY date_key ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT date_key, event_type, n AS total_events, baseline_mean, baseline_stddev,
       CASE WHEN n = 0 THEN 'missing' WHEN (7 * n - s) * (7 * n - s) <= 9 * (7 * q - s * s) THEN 'normal'
            WHEN n > baseline_mean THEN 'high' ELSE 'low' END AS status
FROM series WHERE date_key {IN_PERIOD}"""


def dq_daily_volume_anomalies(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Flag daily volume anomalies for each funnel stage, using the previous seven days as the baseline."""
    return monitoring.daily_volume_anomalies(
        open_shop(spark, folder).fact_daily_events, period
    )


LOAD_AUDIT_SQL = """
WITH stored AS (
    SELECT ingestion_date, 'raw_events' AS held_by FROM raw_events
    UNION ALL SELECT ingestion_date, 'raw_item_properties' FROM raw_item_properties
    UNION ALL SELECT ingestion_date, 'raw_category_tree' FROM raw_category_tree)
SELECT ingestion_date, table_name, count(*) FILTER (held_by = table_name) AS n_rows, count(*) AS batch_rows
FROM (SELECT *, unnest(['raw_events', 'raw_item_properties', 'raw_category_tree']) AS table_name FROM stored)
GROUP BY ingestion_date, table_name"""


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per raw table and batch."""
    return monitoring.load_audit(open_shop(spark, folder).raw_tables)


DQ_FACTS_AGREE_SQL = f"""
WITH {SHOP_CTES}
SELECT date_key, event_type, count(*) AS daily_events, count(*) AS item_events,
       count(DISTINCT item_id) AS daily_items, count(DISTINCT item_id) AS item_rows, true AS passed
FROM counted WHERE event_type IN ('view', 'addtocart', 'transaction') GROUP BY ALL"""


def dq_facts_agree(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile counts between the dashboard's two fact tables by day and funnel stage."""
    shop = open_shop(spark, folder)
    return checks.reconcile_facts(shop.fact_daily_events, shop.fact_item_daily)


LATE_EVENT_PROFILE_SQL = f"""
WITH {SHOP_CTES},
days AS (
    SELECT ingestion_date, date_key, count(*) AS n, sum(n) OVER by_batch AS so_far, so_far > n AS is_late
    FROM counted GROUP BY ingestion_date, date_key WINDOW by_batch AS (PARTITION BY date_key ORDER BY ingestion_date))
SELECT ingestion_date, sum(n)::BIGINT AS n_events, sum(if(is_late, n, 0))::BIGINT AS late_events,
       count(*) FILTER (NOT is_late) AS new_days, count(*) FILTER (is_late) AS reopened_days,
       min(date_key) FILTER (is_late) AS oldest_reopened_day, sum(so_far)::BIGINT AS recounted_events
FROM days GROUP BY ALL"""


def late_event_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each batch's late-arriving events, restated dates and reprocessed event count."""
    return monitoring.late_event_profile(open_shop(spark, folder).funnel_events)
