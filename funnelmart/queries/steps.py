"""Standalone queries for the individual transformations behind the warehouse tables and dashboard panels.

Use them to inspect intermediate results when debugging a metric.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.functions.shop import (
    ADD_TO_CART,
    FUNNEL_STAGES,
    UNCATEGORIZED,
    VIEW,
    category_label,
    funnel_counts,
    is_event_type,
)
from funnelmart.functions.times import is_on_dates
from funnelmart.functions.values import matches_selection
from funnelmart.jobs import ingest, transform
from funnelmart.operators import joins
from funnelmart.plans import checks, marts, staging
from funnelmart.plans.dashboard import DEFAULT_PERIOD
from funnelmart.plans.staging import PropertyPolicy
from funnelmart.queries.shared_sql import (
    DELIVERY_CTES,
    FUNNEL_COUNTS,
    IN_PERIOD,
    PARENT_LABEL_EXPR,
    SHOP_CTES,
    event_ctes,
)
from funnelmart.queries.shop import DELIVERY_DATE, Shop
from funnelmart.runtime import get_partition_values
from funnelmart.schemas import (
    FACT_ITEM_DAILY,
    INGESTION_STATE,
    MART_TABLES,
    RAW_TABLES,
    STAGING_TABLES,
    STG_ITEM_PROPERTIES,
)

_WITH_CLAUSE = f"""WITH {SHOP_CTES},
latest_days AS (
    SELECT DISTINCT date_key AS event_date FROM staged
    WHERE ingestion_date = (SELECT max(ingestion_date) FROM raw_events)),
item_totals AS (SELECT item_id, max(date_key) AS last_day, {FUNNEL_COUNTS} FROM counted GROUP BY ALL)
"""
_EVENT_COLUMNS = [
    "event_ms",
    "event_date",
    "visitor_id",
    "event_type",
    "item_id",
    "ingestion_date",
]
_SELECT_EVENTS = "SELECT ms AS event_ms, date_key AS event_date, visitor_id, event_type, item_id, ingestion_date"


def _in_latest_batch(raw_df: DataFrame) -> Column:
    return F.col("ingestion_date") == raw_df.agg(F.max("ingestion_date")).scalar()


SCAN_CSV_SQL = f"""
WITH {DELIVERY_CTES}
SELECT file_name, record_no, timestamp, visitorid, event, itemid, transactionid, property, value, categoryid, parentid
FROM delivered"""


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return all valid records in the CSV delivery with their file name and record number."""
    shop = Shop(spark, folder)
    valid_by_table = ingest.validate_files(
        shop.warehouse(), shop.unpack_delivery(), DELIVERY_DATE, rules=shop.rules
    )
    record_dfs = (
        valid_by_table[spec].select("file_name", "record_no", *spec.schema.names)
        for spec in RAW_TABLES
    )
    return joins.union_all(record_dfs).drop("ingestion_date")


_INGESTION_TABLES = (*RAW_TABLES, INGESTION_STATE)
CREATE_TABLES_SQL = " UNION ALL ".join(
    [
        f"SELECT '{spec.label}' AS table_name, count(*) AS n_rows FROM {spec.label}"
        for spec in RAW_TABLES
    ]
    + ["SELECT 'raw_ingestion_state', count(*) FROM ingestion_state"]
    + [f"SELECT '{spec.label}', 0" for spec in (*STAGING_TABLES, *MART_TABLES)]
)


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw layer, create any missing tables and return each table's row count."""
    warehouse = Shop(spark, folder).warehouse(*_INGESTION_TABLES).create_tables()
    row_count = F.count("*").alias("n_rows")
    counts_by_table = {
        spec.label: warehouse[spec].read().agg(row_count)
        for spec in (*_INGESTION_TABLES, *STAGING_TABLES, *MART_TABLES)
    }
    return joins.union_with_label(counts_by_table, "table_name")


UPSERT_SQL = _WITH_CLAUSE + "SELECT * FROM current_values"


def upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest batch into the item properties staged from earlier batches and return the result."""
    shop = Shop(spark, folder)
    raw_df = shop.raw_item_properties
    table = shop.warehouse()[STG_ITEM_PROPERTIES]
    table.replace(
        staging.build_staged_properties(raw_df.filter(~_in_latest_batch(raw_df)))
    )
    table.upsert(
        staging.build_staged_properties(raw_df.filter(_in_latest_batch(raw_df)))
    )
    return table.read()


INSERT_MISSING_SQL = f"""
WITH {event_ctes()}, {event_ctes("resent_events", "resent_")}
FROM item_days UNION ALL FROM resent_item_days ANTI JOIN item_days USING (date_key, item_id)"""


def insert_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Insert item fact rows for new (date, item) keys in the resent events, leaving existing rows unchanged."""
    shop = Shop(spark, folder)
    table = shop.warehouse(FACT_ITEM_DAILY)[FACT_ITEM_DAILY]
    table.insert_missing(
        marts.fact_item_daily(
            staging.filter_countable(
                staging.build_staged_events(shop.table("resent_events"))
            )
        )
    )
    return table.read()


PROJECT_AND_STAMP_SQL = f"""{_WITH_CLAUSE}
SELECT * REPLACE (DATE '2016-03-01' AS ingestion_date) FROM ({_SELECT_EVENTS} FROM event_rows)"""


def project_and_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Project all raw events to staging column names and assign a single ingestion date, as in a full load."""
    return staging.with_ingestion_date(
        Shop(spark, folder).event_rows.select(*_EVENT_COLUMNS), DELIVERY_DATE
    )


FILTER_BATCH_SQL = (
    "SELECT * FROM raw_events QUALIFY ingestion_date = max(ingestion_date) OVER ()"
)


def filter_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw events in the latest batch."""
    raw_df = Shop(spark, folder).raw_events
    return raw_df.filter(_in_latest_batch(raw_df))


FILTER_PROPERTY_SQL = (
    _WITH_CLAUSE + "SELECT * FROM changes WHERE property = 'categoryid'"
)


def filter_property(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the item property change log to category changes."""
    return marts.filter_category_properties(Shop(spark, folder).property_changes)


FILTER_TIME_RANGE_SQL = (
    _WITH_CLAUSE + f"SELECT * FROM item_days WHERE date_key {IN_PERIOD}"
)


def filter_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the item fact table to the dashboard's default date range."""
    return Shop(spark, folder, DEFAULT_PERIOD).fact_item_daily.filter(
        DEFAULT_PERIOD.contains("date_key")
    )


FILTER_REGEX_SQL = (
    _WITH_CLAUSE
    + f"SELECT * FROM items WHERE regexp_matches({PARENT_LABEL_EXPR}, '1|UNCATEGORIZED')"
)


def filter_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items that match the parent category filter with ``1`` and ``UNCATEGORIZED`` selected."""
    is_selected = matches_selection(
        category_label("parent_category_id"), ["1", UNCATEGORIZED]
    )
    return Shop(spark, folder).dim_item.filter(is_selected)


FILTER_AGGREGATED_SQL = _WITH_CLAUSE + "SELECT * FROM item_totals WHERE views > 0"


def filter_aggregated(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals for items with at least one view. Only these items are eligible for rankings."""
    return sum_by(spark, folder).filter(F.col("views") > 0)


FILTER_NULL_SQL = f"{_WITH_CLAUSE} {_SELECT_EVENTS} FROM staged WHERE event_ts IS NULL"


def filter_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged events with a null timestamp, which fail the timestamp check."""
    return (
        Shop(spark, folder)
        .stg_events.filter(F.col("event_ms").isNull())
        .select(*_EVENT_COLUMNS)
    )


IMPACTED_DAYS_SQL = _WITH_CLAUSE + "SELECT * FROM latest_days"


def impacted_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates impacted by the latest batch, deduplicating only against history with matching event keys."""
    raw_df = Shop(spark, folder).raw_events
    is_latest = F.col("ingestion_date") == raw_df.agg(F.max("ingestion_date")).head()[0]
    latest_df = raw_df.filter(is_latest)
    history_df = raw_df.filter(
        ~is_latest & is_on_dates("timestamp", transform.count_rows_by_day(latest_df))
    )
    candidates_df = latest_df.unionByName(
        joins.semi_join_by_hash(history_df, latest_df, staging.event_key_columns())
    )
    return (
        staging.build_staged_events(candidates_df)
        .filter(is_latest)
        .select("event_date")
        .distinct()
    )


JOIN_IMPACTED_DAYS_SQL = (
    f"{_WITH_CLAUSE} {_SELECT_EVENTS} FROM staged WHERE date_key IN (FROM latest_days)"
)


def join_impacted_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the restatement input: events from all batches on the dates impacted by the latest batch."""
    impacted_dates = get_partition_values(
        impacted_days(spark, folder), "event_date"
    ) - {None}
    impacted_events_df = Shop(spark, folder).raw_events.filter(
        is_on_dates("timestamp", impacted_dates)
    )
    return staging.build_staged_events(impacted_events_df).select(*_EVENT_COLUMNS)


JOIN_PARENT_CATEGORY_SQL = (
    _WITH_CLAUSE + "SELECT item_id, category_id, parent_category_id FROM items"
)


def join_parent_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's category and direct parent category."""
    return Shop(spark, folder).dim_item.drop("updated_at")


JOIN_ITEM_DIMENSION_SQL = f"""{_WITH_CLAUSE}
SELECT item_days.*, {PARENT_LABEL_EXPR} AS parent_category FROM item_days LEFT JOIN items USING (item_id)"""


def join_item_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the item fact table with each item's current parent category label."""
    shop = Shop(spark, folder)
    return marts.with_parent_label(shop.fact_item_daily, shop.dim_item)


JOIN_MISSING_DAYS_SQL = f"""{_WITH_CLAUSE}
SELECT DISTINCT ingestion_date, date_key FROM staged ANTI JOIN type_days USING (date_key)"""


def join_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batch's impacted dates, including null, that are missing from the daily events fact table."""
    shop = Shop(spark, folder)
    impacted_dates_df = checks.impacted_days_per_batch(shop.stg_events)
    return impacted_dates_df.join(
        shop.fact_daily_events, "date_key", "left_anti"
    ).select(*impacted_dates_df.columns)


UNPIVOT_MEASURES_SQL = (
    _WITH_CLAUSE
    + "FROM item_days UNPIVOT (value FOR metric IN (views, add_to_cart, transactions))"
)


def unpivot_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the item fact table to one row per date, item and funnel stage."""
    return Shop(spark, folder).fact_item_daily.unpivot(
        list(FACT_ITEM_DAILY.key), list(FUNNEL_STAGES), "metric", "value"
    )


COMPARE_SCALARS_SQL = f"""{_WITH_CLAUSE}
SELECT *, raw_rows - counted_events AS quarantined_rows, true AS balanced
FROM (SELECT count(*) AS raw_rows, (SELECT count(*) FROM counted) AS counted_events FROM raw_events)"""


def compare_scalars(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row reconciling the raw row count with the counted and quarantined events."""
    shop = Shop(spark, folder)
    return (
        shop.raw_events.agg(F.count("*").alias("raw_rows"))
        .withColumn("counted_events", shop.events.agg(F.count("*")).scalar())
        .withColumn(
            "quarantined_rows",
            staging.find_rejected_events(shop.raw_events).agg(F.count("*")).scalar(),
        )
        .withColumn(
            "balanced",
            F.col("raw_rows") == F.col("counted_events") + F.col("quarantined_rows"),
        )
    )


COUNT_BY_SQL = (
    _WITH_CLAUSE
    + "SELECT ingestion_date, date_key AS event_date, count(*) AS n_events FROM staged GROUP BY ALL"
)


def count_by(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged events per batch and event date to show ingestion lag."""
    return (
        Shop(spark, folder)
        .stg_events.groupBy("ingestion_date", "event_date")
        .agg(F.count("*").alias("n_events"))
    )


COUNT_DISTINCT_BY_SQL = _WITH_CLAUSE + "SELECT * EXCLUDE total_events FROM type_days"


def count_distinct_by(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact distinct visitor and item counts per date and event type."""
    return Shop(spark, folder).fact_daily_events.drop("total_events")


COUNT_BY_CONDITION_SQL = (
    _WITH_CLAUSE + f"SELECT ingestion_date, {FUNNEL_COUNTS} FROM counted GROUP BY ALL"
)


def count_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the view, add-to-cart and transaction events that each batch added to the fact tables."""
    return Shop(spark, folder).events.groupBy("ingestion_date").agg(*funnel_counts())


SUM_BY_SQL = _WITH_CLAUSE + "SELECT * FROM item_totals"


def sum_by(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the item fact measures by item."""
    return marts.item_totals(Shop(spark, folder).item_activity)


AGGREGATE_GLOBAL_SQL = f"""{_WITH_CLAUSE}
SELECT min(date_key) AS first_day, max(date_key) AS last_day, {FUNNEL_COUNTS} FROM counted"""


def aggregate_global(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with the first and last event dates and the all-time funnel counts."""
    date_bounds = [
        F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"),
    ]
    return Shop(spark, folder).events.agg(*date_bounds, *funnel_counts())


SUM_WHERE_SQL = f"""{_WITH_CLAUSE}
SELECT date_key, (sum(unique_visitors) FILTER (event_type LIKE '%addtocart%'))::BIGINT AS carting_visitors
FROM type_days GROUP BY ALL"""


def sum_where(spark: SparkSession, folder: str) -> DataFrame:
    """Sum add-to-cart visitors per date, returning null rather than 0 for dates with no add-to-cart events."""
    cart_visitor_count = F.sum(
        F.when(matches_selection("event_type", [ADD_TO_CART]), F.col("unique_visitors"))
    )
    return (
        Shop(spark, folder)
        .fact_daily_events.groupBy("date_key")
        .agg(cart_visitor_count.alias("carting_visitors"))
    )


COUNT_DISTINCT_WHERE_SQL = f"""{_WITH_CLAUSE}
SELECT date_key AS event_date, count(DISTINCT item_id) FILTER (event_type = 'view') AS viewed_items
FROM counted GROUP BY ALL"""


def count_distinct_where(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct viewed items per date, returning 0 for dates with no views."""
    viewed_item_count = F.count_distinct(F.when(is_event_type(VIEW), F.col("item_id")))
    return (
        Shop(spark, folder)
        .events.groupBy("event_date")
        .agg(viewed_item_count.alias("viewed_items"))
    )


COUNT_DISTINCT_KEYS_SQL = """
SELECT ingestion_date, count(DISTINCT (timestamp, visitorid, itemid, coalesce(transactionid, ''))) AS n_events
FROM raw_events GROUP BY ALL"""


def count_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct event keys per batch, including keys that contain nulls."""
    return checks.count_distinct_events_per_batch(Shop(spark, folder).raw_events)


DEDUP_EVENTS_SQL = f"{_WITH_CLAUSE} {_SELECT_EVENTS}, transaction_id FROM staged"


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate events to one row per event key."""
    return Shop(spark, folder).stg_events.select(*_EVENT_COLUMNS, "transaction_id")


LATEST_PER_KEY_SQL = _WITH_CLAUSE + "SELECT * FROM newest_values"


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record by event time for each item and property, regardless of batch."""
    return staging.build_staged_properties(
        Shop(spark, folder).raw_item_properties, PropertyPolicy.EVENT_TIME
    )


SORT_BY_SQL = (
    _WITH_CLAUSE + "SELECT * FROM item_totals ORDER BY transactions DESC, item_id"
)


def sort_by(spark: SparkSession, folder: str) -> DataFrame:
    """Return item totals sorted by transaction count, descending."""
    return sum_by(spark, folder).orderBy(F.desc("transactions"), "item_id")


TOP_K_SQL = (
    _WITH_CLAUSE + "SELECT * FROM item_totals ORDER BY views DESC, item_id LIMIT 10"
)


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 items by all-time views."""
    return sum_by(spark, folder).orderBy(F.desc("views"), "item_id").limit(10)


UNION_SERIES_SQL = f"""{_WITH_CLAUSE}
SELECT 'events' AS metric, date_key, count(*) AS value FROM counted GROUP BY ALL
UNION ALL SELECT 'active_items', date_key, count(DISTINCT item_id) FROM counted GROUP BY ALL"""


def union_series(spark: SparkSession, folder: str) -> DataFrame:
    """Union the daily event counts and active item counts from the two fact tables."""
    shop = Shop(spark, folder)
    series_by_metric = {
        "events": shop.fact_daily_events.groupBy("date_key").agg(
            F.sum("total_events").alias("value")
        ),
        "active_items": shop.fact_item_daily.groupBy("date_key").agg(
            F.count("*").alias("value")
        ),
    }
    return joins.union_with_label(series_by_metric, "metric")
