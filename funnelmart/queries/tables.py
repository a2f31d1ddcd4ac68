"""Queries that incrementally build or correct staging tables and marts, then read them back."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.jobs import corrections, ingest, transform
from funnelmart.jobs.rules import Rules
from funnelmart.plans import checks, marts, staging
from funnelmart.plans.staging import PropertyPolicy
from funnelmart.queries.loading import CORRECTED_EVENTS_SUBQUERY
from funnelmart.queries.shared_sql import (
    DAILY_MEASURES,
    DELIVERY_CTES,
    SHOP_CTES,
    event_ctes,
)
from funnelmart.queries.shop import DELIVERY_DATE, Shop
from funnelmart.runtime import materialize, get_partition_values, run_concurrently
from funnelmart.schemas import (
    DIM_DATE,
    DIM_ITEM,
    FACT_DAILY_EVENTS,
    FACT_ITEM_DAILY,
    RAW_CATEGORY_TREE,
    RAW_EVENTS,
    RAW_ITEM_PROPERTIES,
    REJECTED_EVENTS,
    STG_CATEGORY_TREE,
    STG_EVENTS,
    STG_ITEM_PROPERTIES,
    TableSpec,
)
from funnelmart.sources.delivery import CATEGORY_TREE
from funnelmart.sources.warehouse import Warehouse

STG_EVENTS_SQL = f"""
WITH {SHOP_CTES}
SELECT md5(concat_ws('::', ms, visitor_id, item_id, coalesce(transaction_id, ''))) AS event_id,
       visitor_id, event_type, item_id, transaction_id, event_ts, date_key AS event_date, ingestion_date
FROM staged"""


def stg_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and deduplicate events incrementally, keeping each event's row from its earliest batch."""
    warehouse = Shop(spark, folder).warehouse(RAW_EVENTS)
    for batch in warehouse[RAW_EVENTS].batches():
        transform.stage_events(warehouse, [batch])
    return warehouse[STG_EVENTS].read().drop("event_ms")


EVENT_QUARANTINE_SQL = """
SELECT *, CASE WHEN ingestion_date > first(ingestion_date) OVER copies THEN 'repeat_of_earlier_batch'
               WHEN row_number() OVER copies > 1 THEN 'repeat_in_batch'
               WHEN timestamp IS NULL THEN 'null_timestamp'
               WHEN event IS NULL THEN 'null_type'
               WHEN itemid IS NULL THEN 'null_item' END AS reason
FROM raw_events
WINDOW copies AS (PARTITION BY timestamp, visitorid, itemid, coalesce(transactionid, '')
                  ORDER BY ingestion_date, lower(event) NULLS LAST, transactionid NULLS LAST, event NULLS LAST)
QUALIFY reason IS NOT NULL"""


def event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Build the quarantine table of raw events excluded from the fact tables, with their rejection reasons."""
    shop = Shop(spark, folder)
    return shop.rebuild(REJECTED_EVENTS, staging.find_rejected_events(shop.raw_events))


def _merge_properties(shop: Shop, policy: PropertyPolicy) -> DataFrame:
    warehouse = shop.warehouse(RAW_ITEM_PROPERTIES)
    for batch in warehouse[RAW_ITEM_PROPERTIES].batches():
        transform.stage_properties(warehouse, [batch], Rules(property_policy=policy))
    return warehouse[STG_ITEM_PROPERTIES].read()


STG_ITEM_PROPERTIES_SQL = f"WITH {SHOP_CTES} SELECT * FROM current_values"


def stg_item_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Merge item properties in batch order, so later batches overwrite earlier values."""
    return _merge_properties(Shop(spark, folder), PropertyPolicy.LAST_BATCH)


STG_ITEM_PROPERTIES_EVENT_TIME_SQL = f"WITH {SHOP_CTES} SELECT * FROM newest_values"


def stg_item_properties_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Merge item properties by event time, so late-arriving older values do not overwrite newer ones."""
    return _merge_properties(Shop(spark, folder), PropertyPolicy.EVENT_TIME)


def _load_delivered_tree(shop: Shop, warehouse: Warehouse) -> None:
    valid_by_table = ingest.validate_files(
        warehouse, shop.unpack_delivery([CATEGORY_TREE]), DELIVERY_DATE, [CATEGORY_TREE]
    )
    corrections.load_tree_edition(warehouse, valid_by_table[RAW_CATEGORY_TREE])


_UPSERTED_TREE_CTES = """
edition AS (
    SELECT categoryid AS category_id, min(parentid) AS parent_id, ingestion_date
    FROM delivered_tree WHERE categoryid IS NOT NULL GROUP BY ALL),
upserted_tree AS (FROM edition UNION ALL FROM tree ANTI JOIN edition USING (category_id))"""
STG_CATEGORY_TREE_SQL = f"WITH {SHOP_CTES}, {DELIVERY_CTES}, {_UPSERTED_TREE_CTES} SELECT * FROM upserted_tree"


def stg_category_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the initial category tree, then upsert the version from the CSV delivery."""
    shop = Shop(spark, folder)
    warehouse = shop.warehouse(RAW_CATEGORY_TREE)
    transform.stage_tree(warehouse)
    _load_delivered_tree(shop, warehouse)
    return warehouse[STG_CATEGORY_TREE].read()


DIM_DATE_SQL = f"""
WITH {SHOP_CTES}
SELECT DISTINCT date_key, year(date_key)::SMALLINT AS year, quarter(date_key)::SMALLINT AS quarter,
       month(date_key)::SMALLINT AS month, strftime(date_key, '%b') AS month_name,
       week(date_key)::SMALLINT AS week_of_year, day(date_key)::SMALLINT AS day_of_month,
       strftime(date_key, '%a') AS day_name
FROM counted"""


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension incrementally by inserting each batch's new dates."""
    shop = Shop(spark, folder)
    date_table = shop.warehouse()[DIM_DATE]
    impacted_dates_df = materialize(
        checks.impacted_days_per_batch(shop.funnel_events), "batch-days"
    )
    for batch in sorted(get_partition_values(impacted_dates_df, "ingestion_date")):
        date_table.insert_missing(
            marts.dim_date(impacted_dates_df.filter(F.col("ingestion_date") == batch))
        )
    return date_table.read()


DIM_ITEM_SQL = f"WITH {SHOP_CTES} SELECT * FROM items"


def dim_item(spark: SparkSession, folder: str) -> DataFrame:
    """Build the item dimension incrementally by applying each batch's category updates."""
    shop = Shop(spark, folder)
    warehouse = shop.warehouse(STG_CATEGORY_TREE)
    warehouse[RAW_ITEM_PROPERTIES].replace(
        marts.filter_category_properties(shop.raw_item_properties)
    )
    for batch in warehouse[RAW_ITEM_PROPERTIES].batches():
        transform.stage_properties(warehouse, [batch])
        transform.update_dim_item(warehouse, [batch])
    return warehouse[DIM_ITEM].read()


def _materialize_fact(shop: Shop, fact_spec: TableSpec) -> DataFrame:
    """Write a fact table from all batches in a single load and quarantine the events that cannot be counted."""
    warehouse = shop.warehouse()
    run_concurrently(
        shop.spark,
        partial(warehouse[fact_spec].replace, getattr(shop, fact_spec.label)),
        partial(
            warehouse[REJECTED_EVENTS].replace,
            staging.find_uncountable_events(shop.raw_events),
        ),
    )
    return warehouse[fact_spec].read()


FACT_DAILY_EVENTS_SQL = f"WITH {SHOP_CTES} SELECT * FROM type_days"


def fact_daily_events(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the fact table of event, distinct visitor and distinct item counts per date and event type."""
    return _materialize_fact(Shop(spark, folder), FACT_DAILY_EVENTS)


FACT_ITEM_DAILY_SQL = f"WITH {SHOP_CTES} SELECT * FROM item_days"


def fact_item_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the fact table of view, add-to-cart and transaction counts per date and item."""
    return _materialize_fact(Shop(spark, folder), FACT_ITEM_DAILY)


RESTATE_LATE_DAYS_SQL = f"""
WITH {SHOP_CTES}
SELECT batch AS ingestion_date, date_key, event_type, {DAILY_MEASURES},
       nullif(count(*) FILTER (counted.ingestion_date < batch), 0) AS previous_total
FROM (SELECT DISTINCT ingestion_date AS batch, date_key FROM counted) JOIN counted USING (date_key)
WHERE counted.ingestion_date <= batch GROUP BY batch, date_key, event_type"""


def restate_late_days(spark: SparkSession, folder: str) -> DataFrame:
    """Restate the daily metrics for each batch's impacted dates and return the revision history."""
    warehouse = Shop(spark, folder).warehouse(RAW_EVENTS)
    for batch in warehouse[RAW_EVENTS].batches():
        impacted_dates = transform.stage_events(warehouse, [batch])
        transform.restate_fact(
            warehouse,
            FACT_DAILY_EVENTS,
            transform.read_events_for_days(warehouse, impacted_dates),
            impacted_dates,
        )
        corrections.record_revision(warehouse, batch)
    return corrections.revision_history(warehouse)


RESTATE_REPLACED_BATCH_SQL = f"""
WITH {event_ctes()}, {event_ctes(CORRECTED_EVENTS_SUBQUERY, "new_")}
SELECT date_key, item_id, CASE WHEN o.views IS NULL THEN 'inserted' WHEN n.views IS NULL THEN 'deleted'
                               ELSE 'updated' END AS change, n.views, n.add_to_cart, n.transactions
FROM item_days o FULL JOIN new_item_days n USING (date_key, item_id)
WHERE [o.views, o.add_to_cart, o.transactions] IS DISTINCT FROM [n.views, n.add_to_cart, n.transactions]"""


def restate_replaced_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the original batches with their resent versions and return the changed item fact rows."""
    shop = Shop(spark, folder)
    warehouse = shop.warehouse(RAW_EVENTS)
    transform.apply_event_batches(warehouse, warehouse[RAW_EVENTS].batches())
    return corrections.correct_event_batches(warehouse, shop.table("resent_events"))


REPARENT_ITEMS_SQL = f"""
WITH {SHOP_CTES}, {DELIVERY_CTES}, {_UPSERTED_TREE_CTES}
SELECT item_id, category_id, parent_category_id AS old_parent_id, parent_id AS new_parent_id
FROM items JOIN upserted_tree USING (category_id) WHERE parent_category_id IS DISTINCT FROM parent_id"""


def reparent_items(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the delivered category tree to the entire item dimension and return the items whose parent changed."""
    shop = Shop(spark, folder)
    warehouse = shop.warehouse(STG_CATEGORY_TREE, DIM_ITEM)
    _load_delivered_tree(shop, warehouse)
    return corrections.reparent_items(warehouse)
