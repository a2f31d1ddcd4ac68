"""Queries that return each derived warehouse column alongside its source values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.functions import shop, times, values
from funnelmart.plans.marts import filter_category_properties
from funnelmart.queries.shared_sql import PARENT_LABEL_EXPR, SHOP_CTES, try_cast_bigint
from funnelmart.queries.shop import open_shop

_WITH_CLAUSE = f"WITH {SHOP_CTES}, days AS (SELECT date_key, count(*) AS n_rows FROM event_rows GROUP BY ALL)\n"


def _count_events_by_day(spark: SparkSession, folder: str) -> DataFrame:
    by_day = open_shop(spark, folder).event_rows.groupBy(
        F.col("event_date").alias("date_key")
    )
    return by_day.agg(F.count("*").alias("n_rows"))


NORMALIZE_EVENT_TYPE_SQL = "SELECT event, count(*) AS n_rows, lower(event) AS event_type FROM raw_events GROUP BY ALL"


def normalize_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw event type with its row count and normalized value."""
    event_counts = (
        open_shop(spark, folder)
        .raw_events.groupBy("event")
        .agg(F.count("*").alias("n_rows"))
    )
    return event_counts.withColumn("event_type", shop.normalize_event_type("event"))


EVENT_KEY_SQL = """
SELECT *, md5(concat(timestamp || '::', visitorid || '::', itemid || '::', transactionid)) AS event_id
FROM raw_events"""


def event_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw event with the surrogate key used in the staging table."""
    event_id = shop.event_key("timestamp", "visitorid", "itemid", "transactionid")
    return open_shop(spark, folder).raw_events.withColumn("event_id", event_id)


FILL_DEFAULT_SQL = """
SELECT transactionid, count(*) AS n_rows, ifnull(transactionid, '') AS transaction_key FROM raw_events GROUP BY ALL"""


def fill_default(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction ID, including null, with its row count and the value used in the event key."""
    transaction_counts = (
        open_shop(spark, folder)
        .raw_events.groupBy("transactionid")
        .agg(F.count("*").alias("n_rows"))
    )
    return transaction_counts.withColumn(
        "transaction_key", shop.transaction_key("transactionid")
    )


EPOCH_MS_TO_TIMESTAMP_SQL = (
    _WITH_CLAUSE + "SELECT ms AS event_ms, event_ts FROM event_rows"
)


def epoch_ms_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw event's epoch milliseconds and UTC timestamp."""
    return open_shop(spark, folder).event_rows.select("event_ms", "event_ts")


EPOCH_MS_TO_DATE_SQL = (
    _WITH_CLAUSE + "SELECT ms AS event_ms, date_key AS event_date FROM event_rows"
)


def epoch_ms_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw event's epoch milliseconds and UTC date."""
    return open_shop(spark, folder).event_rows.select("event_ms", "event_date")


TEXT_TO_ID_SQL = f"""{_WITH_CLAUSE}
SELECT value, count(*) AS n_rows, {try_cast_bigint("value")} AS category_id
FROM changes WHERE property = 'categoryid' GROUP BY ALL"""


def text_to_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw category value with its row count and parsed category ID."""
    value_counts = (
        filter_category_properties(open_shop(spark, folder).property_changes)
        .groupBy("value")
        .agg(F.count("*").alias("n_rows"))
    )
    return value_counts.withColumn("category_id", values.parse_id("value"))


CALENDAR_PARTS_SQL = f"""{_WITH_CLAUSE}
SELECT *, year(date_key)::SMALLINT AS year, quarter(date_key)::SMALLINT AS quarter, month(date_key)::SMALLINT AS month,
       week(date_key)::SMALLINT AS week_of_year, day(date_key)::SMALLINT AS day_of_month
FROM days"""


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily raw event counts with numeric calendar fields."""
    return _count_events_by_day(spark, folder).withColumns(
        times.calendar_parts("date_key")
    )


CALENDAR_NAMES_SQL = f"""{_WITH_CLAUSE}
SELECT *, strftime(date_key, '%b') AS month_name, strftime(date_key, '%a') AS day_name FROM days"""


def calendar_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily raw event counts with month and weekday names."""
    return _count_events_by_day(spark, folder).withColumns(
        times.calendar_names("date_key")
    )


DATE_TO_TIME_SQL = _WITH_CLAUSE + "SELECT *, date_key::TIMESTAMP AS time FROM days"


def date_to_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily raw event counts with each date converted to a timestamp for charting."""
    return _count_events_by_day(spark, folder).select(
        "*", times.date_to_time("date_key")
    )


CATEGORY_LABEL_SQL = (
    _WITH_CLAUSE
    + f"SELECT item_id, parent_category_id, {PARENT_LABEL_EXPR} AS parent_category FROM items"
)


def category_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's parent category ID and its dashboard label."""
    label = shop.category_label("parent_category_id")
    return open_shop(spark, folder).dim_item.select(
        "item_id", "parent_category_id", label
    )


SAFE_RATIO_SQL = (
    _WITH_CLAUSE
    + "SELECT *, if(views = 0, 0, 100 * transactions / views) AS conversion_pct FROM item_days"
)


def safe_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Return the item fact table with a conversion percentage, which is 0 for rows with no views."""
    conversion = values.safe_ratio("transactions", "views", scale=100)
    return open_shop(spark, folder).fact_item_daily.withColumn(
        "conversion_pct", conversion
    )
