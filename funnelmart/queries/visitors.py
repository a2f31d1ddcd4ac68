"""Visitor analytics queries: sessions, retention and conversion."""

from pyspark.sql import DataFrame, SparkSession

from funnelmart.plans import conversion, visitors
from funnelmart.queries.shared_sql import FUNNEL_COUNTS, SHOP_CTES, session_cte
from funnelmart.queries.shop import open_shop
from funnelmart.schemas import DIM_VISITOR

_VISITOR_ACTIVITY_CTES = f"""{SHOP_CTES},
known AS (FROM counted WHERE visitor_id IS NOT NULL),
active AS (
    SELECT DISTINCT visitor_id, date_key, min(date_key) OVER (PARTITION BY visitor_id) AS first_day
    FROM event_rows WHERE visitor_id IS NOT NULL AND ms IS NOT NULL)"""

CALENDAR_ROLLUP_SQL = f"""
WITH {SHOP_CTES}
SELECT grain, date_trunc(grain, date_key)::DATE AS period_start, event_type, count(*) AS total_events,
       count(DISTINCT date_key) AS active_days, count(DISTINCT visitor_id) AS unique_visitors,
       count(DISTINCT item_id) AS unique_items
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM counted) GROUP BY ALL"""


def calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return event counts and exact distinct visitor and item counts by week, month, quarter and year."""
    return visitors.calendar_rollup(open_shop(spark, folder).events)


VISITOR_PROFILES_SQL = f"""
WITH {_VISITOR_ACTIVITY_CTES}
SELECT visitor_id, min(date_key) AS first_day, max(date_key) AS last_day, count(DISTINCT date_key) AS active_days,
       count(DISTINCT item_id) AS n_items, {FUNNEL_COUNTS},
       count(DISTINCT transaction_id) FILTER (event_type = 'transaction' AND transaction_id <> '') AS n_orders,
       max(date_key) FILTER (event_type = 'transaction') AS last_purchase_day
FROM known GROUP BY visitor_id"""


def visitor_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the visitor dimension, with each visitor's lifetime activity, orders and recency."""
    shop = open_shop(spark, folder)
    return shop.rebuild(DIM_VISITOR, visitors.profiles(shop.funnel_events))


VISITOR_SESSIONS_SQL = f"""
WITH {SHOP_CTES}, {session_cte("counted")}
SELECT visitor_id, session_number, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS n_events,
       count(DISTINCT item_id) AS n_items, {FUNNEL_COUNTS}
FROM sessioned GROUP BY ALL"""


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per visitor session with its funnel counts."""
    return visitors.sessions(open_shop(spark, folder).funnel_events)


ORDERED_FUNNEL_SQL = f"""
WITH {_VISITOR_ACTIVITY_CTES},
pairs AS (
    SELECT min(date_key) FILTER (event_type = 'view') AS first_day, min(ms) FILTER (event_type = 'view') AS view_ms,
           list(ms) FILTER (event_type = 'addtocart') AS carts, list(ms) FILTER (event_type = 'transaction') AS sales
    FROM known GROUP BY visitor_id, item_id),
with_cart AS (SELECT *, list_min([t FOR t IN carts IF t >= view_ms]) AS cart_ms FROM pairs WHERE view_ms IS NOT NULL),
with_sale AS (SELECT *, list_min([t FOR t IN sales IF t >= cart_ms]) AS sale_ms FROM with_cart)
SELECT first_day AS date_key, count(*) AS viewed, count(cart_ms) AS carted, count(sale_ms) AS bought,
       median((sale_ms - view_ms)::DOUBLE) AS median_ms_to_buy
FROM with_sale GROUP BY ALL"""


def ordered_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the visitor-item pairs that reach view, add-to-cart and purchase in order, by first view date."""
    return conversion.ordered_funnel(open_shop(spark, folder).funnel_events)


CART_ABANDONMENT_SQL = f"""
WITH {_VISITOR_ACTIVITY_CTES},
carts AS (
    SELECT *, NOT EXISTS (FROM known s WHERE s.event_type = 'transaction' AND s.visitor_id = c.visitor_id
                          AND s.item_id = c.item_id AND s.ms - c.ms BETWEEN 0 AND 86400000) AS unsold
    FROM known c WHERE event_type = 'addtocart')
SELECT item_id, count(*) AS cart_adds, count(*) FILTER (unsold) AS abandoned,
       count(DISTINCT visitor_id) FILTER (unsold) AS abandoning_visitors, abandoned / cart_adds AS abandonment_rate
FROM carts GROUP BY item_id"""


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Count each item's add-to-cart events that were not followed by a purchase within 24 hours."""
    return conversion.cart_abandonment(open_shop(spark, folder).funnel_events)


COHORT_RETENTION_SQL = f"""
WITH {_VISITOR_ACTIVITY_CTES},
members AS (SELECT *, date_trunc('week', first_day)::DATE AS cohort_week FROM active),
cohorts AS (SELECT cohort_week, count(DISTINCT visitor_id) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_week, ((date_key - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT visitor_id) AS active_visitors,
       cohort_size, active_visitors / cohort_size AS retention
FROM members JOIN cohorts USING (cohort_week) GROUP BY cohort_week, weeks_since, cohort_size"""


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly retention for each weekly cohort of new visitors."""
    return visitors.cohort_retention(open_shop(spark, folder).event_rows)


ROLLING_ACTIVE_VISITORS_SQL = f"""
WITH {_VISITOR_ACTIVITY_CTES}
SELECT day AS date_key, count(DISTINCT visitor_id) FILTER (a.date_key = day) AS visitors_1d,
       count(DISTINCT visitor_id) FILTER (a.date_key > day - 7) AS visitors_7d,
       count(DISTINCT visitor_id) AS visitors_28d, count(DISTINCT visitor_id) FILTER (first_day = day) AS new_visitors,
       visitors_1d / visitors_28d AS stickiness
FROM (SELECT DISTINCT date_key AS day FROM active) JOIN active a ON a.date_key BETWEEN day - 27 AND day GROUP BY day"""


def rolling_active_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact daily, 7-day and 28-day active visitor counts."""
    return visitors.rolling_active(open_shop(spark, folder).event_rows)


CRAWLER_DETECTION_SQL = f"""
WITH {_VISITOR_ACTIVITY_CTES}
SELECT visitor_id, count(*) AS n_events, count(DISTINCT item_id) AS n_items, max(burst) AS peak_per_minute,
       peak_per_minute >= 20 AS is_crawler
FROM (SELECT *,
             count(*) OVER (PARTITION BY visitor_id ORDER BY ms RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS burst
      FROM known)
GROUP BY visitor_id"""


def crawler_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visitor's peak events per minute and flag likely crawlers by that rate."""
    return visitors.crawlers(open_shop(spark, folder).funnel_events)


SMOOTHED_ITEM_CONVERSION_SQL = f"""
WITH {SHOP_CTES},
rates AS (
    SELECT item_id, count(DISTINCT visitor_id) AS visitors,
           count(DISTINCT visitor_id) FILTER (event_type = 'transaction') AS buyers, buyers / visitors AS raw_rate
    FROM event_rows WHERE visitor_id IS NOT NULL AND item_id IS NOT NULL GROUP BY item_id),
fitted AS (
    SELECT if(count(DISTINCT raw_rate) > 1, avg(raw_rate), 0) AS m,
           if(count(DISTINCT raw_rate) > 1, greatest(0, m * (1 - m) / var_pop(raw_rate) - 1), 0) AS s
    FROM rates WHERE visitors >= 10)
SELECT rates.*, s AS prior_strength, (buyers + s * m) / (visitors + s) AS smoothed_rate FROM rates, fitted"""


def smoothed_item_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's conversion rate, smoothed with an empirical Bayes prior fitted across items."""
    return conversion.smoothed_item_conversion(open_shop(spark, folder).event_rows)
