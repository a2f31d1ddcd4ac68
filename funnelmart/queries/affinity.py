"""Item affinity queries based on co-purchases, view transitions and audience overlap."""

from pyspark.sql import DataFrame, SparkSession

from funnelmart.plans import affinity
from funnelmart.queries.shared_sql import SHOP_CTES
from funnelmart.queries.shop import open_shop

_BASKET_CTES = f"""{SHOP_CTES},
baskets AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_orders
    FROM (SELECT DISTINCT transaction_id, item_id FROM event_rows
          WHERE event_type = 'transaction' AND transaction_id <> '' AND item_id IS NOT NULL)),
pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_orders, a.n_orders AS orders_a,
           b.n_orders AS orders_b
    FROM baskets a JOIN baskets b USING (transaction_id) WHERE a.item_id <> b.item_id
    GROUP BY ALL HAVING count(*) > 1)"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH {_BASKET_CTES}
SELECT *, pair_orders / orders_a AS confidence,
       pair_orders * (SELECT count(DISTINCT transaction_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM pairs WHERE item_a < item_b"""


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return item pairs purchased together in at least two orders."""
    return affinity.bought_together(open_shop(spark, folder).event_rows)


ITEM_PURCHASE_CLUSTERS_SQL = f"""
WITH RECURSIVE {_BASKET_CTES},
reached(item_id, other) AS (
    SELECT item_id, item_id FROM baskets UNION SELECT item_id, item_b FROM reached JOIN pairs ON item_a = other)
SELECT item_id, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reached GROUP BY item_id"""


def item_purchase_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster items into connected components linked by repeated co-purchases."""
    return affinity.purchase_clusters(open_shop(spark, folder).event_rows)


_VIEW_TRANSITION_CTES = f"""{SHOP_CTES},
viewed AS (
    SELECT DISTINCT visitor_id, ms, item_id FROM event_rows
    WHERE event_type = 'view' AND visitor_id IS NOT NULL AND ms IS NOT NULL AND item_id IS NOT NULL),
steps AS MATERIALIZED (
    SELECT item_id, next_item_id, count(*) AS n_steps, count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS share
    FROM (SELECT item_id, lead(item_id) OVER visit AS next_item_id, lead(ms) OVER visit - ms AS pause
          FROM viewed WINDOW visit AS (PARTITION BY visitor_id ORDER BY ms, item_id))
    WHERE pause <= 1800000 AND next_item_id <> item_id GROUP BY item_id, next_item_id)"""

NEXT_VIEWED_ITEMS_SQL = f"""
WITH {_VIEW_TRANSITION_CTES}
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY n_steps DESC, next_item_id))::INT AS position,
       next_item_id, n_steps, share
FROM steps QUALIFY position <= 5"""


def next_viewed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five items most often viewed immediately after each item."""
    return affinity.next_viewed(open_shop(spark, folder).event_rows)


_PAGERANK_ITERATION_CTES = ",".join(
    f"""
scores_{k + 1} AS MATERIALIZED (
    SELECT item_id, (0.15 + 0.85 * (SELECT coalesce(sum(score), 0) FROM scores_{k} ANTI JOIN steps USING (item_id)))
                    / count(*) OVER () + 0.85 * coalesce(received, 0) AS score
    FROM scores_0 LEFT JOIN (SELECT next_item_id, sum(score * share) AS received
                             FROM scores_{k} JOIN steps USING (item_id) GROUP BY ALL) ON next_item_id = item_id)"""
    for k in range(20)
)
ITEM_PAGERANK_SQL = f"""
WITH {_VIEW_TRANSITION_CTES},
scores_0 AS MATERIALIZED (SELECT item_id, 1 / count(*) OVER () AS score FROM viewed GROUP BY item_id),
{_PAGERANK_ITERATION_CTES}
SELECT * FROM scores_20"""


def item_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each viewed item's PageRank in the view transition graph."""
    return affinity.item_pagerank(open_shop(spark, folder).event_rows)


SIMILAR_ITEMS_BY_AUDIENCE_SQL = """
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY itemid) AS size
    FROM (SELECT DISTINCT itemid, visitorid FROM raw_events WHERE itemid IS NOT NULL AND visitorid IS NOT NULL)
    QUALIFY size >= 5)
SELECT a.itemid AS item_a, b.itemid AS item_b, count(*) AS shared_visitors,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b USING (visitorid) WHERE a.itemid < b.itemid
GROUP BY a.itemid, b.itemid, a.size, b.size HAVING 10 * count(*) >= 3 * (a.size + b.size - count(*))"""


def similar_items_by_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Return all item pairs whose visitor sets meet the Jaccard similarity threshold."""
    return affinity.similar_by_audience(open_shop(spark, folder).event_rows)
