"""Merchandising queries for item performance, categories and catalog history."""

from pyspark.sql import DataFrame, SparkSession

from funnelmart.functions.times import Period
from funnelmart.plans import catalog, categories, merchandising
from funnelmart.plans.dashboard import DEFAULT_PERIOD
from funnelmart.queries.shared_sql import (
    FUNNEL_COUNTS,
    IN_PERIOD,
    PARENT_LABEL_EXPR,
    SHOP_CTES,
    try_cast_bigint,
    price,
)
from funnelmart.queries.shop import open_shop
from funnelmart.schemas import ITEM_CATALOG, ITEM_PROPERTY_HISTORY

KPIS_BY_PARENT_SELECTION_SQL = f"""
WITH {SHOP_CTES},
choices AS (SELECT DISTINCT {PARENT_LABEL_EXPR} AS selection, unnest(['contains', 'exact']) AS match_mode FROM items),
per_label AS (
    SELECT parent_category, max(date_key) AS day, {FUNNEL_COUNTS} FROM labelled WHERE date_key {IN_PERIOD} GROUP BY ALL)
SELECT selection, match_mode, max(day) AS last_day, sum(views)::BIGINT AS views,
       sum(add_to_cart)::BIGINT AS add_to_cart, sum(transactions)::BIGINT AS transactions
FROM choices
LEFT JOIN per_label ON if(match_mode = 'exact', parent_category = selection, contains(parent_category, selection))
GROUP BY selection, match_mode"""


def kpis_by_parent_selection(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Precompute the dashboard's three funnel totals for each parent category filter value."""
    shop = open_shop(spark, folder, period)
    return merchandising.kpis_by_parent_selection(
        shop.item_activity, shop.dim_item, period
    )


PARENT_MONTH_CUBE_SQL = f"""
WITH {SHOP_CTES}
SELECT coalesce(label, 'ALL') AS parent_category, coalesce(period, 'ALL') AS month, {FUNNEL_COUNTS},
       count(DISTINCT item_id) AS n_items, if(views > 0, 100 * transactions / views, 0) AS conversion_pct
FROM (SELECT parent_category AS label, strftime(date_key, '%Y-%m') AS period, item_id, event_type FROM labelled)
GROUP BY CUBE (label, period) HAVING count(*) > 0"""


def parent_month_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate funnel metrics by parent category and month, including all subtotals."""
    shop = open_shop(spark, folder)
    return merchandising.parent_month_cube(shop.item_activity, shop.dim_item)


TOP_ITEMS_PER_PARENT_SQL = f"""
WITH {SHOP_CTES}
SELECT parent_category,
       (row_number() OVER (PARTITION BY parent_category ORDER BY transactions DESC, item_id))::INT AS position,
       * EXCLUDE parent_category, transactions / views AS conversion_rate
FROM (SELECT parent_category, item_id, {FUNNEL_COUNTS} FROM labelled WHERE date_key {IN_PERIOD} GROUP BY ALL)
WHERE views > 0 QUALIFY position <= 10"""


def top_items_per_parent(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the ten best-selling viewed items in each parent category."""
    shop = open_shop(spark, folder, period)
    return merchandising.top_items_per_parent(shop.item_activity, shop.dim_item, period)


ITEM_WEEKLY_MOVERS_SQL = f"""
WITH {SHOP_CTES},
weeks AS (
    SELECT date_trunc('week', date_key)::DATE AS week_start, item_id, count(*) AS views
    FROM counted WHERE event_type = 'view' GROUP BY ALL),
gains AS (
    SELECT w.*, coalesce(p.views, 0) AS previous_views, w.views - previous_views AS gain
    FROM weeks w LEFT JOIN weeks p ON p.item_id = w.item_id AND p.week_start = w.week_start - 7)
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, item_id))::INT AS position,
       * EXCLUDE week_start
FROM gains WHERE gain > 0 QUALIFY position <= 10"""


def item_weekly_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week's top ten items by week-over-week increase in views."""
    return merchandising.weekly_movers(open_shop(spark, folder).item_activity)


ITEM_ABC_CLASSES_SQL = f"""
WITH {SHOP_CTES},
ranked AS (
    SELECT *, row_number() OVER best AS position, sum(transactions) OVER best AS so_far,
           sum(transactions) OVER () AS sold
    FROM (SELECT item_id, {FUNNEL_COUNTS} FROM counted GROUP BY ALL)
    WINDOW best AS (ORDER BY transactions DESC, item_id))
SELECT item_id, transactions, position, if(sold > 0, so_far / sold, 0) AS cumulative_share,
       CASE WHEN transactions = 0 THEN 'C' WHEN 5 * (so_far - transactions) < 4 * sold THEN 'A'
            WHEN 20 * (so_far - transactions) < 19 * sold THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""


def item_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank items by transactions and classify by cumulative share: A (first 80%), B (next 15%) or C (the rest)."""
    return merchandising.abc_classes(open_shop(spark, folder).item_activity)


ITEM_CATALOG_WIDE_SQL = f"""
WITH {SHOP_CTES}
SELECT item_id, any_value(value) FILTER (property = 'title') AS title,
       any_value(value) FILTER (property = 'brand') AS brand,
       any_value({try_cast_bigint("value")}) FILTER (property = 'categoryid') AS category_id,
       any_value({price("value")}) FILTER (property = 'price') AS price,
       any_value(value = '1') FILTER (property = 'available' AND value IN ('0', '1')) AS available,
       count(*) AS n_properties
FROM current_values GROUP BY item_id"""


def item_catalog_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the catalog by pivoting current properties into one typed row per item."""
    shop = open_shop(spark, folder)
    return shop.rebuild(
        ITEM_CATALOG, catalog.build_wide_catalog(shop.stg_item_properties)
    )


_PROPERTY_VALUES_CTE = """
points AS (
    SELECT item_id, property, source_timestamp AS ms, min(value) AS value
    FROM changes WHERE source_timestamp IS NOT NULL GROUP BY ALL)"""

ITEM_PROPERTY_HISTORY_SQL = f"""
WITH {SHOP_CTES}, {_PROPERTY_VALUES_CTE},
starts AS (
    SELECT * FROM points WINDOW life AS (PARTITION BY item_id, property ORDER BY ms)
    QUALIFY row_number() OVER life = 1 OR value IS DISTINCT FROM lag(value) OVER life)
SELECT item_id, property, row_number() OVER versions AS version, value, ms AS valid_from_ms,
       lead(ms) OVER versions AS valid_to_ms
FROM starts WINDOW versions AS (PARTITION BY item_id, property ORDER BY ms)"""


def item_property_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the SCD Type 2 property history that staging discards, with a validity interval for each version."""
    shop = open_shop(spark, folder)
    return shop.rebuild(
        ITEM_PROPERTY_HISTORY, catalog.property_history(shop.property_changes)
    )


def _as_of_ctes(property_name: str) -> str:
    return f"""{SHOP_CTES}, {_PROPERTY_VALUES_CTE},
valued AS (
    SELECT e.*, p.value FROM counted e
    ASOF LEFT JOIN (FROM points WHERE property = '{property_name}') p ON e.item_id = p.item_id AND e.ms >= p.ms)"""


PARENT_FUNNEL_AS_OF_SQL = f"""
WITH {_as_of_ctes("categoryid")}
SELECT date_trunc('month', date_key)::DATE AS month_start,
       coalesce(parent_id::VARCHAR, 'UNCATEGORIZED') AS parent_category, count(*) AS total_events, {FUNNEL_COUNTS}
FROM valued LEFT JOIN tree ON category_id = {try_cast_bigint("value")} GROUP BY ALL"""


def parent_funnel_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly funnel metrics by each item's parent category as of the event time."""
    shop = open_shop(spark, folder)
    return catalog.parent_funnel_as_of(
        shop.funnel_events, shop.property_changes, shop.stg_category_tree
    )


ORDER_REVENUE_SQL = f"""
WITH {_as_of_ctes("price")}
SELECT transaction_id, min(date_key) AS order_date, count(*) AS n_lines, count({price("value")}) AS priced_lines,
       count(DISTINCT visitor_id) AS n_visitors, sum({price("value")})::DECIMAL(22, 2) AS revenue
FROM valued WHERE event_type = 'transaction' AND transaction_id <> '' GROUP BY transaction_id"""


def order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue per order using item prices as of the transaction time."""
    shop = open_shop(spark, folder)
    return catalog.order_revenue(shop.funnel_events, shop.property_changes)


OUT_OF_STOCK_VIEWS_SQL = f"""
WITH {_as_of_ctes("available")}
SELECT item_id, count(*) AS views, count(*) FILTER (value = '0') AS unavailable_views,
       count(*) FILTER (value IS NULL OR value NOT IN ('0', '1')) AS unknown_views,
       count(DISTINCT visitor_id) FILTER (value = '0') AS affected_visitors
FROM valued WHERE event_type = 'view' GROUP BY item_id HAVING unavailable_views > 0"""


def out_of_stock_views(spark: SparkSession, folder: str) -> DataFrame:
    """Count the views each item received while out of stock."""
    shop = open_shop(spark, folder)
    return catalog.out_of_stock_views(shop.funnel_events, shop.property_changes)


_ANCESTORS_CTE = """
above(category_id, ancestor) AS (
    SELECT category_id, category_id FROM tree
    UNION SELECT above.category_id, parent_id
          FROM above JOIN tree ON tree.category_id = ancestor AND parent_id NOTNULL)"""

CATEGORY_PATHS_SQL = f"""
WITH RECURSIVE {SHOP_CTES}, {_ANCESTORS_CTE},
rooted(category_id, root_id, depth, path) AS (
    SELECT category_id, category_id, 0, category_id::VARCHAR FROM tree WHERE parent_id IS NULL
    UNION ALL SELECT tree.category_id, root_id, depth + 1, path || '/' || tree.category_id
              FROM rooted JOIN tree ON parent_id = rooted.category_id),
orphans AS (SELECT category_id FROM above WHERE ancestor NOT IN (SELECT category_id FROM tree))
SELECT category_id, parent_id,
       CASE WHEN root_id IS NOT NULL THEN 'rooted' WHEN category_id IN (FROM orphans) THEN 'orphan' ELSE 'cycle' END
           AS status, root_id, depth, path
FROM tree LEFT JOIN rooted USING (category_id)"""


def category_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's root, depth and path, flagging cycles and orphans."""
    return categories.category_paths(open_shop(spark, folder).stg_category_tree)


CATEGORY_SUBTREE_FUNNEL_SQL = f"""
WITH RECURSIVE {SHOP_CTES}, {_ANCESTORS_CTE}
SELECT ancestor AS category_id, {FUNNEL_COUNTS}, count(DISTINCT visitor_id) AS n_visitors,
       count(DISTINCT item_id) AS n_items
FROM above LEFT JOIN (FROM items JOIN counted USING (item_id)) USING (category_id)
WHERE ancestor IN (SELECT category_id FROM tree) GROUP BY ancestor"""


def category_subtree_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate funnel metrics for each category, including its descendants."""
    shop = open_shop(spark, folder)
    return categories.subtree_funnel(
        shop.funnel_events, shop.dim_item, shop.stg_category_tree
    )
