"""Queries for individual dashboard panels with the default filters, and for a full dashboard refresh."""

from pyspark.sql import DataFrame, SparkSession

from funnelmart.functions.shop import ADD_TO_CART, TRANSACTION
from funnelmart.jobs import publish
from funnelmart.plans import dashboard
from funnelmart.plans.dashboard import Selection
from funnelmart.queries.shared_sql import (
    FUNNEL_COUNTS,
    IN_PERIOD,
    PARENT_LABEL_EXPR,
    SHOP_CTES,
)
from funnelmart.queries.shop import open_shop
from funnelmart.runtime import new_scratch_path

DEFAULT_SELECTION = Selection()
CARTS_AND_SALES_SELECTION = Selection(
    event_types=(ADD_TO_CART, TRANSACTION), parents=("1",)
)


def _selection_ctes(type_pattern: str, parent_pattern: str) -> str:
    return f"""{SHOP_CTES},
shown AS (SELECT *, date_key::TIMESTAMP AS time FROM labelled WHERE date_key {IN_PERIOD}),
of_types AS (SELECT *, event_type AS metric FROM shown WHERE regexp_matches(event_type, '{type_pattern}')),
of_parents AS (SELECT * FROM shown WHERE regexp_matches(parent_category, '{parent_pattern}')),
per_item AS (SELECT max(time) AS time, item_id, parent_category, {FUNNEL_COUNTS} FROM of_parents GROUP BY ALL),
uncategorized_days AS (SELECT time, {FUNNEL_COUNTS} FROM shown WHERE parent_category = 'UNCATEGORIZED' GROUP BY time)"""


_WITH_DEFAULT_SELECTION = f"WITH {_selection_ctes('view', '')}\n"


def _build_panel(name: str, spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.PANELS[name](
        open_shop(spark, folder, DEFAULT_SELECTION.period), DEFAULT_SELECTION
    )


EVENTS_BY_DAY_SQL = (
    _WITH_DEFAULT_SELECTION
    + "SELECT time, metric, count(*) AS total_events FROM of_types GROUP BY ALL ORDER BY ALL"
)


def events_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per day for each view event type."""
    return _build_panel("events_by_day", spark, folder)


UNIQUE_VISITORS_BY_DAY_SQL = f"""{_WITH_DEFAULT_SELECTION}
SELECT time, event_type AS metric, count(DISTINCT visitor_id) AS visitors
FROM shown WHERE contains(event_type, 'view') GROUP BY ALL ORDER BY ALL"""


def unique_visitors_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct visitors per day for each view event type."""
    return _build_panel("unique_visitors_by_day", spark, folder)


EVENT_TYPE_DISTRIBUTION_SQL = f"""{_WITH_DEFAULT_SELECTION}
SELECT metric, count(*) AS value FROM of_types GROUP BY ALL ORDER BY value DESC, metric"""


def event_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count events for each view event type."""
    return _build_panel("event_type_distribution", spark, folder)


TOTAL_VIEWS_SQL = (
    _WITH_DEFAULT_SELECTION
    + "SELECT max(time) AS time, sum(views)::BIGINT AS value FROM per_item"
)


def total_views(spark: SparkSession, folder: str) -> DataFrame:
    """Count views in the default date range."""
    return _build_panel("total_views", spark, folder)


TOTAL_ADD_TO_CART_SQL = (
    _WITH_DEFAULT_SELECTION
    + "SELECT max(time) AS time, sum(add_to_cart)::BIGINT AS value FROM per_item"
)


def total_add_to_cart(spark: SparkSession, folder: str) -> DataFrame:
    """Count add-to-cart events in the default date range."""
    return _build_panel("total_add_to_cart", spark, folder)


TOTAL_TRANSACTIONS_SQL = (
    _WITH_DEFAULT_SELECTION
    + "SELECT max(time) AS time, sum(transactions)::BIGINT AS value FROM per_item"
)


def total_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count transaction events in the default date range."""
    return _build_panel("total_transactions", spark, folder)


CONVERSION_BY_DAY_SQL = f"""{_WITH_DEFAULT_SELECTION}
SELECT time, if(views > 0, 100 * transactions / views, 0) AS value FROM uncategorized_days ORDER BY time"""


def conversion_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily view-to-transaction conversion percentage for uncategorized items."""
    return _build_panel("conversion_by_day", spark, folder)


FUNNEL_BY_DAY_SQL = f"""{_WITH_DEFAULT_SELECTION}
SELECT * FROM uncategorized_days UNPIVOT (value FOR metric IN (views, add_to_cart, transactions)) ORDER BY ALL"""


def funnel_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily view, add-to-cart and transaction counts for uncategorized items."""
    return _build_panel("funnel_by_day", spark, folder)


TOP_SELLING_ITEMS_SQL = f"""{_WITH_DEFAULT_SELECTION}
SELECT *, transactions / views AS conversion_rate FROM per_item
WHERE views > 0 ORDER BY transactions DESC, item_id LIMIT 10"""


def top_selling_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten viewed items by transaction count, with their conversion rates."""
    return _build_panel("top_selling_items", spark, folder)


LOWEST_CONVERSION_ITEMS_SQL = f"""{_WITH_DEFAULT_SELECTION}
SELECT time, item_id::VARCHAR AS metric, transactions / views AS value FROM per_item
WHERE views > 0 ORDER BY value, item_id LIMIT 10"""


def lowest_conversion_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten viewed items with the lowest conversion rates."""
    return _build_panel("lowest_conversion_items", spark, folder)


VISITORS_AND_ITEM_REACH_SQL = f"""{_WITH_DEFAULT_SELECTION}
SELECT time, unnest(['unique_visitors', 'unique_items']) AS metric, unnest([visitors, viewed])::BIGINT AS value
FROM (SELECT date_key::TIMESTAMP AS time, sum(if(contains(event_type, 'addtocart'), unique_visitors, NULL)) AS visitors,
             sum(if(event_type = 'view', unique_items, 0)) AS viewed
      FROM type_days WHERE date_key {IN_PERIOD} GROUP BY ALL)
ORDER BY time, metric"""


def visitors_and_item_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct add-to-cart visitors and distinct viewed items per day."""
    return _build_panel("visitors_and_item_reach", spark, folder)


EVENT_TYPE_VALUES_SQL = (
    _WITH_DEFAULT_SELECTION + "SELECT event_type FROM counted GROUP BY ALL ORDER BY ALL"
)


def event_type_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct event types across all dates."""
    return dashboard.event_type_values(open_shop(spark, folder))


PARENT_CATEGORY_VALUES_SQL = (
    _WITH_DEFAULT_SELECTION
    + f"SELECT DISTINCT {PARENT_LABEL_EXPR} AS parent_category FROM items ORDER BY ALL"
)


def parent_category_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct parent category labels in the item dimension."""
    return dashboard.parent_category_values(open_shop(spark, folder))


MART_COVERAGE_SQL = f"""
WITH {SHOP_CTES} SELECT min(date_key) AS first_day, max(date_key) AS last_day, count(*) AS n_rows FROM type_days"""


def mart_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first date, last date and row count of the daily fact table."""
    return dashboard.mart_coverage(open_shop(spark, folder))


_PANEL_QUERIES = {
    "events_by_day": ("time, metric, total_events", EVENTS_BY_DAY_SQL),
    "unique_visitors_by_day": ("time, metric, visitors", UNIQUE_VISITORS_BY_DAY_SQL),
    "event_type_distribution": ("NULL, metric, value", EVENT_TYPE_DISTRIBUTION_SQL),
    "total_views": ("time, NULL, value", TOTAL_VIEWS_SQL),
    "total_add_to_cart": ("time, NULL, value", TOTAL_ADD_TO_CART_SQL),
    "total_transactions": ("time, NULL, value", TOTAL_TRANSACTIONS_SQL),
    "conversion_by_day": ("time, NULL, value", CONVERSION_BY_DAY_SQL),
    "funnel_by_day": ("time, metric, value", FUNNEL_BY_DAY_SQL),
    "top_selling_items": (
        "time, item_id::VARCHAR, transactions",
        TOP_SELLING_ITEMS_SQL,
    ),
    "lowest_conversion_items": ("time, metric, value", LOWEST_CONVERSION_ITEMS_SQL),
    "visitors_and_item_reach": ("time, metric, value", VISITORS_AND_ITEM_REACH_SQL),
    "event_type_values": ("NULL, event_type, NULL", EVENT_TYPE_VALUES_SQL),
    "parent_category_values": (
        "NULL, parent_category, NULL",
        PARENT_CATEGORY_VALUES_SQL,
    ),
}
_PANEL_UNION = "\nUNION ALL ".join(
    f"SELECT '{panel}', {columns} FROM ({sql.removeprefix(_WITH_DEFAULT_SELECTION)})"
    for panel, (columns, sql) in _PANEL_QUERIES.items()
)
DASHBOARD_REFRESH_SQL = f"""
WITH {_selection_ctes("addtocart|transaction", "1")} SELECT * FROM ({_PANEL_UNION}) AS stacked(panel, time, metric, value)"""


def dashboard_refresh(
    spark: SparkSession, folder: str, selection: Selection = CARTS_AND_SALES_SELECTION
) -> DataFrame:
    """Write all panels and filter lists for ``selection`` from the stored marts and return their union."""
    warehouse = open_shop(spark, folder).warehouse(*publish.DASHBOARD_MARTS)
    return dashboard.stack_panels(
        publish.refresh_dashboard(
            warehouse, selection, new_scratch_path(spark, "dashboard")
        )
    )
