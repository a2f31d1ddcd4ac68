"""Queries for the dashboard's eleven panels and two filter lists. They read only marts, never events."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.shop import (
    ADD_TO_CART,
    FUNNEL_STAGES,
    UNCATEGORIZED,
    VIEW,
    category_label,
    funnel_sums,
    is_event_type,
)
from funnelmart.functions.times import Period, date_to_time
from funnelmart.functions.values import matches_selection, safe_ratio
from funnelmart.operators.joins import union_with_label
from funnelmart.plans.marts import item_totals, with_parent_label

# The dashboard's initial date range.
DEFAULT_PERIOD = Period(date(2015, 5, 1), date(2015, 10, 1))


class Marts(Protocol):
    """The three marts that reports read, whether stored or derived on the fly.

    ``item_activity`` is the item fact table, or finer-grained rows that aggregate to it.
    """

    fact_daily_events: DataFrame
    item_activity: DataFrame
    dim_item: DataFrame


@dataclass(frozen=True)
class Selection:
    """The selected dashboard filters. ``None`` selects all values; see ``matches_selection`` for ``exact``."""

    period: Period = DEFAULT_PERIOD
    event_types: Collection[str] | None = (VIEW,)
    parents: Collection[str] | None = None
    exact: bool = False


def _filter_daily_events(marts: Marts, selection: Selection) -> DataFrame:
    is_selected_type = matches_selection(
        "event_type", selection.event_types, selection.exact
    )
    return marts.fact_daily_events.filter(
        selection.period.contains("date_key") & is_selected_type
    )


def _filter_item_activity(marts: Marts, selection: Selection) -> DataFrame:
    return marts.item_activity.filter(selection.period.contains("date_key"))


def _filter_by_selected_parents(
    df: DataFrame, marts: Marts, selection: Selection
) -> DataFrame:
    """Filter to items in the selected parent categories, skipping the dimension join if all are selected."""
    if selection.parents is None:
        return df
    is_selected = matches_selection(
        "parent_category", selection.parents, selection.exact
    )
    return (
        with_parent_label(df, marts.dim_item)
        .filter(is_selected)
        .drop("parent_category")
    )


def _daily_funnel(marts: Marts, selection: Selection) -> DataFrame:
    return (
        _filter_by_selected_parents(
            _filter_item_activity(marts, selection), marts, selection
        )
        .groupBy("date_key")
        .agg(*funnel_sums())
    )


def _viewed_items(marts: Marts, selection: Selection) -> DataFrame:
    viewed_items = item_totals(_filter_item_activity(marts, selection)).filter(
        F.col("views") > 0
    )
    return _filter_by_selected_parents(viewed_items, marts, selection).withColumn(
        "rate", safe_ratio("transactions", "views")
    )


def events_by_day(marts: Marts, selection: Selection) -> DataFrame:
    """Return daily event totals, one series per selected event type."""
    series = _filter_daily_events(marts, selection).withColumnRenamed(
        "event_type", "metric"
    )
    return series.select(date_to_time("date_key"), "metric", "total_events").orderBy(
        "time", "metric"
    )


def unique_visitors_by_day(
    marts: Marts, selection: Selection, event_types: Collection[str] = (VIEW,)
) -> DataFrame:
    """Return daily distinct visitor counts. ``event_types`` overrides the dashboard's event type filter."""
    series = _filter_daily_events(marts, replace(selection, event_types=event_types))
    renamed = series.withColumnsRenamed(
        {"event_type": "metric", "unique_visitors": "visitors"}
    )
    return renamed.select(date_to_time("date_key"), "metric", "visitors").orderBy(
        "time", "metric"
    )


def event_type_distribution(marts: Marts, selection: Selection) -> DataFrame:
    """Return the event count for each selected type, in descending order."""
    by_type = _filter_daily_events(marts, selection).groupBy(
        F.col("event_type").alias("metric")
    )
    return by_type.agg(F.sum("total_events").alias("value")).orderBy(
        F.desc("value"), "metric"
    )


def total(marts: Marts, selection: Selection, measure: str) -> DataFrame:
    """Return one row with the sum of a funnel ``measure`` and the latest date; both are null if no rows match."""
    activity = _filter_by_selected_parents(
        _filter_item_activity(marts, selection), marts, selection
    )
    return activity.agg(date_to_time(F.max("date_key")), F.sum(measure).alias("value"))


def conversion_by_day(
    marts: Marts,
    selection: Selection,
    parents: Collection[str] | None = (UNCATEGORIZED,),
) -> DataFrame:
    """Return daily sales as a percentage of views. ``parents`` overrides the dashboard's parent category filter."""
    funnel = _daily_funnel(marts, replace(selection, parents=parents))
    conversion_pct = safe_ratio("transactions", "views", scale=100)
    return funnel.select(
        date_to_time("date_key"), conversion_pct.alias("value")
    ).orderBy("time")


def funnel_by_day(
    marts: Marts,
    selection: Selection,
    parents: Collection[str] | None = (UNCATEGORIZED,),
) -> DataFrame:
    """Return one daily series per funnel stage. ``parents`` overrides the dashboard's parent category filter."""
    funnel = _daily_funnel(marts, replace(selection, parents=parents)).select(
        date_to_time("date_key"), *FUNNEL_STAGES
    )
    return funnel.unpivot("time", list(FUNNEL_STAGES), "metric", "value").orderBy(
        "time", "metric"
    )


def top_selling_items(marts: Marts, selection: Selection, k: int = 10) -> DataFrame:
    """Return the top ``k`` viewed items by sales. The limit is applied before the dimension lookup for labels."""
    sort_order = [F.desc("transactions"), F.col("item_id")]
    top_items = with_parent_label(
        _viewed_items(marts, selection).orderBy(*sort_order).limit(k), marts.dim_item
    )
    output_columns = [
        date_to_time("last_day"),
        "item_id",
        "parent_category",
        *FUNNEL_STAGES,
        F.col("rate").alias("conversion_rate"),
    ]
    return top_items.select(*output_columns).orderBy(*sort_order).limit(k)


def lowest_conversion_items(
    marts: Marts, selection: Selection, k: int = 10
) -> DataFrame:
    """Return the ``k`` viewed items with the fewest sales per view."""
    bottom_items = _viewed_items(marts, selection).orderBy("rate", "item_id").limit(k)
    item_label = F.col("item_id").cast("string")
    return bottom_items.select(
        date_to_time("last_day"),
        item_label.alias("metric"),
        F.col("rate").alias("value"),
    )


def visitors_and_item_reach(
    marts: Marts, selection: Selection, event_types: Collection[str] = (ADD_TO_CART,)
) -> DataFrame:
    """Return two daily series across all categories: visitors for ``event_types`` and distinct items viewed."""
    visitor_count = F.sum(
        F.when(
            matches_selection("event_type", event_types, selection.exact),
            F.col("unique_visitors"),
        )
    )
    item_count = F.sum(F.when(is_event_type(VIEW), F.col("unique_items")).otherwise(0))
    return (
        _filter_daily_events(marts, replace(selection, event_types=None))
        .groupBy(date_to_time("date_key"))
        .agg(visitor_count.alias("unique_visitors"), item_count.alias("unique_items"))
        .unpivot("time", ["unique_visitors", "unique_items"], "metric", "value")
        .orderBy("time", "metric")
    )


def event_type_values(marts: Marts) -> DataFrame:
    """Return the options for the event type filter."""
    return marts.fact_daily_events.select("event_type").distinct().orderBy("event_type")


def parent_category_values(marts: Marts) -> DataFrame:
    """Return the options for the parent category filter, sorted lexicographically."""
    return (
        marts.dim_item.select(category_label("parent_category_id"))
        .distinct()
        .orderBy("parent_category")
    )


def mart_coverage(marts: Marts) -> DataFrame:
    """Return the daily fact table's date range and row count, as a smoke check."""
    return marts.fact_daily_events.agg(
        F.min("date_key").alias("first_day"),
        F.max("date_key").alias("last_day"),
        F.count("*").alias("n_rows"),
    )


PANELS: dict[str, Callable[[Marts, Selection], DataFrame]] = {
    "events_by_day": events_by_day,
    "unique_visitors_by_day": unique_visitors_by_day,
    "event_type_distribution": event_type_distribution,
    "total_views": partial(total, measure="views"),
    "total_add_to_cart": partial(total, measure="add_to_cart"),
    "total_transactions": partial(total, measure="transactions"),
    "conversion_by_day": conversion_by_day,
    "funnel_by_day": funnel_by_day,
    "top_selling_items": top_selling_items,
    "lowest_conversion_items": lowest_conversion_items,
    "visitors_and_item_reach": visitors_and_item_reach,
    "event_type_values": lambda marts, _: event_type_values(marts),
    "parent_category_values": lambda marts, _: parent_category_values(marts),
}

# Column renames for panels that use other names for metric and value.
_SERIES_COLUMNS = {
    "events_by_day": {"total_events": "value"},
    "unique_visitors_by_day": {"visitors": "value"},
    "top_selling_items": {"item_id": "metric", "transactions": "value"},
    "event_type_values": {"event_type": "metric"},
    "parent_category_values": {"parent_category": "metric"},
}
_SERIES_TYPES = {"time": "timestamp_ntz", "metric": "string", "value": "double"}


def stack_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union all panels into one long-format table of ``panel, time, metric, value``."""

    def to_series_schema(name: str) -> DataFrame:
        renamed = panels[name].withColumnsRenamed(_SERIES_COLUMNS.get(name, {}))
        padded = renamed.withColumns(
            {
                column: F.lit(None)
                for column in _SERIES_TYPES
                if column not in renamed.columns
            }
        )
        return padded.select(
            *(
                F.col(column).cast(data_type)
                for column, data_type in _SERIES_TYPES.items()
            )
        )

    return union_with_label({name: to_series_schema(name) for name in panels}, "panel")
