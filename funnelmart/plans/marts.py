"""The star schema: two dimensions and two daily fact tables. ``events`` arguments are countable staged events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.shop import (
    CATEGORY_PROPERTY,
    FUNNEL_STAGES,
    category_label,
    funnel_counts,
    funnel_sums,
    is_event_type,
)
from funnelmart.functions.times import calendar_names, calendar_parts
from funnelmart.functions.values import parse_id
from funnelmart.operators.joins import join_skewed
from funnelmart.schemas import DIM_DATE, DIM_ITEM, FACT_ITEM_DAILY


def dim_date(observed: DataFrame) -> DataFrame:
    """Build the date dimension with one row per observed ``date_key``; gaps are not filled."""
    dates = observed.select("date_key").distinct()
    return dates.withColumns(
        calendar_parts("date_key") | calendar_names("date_key")
    ).select(*DIM_DATE.schema.names)


def filter_category_properties(properties: DataFrame) -> DataFrame:
    """Return the property rows that assign an item to a category."""
    return properties.filter(F.col("property") == CATEGORY_PROPERTY)


def with_parent_category(df: DataFrame, tree: DataFrame) -> DataFrame:
    """Add the ``parent_category_id`` of each ``category_id``; null for roots and unknown categories."""
    parents = tree.select("category_id", F.col("parent_id").alias("parent_category_id"))
    return join_skewed(df, parents, ["category_id"], "left")


def dim_item(properties: DataFrame, tree: DataFrame) -> DataFrame:
    """Build the item dimension (current category and its direct parent) from the staged properties and tree."""
    items = filter_category_properties(properties).select(
        "item_id",
        parse_id("value").alias("category_id"),
        F.col("property_ts").alias("updated_at"),
    )
    return with_parent_category(items, tree).select(*DIM_ITEM.schema.names)


def find_unparseable_categories(properties: DataFrame) -> DataFrame:
    """Return staged category rows whose value is neither empty nor an integer, giving a null ``category_id``."""
    return filter_category_properties(properties).filter(
        (F.col("value") != "") & parse_id("value").isNull()
    )


def find_reparented_items(items: DataFrame, tree: DataFrame) -> DataFrame:
    """Return dimension rows whose parent differs in ``tree``, with the previous parent as ``old_parent_id``."""
    joined = with_parent_category(
        items.withColumnRenamed("parent_category_id", "old_parent_id"), tree
    )
    return joined.filter(
        ~F.col("old_parent_id").eqNullSafe(F.col("parent_category_id"))
    )


def fact_daily_events(events: DataFrame, apart: bool = False) -> DataFrame:
    """Count events, distinct visitors and distinct items per day and event type.

    With two distinct counts, Spark expands every event into three wide rows. Setting ``apart`` computes
    them in separate aggregations, which shuffles less and suits events that are cheap to scan twice.
    """
    grouped = events.groupBy(F.col("event_date").alias("date_key"), "event_type")
    total_events = F.count("*").alias("total_events")
    unique_visitors = F.count_distinct("visitor_id").alias("unique_visitors")
    unique_items = F.count_distinct("item_id").alias("unique_items")
    if apart:
        return grouped.agg(total_events, unique_visitors).join(
            grouped.agg(unique_items), ["date_key", "event_type"]
        )
    return grouped.agg(total_events, unique_visitors, unique_items)


def fact_item_daily(events: DataFrame) -> DataFrame:
    """Count views, cart adds and sales per day and item; groups with only other event types get zero counts."""
    return events.groupBy(F.col("event_date").alias("date_key"), "item_id").agg(
        *funnel_counts()
    )


def item_contributions(events: DataFrame) -> DataFrame:
    """Return the item fact measures at event grain. Reports that only sum them can use this to avoid a shuffle."""
    measures = (
        is_event_type(event_type).cast("long").alias(measure)
        for measure, event_type in FUNNEL_STAGES.items()
    )
    return events.select(F.col("event_date").alias("date_key"), "item_id", *measures)


def item_totals(item_daily: DataFrame) -> DataFrame:
    """Aggregate the item fact table per item, with the latest activity date as ``last_day``."""
    return item_daily.groupBy("item_id").agg(
        F.max("date_key").alias("last_day"), *funnel_sums()
    )


def with_parent_label(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add each ``item_id``'s current ``parent_category``; items missing from the dimension are kept."""
    parents = items.select("item_id", "parent_category_id")
    return join_skewed(df, parents, ["item_id"], "left").select(
        *df.columns, category_label("parent_category_id")
    )


def diff_item_fact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that differ between two item fact snapshots, with the ``change`` type and the new counts."""
    key_columns = list(FACT_ITEM_DAILY.key)
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        before.select(*key_columns, F.struct(*FUNNEL_STAGES).alias("old"))
        .join(
            after.select(*key_columns, F.struct(*FUNNEL_STAGES).alias("new")),
            key_columns,
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .select(*key_columns, change_type.alias("change"), "new.*")
    )
