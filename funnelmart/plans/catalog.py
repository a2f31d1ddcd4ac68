"""Catalog history and point-in-time joins of events to item properties.

``changes`` is the full property change log from ``staging.normalize_properties``; ``events`` are
countable staged events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.shop import (
    CATEGORY_PROPERTY,
    VIEW,
    category_label,
    funnel_counts,
    funnel_sums,
    is_order_line,
    is_event_type,
)
from funnelmart.functions.values import parse_id, parse_price
from funnelmart.operators.timeline import join_as_of, value_versions
from funnelmart.plans.marts import with_parent_category


def _parse_availability(value: Column) -> Column:
    """Parse the ``available`` property as a boolean; values other than "1" and "0" become null."""
    return F.when(value == "1", True).when(value == "0", False)


def build_wide_catalog(properties: DataFrame) -> DataFrame:
    """Pivot staged properties into one typed row per item. Unparseable values become null."""

    def get_property(name: str) -> Column:
        return F.max(F.when(F.col("property") == name, F.col("value")))

    return properties.groupBy("item_id").agg(
        get_property("title").alias("title"),
        get_property("brand").alias("brand"),
        parse_id(get_property(CATEGORY_PROPERTY)).alias("category_id"),
        parse_price(get_property("price")).alias("price"),
        _parse_availability(get_property("available")).alias("available"),
        F.count("*").alias("n_properties"),
    )


def _dedup_property_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate by item, property and millisecond, keeping the smallest value regardless of batch."""
    timestamped = changes.withColumnRenamed("source_timestamp", "event_ms").filter(
        F.col("event_ms").isNotNull()
    )
    return timestamped.groupBy("event_ms", "item_id", "property").agg(
        F.min("value").alias("value")
    )


def property_history(changes: DataFrame) -> DataFrame:
    """Return every historical value of each item property with its validity interval."""
    return value_versions(
        _dedup_property_changes(changes), ["item_id", "property"], "event_ms", "value"
    )


def with_property_as_of(events: DataFrame, changes: DataFrame, name: str) -> DataFrame:
    """Add the ``value`` of the item property ``name`` as of each event's timestamp."""
    return join_as_of(
        events,
        _dedup_property_changes(changes.filter(F.col("property") == name)),
        "item_id",
        "event_ms",
        "value",
    )


def parent_funnel_as_of(
    events: DataFrame, changes: DataFrame, tree: DataFrame
) -> DataFrame:
    """Compute the monthly funnel per parent category, using each item's category as of the event time."""
    categorized = with_property_as_of(
        events.select("item_id", "event_ms", "event_date", "event_type"),
        changes,
        CATEGORY_PROPERTY,
    )
    by_category = categorized.groupBy(
        F.trunc("event_date", "month").alias("month_start"), "value"
    ).agg(F.count("*").alias("total_events"), *funnel_counts())
    return (
        with_parent_category(
            by_category.withColumn("category_id", parse_id("value")), tree
        )
        .groupBy("month_start", category_label("parent_category_id"))
        .agg(F.sum("total_events").alias("total_events"), *funnel_sums())
    )


def order_revenue(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute revenue per order, using each line's price at the time of sale."""
    order_lines = events.filter(is_order_line()).select(
        "transaction_id", "visitor_id", "item_id", "event_ms", "event_date"
    )
    priced_lines = with_property_as_of(order_lines, changes, "price").withColumn(
        "price", parse_price("value")
    )
    return priced_lines.groupBy("transaction_id").agg(
        F.min("event_date").alias("order_date"),
        F.count("*").alias("n_lines"),
        F.count("price").alias("priced_lines"),
        F.count_distinct("visitor_id").alias("n_visitors"),
        F.sum("price").alias("revenue"),
    )


def out_of_stock_views(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Count views and affected visitors for each item that was viewed while out of stock."""
    views = events.filter(is_event_type(VIEW)).select(
        "visitor_id", "item_id", "event_ms"
    )
    in_stock = _parse_availability(F.col("value"))
    return (
        with_property_as_of(views, changes, "available")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("views"),
            F.count_if(~in_stock).alias("unavailable_views"),
            F.count_if(in_stock.isNull()).alias("unknown_views"),
            F.count_distinct(F.when(~in_stock, F.col("visitor_id"))).alias(
                "affected_visitors"
            ),
        )
        .filter(F.col("unavailable_views") > 0)
    )
