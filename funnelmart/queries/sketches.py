"""Approximate queries that run in bounded memory. Tests compare their estimates with exact results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.functions.times import Period
from funnelmart.jobs.sketches import (
    VISITOR_SKETCHES,
    add_to_visitor_sketches,
    refresh_visitor_sketches,
)
from funnelmart.plans import sketches
from funnelmart.plans.dashboard import DEFAULT_PERIOD
from funnelmart.queries.shop import StoredShop, open_shop
from funnelmart.runtime import get_partition_values


def approx_daily_uniques(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct visitors and items per date and event type directly from raw events."""
    return sketches.estimate_daily_uniques(open_shop(spark, folder).event_rows)


def visitor_sketch_rollup(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate distinct visitors per week, month and ``period`` from incrementally merged daily sketches."""
    shop = open_shop(spark, folder)
    warehouse = shop.warehouse()
    if isinstance(shop, StoredShop):
        refresh_visitor_sketches(warehouse)
    else:
        for batch in sorted(get_partition_values(shop.raw_events, "ingestion_date")):
            add_to_visitor_sketches(
                warehouse, shop.raw_events.filter(F.col("ingestion_date") == batch)
            )
    return sketches.estimate_visitors_by_period(
        warehouse[VISITOR_SKETCHES].read(), period
    )


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the visitor overlap between each pair of months."""
    return sketches.audience_overlap(open_shop(spark, folder).event_rows)


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the items and visitors that account for at least 0.5% of raw rows."""
    return sketches.heavy_hitters(open_shop(spark, folder).event_rows)


def approx_dwell_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the monthly median and tail quantiles of the dwell time between a visitor's events."""
    return sketches.dwell_quantiles(open_shop(spark, folder).event_rows)
