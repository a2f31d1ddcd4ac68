"""Bounded-memory approximate aggregations for exploring normalized raw events before staging."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.shop import SESSION_GAP_MS
from funnelmart.functions.times import Period, calendar_periods, epoch_ms_to_date
from funnelmart.functions.values import all_not_null
from funnelmart.operators.timeline import followers
from funnelmart.plans.staging import filter_countable
from funnelmart.plans.visitors import dated
from funnelmart.runtime import materialize

# Base-2 logarithms of sketch sizes. The standard error is about 0.8% at 14 and 0.4% at 16.
DAILY_SKETCH_BITS = 14
MONTHLY_SKETCH_BITS = 16
DWELL_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

_MERGE_SALT_BUCKETS = 256


def _visitor_sketch_key() -> Column:
    """Hash non-null visitor IDs, because the sketches would ignore an empty string."""
    return F.when(F.col("visitor_id").isNotNull(), F.xxhash64("visitor_id"))


def _merge_salt() -> Column:
    """Return a salt that distributes the merge of a group's partial sketches (one per input split) across tasks."""
    return F.pmod(F.spark_partition_id(), _MERGE_SALT_BUCKETS)


def estimate_daily_uniques(events: DataFrame) -> DataFrame:
    """Estimate distinct visitors and items per day and event type.

    A theta sketch depends only on the set of values, so duplicates and row order do not affect the estimates.
    """
    sketch_inputs = {
        "approx_visitors": _visitor_sketch_key(),
        "approx_items": F.col("item_id"),
    }
    partial_sketches = (
        F.theta_sketch_agg(column, DAILY_SKETCH_BITS).alias(name)
        for name, column in sketch_inputs.items()
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, DAILY_SKETCH_BITS)).alias(name)
        for name in sketch_inputs
    )
    return (
        filter_countable(events)
        .groupBy(F.col("event_date").alias("date_key"), "event_type", _merge_salt())
        .agg(F.count("*").alias("raw_rows"), *partial_sketches)
        .groupBy("date_key", "event_type")
        .agg(F.sum("raw_rows").alias("raw_rows"), *estimates)
    )


def build_visitor_sketches(events: DataFrame) -> DataFrame:
    """Build partial HyperLogLog visitor sketches per day and event type, for ``merge_visitor_sketches``."""
    valid_events = dated(events).filter(all_not_null("event_type"))
    salted_groups = valid_events.groupBy(
        F.col("event_date").alias("date_key"), "event_type", _merge_salt().alias("lane")
    )
    return salted_groups.agg(
        F.hll_sketch_agg(_visitor_sketch_key(), DAILY_SKETCH_BITS).alias("sketch")
    ).drop("lane")


def merge_visitor_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into one per day and event type. Merging is idempotent, so visitors are not double-counted."""
    return sketches.groupBy("date_key", "event_type").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_visitors_by_period(sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate distinct visitors per week, per month and over ``period``, using only the daily sketches."""
    full_range = F.struct(
        F.lit("range").alias("grain"), F.lit(period.first_day).alias("period_start")
    )
    periods = F.array_append(
        calendar_periods("date_key", ("week", "month")), full_range
    )
    return (
        sketches.select("*", F.inline(periods))
        .filter((F.col("grain") != "range") | period.contains("date_key"))
        .groupBy("grain", "period_start", "event_type")
        .agg(
            F.count("*").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_visitors"),
        )
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the visitor union and intersection sizes for each pair of months. Only sketches are joined."""
    audiences = (
        dated(events)
        .groupBy(F.trunc("event_date", "month").alias("month"), _merge_salt())
        .agg(
            F.theta_sketch_agg(_visitor_sketch_key(), MONTHLY_SKETCH_BITS).alias(
                "sketch"
            )
        )
        .groupBy("month")
        .agg(F.theta_union_agg("sketch", MONTHLY_SKETCH_BITS).alias("sketch"))
    )
    monthly_sketches = materialize(audiences, "monthly-audiences")
    month_range = F.sequence(
        "month_a",
        monthly_sketches.agg(F.max("month")).scalar(),
        F.expr("INTERVAL 1 MONTH"),
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", MONTHLY_SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return (
        monthly_sketches.select(F.col("month").alias("month_a"))
        .withColumn("later", month_range)
        .select("month_a", F.explode("later").alias("month_b"))
        .filter(F.col("month_a") < F.col("month_b"))
        .join(monthly_sketches.toDF("month_b", "sketch_b"), "month_b")
        .join(monthly_sketches.toDF("month_a", "sketch_a"), "month_a")
        .select(
            "month_a",
            "month_b",
            union_size.alias("approx_either"),
            F.least(intersection_size, union_size).alias("approx_both"),
        )
    )


def heavy_hitters(
    events: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return all items and visitors with at least ``min_share`` of the rows, and none below ``min_share - max_error``.

    The error of a frequent-items sketch with m counters is at most 3.5 / m of the row count.
    """
    threshold = min_share - max_error / 2
    num_counters = math.ceil(3.5 / (max_error / 2))

    def find_frequent_values(kind: str, column: str) -> DataFrame:
        partial_sketch = F.call_function(
            "approx_top_k_accumulate", F.col(column), F.lit(num_counters)
        )
        merged_sketch = F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
        )
        top_k = F.call_function(
            "approx_top_k_estimate",
            merged_sketch,
            F.lit(math.ceil(1 / (min_share - max_error))),
        )
        # Group by a constant, because a global merge fails on a partition with no sketches.
        return (
            events.filter(all_not_null(column))
            .groupBy(_merge_salt())
            .agg(partial_sketch.alias("sketch"), F.count("*").alias("total_rows"))
            .groupBy(F.lit(kind).alias("kind"))
            .agg(top_k.alias("top"), F.sum("total_rows").alias("total_rows"))
            .select("kind", F.inline("top").alias("id", "approx_rows"), "total_rows")
            .filter(F.col("approx_rows") >= F.col("total_rows") * threshold)
            .withColumn("id", F.col("id").cast("string"))
        )

    return find_frequent_values("item", "item_id").union(
        find_frequent_values("visitor", "visitor_id")
    )


def dwell_quantiles(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate monthly quantiles of the time between events in a session, with rank error ``1 / accuracy``."""
    event_times = dated(events).select("visitor_id", "event_ms").distinct()
    gap_ms = F.col("next.event_ms") - F.col("event_ms")
    quantiles = F.percentile_approx(gap_ms, list(DWELL_QUANTILES.values()), accuracy)
    return (
        followers(event_times, "visitor_id", "event_ms", SESSION_GAP_MS)
        .groupBy(F.trunc(epoch_ms_to_date("event_ms"), "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_gaps"),
            *(quantiles[i].alias(name) for i, name in enumerate(DWELL_QUANTILES))
        )
    )
