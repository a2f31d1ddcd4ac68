"""View-to-purchase conversion metrics, tracked per visitor and item."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.shop import (
    ADD_TO_CART,
    CART_LIFETIME_MS,
    TRANSACTION,
    VIEW,
    is_event_type,
)
from funnelmart.functions.times import epoch_ms_to_date
from funnelmart.functions.values import all_not_null
from funnelmart.operators.joins import join_skewed
from funnelmart.operators.ranking import exact_median
from funnelmart.operators.timeline import next_time_where
from funnelmart.runtime import materialize

VISITOR_ITEM_KEY = ["visitor_id", "item_id"]


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count the visitor-item pairs that reach view, cart add and purchase in order, by first view date.

    A single aggregation finds the carted pairs. Only the few with a purchase go through the per-step joins.
    """
    valid_events = events.filter(all_not_null(*VISITOR_ITEM_KEY, "event_ms"))

    def event_time(event_type: str) -> Column:
        return F.when(is_event_type(event_type), F.col("event_ms"))

    def join_next_step(previous_step: DataFrame, event_type: str) -> DataFrame:
        """Find each pair's first ``event_type`` event at or after its previous step, dropping pairs with none."""
        later_events = join_skewed(
            valid_events.filter(is_event_type(event_type)),
            previous_step,
            VISITOR_ITEM_KEY,
        ).filter(F.col("event_ms") >= F.col("step_ms"))
        return later_events.groupBy(*VISITOR_ITEM_KEY, "view_ms").agg(
            F.min("event_ms").alias("step_ms")
        )

    first_view = F.min(event_time(VIEW))
    pairs = valid_events.groupBy(*VISITOR_ITEM_KEY).agg(
        first_view.alias("view_ms"),
        (F.max(event_time(ADD_TO_CART)) >= first_view).alias("carted"),
        (F.max(event_time(TRANSACTION)) >= first_view).alias("sold"),
    )
    viewed_pairs = pairs.filter(F.col("view_ms").isNotNull())
    candidate_pairs = viewed_pairs.filter("carted AND sold").select(
        *VISITOR_ITEM_KEY, "view_ms", F.col("view_ms").alias("step_ms")
    )

    view_date = epoch_ms_to_date("view_ms").alias("date_key")
    conversion_times = join_next_step(
        join_next_step(candidate_pairs, ADD_TO_CART), TRANSACTION
    ).select(view_date, (F.col("step_ms") - F.col("view_ms")).alias("wait"))
    return (
        viewed_pairs.groupBy(view_date)
        .agg(F.count("*").alias("viewed"), F.count_if("carted").alias("carted"))
        .join(exact_median(conversion_times, ["date_key"], "wait"), "date_key", "left")
        .withColumnsRenamed({"n": "bought", "median": "median_ms_to_buy"})
        .fillna(0, "bought")
    )


def filter_carts_and_sales(events: DataFrame) -> DataFrame:
    """Return the cart adds and sales with a non-null visitor, item and timestamp."""
    is_relevant = all_not_null(*VISITOR_ITEM_KEY, "event_ms") & F.col(
        "event_type"
    ).isin(ADD_TO_CART, TRANSACTION)
    return events.filter(is_relevant).select(
        *VISITOR_ITEM_KEY, "event_type", "event_ms", "event_date"
    )


def cart_outcomes(events: DataFrame, lifetime_ms: int = CART_LIFETIME_MS) -> DataFrame:
    """Match each cart add in deduplicated events to its first sale within ``lifetime_ms`` (``sale_ms``, or null)."""
    matched = next_time_where(
        filter_carts_and_sales(events),
        VISITOR_ITEM_KEY,
        "event_ms",
        is_event_type(TRANSACTION),
        lifetime_ms,
        "sale_ms",
    )
    return matched.filter(is_event_type(ADD_TO_CART)).select(
        *VISITOR_ITEM_KEY,
        F.col("event_ms").alias("cart_ms"),
        "sale_ms",
        F.when(F.col("sale_ms").isNull(), "abandoned")
        .otherwise("bought")
        .alias("outcome"),
        F.col("event_date").alias("cart_date"),
    )


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Compute cart abandonment per item. A cart add is abandoned if no sale follows within a day."""
    is_abandoned = F.col("sale_ms").isNull()
    return (
        cart_outcomes(events)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("cart_adds"),
            F.count_if(is_abandoned).alias("abandoned"),
            F.count_distinct(F.when(is_abandoned, F.col("visitor_id"))).alias(
                "abandoning_visitors"
            ),
        )
        .withColumn("abandonment_rate", F.col("abandoned") / F.col("cart_adds"))
    )


def smoothed_item_conversion(events: DataFrame, min_visitors: int = 10) -> DataFrame:
    """Compute each item's visitor conversion rate, shrinking low-traffic items toward the catalogue mean.

    The beta prior is fitted by the method of moments to items with at least ``min_visitors`` visitors.
    """
    pairs = (
        events.filter(all_not_null(*VISITOR_ITEM_KEY))
        .groupBy(*VISITOR_ITEM_KEY)
        .agg(F.bool_or(is_event_type(TRANSACTION)).alias("bought"))
    )
    counts = pairs.groupBy("item_id").agg(
        F.count("*").alias("visitors"), F.count_if("bought").alias("buyers")
    )
    item_rates = materialize(
        counts.withColumn("raw_rate", F.col("buyers") / F.col("visitors")), "item-rates"
    )

    moments = [
        F.avg("raw_rate"),
        F.var_pop("raw_rate"),
        F.min("raw_rate") < F.max("raw_rate"),
    ]
    mean, variance, rates_differ = (
        item_rates.filter(F.col("visitors") >= min_visitors).agg(*moments).head()
    )
    mean, prior_strength = (
        (mean, max(0.0, mean * (1 - mean) / variance - 1))
        if rates_differ
        else (0.0, 0.0)
    )
    smoothed_rate = (F.col("buyers") + prior_strength * mean) / (
        F.col("visitors") + prior_strength
    )
    return item_rates.withColumns(
        {"prior_strength": F.lit(prior_strength), "smoothed_rate": smoothed_rate}
    )
