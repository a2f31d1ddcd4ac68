"""Normalize and deduplicate raw data into staging tables with one row per event, item property or category."""

from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmart.functions.shop import (
    FUNNEL_STAGES,
    event_key,
    normalize_event_type,
    transaction_key,
)
from funnelmart.functions.times import (
    epoch_ms_to_date,
    epoch_ms_to_timestamp,
    is_valid_epoch_ms,
)
from funnelmart.functions.values import all_not_null
from funnelmart.operators.joins import explode_range, semi_join_by_hash
from funnelmart.operators.ranking import first_per_key
from funnelmart.operators.sizing import (
    group_by_near_unique_keys,
    repartition_by_key_range,
)
from funnelmart.schemas import RAW_EVENTS


def with_ingestion_date(df: DataFrame, batch: date) -> DataFrame:
    """Add the batch date as the ``ingestion_date`` column."""
    return df.withColumn("ingestion_date", F.lit(batch))


def event_key_columns() -> list[Column]:
    """Return the deduplication key for raw events. The event type is not part of the key."""
    return [
        F.col("timestamp"),
        F.col("visitorid"),
        F.col("itemid"),
        transaction_key("transactionid"),
    ]


def _event_dedup_order() -> list[Column]:
    """Return the sort order for deduplication: earliest batch first, with deterministic tie-breakers."""
    return [
        F.col("ingestion_date"),
        normalize_event_type("event").asc_nulls_last(),
        F.asc_nulls_last("transactionid"),
    ]


def normalize_events(raw_events: DataFrame) -> DataFrame:
    """Convert raw events to the staging schema without deduplicating."""
    return raw_events.select(
        event_key("timestamp", "visitorid", "itemid", "transactionid").alias(
            "event_id"
        ),
        F.col("visitorid").alias("visitor_id"),
        normalize_event_type("event").alias("event_type"),
        F.col("itemid").alias("item_id"),
        F.col("transactionid").alias("transaction_id"),
        epoch_ms_to_timestamp("timestamp").alias("event_ts"),
        epoch_ms_to_date("timestamp").alias("event_date"),
        "ingestion_date",
        F.col("timestamp").alias("event_ms"),
    )


def to_raw_events(staged_events: DataFrame) -> DataFrame:
    """Convert staged events back to the raw schema so they can be deduplicated together with incoming rows."""
    reordered = staged_events.select(
        "event_ms",
        "visitor_id",
        "event_type",
        "item_id",
        "transaction_id",
        "ingestion_date",
    )
    return reordered.toDF(*RAW_EVENTS.schema.names)


def dedup_events(raw_events: DataFrame) -> DataFrame:
    """Deduplicate raw events, keeping one row per event key."""
    return first_per_key(raw_events, event_key_columns(), _event_dedup_order())


def build_staged_events(raw_events: DataFrame) -> DataFrame:
    """Deduplicate and normalize raw events. Events with a null timestamp, type or item are staged too."""
    return normalize_events(dedup_events(raw_events))


def is_countable() -> Column:
    """Check that a staged event has the valid timestamp, type and item that the fact tables require."""
    return all_not_null("event_ms", "event_type", "item_id") & is_valid_epoch_ms(
        "event_ms"
    )


def filter_countable(staged_events: DataFrame) -> DataFrame:
    """Return the staged events that are valid for the fact tables."""
    return staged_events.filter(is_countable())


def funnel_events(raw_events: DataFrame) -> DataFrame:
    """Return deduplicated countable events for funnel reports, mapping non-funnel event types to ``other``.

    This lets a row's precedence be encoded as one integer, from its batch and its type's sort position
    among the stages and the gaps between them. A hash aggregate finds the minimum, avoiding a window's two sorts.
    The rows are counted first so that larger inputs get more tasks rather than larger hash tables.
    """
    stages = sorted(FUNNEL_STAGES.values())
    types_by_rank = [
        "other",
        *(name for stage in stages for name in (stage, "other")),
        None,
    ]
    event_type = normalize_event_type("event")
    type_rank = sum(
        (event_type >= stage).cast("int") + (event_type > stage).cast("int")
        for stage in stages
    )
    precedence = F.unix_date("ingestion_date") * len(types_by_rank) + F.coalesce(
        type_rank, F.lit(types_by_rank.index(None))
    )
    dedup_keys = ["event_ms", "visitor_id", "item_id", "transaction_id"]
    encoded = raw_events.select(*event_key_columns(), precedence).toDF(
        *dedup_keys, "precedence"
    )
    deduplicated = group_by_near_unique_keys(encoded, dedup_keys).agg(
        F.min("precedence").alias("precedence")
    )
    derived_columns = {
        "event_type": F.get(
            F.lit(types_by_rank), F.pmod("precedence", len(types_by_rank))
        ),
        "event_date": epoch_ms_to_date("event_ms"),
        "ingestion_date": F.date_from_unix_date(
            F.floor(F.col("precedence") / len(types_by_rank)).cast("int")
        ),
    }
    return filter_countable(
        deduplicated.withColumns(derived_columns).drop("precedence")
    )


def event_reject_reason() -> Column:
    """Return the reason a raw event is not countable, or null if it is valid."""
    return (
        F.when(F.col("timestamp").isNull(), "null_timestamp")
        .when(F.col("event").isNull(), "null_type")
        .when(F.col("itemid").isNull(), "null_item")
        .when(~is_valid_epoch_ms("timestamp"), "clock_out_of_range")
    )


def filter_rejected(df: DataFrame, reject_reason: Column) -> DataFrame:
    """Return the rows with a non-null ``reject_reason``, added as the ``reason`` column."""
    return df.withColumn("reason", reject_reason).filter(F.col("reason").isNotNull())


def find_uncountable_events(raw_events: DataFrame) -> DataFrame:
    """Return deduplicated rows that fail validation, with the ``reason``. Only keys with an invalid row are ranked."""
    candidates = semi_join_by_hash(
        raw_events,
        filter_rejected(raw_events, event_reject_reason()),
        event_key_columns(),
    )
    return filter_rejected(dedup_events(candidates), event_reject_reason())


def rank_raw_events(raw_events: DataFrame) -> DataFrame:
    """Rank raw rows for deduplication, adding a ``copies`` count, a ``wins`` flag and the event's ``first_batch``.

    ``wins`` marks the row to keep. The ranking feeds both ``select_staged_events`` and ``select_rejected_events``.
    Exact duplicates are ranked as one row, however many there are. Rows are range-partitioned by timestamp,
    so the staged events can be written by date without another shuffle.
    """
    dedup_keys = ["timestamp", "visitorid", "itemid", "_transaction"]
    keyed = raw_events.select(
        *RAW_EVENTS.schema.names, transaction_key("transactionid").alias("_transaction")
    )
    partitioned = repartition_by_key_range(keyed, dedup_keys, "copies")
    dedup_window = Window.partitionBy(*dedup_keys).orderBy(
        *_event_dedup_order(), F.asc_nulls_last("event")
    )
    is_first_row = F.row_number().over(dedup_window) == 1
    ranked_events = partitioned.withColumns(
        {
            "wins": is_first_row,
            "first_batch": F.first("ingestion_date").over(dedup_window),
        }
    )
    return ranked_events.drop("_transaction")


def select_staged_events(ranked_events: DataFrame) -> DataFrame:
    """Select and normalize the top-ranked row of each event."""
    return normalize_events(ranked_events.filter("wins"))


def select_rejected_events(ranked_events: DataFrame) -> DataFrame:
    """Select the duplicate and invalid ranked rows, one row per rejected copy, with the ``reason``."""
    retained_count = F.col("wins").cast("long")
    in_first_batch = F.col("ingestion_date") == F.col("first_batch")
    duplicate_reason = F.when(in_first_batch, "repeat_in_batch").otherwise(
        "repeat_of_earlier_batch"
    )
    reject_counts = F.array(
        F.struct(
            duplicate_reason.alias("reason"),
            (F.col("copies") - retained_count).alias("n_rows"),
        ),
        F.struct(event_reject_reason().alias("reason"), retained_count.alias("n_rows")),
    )
    rejected = ranked_events.select(
        *RAW_EVENTS.schema.names, F.inline(reject_counts)
    ).filter(F.col("reason").isNotNull())
    return explode_range(rejected, F.col("n_rows"), "copy").select(
        *RAW_EVENTS.schema.names, "reason"
    )


def find_rejected_events(raw_events: DataFrame) -> DataFrame:
    """Return every raw row excluded from the fact tables, unchanged, with the ``reason``."""
    return select_rejected_events(rank_raw_events(raw_events))


class PropertyPolicy(Enum):
    """Conflict resolution policy for an item property that appears in multiple batches."""

    LAST_BATCH = "last_batch"  # the latest batch overwrites, even with an older value
    EVENT_TIME = "event_time"  # keep the latest value by event time, as if all rows arrived in one batch

    def precedence(self) -> list[Column]:
        """Return the sort order that puts the current row first. A null timestamp is treated as the latest."""
        event_time_order = [
            F.desc_nulls_first("source_timestamp"),
            F.asc_nulls_last("value"),
        ]
        if self is PropertyPolicy.LAST_BATCH:
            return [F.desc("ingestion_date"), *event_time_order]
        return [*event_time_order, F.asc("ingestion_date")]

    def may_beat(self, batch: date) -> Column:
        """Check whether a stored row could outrank a row from ``batch``. Parquet predicate pushdown skips the rest."""
        return (
            F.col("ingestion_date") >= batch
            if self is PropertyPolicy.LAST_BATCH
            else F.lit(True)
        )


def property_reject_reason() -> Column:
    """Return the reject reason for a raw property row with a null key column, or null if it is valid."""
    return F.when(F.col("itemid").isNull(), "null_item").when(
        F.col("property").isNull(), "null_property"
    )


def normalize_properties(raw_properties: DataFrame) -> DataFrame:
    """Convert the full change log to the staging schema, dropping rows with a null item or property."""
    return as_staged_properties(
        raw_properties.filter(all_not_null("itemid", "property"))
    )


def as_staged_properties(raw_properties: DataFrame) -> DataFrame:
    """Convert raw property rows to the staging schema without filtering."""
    return raw_properties.select(
        F.col("itemid").alias("item_id"),
        "property",
        "value",
        epoch_ms_to_timestamp("timestamp").alias("property_ts"),
        F.col("timestamp").alias("source_timestamp"),
        "ingestion_date",
    )


def build_staged_properties(
    raw_properties: DataFrame, policy: PropertyPolicy = PropertyPolicy.LAST_BATCH
) -> DataFrame:
    """Return the current row for each item and property, according to ``policy``."""
    return first_per_key(
        normalize_properties(raw_properties),
        ["item_id", "property"],
        policy.precedence(),
    )


def build_staged_tree(raw_tree: DataFrame) -> DataFrame:
    """Deduplicate to one row per category, keeping the smallest parent ID. Cycles are not removed."""
    return (
        raw_tree.filter(F.col("categoryid").isNotNull())
        .groupBy(F.col("categoryid").alias("category_id"))
        .agg(
            F.min("parentid").alias("parent_id"),
            F.max("ingestion_date").alias("ingestion_date"),
        )
    )


def find_rejected_categories(raw_tree: DataFrame) -> DataFrame:
    """Return all rows whose category ID is null or occurs more than once."""
    category_counts = raw_tree.groupBy("categoryid").agg(F.count("*").alias("listings"))
    reject_reason = F.when(F.col("categoryid").isNull(), "null_category").when(
        F.col("listings") > 1, "repeated_category"
    )
    return filter_rejected(
        raw_tree.join(category_counts, "categoryid", "left"), reject_reason
    ).drop("listings")
