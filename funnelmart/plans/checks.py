"""Data quality checks for every load. A failed check returns a row with ``passed`` false instead of raising."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.shop import FUNNEL_STAGES, event_key
from funnelmart.functions.values import any_of
from funnelmart.operators.joins import union_all, union_with_label
from funnelmart.plans import staging
from funnelmart.schemas import (
    DIM_DATE,
    FACT_DAILY_EVENTS,
    FACT_ITEM_DAILY,
    STG_CATEGORY_TREE,
    STG_EVENTS,
    STG_ITEM_PROPERTIES,
)


def _with_passed_flag(counts: DataFrame) -> DataFrame:
    return counts.withColumn("passed", F.col("observed") == F.col("expected"))


def _expect_zero(counts: DataFrame) -> DataFrame:
    return _with_passed_flag(counts.withColumn("expected", F.lit(0).cast("long")))


def fill_missing_batches(raw_events: DataFrame, results: DataFrame) -> DataFrame:
    """Add a passing row of zeros to a check's ``results`` for each raw batch with no staged rows."""
    batches = raw_events.select("ingestion_date").distinct()
    return _with_passed_flag(batches.join(results, "ingestion_date", "left").fillna(0))


def _event_keys_per_batch(raw_events: DataFrame) -> DataFrame:
    """Return the distinct event keys in each batch."""
    event_keys = raw_events.select(
        *staging.event_key_columns(), "ingestion_date"
    ).distinct()
    return event_keys.toDF(
        "timestamp", "visitorid", "itemid", "transactionid", "ingestion_date"
    )


def event_ids_per_batch(raw_events: DataFrame) -> DataFrame:
    """Return the ``event_id`` of every row that would be staged if each batch were deduplicated independently."""
    event_id = event_key("timestamp", "visitorid", "itemid", "transactionid")
    return _event_keys_per_batch(raw_events).select(event_id.alias("event_id"))


def count_distinct_events_per_batch(raw_events: DataFrame) -> DataFrame:
    """Count the distinct events in each raw batch as ``n_events``."""
    return (
        _event_keys_per_batch(raw_events)
        .groupBy("ingestion_date")
        .agg(F.count("*").alias("n_events"))
    )


def impacted_days_per_batch(staged_events: DataFrame) -> DataFrame:
    """Return the distinct dates of each batch's staged events as ``date_key``."""
    return staged_events.select(
        "ingestion_date", F.col("event_date").alias("date_key")
    ).distinct()


def event_counts_match(raw_events: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Check that each batch's staged row count equals its distinct raw event count.

    Fails if staging dropped or duplicated a row, or if the batch repeats an event from an earlier batch.
    """
    count_dfs = [
        staged_events.groupBy("ingestion_date").agg(F.count("*").alias("observed")),
        count_distinct_events_per_batch(raw_events).withColumnRenamed(
            "n_events", "expected"
        ),
    ]
    by_batch = union_all(count_dfs).fillna(0).groupBy("ingestion_date")
    return _with_passed_flag(
        by_batch.agg(
            F.sum("observed").alias("observed"), F.sum("expected").alias("expected")
        )
    )


def event_ts_not_null(staged_events: DataFrame) -> DataFrame:
    """Check that every staged event in each batch has a non-null timestamp."""
    counts = staged_events.groupBy("ingestion_date").agg(
        F.count("*").alias("staged_rows"),
        F.count_if(F.col("event_ts").isNull()).alias("observed"),
    )
    return _expect_zero(counts)


def fact_daily_populated(staged_events: DataFrame, fact_days: DataFrame) -> DataFrame:
    """Check that every day impacted by a batch had a row in the daily fact table once the batch was loaded.

    ``fact_days`` lists each ``date_key`` in the fact table with ``since``, the batch that first populated
    it. Null timestamps count as one extra day, which is always missing from the fact table.
    """
    impacted_days = impacted_days_per_batch(staged_events).join(
        fact_days, "date_key", "left"
    )
    counts = impacted_days.groupBy("ingestion_date").agg(
        F.count("*").alias("impacted_days"),
        (F.count("*") - F.count_if(F.col("since") < F.col("ingestion_date"))).alias(
            "missing_before"
        ),
        (F.count("*") - F.count_if(F.col("since") <= F.col("ingestion_date"))).alias(
            "observed"
        ),
    )
    return _expect_zero(counts)


def reconcile_facts(daily: DataFrame, item_daily: DataFrame) -> DataFrame:
    """Check that both fact tables have the same event and item counts per day and funnel stage.

    The tables are written separately, so a job that fails between the two writes leaves them inconsistent.
    """
    keys = list(FACT_DAILY_EVENTS.key)
    stage_counts = item_daily.withColumnsRenamed(FUNNEL_STAGES).unpivot(
        "date_key", list(FUNNEL_STAGES.values()), "event_type", "n"
    )
    by_day_and_stage = stage_counts.filter(F.col("n") > 0).groupBy(*keys)
    comparison = (
        daily.filter(F.col("event_type").isin(*FUNNEL_STAGES.values()))
        .withColumnsRenamed(
            {"total_events": "daily_events", "unique_items": "daily_items"}
        )
        .join(
            by_day_and_stage.agg(
                F.sum("n").alias("item_events"), F.count("*").alias("item_rows")
            ),
            keys,
            "full",
        )
        .select(*keys, "daily_events", "item_events", "daily_items", "item_rows")
        .fillna(0)
    )
    return comparison.withColumn(
        "passed", F.expr("daily_events = item_events AND daily_items = item_rows")
    )


def check_primary_key(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Check that ``keys`` form a primary key, returning one row that counts rows, null-key rows and duplicate keys."""
    has_null = any_of(F.col(column).isNull() for column in keys)
    counts = (
        candidates.groupBy(*keys)
        .agg(F.count("*").alias("holders"))
        .agg(
            F.sum("holders").alias("candidate_rows"),
            F.sum(F.when(has_null, F.col("holders"))).alias("null_key_rows"),
            F.count_if(~has_null & (F.col("holders") > 1)).alias("duplicate_keys"),
        )
    )
    return counts.fillna(0).withColumn(
        "passed", F.col("null_key_rows") + F.col("duplicate_keys") == 0
    )


def check_warehouse_keys(
    raw_events: DataFrame, raw_properties: DataFrame, raw_tree: DataFrame
) -> DataFrame:
    """Run ``check_primary_key`` for each table on the rows it would receive if none were rejected."""
    events = staging.normalize_events(raw_events)
    keys_by_table = {
        STG_EVENTS: event_ids_per_batch(raw_events),
        STG_ITEM_PROPERTIES: raw_properties.select("itemid", "property").distinct(),
        STG_CATEGORY_TREE: raw_tree.select("categoryid"),
        DIM_DATE: events.select("event_date").distinct(),
        FACT_DAILY_EVENTS: events.select("event_date", "event_type").distinct(),
        FACT_ITEM_DAILY: events.select("event_date", "item_id").distinct(),
    }
    return union_with_label(
        {
            spec.label: check_primary_key(rows, rows.columns)
            for spec, rows in keys_by_table.items()
        },
        "table_name",
    )
