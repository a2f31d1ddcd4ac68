"""Data quality reports for validating ingested batches and diagnosing dashboard discrepancies."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelmart.functions.shop import FUNNEL_STAGES, funnel_sums
from funnelmart.functions.times import Period
from funnelmart.operators.joins import join_skewed, union_all, union_with_label
from funnelmart.plans.marts import item_totals
from funnelmart.plans.staging import PropertyPolicy, build_staged_properties
from funnelmart.schemas import STRING

BASELINE_DAYS = 7


def load_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each raw table per batch, along with the batch total."""
    table_names = list(tables)
    counts = union_all(
        df.groupBy("ingestion_date").agg(F.count("*").alias(name))
        for name, df in tables.items()
    )
    return (
        counts.fillna(0)
        .groupBy("ingestion_date")
        .agg(*(F.sum(name).alias(name) for name in table_names))
        .withColumn("batch_rows", sum(F.col(name) for name in table_names))
        .unpivot(["ingestion_date", "batch_rows"], table_names, "table_name", "n_rows")
        .select("ingestion_date", "table_name", "n_rows", "batch_rows")
    )


def late_event_profile(events: DataFrame) -> DataFrame:
    """Profile late-arriving data per batch: countable events on dates that an earlier batch already covered.

    ``recounted_events`` is the total on the affected dates after the batch; a load reads all of these events.
    """
    cumulative_window = Window.partitionBy("event_date").orderBy("ingestion_date")
    is_late = F.col("so_far") > F.col("count")
    return (
        events.groupBy("ingestion_date", "event_date")
        .count()
        .withColumn("so_far", F.sum("count").over(cumulative_window))
        .groupBy("ingestion_date")
        .agg(
            F.sum("count").alias("n_events"),
            F.sum(F.when(is_late, F.col("count")).otherwise(0)).alias("late_events"),
            F.count_if(~is_late).alias("new_days"),
            F.count_if(is_late).alias("reopened_days"),
            F.min(F.when(is_late, F.col("event_date"))).alias("oldest_reopened_day"),
            F.sum("so_far").alias("recounted_events"),
        )
    )


def _profile_column(df: DataFrame, column_name: str) -> DataFrame:
    """Compute per-batch profile statistics for one column."""
    value, row_count = F.col("value"), F.col("count")
    string_value = (
        value
        if df.schema[column_name].dataType == STRING
        else F.lit(None).cast("string")
    )
    value_counts = df.groupBy(
        "ingestion_date", F.col(column_name).alias("value")
    ).count()
    return value_counts.groupBy("ingestion_date").agg(
        F.lit(column_name).alias("column_name"),
        F.sum(row_count).alias("n_rows"),
        F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("n_null"),
        F.sum(F.when(string_value == "", row_count).otherwise(0)).alias("n_empty"),
        F.count(value).alias("n_distinct"),
        F.max(F.length(string_value)).alias("max_length"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, empty-string and distinct counts and the maximum string length per raw table, batch and column.

    Each column is scanned and aggregated separately, so a task holds the values of only one column.
    """
    profiles = {
        table_name: union_all(
            _profile_column(df, column)
            for column in df.columns
            if column != "ingestion_date"
        )
        for table_name, df in tables.items()
    }
    return union_with_label(profiles, "table_name")


def uncategorized_causes(
    item_daily: DataFrame, items: DataFrame, tree: DataFrame
) -> DataFrame:
    """Group item counts and funnel totals by the first failed lookup from fact to dimension to category tree."""
    categories = items.select(
        "item_id", "category_id", F.lit(True).alias("in_dimension")
    )
    parents = tree.select("category_id", "parent_id", F.lit(True).alias("in_tree"))
    joined = join_skewed(
        item_totals(item_daily).join(categories, "item_id", "left"),
        parents,
        ["category_id"],
        "left",
    )
    cause = (
        F.when(F.col("in_dimension").isNull(), "no_dimension_row")
        .when(F.col("category_id").isNull(), "no_category")
        .when(F.col("in_tree").isNull(), "unknown_category")
        .when(F.col("parent_id").isNull(), "root_category")
        .otherwise("has_parent")
    )
    return joined.groupBy(cause.alias("cause")).agg(
        F.count("*").alias("n_items"), *funnel_sums()
    )


def find_stale_properties(raw_properties: DataFrame) -> DataFrame:
    """Return the properties that differ between daily loads and a full load because an older value arrived late."""
    join_keys = ["item_id", "property"]
    daily_load = build_staged_properties(
        raw_properties, PropertyPolicy.LAST_BATCH
    ).select(
        *join_keys,
        F.col("value").alias("daily_value"),
        F.col("source_timestamp").alias("daily_timestamp"),
        F.col("ingestion_date").alias("daily_batch"),
    )
    full_load = build_staged_properties(
        raw_properties, PropertyPolicy.EVENT_TIME
    ).select(
        *join_keys,
        F.col("value").alias("full_value"),
        F.col("source_timestamp").alias("full_timestamp"),
    )
    return daily_load.join(full_load, join_keys).filter(
        ~F.col("daily_value").eqNullSafe(F.col("full_value"))
    )


def daily_volume_anomalies(
    daily_events: DataFrame, period: Period, z_threshold: int = 3
) -> DataFrame:
    """Compare each funnel stage's daily count with its trailing one-week baseline. Days without events count as 0."""
    baseline_start = period.first_day - timedelta(days=BASELINE_DAYS)
    date_spine = daily_events.sparkSession.range(
        (period.last_day - baseline_start).days + 1, numPartitions=1
    ).select(
        F.date_add(F.lit(baseline_start), F.col("id").cast("int")).alias("date_key"),
        F.explode(F.lit(list(FUNNEL_STAGES.values()))).alias("event_type"),
    )
    series = date_spine.join(daily_events, ["date_key", "event_type"], "left").fillna(
        0, "total_events"
    )

    # Use exact integer arithmetic so that a count exactly on the threshold is classified as normal.
    baseline_window = (
        Window.partitionBy("event_type")
        .orderBy("date_key")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    count = F.col("total_events").cast("decimal(15,0)")
    rolling_sums = series.withColumns(
        {
            "sum": F.sum(count).over(baseline_window),
            "squares": F.sum(count * count).over(baseline_window),
        }
    )
    scaled_deviation = count * BASELINE_DAYS - F.col("sum")
    scaled_variance = F.col("squares") * BASELINE_DAYS - F.col("sum") * F.col("sum")
    status = (
        F.when(count == 0, "missing")
        .when(
            scaled_deviation * scaled_deviation <= scaled_variance * z_threshold**2,
            "normal",
        )
        .when(scaled_deviation > 0, "high")
        .otherwise("low")
    )
    return rolling_sums.filter(period.contains("date_key")).select(
        "date_key",
        "event_type",
        "total_events",
        (F.col("sum").cast("double") / BASELINE_DAYS).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / BASELINE_DAYS).alias("baseline_stddev"),
        status.alias("status"),
    )
