"""Tests for job scalability: scan pruning, map-side reduction and skew handling."""

import re
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F

from funnelmart.functions.times import DAY_MS, midnight_ms
from funnelmart.jobs import transform
from funnelmart.operators import joins, sizing
from funnelmart.plans import dashboard, staging
from funnelmart.queries import dashboard as panels
from funnelmart.queries import steps
from funnelmart.queries.shop import Shop
from funnelmart.schemas import FACT_ITEM_DAILY, RAW_EVENTS, STG_EVENTS
from funnelmart.sources import layouts
from funnelmart.sources.tables import Table
from tests.golden import FIRST, JUNE_1, JUNE_2, SECOND, load_raw
from tests.support import assert_rows_equal, list_data_files, get_physical_plan

SMALL_PARTITION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def hot(spark, configure):
    """Return a DataFrame with half its rows on key 0, and lower Spark's thresholds so it is treated as large."""
    configure(SMALL_PARTITION_SETTINGS)
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(80_000, numPartitions=8).select(
        key.alias("key"), "id", F.xxhash64("id").alias("payload")
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n"), F.max(F.xxhash64("*")))
        .collect()
    )
    return max(size.n for size in sizes) / sum(size.n for size in sizes)


def with_burst_timestamps(df):
    """Return the hot key's rows with timestamps added, all within a five-second window."""
    return df.withColumn("ms", F.floor(F.col("id") / 16)).filter("key = 0")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(hot, configure, how):
    configure({"spark.sql.adaptive.enabled": "false"})
    join_key = F.when(F.col("id") % 3 > 0, F.col("key"))
    df = hot.filter("id < 9000").select(
        join_key.alias("key"), "id", F.create_map("id", "payload").alias("extra")
    )
    lookup_df = hot.filter("id < 1200").select(
        (F.col("id") % 600).alias("key"), "payload"
    )
    assert_rows_equal(
        joins.join_skewed(df, lookup_df, ["key"], how).drop("extra"),
        df.join(lookup_df, "key", how).drop("extra"),
    )


def test_plain_join_leaves_hot_key_in_one_partition(hot):
    assert max_partition_fraction(hot.join(hot.groupBy("key").count(), "key")) > 0.5


def test_skewed_date_partition_is_written_by_multiple_tasks(hot, warehouse):
    fact_table = warehouse[FACT_ITEM_DAILY]
    day = F.when(F.col("key") == 0, JUNE_1).otherwise(
        F.date_add(F.lit(JUNE_2), (F.col("key") % 39).cast("int"))
    )
    fact_table.replace(
        hot.select(day, "id", *["payload"] * 3).toDF(*FACT_ITEM_DAILY.schema.names)
    )
    assert len(list_data_files(fact_table, f"date_key={JUNE_1}")) >= 4


def test_duplicates_are_dropped_before_shuffle(spark, awkward_extract):
    plan = get_physical_plan(Shop(spark, awkward_extract).stg_events)
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_funnel_events_match_staged_events_without_sorting(warehouse):
    event_types = [
        None,
        "",
        "a",
        "AddToCart",
        "addtocart ",
        "Transaction",
        "u",
        "VIEW",
        "view ",
        "é",
    ]
    cases = [
        (type_a, type_b, batch)
        for type_a in event_types
        for type_b in event_types
        for batch in (FIRST, SECOND, date(1969, 1, 1))
    ]
    rows = [(n, "v", type_a, 1, None, FIRST) for n, (type_a, _, _) in enumerate(cases)]
    rows += [
        (n, "v", type_b, 1, "", batch) for n, (_, type_b, batch) in enumerate(cases)
    ]
    raw_df = warehouse[RAW_EVENTS].frame(rows)

    funnel_stage = F.expr(
        "if(event_type IN ('view', 'addtocart', 'transaction'), event_type, 'other')"
    )
    expected = staging.filter_countable(staging.build_staged_events(raw_df)).select(
        "event_ms", funnel_stage, "ingestion_date"
    )
    assert_rows_equal(
        staging.funnel_events(raw_df).select(
            "event_ms", "event_type", "ingestion_date"
        ),
        expected,
    )
    assert "Sort" not in get_physical_plan(staging.funnel_events(raw_df))


def test_dashboard_panel_filters_are_pushed_down(spark, awkward_extract):
    plan = get_physical_plan(
        panels.top_selling_items(spark, awkward_extract), "formatted"
    )
    assert (
        f"GreaterThanOrEqual(timestamp,{midnight_ms(dashboard.DEFAULT_PERIOD.first_day) - 999})"
        in plan
    )
    assert "EqualTo(property,categoryid)" in plan
    assert "TakeOrderedAndProject" in plan


def test_restating_day_prunes_other_day_partitions(warehouse, monkeypatch):
    monkeypatch.setattr(layouts, "OWN_FOLDER_ROWS", 1)
    transform.stage_events(load_raw(warehouse), [FIRST, SECOND])
    input_files = transform.read_events_for_days(warehouse, {JUNE_1}).inputFiles()
    assert all(f"own_day={JUNE_1}" in path for path in input_files)
    assert 0 < len(input_files) < len(list_data_files(warehouse[STG_EVENTS]))


def test_sparse_event_dates_share_one_staging_file(warehouse):
    sparse_events = [
        (n * 400 * DAY_MS, "v", "view", 1, None, FIRST) for n in range(600)
    ]
    days = transform.stage_events(load_raw(warehouse, sparse_events), [FIRST])
    assert len(days) == transform.read_events_for_days(warehouse, days).count() == 600
    assert len(list_data_files(warehouse[STG_EVENTS])) == 1


def test_staging_and_quarantine_writes_reuse_cached_ranking(warehouse):
    load_raw(warehouse)
    plans = []

    def capture_plan(table, df, mode):
        plans.append(
            df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .partition("InMemoryRelation")
        )

    with mock.patch.object(Table, "_write", capture_plan):
        transform.stage_events(warehouse, [FIRST])
    assert [
        ("Window" in write_plan, "Window" in cached_plan)
        for write_plan, _, cached_plan in plans
    ] == [(False, True)] * 2


def test_impacted_days_filter_is_pushed_down(spark, awkward_extract):
    plan = get_physical_plan(
        steps.join_impacted_days(spark, awkward_extract), "formatted"
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(timestamp", plan)


def test_stage_events_shuffles_once(warehouse):
    load_raw(warehouse)
    plans = {}
    with mock.patch.object(
        Table,
        "_write",
        lambda table, df, mode: plans.update({table.spec: get_physical_plan(df)}),
    ):
        transform.stage_events(warehouse, [FIRST])
    assert plans[STG_EVENTS].count("Exchange") == 1


def test_heavily_duplicated_event_is_ranked_as_one_row(warehouse, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    rows = [(0, "v", "view", 1, None, FIRST)] * 400 + [
        (n, "v", "view", 1, None, FIRST) for n in range(1, 50)
    ]
    ranked_df = staging.rank_raw_events(warehouse[RAW_EVENTS].frame(rows))
    assert_rows_equal(
        ranked_df.select("timestamp", "copies", "wins"),
        [(n, 1 if n else 400, True) for n in range(50)],
    )
    assert staging.select_rejected_events(ranked_df).count() == 399


@pytest.mark.parametrize("flood", [0, 3000])
def test_funnel_events_partition_size_stays_bounded_as_input_grows(
    warehouse, monkeypatch, flood
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    rows = [(n, "v", "view", 1, None, FIRST) for n in [*range(4000), *[0] * flood]]
    events = staging.funnel_events(warehouse[RAW_EVENTS].frame(rows))
    partition_sizes = [
        n for _, n in events.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 300
