"""Test that batch, streaming and maintenance jobs avoid shuffling unnecessary data. All test data is synthetic."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from funnelmart import runtime
from funnelmart.functions.shop import SESSION_GAP_MS
from funnelmart.jobs import audit, runs, transform
from funnelmart.operators import joins
from funnelmart.plans import marts, staging
from funnelmart.runtime import create_small_df
from funnelmart.schemas import (
    RAW_EVENTS,
    REJECTED_EVENTS,
    STG_EVENTS,
    STG_ITEM_PROPERTIES,
    TABLE_SIZES,
)
from tests.golden import FIRST, SECOND, load_raw
from tests.support import assert_rows_equal, get_physical_plan


def get_shuffles(df):
    """Return the input columns and partitioning of each shuffle in the physical plan."""
    return re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)",
        get_physical_plan(df, "formatted"),
    )


@pytest.fixture
def shuffles(monkeypatch, configure):
    """Capture the shuffles of every Parquet write in a test, with automatic broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    captured = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **options):
        captured.extend(get_shuffles(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured


def assert_shuffles_on_hashes_only(shuffles):
    digest_shuffle_columns = [
        columns for columns, partitioning in shuffles if "_digest" in partitioning
    ]
    assert digest_shuffle_columns and not any(
        "," in columns for columns in digest_shuffle_columns
    )


def test_audit_detects_incorrect_or_null_derived_values(spark):
    stored_df = create_small_df(
        spark,
        [(1, "1"), (2, "wrong"), (3, None), (None, None), (4, "4")],
        "n INT, text STRING",
    )
    expected_df = create_small_df(
        spark, [(1, "1"), (2, "2"), (3, "3"), (None, None)], stored_df.schema
    )
    missing = ['{"n":2,"text":"2"}', '{"n":3,"text":"3"}']
    surplus = ['{"n":2,"text":"wrong"}', '{"n":3,"text":null}', '{"n":4,"text":"4"}']
    diff_df = audit.diff_rows(
        stored_df, expected_df, {"text": F.col("n").cast("string")}
    )
    assert_rows_equal(
        diff_df,
        [("missing", 1, row) for row in missing]
        + [("surplus", 1, row) for row in surplus],
    )


def test_incremental_batch_joins_history_on_hashes_only(warehouse, shuffles):
    transform.stage_events(load_raw(warehouse), [FIRST])
    transform.stage_events(warehouse, [SECOND])
    assert_shuffles_on_hashes_only(shuffles)


@pytest.fixture
def touches(spark):
    """Return skewed visitor activity with duplicates, tied timestamps, nulls and gaps around the session timeout."""
    rng = random.Random(3)
    timestamps = [
        None,
        *(n * SESSION_GAP_MS + offset_ms for n in range(-6, 6) for offset_ms in (0, 1)),
    ]
    rows = [
        (f"v{n}", rng.choice(timestamps), rng.choice([None, *range(9)]))
        for n in range(40)
        for _ in range(n)
    ]
    return create_small_df(
        spark,
        [*rows, *rows[::7], (None, 0, 1)],
        "visitor_id STRING, event_ms BIGINT, item_id BIGINT",
    )


def measure_shuffle_bytes(df):
    """Execute the DataFrame and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(n)) for n in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def test_with_parent_label_adds_little_shuffle_overhead_to_plain_join(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(30_000, numPartitions=2).toDF("item_id")
    items_df = spark.range(20_000, numPartitions=2).selectExpr(
        "id AS item_id", "id % 3 AS parent_category_id"
    )
    assert measure_shuffle_bytes(
        marts.with_parent_label(df, items_df)
    ) < 1.4 * measure_shuffle_bytes(df.join(items_df, "item_id", "left"))


def assert_resent_batch_staged_correctly(warehouse):
    history = [(n, "v", "view", n, None, FIRST) for n in range(200)]
    resent = [(n, "v", "addtocart", n, None, SECOND) for n in range(100, 250)]
    transform.stage_events(load_raw(warehouse, history + resent), [FIRST])
    transform.stage_events(warehouse, [SECOND])
    assert_rows_equal(
        staging.to_raw_events(warehouse[STG_EVENTS].read()), history + resent[100:]
    )
    assert_rows_equal(
        warehouse[REJECTED_EVENTS].read().select(*RAW_EVENTS.schema.names), resent[:100]
    )


def test_duplicates_over_broadcast_limit_do_not_shuffle_unmatched_history(
    warehouse, shuffles, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_ROW_LIMIT", 10)
    assert_resent_batch_staged_correctly(warehouse)
    assert_shuffles_on_hashes_only(shuffles)


def test_saturated_bloom_filter_does_not_change_results(warehouse, monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    assert_resent_batch_staged_correctly(warehouse)


def test_restate_days_shuffles_visitors_and_items_separately(warehouse, shuffles):
    days = transform.stage_events(load_raw(warehouse), [FIRST, SECOND])
    shuffles.clear()
    transform.restate_days(warehouse, days)
    visitor_shuffle_columns = [
        columns for columns, _ in shuffles if "visitor_id" in columns
    ]
    assert visitor_shuffle_columns and not any(
        "item_id" in columns for columns in visitor_shuffle_columns
    )


def test_backfill_ranks_property_versions_once_without_reranking_for_row_counts(
    warehouse, shuffles, monkeypatch
):
    df_class = type(warehouse.spark.range(0))
    original_count = df_class.count
    monkeypatch.setattr(
        df_class,
        "count",
        lambda df: shuffles.extend(get_shuffles(df)) or original_count(df),
    )
    runs.backfill(load_raw(warehouse))
    assert (
        sum(
            "edition" in columns and "item_id" in partitioning
            for columns, partitioning in shuffles
        )
        == 1
    )
    sizes_df = (
        warehouse[TABLE_SIZES]
        .read(ingestion_date=[SECOND])
        .select("table_name", "n_rows")
    )
    assert (
        dict(sizes_df.collect()).items()
        >= {"stg_item_properties": 6, "dim_item": 5}.items()
    )
