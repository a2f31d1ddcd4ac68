"""Tests for warehouse erasure, retraction, audits, compaction and publishing. All test data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from funnelmart.jobs import audit, transform
from funnelmart.queries import quality
from funnelmart.schemas import (
    AUDIT_FINDINGS,
    DIM_ITEM,
    FACT_DAILY_EVENTS,
    FACT_ITEM_DAILY,
    RAW_EVENTS,
    REJECTED_EVENTS,
    STG_EVENTS,
    STG_ITEM_PROPERTIES,
)
from tests.golden import FIRST, JUNE_2, SECOND, load_raw
from tests.support import assert_rows_equal


@pytest.fixture
def built(warehouse):
    transform.apply_batches(load_raw(warehouse), [FIRST, SECOND])
    return warehouse


def list_warehouse_files(warehouse):
    return set(Path(warehouse.root).rglob("part-*"))


def test_audit_and_coverage_check_detect_missing_or_modified_rows(spark, built):
    built[FACT_DAILY_EVENTS].replace(
        built[FACT_DAILY_EVENTS].frame([]), date_key=[JUNE_2]
    )
    built[DIM_ITEM].upsert(built[DIM_ITEM].frame([(10, 7, None, None)]))
    failures_df = audit.audit(built).filter("NOT passed")
    assert_rows_equal(
        failures_df.drop("passed"),
        [("dim_item", 5, 5, 1, 1), ("fact_daily_events", 4, 5, 1, 0)],
    )
    assert (
        built[AUDIT_FINDINGS]
        .read()
        .filter(F.col("row").contains('"category_id":7'))
        .count()
        == 1
    )
    coverage_df = quality.dq_fact_daily_populated(spark, built.root)
    assert_rows_equal(
        coverage_df.select("ingestion_date", "observed", "passed"),
        [(FIRST, 1, False), (SECOND, 0, True)],
    )


def test_out_of_range_timestamp_is_quarantined_and_creates_no_daily_fact(warehouse):
    transform.apply_event_batches(
        load_raw(warehouse, [(2**62, "u", "view", 1, None, FIRST)]), [FIRST]
    )
    assert_rows_equal(
        warehouse[REJECTED_EVENTS].read().select("reason"), [("clock_out_of_range",)]
    )
    assert warehouse[FACT_DAILY_EVENTS].read().isEmpty()
