"""Test that incremental loads match a full rebuild, regardless of how batches arrive."""

import random
from datetime import date

import pytest

from funnelmart.errors import DataQualityError
from funnelmart.jobs import runs, transform
from funnelmart.jobs.rules import Rules
from funnelmart.plans.staging import PropertyPolicy
from funnelmart.schemas import (
    CHECK_RESULTS,
    DIM_DATE,
    DIM_ITEM,
    FACT_DAILY_EVENTS,
    FACT_ITEM_DAILY,
    MART_TABLES,
    RAW_CATEGORY_TREE,
    RAW_EVENTS,
    REJECTED_CATEGORIES,
    REJECTED_EVENTS,
    REJECTED_PROPERTIES,
    STAGING_TABLES,
    STG_EVENTS,
    REJECTED_CATEGORY_VALUES,
)
from funnelmart.sources.warehouse import Warehouse
from tests.extracts import BATCHES, generate_edge_case_tables
from tests.golden import (
    EVENTS,
    FIRST,
    JUNE_2,
    PROPERTIES,
    SECOND,
    CATEGORY_TREE_ROWS,
    load_raw,
)
from tests.support import assert_same_tables

EDGE_CASE_TABLES = generate_edge_case_tables(seed=2)
EVENT_TABLES = (STG_EVENTS, REJECTED_EVENTS, FACT_DAILY_EVENTS, FACT_ITEM_DAILY)


@pytest.fixture
def fresh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "fresh"))


def load_edge_case_tables(warehouse, events=EDGE_CASE_TABLES["raw_events"]):
    return load_raw(
        warehouse,
        events,
        EDGE_CASE_TABLES["raw_item_properties"],
        EDGE_CASE_TABLES["raw_category_tree"],
    )


@pytest.mark.parametrize("policy", PropertyPolicy)
def test_out_of_order_and_replayed_batches_match_full_rebuild(warehouse, fresh, policy):
    options = Rules(property_policy=policy)
    transform.apply_batches(load_edge_case_tables(fresh), BATCHES, options)
    load_edge_case_tables(warehouse)
    for index in (2, 0, 1, 0):
        transform.apply_batches(warehouse, [BATCHES[index]], options)
    assert_same_tables(
        warehouse,
        fresh,
        [*STAGING_TABLES, *MART_TABLES, REJECTED_EVENTS, REJECTED_PROPERTIES],
    )


def test_facts_do_not_depend_on_how_distinct_events_are_batched(warehouse, fresh):
    raw_events = EDGE_CASE_TABLES["raw_events"]
    distinct_events = {
        (ms, visitor, item, txn or ""): (ms, visitor, event_type, item, txn)
        for ms, visitor, event_type, item, txn, _ in raw_events
    }.values()
    rng = random.Random(0)
    runs.backfill(load_raw(fresh, [(*event, FIRST) for event in distinct_events], []))
    runs.backfill(
        load_raw(
            warehouse, [(*event, rng.choice(BATCHES)) for event in distinct_events], []
        )
    )
    assert_same_tables(warehouse, fresh, [DIM_DATE, FACT_DAILY_EVENTS, FACT_ITEM_DAILY])


COLLIDING_IDS = [(1, None, "view", 5, None, FIRST), (1, "5", "view", None, None, FIRST)]
DATA_QUALITY_CASES = {
    "event id is repeated": (
        {"events": [*EVENTS, (*EVENTS[0][:-1], SECOND)]},
        REJECTED_EVENTS,
        3,
    ),
    "event id is": ({"events": COLLIDING_IDS}, REJECTED_EVENTS, 1),
    "lacks its time": (
        {"events": [(None, "u", "view", 5, None, FIRST)]},
        REJECTED_EVENTS,
        1,
    ),
    "has no key": (
        {"properties": [*PROPERTIES, (1, None, "price", "5", FIRST)]},
        REJECTED_PROPERTIES,
        1,
    ),
    "not an integer": (
        {"properties": [(1, 5, "categoryid", "1.5", FIRST)]},
        REJECTED_CATEGORY_VALUES,
        1,
    ),
    "missing or repeated": (
        {"tree": [*CATEGORY_TREE_ROWS, (100, 21, FIRST)]},
        REJECTED_CATEGORIES,
        2,
    ),
}


@pytest.mark.parametrize("message", DATA_QUALITY_CASES)
def test_invalid_rows_raise_in_strict_mode_and_are_otherwise_quarantined(
    warehouse, message
):
    raw_tables, quarantine_spec, n_rows = DATA_QUALITY_CASES[message]
    load_raw(warehouse, **raw_tables)
    with pytest.raises(DataQualityError, match=message):
        transform.apply_batches(warehouse, [FIRST, SECOND], Rules(strict=True))
    transform.apply_batches(warehouse, [FIRST, SECOND])
    assert warehouse[quarantine_spec].read().count() == n_rows


def get_failed_checks(warehouse, batch):
    results = transform.check_batches(warehouse, [batch])
    assert (
        warehouse[CHECK_RESULTS].read(ingestion_date=[batch]).count()
        == len(results)
        == 3
    )
    return {
        result.check_name: (result.observed, result.expected)
        for result in results
        if not result.passed
    }


def test_checks_detect_missing_row_and_missing_day(warehouse):
    transform.apply_event_batches(load_raw(warehouse), [FIRST])
    assert get_failed_checks(warehouse, FIRST) == {}
    staging_table = warehouse[STG_EVENTS]
    fact_table = warehouse[FACT_DAILY_EVENTS]
    staging_table.replace(staging_table.read().filter("event_type != 'transaction'"))
    fact_table.replace(fact_table.frame([]), date_key=[JUNE_2])
    assert get_failed_checks(warehouse, FIRST) == {
        "event_counts_match": (5, 6),
        "fact_daily_populated": (1, 0),
    }


def test_null_timestamp_fails_two_checks_and_empty_batch_passes(warehouse):
    transform.apply_event_batches(
        load_raw(warehouse, [*EVENTS, (None, "u", "view", 1, None, FIRST)]), [FIRST]
    )
    assert get_failed_checks(warehouse, FIRST) == {
        "event_ts_not_null": (1, 0),
        "fact_daily_populated": (1, 0),
    }
    assert get_failed_checks(warehouse, date(2030, 1, 1)) == {}
