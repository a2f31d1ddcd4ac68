"""Golden tests that compare tables and reports with manually computed results."""

from dataclasses import replace
from datetime import datetime

import pytest
from funnelmart.functions.times import Period
from funnelmart.jobs import runs
from funnelmart.jobs.rules import Rules
from funnelmart.plans import checks, dashboard, monitoring
from funnelmart.schemas import (
    DIM_DATE,
    DIM_ITEM,
    FACT_DAILY_EVENTS,
    FACT_ITEM_DAILY,
    RUNS,
    STG_EVENTS,
)
from funnelmart.sources.warehouse import Warehouse
from tests.golden import FIRST, JUNE_1, JUNE_2, JUNE_3, SECOND, load_raw
from tests.support import assert_rows_equal, collect_tuples

SELECTION = dashboard.Selection(Period(JUNE_1, JUNE_3), event_types=None)
T1, T2, T3 = (datetime(2015, 6, day) for day in (1, 2, 3))
CHANGED_AT = datetime(2015, 5, 31, 19, 20)

EXPECTED_TABLES = {
    FACT_DAILY_EVENTS: [
        (JUNE_1, "addtocart", 1, 1, 1),
        (JUNE_1, "transaction", 1, 1, 1),
        (JUNE_1, "view", 4, 2, 2),
        (JUNE_2, "view", 1, 1, 1),
        (JUNE_3, "transaction", 1, 1, 1),
    ],
    FACT_ITEM_DAILY: [
        (JUNE_1, 10, 2, 1, 1),
        (JUNE_1, 20, 2, 0, 0),
        (JUNE_2, 30, 1, 0, 0),
        (JUNE_3, 40, 0, 0, 1),
    ],
    DIM_ITEM: [
        (10, 200, 21, CHANGED_AT),
        (20, 100, 1, datetime(2015, 5, 30, 15, 33, 20)),
        (30, 1, None, CHANGED_AT),
        (50, None, None, CHANGED_AT),
        (60, 999, None, None),
    ],
    DIM_DATE: [
        (JUNE_1, 2015, 2, 6, "Jun", 23, 1, "Mon"),
        (JUNE_2, 2015, 2, 6, "Jun", 23, 2, "Tue"),
        (JUNE_3, 2015, 2, 6, "Jun", 23, 3, "Wed"),
    ],
}
EXPECTED_PANELS = {
    "events_by_day": [
        *[(T1, "addtocart", 1), (T1, "transaction", 1), (T1, "view", 4)],
        (T2, "view", 1),
        (T3, "transaction", 1),
    ],
    "unique_visitors_by_day": [(T1, "view", 2), (T2, "view", 1)],
    "event_type_distribution": [("view", 5), ("transaction", 2), ("addtocart", 1)],
    "total_views": [(T3, 5)],
    "total_add_to_cart": [(T3, 1)],
    "total_transactions": [(T3, 2)],
    "conversion_by_day": [(T2, 0.0), (T3, 0.0)],
    "funnel_by_day": [
        *[(T2, "add_to_cart", 0), (T2, "transactions", 0), (T2, "views", 1)],
        *[(T3, "add_to_cart", 0), (T3, "transactions", 1), (T3, "views", 0)],
    ],
    "top_selling_items": [
        (T1, 10, "21", 2, 1, 1, 0.5),
        (T1, 20, "1", 2, 0, 0, 0.0),
        (T2, 30, "UNCATEGORIZED", 1, 0, 0, 0.0),
    ],
    "lowest_conversion_items": [(T1, "20", 0.0), (T2, "30", 0.0), (T1, "10", 0.5)],
    "visitors_and_item_reach": [
        *[(T1, "unique_items", 2), (T1, "unique_visitors", 1)],
        *[(T2, "unique_items", 1), (T2, "unique_visitors", None)],
        *[(T3, "unique_items", 0), (T3, "unique_visitors", None)],
    ],
    "event_type_values": [("addtocart",), ("transaction",), ("view",)],
    "parent_category_values": [("1",), ("21",), ("UNCATEGORIZED",)],
}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    warehouse = load_raw(Warehouse(spark, str(tmp_path_factory.mktemp("golden"))))
    runs.backfill(warehouse, rules=Rules(strict=True))
    return warehouse


@pytest.mark.parametrize("spec", EXPECTED_TABLES, ids=lambda spec: spec.name)
def test_mart_table_matches_expected_rows(built, spec):
    assert_rows_equal(built[spec].read(), EXPECTED_TABLES[spec])


def test_both_runs_succeed(built):
    assert built[STG_EVENTS].read().count() == 8
    assert_rows_equal(
        built[RUNS].read().select("run_date", "status"),
        [(FIRST, "succeeded"), (SECOND, "succeeded")],
    )


def test_second_batch_has_late_events_for_one_date(built):
    expected = [(FIRST, 6, 0, 2, 0, None, 6), (SECOND, 2, 1, 1, 1, JUNE_1, 7)]
    assert_rows_equal(monitoring.late_event_profile(built[STG_EVENTS].read()), expected)
