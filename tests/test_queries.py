"""Test each built-in query against its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from funnelmart.jobs import runs, transform
from funnelmart.queries.index import REPORTS
from funnelmart.queries.shop import Shop
from funnelmart.schemas import RAW_TABLES
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    queries_with_sql,
    run_sql,
    sample_extract_path,
    collect_tuples,
)

QUERIES = queries_with_sql()
EXTRACTS = ["sample", "awkward", "empty"]
CASES = [(name, source) for source in EXTRACTS for name in QUERIES]
CASES += [(name, "warehouse") for name in REPORTS if name in QUERIES]
ORDERED_QUERIES = [
    "events_by_day",
    "unique_visitors_by_day",
    "event_type_distribution",
    "conversion_by_day",
    "funnel_by_day",
    "top_selling_items",
    "lowest_conversion_items",
    "visitors_and_item_reach",
    "event_type_values",
    "parent_category_values",
    "sort_by",
]
SLOW_OPERATORS = ["EvalPython", "CartesianProduct", "NestedLoopJoin"]


@pytest.fixture(scope="module")
def extracts(awkward_extract, empty_extract):
    return {
        "sample": sample_extract_path("sf0.001"),
        "awkward": awkward_extract,
        "empty": empty_extract,
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, extracts):
    """Yield futures for the selected cases, run concurrently because one small query leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    source_paths = dict(extracts)
    if any(case["source"] == "warehouse" for case in selected_cases):
        warehouse = Shop(spark, extracts["awkward"]).warehouse(*RAW_TABLES)
        transform.apply_batches(warehouse, runs.list_raw_batches(warehouse))
        source_paths["warehouse"] = warehouse.root

    def check_query(name, source):
        query, sql = QUERIES[name]
        result_df = query(spark, source_paths[source])
        plan = get_physical_plan(result_df)
        assert not [operator for operator in SLOW_OPERATORS if operator in plan]
        assert_matches_sql(result_df, sql, extracts.get(source, extracts["awkward"]))

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["source"]): pool.submit(check_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "source"), CASES)
def test_query_matches_reference_sql(comparisons, name, source):
    comparisons[name, source].result()


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_row_order_matches_reference_sql(spark, awkward_extract, name):
    query, sql = QUERIES[name]
    assert collect_tuples(query(spark, awkward_extract)) == collect_tuples(
        run_sql(sql, awkward_extract)
    )
