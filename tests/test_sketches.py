"""Test sketch estimates against exact results on edge-case data and on data large enough to fill the sketches."""

from bisect import bisect_left, bisect_right

import duckdb
import pytest

from funnelmart.queries import sketches
from funnelmart.queries.shared_sql import IN_PERIOD, SHOP_CTES
from tests.extracts import write_extract
from tests.support import assert_rows_equal, run_sql, collect_tuples


def write_high_cardinality_extract(folder, copies=1):
    """Write three days in separate months, with about 150,000 visitors each and item frequencies straddling 0.5%."""
    write_extract(folder, {})
    duckdb.execute(
        f"""
        COPY (SELECT 1433116800000 + n % 3 * 31 * 86400000 + (hash(n) % 3000000)::BIGINT AS timestamp,
                     'v' || hash(n, 1) % 300000 AS visitorid, 'view' AS event,
                     floor(pow(2, hash(n, 2) % 10000 / 500))::BIGINT AS itemid, NULL::VARCHAR AS transactionid,
                     DATE '2016-02-01' + (n % 2)::INT AS ingestion_date
              FROM range(600000) numbers(n), range({copies})) TO '{folder}/raw_events.parquet'"""
    )
    return str(folder)


@pytest.fixture(scope="module")
def busy_extract(tmp_path_factory):
    return write_high_cardinality_extract(tmp_path_factory.mktemp("busy"))


@pytest.fixture(params=["busy", "awkward", "empty"])
def extract(request):
    return request.getfixturevalue(f"{request.param}_extract")


def index_by_key(result, n_keys):
    rows = collect_tuples(result)
    values_by_key = {row[:n_keys]: row[n_keys:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def exact(sql, extract, n_keys):
    return index_by_key(run_sql(f"WITH {SHOP_CTES} {sql}", extract), n_keys)


def assert_counts_close(estimated, expected):
    """Assert that each row's first count is exact and the remaining counts are within 5% plus 3."""
    assert estimated.keys() == expected.keys()
    for key, (count, *estimates) in estimated.items():
        assert count == expected[key][0]
        for estimate, exact_count in zip(estimates, expected[key][1:], strict=True):
            assert abs(estimate - exact_count) <= 0.05 * exact_count + 3


def test_daily_uniques(spark, extract):
    sql = """SELECT date_key, event_type, count(*), count(DISTINCT visitor_id), count(DISTINCT item_id)
             FROM event_rows WHERE ms NOTNULL AND event_type NOTNULL AND item_id NOTNULL GROUP BY ALL"""
    assert_counts_close(
        index_by_key(sketches.approx_daily_uniques(spark, extract), 2),
        exact(sql, extract, 2),
    )


def test_duplicate_rows_do_not_change_estimates(spark, busy_extract, tmp_path):
    duplicated_extract = write_high_cardinality_extract(tmp_path, copies=2)
    for query in (sketches.approx_daily_uniques, sketches.approx_audience_overlap):
        assert_rows_equal(
            query(spark, duplicated_extract).drop("raw_rows"),
            query(spark, busy_extract).drop("raw_rows"),
        )


def test_sketch_rollup(spark, extract):
    sql = f"""
        SELECT grain, if(grain = 'range', DATE '2015-05-01', date_trunc(nullif(grain, 'range'), date_key)::DATE),
               event_type, count(DISTINCT date_key), count(DISTINCT visitor_id)
        FROM (SELECT *, unnest(['week', 'month', 'range']) AS grain FROM event_rows)
        WHERE ms NOTNULL AND event_type NOTNULL AND visitor_id NOTNULL AND (grain <> 'range' OR date_key {IN_PERIOD})
        GROUP BY ALL"""
    assert_counts_close(
        index_by_key(sketches.visitor_sketch_rollup(spark, extract), 3),
        exact(sql, extract, 3),
    )


def test_audience_overlap(spark, extract):
    sql = """SELECT date_trunc('month', date_key)::DATE, list(DISTINCT visitor_id)
             FROM event_rows WHERE ms NOTNULL AND visitor_id NOTNULL GROUP BY ALL"""
    audiences = {
        month: set(visitors) for (month,), (visitors,) in exact(sql, extract, 1).items()
    }
    estimated = index_by_key(sketches.approx_audience_overlap(spark, extract), 2)
    assert estimated.keys() == {(a, b) for a in audiences for b in audiences if a < b}
    for (a, b), (approx_union, approx_intersection) in estimated.items():
        exact_union = len(audiences[a] | audiences[b])
        assert 0 <= approx_intersection <= approx_union
        assert (
            max(
                abs(approx_union - exact_union),
                abs(approx_intersection - len(audiences[a] & audiences[b])),
            )
            <= 0.03 * exact_union + 3
        )


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_heavy_hitters(spark, configure, extract, coalesced):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": coalesced})
    sql = """SELECT kind, id, count(*), (sum(count(*)) OVER (PARTITION BY kind))::BIGINT
             FROM (SELECT unnest(['item', 'visitor']) AS kind, unnest([item_id::VARCHAR, visitor_id]) AS id
                   FROM event_rows)
             WHERE id NOTNULL GROUP BY kind, id"""
    expected = exact(sql, extract, 2)
    estimated = index_by_key(sketches.approx_heavy_hitters(spark, extract), 2)
    assert {
        key for key, (n_rows, total) in expected.items() if n_rows >= 0.005 * total
    } <= estimated.keys()
    for key, (estimate, total) in estimated.items():
        assert total == expected[key][1]
        assert expected[key][0] >= 0.004 * total
        assert abs(estimate - expected[key][0]) <= 0.001 * total


def test_dwell_quantiles(spark, extract):
    sql = """
        SELECT date_trunc('month', date_key)::DATE, list(gap ORDER BY gap)
        FROM (SELECT date_key, lead(ms) OVER (PARTITION BY visitor_id ORDER BY ms) - ms AS gap
              FROM (SELECT DISTINCT visitor_id, ms, date_key FROM event_rows WHERE ms NOTNULL AND visitor_id NOTNULL))
        WHERE gap <= 1800000 GROUP BY ALL"""
    expected = exact(sql, extract, 1)
    estimated = index_by_key(sketches.approx_dwell_quantiles(spark, extract), 1)
    assert estimated.keys() == expected.keys()
    for month, (n, *quantiles) in estimated.items():
        (gaps,) = expected[month]
        assert n == len(gaps)
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in gaps
            assert bisect_left(gaps, value) <= (q + 0.005) * n + 1
            assert bisect_right(gaps, value) >= (q - 0.005) * n - 1
