"""Tests for full and daily loads from CSV files. All records, including malformed ones, are synthetic."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from funnelmart.errors import DataQualityError, DeliveryError
from funnelmart.jobs import ingest, runs, transform
from funnelmart.jobs.ledger import LineRange
from funnelmart.jobs.rules import Rules
from funnelmart.plans.staging import PropertyPolicy
from funnelmart.queries.shop import open_shop
from funnelmart.schemas import (
    DIM_ITEM,
    FACT_ITEM_DAILY,
    INGESTION_STATE,
    LANDED_LINES,
    LOAD_RANGES,
    MART_TABLES,
    RAW_CATEGORY_TREE,
    RAW_EVENTS,
    RAW_ITEM_PROPERTIES,
    RAW_TABLES,
    REJECTED_LINES,
    RUNS,
    STAGING_TABLES,
    STG_EVENTS,
    STG_ITEM_PROPERTIES,
)
from funnelmart.sources.delivery import EVENTS, open_delivery
from funnelmart.sources.warehouse import Warehouse
from tests.extracts import write_delivery
from tests.golden import load_raw
from tests.support import (
    Crash,
    assert_rows_equal,
    assert_same_tables,
    crash_after_write,
    list_data_files,
)

DAY_1, DAY_2, DAY_3 = DATES = [date(2025, 3, day) for day in (1, 2, 3)]


def get_events_range(load_result):
    return next(
        line_range
        for line_range in load_result.ranges
        if line_range.file_name == "events"
    )


@pytest.mark.parametrize(
    ("n_events", "expected"),
    [
        (5, [(0, 2, False), (2, 4, False), (4, 5, True)]),
        (4, [(0, 2, False), (2, 4, True), (4, 4, True)]),
    ],
)
def test_chunk_offsets_advance_until_file_is_completed(
    warehouse, tmp_path, n_events, expected
):
    folder = write_delivery(tmp_path / "in", n_events, bad=[2])
    loaded_ranges = [
        get_events_range(ingest.load_next_chunk(warehouse, folder, day, chunk_size=2))
        for day in DATES
    ]
    assert loaded_ranges == [
        LineRange("events", *range_args) for range_args in expected
    ]
    assert warehouse[RAW_EVENTS].read().count() == n_events - 1
    assert_rows_equal(
        warehouse[REJECTED_LINES].read().drop("line"), [("events", 2, "itemid", DAY_1)]
    )
    assert warehouse[RAW_CATEGORY_TREE].read().isEmpty()


def test_file_is_landed_again_only_if_changed_and_incomplete(warehouse, tmp_path):
    folder = write_delivery(tmp_path / "in", 3)
    ingest.load_next_chunk(warehouse, folder, DAY_1, chunk_size=1)
    landed_files = list_data_files(warehouse[LANDED_LINES])
    ingest.load_next_chunk(warehouse, folder, DAY_2, chunk_size=1)
    assert list_data_files(warehouse[LANDED_LINES]) == landed_files

    load_result = ingest.load_next_chunk(
        warehouse, write_delivery(tmp_path / "in", 6), DAY_3
    )
    assert get_events_range(load_result) == LineRange("events", 2, 6, True)
    landed_files = list_data_files(warehouse[LANDED_LINES])
    assert (
        ingest.load_next_chunk(
            warehouse, write_delivery(tmp_path / "in", 9), date(2025, 3, 4)
        ).rows
        == {}
    )
    assert list_data_files(warehouse[LANDED_LINES]) == landed_files


def test_reset_restarts_from_offset_zero(warehouse, tmp_path):
    folder = write_delivery(tmp_path / "in", 3)
    ingest.load_next_chunk(warehouse, folder, DAY_1)
    load_result = ingest.load_next_chunk(
        warehouse, folder, DAY_2, chunk_size=2, reset=True
    )
    assert get_events_range(load_result) == LineRange("events", 0, 2, False)
    offsets_df = (
        warehouse[INGESTION_STATE]
        .read()
        .filter("file_name = 'events' AND updated_at IS NOT NULL")
    )
    assert_rows_equal(offsets_df.select("last_row", "completed"), [(2, False)])


def test_chunk_size_must_be_positive(warehouse, tmp_path):
    with pytest.raises(ValueError, match="at least 1"):
        ingest.load_next_chunk(warehouse, str(tmp_path), DAY_1, chunk_size=0)


@pytest.mark.parametrize("run", [runs.run_full, runs.run_daily])
def test_failed_load_leaves_raw_tables_and_offsets_unchanged(warehouse, tmp_path, run):
    load_raw(warehouse)
    files_before = [list_data_files(warehouse[spec]) for spec in RAW_TABLES]
    with pytest.raises(DeliveryError, match="record 3 of events has a bad itemid"):
        run(
            warehouse,
            write_delivery(tmp_path / "in", 5, bad=[3, 4]),
            DAY_1,
            rules=Rules(strict=True),
        )
    assert [list_data_files(warehouse[spec]) for spec in RAW_TABLES] == files_before
    assert warehouse[INGESTION_STATE].read().isEmpty()
    assert_rows_equal(warehouse[RUNS].read().select("status"), [("error",)])


def test_full_load_unions_parts_and_skips_overwrite_without_valid_records(
    warehouse, tmp_path
):
    event_files_before = list_data_files(load_raw(warehouse)[RAW_EVENTS])
    folder = write_delivery(tmp_path / "in", 1, bad=[1])
    for _ in range(2):
        assert ingest.load_full(warehouse, folder, DAY_1).rows == {
            "raw_item_properties": 4,
            "raw_category_tree": 2,
        }
    assert warehouse[RAW_ITEM_PROPERTIES].batches() == [DAY_1]
    assert list_data_files(warehouse[RAW_EVENTS]) == event_files_before


def test_full_run_defaults_to_today_and_marks_files_completed(warehouse, tmp_path):
    folder = write_delivery(tmp_path / "in", 4)
    report = runs.run_full(warehouse, folder)
    assert (report.run_date, report.status) == (date.today(), runs.RunStatus.SUCCEEDED)
    assert runs.run_full(warehouse, folder) == report
    assert ingest.load_next_chunk(warehouse, folder, date.max).rows == {}
    with pytest.raises(ValueError, match="must be the latest batch"):
        runs.run_full(warehouse, folder, date(2000, 1, 1))


def test_reloading_same_files_fails_check_without_double_counting(warehouse, tmp_path):
    folder = write_delivery(tmp_path / "in", 4)
    runs.run_full(warehouse, folder, DAY_1)
    assert (
        runs.run_full(warehouse, folder, DAY_2).status == runs.RunStatus.CHECKS_FAILED
    )
    assert_rows_equal(warehouse[FACT_ITEM_DAILY].read().groupBy().sum("views"), [(4,)])
    assert_rows_equal(
        warehouse[RUNS].read().select("run_date", "status"),
        [(DAY_1, "succeeded"), (DAY_2, "checks_failed")],
    )


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory):
    folder = write_delivery(tmp_path_factory.mktemp("in"), 4, bad=[2])
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("undisturbed")))
    for day in (DAY_1, DAY_2):
        runs.run_daily(warehouse, folder, day, chunk_size=2)
    return warehouse, folder


@pytest.mark.parametrize(
    ("written", "restarted"),
    [
        (RAW_EVENTS, True),
        (LOAD_RANGES, True),
        (STG_EVENTS, True),
        (STG_ITEM_PROPERTIES, False),
    ],
    ids=lambda value: getattr(value, "label", None),
)
def test_recovers_from_crash_without_data_loss_or_duplicates(
    warehouse, undisturbed, written, restarted
):
    expected, folder = undisturbed
    with crash_after_write(written):
        runs.run_daily(warehouse, folder, DAY_1, chunk_size=2)
    for day in (DAY_1, DAY_2) if restarted else (DAY_2,):
        runs.run_daily(warehouse, folder, day, chunk_size=2)
    assert_same_tables(
        warehouse, expected, [*RAW_TABLES, *STAGING_TABLES, *MART_TABLES, LOAD_RANGES]
    )
    assert not runs.get_unfinished_runs(warehouse)


@pytest.mark.parametrize("step", ["transaction.empty_partitions", "files.move_into"])
def test_load_interrupted_after_commit_is_fully_visible_and_completed_by_next_run(
    warehouse, undisturbed, step
):
    expected, folder = undisturbed
    runs.run_daily(warehouse, folder, DAY_1, chunk_size=2)
    with mock.patch(f"funnelmart.sources.{step}", side_effect=Crash), pytest.raises(
        Crash
    ):
        runs.run_daily(warehouse, folder, DAY_2, chunk_size=2)
    assert_same_tables(warehouse, expected, [*RAW_TABLES, LOAD_RANGES])
    runs.run_daily(warehouse, folder, DAY_3, chunk_size=2)
    assert_same_tables(
        warehouse, expected, [*RAW_TABLES, *STAGING_TABLES, *MART_TABLES]
    )


def test_any_write_failure_leaves_raw_tables_and_offsets_unchanged(warehouse, tmp_path):
    folder = write_delivery(tmp_path / "in", 5)
    specs = [*RAW_TABLES, INGESTION_STATE, LOAD_RANGES]
    ingest.load_next_chunk(load_raw(warehouse), folder, DAY_1, chunk_size=2)
    files_before = [list_data_files(warehouse[spec]) for spec in specs]
    for failing_spec in specs:
        with crash_after_write(failing_spec):
            ingest.load_full(warehouse, folder, DAY_2)
        if failing_spec is not RAW_CATEGORY_TREE:
            with crash_after_write(failing_spec):
                ingest.load_next_chunk(warehouse, folder, DAY_1, reset=True)
        assert [list_data_files(warehouse[spec]) for spec in specs] == files_before
    assert not list(Path(warehouse.root, "_pending").iterdir())


def total_views(warehouse):
    return warehouse[FACT_ITEM_DAILY].read().groupBy().sum("views").head()[0]


@pytest.mark.parametrize("policy", PropertyPolicy)
def test_same_day_delivery_correction_updates_item_dimension(
    warehouse, tmp_path, policy
):
    folder = write_delivery(tmp_path / "in", 0)
    for category in (10, 11):
        csv_text = f"itemid,value,property,timestamp\n2,{category},categoryid,5"
        Path(folder, "item_properties_part2.csv").write_text(csv_text)
        runs.run_full(warehouse, folder, DAY_1, rules=Rules(property_policy=policy))
    assert_rows_equal(
        warehouse[DIM_ITEM].read().filter("item_id = 2").drop("updated_at"),
        [(2, 11, 2)],
    )


def test_events_superseded_by_full_load_are_retained_and_reported(
    spark, warehouse, tmp_path
):
    folder = write_delivery(tmp_path / "in", 3)
    runs.run_daily(warehouse, folder, DAY_1, chunk_size=2)
    runs.run_full(warehouse, write_delivery(tmp_path / "other", 3, bad=[1, 2]), DAY_2)
    with pytest.raises(DeliveryError, match="superseded"):
        runs.run_daily(warehouse, folder, DAY_1)
    transform.apply_event_batches(warehouse, [DAY_1])
    assert (
        total_views(warehouse)
        == open_shop(spark, warehouse.root).event_rows.count()
        == 3
    )


def test_batch_rejected_in_strict_mode_does_not_block_later_dates(warehouse, tmp_path):
    folder = write_delivery(tmp_path / "in", 4)
    strict_options = Rules(strict=True)
    with pytest.raises(DataQualityError, match="has no key"):
        runs.run_daily(warehouse, folder, DAY_1, 2, rules=strict_options)
    runs.run_daily(warehouse, folder, DAY_2, 2, rules=strict_options)
    assert_rows_equal(
        warehouse[RUNS].read().select("run_date", "status"),
        [(DAY_1, "error"), (DAY_2, "succeeded")],
    )


def test_new_part_file_is_landed_incrementally(spark, warehouse, tmp_path):
    (tmp_path / "events.csv").mkdir()
    file_snapshots = []
    for part_number, text in enumerate([f"{','.join(EVENTS.fields)}\na\nb\n", "c\n"]):
        (tmp_path / "events.csv" / f"part-{part_number}").write_text(text)
        assert ingest.land_files(warehouse, open_delivery(spark, str(tmp_path))) == {
            "events": 2 + part_number
        }
        file_snapshots.append(list_data_files(warehouse[LANDED_LINES]))
    assert file_snapshots[0] < file_snapshots[1]
    assert_rows_equal(
        warehouse[LANDED_LINES].read().select("record_no", "line"), enumerate("abc", 1)
    )


def test_rerunning_earlier_date_is_idempotent(warehouse, undisturbed):
    expected, folder = undisturbed
    for day in (DAY_1, DAY_2, DAY_1):
        runs.run_daily(warehouse, folder, day, chunk_size=2)
    assert_same_tables(
        warehouse, expected, [*RAW_TABLES, *STAGING_TABLES, *MART_TABLES]
    )
    assert_rows_equal(
        *(wh[INGESTION_STATE].read().drop("updated_at") for wh in (warehouse, expected))
    )
