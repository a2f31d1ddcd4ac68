"""End-to-end CLI tests, from the initial load to querying the warehouse."""

import os

import pytest

from funnelmart.cli import main
from funnelmart.jobs import transform
from funnelmart.schemas import DIM_ITEM, FACT_ITEM_DAILY
from tests.extracts import write_delivery, write_table
from tests.support import assert_rows_equal


@pytest.fixture
def run(spark, warehouse):
    yield lambda *args: main(
        ["--warehouse", os.path.relpath(warehouse.root), *map(str, args)], spark
    )
    for database in spark.catalog.listDatabases():
        for table in spark.catalog.listTables(database.name):
            spark.sql(
                f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {database.name}.{table.name}"
            )


def test_daily_load_category_tree_refresh_and_reporting(
    spark, run, warehouse, tmp_path, capsys
):
    folder = write_delivery(tmp_path / "in", 4, bad=[4])
    assert run("validate", folder) == 1
    assert run("daily", folder, "--date", "2025-03-01", "--chunk-size", 2) == 0
    assert run("tree", folder) == 0
    assert_rows_equal(
        warehouse[DIM_ITEM].read().select("item_id", "parent_category_id"),
        [(1, 1), (2, 1)],
    )

    statement = "SELECT concat('views=', sum(views)) FROM dm.fact_item_daily"
    assert run("sql", statement) == 0
    assert "views=2" in capsys.readouterr().out
    assert run("daily", folder, "--date", "2025-03-02") == 0
    assert run("sql", statement) == 0
    assert "views=3" in capsys.readouterr().out

    assert run("sql", "SELECT assert_true(count(*) = 2) FROM dm.dim_item") == 0
    assert run("sql", "SELECT assert_true(count(event_date) = 3) FROM stg.events") == 0
    assert run("compact") == run("audit") == 0

    assert (
        run(
            "dashboard",
            tmp_path / "panels",
            "--first",
            "1970-01-01",
            "--parents",
            "2",
            "--exact",
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "panels" / "total_views")).head().value == 1
    )


def test_failed_check_sets_exit_code(run, tmp_path, capsys):
    folder = write_delivery(tmp_path / "in", 2)
    assert run("full", folder, "--date", "2025-03-01") == 0
    assert run("full", folder, "--date", "2025-03-02", "--skip-static") == 1
    assert (
        "2025-03-02 event_counts_match FAILED: 0, expected 2" in capsys.readouterr().out
    )


def test_invalid_input_prints_single_line_error(run, tmp_path, capsys):
    assert run("report", "load_audit", tmp_path / "audit") == 2
    assert "neither an extract nor a warehouse" in capsys.readouterr().err
    assert run("full", write_delivery(tmp_path / "in", 2, bad=[2]), "--strict") == 2
    assert (
        "funnelmart: record 2 of events has a bad itemid\n" in capsys.readouterr().err
    )


def test_daily_load_requires_date(run, tmp_path):
    with pytest.raises(SystemExit):
        run("daily", tmp_path)
