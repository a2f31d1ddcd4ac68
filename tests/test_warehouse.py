from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from funnelmart.errors import KeyViolation
from funnelmart.jobs import transform
from funnelmart.runtime import IterationCheckpointer, run_concurrently, new_scratch_path
from funnelmart.schemas import (
    ALL_TABLES,
    DIM_ITEM,
    FACT_ITEM_DAILY,
    RAW_ITEM_PROPERTIES,
    STG_CATEGORY_TREE,
    STG_EVENTS,
    STG_ITEM_PROPERTIES,
)
from funnelmart.sources import layouts
from funnelmart.sources.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    crash_after_write,
    list_data_files,
    get_physical_plan,
)

MON, TUE, WED = (date(2015, 6, day) for day in (1, 2, 3))


@pytest.fixture
def fact(warehouse):
    table = warehouse[FACT_ITEM_DAILY]
    table.replace(table.frame([(day, 1, 1, 0, 0) for day in (MON, TUE, WED)]))
    return table


def test_create_tables_is_idempotent(warehouse, fact):
    warehouse.create_tables().create_tables()
    for spec in ALL_TABLES:
        assert Path(warehouse[spec].path).is_dir()
        assert warehouse[spec].read().schema == spec.schema
    assert fact.read().count() == 3


def test_replace_overwrites_only_specified_partitions(fact):
    untouched_files = list_data_files(fact, f"date_key={WED}")
    fact.replace(fact.frame([(MON, 2, 5, 0, 0)]), date_key=[MON, TUE])
    assert_rows_equal(fact.read(), [(MON, 2, 5, 0, 0), (WED, 1, 1, 0, 0)])
    assert list_data_files(fact, f"date_key={WED}") == untouched_files
    assert fact.read(date_key=[TUE]).isEmpty()


def test_replace_can_truncate_and_reload_table(fact):
    fact.replace(fact.frame([]))
    assert fact.read().isEmpty()
    fact.replace(fact.frame([(TUE, 3, 0, 0, 0)]))
    assert_rows_equal(fact.read(), [(TUE, 3, 0, 0, 0)])


def test_failed_write_leaves_table_unchanged(fact):
    files_before = list_data_files(fact)
    error_df = fact.read().withColumn(
        "views",
        F.when(F.col("date_key") == TUE, F.raise_error("poisoned")).otherwise(9),
    )
    with pytest.raises(Exception, match="poisoned"):
        fact.replace(error_df)
    assert list_data_files(fact) == files_before


def test_task_retries_do_not_duplicate_or_drop_rows(spark, warehouse):
    @F.udf("long")
    def fail_first_attempt(item_id):
        if item_id % 500 == 499 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")
        return item_id

    table = warehouse[DIM_ITEM]
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in DIM_ITEM.schema
    }
    items_df = spark.range(2000, numPartitions=4).withColumns(
        null_columns | {"item_id": fail_first_attempt("id")}
    )
    table.replace(items_df)
    assert_rows_equal(table.read().select("item_id"), spark.range(2000))


def test_filtered_read_prunes_partitions(fact):
    assert len(fact.read(date_key=[MON, date(2020, 1, 1)]).inputFiles()) == 1
    assert fact.read(date_key=[]).isEmpty()
    with pytest.raises(ValueError, match="not partitioned by"):
        fact.read(item_id=[1])


def test_null_date_partition_is_listed_and_readable(warehouse):
    table = warehouse[STG_EVENTS]
    table.replace(
        table.frame(
            [
                (key, *[None] * 5, day, WED, None)
                for key, day in (("a", None), ("b", MON))
            ]
        )
    )
    assert table.days() == {None, MON}
    assert_rows_equal(
        table.read(event_date=[None]).select("event_id", "event_date"), [("a", None)]
    )


def test_upsert_does_not_rewrite_existing_files(warehouse):
    table = warehouse[STG_ITEM_PROPERTIES]
    table.upsert(
        table.frame(
            [(1, "description", "long", None, 0, MON), (1, "price", "5", None, 0, MON)]
        )
    )
    files_before = list_data_files(table)
    table.upsert(
        table.frame([(1, "price", None, None, 0, TUE), (2, "price", "7", None, 0, TUE)])
    )
    assert files_before < list_data_files(table)
    assert_rows_equal(
        table.read_shard("price").select("item_id", "value"), [(1, None), (2, "7")]
    )
    assert table.read().count() == 3


def test_incremental_write_volume_is_independent_of_table_size(spark, tmp_path):
    rows_written = []
    for n_items in (3000, 30_000):
        warehouse = Warehouse(spark, str(tmp_path / str(n_items)))
        batch_date = F.when(F.col("id") == n_items, TUE).otherwise(MON)
        df = spark.range(n_items + 1).select(
            "id", F.col("id") % n_items, F.lit("categoryid"), F.lit("1"), batch_date
        )
        warehouse[RAW_ITEM_PROPERTIES].replace(
            df.toDF(*RAW_ITEM_PROPERTIES.schema.names)
        )
        file_sets = []
        for day in (MON, TUE):
            transform.apply_item_batches(warehouse, [day])
            file_sets.append(
                list_data_files(warehouse[STG_ITEM_PROPERTIES])
                | list_data_files(warehouse[DIM_ITEM])
            )
        rows_written.append(
            sum(pq.read_metadata(path).num_rows for path in file_sets[1] - file_sets[0])
        )
    assert rows_written == [2, 2]


def test_auto_compaction_merges_small_files_without_rewriting_large_file(
    warehouse, monkeypatch
):
    monkeypatch.setattr(layouts, "MAX_EDITIONS", 2)
    table = warehouse[DIM_ITEM]
    expected = {n: n**3 for n in range(5000)}
    table.upsert(table.frame((*pair, None, None) for pair in expected.items()))
    base_files = list_data_files(table)
    for step in range(4):
        expected[step % 3] = -step
        table.upsert(table.frame([(step % 3, -step, None, None)]))
    assert base_files < list_data_files(table) and len(list_data_files(table)) == 2
    with crash_after_write(DIM_ITEM):
        table.compact()
    table.compact()
    assert_rows_equal(table.read().select("item_id", "category_id"), expected.items())
    assert "Window" not in get_physical_plan(table.read())


@pytest.mark.parametrize("write", ["upsert", "insert_missing", "replace"])
@pytest.mark.parametrize(
    "spec", [DIM_ITEM, STG_CATEGORY_TREE], ids=lambda spec: spec.label
)
def test_rejects_entire_batch_with_null_or_duplicate_keys(warehouse, spec, write):
    def make_df(*keys):
        return table.frame((key, *[None] * (len(spec.schema) - 1)) for key in keys)

    table = warehouse[spec]
    table.upsert(make_df(1))
    for violation, keys in (("null", [2, None]), ("repeated", [2, 1, 1])):
        with pytest.raises(
            KeyViolation, match=f"{spec.label} refuses a {violation} key"
        ):
            getattr(table, write)(make_df(*keys))
    assert_rows_equal(table.read(), make_df(1))


def test_insert_missing_preserves_existing_rows(warehouse):
    table = warehouse[DIM_ITEM]
    table.insert_missing(table.frame([(1, 10, None, None)]))
    table.insert_missing(table.frame([(1, 99, None, None), (2, 20, None, None)]))
    assert_rows_equal(table.read().select("item_id", "category_id"), [(1, 10), (2, 20)])


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    table = Warehouse(spark, f"file:{tmp_path}/my shop, 100%/")[FACT_ITEM_DAILY]
    table.replace(table.frame([(MON, 1, 1, 0, 0), (TUE, 1, 1, 0, 0)]))
    table.replace(table.frame([]), date_key=[TUE])
    assert_rows_equal(table.read(date_key=[MON, TUE]), [(MON, 1, 1, 0, 0)])


def make_session(master, checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    assert new_scratch_path(
        make_session("yarn", "hdfs://shared/scratch/"), "x"
    ).startswith("hdfs://shared/scratch/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_session("yarn", None), "x")


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer("test")
    first_df = checkpointer.save(spark.range(3))
    first_file = Path(first_df.inputFiles()[0].removeprefix("file:"))
    assert first_file.exists()
    assert_rows_equal(
        checkpointer.save(first_df.select((F.col("id") * 2).alias("id"))),
        [(0,), (2,), (4,)],
    )
    assert not first_file.exists()


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
