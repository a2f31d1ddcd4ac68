"""Helpers for jobs that run multiple Spark actions."""

import atexit
import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelmart.sources import files

BROADCAST_ROW_LIMIT = 1_000_000

_ARCHIVE = "funnelmart-code.zip"
# Isolates this process's scratch tables from those of other processes sharing the directory.
_PROCESS = uuid.uuid4().hex


def _get_scratch_root(spark: SparkSession) -> str | None:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return checkpoint_dir and f"{checkpoint_dir.rstrip('/')}/funnelmart/{_PROCESS}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a fresh folder below ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder, which ends with the process.
    """
    if not _get_scratch_root(spark):
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="funnelmart-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        spark.sparkContext.setCheckpointDir(temp_dir.name)
    return f"{_get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch tables. Any results not written elsewhere are lost."""
    if root := _get_scratch_root(spark):
        files.remove(spark, root)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE}"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def store(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet to ``folder``, which must not exist yet, and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to a table in shared scratch storage.

    Unlike a cache, the table survives executor loss, and it gives the optimizer accurate size
    statistics for choosing downstream join strategies.
    """
    return store(rows, new_scratch_path(rows.sparkSession, label))


class Scratch:
    """Context manager that stores temporary tables in a new scratch directory and deletes it on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        files.remove(self._spark, self._folder)

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``. The result is valid until the ``with`` block exits."""
        return store(rows, f"{self._folder}/{uuid.uuid4().hex}")


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, so per-batch steps do not accumulate files."""
    with Scratch(rows.sparkSession, label) as scratch:
        yield scratch.save(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block, preserving their partitioning."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class IterationCheckpointer:
    """Materializes the successive states of an iterative job and keeps only the latest on disk."""

    def __init__(self, label: str):
        self._label = label
        self._folder: str | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Write a new checkpoint, then delete this instance's previous one."""
        previous_folder, self._folder = self._folder, new_scratch_path(
            rows.sparkSession, self._label
        )
        checkpoint_df = store(rows, self._folder)
        if previous_folder:
            files.remove(rows.sparkSession, previous_folder)
        return checkpoint_df


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    If any step fails, the first exception is raised only after all steps have finished.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_lookup_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """A ``small_frame`` to join against: broadcast up to ``BROADCAST_ROW_LIMIT`` rows, shuffled beyond."""
    lookup_df = create_small_df(spark, rows, schema)
    return F.broadcast(lookup_df) if len(rows) <= BROADCAST_ROW_LIMIT else lookup_df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """A stored table of short keys to join against: broadcast up to ``BROADCAST_ROW_LIMIT`` rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROW_LIMIT else df


def get_partition_values(rows: DataFrame, partition_col: Column | str) -> set:
    """Collect the distinct values of a low-cardinality partition column, such as a date, to the driver."""
    return {value for (value,) in rows.select(partition_col).distinct().collect()}
