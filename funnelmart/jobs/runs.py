"""Scheduler entry points: full load, daily load and backfill.

A failed check does not roll back or abort a run. The failure is recorded and reflected in the run report.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import functions as F

from funnelmart.errors import DataQualityError
from funnelmart.jobs import ingest, transform
from funnelmart.jobs.ingest import DEFAULT_CHUNK_SIZE, LoadResult
from funnelmart.jobs.rules import LENIENT_OPTIONS, Rules
from funnelmart.jobs.transform import CheckResult
from funnelmart.runtime import get_partition_values, run_concurrently
from funnelmart.schemas import (
    LOAD_RANGES,
    MART_TABLES,
    RAW_EVENTS,
    RAW_ITEM_PROPERTIES,
    RUNS,
    STAGING_TABLES,
    TABLE_SIZES,
    TableSpec,
)
from funnelmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunStatus(StrEnum):
    """Status of a run. A killed run remains ``RUNNING``."""

    RUNNING = "running"
    SUCCEEDED = "succeeded"
    CHECKS_FAILED = "checks_failed"
    ERROR = "error"


@dataclass(frozen=True)
class RunReport:
    """Summary of a run: rows loaded per raw table and data quality check results."""

    run_date: date
    raw_rows: dict[str, int]
    checks: list[CheckResult]

    @property
    def status(self) -> RunStatus:
        """``SUCCEEDED`` if all checks passed, otherwise ``CHECKS_FAILED``."""
        return (
            RunStatus.SUCCEEDED
            if all(check.passed for check in self.checks)
            else RunStatus.CHECKS_FAILED
        )


@dataclass(frozen=True)
class _RunLog:
    """Maintains the ``ops.runs`` row for one run date."""

    warehouse: Warehouse
    run_date: date
    mode: str

    def record(self, status: RunStatus) -> None:
        table = self.warehouse[RUNS]
        row = (self.run_date, self.mode, status.value, datetime.now(UTC))
        table.replace(table.frame([row]), run_date=[self.run_date])

    @contextmanager
    def recording_errors(self) -> Iterator[None]:
        try:
            yield
        except Exception:
            self.record(RunStatus.ERROR)
            raise

    def finish(self, raw_rows: dict[str, int], checks: list[CheckResult]) -> RunReport:
        report = RunReport(self.run_date, raw_rows, checks)
        self.record(report.status)
        return report


def _begin_run(warehouse: Warehouse, run_date: date, mode: str) -> _RunLog:
    run_log = _RunLog(warehouse.recover().create_tables(), run_date, mode)
    run_log.record(RunStatus.RUNNING)
    return run_log


def run_full(
    warehouse: Warehouse,
    source_dir: str,
    run_date: date | None = None,
    skip_static: bool = False,
    rules: Rules = LENIENT_OPTIONS,
) -> RunReport:
    """Load all source files as a single batch for ``run_date``, which defaults to today.

    Raw tables are overwritten, while staging tables and marts are merged with their existing data.
    """
    run_date = run_date or date.today()
    if (
        latest := max(transform.get_processed_batches(warehouse), default=run_date)
    ) > run_date:
        raise ValueError(
            f"a full load must be the latest batch, but {latest} is staged already"
        )
    run_log = _begin_run(warehouse, run_date, "full")
    with run_log.recording_errors():
        load_result = ingest.load_full(
            warehouse, source_dir, run_date, skip_static, rules
        )
        return run_log.finish(
            load_result.rows, transform.apply_batches(warehouse, [run_date], rules)
        )


def start_daily(
    warehouse: Warehouse,
    source_dir: str,
    run_date: date,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    reset: bool = False,
    rules: Rules = LENIENT_OPTIONS,
) -> LoadResult:
    """Run the ingest phase of ``run_daily``: mark the run as started and write its raw batch."""
    ingest.check_not_superseded(warehouse, run_date)
    with _begin_run(warehouse, run_date, "daily").recording_errors():
        return ingest.load_next_chunk(
            warehouse, source_dir, run_date, chunk_size, reset, rules
        )


def get_unfinished_runs(warehouse: Warehouse) -> set[date]:
    """Return the run dates whose source lines were consumed but not yet applied to the marts."""
    finished = (
        warehouse[RUNS]
        .read()
        .filter(
            F.col("status").isin(
                RunStatus.SUCCEEDED.value, RunStatus.CHECKS_FAILED.value
            )
        )
    )
    return get_partition_values(
        warehouse[LOAD_RANGES].read().join(finished, "run_date", "left_anti"),
        "run_date",
    )


def run_daily(
    warehouse: Warehouse,
    source_dir: str,
    run_date: date,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    reset: bool = False,
    rules: Rules = LENIENT_OPTIONS,
) -> RunReport:
    """Load the next chunk of each file as the batch for ``run_date`` and update the affected tables.

    Rerunning a date reloads the same line ranges. An interrupted run that was not retried is completed
    by the next run. If it fails strict validation again, the error is recorded without blocking other dates.
    """
    load_result = start_daily(warehouse, source_dir, run_date, chunk_size, reset, rules)
    reports = {}
    for batch in sorted(get_unfinished_runs(warehouse) | {run_date}):
        run_log = _RunLog(warehouse, batch, "daily")
        try:
            with run_log.recording_errors():
                reports[batch] = run_log.finish(
                    load_result.rows, transform.apply_batches(warehouse, [batch], rules)
                )
        except DataQualityError as error:
            if batch == run_date:
                raise
            log.warning("the batch of %s is still refused: %s", batch, error)
    return reports[run_date]


def list_raw_batches(warehouse: Warehouse) -> list[date]:
    """Return the batch dates with raw events or item properties, oldest first."""
    return sorted(
        {*warehouse[RAW_EVENTS].batches(), *warehouse[RAW_ITEM_PROPERTIES].batches()}
    )


def _record_table_sizes(warehouse: Warehouse, batch: date) -> None:
    def count_rows(spec: TableSpec) -> tuple[date, str, int]:
        return batch, spec.label, warehouse[spec].count()

    sizes = run_concurrently(
        warehouse.spark,
        *(partial(count_rows, spec) for spec in (*STAGING_TABLES, *MART_TABLES)),
    )
    warehouse[TABLE_SIZES].replace(
        warehouse[TABLE_SIZES].frame(sizes), ingestion_date=[batch]
    )


def backfill(
    warehouse: Warehouse,
    start_date: date = date.min,
    end_date: date = date.max,
    rules: Rules = LENIENT_OPTIONS,
) -> list[RunReport]:
    """Replay raw batches from ``start_date`` through ``end_date`` in order, recording table sizes after each.

    If the intermediate states are not needed, ``transform.apply_batches`` reaches the final state in one pass.
    """
    batches = [
        batch
        for batch in list_raw_batches(warehouse.recover().create_tables())
        if start_date <= batch <= end_date
    ]
    reports = []
    for index, batch in enumerate(batches):
        run_log = _begin_run(warehouse, batch, "backfill")
        with run_log.recording_errors():
            checks = transform.apply_batches(
                warehouse, [batch], rules, upcoming=batches[index + 1 :]
            )
            _record_table_sizes(warehouse, batch)
            reports.append(run_log.finish({}, checks))
    return reports
