"""Track each source file's ingestion offset and the line ranges consumed by each run."""

from collections.abc import Collection, Mapping
from dataclasses import astuple, dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import functions as F

from funnelmart.functions.values import isin_null_safe
from funnelmart.runtime import run_concurrently
from funnelmart.schemas import (
    FULL_LOADS,
    INGESTION_STATE,
    LOAD_RANGES,
    RAW_EVENTS,
    RAW_ITEM_PROPERTIES,
    TableSpec,
)
from funnelmart.sources.delivery import INCREMENTAL_SOURCES
from funnelmart.sources.transaction import Transaction
from funnelmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LineRange:
    """The records in ``(start_row, last_row]``. ``completed`` is true if the range reaches the end of the file."""

    file_name: str
    start_row: int
    last_row: int
    completed: bool

    @property
    def n_lines(self) -> int:
        """The number of lines in the range, including invalid and empty ones."""
        return self.last_row - self.start_row


def get_last_full_load_date(
    warehouse: Warehouse,
    tables: Collection[TableSpec] = (RAW_EVENTS, RAW_ITEM_PROPERTIES),
) -> date:
    """Return the date of the latest full load of any of ``tables``. Earlier batches remain only in staging."""
    return max(
        warehouse[FULL_LOADS].dates(
            "run_date", table_name=[spec.label for spec in tables]
        ),
        default=date.min,
    )


class OffsetLedger:
    """Persisted offsets and line ranges: a few rows per run, read once when a load starts.

    Changes are buffered in memory and committed in the same transaction as the loaded rows.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._stored_offsets = warehouse[INGESTION_STATE].read()
        is_incremental_source = F.col("file_name").isin(
            [source.name for source in INCREMENTAL_SOURCES]
        )
        offset_rows, range_rows = run_concurrently(
            warehouse.spark,
            self._stored_offsets.filter(is_incremental_source).collect,
            warehouse[LOAD_RANGES].read().collect,
        )
        self._offsets = [
            LineRange(row.file_name, 0, max(row.last_row or 0, 0), bool(row.completed))
            for row in offset_rows
        ]
        self._runs: dict[date, list[LineRange]] = {}
        for run_date, *range_fields in range_rows:
            self._runs.setdefault(run_date, []).append(LineRange(*range_fields))

    def start_over(self) -> None:
        """Clear the in-memory offsets and run history, as required for a full load."""
        self._offsets, self._runs = [], {}

    def reset(self) -> None:
        """Clear all ingestion state so that every file is read from the beginning again."""
        self.start_over()
        self._stored_offsets = self._stored_offsets.limit(0)

    def wanted(self, run_date: date, file_names: Collection[str]) -> set[str]:
        """Return the files a run must read: its original files for a rerun, otherwise the unfinished ``file_names``."""
        if run_date in self._runs:
            return {
                line_range.file_name
                for line_range in self._runs[run_date]
                if line_range.n_lines
            }
        return {name for name in file_names if not self._position(name)[1]}

    def plan(
        self,
        run_date: date,
        file_names: Collection[str],
        line_counts: Mapping[str, int],
        chunk_size: int,
    ) -> list[LineRange]:
        """Return the original ranges for a rerun, otherwise the next chunks. ``line_counts`` must cover the ``wanted`` files."""
        if run_date in self._runs:
            return self._runs[run_date]
        chunks = []
        for name in file_names:
            offset, completed = self._position(name)
            last_row = (
                offset
                if completed
                else max(offset, min(offset + chunk_size, line_counts[name]))
            )
            chunks.append(
                LineRange(
                    name, offset, last_row, completed or last_row >= line_counts[name]
                )
            )
        return chunks

    def save(
        self, transaction: Transaction, run_date: date, ranges: Collection[LineRange]
    ) -> None:
        """Record a run's line ranges and advance the offsets. Offsets of already completed files are unchanged."""
        self._runs[run_date] = list(ranges)
        range_rows = [
            (day, *astuple(line_range))
            for day, run_ranges in self._runs.items()
            for line_range in run_ranges
        ]
        updated_names = {line_range.file_name for line_range in ranges} - {
            offset.file_name for offset in self._offsets if offset.completed
        }
        now = datetime.now(UTC)
        updates_df = self._warehouse[INGESTION_STATE].frame(
            (name, *self._position(name), now) for name in updated_names
        )
        offsets_df = (
            self._stored_offsets.filter(~isin_null_safe("file_name", updated_names))
            .union(updates_df)
            .coalesce(1)
        )
        run_concurrently(
            self._warehouse.spark,
            partial(
                transaction.replace,
                LOAD_RANGES,
                self._warehouse[LOAD_RANGES].frame(range_rows),
            ),
            partial(transaction.replace, INGESTION_STATE, offsets_df),
        )

    def _position(self, file_name: str) -> tuple[int, bool]:
        file_ranges = [
            line_range
            for ranges in (self._offsets, *self._runs.values())
            for line_range in ranges
            if line_range.file_name == file_name
        ]
        return max((line_range.last_row for line_range in file_ranges), default=0), any(
            line_range.completed for line_range in file_ranges
        )
