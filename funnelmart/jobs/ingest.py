"""Ingest a CSV delivery into the raw layer, as a full load or in daily incremental chunks.

A load commits its raw tables, offsets and any offset reset in a single transaction, so a failed
load leaves them all unchanged and is safe to retry.
"""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.errors import DeliveryError
from funnelmart.jobs.ledger import OffsetLedger, LineRange, get_last_full_load_date
from funnelmart.jobs.rules import LENIENT_OPTIONS, Rules
from funnelmart.operators.joins import union_all
from funnelmart.plans.staging import with_ingestion_date
from funnelmart.runtime import (
    Scratch,
    cached,
    get_partition_values,
    run_concurrently,
    create_small_df,
)
from funnelmart.schemas import (
    BIGINT,
    FULL_LOADS,
    LANDED_FILES,
    LANDED_LINES,
    RAW_TABLES,
    REJECTED_LINES,
    STRING,
    TableSpec,
    columns,
)
from funnelmart.sources.delivery import (
    INCREMENTAL_SOURCES,
    SOURCES,
    CsvFile,
    Source,
    get_invalid_records,
    union_valid_records_by_table,
    open_delivery,
)
from funnelmart.sources.lines import SCRATCH_MATERIALIZER, Materializer, NumberedLines
from funnelmart.sources.tables import MAIN_SHARD, Table
from funnelmart.sources.transaction import Transaction
from funnelmart.sources.warehouse import Warehouse

DEFAULT_CHUNK_SIZE = 150_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The line ranges a load consumed and the number of rows it wrote to each table."""

    ranges: list[LineRange]
    rows: dict[str, int]


@dataclass(frozen=True)
class ChunkLoadResult(LoadResult):
    """The result of a daily load, including its valid records per raw table, read from the landed lines."""

    records: dict[TableSpec, DataFrame]


def check_chunk_size(chunk_size: int) -> None:
    """Raise ``ValueError`` if ``chunk_size`` is below 1, since the load could not make progress."""
    if chunk_size < 1:
        raise ValueError(f"the chunk size must be at least 1, not {chunk_size}")


def chunk_number(chunk_size: int = DEFAULT_CHUNK_SIZE) -> Column:
    """Return the 1-based number of the daily chunk that a landed line belongs to."""
    check_chunk_size(chunk_size)
    return (
        F.call_function("div", F.col("record_no") - 1, F.lit(chunk_size)) + 1
    ).alias("chunk_number")


def replace_batches(
    table: Table, df: DataFrame, batch_dates: Collection[date] = ()
) -> set[date]:
    """Overwrite the ``ingestion_date`` partitions present in ``df`` and return all replaced dates.

    Partitions in ``batch_dates`` are overwritten even if ``df`` has no rows for them, which clears them.
    """
    replaced_dates = get_partition_values(df, "ingestion_date") | set(batch_dates)
    table.replace(df, ingestion_date=replaced_dates)
    return replaced_dates


def _read_source_files(
    warehouse: Warehouse,
    folder: str,
    sources: Collection[Source],
    rules: Rules,
    materializer: Materializer = SCRATCH_MATERIALIZER,
) -> dict[CsvFile, NumberedLines]:
    files = open_delivery(warehouse.spark, folder, sources, rules.multiline)
    return dict(
        zip(
            files,
            run_concurrently(
                warehouse.spark, *(partial(file.lines, materializer) for file in files)
            ),
            strict=True,
        )
    )


@contextmanager
def _parse_and_quarantine(
    warehouse: Warehouse, lines: Mapping[CsvFile, DataFrame], batch: date, strict: bool
) -> Iterator[dict[TableSpec, DataFrame]]:
    """Parse ``lines`` once, quarantine invalid records, and yield the valid records per raw table."""
    if not lines:
        yield {}
        return
    line_if_invalid = F.when(F.col("bad_column").isNotNull(), F.col("line"))
    with ExitStack() as stack:
        records = {
            file.source: with_ingestion_date(
                stack.enter_context(
                    cached(file.parse(df).withColumn("line", line_if_invalid))
                ),
                batch,
            )
            for file, df in lines.items()
        }
        quarantine = warehouse[REJECTED_LINES]
        partition_filter = {
            "ingestion_date": [batch],
            "file_name": [source.name for source in records],
        }
        quarantine.replace(
            get_invalid_records(union_all(records.values())), **partition_filter
        )
        if strict and (
            invalid_row := quarantine.read(**partition_filter)
            .orderBy("file_name", "record_no")
            .head()
        ):
            raise DeliveryError(
                f"record {invalid_row.record_no} of {invalid_row.file_name} has a bad {invalid_row.bad_column}"
            )
        yield union_valid_records_by_table(records)


def _fill_missing_tables(
    warehouse: Warehouse, valid_dfs: Mapping[TableSpec, DataFrame]
) -> dict[TableSpec, DataFrame]:
    """Return ``valid_dfs`` plus an empty DataFrame for each missing raw table."""
    missing_schemas = {
        spec: columns(spec.schema, file_name=STRING, record_no=BIGINT)
        for spec in RAW_TABLES
        if spec not in valid_dfs
    }
    return {
        **valid_dfs,
        **{
            spec: create_small_df(warehouse.spark, [], schema)
            for spec, schema in missing_schemas.items()
        },
    }


def validate_files(
    warehouse: Warehouse,
    folder: str,
    batch: date,
    sources: Collection[Source] = SOURCES,
    rules: Rules = LENIENT_OPTIONS,
) -> dict[TableSpec, DataFrame]:
    """Validate whole files without loading them: quarantine invalid records and return valid ones per raw table.

    In strict mode, an invalid record raises ``DeliveryError``. Tables with no source files get an empty DataFrame.
    """
    lines = {
        file: numbered_lines.rows
        for file, numbered_lines in _read_source_files(
            warehouse, folder, sources, rules
        ).items()
    }
    with _parse_and_quarantine(warehouse, lines, batch, rules.strict) as valid_dfs:
        return _fill_missing_tables(warehouse, valid_dfs)


def _commit(
    warehouse: Warehouse,
    valid_dfs: Mapping[TableSpec, DataFrame],
    get_partitions: Callable[[Table], set[str]],
    *metadata_updates: Callable[[Transaction], object],
) -> dict[str, int]:
    """Overwrite the raw partitions selected by ``get_partitions`` and apply ``metadata_updates`` in one transaction."""
    with warehouse.transaction() as transaction:

        def write_table(spec: TableSpec) -> tuple[str, int]:
            return (
                spec.label,
                transaction.replace(
                    spec, valid_dfs[spec], get_partitions(warehouse[spec])
                ).count(),
            )

        writes = [
            *(partial(write_table, spec) for spec in valid_dfs),
            *(partial(update, transaction) for update in metadata_updates),
        ]
        row_counts = dict(run_concurrently(warehouse.spark, *writes)[: len(valid_dfs)])
    log.info("loaded %s", row_counts)
    return row_counts


def _superseded_partitions(batch: date, table: Table) -> set[str]:
    """Return the partitions a full load overwrites: all except the streaming shards for its batch date."""
    if not table.spec.appendable:
        return table.folders()
    streaming_partitions = table.folders(ingestion_date=[batch]) - table.folders(
        ingestion_date=[batch], shard=[MAIN_SHARD]
    )
    return table.folders() - streaming_partitions


def _record_full_load(
    warehouse: Warehouse,
    batch: date,
    tables: Collection[TableSpec],
    transaction: Transaction,
) -> None:
    labels = [spec.label for spec in tables]
    history_table = warehouse[FULL_LOADS]
    entries_df = history_table.frame(
        (label, batch, datetime.now(UTC)) for label in labels
    )
    transaction.replace(
        FULL_LOADS,
        entries_df,
        history_table.folders(table_name=labels, run_date=[batch]),
    )


def load_full(
    warehouse: Warehouse,
    folder: str,
    batch: date,
    skip_static: bool = False,
    rules: Rules = LENIENT_OPTIONS,
) -> LoadResult:
    """Overwrite the raw tables with a full delivery. Tables that receive no valid records are left unchanged.

    The files are marked as consumed so that daily loads do not ingest them again.
    """
    spark = warehouse.recover().spark
    sources = INCREMENTAL_SOURCES if skip_static else SOURCES
    with Scratch(spark, "lines") as scratch:
        lines_by_file = _read_source_files(
            warehouse, folder, sources, rules, scratch.save
        )
        ranges = [
            LineRange(file.source.name, 0, lines_by_file[file].count, True)
            for file in lines_by_file
        ]
        ranges = [
            line_range
            for line_range, file in zip(ranges, lines_by_file, strict=True)
            if not file.source.static
        ]

        def mark_files_consumed(transaction: Transaction) -> None:
            if ranges:
                ledger = OffsetLedger(warehouse)
                ledger.start_over()
                ledger.save(transaction, batch, ranges)

        with _parse_and_quarantine(
            warehouse,
            {file: lines_by_file[file].rows for file in lines_by_file},
            batch,
            rules.strict,
        ) as valid_dfs:
            empty_flags = run_concurrently(
                spark, *(df.isEmpty for df in valid_dfs.values())
            )
            non_empty_dfs = {
                spec: valid_dfs[spec]
                for spec, is_empty in zip(valid_dfs, empty_flags, strict=True)
                if not is_empty
            }
            record_load = partial(_record_full_load, warehouse, batch, non_empty_dfs)
            return LoadResult(
                ranges,
                _commit(
                    warehouse,
                    non_empty_dfs,
                    partial(_superseded_partitions, batch),
                    mark_files_consumed,
                    record_load,
                ),
            )


def land_files(warehouse: Warehouse, files: Collection[CsvFile]) -> dict[str, int]:
    """Write numbered lines to the landing table and return each file's line count. Unchanged, already landed parts are skipped.

    Lines are stored in order, so later chunks can be located with Parquet statistics instead of
    scanning all preceding lines.
    """
    spark = warehouse.spark
    manifest = warehouse[LANDED_FILES]
    existing_entries = {row.file_name: row for row in manifest.read().collect()}

    def land_new_lines(file: CsvFile) -> tuple:
        name = file.source.name
        fingerprints = file.editions()
        previous = existing_entries.get(name)
        n_landed_parts, n_lines = (
            (previous.n_pieces, previous.n_lines)
            if previous and previous.fingerprint in fingerprints
            else (0, 0)
        )
        if n_landed_parts < len(file.pieces):
            with Scratch(spark, "lines") as scratch:
                lines = file.lines(scratch.save, n_landed_parts, n_lines)
                partition_filter = (
                    {"file_name": [name], "first_piece": [n_landed_parts]}
                    if n_landed_parts
                    else {"file_name": [name]}
                )
                warehouse[LANDED_LINES].replace(
                    lines.rows.withColumn("first_piece", F.lit(n_landed_parts)),
                    **partition_filter,
                )
                n_lines = lines.count
        return name, file.header, len(file.pieces), fingerprints[-1], n_lines

    landed_entries = {
        entry[0]: entry
        for entry in run_concurrently(
            spark, *(partial(land_new_lines, file) for file in files)
        )
    }
    if any(
        existing_entries.get(name) != entry for name, entry in landed_entries.items()
    ):
        manifest.replace(manifest.frame((existing_entries | landed_entries).values()))
    return {name: entry[-1] for name, entry in landed_entries.items()}


def read_landed_chunk(warehouse: Warehouse, line_range: LineRange) -> DataFrame:
    """Read the lines in ``line_range`` from the landing table."""
    lines = (
        warehouse[LANDED_LINES]
        .read(file_name=[line_range.file_name])
        .drop("first_piece")
    )
    return lines.filter(
        F.col("record_no").between(line_range.start_row + 1, line_range.last_row)
    )


def check_not_superseded(warehouse: Warehouse, batch: date) -> None:
    """Raise ``DeliveryError`` if a later full load replaced the batch's lines and raw rows, since it cannot be rerun."""
    if batch < (full_load_date := get_last_full_load_date(warehouse)):
        raise DeliveryError(
            f"{batch} cannot be loaded, because the full load of {full_load_date} has superseded it"
        )


def load_next_chunk(
    warehouse: Warehouse,
    folder: str,
    batch: date,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    reset: bool = False,
    rules: Rules = LENIENT_OPTIONS,
) -> ChunkLoadResult:
    """Load the next ``chunk_size`` lines of each unfinished file as the date's raw batch, preserving its streamed rows.

    Rerunning a date reloads its original line ranges instead of advancing to the next chunk. ``reset``
    clears all offsets first.
    """
    check_chunk_size(chunk_size)
    check_not_superseded(warehouse.recover(), batch)
    open_files = partial(
        open_delivery, warehouse.spark, folder, INCREMENTAL_SOURCES, rules.multiline
    )
    files, ledger = run_concurrently(
        warehouse.spark, open_files, partial(OffsetLedger, warehouse)
    )
    files_by_name = {file.source.name: file for file in files}
    if reset:
        ledger.reset()

    required_names = ledger.wanted(batch, files_by_name)
    if missing_names := required_names - files_by_name.keys():
        raise DeliveryError(
            f"the load of {batch} cannot be repeated without {', '.join(sorted(missing_names))}"
        )
    ranges = ledger.plan(
        batch,
        files_by_name,
        land_files(warehouse, [files_by_name[name] for name in required_names]),
        chunk_size,
    )
    chunks = {
        files_by_name[line_range.file_name]: read_landed_chunk(warehouse, line_range)
        for line_range in ranges
        if line_range.n_lines
    }
    with _parse_and_quarantine(warehouse, chunks, batch, rules.strict) as valid_dfs:
        row_counts = _commit(
            warehouse,
            valid_dfs,
            lambda table: table.folders(ingestion_date=[batch], shard=[MAIN_SHARD]),
            lambda transaction: ledger.save(transaction, batch, ranges),
        )
    return ChunkLoadResult(
        ranges, row_counts, _fill_missing_tables(warehouse, valid_dfs)
    )
