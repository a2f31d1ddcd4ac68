"""Read and parse a delivery: a directory of CSV files sent by the shop.

Each line is a record whose fields are mapped to columns by header name. Empty and missing fields
become null, extra fields are dropped and text is left unchanged. A record is invalid only if an
integer field fails to parse.
"""

import csv
import hashlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.errors import DeliveryError
from funnelmart.functions.values import parse_id
from funnelmart.operators.joins import union_all
from funnelmart.runtime import run_concurrently
from funnelmart.schemas import (
    BIGINT,
    RAW_CATEGORY_TREE,
    RAW_EVENTS,
    RAW_ITEM_PROPERTIES,
    TableSpec,
)
from funnelmart.sources import files
from funnelmart.sources.lines import (
    SCRATCH_MATERIALIZER,
    Materializer,
    NumberedLines,
    read_first_line,
    join_quoted_lines,
    number_lines,
)

# Matches a field and its trailing comma. Quotes are escaped by doubling, and backslashes are literal.
_FIELD = '((?:"[^"]*+")*+[^,]*+),'


@dataclass(frozen=True)
class Source:
    """A source file that a delivery may contain. Static sources are ingested by full loads only."""

    name: str
    table: TableSpec
    static: bool = False

    @property
    def fields(self) -> list[str]:
        """The columns required in the file's header."""
        return [name for name in self.table.schema.names if name != "ingestion_date"]


# The files to ingest, each named <name>.csv. Any other file in a delivery is ignored.
EVENTS = Source("events", RAW_EVENTS)
PROPERTIES = (
    Source("item_properties_part1", RAW_ITEM_PROPERTIES),
    Source("item_properties_part2", RAW_ITEM_PROPERTIES),
)
CATEGORY_TREE = Source("category_tree", RAW_CATEGORY_TREE, static=True)
SOURCES = (EVENTS, *PROPERTIES, CATEGORY_TREE)
INCREMENTAL_SOURCES = tuple(source for source in SOURCES if not source.static)


def resolve_column_positions(source: Source, header: str) -> dict[str, int]:
    """Map each required column to its index in the header, using the first occurrence of duplicate names."""
    column_names = next(csv.reader([header]), [])
    if missing := [field for field in source.fields if field not in column_names]:
        raise DeliveryError(f"the header of {source.name} lacks {', '.join(missing)}")
    return {field: column_names.index(field) for field in source.fields}


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of raw fields, preserving quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)


def unquote_field(field: Column) -> Column:
    """Remove CSV quoting from a field, returning null if the result is empty."""
    is_quoted = field.startswith('"') & field.endswith('"')
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(is_quoted, unquoted).otherwise(field), F.lit(""))


def parse_records(lines_df: DataFrame, source: Source, header: str) -> DataFrame:
    """Parse each ``line`` into typed columns and add ``bad_column``: the first invalid field's name, or null."""
    # Use explode so the line is split only once; a plain projection would be re-evaluated in each filter.
    split_df = lines_df.withColumn(
        "_fields", F.explode(F.array(split_fields(F.col("line"))))
    )
    string_cols = {
        field: unquote_field(F.get("_fields", index))
        for field, index in resolve_column_positions(source, header).items()
    }
    integer_cols = {
        field: parse_id(string_cols[field])
        for field in string_cols
        if source.table.schema[field].dataType == BIGINT
    }
    parse_errors = [
        F.when(string_cols[field].isNotNull() & parsed.isNull(), field)
        for field, parsed in integer_cols.items()
    ]
    return split_df.select(
        *lines_df.columns,
        *(value.alias(field) for field, value in (string_cols | integer_cols).items()),
        F.coalesce(*parse_errors).alias("bad_column"),
    )


def union_valid_records_by_table(
    records_by_source: Mapping[Source, DataFrame],
) -> dict[TableSpec, DataFrame]:
    """Union the valid parsed records from each source into one DataFrame per raw table."""
    valid_by_source = {
        source: df.filter(F.col("bad_column").isNull())
        for source, df in records_by_source.items()
    }
    tables = dict.fromkeys(source.table for source in valid_by_source)
    return {
        table: union_all(
            df for source, df in valid_by_source.items() if source.table is table
        )
        for table in tables
    }


def get_invalid_records(records_df: DataFrame) -> DataFrame:
    """Return the records with a field that failed to parse."""
    return records_df.filter(F.col("bad_column").isNotNull())


@dataclass(frozen=True)
class CsvFile:
    """A delivered CSV file with a validated header."""

    spark: SparkSession
    source: Source
    pieces: tuple[str, ...]
    header: str
    multiline: bool = False

    def editions(self) -> list[str]:
        """Return cumulative fingerprints of the first 0, 1, ... part files, to detect possible record changes."""
        fingerprints = ["multiline" if self.multiline else "lines"]
        for part_path in self.pieces:
            fingerprints.append(
                hashlib.sha256(
                    (
                        fingerprints[-1] + files.fingerprint(self.spark, part_path)
                    ).encode()
                ).hexdigest()
            )
        return fingerprints

    def lines(
        self,
        materializer: Materializer = SCRATCH_MATERIALIZER,
        start_part: int = 0,
        record_offset: int = 0,
    ) -> NumberedLines:
        """Return the data lines as ``(file_name, record_no, line)``, numbered from 1, and the last record number.

        To resume from a later part file, pass its index as ``start_part`` and the number of preceding
        records as ``record_offset``.
        """
        numbered_lines = number_lines(
            self.spark, list(self.pieces[start_part:]), materializer
        )
        if self.multiline:
            numbered_lines = join_quoted_lines(numbered_lines)
        first_record_no = record_offset + 1 if start_part else 0
        line = (
            F.regexp_replace("line", r"\r\z", "")
            if self.header.endswith("\r")
            else F.col("line")
        )
        lines_df = numbered_lines.rows.select(
            F.lit(self.source.name).alias("file_name"),
            (F.col("line_no") + first_record_no).alias("record_no"),
            line.alias("line"),
        )
        return NumberedLines(
            lines_df.filter(F.col("record_no") > 0),
            first_record_no + numbered_lines.count - 1,
        )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse lines from this file using its header."""
        return parse_records(lines_df, self.source, self.header)


def open_delivery(
    spark: SparkSession,
    folder: str,
    sources: Iterable[Source] = SOURCES,
    multiline: bool = False,
) -> list[CsvFile]:
    """Find the ``sources`` in ``folder`` and validate their headers. Missing and empty files are skipped."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"source folder {folder} does not exist")

    def open_file(source: Source) -> CsvFile | None:
        path = f"{folder}/{source.name}.csv"
        part_paths = (
            tuple(files.pieces(spark, path)) if files.exists(spark, path) else ()
        )
        if (header := read_first_line(spark, part_paths)) is None:
            return None
        resolve_column_positions(source, header)
        return CsvFile(spark, source, part_paths, header, multiline)

    return [
        file
        for file in run_concurrently(
            spark, *(partial(open_file, source) for source in sources)
        )
        if file
    ]
