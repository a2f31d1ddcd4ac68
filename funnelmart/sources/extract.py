"""Reader for a source extract: a directory of Parquet tables, each named ``<table>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.operators.joins import union_all
from funnelmart.runtime import new_scratch_path
from funnelmart.schemas import (
    BIGINT,
    INGESTION_STATE,
    RAW_EVENTS,
    RAW_TABLES,
    STRING,
    columns,
)
from funnelmart.sources import files
from funnelmart.sources.delivery import SOURCES, Source

SCHEMAS = {
    **{spec.label: spec.schema for spec in RAW_TABLES},
    "resent_events": RAW_EVENTS.schema,
    "ingestion_state": INGESTION_STATE.schema,
    "csv_files": columns(file_name=STRING, header=STRING),
    "csv_lines": columns(line_id=BIGINT, file_name=STRING, line=STRING),
    "erasure_requests": columns(request_id=BIGINT, visitorid=STRING),
}


class Extract:
    """An extract of raw tables, a corrected batch, saved offsets, erasure requests and archived CSV records."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def exists(self) -> bool:
        """Return whether the directory contains any Parquet table."""
        return bool(files.find(self.spark, self.folder, "*.parquet"))

    def table(self, name: str) -> DataFrame:
        """Read the named table using its schema from ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def headers(self, sources: Iterable[Source]) -> dict[Source, str]:
        """Return the CSV header for each of ``sources`` present in the archived delivery."""
        sources_by_name = {source.name: source for source in sources}
        header_rows = (
            self.table("csv_files")
            .filter(F.col("file_name").isin(list(sources_by_name)))
            .collect()
        )
        return {sources_by_name[name]: header for name, header in header_rows}

    def has_line_breaks(self) -> bool:
        """Return whether any archived CSV record contains a newline and so requires multiline parsing."""
        return (
            not self.table("csv_lines").filter(F.col("line").contains("\n")).isEmpty()
        )

    def unpack_delivery(self, sources: Iterable[Source] = SOURCES) -> str:
        """Restore the archived ``sources`` as CSV files in a scratch directory and return its path.

        Each file is written in parallel as a directory of ordered part files.
        """
        file_names = [source.name for source in self.headers(sources)]
        output_dir = new_scratch_path(self.spark, "delivery")
        sort_order = [F.col("file_name"), F.asc_nulls_first("line_id")]
        (
            union_all(
                [
                    self.table("csv_lines"),
                    self.table("csv_files").withColumnRenamed("header", "line"),
                ]
            )
            .filter(F.col("file_name").isin(file_names))
            .orderBy(*sort_order)
            .drop("line_id")
            .write.partitionBy("file_name")
            .text(output_dir)
        )
        for name in file_names:
            files.move(
                self.spark, f"{output_dir}/file_name={name}", f"{output_dir}/{name}.csv"
            )
        return output_dir
