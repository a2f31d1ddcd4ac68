"""Read text files in parallel with exact line numbers.

The input is a single file or a sequence of part files. It is read once, and each line is materialized
with its input split and position within it. Line numbers come from the cumulative line counts of the
splits, so they are unaffected by later cluster changes and need no shuffle if the offsets can be broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.errors import DeliveryError
from funnelmart.operators.ranking import global_running_sums
from funnelmart.runtime import BROADCAST_ROW_LIMIT, create_lookup_df, materialize
from funnelmart.schemas import BIGINT, STRING, columns

_SPLIT_SCHEMA = columns(piece=STRING, split_start=BIGINT)

# Up to this many splits, compute offsets on the driver to avoid the overhead of a Spark job.
COLLECTED_SPLITS = 10_000

# Maximum record length in characters. Longer records are assumed to be the text between two stray quotes.
LONGEST_RECORD = 2**26

# Writes a DataFrame to storage and returns the materialized result.
Materializer = Callable[[DataFrame], DataFrame]
SCRATCH_MATERIALIZER: Materializer = partial(materialize, label="lines")


@dataclass(frozen=True)
class NumberedLines:
    """A file's ``(line_no, line)`` rows, numbered from 0, and their total count."""

    rows: DataFrame
    count: int


def read_first_line(spark: SparkSession, paths: Sequence[str]) -> str | None:
    """Return the first line of the first non-empty part file, or ``None`` if all are empty."""
    for path in paths:
        first_split_df = spark.read.text(path, lineSep="\n").filter(
            F.col("_metadata.file_block_start") == 0
        )
        if first_row := first_split_df.head():
            return first_row.value
    return None


def _compute_split_offsets(splits_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each split's offset (``shift``) from ``serial`` to line number, and the total line count."""
    collected_splits = splits_df.limit(COLLECTED_SPLITS + 1).collect()
    if len(collected_splits) > COLLECTED_SPLITS:
        sort_order = [F.length("piece"), F.col("piece"), F.col("split_start")]
        cumulative_df, totals = global_running_sums(
            splits_df, sort_order, {"end": F.col("n_lines")}
        )
        offset = F.col("end") - F.col("n_lines") - F.col("first_serial")
        offsets_df = cumulative_df.select(*_SPLIT_SCHEMA.names, offset.alias("shift"))
        return (
            F.broadcast(offsets_df)
            if offsets_df.count() <= BROADCAST_ROW_LIMIT
            else offsets_df
        ), totals["end"]

    line_count = 0
    offsets = []
    for split in sorted(
        collected_splits,
        key=lambda split: (len(split.piece), split.piece, split.split_start),
    ):
        offsets.append((*split[: len(_SPLIT_SCHEMA)], line_count - split.first_serial))
        line_count += split.n_lines
    return (
        create_lookup_df(
            splits_df.sparkSession, offsets, columns(_SPLIT_SCHEMA, shift=BIGINT)
        ),
        line_count,
    )


def number_lines(
    spark: SparkSession,
    paths: str | list[str],
    materializer: Materializer = SCRATCH_MATERIALIZER,
) -> NumberedLines:
    """Number every line of a file, including empty lines, regardless of how Spark splits the input."""
    lines_df = materializer(
        spark.read.text(paths, lineSep="\n").select(
            F.col("value").alias("line"),
            F.col("_metadata.file_name").alias("piece"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    splits_df = lines_df.groupBy(*_SPLIT_SCHEMA.names).agg(
        F.min("serial").alias("first_serial"), F.count("*").alias("n_lines")
    )
    offsets_df, line_count = _compute_split_offsets(splits_df)
    joined_df = lines_df.join(offsets_df, _SPLIT_SCHEMA.names)
    return NumberedLines(
        joined_df.select((F.col("serial") + F.col("shift")).alias("line_no"), "line"),
        line_count,
    )


def join_quoted_lines(lines: NumberedLines) -> NumberedLines:
    """Reassemble CSV records whose quoted fields span multiple lines, and number the resulting records.

    A line starts a record if an even number of quotes precede it. Running sums determine this in
    parallel, whereas Spark's built-in multiline reader processes each file in a single task.
    """
    sort_order = [F.col("line_no")]
    line_quote_count = F.regexp_count("line", F.lit('"'))
    quote_counts_df, totals = global_running_sums(
        lines.rows, sort_order, {"quotes": line_quote_count}
    )
    if totals["quotes"] % 2:
        raise DeliveryError("a quoted field is never closed")
    starts_record = ((F.col("quotes") - line_quote_count) % 2 == 0).cast("int")
    record_lines_df, totals = global_running_sums(
        quote_counts_df, sort_order, {"records": starts_record}
    )
    lengths_df = record_lines_df.groupBy("records").agg(
        F.min("line_no").alias("start"), F.sum(F.length("line") + 1).alias("n")
    )
    if oversized_record := lengths_df.filter(F.col("n") > LONGEST_RECORD).head():
        raise DeliveryError(
            f"the quote that opens on line {oversized_record.start + 1} is not closed in time"
        )
    record_text = F.array_join(
        F.array_sort(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    records_df = record_lines_df.groupBy("records").agg(record_text.alias("line"))
    sorted_df = records_df.select(
        (F.col("records") - 1).alias("line_no"), "line"
    ).orderBy("line_no")
    return NumberedLines(sorted_df, totals["records"])
