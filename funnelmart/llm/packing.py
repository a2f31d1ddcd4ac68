"""Best-fit packing of documents into training sequences, planned from a histogram of their lengths.

Pieces of equal length are interchangeable, so best-fit decreasing needs only their counts. The plan's
size depends on the capacity rather than the corpus, and it packs as tightly as a single-machine run over
all pieces. Each piece is then assigned the slot that matches its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelmart.llm.blocks import (
    Columns,
    to_binary_array,
    map_partitions,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_text_blocks,
)
from funnelmart.llm.text import sanitize_text
from funnelmart.llm.tokenizing import TOKENIZER_BLOCK_BYTES, make_document_encoder
from funnelmart.runtime import create_lookup_df, materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_SALTS_PER_PARTITION = 8


class SlotRange(NamedTuple):
    """A rank range for one length, assigned to consecutive sequences, ``per_sequence`` each from ``first_offset``."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan best-fit decreasing bin packing from the piece count for each length.

    Consecutive sequences with the same contents are handled as one run. Each length splits at most
    one run, into three, so there are never more than ``2 * capacity`` runs.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    # Each run is (free space, first sequence, sequence count). All sequences start empty.
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_seq, available = runs.pop(bisect_left(runs, (length,)))
            per_seq = min(free_space // length, count - rank)
            used = min(available, (count - rank) // per_seq)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + used * per_seq - 1,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            rank += used * per_seq
            insort(runs, (free_space - per_seq * length, first_seq, used))
            if used < available:
                insort(runs, (free_space, first_seq + used, available - used))
    return plan


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces only if it exceeds ``capacity``.

    Each piece has a ``doc_id``, a ``piece`` index, a ``start`` offset in the document, a ``length``
    and ``token_ids`` as little-endian unsigned 32-bit integers. Only a document's first piece can be
    shorter than ``capacity``. Null or empty text yields just ``end_id``. Duplicate rows and rows with
    a null id get their own pieces, extra columns are ignored, and empty input gives empty output.
    """
    encode = make_document_encoder(docs.sparkSession, tokenizer_path, end_id)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in split_text_blocks(batches, TOKENIZER_BLOCK_BYTES):
            token_ids, offsets = encode(block["text"])
            piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            doc_indices = offsets_to_segment_ids(piece_offsets)
            piece_indices = np.arange(piece_offsets[-1])
            remaining_pieces = piece_offsets[doc_indices + 1] - 1 - piece_indices
            bounds = np.append(
                0, offsets[doc_indices + 1] - remaining_pieces * capacity
            )
            yield {
                "doc_id": block["doc_id"].take(doc_indices),
                "piece": piece_indices - piece_offsets[doc_indices],
                "start": bounds[:-1] - offsets[doc_indices],
                "length": np.diff(bounds),
                "token_ids": to_binary_array(token_ids, bounds),
            }

    return map_partitions(
        docs.select("doc_id", sanitize_text().alias("text")),
        chunk_partition,
        _PIECE_SCHEMA,
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each ``length`` from 0, salting the window because lengths can be heavily skewed."""
    n_salts = _SALTS_PER_PARTITION * int(
        pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = pieces.withColumn("lane", F.pmod("number", F.lit(n_salts)))
    offset_window = Window.partitionBy("length").orderBy("lane")
    salt_counts = salted.groupBy("length", "lane").count()
    salt_offsets = salt_counts.select(
        "length",
        "lane",
        (F.sum("count").over(offset_window) - F.col("count")).alias("lane_start"),
    )
    rank_window = Window.partitionBy("length", "lane").orderBy("number")
    rank = F.col("lane_start") + F.row_number().over(rank_window) - 1
    return salted.join(salt_offsets, ["length", "lane"]).withColumn("rank", rank)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset``, both contiguous from 0.

    Existing columns with these two names are replaced, and other columns are preserved. Duplicate rows
    get different slots. A length that is null or outside 1 to ``capacity`` raises a ``ValueError``.
    Pieces are given ids and materialized first, so that they are computed once and their ranks are
    stable across task retries.
    """
    input_df = pieces.drop("sequence_id", "offset")
    # Hashing a single long is a bijection, so these ids are unique as well as uniformly distributed.
    row_id = F.xxhash64(F.monotonically_increasing_id()).alias("number")
    materialized = materialize(
        input_df.select(
            F.struct("*").alias("row"), F.col("length").cast("long"), row_id
        ),
        "pieces",
    )

    plan = plan_best_fit(
        dict(materialized.groupBy("length").count().take(capacity + 1)), capacity
    )
    slots = create_lookup_df(
        pieces.sparkSession,
        plan,
        ", ".join(f"{name} long" for name in SlotRange._fields),
    )
    matched = (
        _rank_within_length(materialized)
        .join(slots, "length")
        .filter("rank between first_rank and last_rank")
    )
    return matched.select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one row per sequence with ``token_ids``, plus per-piece ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
        )
    )
