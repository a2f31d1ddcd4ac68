"""Store a tokenized corpus as wavelet matrices, which both hold and index the token ids.

A store is a folder. ``shards/`` contains one compressed file per shard: a single Parquet row with the
shard's bit planes, rank directory, alphabet and document boundaries. Parquet is only a container format
that lets Spark commit files safely on any storage, even after executor loss. ``manifest/`` records
each shard's global token offset and is written last.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.llm.blocks import (
    Columns,
    to_binary_array,
    map_partitions,
    lengths_to_offsets,
    split_text_blocks,
)
from funnelmart.llm.text import sanitize_text
from funnelmart.llm.tokenizing import TOKENIZER_BLOCK_BYTES, make_document_encoder
from funnelmart.llm.wavelet import WaveletMatrix
from funnelmart.operators.ranking import global_running_sums
from funnelmart.runtime import BROADCAST_ROW_LIMIT

_SHARD_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "alphabet binary, planes binary, ones binary"
)
_MANIFEST_SCHEMA = "shard long, start long, end long"
_LOOKUP_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Shard:
    """A deserialized shard: its global ``start`` position, document ids, shard-local ``offsets`` and tokens."""

    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix


def _open_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for row in batch.to_struct_array():
            matrix_fields = (
                row[name].as_py() for name in ("n_tokens", "alphabet", "planes", "ones")
            )
            offsets = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
            yield Shard(
                row["start"].as_py(),
                row["doc_ids"].values,
                offsets,
                WaveletMatrix.from_bytes(*matrix_fields),
            )


def _iter_position_batches(start: int, end: int) -> Iterator[np.ndarray]:
    for batch_start in range(start, end, _LOOKUP_BATCH_SIZE):
        yield np.arange(batch_start, min(batch_start + _LOOKUP_BATCH_SIZE, end))


@dataclass(frozen=True)
class TokenStore:
    """Token store reader. Positions are zero-based global token offsets, and each shard is read by its own task."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return each ``shard`` with its ``start`` (inclusive) and ``end`` (exclusive) positions."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (little-endian uint32)."""

        def read_documents(shard: Shard) -> Iterator[Columns]:
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "token_ids": to_binary_array(shard.tokens.decode(), shard.offsets),
            }

        return self._each_shard(
            read_documents, "doc_id long, start long, n_tokens long, token_ids binary"
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, end)``, decompressing only overlapping shards."""

        def read_tokens(shard: Shard) -> Iterator[Columns]:
            for positions in _iter_position_batches(
                max(start - shard.start, 0), min(end - shard.start, shard.tokens.length)
            ):
                yield {
                    "position": shard.start + positions,
                    "token": shard.tokens.access(positions),
                }

        overlapping = self.manifest().filter(
            (F.col("start") < end) & (F.col("end") > start)
        )
        return self._each_shard(
            read_tokens,
            "position long, token long",
            overlapping.agg(F.min("shard"), F.max("shard")).first(),
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the count ``n`` of each ``token`` without decoding. Tokens that never occur are omitted."""
        query_tokens = sorted(set(tokens))

        def count_tokens(shard: Shard) -> Iterator[Columns]:
            yield {
                "token": query_tokens,
                "n": [
                    shard.tokens.rank(token, shard.offsets[-1:])[0]
                    for token in query_tokens
                ],
            }

        shard_counts = self._each_shard(count_tokens, "token long, n long").filter(
            F.col("n") > 0
        )
        return shard_counts.groupBy("token").agg(F.sum("n").alias("n"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``position``, ``doc_id`` and in-document ``offset`` of each occurrence, without decoding."""

        def find_occurrences(shard: Shard) -> Iterator[Columns]:
            for ranks in _iter_position_batches(
                0, shard.tokens.rank(token, shard.offsets[-1:])[0]
            ):
                positions = shard.tokens.select(token, ranks)
                doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
                yield {
                    "position": shard.start + positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": positions - shard.offsets[doc_indices],
                }

        return self._each_shard(
            find_occurrences, "position long, doc_id long, offset long"
        )

    def _each_shard(
        self,
        shard_fn: Callable[[Shard], Iterable[Columns]],
        schema: str,
        shard_range: Sequence[int | None] = (),
    ) -> DataFrame:
        shards = self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")
        if shard_range:
            shards = shards.filter(F.col("shard").between(*shard_range))
        manifest_df = self.manifest()
        if manifest_df.count() <= BROADCAST_ROW_LIMIT:
            manifest_df = F.broadcast(manifest_df)

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard in _open_shards(batches):
                yield from shard_fn(shard)

        return map_partitions(
            shards.join(manifest_df, "shard"), process_partition, schema
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_bytes: int = TOKENIZER_BLOCK_BYTES,
) -> TokenStore:
    """Tokenize each text, append ``eos_id``, and write the ids to a new folder in ascending ``doc_id`` order.

    Each shard holds up to roughly ``shard_bytes`` of text, but documents are never split, even if larger.
    Null or empty text encodes to just ``eos_id``. Rows with duplicate ids are all kept, ordered by text,
    and null ids sort last. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    encode = make_document_encoder(spark, tokenizer_path, eos_id)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_idx, block in enumerate(split_text_blocks(batches, shard_bytes)):
            token_ids, offsets = encode(block["text"])
            matrix = WaveletMatrix.build(token_ids)
            yield {
                "shard": [block_idx],
                "n_tokens": [matrix.length],
                "doc_ids": [block["doc_id"].to_pylist()],
                "doc_lengths": [np.diff(offsets)],
                "alphabet": [matrix.alphabet.tobytes()],
                "planes": [matrix.planes.tobytes()],
                "ones": [matrix.ones.tobytes()],
            }

    sort_key = F.col("doc_id").asc_nulls_last()
    partitioned_docs = docs.select("doc_id", "text").repartitionByRange(sort_key)
    sorted_docs = partitioned_docs.withColumn(
        "text", sanitize_text()
    ).sortWithinPartitions(sort_key, "text")
    shard_id = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("shard")
    shards = map_partitions(sorted_docs, build_shards, _SHARD_SCHEMA).withColumn(
        "shard", shard_id
    )
    options = {
        "maxRecordsPerFile": 1,
        "compression": "zstd",
        "parquet.enable.dictionary": False,
    }
    shards.write.options(**options).parquet(f"{folder}/shards")

    shard_sizes = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{folder}/shards")
        .select("shard", "n_tokens")
    )
    shard_ends, _ = global_running_sums(
        shard_sizes, [F.col("shard")], {"end": F.col("n_tokens")}
    )
    shard_ends.select(
        "shard", (F.col("end") - F.col("n_tokens")).alias("start"), "end"
    ).write.parquet(f"{folder}/manifest")
    return TokenStore(spark, folder)
