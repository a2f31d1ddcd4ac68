"""Helpers for running vectorized Python functions in Spark tasks over size-bounded blocks of text."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelmart.runtime import distribute_package

BLOCK_BYTES = 4 << 20

Columns = Mapping[str, Any]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields mappings of column name to Arrow array, NumPy array or list."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [to_arrow(columns[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the ``text`` column one block at a time. Columns it does not return are passed through."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in split_text_blocks(batches, block_bytes):
            yield dict(zip(block.schema.names, block.columns, strict=True)) | dict(
                func(block["text"])
            )

    return map_partitions(df, process_partition, schema)


def split_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that a block's ``text`` exceeds ``block_bytes`` by less than one row."""
    for batch in batches:
        row_offsets = unpack_binary_array(batch["text"])[1][:-1]
        boundaries = run_boundaries(row_offsets // block_bytes)
        for start, end in zip(boundaries[:-1], boundaries[1:], strict=True):
            yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with the same non-null ``key``.

    This is much cheaper than a grouped map when there are many small groups.
    """
    group_slices: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        keys = batch[key].to_numpy()
        boundaries = run_boundaries(keys)
        for start, end in zip(boundaries[:-1], boundaries[1:], strict=True):
            if group_slices and keys[start] != current_key:
                yield (
                    group_slices[0]
                    if len(group_slices) == 1
                    else pa.concat_batches(group_slices)
                )
                group_slices = []
            current_key = keys[start]
            group_slices.append(batch.slice(start, end - start))
    if group_slices:
        yield pa.concat_batches(group_slices)


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and segment ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an array of non-null numeric lists."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def unpack_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a non-null string or binary array without copying the bytes."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over consecutive segments of ``values``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values)],
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a block of texts, so that each distinct word is processed only once.

    Text ``i`` consists of the ``vocabulary`` entries ``codes[offsets[i]:offsets[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = pc.dictionary_encode(tokens.flatten())
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            tokens.offsets.to_numpy().astype(np.int64),
        )
        return words.without(
            np.flatnonzero(words.codes == pc.index(words.vocabulary, "").as_py())
        )

    def without(self, indices: np.ndarray) -> "Words":
        """Return a copy without the words at ``indices``, which must be in ascending order."""
        return Words(
            self.vocabulary,
            np.delete(self.codes, indices),
            self.offsets - indices.searchsorted(self.offsets),
        )

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        return pc.binary_join(
            to_list_array(self.vocabulary.take(self.codes), self.offsets), " "
        )
