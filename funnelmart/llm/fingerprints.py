"""Bottom-k fingerprints: the k smallest hashes of a text's word shingles (Broder, 1997).

A sketch is a uniform sample of a text's shingles that is consistent across texts. Sketches can
therefore be merged into the sketch of their union, and the k smallest hashes of two sketches
estimate the texts' overlap. Estimates are exact for fewer than k shingles, with an error of at most
about 1 / sqrt(k) beyond that. Sketches are sorted arrays; use the same ``k`` throughout.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelmart.llm.blocks import split_text_blocks
from funnelmart.llm.shingles import SHINGLE_WORDS, shingle_sets
from funnelmart.llm.text import let, sanitize_text
from funnelmart.runtime import distribute_package

SKETCH_SIZE = 128
HASH_BITS = 48


def sketch(text: Column, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """Compute the bottom-k sketch of a text. The sketch is empty if the text is null or has no words."""
    distribute_package(SparkSession.active())

    @F.arrow_udf("array<long>")
    def bottom_k(texts: pa.Array) -> pa.Array:
        sketches = [
            np.unique(shingles[:k] >> (64 - HASH_BITS)).astype(np.int64)
            for block in split_text_blocks(
                [pa.record_batch({"text": texts.fill_null("")})]
            )
            for shingles in shingle_sets(block["text"], width)
        ]
        return pa.array(sketches, pa.list_(pa.int64()))

    return bottom_k(text)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches. Text chunks that overlap by the shingle width minus one word yield the full text's sketch."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Two empty sketches have a similarity of 1."""
    intersection = F.array_intersect(left, right)
    similarity = let(
        merge(left, right, k),
        lambda merged: F.try_divide(
            F.size(F.array_intersect(merged, intersection)), F.size(merged)
        ),
    )
    return F.coalesce(similarity, F.lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    If the ``reference`` sketch is full, only hashes up to its maximum can be compared. The result is
    null if ``query`` has no such hashes, because its text is empty or much smaller than the reference.
    """

    def estimate(sketches: Column) -> Column:
        comparable = F.filter(
            sketches["part"],
            lambda value: value <= F.coalesce(F.get(sketches["whole"], k - 1), value),
        )
        return F.try_divide(
            F.size(F.array_intersect(sketches["part"], sketches["whole"])),
            F.size(comparable),
        )

    return let(F.struct(query.alias("part"), reference.alias("whole")), estimate)


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash (KMV estimator)."""
    return F.coalesce(
        (k - 1) * float(1 << HASH_BITS) / (F.get(hashes, k - 1) + 1),
        F.size(hashes).cast("double"),
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a hex string, for stores and indexes that do not support arrays."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), HASH_BITS // 4, "0")), ""
    )


def sketch_from_hex(fingerprint: Column) -> Column:
    """Decode a hex string produced by ``sketch_to_hex``."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(f".{{{HASH_BITS // 4}}}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("long"))


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``sketch`` and the estimated ``n_shingles`` for every row, without a shuffle.

    Null or empty texts get an empty sketch, texts shorter than one shingle get a single hash, and long
    texts are not truncated. Case and spacing do not affect the sketch. Duplicate rows and rows with
    a null ID are preserved, and other columns are ignored. Empty input returns an empty result.
    """
    sketches = docs.select("doc_id", sketch(sanitize_text(), k, width).alias("sketch"))
    return sketches.withColumn(
        "n_shingles", estimate_distinct_shingles(F.col("sketch"), k)
    )


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Aggregate to one ``sketch`` per key, for example across the chapters of a book or the documents of a source.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` distinct hashes for a hot key.
    """
    hashes = sketches.select(
        F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.col("hash").asc_nulls_last())
    )
    smallest_hashes = hashes.withColumn("place", rank).filter(F.col("place") <= k)
    return (
        smallest_hashes.groupBy("key")
        .agg(F.sort_array(F.collect_list("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )
