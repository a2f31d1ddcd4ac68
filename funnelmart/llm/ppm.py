"""Byte-level prediction by partial matching (PPM), pretrained on a corpus (Cleary and Witten, 1984; Moffat, 1990).

A byte is coded in the longest matching context in the trie. If it never followed that context, the model codes
an escape and backs off to the next shorter context, ending with a uniform distribution over the remaining bytes.

* Escapes follow method C: a context's escape count is its number of distinct successors.
* After an escape, the successors of the longer context are excluded from the shorter one.
* Update exclusion: a shorter context counts a byte once for each longer context in which it occurred.

The trie is stored as two DataFrames, so its size is unbounded. A node is a context of up to ``order`` bytes
packed into one integer, with its ``depth``. Its parent is the context without the oldest byte.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.llm.blocks import Words, ranges, unpack_binary_array
from funnelmart.llm.lm_scoring import EventExtractor, count_events
from funnelmart.operators.joins import join_skewed, union_all
from funnelmart.runtime import Scratch, materialize

_ALPHABET_SIZE = 256
# This byte never occurs in UTF-8, so it serves as both initial context padding and the end-of-text marker.
_BOUNDARY_BYTE = 0xFF


def _extract_ngrams(words: Words, order: int) -> tuple[pa.Array, np.ndarray]:
    """Extract an n-gram for each byte and end-of-text marker, with the preceding ``order`` bytes as context."""
    data, offsets = unpack_binary_array(words.joined())
    pad_positions = np.concatenate(
        [np.repeat(offsets, order), offsets[1:], np.repeat(offsets[-1], 8)]
    )
    padded = np.insert(data, pad_positions, _BOUNDARY_BYTE)
    ends = offsets[1:] + np.arange(1, len(offsets)) * (order + 1)
    windows = np.ndarray(ends[-1], ">u8", padded, strides=1)
    ngrams = np.delete(
        windows >> 8 * (7 - order), ranges(ends - order, np.full(len(ends), order))
    )
    return pa.array(ngrams.view(np.int64)), offsets + np.arange(len(offsets))


def _last_bytes(value: Column, n: Column) -> Column:
    return value.bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("long"), 8 * n) - 1
    )


def _context() -> Column:
    return F.shiftright("gram", 8).alias("context")


@dataclass(frozen=True)
class PpmModel:
    """A PPM trie. ``edges`` holds the count ``n`` of each ``gram``: a ``depth``-byte context plus its successor.

    ``nodes`` holds two log10 factors per ``context``. ``enter`` normalizes counts to probabilities
    when coding starts in that context. ``escape`` is the escape count divided by the parent's
    remaining total after exclusion. A byte's probability combines one ``enter``, each ``escape``
    along the backoff path, and its count in the context where it is found.
    """

    order: int
    edges: DataFrame
    nodes: DataFrame

    event_type = "long"

    @property
    def events(self) -> EventExtractor:
        """The extractor that converts texts to highest-order n-grams."""
        return partial(_extract_ngrams, order=self.order)

    def seen(self) -> DataFrame:
        """Return the highest-order n-grams seen in training, which need no escape."""
        full_order_edges = self.edges.filter(F.col("depth") == self.order).select(
            "*", _context()
        )
        return full_order_edges.join(self.nodes, ["depth", "context"]).select(
            F.col("gram").alias("event"),
            "n",
            (F.col("enter") + F.log10("n")).alias("log10_p"),
        )

    def price(self, df: DataFrame) -> DataFrame:
        """Add ``log10_p`` and ``known`` to rows whose ``event`` is an n-gram."""
        seen = self.seen().select("event", "log10_p", F.lit(True).alias("known"))
        unseen = df.select("event").distinct().join(seen, "event", "left_anti")
        return join_skewed(df, seen.unionByName(self._escaping(unseen)), ["event"])

    def _escaping(self, unseen: DataFrame) -> DataFrame:
        """Score unseen n-grams by joining all depths at once, escaping from known contexts that lack the last byte."""
        depth = F.col("depth")
        found = F.col("n").isNotNull()
        suffixes = unseen.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.lit(self.order)))
        )
        suffixes = suffixes.withColumn(
            "gram", _last_bytes(F.col("event"), depth + 1)
        ).select("*", _context())
        # Always keep the root, so that an untrained model falls back to a uniform distribution.
        visited = join_skewed(
            suffixes, self.nodes, ["depth", "context"], "left"
        ).filter("enter is not null or depth = 0")
        log_prob = (
            F.coalesce(F.max_by("enter", depth), F.lit(-math.log10(_ALPHABET_SIZE)))
            + F.coalesce(F.sum(F.when(~found, F.col("escape"))), F.lit(0.0))
            + F.coalesce(F.log10(F.max_by("n", F.when(found, depth))), F.lit(0.0))
        )
        with_counts = join_skewed(visited, self.edges, ["depth", "gram"], "left")
        return with_counts.groupBy("event").agg(
            log_prob.alias("log10_p"), F.lit(False).alias("known")
        )


def _build_nodes(edges: DataFrame) -> DataFrame:
    """Compute the ``enter`` and ``escape`` factors for each context.

    Every successor of a context is also a successor of its parent, so the excluded count is a sum over its edges.
    """
    depth = F.col("depth")
    parents = edges.select(
        (depth + 1).alias("depth"),
        F.col("gram").alias("suffix"),
        F.col("n").alias("in_parent"),
    )
    joined = edges.withColumn("suffix", _last_bytes(F.col("gram"), depth)).join(
        parents, ["depth", "suffix"], "left"
    )
    contexts = joined.groupBy("depth", _context()).agg(
        F.count("*").alias("successors"),
        (F.sum("n") + F.count("*")).alias("total"),
        F.sum("in_parent").alias("excluded"),
    )
    parent_totals = edges.groupBy(
        (depth + 1).alias("depth"), _context().alias("parent")
    ).agg((F.sum("n") + F.count("*")).alias("parent_total"))
    remaining = F.coalesce(
        F.col("parent_total") - F.col("excluded"),
        F.greatest(_ALPHABET_SIZE - F.col("successors"), F.lit(1)),
    )
    enter = -F.log10("total")
    escape = F.log10(F.col("successors") / remaining)
    return (
        contexts.withColumn("parent", _last_bytes(F.col("context"), depth - 1))
        .join(parent_totals, ["depth", "parent"], "left")
        .select("depth", "context", enter.alias("enter"), escape.alias("escape"))
    )


def train_ppm(docs: DataFrame, order: int = 5) -> PpmModel:
    """Build an unpruned trie from all texts, with contexts of up to ``order`` bytes.

    Each aggregation and join key has at most 256 rows, so even a repetitive corpus causes no skew.
    """
    if not 0 <= order <= 6:
        raise ValueError("the order must be 0 to 6")
    with Scratch(docs.sparkSession, "ppm-counts") as scratch:
        counts = count_events(
            docs, partial(_extract_ngrams, order=order), PpmModel.event_type
        )
        levels = [
            scratch.save(
                counts.select(
                    F.lit(order).alias("depth"), F.col("event").alias("gram"), "n"
                )
            )
        ]
        for depth in reversed(range(order)):
            by_suffix = levels[-1].groupBy(
                _last_bytes(F.col("gram"), F.lit(depth + 1)).alias("gram")
            )
            levels.append(
                by_suffix.agg(F.lit(depth).alias("depth"), F.count("*").alias("n"))
            )
        edges = materialize(union_all(levels), "ppm-edges")
    return PpmModel(order, edges, materialize(_build_nodes(edges), "ppm-nodes"))


def bits_per_byte(score: Column) -> Column:
    """Compute bits per byte from a ``score_documents`` struct, counting the end-of-text marker as a byte."""
    return -score["log10_p"] / math.log10(2) / score["n_events"]
