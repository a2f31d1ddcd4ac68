"""Counting and scoring for language models whose tables may not fit on one machine.

A model treats a text as a sequence of events, such as words or bytes in context. The log probabilities
of a bounded number of common events are broadcast and summed map-side. The remaining events are
scored with joins, which therefore have no hot keys. The result does not depend on that bound.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.llm.blocks import (
    Columns,
    Words,
    to_list_array,
    map_blocks,
    map_partitions,
    split_text_blocks,
)
from funnelmart.llm.text import sanitize_text
from funnelmart.runtime import materialize

MAX_COMMON_EVENTS = 500_000

_COUNTS_PER_FLUSH = 1_000_000
_BINS_PER_DOUBLING = 4

# Returns a text block's events (numeric or dictionary-encoded) and per-text offsets. Every text has at least one event.
EventExtractor = Callable[[Words], tuple[pa.Array, np.ndarray]]


class LanguageModel(Protocol):
    """Model interface required by ``score_documents``."""

    event_type: str
    events: EventExtractor

    def seen(self) -> DataFrame:
        """Return training events of bounded size: ``event``, its count ``n`` and its ``log10_p``."""

    def price(self, df: DataFrame) -> DataFrame:
        """Add ``log10_p`` and a ``known`` flag for each row's ``event``, including unseen events."""


def _lower_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts))


def _value_counts(events: pa.Array) -> pa.Table:
    if isinstance(events, pa.DictionaryArray):
        counts = np.bincount(events.indices, minlength=len(events.dictionary))
        return pa.table({"event": events.dictionary, "n": counts}).filter(counts > 0)
    return pa.table(list(np.unique(events, return_counts=True)), ["event", "n"])


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(tables)
        .group_by("event", use_threads=False)
        .aggregate([("n", "sum")])
    )
    pa.default_memory_pool().release_unused()
    return totals.select(["event", "n_sum"]).rename_columns(["event", "n"])


def count_events(
    docs: DataFrame, extract_events: EventExtractor, event_type: str
) -> DataFrame:
    """Count the occurrences (``n``) of each ``event`` across all texts. Tasks pre-aggregate in bounded memory."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[pa.Table] = []
        for block in split_text_blocks(batches):
            buffer.append(_value_counts(extract_events(_lower_words(block["text"]))[0]))
            if sum(map(len, buffer)) > 2 * _COUNTS_PER_FLUSH:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > _COUNTS_PER_FLUSH:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_counts(buffer).to_batches()

    partial = map_partitions(
        docs.select(sanitize_text().alias("text")),
        count_partition,
        f"event {event_type}, n long",
    )
    return partial.groupBy("event").agg(F.sum("n").alias("n"))


def _lookup_event_scores(events: pa.Array, common_events: pa.Table) -> np.ndarray:
    """Return each event's log10 probability, or NaN if it is not in ``common_events``."""
    if isinstance(events, pa.DictionaryArray):
        return _lookup_event_scores(events.dictionary, common_events)[events.indices]
    indices = (
        pc.index_in(events, common_events["event"].cast(events.type))
        .fill_null(-1)
        .to_numpy()
    )
    # Arrow's pool would otherwise retain the hash table's memory, which numpy cannot reuse.
    pa.default_memory_pool().release_unused()
    return np.append(common_events["log10_p"].to_numpy(), np.nan)[indices]


def _collect_common_events(seen: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent events, finding the cutoff with a histogram to avoid a sort."""
    count_bin = F.floor(F.log2("n") * _BINS_PER_DOUBLING)
    min_bin, total = float("inf"), 0
    for bin_index, bin_size in sorted(
        seen.groupBy(count_bin).count().collect(), reverse=True
    ):
        total += bin_size
        min_bin = bin_index if total <= limit else min_bin
    return (
        seen.filter(count_bin >= min_bin)
        .select("event", "log10_p")
        .toArrow()
        .combine_chunks()
    )


def score_documents(
    docs: DataFrame,
    models: Mapping[str, LanguageModel],
    max_common_events: int = MAX_COMMON_EVENTS,
) -> DataFrame:
    """Score every row under several models in one pass over the texts.

    The result has ``doc_id`` and one struct per model name, holding ``n_events``, ``n_known`` (events
    seen in training) and the text's ``log10_p``. ASCII letters are lowercased and whitespace only
    separates words. Null, empty or blank text is scored as a single end-of-text event, and long text
    is not truncated. Identical texts get identical scores. Duplicate rows and rows with a null id are
    scored individually, extra columns are ignored, and empty input gives empty output.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    lookups = [
        (
            model.events,
            broadcast(_collect_common_events(model.seen(), max_common_events)),
        )
        for model in models.values()
    ]

    def score_common_events(texts: pa.Array) -> Columns:
        words, columns = _lower_words(texts), {}
        for index, (extract_events, common_events) in enumerate(lookups):
            events, offsets = extract_events(words)
            log_probs = _lookup_event_scores(events, common_events.value)
            rare_indices = np.flatnonzero(np.isnan(log_probs))
            log_probs[rare_indices] = 0
            columns[f"n_{index}"] = np.diff(offsets)
            columns[f"sum_{index}"] = np.add.reduceat(log_probs, offsets[:-1])
            columns[f"rare_{index}"] = to_list_array(
                events.take(rare_indices), np.searchsorted(rare_indices, offsets)
            )
        return columns

    fields = (
        f"n_{n} long, sum_{n} double, rare_{n} array<{m.event_type}>"
        for n, m in enumerate(models.values())
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    common_scores = map_blocks(
        texts, score_common_events, ", ".join(["doc_id long", *fields])
    )
    partial_scores = materialize(
        common_scores.withColumn("row", F.monotonically_increasing_id()), "lm-scores"
    )

    joined, score_columns = partial_scores, []
    for index, (name, model) in enumerate(models.items()):
        rare_scores = model.price(
            partial_scores.select("row", F.explode(f"rare_{index}").alias("event"))
        )
        rare_totals = F.struct(
            F.sum("log10_p").alias("log10_p"),
            F.count_if(~F.col("known")).alias("unknown"),
        )
        joined = joined.join(
            rare_scores.groupBy("row").agg(rare_totals.alias(f"rest_{index}")),
            "row",
            "left",
        )
        n_events = F.col(f"n_{index}")
        score = F.struct(
            n_events.alias("n_events"),
            (n_events - F.coalesce(f"rest_{index}.unknown", F.lit(0))).alias("n_known"),
            (
                F.col(f"sum_{index}") + F.coalesce(f"rest_{index}.log10_p", F.lit(0.0))
            ).alias("log10_p"),
        )
        score_columns.append(score.alias(name))
    return joined.select("doc_id", *score_columns)
