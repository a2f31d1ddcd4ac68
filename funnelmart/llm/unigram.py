"""Unigram model with add-one (Laplace) smoothing, used as a baseline for language model scores."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.llm.blocks import Words
from funnelmart.llm.lm_scoring import count_events
from funnelmart.operators.joins import join_skewed
from funnelmart.runtime import materialize

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""
_MAX_COMMON_WORD_LENGTH = 48


def _extract_tokens(words: Words) -> tuple[pa.Array, np.ndarray]:
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    tokens = pa.DictionaryArray.from_arrays(
        codes, pa.concat_arrays([words.vocabulary, pa.array([_END_TOKEN])])
    )
    return tokens, words.offsets + np.arange(len(words.offsets))


@dataclass(frozen=True)
class UnigramModel:
    """Assigns a token with count c the probability (c + 1) / (``n_tokens`` + ``n_distinct`` + 1)."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    event_type = "string"
    events = staticmethod(_extract_tokens)

    def seen(self) -> DataFrame:
        """Return the in-vocabulary tokens that are short enough to broadcast, with their ``log10_p``."""
        return self.counts.filter(
            F.octet_length("event") <= _MAX_COMMON_WORD_LENGTH
        ).withColumn("log10_p", self._log10_p())

    def price(self, events_df: DataFrame) -> DataFrame:
        """Add the log probability ``log10_p`` and in-vocabulary flag ``known`` for each row's ``event`` token."""
        joined_df = join_skewed(events_df, self.counts, ["event"], "left")
        return joined_df.withColumns(
            {"log10_p": self._log10_p(), "known": F.col("n").isNotNull()}
        )

    def _log10_p(self) -> Column:
        return F.log10(
            (F.coalesce("n", F.lit(0)) + 1) / (self.n_tokens + self.n_distinct + 1)
        )


def train_unigram(docs: DataFrame) -> UnigramModel:
    """Train on word counts plus one end-of-text token per row. Empty input gives every token probability 1."""
    counts = materialize(
        count_events(docs, _extract_tokens, UnigramModel.event_type), "unigram"
    )
    return UnigramModel(
        counts, *counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    )
