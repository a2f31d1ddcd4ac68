"""Toxicity classifier that deobfuscates text before scoring it.

Scores come from a logistic regression over term densities, where terms are words and word prefixes.
Terms are learned from labels, so no language-specific word list is needed. Weights are non-negative,
so benign words cannot offset toxic ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmart.llm.blocks import (
    Columns,
    Words,
    to_list_array,
    map_blocks,
    map_partitions,
    lengths_to_offsets,
    split_text_blocks,
)
from funnelmart.llm.deobfuscation import CharacterModel, train_character_model
from funnelmart.llm.learning import (
    MAX_LABELLED_ROWS,
    CscMatrix,
    sample_labelled_docs,
    sigmoid,
    fit_sparse_lasso_logistic,
)
from funnelmart.llm.text import sanitize_text
from funnelmart.runtime import materialized

_PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
# During term selection, a document's weight for a term saturates at one occurrence per this many words.
_EVIDENCE_WORDS = 150
# Density is based on matches per _DENSITY_WORDS words. Shorter texts use that length so one match cannot saturate it.
_DENSITY_WORDS, _FULL_DENSITY = 100, 2
# Terms with a log-likelihood ratio below this may be spuriously correlated and are penalized more.
_STRONG_EVIDENCE_THRESHOLD = 10
_RIDGE_PER_PENALTY = 0.1


def _extract_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their prefixes of each length with ``*`` appended (null if the word is too short)."""
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in _PREFIX_LENGTHS:
        prefixes = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), prefixes, None)


def _count_terms(
    words: Words, vocab_term_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return document indices, term ids and counts, given the term id of each vocabulary entry."""
    term_ids = vocab_term_ids.fill_null(-1).to_numpy()[words.codes]
    positions = np.flatnonzero(term_ids >= 0)
    doc_indices = words.offsets.searchsorted(positions, "right") - 1
    packed_keys, counts = np.unique(
        doc_indices << 32 | term_ids[positions], return_counts=True
    )
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _compute_term_densities(
    texts: pa.Array, terms: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term densities (0 to 1) for deobfuscated texts in sparse COO format: rows, columns and values."""
    words = Words.of(texts)
    term_array = pa.array(terms, pa.string())
    parts = [
        _count_terms(words, pc.index_in(group, term_array))
        for group in _extract_terms(words.vocabulary)
    ]
    rows, columns, counts = map(np.concatenate, zip(*parts, strict=True))
    rates = counts / np.maximum(np.diff(words.offsets)[rows] / _DENSITY_WORDS, 1)
    return rows, columns, np.minimum(rates / _FULL_DENSITY, 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Models the log odds of toxicity as ``intercept`` plus the weighted term densities of the deobfuscated text."""

    characters: CharacterModel
    intercept: float
    weights: dict[str, float]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, densities = _compute_term_densities(
            self.characters.restore(texts), list(self.weights)
        )
        weighted_sums = np.bincount(
            rows, densities * np.array(list(self.weights.values()))[columns], len(texts)
        )
        return sigmoid(self.intercept + weighted_sums)


def _find_candidate_terms(examples: DataFrame) -> dict[str, float]:
    """Return all terms overrepresented in toxic examples, mapped to their log-likelihood ratios."""

    def count_partition_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in split_text_blocks(batches):
            words = Words.of(block["text"])
            labels = block["label"].to_numpy()
            for group in map(pc.dictionary_encode, _extract_terms(words.vocabulary)):
                doc_indices, term_ids, counts = _count_terms(words, group.indices)
                weights = np.minimum(
                    counts * _EVIDENCE_WORDS / np.diff(words.offsets)[doc_indices], 1
                )
                toxic = np.bincount(
                    term_ids, weights * labels[doc_indices], len(group.dictionary)
                )
                yield {
                    "term": group.dictionary,
                    "toxic": toxic,
                    "all": np.bincount(term_ids, weights, len(toxic)),
                }

    def llr_component(observed: Column, expected: Column) -> Column:
        return F.when(
            (observed > 0) & (expected > 0), observed * F.log(observed / expected)
        ).otherwise(0.0)

    toxic = F.col("toxic")
    total = F.col("all")
    base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    llr = llr_component(toxic, total * base_rate) + llr_component(
        total - toxic, total * (1 - base_rate)
    )
    by_term = map_partitions(
        examples, count_partition_terms, "term string, toxic double, all double"
    ).groupBy("term")
    candidates = by_term.agg(
        F.sum(toxic).alias("toxic"), F.sum(total).alias("all")
    ).filter(toxic > total * base_rate)
    table = candidates.select("term", F.round(llr, 6).alias("ratio")).toArrow()
    table = table.sort_by([("ratio", "descending"), ("term", "ascending")])
    return dict(zip(table["term"].to_pylist(), table["ratio"].to_pylist(), strict=True))


def _build_density_matrix(
    examples: DataFrame, terms: list[str]
) -> tuple[CscMatrix, np.ndarray]:
    """Return the document-term density matrix in CSC format and the corresponding labels."""

    def featurize(texts: pa.Array) -> Columns:
        rows, columns, densities = _compute_term_densities(texts, terms)
        order = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[order], np.arange(len(texts) + 1))
        return {
            "terms": to_list_array(columns[order], offsets),
            "densities": to_list_array(densities[order], offsets),
        }

    schema = "doc_id long, label double, terms array<int>, densities array<float>"
    table = map_blocks(examples, featurize, schema).toArrow()
    doc_freqs = np.zeros(len(terms), np.int64)
    for term_ids in table["terms"]:
        doc_freqs[term_ids.values.to_numpy()] += 1

    # Fill the columns one example at a time, since sorting the entries would copy them several times.
    offsets = lengths_to_offsets(doc_freqs)
    order = np.argsort(table["doc_id"].to_numpy())
    rows = np.empty(offsets[-1], np.min_scalar_type(len(table)))
    values = np.empty(offsets[-1], np.float32)
    cursors = offsets[:-1].copy()
    term_ids = table["terms"]
    densities = table["densities"]
    for row, doc_idx in enumerate(order.tolist()):
        columns = term_ids[doc_idx].values.to_numpy()
        positions = cursors[columns]
        rows[positions], values[positions], cursors[columns] = (
            row,
            densities[doc_idx].values.to_numpy(),
            positions + 1,
        )
    return CscMatrix(rows, values, offsets), table["label"].to_numpy()[order]


def _fit_terms(examples: DataFrame, penalty: float) -> tuple[float, dict[str, float]]:
    """Fit the intercept and term weights (largest first). Among terms with identical columns, keep the longest."""
    llr_by_term = _find_candidate_terms(examples)
    terms = sorted(llr_by_term, key=len)
    matrix, labels = _build_density_matrix(examples, terms)
    unique_columns = {
        hash(tuple(part.tobytes() for part in matrix.column(idx))): idx
        for idx in range(len(terms))
    }
    scales = np.zeros(len(terms), np.float32)
    for idx in unique_columns.values():
        scales[idx] = (
            min(llr_by_term[terms[idx]] / _STRONG_EVIDENCE_THRESHOLD, 1) ** 0.5
        )
    np.multiply(
        matrix.values, np.repeat(scales, np.diff(matrix.offsets)), out=matrix.values
    )
    intercept, weights = fit_sparse_lasso_logistic(
        matrix, labels, penalty, penalty * _RIDGE_PER_PENALTY
    )
    ranked_weights = sorted(
        ((float(weights[idx] * scales[idx]), idx) for idx in np.flatnonzero(weights)),
        reverse=True,
    )
    return intercept, {terms[idx]: weight for weight, idx in ranked_weights}


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    penalty: float = 0.03,
) -> ToxicityModel:
    """Train a toxicity model on ``labels`` (``doc_id``, ``label``: 1 for toxic, 0 for clean).

    The character model is trained unsupervised on all documents. The classifier is fitted on at most
    ``max_rows`` labelled documents, collecting only their nonzero densities to the driver. Every term
    overrepresented in toxic documents is a candidate, and ``penalty`` controls which get a nonzero weight.
    Single-class labels produce a constant score, and an empty label set produces 0.5.
    """
    char_model = train_character_model(docs)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(char_model)
    deobfuscated_docs = map_blocks(
        sample_labelled_docs(docs, labels, max_rows),
        lambda texts: {"text": broadcast_model.value.restore(texts)},
        "doc_id long, label double, text string",
    )
    with materialized(deobfuscated_docs, "toxicity-examples") as examples:
        return ToxicityModel(char_model, *_fit_terms(examples, penalty))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1) for every row, including duplicates and null ids.

    Null or empty text gets the minimum (intercept-only) score. Text is deobfuscated and scored without
    truncation, and identical texts get the same score. Other columns are ignored. Empty input returns
    an empty DataFrame. Requires no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return map_blocks(
        texts,
        lambda block: {"score": broadcast_model.value.score(block)},
        "doc_id long, score double",
    )
