"""Noisy-channel deobfuscation of leetspeak, spaced-out letters and repeated characters.

Each character of a word has a few candidate decodings, each with a channel cost: ``1`` may stand
for ``i`` or ``l``, a dot or the space between single letters may be padding, and a repeated letter
may be noise. Viterbi search finds the path through this lattice that minimizes the channel cost plus
the cost under a character n-gram model of the corpus. All costs are negative natural logarithms.
"""

import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.llm.blocks import (
    Columns,
    Words,
    to_binary_array,
    to_list_array,
    map_blocks,
    map_partitions,
    lengths_to_offsets,
    ranges,
    unpack_binary_array,
    run_boundaries,
    split_text_blocks,
)
from funnelmart.llm.text import sanitize_text

# Maps each leetspeak character to the letters it may represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}

_LOOKALIKE_COST = 2.5
_MARK_AT_END_COST = 5.0
_PADDING_COST = 1.5
_DIGIT_COST = 5.0
_DOUBLED_COST = 7.0
_STRETCHED_COST = 0.2

# The model's alphabet is a word boundary, a to z, and one symbol for all other letters. Its context is three symbols.
_BOUNDARY, _OTHER_LETTER, _SILENT = 0, 27, -1
_SYMBOLS, _CONTEXT = 28, 3
_NUM_STATES = _SYMBOLS**_CONTEXT
_BYTE_TO_SYMBOL = np.array(
    [0] * 97 + [*range(1, 27)] + [0] * 5 + [_SILENT] * 64 + [_OTHER_LETTER] * 64
)

_SPACE, _NOTHING = 0x20, 0
_BYTE_TO_LITERAL = np.array(
    [byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)],
    np.uint8,
)
# Byte categories: second in a run of two, repeat in a longer run, or punctuation after a word's last letter or digit.
_DOUBLED, _STRETCHED, _AT_END = 1, 2, 3
_PUNCTUATION = ".,;:?!\"'()"
_MIN_SPACED_LETTERS = 3
_BYTES_PER_SEARCH = 1 << 19


def _byte_candidates(byte: int, category: int) -> list[tuple[int, int, float]]:
    """Return a byte's candidate decodings as (output byte, model symbol, channel cost) tuples."""
    character = chr(byte)
    candidates = [
        (
            _BYTE_TO_LITERAL[byte],
            _BYTE_TO_SYMBOL[byte],
            _DIGIT_COST if character in string.digits else 0.0,
        )
    ]
    if character in string.ascii_lowercase and category in (_DOUBLED, _STRETCHED):
        candidates.append(
            (
                _NOTHING,
                _SILENT,
                _DOUBLED_COST if category == _DOUBLED else _STRETCHED_COST,
            )
        )
    elif character in string.digits and category == _STRETCHED:
        candidates.append((_NOTHING, _SILENT, _PADDING_COST))
    elif _BYTE_TO_LITERAL[byte] == _SPACE and category != _AT_END:
        candidates.append((_NOTHING, _SILENT, _PADDING_COST))
    cost = _MARK_AT_END_COST if category == _AT_END else _LOOKALIKE_COST
    return candidates + [
        (ord(letter), _BYTE_TO_SYMBOL[ord(letter)], cost)
        for letter in LOOKALIKES.get(character, "")
    ]


@cache
def _build_channel_table() -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of arcs for all lattice node kinds, and each kind's offset into it."""
    arcs_by_kind = [
        _byte_candidates(byte, category)
        for category in range(_AT_END + 1)
        for byte in range(256)
    ]
    arcs = np.array(
        [arc for kind_arcs in arcs_by_kind for arc in kind_arcs],
        [("byte", "u1"), ("symbol", "i8"), ("cost", "f8")],
    )
    return arcs, lengths_to_offsets(
        np.array([len(kind_arcs) for kind_arcs in arcs_by_kind])
    )


def _node_kinds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each byte and its category as a lattice node kind. Words must be non-empty."""
    is_repeat = np.zeros(len(data) + 2, bool)
    is_repeat[2:-1] = data[1:] == data[:-1]
    is_repeat[offsets[:-1] + 1] = False
    categories = is_repeat[1:-1] * np.where(
        is_repeat[:-2] | is_repeat[2:], _STRETCHED, _DOUBLED
    )
    alnum_offsets = lengths_to_offsets(_BYTE_TO_LITERAL[data] != _SPACE)
    categories[
        alnum_offsets[:-1] == np.repeat(alnum_offsets[offsets[1:]], np.diff(offsets))
    ] = _AT_END
    return categories * 256 + data


def _find_ambiguous_spans(
    kinds: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of the spans within words that have more than one path.

    After ``_CONTEXT`` unambiguous letters, all paths converge to the same state. Spans that overlap on
    such letters can therefore be decoded independently and still give the best path through the whole word.
    """
    num_candidates = np.diff(_build_channel_table()[1])[kinds]
    ambiguous = np.flatnonzero(num_candidates > 1)
    unambiguous = np.flatnonzero(
        (num_candidates == 1) & (_BYTE_TO_SYMBOL[kinds % 256] != _SILENT)
    )
    word_idx = offsets.searchsorted(ambiguous, "right") - 1
    num_unambiguous = unambiguous.searchsorted(ambiguous)
    is_boundary = np.ones(len(ambiguous) + 1, bool)
    is_boundary[1:-1] = (np.diff(word_idx) > 0) | (np.diff(num_unambiguous) >= _CONTEXT)
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    padded = np.pad(unambiguous, _CONTEXT, constant_values=(0, len(kinds)))
    starts = np.maximum(padded[num_unambiguous[is_first]], offsets[word_idx[is_first]])
    ends = np.minimum(
        padded[num_unambiguous[is_last] + 2 * _CONTEXT - 1] + 1,
        offsets[word_idx[is_last] + 1],
    )
    return starts, ends - starts


def _viterbi(
    kinds: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    costs: np.ndarray,
    out: np.ndarray,
) -> None:
    """Run Viterbi decoding on a batch of lattices, writing each best path to its span of ``out`` in place.

    A hypothesis consists of a lattice, a model state and the minimum cost of reaching it. No pruning is applied.
    """
    arcs, arc_offsets = _build_channel_table()
    lattice = np.arange(len(starts))
    state = np.zeros(len(starts), np.int64)
    cost = np.zeros(len(starts))
    # Hypotheses get sequential IDs. Store only their output bytes and backpointers to limit memory on long lattices.
    output_buffer = bytearray()
    backpointer_buffer = bytearray()
    active = lattice
    hypothesis_ids = np.full(len(starts), -1, np.int64)
    final_ids = np.zeros(len(starts), np.int64)
    for step in range(lengths.max()):
        kind = kinds[starts[lattice[active]] + step]
        fanout = arc_offsets[kind + 1] - arc_offsets[kind]
        parent = np.repeat(active, fanout)
        arc = arcs[ranges(arc_offsets[kind], fanout)]
        lattice = lattice[parent]
        prev_state = state[parent]
        symbol = arc["symbol"]

        cost = (
            cost[parent]
            + arc["cost"]
            + np.where(symbol == _SILENT, 0, costs[prev_state, symbol])
        )
        state = np.where(
            symbol == _SILENT,
            prev_state,
            (symbol > _BOUNDARY) * ((prev_state * _SYMBOLS + symbol) % _NUM_STATES),
        )
        is_final = lengths[lattice] == step + 1
        cost[is_final] += costs[state[is_final], _BOUNDARY]
        state[is_final] = 0

        keys = lattice * _NUM_STATES + state
        order = np.lexsort((cost, keys))
        best = order[run_boundaries(keys[order])[:-1]]
        lattice = lattice[best]
        state = state[best]
        cost = cost[best]
        is_final = is_final[best]
        backpointer_buffer += hypothesis_ids[parent[best]].tobytes()
        output_buffer += arc["byte"][best].tobytes()
        active = np.flatnonzero(~is_final)
        hypothesis_ids = np.arange(
            len(output_buffer) - len(best), len(output_buffer), dtype=np.int64
        )
        final_ids[lattice[is_final]] = hypothesis_ids[is_final]

    output_bytes = np.frombuffer(output_buffer, np.uint8)
    backpointers = np.frombuffer(backpointer_buffer, np.int64)
    path, positions = final_ids, starts + lengths - 1
    while len(path):
        out[positions], path = output_bytes[path], backpointers[path]
        path, positions = path[path >= 0], positions[path >= 0] - 1


def _split_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase words, replacing non-ASCII symbols with dots and merging runs of spaced-out characters."""
    words = Words.of(texts)
    is_non_ascii = pc.invert(pc.string_is_ascii(words.vocabulary))
    # Use unicodedata because Arrow's normalization does not compose accents with their base letters.
    normalized = [
        unicodedata.normalize("NFKC", word).lower()
        for word in words.vocabulary.filter(is_non_ascii).to_pylist()
    ]
    cleaned = pc.replace_substring_regex(
        pa.array(normalized, pa.string()), r"[^\x21-\x7e\pL\pM]", "."
    )
    vocabulary = pc.replace_with_mask(
        pc.ascii_lower(words.vocabulary), is_non_ascii, cleaned
    )

    is_single_char = (
        pc.utf8_length(pc.ascii_trim(vocabulary, _PUNCTUATION)).to_numpy() <= 1
    )
    positions = np.flatnonzero(is_single_char[words.codes])
    # Gaps and islands: all positions in a run are preceded by the same number of other words and text boundaries.
    boundaries = run_boundaries(
        positions
        - np.arange(len(positions))
        + np.searchsorted(words.offsets, positions, "right")
    )
    is_long_run = np.diff(boundaries) >= _MIN_SPACED_LETTERS
    run_starts = positions[boundaries[:-1][is_long_run]]
    run_lengths = np.diff(boundaries)[is_long_run]
    runs = pc.binary_join(
        to_list_array(
            vocabulary.take(words.codes[ranges(run_starts, run_lengths)]),
            lengths_to_offsets(run_lengths),
        ),
        " ",
    )

    codes = words.codes.copy()
    codes[run_starts] = len(vocabulary) + np.arange(len(run_starts))
    return Words(pa.concat_arrays([vocabulary, runs]), codes, words.offsets).without(
        ranges(run_starts + 1, run_lengths - 1)
    )


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model holding the cost of each symbol given the previous three in the same word."""

    costs: np.ndarray

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely decoding of each text as lowercase words and numbers separated by single spaces."""
        words = _split_words(texts)
        data, offsets = unpack_binary_array(words.vocabulary)
        kinds = _node_kinds(data, offsets)
        out = _BYTE_TO_LITERAL[data]

        # Batch lattices by length, because each search takes as many steps as its longest lattice.
        starts, lengths = _find_ambiguous_spans(kinds, offsets)
        order = np.argsort(lengths, kind="stable")
        for start, end in pairwise(
            run_boundaries(lengths_to_offsets(lengths[order])[:-1] // _BYTES_PER_SEARCH)
        ):
            _viterbi(
                kinds,
                starts[order[start:end]],
                lengths[order[start:end]],
                self.costs,
                out,
            )

        decoded = to_binary_array(
            out[out != _NOTHING], lengths_to_offsets(out != _NOTHING)[offsets]
        ).cast(pa.string())
        restored = pc.binary_join(
            pc.ascii_split_whitespace(pc.ascii_trim_whitespace(decoded)), " "
        )
        empty_positions = np.flatnonzero(
            (pc.binary_length(restored).to_numpy() == 0)[words.codes]
        )
        return (
            Words(restored, words.codes, words.offsets)
            .without(empty_positions)
            .joined()
        )


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count character n-grams in alphabetic words only, so the model does not learn obfuscated spellings."""
    words = _split_words(texts)
    trimmed = pc.ascii_trim(words.vocabulary, _PUNCTUATION)
    weights = np.bincount(words.codes, minlength=len(trimmed)) * pc.utf8_is_alpha(
        trimmed
    ).to_numpy(zero_copy_only=False)
    data, offsets = unpack_binary_array(
        pc.binary_join_element_wise(" " * _CONTEXT, trimmed, " ", "")
    )
    has_symbol = _BYTE_TO_SYMBOL[data] != _SILENT
    symbols = _BYTE_TO_SYMBOL[data[has_symbol]]
    weights = np.repeat(weights, np.diff(offsets))[has_symbol]
    ngrams = np.zeros(len(symbols[_CONTEXT:]), np.int64)
    for step in range(_CONTEXT + 1):
        ngrams = ngrams * _SYMBOLS + symbols[step : step + len(ngrams)]
    is_padding = ngrams % _SYMBOLS**2 == 0
    return np.bincount(ngrams, weights[_CONTEXT:] * ~is_padding, _NUM_STATES * _SYMBOLS)


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing, weighting the lower-order model by each context's number of distinct successors."""
    lower_order = (
        _smooth_witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _SYMBOLS
    )
    num_successors = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + num_successors * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_successors
    )


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a character n-gram model on all texts. At most 28 ** 4 rows are collected to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = sum(
            (_count_ngrams(block["text"]) for block in split_text_blocks(batches)),
            np.zeros(_NUM_STATES * _SYMBOLS),
        )
        yield {"gram": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_partitions(
        docs.select(sanitize_text().alias("text")),
        count_partition,
        "gram long, n double",
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(
        totals["gram"].to_numpy(), totals["n"].to_numpy(), _NUM_STATES * _SYMBOLS
    )
    costs = -np.log(
        _smooth_witten_bell(counts.reshape([_SYMBOLS] * (_CONTEXT + 1)))
    ).reshape(_NUM_STATES, _SYMBOLS)
    costs[0, _BOUNDARY] = 0
    return CharacterModel(costs.astype(np.float32))


def restore_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Return ``doc_id`` and the deobfuscated text (``restored``) per row. Null and punctuation-only texts become empty."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return map_blocks(
        texts,
        lambda block: {"restored": broadcast_model.value.restore(block)},
        "doc_id long, restored string",
    )
