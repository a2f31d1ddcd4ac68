"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from funnelmart.llm.blocks import (
    to_binary_array,
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    unpack_binary_array,
)

TOKENIZER_BLOCK_BYTES = 8 << 20

_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 128
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _respects_word_boundaries(definition: dict) -> bool:
    """Check that tokenization preserves the input bytes and no token spans a word and its trailing whitespace."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] for token in definition["added_tokens"]
        )
        and not any(
            character.isspace()
            for token in definition["added_tokens"]
            for character in token["content"]
        )
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Flag byte boundaries where a space or newline follows a character that is definitely not whitespace."""
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    multibyte_ends = np.flatnonzero(is_word_end[1:-1] & (data[:-1] >= 0x80)) + 1
    is_word_end[
        multibyte_ends[np.isin(data[multibyte_ends - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    return is_word_end


class CachingEncoder:
    """A tokenizer that caches token ids per word, using at most ``memo_bytes``.

    Most words in a corpus are repeats, so cache misses are rare. The output is identical to encoding
    each text in full, which is the fallback if the tokenizer does not respect word boundaries.
    """

    def __init__(self, definition: str, memo_bytes: int = _CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(json.loads(definition))
        self._memo_bytes = memo_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

        # A byte-level vocabulary represents each byte as one character.
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_word:
            return self._tokenize(texts)
        data, offsets = unpack_binary_array(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        n_cached = len(self._words)
        # Put cached words first so that they keep their dictionary indices and new words are appended.
        dict_array = pc.dictionary_encode(
            pa.concat_arrays([self._words, to_binary_array(data, boundaries)])
        )
        ids_by_word = pa.concat_arrays(
            [self._ids, self._tokenize_words(dict_array.dictionary[n_cached:])]
        )
        token_ids, word_offsets = unpack_list_array(
            ids_by_word.take(dict_array.indices[n_cached:])
        )

        capacity = (
            len(ids_by_word)
            * self._memo_bytes
            // max(ids_by_word.nbytes + dict_array.dictionary.nbytes, 1)
        )
        self._words, self._ids = (
            dict_array.dictionary[:capacity],
            ids_by_word[:capacity],
        )
        return token_ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Concatenating words where tokens are unaffected halves the runtime."""
        data, offsets = unpack_binary_array(words)
        split_mask = ~_word_end_mask(data)[offsets]
        split_mask[::_WORDS_PER_CALL] = True
        token_ids, _ = self._tokenize(to_binary_array(data, offsets[split_mask]))
        return to_list_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids, offsets = array("I"), [0]
        for text in texts.cast(pa.large_string()).to_pylist():
            token_ids.fromlist(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            offsets.append(len(token_ids))
        return np.asarray(token_ids, np.uint32), np.array(offsets)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def make_document_encoder(
    spark: SparkSession, tokenizer_path: str, eos_id: int
) -> EncodeFn:
    """Create an executor-side encoder that returns 32-bit token ids and offsets, appending ``eos_id`` to each text.

    The tokenizer file is read on the driver and broadcast, so executors need no local copy.
    The broadcast size depends on the vocabulary.
    """
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids, offsets = _get_worker_encoder(definition.value).encode(texts)
        return np.insert(token_ids, offsets[1:], eos_id).astype(
            "<u4", copy=False
        ), offsets + np.arange(len(offsets))

    return encode
