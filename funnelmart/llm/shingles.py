"""Convert texts to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from funnelmart.llm.blocks import Words, run_boundaries

SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> shift
        values *= multiplier
    return values ^ values >> 31


def shingle_sets(
    texts: pa.Array, shingle_size: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased word shingles.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words, or none if it has no words.
    """
    words = Words.of(texts)
    lowercase_vocab = (
        pc.utf8_lower(words.vocabulary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowercase_vocab), np.uint64, len(lowercase_vocab)
    )
    # Zero-pad each text so that shingles do not cross document boundaries.
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.offsets[1:], shingle_size), 0
    )
    shingle_hashes = np.zeros(max(len(padded) - shingle_size, 0), np.uint64)
    for offset in range(shingle_size):
        shingle_hashes *= _GOLDEN
        shingle_hashes += padded[offset : offset + len(shingle_hashes)]
    shingle_hashes = _mix_hash(shingle_hashes)

    n_words = np.diff(words.offsets)
    starts = words.offsets[:-1] + shingle_size * np.arange(len(n_words))
    ends = starts + np.maximum(n_words - shingle_size + 1, n_words > 0)
    sorted_hashes = (
        np.sort(shingle_hashes[start:end])
        for start, end in zip(starts, ends, strict=True)
    )
    return [hashes[run_boundaries(hashes)[:-1]] for hashes in sorted_hashes]
