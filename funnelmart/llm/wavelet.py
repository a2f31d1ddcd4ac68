"""Wavelet matrix index for one shard of token ids.

Bit plane 0 holds the most significant bit of each token's code. Between planes, the tokens are stably
partitioned by the current bit, zeros first. Rank (counting set bits) therefore maps a token's position
to its position in the next plane, and select (finding the n-th matching bit) inverts that mapping.
"""

from dataclasses import dataclass

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Row n has the first n bits of a block set.
_PREFIX_MASKS = np.packbits(
    np.tri(_BLOCK_BITS, k=-1, dtype=bool), axis=1, bitorder="little"
).view("<u8")


def _depth(alphabet: np.ndarray) -> int:
    return max(len(alphabet) - 1, 1).bit_length()


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ``length`` tokens stored as bit ``planes``.

    ``ones`` holds the cumulative popcount before each 512-bit block of each plane. A token's code is
    its index in ``alphabet``, which lists the shard's ids by descending frequency. This minimizes the
    number of planes and makes the upper planes compress well.
    """

    length: int
    alphabet: np.ndarray
    planes: np.ndarray
    ones: np.ndarray

    @classmethod
    def build(cls, token_ids: np.ndarray) -> "WaveletMatrix":
        """Build the index from a sequence of token ids."""
        counts = np.bincount(token_ids)
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype("<u4")
        depth = _depth(alphabet)
        n_blocks = len(token_ids) // _BLOCK_BITS + 1
        id_to_code = np.zeros(len(counts), np.min_scalar_type((1 << depth) - 1))
        id_to_code[alphabet] = np.arange(len(alphabet))

        codes = id_to_code.take(token_ids)
        packed = np.zeros((depth, n_blocks * _BLOCK_BITS // 8), np.uint8)
        for level in range(depth):
            bits = codes & (1 << (depth - 1 - level)) != 0
            packed[level, : (len(token_ids) + 7) // 8] = np.packbits(
                bits, bitorder="little"
            )
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])

        planes = packed.view("<u8").reshape(depth, n_blocks, _BLOCK_WORDS)
        ones = np.zeros((depth, n_blocks + 1), "<u4")
        ones[:, 1:] = np.bitwise_count(planes).sum(axis=2).cumsum(axis=1)
        return cls(len(token_ids), alphabet, planes, ones)

    @classmethod
    def from_bytes(
        cls, length: int, alphabet: bytes, planes: bytes, ones: bytes
    ) -> "WaveletMatrix":
        """Load the index from its three serialized arrays without copying them."""
        token_ids = np.frombuffer(alphabet, "<u4")
        words = np.frombuffer(planes, "<u8").reshape(
            _depth(token_ids), -1, _BLOCK_WORDS
        )
        return cls(
            length, token_ids, words, np.frombuffer(ones, "<u4").reshape(len(words), -1)
        )

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1
            codes = codes << 1 | bits
            positions = self._down(level, positions, bits)
        return self.alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of a token before each of the given positions."""
        bits = self._bits(token)
        if bits is None:
            return np.zeros(len(positions), np.int64)
        final_positions = self._follow(bits, np.append(positions, 0))
        return final_positions[:-1] - final_positions[-1]

    def select(self, token: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given zero-based occurrences of a token. The occurrences must exist."""
        bits = self._bits(token)
        positions = self._follow(bits, np.zeros(1, np.int64)) + occurrences
        for level in reversed(range(len(bits))):
            positions = self._select_bit(
                level, bits[level], positions - bits[level] * self._zeros(level)
            )
        return positions

    def decode(self) -> np.ndarray:
        """Decode all token ids. Inverting each plane's permutation is much faster than ``access`` on every position."""
        depth = len(self.planes)
        codes = np.zeros(self.length, np.min_scalar_type((1 << depth) - 1))
        for level in reversed(range(depth)):
            bits = np.unpackbits(
                self.planes[level].view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            lower_codes = codes
            codes = np.empty_like(codes)
            n_zeros = self._zeros(level)
            codes[np.flatnonzero(~bits)] = lower_codes[:n_zeros]
            codes[np.flatnonzero(bits)] = lower_codes[n_zeros:] | (
                1 << (depth - 1 - level)
            )
        return self.alphabet.take(codes)

    def _bits(self, token: int) -> list[int] | None:
        """Return a token's code bits, most significant first, or None if the token is not in the shard."""
        matches = np.flatnonzero(self.alphabet == token)
        return (
            [
                int(matches[0]) >> shift & 1
                for shift in reversed(range(len(self.planes)))
            ]
            if len(matches)
            else None
        )

    def _zeros(self, level: int) -> int:
        return self.length - int(self.ones[level, -1])

    def _down(
        self, level: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        block, offset = np.divmod(positions, _BLOCK_BITS)
        block_rank = np.bitwise_count(
            self.planes[level, block] & _PREFIX_MASKS[offset]
        ).sum(axis=1, dtype=np.int64)
        ones = self.ones[level, block] + block_rank
        return np.where(bits, self._zeros(level) + ones, positions - ones)

    def _follow(self, bits: list[int], positions: np.ndarray) -> np.ndarray:
        for level, bit in enumerate(bits):
            positions = self._down(level, positions, bit)
        return positions

    def _select_bit(self, level: int, bit: int, occurrences: np.ndarray) -> np.ndarray:
        ones = self.ones[level].astype(np.int64)
        prefix_counts = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        block = np.searchsorted(prefix_counts, occurrences, "right") - 1
        words = self.planes[level, block] if bit else ~self.planes[level, block]
        remaining = occurrences - prefix_counts[block]
        popcounts = np.bitwise_count(words).astype(np.int64)
        is_skipped = popcounts.cumsum(axis=1) <= remaining[:, None]
        word_idx = is_skipped.sum(axis=1)
        remaining = remaining - (popcounts * is_skipped).sum(axis=1)
        word_bytes = np.take_along_axis(words, word_idx[:, None], axis=1).view(np.uint8)
        bit_ranks = np.unpackbits(word_bytes, axis=1, bitorder="little").cumsum(
            axis=1, dtype=np.uint8
        )
        return (
            block * _BLOCK_BITS
            + word_idx * 64
            + (bit_ranks <= remaining[:, None]).sum(axis=1)
        )
