"""Compressed integer sequences that support vectorised lookups without decompression.

Each is stored as one array of 64-bit words, so it can be used directly from a memory-mapped file.
"""

from typing import Self

import numpy as np

# Lookup table of set-bit positions for each byte value.
_SET_BITS = np.array(
    [sorted(range(8), key=lambda b: not byte >> b & 1) for byte in range(256)]
)


class PackedIntegers:
    """Integers bit-packed at the minimum width for their range, up to 56 bits."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._least, self._width = map(int, words[:2])
        payload = words[2:].view(np.uint8)
        self._from_each_byte = np.ndarray(
            len(payload) - 7, "<i8", payload, strides=(1,)
        )

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Pack a non-empty array."""
        min_value = int(values.min())
        width = (int(values.max()) - min_value).bit_length()
        as_bytes = (
            (values - min_value).astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)
        )
        bits = np.unpackbits(as_bytes, axis=1, count=width, bitorder="little")
        payload = np.packbits(bits, bitorder="little")
        payload = np.pad(payload, (0, 8 + -len(payload) % 8)).view("<i8")
        return cls(np.concatenate([[min_value, width], payload]))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit = indices * self._width
        return (
            self._from_each_byte[bit >> 3] >> (bit & 7) & (1 << self._width) - 1
        ) + self._least


class EliasFano:
    """A sorted sequence in about 2 + log2(mean gap) bits per value (Elias, 1974; Fano, 1971).

    The low bits are bit-packed. The high bits are unary-coded in a bit vector: a 0 for each bucket,
    followed by a 1 for each value in it. A rank index stores the number of 1s before each word.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        self._low_bits, n_words = map(int, words[:2])
        high, counts, low = np.split(words[2:], [n_words, n_words + n_words // 2])
        self._high = high.view(np.uint64)
        self._ones_before = counts.view(np.uint32).astype(np.int64)
        self._zeros_before = 64 * np.arange(n_words) - self._ones_before
        self._low = PackedIntegers(low)

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode a non-empty array of non-negative values in ascending order."""
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        set_positions = (values >> low_bits) + np.arange(1, len(values) + 1)
        # Pad so that at least one empty bucket follows the last value.
        bits = np.zeros(128 * ((set_positions[-1] + 2) // 128 + 1), bool)
        bits[set_positions] = True
        high = np.packbits(bits, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(high)
        counts = (np.cumsum(popcounts) - popcounts).astype(np.uint32)
        low = PackedIntegers.of(values & (1 << low_bits) - 1)
        parts = [
            [low_bits, len(high)],
            high.view(np.int64),
            counts.view(np.int64),
            low.words,
        ]
        return cls(np.concatenate(parts))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, ones=True) - indices - 1 << self._low_bits
            | self._low[indices]
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        bucket = np.minimum(targets >> self._low_bits, self._last_bucket())
        target_low = targets & (1 << self._low_bits) - 1
        first = self._select(bucket, ones=False) - bucket
        stop = self._select(bucket + 1, ones=False) - bucket - 1
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(first < stop)
        left = first[active]
        right = stop[active]
        target_low = target_low[active]
        while len(active):
            middle = left + right >> 1
            middle_low = self._low[middle]
            is_equal[active[middle_low == target_low]] = True
            is_less = middle_low < target_low
            left = np.where(is_less, middle + 1, left)
            right = np.where(is_less, right, middle)
            first[active] = left
            pending = np.flatnonzero(left < right)
            active = active[pending]
            left = left[pending]
            right = right[pending]
            target_low = target_low[pending]
        return first, is_equal

    def _last_bucket(self) -> int:
        return (
            int(self._zeros_before[-1]) + 64 - int(np.bitwise_count(self._high[-1])) - 2
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the 1s or 0s with the given ranks in the high-bits vector."""
        rank_index = self._ones_before if ones else self._zeros_before
        word_index = np.searchsorted(rank_index, ranks, "right") - 1
        local_rank = (ranks - rank_index[word_index]).astype(np.uint8)
        bits = self._high[word_index] if ones else ~self._high[word_index]
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_popcount = np.bitwise_count(bits.astype(half_dtype))
            is_upper = local_rank >= lower_popcount
            shift = is_upper * np.uint8(np.iinfo(half_dtype).bits)
            bits = (bits >> shift).astype(half_dtype)
            local_rank -= is_upper * lower_popcount
            bit_offset += shift
        return (
            64 * word_index
            + bit_offset
            + _SET_BITS.take(8 * bits.astype(np.intp) + local_rank)
        )
