"""Word n-grams, hashed into buckets by the CRC-32 of their bytes.

CRC-32 is linear, so the checksum of "a b" can be derived from those of "a" and " b" and the length
of the latter. Only a chunk's distinct words are hashed, and n-gram strings are never materialized.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirelens.llm.arrays import sizes_to_offsets
from hirelens.llm.tasks import as_bytes
from hirelens.llm.text_arrays import Words, split_on_whitespace, translate_bytes

# Lowercases A-Z and maps every non-alphanumeric ASCII character to a space.
_CASE_FOLDING_TABLE = bytes(
    n if n > 127 or chr(n).isalnum() else 32 for n in range(256)
).lower()
_SPACE_HASH = zlib.crc32(b" ")


@dataclass(frozen=True)
class WordNgrams:
    """Feature hashing of all space-joined n-grams of 1 to ``longest`` words, including repeats.

    A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
    """

    longest: int = 3
    buckets: int = 10_000

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Count the n-grams in each bucket across all texts."""
        ngram_buckets = self._hashed(
            split_on_whitespace(translate_bytes(texts, _CASE_FOLDING_TABLE))
        )
        return sum(
            np.bincount(buckets, minlength=self.buckets + 1)[:-1]
            for buckets in ngram_buckets
        )

    def totals(self, texts: pa.Array, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each text's word count, n-gram count and sum of its n-grams' integer bucket values."""
        words, values = split_on_whitespace(
            translate_bytes(texts, _CASE_FOLDING_TABLE)
        ), np.append(values, 0)
        prefix_sums = sizes_to_offsets(
            sum(values.take(buckets) for buckets in self._hashed(words))
        )
        n_words = np.diff(words.offsets)
        n_ngrams = sum((n_words - n).clip(min=0) for n in range(self.longest))
        return n_words, n_ngrams, np.diff(prefix_sums[words.offsets])

    def _hashed(self, words: Words) -> Iterator[np.ndarray]:
        """For each n, yield the bucket of the n-gram ending at each word, or a sentinel if none does."""
        vocabulary = as_bytes(words.distinct)
        word_crcs = np.array([zlib.crc32(word) for word in vocabulary], np.uint32)
        space_prefixed_crcs = np.array(
            [zlib.crc32(word, _SPACE_HASH) for word in vocabulary], np.uint32
        )
        lengths, length_indices = np.unique(
            pc.binary_length(words.distinct), return_inverse=True
        )
        shift_tables = np.array(
            [_crc_shift_table(length + 1) for length in lengths.tolist()], np.uint32
        ).ravel()
        suffix_crcs = space_prefixed_crcs[words.numbers]
        table_offsets = (length_indices << 10)[words.numbers]

        crcs = word_crcs[words.numbers]
        is_incomplete = np.zeros(len(words.numbers) + self.longest, bool)
        for n in range(self.longest):
            if n:
                prefix_crcs = np.roll(crcs, 1)
                crcs = suffix_crcs.copy()
                for byte in range(4):
                    crcs ^= shift_tables[byte << 8 :].take(
                        table_offsets + (prefix_crcs >> 8 * byte & 255)
                    )
                is_incomplete[words.offsets + n - 1] = True
            yield np.where(
                is_incomplete[: len(crcs)], self.buckets, crcs % self.buckets
            )


@lru_cache(maxsize=1024)
def _crc_shift_table(n_bytes: int) -> np.ndarray:
    """Build a 4x256 lookup table of each CRC byte's contribution after appending ``n_bytes`` bytes."""
    zeros = bytes(n_bytes)
    bit_contributions = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)]
    ) ^ zlib.crc32(zeros)
    has_bit = np.arange(256)[:, None] >> np.arange(8) & 1
    return np.bitwise_xor.reduce(bit_contributions.reshape(4, 1, 8) * has_bit, axis=2)
