"""N-gram extraction and routing to model shards.

Shuffling one row per token would move several times the size of the corpus. Instead, a task emits
one compressed batch (a *parcel*) per shard and text chunk, in which a frequent word takes under two
bytes.

With very many shards, parcels would be nearly empty, so shards are grouped into *routes*. Each
chunk emits one parcel per route, and the receiving task splits it among that route's shards.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from xxhash import xxh3_64_intdigest

from hirelens.llm.arrays import sizes_to_offsets, concat_ranges, splitmix64
from hirelens.llm.tasks import Columns, ascii_words

PARCELS_SCHEMA = "shard int, parcel binary"
# Both the hash and the code of the end-of-text token, which also marks the start of a text.
END_TOKEN = 0
MIN_ROUTES = 1024

_SIGN_BIT = np.int64(-1 << 63)
# Negative values and values at or above this marker are stored in full rather than in three bytes.
_WIDE_VALUE_MARKER = (1 << 24) - 1


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return negative word hashes, with ``END_TOKEN`` after each text, and token counts per text."""
    texts = [
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
        for words in ascii_words(texts)
    ]
    sizes = np.array([len(words) for words in texts])
    hashes = np.concatenate(texts).view(np.int64) | _SIGN_BIT
    return np.insert(hashes, np.cumsum(sizes), END_TOKEN), sizes + 1


def ngrams_of(tokens: np.ndarray, sizes: np.ndarray, order: int) -> np.ndarray:
    """Return a column per token: the token and its predecessors, padded with the end token."""
    ngrams = np.stack([np.roll(tokens, lag) for lag in range(order)])
    starts = sizes_to_offsets(sizes)[:-1]
    for lag in range(1, order):
        ngrams[lag, concat_ranges(starts, np.minimum(sizes, lag))] = tokens[-1]
    return ngrams


def pair_hashes(words: np.ndarray, prev_words: np.ndarray) -> np.ndarray:
    """Combine each word's hash with the previous word's into a bigram hash."""
    return splitmix64(words) + prev_words


@dataclass(frozen=True)
class ShardRouting:
    """Assigns n-grams to shards, spreading hot keys to limit skew.

    ``hashes`` and ``counts`` list the frequent words: ``END_TOKEN`` first, then by descending count.
    The shard key is an n-gram's last word, or its last two words if the last occurs more than
    ``spread_above`` times. For n-grams that end in one of the ``hot_pairs`` (counts indexed by pair
    hash), the key also includes the third-to-last word.
    """

    hashes: np.ndarray
    counts: np.ndarray
    hot_pairs: pd.Series
    shards: int
    spread_above: int
    min_routes: int = MIN_ROUTES

    @property
    def routes(self) -> int:
        """The route count: sqrt(``shards``), raised to ``min_routes`` and capped at ``shards``."""
        return min(self.shards, max(self.min_routes, math.isqrt(self.shards)))

    def coded(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return dense token ids and each id's code: its rank if frequent, otherwise its hash."""
        dense_ids, distinct_hashes = pd.factorize(tokens)
        ranks = self._ranks.get_indexer(distinct_hashes)
        return dense_ids, np.where(ranks >= 0, ranks, distinct_hashes)

    def count_of(self, codes: np.ndarray) -> np.ndarray:
        """Return the corpus count of each frequent word, and 0 for other words."""
        return self.counts[np.maximum(codes, 0)] * (codes >= 0)

    def hot_pair_counts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the count of each n-gram's final word pair if it is a hot pair, otherwise 0."""
        if self.hot_pairs.empty:
            return np.zeros(ngrams.shape[1], np.int64)
        words = np.where(
            ngrams[:2] >= 0, self.hashes[np.maximum(ngrams[:2], 0)], ngrams[:2]
        )
        counts = self.hot_pairs.reindex(pair_hashes(*words), fill_value=0).to_numpy()
        # An infrequent word is counted within its shard, so it must not be split across shards.
        return counts * (ngrams[0] >= 0)

    def parcels(
        self, ngrams: np.ndarray, tags: np.ndarray, by_route: bool = True
    ) -> Columns:
        """Pack n-grams and their integer tags into one parcel per non-empty route or shard."""
        keys = splitmix64(ngrams[0]) + ngrams[1] * (
            self.count_of(ngrams[0]) > self.spread_above
        )
        if len(ngrams) > 2:
            hot_indices = np.flatnonzero(self.hot_pair_counts(ngrams))
            keys[hot_indices] = splitmix64(keys[hot_indices]) + ngrams[2, hot_indices]
        shards = splitmix64(keys) % self.shards
        return pack_parcels(shards % self.routes if by_route else shards, ngrams, tags)

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.hashes)


def pack_parcels(shards: np.ndarray, entries: np.ndarray, tags: np.ndarray) -> Columns:
    """Group the columns of ``entries`` and their tags into one compressed parcel per shard."""
    shards = shards.astype(np.min_scalar_type(shards.max()))
    order = np.argsort(shards, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(shards[order])) + 1)
    compressor = zstandard.ZstdCompressor(level=1)
    return {
        "shard": [int(shards[group[0]]) for group in groups],
        "parcel": [
            compressor.compress(
                _serialize_parcel(entries.take(group, axis=1), tags[group])
            )
            for group in groups
        ],
    }


def unpack_parcels(
    batches: Iterable[pa.RecordBatch], n_fields: int, block_size: int
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Unpack each shard's parcels into arrays of about ``block_size`` entries.

    The input must be sorted by shard. The last row of each array holds the tags.
    """
    rows = (
        row
        for b in batches
        for row in zip(b["shard"].to_pylist(), b["parcel"].to_pylist())
    )
    decompressor = zstandard.ZstdDecompressor()

    def iter_blocks(parcels: Iterable[tuple[int, bytes]]) -> Iterator[np.ndarray]:
        buffer, size = [], 0
        for _, parcel in parcels:
            buffer.append(
                _deserialize_parcel(decompressor.decompress(parcel), n_fields)
            )
            size += buffer[-1].shape[1]
            if size >= block_size:
                yield _concat_and_clear(buffer)
                size = 0
        if buffer:
            yield _concat_and_clear(buffer)

    return (
        (shard, iter_blocks(parcels)) for shard, parcels in groupby(rows, itemgetter(0))
    )


def _concat_and_clear(arrays: list[np.ndarray]) -> np.ndarray:
    concatenated = np.hstack(arrays)
    arrays.clear()
    return concatenated


def _serialize_parcel(entries: np.ndarray, tags: np.ndarray) -> bytes:
    """Encode entries and tag deltas as a value count, three byte planes and the wide values."""
    values = np.append(entries, np.diff(tags, prepend=0))
    narrow = np.minimum(values.view(np.uint64), _WIDE_VALUE_MARKER).astype("<u4")
    planes = [(narrow >> shift).astype(np.uint8) for shift in (0, 8, 16)]
    return b"".join(
        [
            len(values).to_bytes(8, "little"),
            *planes,
            values[narrow == _WIDE_VALUE_MARKER],
        ]
    )


def _deserialize_parcel(payload: bytes, n_fields: int) -> np.ndarray:
    size = int.from_bytes(payload[:8], "little")
    planes = np.frombuffer(payload, np.uint8, count=3 * size, offset=8)
    low, middle, high = planes.reshape(3, -1).astype(np.int32)
    values = (low | middle << 8 | high << 16).astype(np.int64)
    values[values == _WIDE_VALUE_MARKER] = np.frombuffer(
        payload, np.int64, offset=8 + 3 * size
    )
    values = values.reshape(n_fields + 1, -1)
    values[-1] = np.cumsum(values[-1])
    return values
