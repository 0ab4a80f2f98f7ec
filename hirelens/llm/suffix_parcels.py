"""Shuffle compression for suffixes: one compressed block (*parcel*) per batch and destination.

A larger corpus has more destinations and therefore fewer suffixes per parcel. A Zstandard
dictionary trained on a sample lets a parcel of ten suffixes compress almost as well as one of
thousands.
"""

import random
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import zstandard

from hirelens.llm.suffixes import as_keys

# Approximate number of sample bytes collected to train the dictionary.
TRAINING_BYTES = 4 << 20

_MIN_TRAINING_SUFFIXES = 1000
_DICTIONARY_BYTES = 110 << 10
_COMPRESSION_LEVEL = 2


@dataclass(frozen=True)
class ParcelCodec:
    """Compresses and decompresses parcels. ``dictionary`` affects only their compressed size."""

    dictionary: bytes | None = None

    @classmethod
    def trained(cls, sample: Sequence[bytes]) -> Self:
        """Train a codec on sample suffixes, using no dictionary if they are too few or uniform."""
        if len(sample) < _MIN_TRAINING_SUFFIXES:
            return cls()
        shuffled = random.Random(0).sample(sorted(sample), len(sample))
        try:
            dictionary = zstandard.train_dictionary(
                _DICTIONARY_BYTES, shuffled, k=200, d=8, level=_COMPRESSION_LEVEL
            )
        except zstandard.ZstdError:
            return cls()
        return cls(dictionary.as_bytes())

    def parcels(self, suffixes: np.ndarray, splitters: np.ndarray) -> dict[int, bytes]:
        """Range-partition suffixes by the sorted splitters and compress each group into a parcel.

        Each parcel is keyed by the number of splitters less than or equal to its suffixes.
        """
        keys = as_keys(suffixes)
        destinations = np.searchsorted(as_keys(splitters), keys, "right")
        order = np.argsort(destinations, kind="stable")
        destination_ids, starts = np.unique(destinations[order], return_index=True)
        data = memoryview(keys.take(order).view(np.uint8))
        offsets = (np.append(starts, len(keys)) * keys.itemsize).tolist()
        compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, self._prepared(), write_dict_id=False
        ).compress
        return dict(
            zip(
                destination_ids.tolist(),
                (compress(data[a:b]) for a, b in pairwise(offsets)),
            )
        )

    def unpacked(self, parcels: Iterable[bytes]) -> Iterator[bytes]:
        """Lazily decompress each parcel into its serialized suffix records."""
        return map(zstandard.ZstdDecompressor(self._prepared()).decompress, parcels)

    def _prepared(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )
