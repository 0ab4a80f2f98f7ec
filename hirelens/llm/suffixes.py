"""Sparse suffix array entries, encoded as fixed-width records that sort bytewise.

Every ``length``-byte substring has an *anchor*: the position of its minimizer, the 4-gram with the
lowest hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). Equal substrings have their anchors
at the same offset (*shift*) from their starts, and about forty consecutive substrings share an
anchor. The suffixes that start at anchors therefore represent all substrings, and those of equal
substrings share a prefix and sort together.

A record stores the bytes after and before the anchor that its substrings cover, followed by its
position in the corpus. Tasks therefore need no text beyond their own records.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from hirelens.llm.tasks import Columns
from hirelens.llm.text_arrays import concat_text_bytes

# Big-endian with the sign bits flipped, so that bytewise order matches position order.
_POSITION_DTYPE = np.dtype(
    [("no_id", ">u4"), ("doc_id", ">i8"), ("text_hash", ">i8"), ("start", ">u4")]
)
_SIGN_BIT = np.int64(-1 << 63)
# Minimum bytes of a substring from its anchor onward, to keep coincidental prefix matches rare.
_LEADING_BYTES = 20
_MAX_SHIFT = 1024
# Offsets within a batch, plus twice the maximum shift, must fit in 16 bits.
_STRINGS_PER_BATCH = 60_000
# The odd number nearest to 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class SuffixLayout:
    """Record layout for substrings of ``length`` bytes.

    A suffix represents the substrings that start ``nearest`` to ``farthest`` bytes before it.
    """

    length: int

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("A repeated string must have at least one byte")

    @property
    def max_shift(self) -> int:
        """The maximum offset of an anchor within its substring."""
        return min(max(self.length - _LEADING_BYTES, 0), _MAX_SHIFT)

    @cached_property
    def record(self) -> np.dtype:
        """The structured dtype of a suffix record."""
        context = [("ahead", "u1", (self.length,)), ("behind", "u1", (self.max_shift,))]
        return _build_record_dtype([*context, ("nearest", ">u2"), ("farthest", ">u2")])

    def from_bytes(self, buffers: Iterable[bytes]) -> np.ndarray:
        """Deserialize buffers of complete suffix records into one array."""
        return np.frombuffer(b"".join(buffers), self.record)

    def suffixes(self, chunk: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the suffix records for a chunk of documents, in batches of bounded size.

        A document's records do not depend on the other documents in its chunk.
        """
        data, offsets = concat_text_bytes(chunk["text"])
        padding = 2 * self.length + 4
        data = np.pad(data, padding)
        offsets = offsets + padding
        positions = np.zeros(len(chunk), _POSITION_DTYPE)
        positions["no_id"] = chunk["doc_id"].is_null()
        positions["doc_id"] = chunk["doc_id"].fill_null(0).to_numpy() ^ _SIGN_BIT
        positions["text_hash"] = chunk["text_hash"].to_numpy() ^ _SIGN_BIT

        for start in range(padding - self.max_shift, offsets[-1], _STRINGS_PER_BATCH):
            stop = min(start + _STRINGS_PER_BATCH, offsets[-1])
            anchors, min_starts, max_starts = self._anchors(data, start, stop)
            # Keep only substrings that lie entirely within the anchor's document.
            doc_indices = np.searchsorted(offsets[1:-1], anchors, "right")
            min_starts = np.maximum(min_starts, offsets[doc_indices])
            max_starts = np.minimum(max_starts, offsets[doc_indices + 1] - self.length)
            is_valid = min_starts <= max_starts
            anchors = anchors[is_valid]
            doc_indices = doc_indices[is_valid]
            records = self._records(
                data,
                anchors,
                anchors - max_starts[is_valid],
                anchors - min_starts[is_valid],
            )
            records["place"] = positions[doc_indices]
            records["place"]["start"] = anchors - offsets[doc_indices]
            yield records

    def strings(
        self, suffixes: np.ndarray, rows: np.ndarray, shifts: np.ndarray
    ) -> np.ndarray:
        """Build records for the substrings starting ``shifts`` bytes before ``suffixes[rows]``."""
        context = np.hstack([suffixes["behind"], suffixes["ahead"]])
        substrings = np.zeros(
            len(rows), _build_record_dtype([("string", "u1", (self.length,))])
        )
        windows = sliding_window_view(context, self.length, axis=1)
        substrings["string"] = windows[rows, self.max_shift - shifts]
        substrings["place"] = suffixes["place"][rows]
        substrings["place"]["start"] = substrings["place"]["start"] - shifts
        return substrings

    def _anchors(
        self, data: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, ...]:
        """Return anchors and the start offsets of their first and last substrings.

        Only anchors whose first substring starts in ``[start, stop)`` are included.
        """
        n_positions = stop - start + 2 * self.max_shift + 2
        ngrams = np.ndarray(n_positions, "<u4", data, start - 1, (1,))
        minimizers = ngrams * _HASH_MULTIPLIER & 0xFFFF0000 | np.arange(
            n_positions, dtype=np.uint32
        )
        window_size = 1
        while step := min(window_size, self.max_shift + 1 - window_size):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            window_size += step
        changes = np.flatnonzero(minimizers[1:] != minimizers[:-1])
        changes = changes[: np.searchsorted(changes, stop - start) + 1]
        anchors = start - 1 + (minimizers[changes[:-1] + 1] & 0xFFFF).astype(np.int64)
        return anchors, start + changes[:-1], start + changes[1:] - 1

    def _records(
        self,
        data: np.ndarray,
        anchors: np.ndarray,
        nearest: np.ndarray,
        farthest: np.ndarray,
    ) -> np.ndarray:
        records = np.zeros(len(anchors), self.record)
        records["nearest"], records["farthest"] = nearest, farthest
        # Zero out the bytes that none of a record's substrings cover.
        mask = np.repeat(np.array([0, 255, 0], np.uint8), self.length)
        fields = [
            ("ahead", self.length, 0, nearest),
            ("behind", self.max_shift, 1, farthest),
        ]
        for name, size, is_behind, shift in fields:
            field_mask = sliding_window_view(mask, size)[
                self.length + shift - is_behind * size
            ]
            records[name] = (
                sliding_window_view(data, size)[anchors - is_behind * size] & field_mask
            )
        return records


def as_keys(records: np.ndarray) -> np.ndarray:
    """View records as byte strings, which NumPy can compare and is fastest at copying."""
    return records.view(f"S{records.itemsize}")


def equals_previous(records: np.ndarray) -> np.ndarray:
    """Flag each sorted record that equals the previous one, ignoring its position field."""
    words = records.view(np.uint64).reshape(len(records), records.itemsize // 8)
    content = words[:, : -_POSITION_DTYPE.itemsize // 8]
    is_duplicate = np.zeros(len(records), bool)
    is_duplicate[1:] = (content[1:] == content[:-1]).all(axis=1)
    return is_duplicate


def common_prefix_lengths(suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return longest common prefix (LCP) lengths in bytes, elementwise or against one suffix."""
    differs = suffixes["ahead"] != others["ahead"]
    return np.where(differs.any(axis=1), differs.argmax(axis=1), differs.shape[1])


def get_positions(records: np.ndarray) -> Columns:
    """Decode the ``doc_id``, ``text_hash`` and ``start`` of each record."""
    positions = records["place"]
    return {
        "doc_id": pa.array(
            positions["doc_id"] ^ _SIGN_BIT, mask=positions["no_id"] != 0
        ),
        "text_hash": positions["text_hash"] ^ _SIGN_BIT,
        "start": positions["start"].astype(np.int64),
    }


def _build_record_dtype(fields: list[tuple]) -> np.dtype:
    padding = -np.dtype(fields).itemsize % 8
    return np.dtype(
        [*fields, ("filling", "u1", (padding,)), ("place", _POSITION_DTYPE)]
    )
