"""Document fingerprints that ignore paragraph order and can be updated without the full text.

Each paragraph (a non-empty line) is hashed to a wide vector, and a document's fingerprint is the
sum of these vectors modulo 2**32 (Bellare and Micciancio, 1997). Inserting a paragraph adds its
vector and deleting one subtracts it, so the cost of an update is proportional to the edited text.

The first lanes hold a uniform hash and determine equality: different multisets of paragraphs
collide with negligible probability, since no text can contain 2**32 copies of a paragraph. The
other lanes are a count sketch (Charikar, Chen and Farach-Colton, 2002) of the paragraph's 16-byte
shingles, most of which are unaffected by an edit. :func:`fingerprint_similarity` uses the summed
sketches to estimate how much text two documents share.
"""

from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from hirelens.llm.arrays import sizes_to_offsets, splitmix64
from hirelens.llm.tasks import (
    arrow_call,
    as_bytes,
    chunk_by_chunk,
    map_text,
    sanitize_text,
)

UNIFORM_LANES = 32
SIGNED_LANES = 128

_LANE_DTYPE = np.dtype("<i4")
_TOTAL_LANES = UNIFORM_LANES + SIGNED_LANES
_UNIFORM_BYTES = UNIFORM_LANES * _LANE_DTYPE.itemsize
_EMPTY_FINGERPRINT = bytes(_TOTAL_LANES * _LANE_DTYPE.itemsize)
# Each shingle (a run of 16 bytes) is read as two 64-bit integers.
_HALF_RUN, _RUN = 8, 16
_PARAGRAPHS_PER_BATCH = 8192
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the :func:`fingerprint` of its full text.

    Duplicate rows and null ids are kept, and other columns are ignored. Empty input yields no rows.
    """
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def fingerprint(text: Column | str) -> Column:
    """Compute the binary fingerprint of a full text. Null or empty text yields all zeros."""
    return map_text(_compute_fingerprints, "binary", text)


def update_fingerprint(
    previous: Column | str, deleted: Column | str, inserted: Column | str
) -> Column:
    """Update a fingerprint by removing the ``deleted`` paragraphs and adding the ``inserted`` ones.

    Null is treated as an empty document or as no paragraphs. Updates can be applied in any order.
    """

    def update(old: pa.Array, *text_arrays: pa.Array) -> pa.Array:
        removed, added = (
            _decode_lanes(chunk_by_chunk(_compute_fingerprints, texts))
            for texts in text_arrays
        )
        return _encode_lanes(_decode_lanes(old) - removed + added)

    return arrow_call(
        update, "binary", previous, sanitize_text(deleted), sanitize_text(inserted)
    )


def fingerprint_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Estimate the cosine similarity, from 0 to 1, of two documents' 16-byte shingle counts.

    Equal fingerprints score 1, and an empty or null one scores 0 against any non-empty one.
    A paragraph shorter than a shingle matches fully or not at all. The standard error is at most
    0.09.
    """

    def cosine_similarity(*fingerprints: pa.Array) -> pa.Array:
        left, right = map(_decode_lanes, fingerprints)
        a, b = (lanes[:, UNIFORM_LANES:].astype(np.float64) for lanes in (left, right))
        cosine = np.vecdot(a, b) / np.sqrt(np.vecdot(a, a) * np.vecdot(b, b)).clip(
            min=1
        )
        return pa.array(np.where((left == right).all(axis=1), 1.0, cosine.clip(0, 1)))

    return arrow_call(cosine_similarity, "double", left_col, right_col)


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    paragraphs_by_text = [
        list(filter(None, text.splitlines())) for text in as_bytes(texts)
    ]
    paragraphs = [paragraph for group in paragraphs_by_text for paragraph in group]
    text_ids = np.repeat(
        np.arange(len(texts)), [len(group) for group in paragraphs_by_text]
    )
    sums = np.zeros((len(texts), _TOTAL_LANES), _LANE_DTYPE)
    for start in range(0, len(paragraphs), _PARAGRAPHS_PER_BATCH):
        batch = slice(start, start + _PARAGRAPHS_PER_BATCH)
        rows, offsets = np.unique(text_ids[batch], return_index=True)
        sums[rows] += np.add.reduceat(
            _paragraph_vectors(paragraphs[batch]), offsets, dtype=_LANE_DTYPE
        )
    return _encode_lanes(sums)


def _paragraph_vectors(paragraphs: list[bytes]) -> np.ndarray:
    digests = b"".join(
        shake_128(paragraph).digest(_UNIFORM_BYTES) for paragraph in paragraphs
    )
    uniform = np.frombuffer(digests, _LANE_DTYPE).reshape(-1, UNIFORM_LANES)
    return np.hstack([uniform, _count_sketches(paragraphs)])


def _count_sketches(paragraphs: list[bytes]) -> np.ndarray:
    """Build a count sketch per paragraph: each shingle adds 1 or -1 to the lane it hashes to."""
    lines = b"".join(paragraph.ljust(_RUN, b"\r") + b"\n" for paragraph in paragraphs)
    sums = np.zeros(len(paragraphs) * SIGNED_LANES, _LANE_DTYPE)
    line_offset = 0
    for start in range(0, len(lines) - _RUN, _SHINGLES_PER_BATCH):
        chunk = lines[start : start + _SHINGLES_PER_BATCH + _RUN - 1]
        line_ids = line_offset + sizes_to_offsets(
            np.frombuffer(chunk, np.uint8) == ord("\n")
        )
        line_offset += chunk.count(b"\n", 0, _SHINGLES_PER_BATCH)
        same_line = line_ids[:-_RUN] == line_ids[_RUN:]
        halves = np.ndarray(
            len(chunk) - _HALF_RUN + 1, "<i8", chunk, strides=(1,)
        ).copy()
        hashes = splitmix64(splitmix64(halves[:-_HALF_RUN]) ^ halves[_HALF_RUN:])[
            same_line
        ]
        indices = line_ids[:-_RUN][same_line] * SIGNED_LANES + hashes % SIGNED_LANES
        np.add.at(sums, indices, np.where(hashes < 0, -1, 1).astype(_LANE_DTYPE))
    return sums.reshape(-1, SIGNED_LANES)


def _decode_lanes(fingerprints: pa.Array) -> np.ndarray:
    buffer = b"".join(value or _EMPTY_FINGERPRINT for value in fingerprints.to_pylist())
    return np.frombuffer(buffer, _LANE_DTYPE).reshape(len(fingerprints), _TOTAL_LANES)


def _encode_lanes(lanes: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in lanes], pa.binary())
