"""Helpers for converting chunks of texts to NumPy arrays of bytes or word ids."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirelens.llm.arrays import sizes_to_offsets


class Words(NamedTuple):
    """Flattened, dictionary-encoded words of several texts. ``numbers`` indexes ``distinct``."""

    numbers: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each text's start and of the end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """Map each byte through a translation table, which must change only ASCII bytes."""
    data, offsets = concat_text_bytes(texts)
    buffers = pa.py_buffer(offsets), pa.py_buffer(data.tobytes().translate(table))
    return pa.LargeStringArray.from_buffers(len(texts), *buffers)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.values), 0)
    encoded = tokens.values.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]
    return Words(encoded.indices.to_numpy(), offsets, encoded.dictionary)
