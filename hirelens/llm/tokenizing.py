"""Full-text encoding with a tokenizer file from the ``tokenizers`` library.

A few frequent words make up most of a corpus. Texts are therefore split at boundaries where the
tokenizer would split them anyway, and each worker caches the token ids of the distinct segments.
"""

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hirelens.llm.arrays import sizes_to_offsets

MEMORY_BYTES = 48 << 20

_PIECES_PER_CALL = 2048
# The cache grows by appending chunks, since copying it would temporarily double its memory use.
_MAX_PARTS = 512
# Synthetic text that combines each type of split boundary with each character class.
_PROBE_TEXT = (
    "It's a test, e.g. no;  12: x!? Été à\n\n b.\nc \N{COMBINING ACUTE ACCENT}d\xa0 e,5 's (f)\n"
    "- 7\ng... \t \n"
)


def _byte_mask(*byte_groups: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(chain(*byte_groups)))


_WHITESPACE = _byte_mask(b" \n")
_VISIBLE = _byte_mask(range(0x21, 0x7F))
_LETTER = _byte_mask(range(0x41, 0x5B), range(0x61, 0x7B))
_PUNCTUATION = _byte_mask(b".,;:!?")
# Lead bytes of multi-byte UTF-8 sequences that never encode whitespace.
_TWO_BYTE_LEAD = _byte_mask(range(0xC3, 0xE0))
_THREE_BYTE_LEAD = _byte_mask(b"\xe0", range(0xE4, 0xF0))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], "Encoder"]:
    """Read and broadcast the tokenizer file once, and return a getter for the worker's encoder."""
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda: _worker_encoder(definition.value)


@lru_cache(maxsize=1)
def _worker_encoder(definition: str) -> "Encoder":
    return Encoder(definition)


class Encoder:
    """Batch encoder that produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Falls back to whole texts if the tokenizer does not split before whitespace and punctuation.
    """

    def __init__(self, definition: str, memory_bytes: int = MEMORY_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory_bytes = memory_bytes
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._memory = self._tokenized(pa.array([], pa.string()))
        probe_segments, _ = _split_texts(pa.array([_PROBE_TEXT]))
        segment_words = chain.from_iterable(
            map(self._words, probe_segments.to_pylist())
        )
        self._may_cut = list(segment_words) == self._words(_PROBE_TEXT)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, ending each text with ``end_id`` if set."""
        if self._may_cut:
            segments, segment_offsets = _split_texts(texts)
            dict_encoded = segments.dictionary_encode()
            id_lists = self._remembered(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
            offsets = id_lists.offsets.to_numpy()[segment_offsets]
        else:
            id_lists = self._tokenized(texts)["ids"].combine_chunks()
            offsets = id_lists.offsets.to_numpy()
        token_ids = id_lists.flatten().to_numpy().astype(np.int32)
        if end_id is None:
            return token_ids, offsets
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _remembered(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct segments, tokenizing and caching any cache misses.

        A full cache evicts its newer half, since older entries tend to be more frequent.
        """
        if self._memory.nbytes > self._memory_bytes:
            self._memory = self._memory[: len(self._memory) // 2]
        if self._memory["ids"].num_chunks > _MAX_PARTS:
            self._memory = self._memory.combine_chunks()
        matches = pc.index_in(self._memory["text"], value_set=segments)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(segments)), hit_indices)
        new_entries = self._tokenized(segments.take(miss_indices))
        id_chunks = [
            *self._memory["ids"].filter(matches.is_valid()).chunks,
            *new_entries["ids"].chunks,
        ]
        self._memory = pa.concat_tables([self._memory, new_entries])
        take_indices = np.empty(len(segments), np.int32)
        take_indices[np.append(hit_indices, miss_indices)] = np.arange(len(segments))
        return pa.concat_arrays(id_chunks).take(take_indices)

    def _tokenized(self, texts: pa.Array) -> pa.Table:
        id_chunks = [np.empty(0, self._id_type)]
        sizes = []
        for start in range(0, len(texts), _PIECES_PER_CALL):
            batch = texts[start : start + _PIECES_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_chunks.append(
                np.fromiter(
                    chain.from_iterable(e.ids for e in encodings), self._id_type
                )
            )
            sizes += map(len, encodings)
        id_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), np.concatenate(id_chunks)
        )
        return pa.table({"text": texts, "ids": id_lists})

    def _words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the units that are encoded independently."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [w for w, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace starts and between a letter and punctuation, without copying.

    Returns the segments and each text's offset into them.
    """
    texts = texts.cast(pa.large_binary())
    _, text_offsets, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(text_offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]

    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[3:] <= ord("?"))
    prev3, prev2, prev1, current = (data[shift:][candidates] for shift in range(4))
    follows_word = _VISIBLE[prev1] | _TWO_BYTE_LEAD[prev2] | _THREE_BYTE_LEAD[prev3]
    is_boundary[3:][candidates] = (
        _WHITESPACE[current] & follows_word | _PUNCTUATION[current] & _LETTER[prev1]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, np.searchsorted(boundaries, text_offsets)
