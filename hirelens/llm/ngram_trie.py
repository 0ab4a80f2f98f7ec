"""An Elias-Fano trie (Pibiri and Venturini, 2017) that stores one shard of an n-gram model.

N-grams are stored in reverse word order, so one traversal finds the longest known context. Each
level has two monotone sequences: ``pointers`` holds the offset of each parent node's first child,
and ``words`` holds the child ids, each added to the last value of the previous context. A child is
therefore found by a successor search for its id relative to its context.

N-gram arrays have a row per level and a column per n-gram. Words are represented by codes: small
non-negative ranks for frequent words, and negative hashes for all others.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

from hirelens.llm.arrays import sizes_to_offsets, factorize_keys
from hirelens.llm.elias_fano import EliasFano, PackedIntegers


def distinct_prefixes(
    ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per level, the sorted distinct paths' parents and ids, and each n-gram's path index."""
    paths = np.zeros(ids.shape[1], np.int64)
    for level_ids in ids:
        bits = int(level_ids.max()).bit_length()
        keys, paths = factorize_keys(paths << bits | level_ids)
        yield keys >> bits, keys & (1 << bits) - 1, paths


@dataclass(frozen=True)
class NgramTrie:
    """A trie and its node values, stored as named arrays of 64-bit words."""

    sections: dict[str, np.ndarray] = field(default_factory=dict)

    def build(self, ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Populate an empty trie, yielding each node's parent and each n-gram's node per level."""
        self.sections["ranks"] = np.array([max(ngrams.max() + 1, 0)])
        hashes = np.sort(ngrams[ngrams < 0])
        self.sections["hashes"] = np.append(hashes[np.diff(hashes, append=0) != 0], 0)
        for level, (parents, ids, nodes) in enumerate(
            distinct_prefixes(self._ids(ngrams))
        ):
            pointers = sizes_to_offsets(np.bincount(parents))
            id_offsets = sizes_to_offsets(ids[pointers[1:] - 1])
            self.sections[f"pointers{level}"] = EliasFano.of(pointers).words
            self.sections[f"words{level}"] = EliasFano.of(
                np.append(0, id_offsets[parents] + ids)
            ).words
            yield parents, nodes

    def walk(self, ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, each distinct path's node (-1 if absent) and each n-gram's path index."""
        nodes = np.zeros(1, np.int64)
        for level, (parents, ids, paths) in enumerate(
            distinct_prefixes(self._ids(ngrams))
        ):
            pointers = EliasFano(self.sections[f"pointers{level}"])
            words = EliasFano(self.sections[f"words{level}"])
            id_offsets = words[pointers[np.maximum(nodes, 0)]]
            stops = pointers[nodes + 1]
            indices, is_equal = words.successor(id_offsets[parents] + ids)
            nodes = np.where(
                is_equal & (ids > 0) & (indices <= stops[parents]), indices - 1, -1
            )
            yield nodes, paths

    def put(self, name: str, level: int, values: np.ndarray) -> None:
        """Store one integer for each node of a level."""
        self.sections[f"{name}{level}"] = PackedIntegers.of(values).words

    def get(self, name: str, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return the integers stored at the given nodes of a level, or 0 for absent nodes."""
        values = PackedIntegers(self.sections[f"{name}{level}"])
        return values[np.maximum(nodes, 0)] * (nodes >= 0)

    def save(self, uri: str) -> None:
        """Atomically write the trie as an uncompressed Arrow file."""
        filesystem, path = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        columns = {
            name: pa.LargeListArray.from_arrays([0, len(words)], words)
            for name, words in self.sections.items()
        }
        batch = pa.record_batch(columns)
        tmp_path = f"{path}.{uuid4().hex}"
        with filesystem.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        filesystem.move(tmp_path, path)

    @classmethod
    def open(cls, uri: str) -> Self:
        """Load a saved trie, memory-mapping it if it is on the local file system."""
        filesystem, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        return cls({name: batch[name].values.to_numpy() for name in batch.schema.names})

    def _ids(self, codes: np.ndarray) -> np.ndarray:
        """Map codes to dense ids from 1, frequent words first, or to 0 if unknown to this shard."""
        n_ranks = int(self.sections["ranks"][0])
        hashes = self.sections["hashes"]
        ids = ((codes >= 0) & (codes < n_ranks)) * (codes.astype(np.int32) + 1)
        is_hash = codes < 0
        query_hashes = codes[is_hash]
        indices = np.searchsorted(hashes, query_hashes)
        ids[is_hash] = np.where(
            hashes[indices] == query_hashes, n_ranks + 1 + indices, 0
        )
        return ids
