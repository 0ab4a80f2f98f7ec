"""TF-IDF vectors with one dimension per term.

A term that occurs n times has weight (1 + ln n) times its smoothed inverse document frequency over
the whole corpus. Only terms in the indexed texts can contribute to a dot product, so only their
frequencies are stored. Out-of-vocabulary terms contribute to a vector's norm with a document
frequency of 1.

A few toxic terms barely change the direction of a long text's vector, so its nearest neighbour
could be any text in the same language. The weights of discriminative (``telling``) terms are
therefore boosted by a factor of ``EMPHASIS``. No term has zero weight.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.arrays import sizes_to_offsets, concat_ranges
from hirelens.llm.block_max import SparseRows
from hirelens.llm.tasks import map_batches, text_chunks, sanitize_text
from hirelens.llm.toxic_terms import SHORTEST_STEM, get_stems, words_of

EMPHASIS = 8

# Tokenization creates Python strings, which use about ten times the memory of the raw text.
READ_BYTES = 1 << 20


class Terms(NamedTuple):
    """Flattened term ids (``numbers``) of several texts, with the start offset of each text."""

    numbers: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TermSpace:
    """A TF-IDF vocabulary (``terms``), with the boosted (``telling``) terms first.

    ``weights`` has one entry per term, plus a final entry for out-of-vocabulary terms.
    """

    telling: list[str]
    terms: pa.Array
    weights: np.ndarray | None = None

    @classmethod
    def fit(
        cls, docs: DataFrame, indexed_texts: Iterable[str], boosted_terms: list[str]
    ) -> Self:
        """Build the vocabulary for ``indexed_texts`` and fit IDF weights on all of ``docs``."""
        space = cls(boosted_terms, pa.array(boosted_terms, pa.string()))
        words = pa.array(
            sorted({word for text in indexed_texts for word in words_of(text)}),
            pa.string(),
        )
        terms = pa.concat_arrays([space.terms, space._stemmed(words)])
        space = replace(space, terms=terms.unique())
        counts = space._document_counts(docs)
        weights = 1 + np.log((counts[-1] + 1) / (np.append(counts[:-1], 1) + 1))
        weights[: len(boosted_terms)] *= EMPHASIS
        return replace(space, weights=weights)

    def read(self, texts: Iterable[str]) -> Terms:
        """Encode texts as term ids. Out-of-vocabulary terms get ids after all known terms."""
        tokenized = list(map(words_of, texts))
        words = pa.array(
            list(chain.from_iterable(tokenized)), pa.string()
        ).dictionary_encode()
        terms = self._stemmed(words.dictionary).dictionary_encode()
        term_ids = len(self.terms) + np.arange(len(terms.dictionary))
        positions = pc.index_in(self.terms, terms.dictionary).fill_null(-1).to_numpy()
        term_ids[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        offsets = sizes_to_offsets([len(tokens) for tokens in tokenized])
        return Terms(
            term_ids[terms.indices.to_numpy()][words.indices.to_numpy()], offsets
        )

    def vectors(
        self, terms: Terms, starts: np.ndarray, sizes: np.ndarray
    ) -> SparseRows:
        """Build an L2-normalized vector per token range, then drop out-of-vocabulary entries."""
        rows, term_ids, counts = _count_terms(
            terms.numbers[concat_ranges(starts, sizes)], sizes
        )
        weights = (1 + np.log(counts)) * self.weights.take(term_ids, mode="clip")
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
        in_vocab = term_ids < len(self.terms)
        return SparseRows(
            len(starts), rows[in_vocab], term_ids[in_vocab], weights[in_vocab]
        )

    def _stemmed(self, words: pa.Array) -> pa.Array:
        """Replace each word that is not itself boosted with its longest boosted stem, if any."""
        boosted_terms = set(self.telling)
        prefixes = pa.array(
            {term[:SHORTEST_STEM] for term in boosted_terms if "-" in term}, pa.string()
        )
        is_candidate = pc.is_in(
            pc.utf8_slice_codeunits(words, 0, SHORTEST_STEM), prefixes
        )
        terms = [
            next(filter(boosted_terms.__contains__, [word, *get_stems(word)]), word)
            for word in words.filter(is_candidate).to_pylist()
        ]
        return pc.replace_with_mask(words, is_candidate, pa.array(terms, pa.string()))

    def _document_counts(self, docs: DataFrame) -> np.ndarray:
        """Return each vocabulary term's document frequency, then the total document count."""
        broadcast = docs.sparkSession.sparkContext.broadcast(self)
        vocab_size = len(self.terms)

        def count_documents(batches):
            n = np.zeros(vocab_size + 1, np.int64)
            for chunk in text_chunks(batches, READ_BYTES):
                terms = broadcast.value.read(chunk["text"].to_pylist())
                _, term_ids, _ = _count_terms(terms.numbers, np.diff(terms.offsets))
                n += np.append(
                    np.bincount(term_ids, minlength=vocab_size)[:vocab_size], len(chunk)
                )
            yield {"term": np.flatnonzero(n), "n": n[n > 0]}

        partial_counts = map_batches(
            docs.select(sanitize_text()), count_documents, "term int, n long"
        )
        totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(vocab_size + 1)
        counts[totals["term"].to_numpy()] = totals["n"].to_numpy()
        return counts


def _count_terms(
    term_ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count term frequencies in consecutive token ranges, as ``(rows, term_ids, counts)``."""
    rows = np.arange(len(sizes)).repeat(sizes)
    keys, counts = np.unique(rows << 32 | term_ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts
