"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from typing import NamedTuple

import numpy as np

from hirelens.llm.arrays import sizes_to_offsets, concat_ranges, slice_by_size

_CELLS_PER_BATCH = 1 << 17
# Allow for floating-point error: a score and its upper bound are summed in different orders.
_ROUNDING_FACTOR = 1 - 1e-9


class SparseRows(NamedTuple):
    """The positive entries of a matrix with ``size`` rows, in COO format sorted by row."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class BlockMaxIndex:
    """An inverted index that stores each posting list's maximum weight per block of vectors.

    A *run* is the part of a term's posting list within one block. The runs' maximum weights give
    an upper bound on every score in a block. A search scores the block with the highest bound
    first, then skips blocks whose bounds are below the k-th score found there. Bounds are tightest
    when blocks contain similar vectors.
    """

    def __init__(self, vectors: SparseRows, n_terms: int, blocks: np.ndarray):
        order = np.lexsort((blocks[vectors.rows], vectors.columns))
        self._size = vectors.size
        self._n_blocks = int(blocks.max(initial=0)) + 1
        self._owners = vectors.rows[order]
        self._weights = vectors.values[order]
        terms = vectors.columns[order]
        blocks = blocks[self._owners]
        starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._list_sizes = np.bincount(terms, minlength=n_terms)
        self._first_runs = sizes_to_offsets(
            np.bincount(terms[starts], minlength=n_terms)
        )
        self._run_starts = starts
        self._run_sizes = np.diff(starts, append=len(terms))
        self._run_blocks = blocks[starts]
        self._run_tops = np.maximum.reduceat(self._weights, starts)

    def nearest(self, queries: SparseRows, k: int) -> SparseRows:
        """Return each query's top ``k`` positive dot products in descending order.

        Ties go to the lowest vector index.
        """
        offsets = np.searchsorted(queries.rows, np.arange(queries.size + 1))
        n_postings = np.diff(
            sizes_to_offsets(self._list_sizes[queries.columns])[offsets]
        )
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for batch in slice_by_size(n_postings + self._size, _CELLS_PER_BATCH):
            entries = slice(offsets[batch.start], offsets[batch.stop])
            rows, terms, weights = (array[entries] for array in queries[1:])
            batch_queries = SparseRows(
                batch.stop - batch.start, rows - batch.start, terms, weights
            )
            rows, vector_ids, scores = _top_k_entries(self._scores(batch_queries, k), k)
            results.append((rows + batch.start, vector_ids, scores))
        return SparseRows(queries.size, *map(np.concatenate, zip(*results)))

    def _scores(self, queries: SparseRows, k: int) -> np.ndarray:
        """Compute dot products with all vectors, leaving 0 in blocks that cannot make the top k."""
        first_runs = self._first_runs[queries.columns]
        n_runs = self._first_runs[queries.columns + 1] - first_runs
        runs = concat_ranges(first_runs, n_runs)
        query_ids = queries.rows.repeat(n_runs)
        weights = queries.values.repeat(n_runs)
        pairs = query_ids * self._n_blocks + self._run_blocks[runs]
        bounds = np.bincount(
            pairs, self._run_tops[runs] * weights, queries.size * self._n_blocks
        )
        bounds = bounds.reshape(queries.size, -1)
        width = max(self._size, k)

        def score_blocks(block_mask: np.ndarray) -> np.ndarray:
            selected = np.flatnonzero(block_mask.ravel()[pairs])
            sizes = self._run_sizes[runs[selected]]
            postings = concat_ranges(self._run_starts[runs[selected]], sizes)
            cells = (query_ids[selected] * width).repeat(sizes) + self._owners.take(
                postings
            )
            products = weights[selected].repeat(sizes) * self._weights.take(postings)
            return np.bincount(cells, products, queries.size * width).reshape(
                queries.size, width
            )

        is_best = np.arange(self._n_blocks) == bounds.argmax(axis=1, keepdims=True)
        scores = score_blocks(is_best)
        return scores + score_blocks(
            ~is_best & (bounds >= _ROUNDING_FACTOR * _kth_largest(scores, k))
        )


def _kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    return np.partition(scores, -k, axis=1)[:, -k, None]


def _top_k_entries(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, columns = np.nonzero((scores >= _kth_largest(scores, k)) & (scores > 0))
    order = np.lexsort((-scores[rows, columns], rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_k], columns[top_k], scores[rows[top_k], columns[top_k]]
