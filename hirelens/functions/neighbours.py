"""Sorted-neighbourhood similarity search within a single partition."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

NEIGHBOURS_SCHEMA = "profile bigint, others array<bigint>, similarities array<double>"


def nearest_in_lists(
    batches: Iterable[pa.RecordBatch], reach: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each entry's ``k`` most similar neighbours within ``reach`` positions in its ``list``.

    Entries must be sorted by ``place``. Neighbours that share none of an entry's ``hashes`` or
    score below its threshold (``bar``) are excluded. An entry near a batch boundary may produce a
    second output row.
    """
    buffer = []
    for batch in batches:
        if sum(map(len, buffer)) > 2 * reach:
            entries = pa.Table.from_batches(buffer)
            yield _top_k_neighbours(entries, reach, k)
            buffer = entries[-reach:].to_batches()
        buffer.append(batch)
    if any(map(len, buffer)):
        yield _top_k_neighbours(pa.Table.from_batches(buffer), reach, k)


def _top_k_neighbours(entries: pa.Table, reach: int, k: int) -> pa.RecordBatch:
    profiles = entries["profile"].to_numpy()
    thresholds = entries["bar"].to_numpy()
    top_scores = np.zeros((k, len(entries)))
    top_ids = np.zeros((k, len(entries)), np.int64)

    def update_top_k(rows: np.ndarray, new_id: np.ndarray, score: np.ndarray) -> None:
        qualifies = score >= np.maximum(thresholds[rows], top_scores[-1][rows])
        rows = rows[qualifies]
        new_id = new_id[qualifies]
        score = score[qualifies]
        for scores, ids in zip(top_scores, top_ids):
            old_score, old_id = scores[rows], ids[rows]
            is_better = (score > old_score) | (score == old_score) & (new_id < old_id)
            scores[rows], score = np.maximum(score, old_score), np.minimum(
                score, old_score
            )
            ids[rows], new_id = np.where(is_better, new_id, old_id), np.where(
                is_better, old_id, new_id
            )

    for left_rows, right_rows, similarities in _iter_candidate_pairs(entries, reach):
        update_top_k(left_rows, profiles[right_rows], similarities)
        update_top_k(right_rows, profiles[left_rows], similarities)
    is_match = top_scores.T > 0
    offsets = np.append(0, is_match.sum(axis=1).cumsum())
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values.T[is_match])
        for values in (top_ids, top_scores)
    )
    result = pa.record_batch(
        [profiles, *list_arrays], ["profile", "others", "similarities"]
    )
    return result.filter(top_scores[0] > 0)


def _iter_candidate_pairs(
    entries: pa.Table, reach: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each gap, yield the row indices and Jaccard similarities of neighbours sharing a hash."""
    list_ids = entries["list"].to_numpy()
    positions = entries["place"].to_numpy()
    hashes = entries["hashes"].combine_chunks()
    sizes = hashes.value_lengths().to_numpy()
    # Keys for the same hash differ by their row gap; keys for different hashes exceed any such gap.
    stride = 2 * len(entries)
    codes = hashes.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    keys = np.sort(codes * stride + np.repeat(np.arange(len(entries)), sizes))
    key_rows = keys % stride
    next_indices = np.arange(len(keys)) + 1
    for gap in range(1, min(reach + 1, len(entries))):
        has_match = keys.take(next_indices, mode="clip") == keys + gap
        next_indices += has_match
        overlap = np.bincount(key_rows[has_match], minlength=len(entries) - gap)
        are_neighbours = (list_ids[:-gap] == list_ids[gap:]) & (
            positions[:-gap] + gap == positions[gap:]
        )
        rows = np.flatnonzero(are_neighbours & (overlap > 0))
        yield rows, rows + gap, overlap[rows] / (
            sizes[rows] + sizes[rows + gap] - overlap[rows]
        )
