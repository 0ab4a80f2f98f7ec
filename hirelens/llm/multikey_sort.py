"""Multikey quicksort (Bentley and Sedgewick, 1997) for fixed-length strings.

Every eight bytes are compared as one character, and all partitions at the same recursion level are
split together, so every step is vectorised.
"""

import numpy as np

from hirelens.llm.arrays import sizes_to_offsets, concat_ranges


def multikey_order(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``strings`` bytewise. The item size must be a multiple of 8."""
    width = strings.itemsize // 8
    characters = strings.view(">u8").reshape(len(strings), width)
    order = np.arange(len(strings))
    # Each string's character at its partition's current depth.
    current = characters[:, 0].astype(np.uint64)
    starts, sizes, depths = np.array([[0], [len(strings)], [0]])
    rng = np.random.default_rng(0)
    while (is_unsorted := (sizes > 1) & (depths < width)).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        indices = order[concat_ranges(starts, sizes)]
        offsets = sizes_to_offsets(sizes)[:-1]
        keys = current[indices]
        a, b, c = keys[offsets + rng.integers(sizes, size=(3, len(sizes)))]
        pivots = np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)).repeat(
            sizes
        )

        partitions = []
        for mask, depth_step in (
            (keys < pivots, 0),
            (keys == pivots, 1),
            (keys > pivots, 0),
        ):
            counts = np.add.reduceat(mask, offsets, dtype=np.int64)
            selected = indices.compress(mask)
            order[concat_ranges(starts, counts)] = selected
            if depth_step:
                current[selected] = characters[
                    selected, np.minimum(depths + 1, width - 1).repeat(counts)
                ]
            partitions.append((starts, counts, depths + depth_step))
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*partitions))
    return order
