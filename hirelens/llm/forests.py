"""Connected components of a graph that is too dense to materialise.

Each task contracts its edges to *stars*, in which every node points to one root. Only the stars
are shuffled. A node with several roots creates edges between them, and this much smaller graph of
roots is contracted recursively until no edges remain.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.folders import ManagedFolder
from hirelens.llm.arrays import splitmix64
from hirelens.llm.tasks import Columns, map_batches
from hirelens.operators.joins import join_lookup
from hirelens.scratch import materialize_to_parquet

STARS_SCHEMA = "node long, root long, rank long"
EDGES_PER_BATCH = 1 << 20


def reduce_to_stars(
    edge_arrays: Iterable[np.ndarray], batch_size: int = EDGES_PER_BATCH
) -> Iterator[Columns]:
    """Contract edge arrays of shape ``(2, n)`` to stars with the same connectivity.

    The stars depend on edge order, so a task must sort its input to be deterministic.
    """
    buffer, n_edges = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        n_edges += edges.shape[1]
        if n_edges >= batch_size:
            yield _contract_edges(np.hstack(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield _contract_edges(np.hstack(buffer))


def merge_stars(
    stars: DataFrame, scratch: ManagedFolder, batch_size: int = EDGES_PER_BATCH
) -> DataFrame:
    """Merge overlapping stars, labelling each ``node`` with its ``component`` representative."""
    # The collected sets are bounded: a node has at most one root per contracted batch of edges.
    roots = stars.groupBy("node").agg(
        F.collect_set("root").alias("roots"),
        F.min_by("root", "rank").alias("component"),
    )
    roots = materialize_to_parquet(roots, scratch)
    edges = roots.select("component", F.explode("roots").alias("root"))
    edges = edges.filter(F.col("component") != F.col("root"))
    labels = roots.select("node", "component")
    n_edges = edges.count()
    if not n_edges:
        return labels

    def contract_partition(batches):
        arrays = (
            np.vstack([column.to_numpy() for column in batch.columns])
            for batch in batches
        )
        return reduce_to_stars(arrays, batch_size)

    edges = edges.repartition(math.ceil(n_edges / batch_size)).sortWithinPartitions(
        edges.columns
    )
    merged = merge_stars(
        map_batches(edges, contract_partition, STARS_SCHEMA), scratch, batch_size
    )
    labels = join_lookup(
        labels, merged.toDF("component", "merged"), ["component"], "left"
    )
    return labels.select("node", F.coalesce("merged", "component").alias("component"))


def _contract_edges(edges: np.ndarray) -> Columns:
    # Pick roots in pseudorandom order so that even a path graph shrinks by a constant fraction.
    ranks, first_indices, inverse = np.unique(
        splitmix64(edges), return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    src, dst = inverse.reshape(2, -1)
    parents = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
    return {"node": nodes, "root": nodes[parents], "rank": ranks[parents]}
