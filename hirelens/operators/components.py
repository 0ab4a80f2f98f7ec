"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.scratch import checkpointed, create_scratch_dir, materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with a representative of its ``component``.

    Each iteration assigns every node to the lowest-hash node among itself and its neighbours. This
    shrinks each remaining component by a constant factor on average, so even a long chain needs only
    a logarithmic number of iterations, and converged components need no further work. Neighbours are
    aggregated rather than collected into lists, so there is no limit on node degree.
    """
    # Checkpoints propagate join size estimates, which multiply across iterations until planning
    # takes longer than execution. Writing to Parquet resets the estimate to the actual size.
    with create_scratch_dir(edges.sparkSession, "components") as scratch_dir:
        edges = materialize_to_parquet(edges.select("a", "b"), scratch_dir)
        leader_maps = []
        while not leader_maps or not edges.isEmpty():
            leader_maps.append(
                materialize_to_parquet(
                    _choose_leaders(edges, seed=len(leader_maps)), scratch_dir
                )
            )
            edges = materialize_to_parquet(
                _contract_edges(edges, leader_maps[-1]), scratch_dir
            )

        labels = leader_maps.pop()
        for leaders in reversed(leader_maps):
            merged = leaders.join(
                labels.toDF("component", "merged_into"), "component", "left"
            )
            final_component = F.coalesce("merged_into", "component").alias("component")
            labels = materialize_to_parquet(
                merged.select("node", final_component), scratch_dir
            )
        return checkpointed(labels)


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*hashed_endpoints).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = edges.join(leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
    return (
        edges.filter(F.col("leader_a") != F.col("leader_b"))
        .select(
            F.least("leader_a", "leader_b").alias("a"),
            F.greatest("leader_a", "leader_b").alias("b"),
        )
        .distinct()
    )
