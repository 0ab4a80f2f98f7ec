"""Recommend adverts with similar skills using approximate nearest neighbour search.

Adverts with the same search (position and country) and skills share a *profile*. A profile's
*signature* is a random permutation of its skills. Two signatures share their first element with a
probability equal to their Jaccard similarity, so sorting by signature clusters similar profiles
(Bawa, Condie and Ganesan, 2005). Each profile is added to one sorted list per skill and to a few
search-wide lists, and its exact similarity is computed against its neighbours in each list.

The recall of a single pass drops as a search grows. A sample of adverts from each search, the
*probes*, is therefore compared with all of its profiles to obtain ground truth. Searches whose probes
miss the quality targets get additional passes, each with new permutations and twice the reach.
"""

from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions import neighbours
from hirelens.functions.skill_lists import skill_set
from hirelens.operators.dedup import deduplicate_adverts
from hirelens.operators.joins import join_to_groups, join_lookup
from hirelens.operators.ordering import SLICE, with_row_numbers
from hirelens.operators.ranking import top_k
from hirelens.schemas import SEARCH_FIELDS, SKILL_FIELDS
from hirelens.scratch import checkpointed

# Pickle the module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(neighbours)

NUM_SORTED_LISTS = 4
# Minimum total similarity per search, as a fraction of the exact top-k total.
MIN_QUALITY = 0.95
# Minimum fraction of a search's recommendations that are in the exact top k, including ties.
MIN_RECALL = 0.9
# Number of adverts sampled as probes per search, chosen by lowest id hash.
PROBE_SAMPLE_SIZE = 200
# Probes must exceed the thresholds by this many standard errors, unless they cover the whole search.
STANDARD_ERRORS = 3

_PROFILE_KEYS = [*SEARCH_FIELDS, "skills"]
# At partition boundaries, the sorted lists are processed in overlapping chunks of this size.
_CHUNK_SIZE = 1000


def find_similar_adverts(postings: DataFrame, k: int = 5, reach: int = 5) -> DataFrame:
    """Return each advert's top ``k`` matches in its position and country by Jaccard ``similarity``.

    An advert gets ``k`` recommendations if at least that many others share a skill with it. The first
    pass compares ``reach`` neighbours on each side in each list. The reach for a search then grows,
    with no upper bound, until its probes meet both ``MIN_QUALITY`` and ``MIN_RECALL``.
    """
    adverts = checkpointed(
        deduplicate_adverts(postings, *SEARCH_FIELDS)
        .select("id", *SEARCH_FIELDS, skill_set(*SKILL_FIELDS).alias("skills"))
        .filter(F.size("skills") > 0)
    )
    # Keep k + 1 ids, because an advert is the nearest neighbour of its own profile.
    profiles = checkpointed(build_skill_profiles(adverts, k + 1))
    nearest = _find_nearest_profiles(adverts, profiles, k, max(reach, k))
    candidates = _find_nearest_adverts(profiles, nearest, profiles, k)
    candidates = candidates.join(profiles.drop("ids"), "profile")
    top_matches = F.slice(
        F.filter("nearest", lambda other: other["similar_id"] != F.col("id")), 1, k
    )
    return (
        join_to_groups(adverts, candidates, _PROFILE_KEYS, "adverts")
        .select("id", F.posexplode(top_matches).alias("place", "entry"))
        .select(
            "id",
            "entry.similar_id",
            (F.col("place") + 1).alias("rank"),
            "entry.similarity",
        )
    )


def build_skill_profiles(adverts: DataFrame, max_ids: int) -> DataFrame:
    """Return each ``profile``, keyed by its lowest id, with its first ``ids`` and ``adverts`` count."""
    first_ids = (
        top_k(adverts, _PROFILE_KEYS, ["id"], max_ids)
        .groupBy(*_PROFILE_KEYS)
        .agg(F.min("id").alias("profile"), F.collect_list("id").alias("ids"))
    )
    return first_ids.join(
        adverts.groupBy(*_PROFILE_KEYS).agg(F.count("*").alias("adverts")),
        _PROFILE_KEYS,
    )


def score_neighbours(
    profiles: DataFrame, reach: int, seed: int = 0, k: int = 5
) -> DataFrame:
    """Return the top ``k`` sorted-list neighbours (``other``) per ``profile`` by ``similarity``.

    Pairs with zero similarity, or below the profile's optional ``bar`` threshold, are dropped. Pairs
    are scored and ranked within partitions, so a larger reach does not shuffle more of them.
    """
    entries = with_row_numbers(_build_sorted_entries(profiles, seed), [], "place")
    score_batches = partial(neighbours.nearest_in_lists, reach=reach, k=k)
    scored = entries.union(_get_boundary_entries(entries, reach)).mapInArrow(
        score_batches, neighbours.NEIGHBOURS_SCHEMA
    )

    def to_sortable_pair(other: Column, similarity: Column) -> Column:
        return F.struct(
            -similarity, other.alias("other"), similarity.alias("similarity")
        )

    def is_first_occurrence(pair: Column, index: Column) -> Column:
        return ~pair["other"].eqNullSafe(F.get("pairs", index - 1)["other"])

    collected = (F.flatten(F.collect_list(name)) for name in ("others", "similarities"))
    # A profile's lists are spread across tasks, so map-side aggregation would save little.
    return (
        scored.repartition("profile")
        .groupBy("profile")
        .agg(F.sort_array(F.zip_with(*collected, to_sortable_pair)).alias("pairs"))
        .select(
            "profile", F.inline(F.slice(F.filter("pairs", is_first_occurrence), 1, k))
        )
        .select("profile", "other", "similarity")
    )


def _get_boundary_entries(entries: DataFrame, reach: int) -> DataFrame:
    """Co-locate entries near partition boundaries with their neighbours from other partitions."""
    row_number = F.col("place")
    chunk_size = max(_CHUNK_SIZE, reach)
    with_partition_id = entries.withColumn(SLICE, F.spark_partition_id())
    bounds = with_partition_id.groupBy(SLICE).agg(
        F.min(row_number).alias("first"), F.max(row_number).alias("last")
    )
    # Chunks overlap: the first entries of a chunk are also the last entries of the previous one.
    chunk_ids = F.sequence(
        F.floor((row_number - reach) / chunk_size), F.floor(row_number / chunk_size)
    )
    return (
        with_partition_id.join(F.broadcast(bounds), SLICE)
        .filter(
            F.least(row_number - F.col("first"), F.col("last") - row_number) < reach
        )
        .withColumn("stretch", F.explode(chunk_ids))
        .repartition("stretch")
        .sortWithinPartitions("stretch", row_number)
        .select(entries.columns)
    )


def _find_nearest_profiles(
    adverts: DataFrame, profiles: DataFrame, k: int, reach: int
) -> DataFrame:
    """Find each profile's top ``k`` neighbours, iterating until its search meets the quality targets.

    The loop terminates because results are exact once the reach spans the whole search.
    """
    nearest = checkpointed(score_neighbours(profiles, reach, k=k))
    probes = checkpointed(_sample_probes(adverts, profiles))
    ground_truth = _get_probe_similarities(
        probes, _find_exact_neighbours(probes, nearest, profiles, k), profiles, k
    )
    probes = checkpointed(
        probes.drop("hashes").join(ground_truth.toDF("profile", "best"), "profile")
    )
    for seed in count(1):
        probe_results = probes.join(
            _get_probe_similarities(probes, nearest, profiles, k), "profile"
        )
        low_quality_searches = checkpointed(_find_low_quality_searches(probe_results))
        if low_quality_searches.isEmpty():
            return nearest
        profiles = join_lookup(profiles, low_quality_searches, SEARCH_FIELDS, "semi")
        probes = probes.join(low_quality_searches, list(SEARCH_FIELDS), "semi")
        with_thresholds = profiles.join(
            _compute_similarity_thresholds(nearest, k), "profile", "left"
        )
        new_pairs = score_neighbours(with_thresholds, reach * 2**seed, seed, k)
        nearest = checkpointed(
            _top_k_pairs(nearest.union(new_pairs).repartition("profile").distinct(), k)
        )


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(pairs, ["profile"], [F.desc("similarity"), "other"], k).drop("rank")


def _compute_similarity_thresholds(nearest: DataFrame, k: int) -> DataFrame:
    """Return the ``k``-th best similarity per ``profile`` as ``bar``, or null with fewer neighbours."""
    threshold = F.when(F.count("*") == k, F.min("similarity"))
    return nearest.groupBy("profile").agg(threshold.alias("bar"))


def _find_nearest_adverts(
    query_profiles: DataFrame, nearest: DataFrame, profiles: DataFrame, k: int
) -> DataFrame:
    """Return the ``k + 1`` ``nearest`` adverts for each query ``profile``, including its own."""
    self_pairs = query_profiles.select(
        "profile", F.col("profile").alias("other"), F.lit(1.0)
    )
    ids = profiles.select(
        F.col("profile").alias("other"), F.explode("ids").alias("similar_id")
    )
    entry = F.struct(-F.col("similarity"), "similar_id", "similarity")
    return (
        join_lookup(nearest.union(self_pairs), ids, ["other"])
        .groupBy("profile")
        .agg(F.slice(F.sort_array(F.collect_list(entry)), 1, k + 1).alias("nearest"))
    )


def _sample_probes(adverts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each sampled ``profile`` with its ``probes`` count and ``search_size`` in adverts."""
    sampled = top_k(adverts, SEARCH_FIELDS, [F.xxhash64("id"), "id"], PROBE_SAMPLE_SIZE)
    search_sizes = profiles.groupBy(*SEARCH_FIELDS).agg(
        F.sum("adverts").alias("search_size")
    )
    return (
        sampled.groupBy(*_PROFILE_KEYS)
        .agg(F.count("*").alias("probes"))
        .join(profiles, _PROFILE_KEYS)
        .join(search_sizes, list(SEARCH_FIELDS))
        .select(
            *SEARCH_FIELDS,
            "search_size",
            "profile",
            "probes",
            _skill_hashes().alias("hashes")
        )
    )


def _find_exact_neighbours(
    probes: DataFrame, nearest: DataFrame, profiles: DataFrame, k: int
) -> DataFrame:
    """Find the exact top ``k`` neighbours of each probe ``profile`` within its search."""
    known_pairs = nearest.join(probes, "profile", "semi")
    # Only pairs that score above the k-th known neighbour need to be ranked.
    probes_by_search = (
        probes.join(_compute_similarity_thresholds(known_pairs, k), "profile", "left")
        .fillna(0.0, "bar")
        .groupBy(*SEARCH_FIELDS, "search_size")
        .agg(F.collect_list(F.struct("profile", "hashes", "bar")).alias("probed"))
    )
    # Each row is compared with every probe in its search, so use all cores even for a small table.
    parallelism = profiles.sparkSession.sparkContext.defaultParallelism
    candidates = profiles.select(
        *SEARCH_FIELDS, F.col("profile").alias("other"), _skill_hashes().alias("theirs")
    ).repartition(max(parallelism, profiles.rdd.getNumPartitions()), "other")
    overlap = F.size(F.array_intersect("hashes", "theirs"))
    total_size = F.size("hashes") + F.size("theirs")
    threshold = F.col("bar")
    better_pairs = (
        join_to_groups(candidates, probes_by_search, list(SEARCH_FIELDS), "search_size")
        .select("other", "theirs", F.inline("probed"))
        .filter(
            (F.col("profile") != F.col("other"))
            & (overlap * (1 + threshold) > total_size * threshold)
        )
        .select(
            "profile", "other", (overlap / (total_size - overlap)).alias("similarity")
        )
    )
    return _top_k_pairs(known_pairs.union(_top_k_pairs(better_pairs, k)).distinct(), k)


def _get_probe_similarities(
    probes: DataFrame, nearest: DataFrame, profiles: DataFrame, k: int
) -> DataFrame:
    """Return the similarities ``found`` for one advert per probe ``profile``, in descending order."""
    adverts = _find_nearest_adverts(
        probes, nearest.join(probes, "profile", "semi"), profiles, k
    )
    # Skip the first entry, because an advert is not recommended for itself.
    return adverts.select("profile", F.slice("nearest.similarity", 2, k).alias("found"))


def _find_low_quality_searches(probes: DataFrame) -> DataFrame:
    """Return searches that miss the quality or recall target, comparing ``found`` with ``best``."""
    n = F.sum("probes")

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("probes") * value) / n

    def is_below_target(actual: Column, optimal: Column, min_ratio: float) -> Column:
        gap = optimal - actual
        variance = F.greatest(
            weighted_mean(gap**2) - weighted_mean(gap) ** 2, F.lit(0.0)
        )
        std_error = F.sqrt(variance / n * (1 - n / F.max("search_size")))
        return weighted_mean(gap) + STANDARD_ERRORS * std_error > (
            1 - min_ratio
        ) * weighted_mean(optimal)

    sums = (
        F.aggregate(name, F.lit(0.0), lambda acc, x: acc + x)
        for name in ("found", "best")
    )
    hits = F.size(
        F.filter("found", lambda similarity: similarity >= F.array_min("best"))
    )
    is_low_quality = is_below_target(*sums, MIN_QUALITY) | is_below_target(
        hits, F.size("best"), MIN_RECALL
    )
    searches = probes.groupBy(*SEARCH_FIELDS).agg(is_low_quality.alias("is_wanting"))
    return searches.filter("is_wanting").drop("is_wanting")


def _skill_hashes() -> Column:
    return F.transform("skills", lambda skill: F.xxhash64(skill))


def _build_sorted_entries(profiles: DataFrame, seed: int) -> DataFrame:
    """Return one row per profile and ``list``, sorted by list and then by per-list signature."""

    def permutation_hash(skill: Column) -> Column:
        return F.hash("list", skill)

    list_keys = F.concat(
        "hashes", F.lit(list(range(NUM_SORTED_LISTS))).cast("array<bigint>")
    )
    list_id = F.xxhash64(*SEARCH_FIELDS, "name").bitwiseXOR(seed)
    threshold = F.zeroifnull("bar") if "bar" in profiles.columns else F.lit(0.0)
    # Signatures do not compress, so recompute them after the shuffle.
    signature = F.sort_array(F.transform("hashes", permutation_hash))
    return (
        profiles.withColumn("hashes", _skill_hashes())
        .withColumn("name", F.explode(list_keys))
        .select(
            list_id.alias("list"),
            F.col("profile").cast("long"),
            threshold.alias("bar"),
            "hashes",
        )
        .repartitionByRange("list", signature, "profile")
        .withColumn("signature", signature)
        .sortWithinPartitions("list", "signature", "profile")
        .drop("signature")
    )
