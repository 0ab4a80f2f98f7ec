"""Tests for similar-advert suggestions against a brute-force pairwise baseline."""

import random
from collections import defaultdict

import numpy as np

from hirelens.operators.similarity import (
    score_neighbours,
    find_similar_adverts,
    build_skill_profiles,
)
from hirelens.queries.shared_sql import POSTINGS, TEXT_COLUMNS
from hirelens.sources.inputs import Inputs
from tests.comparing import collect_sorted_tuples, measure_shuffle_bytes, run_sql
from tests.tables import make_stored_posting


def compute_pairwise_jaccard(data_dir: str) -> dict[int, dict[int, float]]:
    skills_by_search = defaultdict(dict)
    adverts_sql = f"SELECT * FROM {POSTINGS} QUALIFY id = min(id) OVER (PARTITION BY {TEXT_COLUMNS})"
    for row in run_sql(adverts_sql, data_dir):
        skills = {*(row["technical_skills"] or []), *(row["soft_skills"] or [])}
        skills_by_search[row["position"], row["country"]][row["id"]] = skills
    return {
        advert_id: {
            b: len(x & y) / len(x | y)
            for b, y in skills_by_id.items()
            if b != advert_id and x & y
        }
        for skills_by_id in skills_by_search.values()
        for advert_id, x in skills_by_id.items()
    }


def get_top_five(similarities: dict[int, dict[int, float]]) -> list[tuple]:
    return sorted(
        (advert_id, neighbour_id, rank, scores[neighbour_id])
        for advert_id, scores in similarities.items()
        for rank, neighbour_id in enumerate(
            sorted(scores, key=lambda b: (-scores[b], b))[:5], 1
        )
    )


def sort_by_rank(suggestions: list[tuple]) -> list[tuple]:
    return sorted(suggestions, key=lambda row: row[2])


def assert_min_recall(
    suggestions: list[tuple], cutoff_scores: dict[int, float]
) -> None:
    """Assert recall@5 is at least 90% for advert IDs divisible by 50, counting ties as hits."""
    hits = [
        score >= cutoff_scores[advert_id]
        for advert_id, _, _, score in suggestions
        if advert_id % 50 == 0
    ]
    assert sum(hits) >= 0.9 * len(hits)


def assert_suggestion_quality(inputs: Inputs) -> None:
    exact_scores = compute_pairwise_jaccard(inputs.folder)
    actual = collect_sorted_tuples(find_similar_adverts(inputs.postings()))
    suggestion_scores = defaultdict(dict)
    for advert_id, neighbour_id, _, _ in actual:
        suggestion_scores[advert_id][neighbour_id] = exact_scores[advert_id][
            neighbour_id
        ]
    assert actual == get_top_five(suggestion_scores)
    expected = get_top_five(exact_scores)
    assert len(actual) == len(expected)
    assert (
        sum(row[3] for row in actual) >= 0.95 * sum(row[3] for row in expected) - 1e-6
    )
    assert_min_recall(
        actual, {advert_id: score for advert_id, _, _, score in sort_by_rank(expected)}
    )


def generate_adverts(skill_counts: list[int], vocabulary_size: int) -> list[dict]:
    rng = random.Random(5)
    return [
        make_stored_posting(
            advert_id,
            country=rng.choice(["Canada", "Spain"]),
            technical_skills=str(
                [f"s{n}" for n in rng.sample(range(vocabulary_size), skill_count)]
            ),
        )
        for advert_id, skill_count in enumerate(skill_counts)
    ]


def test_suggestion_quality_on_large_sample(spark, data_root):
    assert_suggestion_quality(Inputs(spark, str(data_root / "sf0.1")))


def test_large_candidate_window_returns_exact_nearest_neighbours(make_inputs):
    inputs = make_inputs(
        stored_postings=generate_adverts([0, 1, 1, 1, 2, 3, 5, 8, 12] * 40, 14)
    )
    expected = get_top_five(compute_pairwise_jaccard(inputs.folder))
    assert (
        collect_sorted_tuples(find_similar_adverts(inputs.postings(), reach=200))
        == expected
    )


def test_suggestion_quality_with_mostly_long_skill_lists(make_inputs):
    assert_suggestion_quality(
        make_inputs(stored_postings=generate_adverts([4, *range(13, 41)] * 40, 150))
    )


def test_suggestion_quality_in_one_large_search_with_long_skill_lists(make_inputs):
    rng = random.Random(5)
    skill_lists = [rng.sample(range(150), size) for size in [4, *range(13, 41)] * 400]
    rows = [
        make_stored_posting(n, technical_skills=str([f"s{s}" for s in x]))
        for n, x in enumerate(skill_lists)
    ]
    actual = collect_sorted_tuples(
        find_similar_adverts(make_inputs(stored_postings=rows).postings())
    )

    skill_matrix = np.zeros((len(skill_lists), 150))
    for advert_id, skills in enumerate(skill_lists):
        skill_matrix[advert_id, skills] = 1
    optimal_score_sum, cutoff_scores = 0, []
    for batch in np.array_split(skill_matrix, 40):
        intersection = batch @ skill_matrix.T
        scores = intersection / (
            batch.sum(axis=1, keepdims=True) + skill_matrix.sum(axis=1) - intersection
        )
        # Take the top six scores because one is the advert's match with itself.
        optimal_score_sum += np.partition(scores, -6)[:, -6:].sum() - len(batch)
        cutoff_scores.extend(np.partition(scores, -6)[:, -6])
    assert_min_recall(actual, dict(enumerate(cutoff_scores)))
    assert len({row[:2] for row in actual}) == len(actual) == 5 * len(skill_lists)
    assert all(
        score
        == skill_matrix[a] @ skill_matrix[b] / len({*skill_lists[a], *skill_lists[b]})
        for a, b, _, score in actual
    )
    assert 0.95 <= sum(row[3] for row in actual) / optimal_score_sum <= 1


def test_candidate_count_per_pass_scales_linearly_with_adverts(make_inputs):
    def count_candidates(num_adverts: int) -> int:
        postings = make_inputs(
            stored_postings=generate_adverts([14] * num_adverts, 70)
        ).postings()
        adverts = postings.withColumnRenamed("technical_skills", "skills")
        return score_neighbours(build_skill_profiles(adverts, 6), reach=5).count()

    assert 1.9 < count_candidates(6000) / count_candidates(3000) < 2.2


def profiles_of(inputs: Inputs):
    return build_skill_profiles(
        inputs.postings().withColumnRenamed("technical_skills", "skills"), 6
    )


def test_larger_candidate_window_adds_little_shuffle_overhead(spark, make_inputs):
    profiles = profiles_of(
        make_inputs(stored_postings=generate_adverts([6] * 4000, 70))
    )

    def get_shuffle_bytes(window_size: int) -> int:
        return measure_shuffle_bytes(
            spark, lambda: score_neighbours(profiles, window_size).count()
        )

    assert get_shuffle_bytes(40) < 1.2 * get_shuffle_bytes(5)


def test_neighbours_are_preserved_across_partition_and_batch_boundaries(
    make_inputs, settings
):
    profiles = profiles_of(
        make_inputs(stored_postings=generate_adverts([1, 2, 3, 5] * 100, 30))
    )

    def collect_scores(num_partitions: int, batch_size: int) -> list[tuple]:
        settings(
            {
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": str(num_partitions),
                "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size),
            }
        )
        return collect_sorted_tuples(score_neighbours(profiles, reach=4, k=40))

    assert collect_scores(num_partitions=13, batch_size=7) == collect_scores(
        num_partitions=1, batch_size=10_000
    )
