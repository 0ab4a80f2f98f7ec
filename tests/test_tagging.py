"""Tests for skill tagging with the seed vocabulary."""

import pytest

from hirelens.sources.inputs import Inputs
from hirelens.sources.starter_lists import write_seed_tables

CASES = [
    ("daily", "Data Analyst", "NoSQL and python", ["Python", "SQL", "NoSQL"], []),
    ("daily", "Data Analyst", "excellent communication", ["Excel"], ["Communication"]),
    ("daily", "Data Analyst", "laws in Kansas", ["AWS", "SAS"], []),
    ("backfill", "Data Engineer", "scalable systems", ["Scala"], []),
    ("daily", "Data Engineer", "scalable systems", [], []),
    ("daily", "Data Scientist", "uses R for research", [" R "], ["Research"]),
    ("daily", "Data Scientist", "uses R, mostly fastXai", [], []),
    ("daily", "Software Engineer", "JavaScript and C#", ["JavaScript", "C#"], []),
    ("daily", "DevOps Engineer", "Ansible on Linux, JavaScript", ["Java", "Linux"], []),
    ("daily", "Civil Engineer", "clean rapid camera", ["CAM", "Lean", "PID"], []),
    ("daily", "data analyst", "SQL and CNC", ["CNC"], []),
    ("daily", None, "x" * 100_000 + "TEAMWORK", [], ["Teamwork"]),
    ("daily", "Data Analyst", None, [], []),
    ("unknown", "Data Analyst", "SQL", [], []),
]


@pytest.fixture(scope="module")
def starter(spark, tmp_path_factory) -> Inputs:
    inputs = Inputs(spark, str(tmp_path_factory.mktemp("lists")))
    write_seed_tables(inputs)
    return inputs


@pytest.mark.parametrize(
    ("version", "position", "text", "technical", "soft"), CASES, ids=range(len(CASES))
)
def test_terms_match_as_substrings(
    spark, starter, version, position, text, technical, soft
):
    posting = spark.createDataFrame(
        [(position, text)], "position string, job_description string"
    )
    tagged = starter.vocabulary(version).tag(posting).collect()[0]
    assert (tagged.technical_skills, tagged.soft_skills) == (technical, soft)


def test_seed_tables_contain_all_selections_and_terms(spark, starter):
    assert starter.selections().grid(spark).count() == 14 * 11
    term_counts = dict(starter.vocabulary().terms.groupBy("family").count().collect())
    assert term_counts == {"data": 84, "engineering": 35, "soft": 15}


def test_seeding_does_not_overwrite_existing_tables(make_inputs):
    inputs = make_inputs()
    write_seed_tables(inputs)
    assert inputs.selections().positions == ("Data Analyst", "Test Engineer")
