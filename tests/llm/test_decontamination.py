"""Tests for detecting verbatim and reparameterised benchmark items without false positives."""

import random
import re

import pytest

from hirelens.llm import queries
from hirelens.llm.corpus import read_table
from hirelens.llm.decontamination import find_benchmark_matches, decontaminate
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_DOCS, make_documents_df, generate_text

# All questions are synthetic.
TEMPLATE = (
    "{} walks {} {} to the old market, and {} walks {} {} to the same place. "
    "How much further than {} does {} walk if the detour adds {} {}?"
)
QUESTION = TEMPLATE.format(*"Ana 3 km Ben 5 km Ana Ben 3 km".split())
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, "What is 12 + 30 - 7 * 2 / 4 + 9 - 1?"),
    (None, "name the longest invented river"),
    (4, "Why?"),
    (5, None),
    (6, ""),
]
CONTAMINATED_DOCS = [
    (100, f"{generate_text(1, 5000)} {QUESTION} {generate_text(2, 50)}"),
    (101, QUESTION.lower().replace(" ", " \n ").replace(",", "")),
    (102, QUESTION.upper()),
    (103, QUESTION.title()),
    (
        104,
        TEMPLATE.format(
            *"Zoë 1,200.5 miles Raj ten miles Zoë Raj 1,200.5 miles".split()
        ),
    ),
    (105, f"So {BENCHMARK_ITEMS[2][1]}"),
    (106, "It stopped. Why?"),
    (None, "Please name the longest invented river."),
]
CLEAN_DOCS = [
    (200, TEMPLATE.format(*"Al 1 kg Bo 2 days Cy Di 4 euros".split())),
    (201, "What is 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16"),
    (202, "Ana walks 3 km to the old market, and that is all."),
    (203, "Why not ask why?"),
]


@pytest.fixture(scope="module")
def benchmark_items(spark):
    rows = [(*item, "extra") for item in BENCHMARK_ITEMS]
    return spark.createDataFrame(rows, "item_id long, text string, doc_id string")


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 0])
def test_finds_benchmark_items_with_and_without_broadcast(
    spark, benchmark_items, max_broadcast_bytes
):
    docs = make_documents_df(
        spark,
        [*EDGE_CASE_DOCS, *CONTAMINATED_DOCS, *CONTAMINATED_DOCS[:1], *CLEAN_DOCS],
    )
    matches_df = find_benchmark_matches(
        docs, benchmark_items, max_broadcast_bytes=max_broadcast_bytes
    )
    assert collect_sorted_tuples(
        matches_df, "doc_id", "item_id", "first_token", "reparameterised"
    ) == [
        (100, 1, 5000, False),
        (101, 1, 0, False),
        (102, 1, 0, False),
        (103, 1, 0, False),
        (104, 1, 0, True),
        (105, 2, 1, False),
        (106, 4, 2, False),
        (None, None, 1, False),
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 0])
def test_finds_reparameterised_items_with_dense_slots(spark, max_broadcast_bytes):
    # Synthetic questions with slots throughout, at the end and at the start, respectively.
    format_race = "{} runs {} {} in {} {} and {} runs {} {} in {} {}. Who wins?".format
    format_mean = "Find the mean of {}".format
    format_max = "{}: which is the largest?".format
    item_values = list(range(20))
    doc_values = list(range(50, 70))
    items = [
        format_race(*"Ana 3 km 20 minutes Ben 5 km 30 minutes".split()),
        format_mean(item_values),
        format_max(item_values),
    ]
    texts = [
        format_race(*"Zoe 7 miles 2 hours Raj 9 miles 4 hours".split()),
        format_mean(doc_values),
        format_max(doc_values),
        format_race(*"Zoe 7 miles 7 hours Zoe 7 km 7 days".split()),
        format_mean([1] * 20),
        f"Find the sum of {list(range(50, 20_000))}",
    ]
    docs = [
        (n, f"{generate_text(n, 30)} {text} {generate_text(n, 9)}")
        for n, text in enumerate(texts)
    ]
    benchmark_df = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    matches_df = find_benchmark_matches(
        make_documents_df(spark, [*docs, *EDGE_CASE_DOCS]),
        benchmark_df,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    columns = ["doc_id", "item_id", "first_token", "matched_tokens", "reparameterised"]
    assert collect_sorted_tuples(matches_df, *columns) == [
        (0, 0, 30, 17, True),
        (1, 1, 30, 24, True),
        (2, 2, 30, 24, True),
    ]


def test_matches_short_items_operators_and_multiword_slots(spark):
    # These questions are synthetic.
    format_question = (
        "{} has {} apples and gives some of them to {}. How many are left now?".format
    )
    items = ["Who wrote Hamlet?", "What is 17 + 25?", "Convert 12 km to miles.", "42"]
    items.append(format_question("Peter", 25, "Jane"))
    expected = {
        "Who wrote Hamlet?": (0, False),
        "What is 18 + 31?": (1, True),
        "What is 17+25?": (1, False),
        "Convert 40 km to miles.": (2, True),
        "and. 42.": (3, False),
        format_question("Peter Parker", "twenty five", "Mary Jane"): (4, True),
        format_question("Al", "3 million", "Bo"): (4, True),
    }
    clean_texts = [
        "What is 17 - 25?",
        "What is 9 + 9?",
        "What is 1 + 2 + 3?",
        "and. 43.",
        "or 42",
    ]
    texts = [*expected, *clean_texts, "Who wrote Hamlet down is unknown."]
    docs = [
        (n, f"{generate_text(n, 30)} {text} {generate_text(n, 9)}")
        for n, text in enumerate(texts)
    ]
    benchmark_df = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    matches_df = find_benchmark_matches(make_documents_df(spark, docs), benchmark_df)
    assert collect_sorted_tuples(
        matches_df, "doc_id", "item_id", "reparameterised"
    ) == [(n, *match) for n, match in enumerate(expected.values())]


def reference_covered_tokens(item: list[tuple], doc: list[tuple]) -> int:
    """Count the item's (kind, value) tokens covered by matching 8-grams in consistent alignments."""
    covered = set()
    for shift in range(-len(item), len(doc)):
        positions = set()
        for start in range(max(-shift, 0), min(len(item), len(doc) - shift) - 7):
            if all(item[n][0] == doc[n + shift][0] for n in range(start, start + 8)):
                positions.update(range(start, start + 8))
        slot_pairs = {
            (item[n][1], doc[n + shift][1])
            for n in positions
            if item[n][0] != item[n][1]
        }
        if all(
            len(set(values)) >= 0.75 * len(slot_pairs) for values in zip(*slot_pairs)
        ):
            covered |= positions
    return len(covered)


def test_random_reparameterised_items_match_reference(spark):
    rng = random.Random(3)
    slot_values = {
        "number": ["7", "1,200", "0.5", "twenty five", "forty-two", "3 million"],
        "name": ["Ana", "Zoë", "Peter Parker", "Mary Jane Watson"],
        "unit": ["km", "hours", "%"],
    }

    def generate_tokens(n_tokens: int) -> list[tuple]:
        words = [*generate_text(rng.random(), 50).split(), "+", "-", "="]
        kinds = (
            rng.choice(words if n % 3 != 1 else list(slot_values))
            for n in range(n_tokens)
        )
        return [(kind, rng.choice(slot_values.get(kind, [kind]))) for kind in kinds]

    def perturb_item(item: list[tuple]) -> list[tuple]:
        shuffled = (
            zip(values, rng.sample(values, len(values)))
            for values in slot_values.values()
        )
        replacements = {old: new for pairs in shuffled for old, new in pairs}
        perturbed = [(kind, replacements.get(value, value)) for kind, value in item]
        for n in rng.sample(range(len(perturbed)), rng.randrange(8)):
            kind = perturbed[n][0]
            perturbed[n] = (
                (kind, rng.choice(slot_values[kind]))
                if kind in slot_values
                else ("other", "other")
            )
        return perturbed

    def to_text_rows(token_lists: list[list[tuple]]) -> list[tuple]:
        return [
            (n, " ".join(value for _, value in tokens))
            for n, tokens in enumerate(token_lists)
        ]

    items = [generate_tokens(n) for n in range(12, 42, 3)]
    docs = [
        generate_tokens(9) + perturb_item(rng.choice(items)) + generate_tokens(6)
        for _ in range(200)
    ]
    expected = [
        (doc_id, item_id, n)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (n := reference_covered_tokens(item, doc)) >= min(13, len(item) / 2)
    ]
    benchmark_df = spark.createDataFrame(
        to_text_rows(items), "item_id long, text string"
    )
    matches_df = find_benchmark_matches(
        make_documents_df(spark, to_text_rows(docs)), benchmark_df
    )
    assert (
        collect_sorted_tuples(matches_df, "doc_id", "item_id", "matched_tokens")
        == expected
    )
    assert 100 < len(expected) < 190


def test_removes_only_contaminated_rows(spark, benchmark_items):
    clean_df = decontaminate(
        make_documents_df(spark, [*EDGE_CASE_DOCS, *CONTAMINATED_DOCS, *CLEAN_DOCS]),
        benchmark_items,
    )
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        make_documents_df(spark, [*EDGE_CASE_DOCS, *CLEAN_DOCS])
    )


def test_sample_matches_brute_force_search(spark, sample_dir, sample_rows):
    def normalise(text: str) -> str:
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    items = {
        n: normalise(text)
        for n, text in read_table(spark, sample_dir, "benchmark").collect()
    }
    docs = {doc_id: normalise(text) for doc_id, text in sample_rows}
    expected = [
        (d, n) for d, text in docs.items() for n, item in items.items() if item in text
    ]
    matches_df = queries.contaminated_documents(spark, sample_dir)
    assert (
        collect_sorted_tuples(matches_df, "doc_id", "item_id") == sorted(expected) != []
    )

    plan = matches_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        not re.search("Python|Arrow|Pandas", plan)
        and plan.count("regexp_extract_all") == 1
    )


def test_handles_empty_tables(awkward_docs, no_docs, benchmark_items):
    assert decontaminate(no_docs, benchmark_items).count() == 0
    assert decontaminate(awkward_docs, benchmark_items.limit(0)).count() == len(
        EDGE_CASE_DOCS
    )
