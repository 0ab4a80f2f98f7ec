"""Tests that each pipeline stage removes the expected rows and preserves the rest."""

from collections import Counter

import pytest

import corpus_pipeline
from hirelens.llm.corpus import PACKING_TOKENIZER, read_table
from hirelens.scratch import checkpointed
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    is_held_out,
    plain_ids,
    generate_text,
)

# The toxic term and the benchmark question are synthetic.
QUESTION = "Mira buys 4 kg of pears at the stall and gives half of them to a friend on the way home"
CLEAN_DOCS = [(n, generate_text(n, 200), "xx") for n in range(100, 200)]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 200)} snarkle snarkle", "xx") for n in range(200, 240)
]
DUPLICATE_DOCS = [(300, CLEAN_DOCS[0][1].upper(), None), (301, CLEAN_DOCS[1][1], "xx")]
CONTAMINATED_DOCS = [
    (
        400,
        f"{generate_text(400, 200)}. {QUESTION.replace('Mira', 'Tom').replace('4', '9')}",
        "xx",
    )
]
FOREIGN_LANGUAGE_DOCS = [(500, "погода тёплая и дети играют", None)]
# Give each edge-case text its own language label so that those with letters reach the later stages.
LABELLED_EDGE_CASE_DOCS = [
    (doc_id, text, text and text[:9]) for doc_id, text in EDGE_CASE_DOCS
]
ROWS = [
    *CLEAN_DOCS,
    *TOXIC_DOCS,
    *DUPLICATE_DOCS,
    *CONTAMINATED_DOCS,
    *FOREIGN_LANGUAGE_DOCS,
    *LABELLED_EDGE_CASE_DOCS,
]
EXPECTED_REMOVED_IDS = {
    "toxicity": list(range(200, 240)),
    "language_id": [1, 2, 3, 6, None, 500],
    "simhash_near_dedup": [8, 9, 300, 301],
    "benchmark_decontamination": [400],
}


def write_corpus(spark, output_dir, rows: list[tuple]) -> str:
    labels = [(n, int(n >= 200)) for n in range(100, 230)]
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), ROWS)


def test_stages_remove_expected_rows_and_pack_the_rest(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(EXPECTED_REMOVED_IDS)
    for name, stage in filters:
        filtered_df = checkpointed(stage(spark, docs, corpus_dir))
        before, after = Counter(collect_sorted_tuples(docs)), Counter(
            collect_sorted_tuples(filtered_df)
        )
        assert filtered_df.dtypes == docs.dtypes and after <= before
        assert Counter(row[0] for row in (before - after).elements()) == Counter(
            EXPECTED_REMOVED_IDS[name]
        )
        docs = filtered_df
    n_tokens = sum(
        len(plain_ids(PACKING_TOKENIZER, text)) + 1
        for (text,) in collect_sorted_tuples(docs, "text")
    )
    assert (
        sum(len(piece.ids) for piece in pack(spark, docs, corpus_dir).collect())
        == 4 * n_tokens
    )


def test_toxicity_stage_trains_on_all_folds(spark, corpus_dir):
    toxic_rows = [row for row in TOXIC_DOCS if is_held_out(row[0], 4)]
    filtered_df = corpus_pipeline.remove_toxic(
        spark, make_documents_df(spark, [*CLEAN_DOCS, *toxic_rows]), corpus_dir
    )
    assert (
        toxic_rows
        and collect_sorted_tuples(filtered_df, "doc_id", "text", "lang") == CLEAN_DOCS
    )


def test_language_stage_trains_on_all_folds(spark, corpus_dir):
    # Three languages tie for this text unless training includes the held-out fold.
    tied_labels = zip(
        (n for n in range(100) if not is_held_out(n, 4)), ["xx", "yy", "zz"]
    )
    held_out_labels = [(n, "xx") for n in range(100) if is_held_out(n, 4)]
    rows = [
        (n, generate_text(1, 20), lang) for n, lang in [*tied_labels, *held_out_labels]
    ]
    filtered_df = corpus_pipeline.remove_unknown_languages(
        spark, make_documents_df(spark, rows), corpus_dir
    )
    assert filtered_df.count() == len(rows)


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
