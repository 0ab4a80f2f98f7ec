"""Check that token ids round-trip through ORC and that the files support splitting and pruning."""

from collections import Counter
from itertools import accumulate

import pyarrow.orc
import pytest
from pyspark.errors import AnalysisException

from hirelens.llm import queries
from hirelens.llm.corpus import STORE_TOKENIZER
from hirelens.llm.token_store import OrcLayout, TokenStore
from hirelens.llm.tokenizing import tokenizer_file
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    checksum,
    plain_ids,
    generate_text,
)


def written(docs, output_dir, **layout_options) -> TokenStore:
    store = TokenStore(docs.sparkSession, str(output_dir))
    store.write(docs, tokenizer_file(STORE_TOKENIZER), 0, OrcLayout(**layout_options))
    return store


def test_sample_round_trips_with_offsets(spark, sample_dir, sample_rows):
    ids_by_doc = {
        doc_id: [*plain_ids(STORE_TOKENIZER, text), 0]
        for doc_id, text in sorted(sample_rows)
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), offsets)
    ]
    assert (
        collect_sorted_tuples(queries.stored_token_ids(spark, sample_dir)) == expected
    )


def test_edge_case_rows_form_contiguous_stream_in_doc_id_order(awkward_docs, tmp_path):
    rows = written(awkward_docs, tmp_path).documents().orderBy("start").collect()
    expected = [
        (doc_id, (*plain_ids(STORE_TOKENIZER, text), 0))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert Counter((row.doc_id, tuple(row.ids)) for row in rows) == Counter(expected)
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows),
    ][:-1]
    non_null_ids = sorted(doc_id for doc_id, _ in EDGE_CASE_DOCS if doc_id is not None)
    assert [row.doc_id for row in rows] == [None, None, *non_null_ids]


def test_empty_store_is_readable_and_cannot_be_overwritten(
    no_docs, awkward_docs, tmp_path
):
    assert written(no_docs, tmp_path).documents().count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        written(awkward_docs, tmp_path)


def test_stripes_are_read_in_parallel_and_pruned_by_index(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.files.maxPartitionBytes": "64k",
        }
    )
    docs = make_documents_df(
        spark, [(2 * n, generate_text(n, 30)) for n in range(6000)]
    )
    written(docs, tmp_path, stripe_bytes=16_384, bloom_false_positives=1e-6)
    (path,) = (tmp_path / "tokens").glob("*.orc")
    orc_file = pyarrow.orc.ORCFile(path)
    assert (
        orc_file.nstripes > 2,
        orc_file.row_index_stride,
        orc_file.file_version,
    ) == (True, 1000, "0.12")
    tokens_df = spark.read.orc(str(path))
    assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > 2

    def count_scanned_rows(doc_id: int) -> int:
        filtered_df = tokens_df.filter(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= 1000
    # An odd id is absent but within a row group's min/max range, so only the Bloom filter can prune it.
    assert count_scanned_rows(5001) == 0
