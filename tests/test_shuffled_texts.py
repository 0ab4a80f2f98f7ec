"""Tests that loads shuffle each description at most once, using synthetic random text."""

import random
from base64 import b64encode

import pytest

from hirelens.operators import feed
from hirelens.plans.crawl_loads import load_backfill, load_daily
from hirelens.streaming.ingest import ingest
from hirelens.streaming.micro_batches import read_landing_stream
from tests import tables
from tests.comparing import collect_sorted_tuples, measure_shuffle_bytes

TEXTS = [b64encode(random.Random(n).randbytes(60_000)).decode() for n in range(26)]
TEXT_BYTES = sum(map(len, TEXTS))


@pytest.fixture(autouse=True)
def plans_for_large_data(settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(feed, "MAX_SHUFFLED_ROWS", 0)


@pytest.mark.parametrize(
    ("kind", "load"), [("backfill", load_backfill), ("daily", load_daily)]
)
def test_crawl_load_shuffles_descriptions_once(spark, make_inputs, store, kind, load):
    crawl_tables = tables.make_crawl_tables(
        kind, {1: "abcdefghijklm", 2: "abcdefghijklm"}
    )
    for page, text in zip(crawl_tables["detail_pages"], TEXTS, strict=True):
        page["html"] = tables.make_detail_page(text)
    inputs = make_inputs(**crawl_tables)
    assert (
        0.9
        < measure_shuffle_bytes(spark, lambda: load(inputs, store)) / TEXT_BYTES
        < 1.1
    )
    assert collect_sorted_tuples(store.postings(), "id", "job_description") == list(
        enumerate(TEXTS, 1)
    )


def test_ingest_shuffles_only_redelivered_and_duplicate_rows(spark, tmp_path, store):
    rows = [
        tables.make_arrival(n, job_description=text) for n, text in enumerate(TEXTS)
    ]
    (landing_dir := tmp_path / "landing").mkdir()
    duplicates = [rows[0], {**rows[1], "arrival_id": 99}]
    tables.write_table(landing_dir / "0.parquet", "raw_postings", rows + duplicates)
    stream = read_landing_stream(spark, "raw_postings", str(landing_dir))
    assert (
        0 < measure_shuffle_bytes(spark, lambda: ingest(stream, store)) < TEXT_BYTES / 5
    )
    assert collect_sorted_tuples(
        store.postings(), "arrival_id", "job_description"
    ) == list(enumerate(TEXTS))
