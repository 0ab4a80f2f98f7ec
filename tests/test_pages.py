"""Test that page parsing keeps Python memory usage bounded. The pages are synthetic."""

import tracemalloc

import pyarrow as pa

from hirelens.operators import pages


def test_large_batch_is_not_fully_materialized_as_python_objects(spark, monkeypatch):
    fetches_df = spark.createDataFrame([], "fetch_id long, html string")
    monkeypatch.setattr(type(fetches_df), "mapInArrow", lambda df, func, schema: func)
    parse_batches = pages._parse_pages(
        fetches_df, lambda page: page.text(page.find("p")), "string"
    )
    texts = [f"{n:04} " * 8000 if n % 9 else None for n in range(1000)]
    batch = pa.record_batch(
        {"fetch_id": range(1000), "html": [t and f"<p>{t}" for t in texts]}
    )
    assert len(pa.Table.from_batches(parse_batches([batch[:0], batch[:1]]))) == 1

    tracemalloc.start()
    try:
        result_table = pa.Table.from_batches(parse_batches([batch]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result_table.to_pydict() == {"fetch_id": list(range(1000)), "content": texts}
    assert peak_bytes < batch.nbytes / 10
