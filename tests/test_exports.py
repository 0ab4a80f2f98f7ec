"""Round-trip tests for CSV exports and the database text format."""

from itertools import product

import pytest
from pyspark.errors import AnalysisException

from hirelens.operators.text_form import from_text_form, to_text_form
from hirelens.sources.csv_files import read_csv, write_csv
from hirelens.sources.inputs import Inputs
from hirelens.sources.store import POSTINGS
from tests.comparing import collect_dicts, collect_sorted_tuples, assert_same_rows


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = 'N,"\\\n\r \t#\x00\ufeff\U0001f680'
    texts = [
        None,
        *(
            "".join(chars)
            for n in range(5)
            for chars in product(special_chars, repeat=n)
        ),
    ]
    rows = [(row_id, text, text) for row_id, text in enumerate(texts)]
    schema = "id bigint, a string, b string"
    path = str(tmp_path / "out")
    write_csv(spark.createDataFrame(rows, schema), path)
    assert collect_sorted_tuples(read_csv(spark, path, schema)) == rows


def test_export_fails_when_output_directory_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))


def test_text_form_round_trip_preserves_postings(spark, sample_dir):
    postings_df = Inputs(spark, sample_dir).postings()
    assert_same_rows(
        from_text_form(to_text_form(postings_df)), collect_dicts(postings_df)
    )
