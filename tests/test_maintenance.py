"""Tests for migration, compaction, retagging and publishing."""

from datetime import date
from pathlib import Path

import pytest
from hirelens.plans import bi_dataset
from hirelens.queries.defaults import AS_OF
from hirelens.sources.store import POSTINGS
from tests.comparing import collect_sorted_tuples
from tests.tables import make_stored_posting


def test_star_schema_keeps_dates_outside_chart_range(make_inputs, warehouse):
    dates = ["20/05/2022", "01/08/2022", "31/08/2022", "29/02/2020", "soon", None]
    inputs = make_inputs(
        stored_postings=[
            make_stored_posting(n, date_posted=d) for n, d in enumerate(dates)
        ]
    )
    bi_dataset.publish_bi_dataset(
        inputs.postings(), inputs.read("salaries"), AS_OF, warehouse
    )
    assert collect_sorted_tuples(
        bi_dataset.build_advert_view(warehouse), "id", "day", "month", "in_chart_range"
    ) == [
        (0, date(2022, 5, 20), "2022-05", False),
        (1, date(2022, 8, 1), "2022-08", True),
        (2, date(2022, 8, 31), "2022-08", False),
        (3, date(2020, 2, 29), "2020-02", False),
        (4, None, None, None),
        (5, None, None, None),
    ]
    assert warehouse.read(bi_dataset.DAYS).count() == 366 + 365
