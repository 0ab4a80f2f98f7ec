"""Test that loads can be batched, interrupted and rerun without losing or duplicating rows."""

from dataclasses import replace
from datetime import date

import pytest

from hirelens.board import DEFAULT_BOARD
from hirelens.operators import pages
from hirelens.plans import crawl_loads, current_adverts
from hirelens.plans.crawl_loads import CRAWL_REPORT, load_backfill, load_daily
from hirelens.sources.store import POSTINGS
from hirelens.sources.warehouse import DataQualityError
from tests import tables
from tests.comparing import collect_sorted_tuples
from tests.tables import make_arrival, make_crawl_tables, make_stored_posting

OVERLONG_COUNTRY = [
    *tables.LOOKUP_TABLES["countries"],
    {"country": "x" * 256, "country_ord": 0, "host_prefix": "ca"},
]


def test_daily_load_quarantines_invalid_postings_and_keeps_ids_contiguous(
    make_inputs, store
):
    load_daily(
        make_inputs(
            countries=OVERLONG_COUNTRY, **make_crawl_tables("daily", {1: "aab"})
        ),
        store,
    )
    assert collect_sorted_tuples(store.postings(), "id", "country") == [
        (1, "Canada"),
        (2, "Canada"),
    ]
    assert collect_sorted_tuples(
        store.rejects(), "job_description", "reject_reason"
    ) == [
        ("a SQL", "country_too_long"),
        ("b SQL", "country_too_long"),
    ]
    assert collect_sorted_tuples(store.read(CRAWL_REPORT).drop("run_date")) == [
        (1, 6, 2, 2, 2, 0, 2)
    ]


def test_backfill_keeps_duplicates_and_is_idempotent(make_inputs, store):
    inputs = make_inputs(**make_crawl_tables("backfill", {1: "aa"}))
    load_backfill(inputs, store)
    load_backfill(inputs, store)
    date_posted = date(2022, 9, 7)
    assert collect_sorted_tuples(store.postings(), "id", "date_posted") == [
        (1, date_posted),
        (2, date_posted),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_loads_only_selected_crawls(make_inputs, store, monkeypatch, broadcast_limit):
    monkeypatch.setattr(crawl_loads, "MAX_BROADCAST_CRAWLS", broadcast_limit)
    inputs = make_inputs(**make_crawl_tables("backfill", {1: "a", 2: "b", 3: "c"}))
    load_backfill(inputs, store, inputs.read("crawls").filter("crawl_id <> 2"))
    assert collect_sorted_tuples(store.postings(), "id", "crawl_id") == [(1, 1), (2, 3)]


def test_parses_only_detail_pages_referenced_by_complete_cards(
    make_inputs, store, monkeypatch
):
    crawl_tables = make_crawl_tables("daily", {1: "ab", 2: "c"})
    crawl_tables["search_pages"][0]["html"] += tables.card("d").replace(
        "companyName", "other"
    )
    unmatched_keys = [(1, "c"), (1, "d"), (2, "a"), *((1, n) for n in range(50))]
    for fetch_id, (crawl_id, advert) in enumerate(unmatched_keys, start=100):
        html = tables.make_detail_page("unwanted")
        crawl_tables["detail_pages"].append(
            tables.make_fetch(fetch_id, crawl_id, tables.job_url(advert), html)
        )
    parsed_fetch_ids = []
    original_detail_fetches = pages.detail_fetches

    def spy_detail_fetches(detail_pages, board):
        parsed_fetch_ids.extend(collect_sorted_tuples(detail_pages, "fetch_id"))
        return original_detail_fetches(detail_pages, board)

    monkeypatch.setattr(pages, "detail_fetches", spy_detail_fetches)
    load_daily(make_inputs(**crawl_tables), store)
    assert parsed_fetch_ids == [(0,), (1,), (2,)]
    assert collect_sorted_tuples(store.postings(), "job_description") == [
        ("a SQL",),
        ("b SQL",),
        ("c SQL",),
    ]


def test_row_count_mismatch_fails_load_without_committing(
    make_inputs, store, monkeypatch
):
    inputs = make_inputs(**make_crawl_tables("daily", {1: "ab"}))
    monkeypatch.setattr(
        type(inputs.vocabulary()), "tag", lambda _, df: df.filter("id > 1")
    )
    with pytest.raises(
        DataQualityError, match="Expected 2 added and rejected rows, but found 1"
    ):
        load_daily(inputs, store)
    assert not store.commits(POSTINGS)


def test_backfill_fails_on_single_invalid_posting(make_inputs, store):
    inputs = make_inputs(
        countries=OVERLONG_COUNTRY, **make_crawl_tables("backfill", {1: "a"})
    )
    with pytest.raises(DataQualityError, match="country_too_long"):
        load_backfill(inputs, store)
    assert not store.commits(POSTINGS)


def test_loads_board_with_custom_urls_and_selectors(make_inputs, store):
    crawl_tables = make_crawl_tables("daily", {1: "a"})
    page = crawl_tables["search_pages"][0]
    page["url"] = "https://ca.example.com/find/data analyst?new"
    page["html"] = page["html"].replace("job_seen_beacon", "tile")
    board = replace(
        DEFAULT_BOARD,
        search_address="https://%s.example.com/find/%s",
        last_day_filter="?new",
        card="div.tile",
    )
    load_daily(make_inputs(**crawl_tables), store, board=board)
    assert collect_sorted_tuples(store.postings(), "job_description") == [("a SQL",)]


def test_late_arriving_row_does_not_overwrite_newer_record(make_inputs, warehouse):
    initial_df = make_inputs(
        stored_postings=[make_stored_posting(1, "a"), make_stored_posting(2, "b")]
    ).read("stored_postings")
    newer_batch = [make_arrival(1, "a", day=5, company="Newer")]
    late_batch = [
        make_arrival(2, "a", day=4, company="Older"),
        make_arrival(3, "c", day=4, company="Other"),
    ]
    for batch in (newer_batch, late_batch, newer_batch):
        current_adverts.bootstrap_from_store(initial_df, warehouse)
        current_adverts.merge_feed(
            make_inputs(raw_postings=batch).read("raw_postings"), warehouse
        )
    assert warehouse.commits(current_adverts.CURRENT_ADVERTS) == [1, 2, 3]
    assert collect_sorted_tuples(
        warehouse.read(current_adverts.CURRENT_ADVERTS), "company", "action"
    ) == [
        ("Newer", "updated"),
        ("Oak & Elm", "not_seen"),
        ("Other", "inserted"),
    ]


def test_merge_actions_are_independent_of_batch_boundaries(make_inputs, warehouse):
    initial_df = make_inputs(
        stored_postings=[make_stored_posting(1, "a"), make_stored_posting(2, "b")]
    ).read("stored_postings")
    current_adverts.bootstrap_from_store(initial_df, warehouse)
    first_batch = [
        make_arrival(1, "a", company="Other"),
        make_arrival(2, "b", company="Other"),
        make_arrival(3, "c"),
    ]
    second_batch = [
        make_arrival(4, "a"),
        make_arrival(5, "b", company="Other"),
        make_arrival(6, "c"),
    ]
    for batch in (first_batch, second_batch):
        current_adverts.merge_feed(
            make_inputs(raw_postings=batch).read("raw_postings"), warehouse
        )
    result_rows = collect_sorted_tuples(
        warehouse.read(current_adverts.CURRENT_ADVERTS), "job_url", "action"
    )
    assert [action for _, action in result_rows] == ["unchanged", "updated", "inserted"]
