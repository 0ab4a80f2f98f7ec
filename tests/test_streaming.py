"""Tests that streaming output is independent of arrival order, batching and restarts."""

import random
import shutil
from collections.abc import Callable
from datetime import date
from pathlib import Path
from typing import NamedTuple

import pytest

from hirelens.queries import streams_sql
from hirelens.sources.store import POSTINGS, to_postings_schema
from hirelens.sources.warehouse import DataQualityError, Warehouse
from hirelens.streaming.daily_counts import DAILY_COUNTS, update_daily_counts
from hirelens.streaming.ingest import INGEST_REPORT, ingest
from hirelens.streaming.latest_jobs import latest_jobs, update_latest_jobs
from hirelens.streaming.listing_spells import listing_spells, update_listing_spells
from hirelens.streaming.micro_batches import read_landing_stream
from hirelens.streaming.new_adverts import ANNOUNCEMENTS, announce_new_adverts
from hirelens.streaming.top_skills import POSITION_TOP_SKILLS, update_top_skills
from tests.comparing import collect_sorted_tuples
from tests.tables import make_arrival, read_table, make_stored_posting, write_table


class LandingZone:
    """A landing directory that receives the files for one log table."""

    def __init__(self, spark, base_dir: Path, table_name: str = "raw_postings"):
        self.log = table_name
        self.folder = base_dir / table_name
        self.folder.mkdir()
        self.stream = read_landing_stream(spark, table_name, str(self.folder))

    def deliver(self, rows: list[dict]) -> None:
        write_table(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet", self.log, rows
        )


class Job(NamedTuple):
    run: Callable
    results: dict[str, Callable]


JOBS = {
    "ingest": Job(
        lambda stream, target, inputs: ingest(stream, target, inputs.vocabulary()),
        {
            streams_sql.INGEST_REPORT: lambda target: target.read(INGEST_REPORT),
            streams_sql.INGESTED_POSTINGS_WITHOUT_IDS: lambda target: target.postings(),
        },
    ),
    "daily counts": Job(
        lambda stream, target, inputs: update_daily_counts(stream, target),
        {streams_sql.DAILY_COUNTS: lambda target: target.read(DAILY_COUNTS)},
    ),
    "top skills": Job(
        lambda stream, target, inputs: update_top_skills(
            stream, target, inputs.vocabulary()
        ),
        {streams_sql.TOP_SKILLS: lambda target: target.read(POSITION_TOP_SKILLS)},
    ),
    "new adverts": Job(
        lambda stream, target, inputs: announce_new_adverts(
            stream, target, inputs.postings()
        ),
        {streams_sql.NEW_ADVERTS: lambda target: target.read(ANNOUNCEMENTS)},
    ),
    "latest jobs": Job(
        lambda stream, target, inputs: update_latest_jobs(stream, target),
        {streams_sql.LATEST_JOBS: latest_jobs},
    ),
    "listing spells": Job(
        lambda stream, target, inputs: update_listing_spells(stream, target),
        {streams_sql.LISTING_SPELLS: listing_spells},
    ),
}


def split_into_random_thirds(data_dir: str, table_name: str) -> list[list[dict]]:
    rows = read_table(data_dir, table_name)
    random.Random(3).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def run_with_interruptions(
    deliver: Callable[[int], None], run: Callable[[], None], inject_failure
) -> None:
    """Deliver three batches, interrupting the job once before a commit and once right after one."""
    deliver(0)
    run()
    deliver(1)
    with inject_failure():
        run()
    with inject_failure(after_commit=True):
        run()
    deliver(2)
    run()


def test_ingests_backlog_in_batches_and_deduplicates_rejects(spark, tmp_path, store):
    landing = LandingZone(spark, tmp_path)
    landing.deliver([make_arrival(1), make_arrival(2, job_url=None)])
    landing.deliver([make_arrival(2, job_url=None), make_arrival(3)])
    ingest(
        read_landing_stream(spark, landing.log, str(landing.folder), max_batch_bytes=1),
        store,
    )
    assert store.commits(POSTINGS) == [1, 2]
    assert collect_sorted_tuples(store.postings(), "id") == [(1,), (2,)]
    assert collect_sorted_tuples(store.rejects(), "arrival_id", "reject_reason") == [
        (2, "job_url_null")
    ]


def test_rejects_tables_copied_without_checkpoint(spark, tmp_path, warehouse):
    landing = LandingZone(spark, tmp_path)
    landing.deliver([make_arrival(1)])
    update_daily_counts(landing.stream, warehouse)
    shutil.copytree(f"{warehouse.path}/commit=1", tmp_path / "copy" / "commit=1")
    with pytest.raises(DataQualityError, match="is gone"):
        update_daily_counts(landing.stream, Warehouse(spark, str(tmp_path / "copy")))


def test_advert_backdated_by_late_row_drops_out_of_latest_jobs(
    spark, tmp_path, warehouse
):
    landing = LandingZone(spark, tmp_path)
    for batch in (
        [make_arrival(5, "a", day=9), make_arrival(6, "b", day=8)],
        [make_arrival(1, "a", day=1)],
    ):
        landing.deliver(batch)
        update_latest_jobs(landing.stream, warehouse, k=1)
    assert collect_sorted_tuples(latest_jobs(warehouse), "arrival_id") == [(6,)]


def test_late_row_merges_two_listing_sessions(spark, tmp_path, warehouse):
    landing = LandingZone(spark, tmp_path)
    landing.deliver(
        [
            make_arrival(1, "a", day=1),
            make_arrival(2, "a", day=7),
            make_arrival(3, "a", day=7),
        ]
    )
    update_listing_spells(landing.stream, warehouse)
    assert listing_spells(warehouse).count() == 2
    landing.deliver([make_arrival(4, "a", day=4)])
    update_listing_spells(landing.stream, warehouse)
    sessions = collect_sorted_tuples(listing_spells(warehouse).drop("job_url"))
    assert sessions == [(date(2022, 9, 1), date(2022, 9, 7), 3, 4)]
    assert not list(Path(warehouse.path).glob("_checkpoints/*/state"))


def test_adverts_stored_between_runs_are_not_announced(
    make_inputs, tmp_path, store, warehouse
):
    landing = LandingZone(store.spark, tmp_path)
    for run_index, (stored_advert, incoming_adverts) in enumerate(
        [("a", "ab"), ("c", "abcd")]
    ):
        postings = make_inputs(
            stored_postings=[make_stored_posting(run_index, stored_advert)]
        ).postings()
        with store.commit() as commit:
            commit.append(POSTINGS, to_postings_schema(postings))
        landing.deliver(
            [
                make_arrival(10 * run_index + n, advert)
                for n, advert in enumerate(incoming_adverts)
            ]
        )
        announce_new_adverts(landing.stream, warehouse, store)
        # The stream never rereads processed keys, so corrupting these files has no effect.
        for path in Path(warehouse.path).glob(
            "commit=*/table=known_adverts/*/*.parquet"
        ):
            path.write_text("made up")
    announced = collect_sorted_tuples(warehouse.read(ANNOUNCEMENTS), "job_description")
    assert announced == [("Advert b needs SQL",), ("Advert d needs SQL",)]
