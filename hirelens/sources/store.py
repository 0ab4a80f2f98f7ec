"""The posting store, which holds typed postings and rejected rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.keys import advert_key
from hirelens.functions.literals import create_literal_df
from hirelens.operators.metrics import run_with_metrics
from hirelens.schemas import (
    INPUT_SCHEMAS,
    SEARCH_FIELDS,
    SKILL_FIELDS,
    TEXT_FIELDS,
    strings,
)
from hirelens.sources.warehouse import Commit, Table, Warehouse

# ``advert_key`` is stored so that reposts can be deduplicated without reading the descriptions.
# ``crawl_id`` or ``arrival_id`` identifies a row's source. Sorting each file by position and
# country enables data skipping for selections. Unlike partitioning by position, it needs no shuffle
# and avoids skewed tasks and files for popular positions. See ``sources.catalog`` for
# read-optimized copies.
POSTINGS = Table(
    "postings",
    f"id bigint, {strings(*TEXT_FIELDS)}, date_posted date, technical_skills array<string>, "
    "soft_skills array<string>, advert_key binary, crawl_id bigint, arrival_id bigint",
    sort_by=(*SEARCH_FIELDS, "id"),
)
REJECTS = Table(
    "rejects",
    f"crawl_id bigint, arrival_id bigint, {strings(*TEXT_FIELDS)}, posted_label string, "
    "run_ts timestamp_ntz, date_posted date, reject_reason string",
)
# Tombstones for rows removed by compaction, so loads and imports do not treat them as new.
REMOVED_POSTINGS = Table(
    "removed_postings",
    f"id bigint, {strings(*SEARCH_FIELDS)}, date_posted date, advert_key binary, "
    "crawl_id bigint, arrival_id bigint",
)
# The id high-water mark, recorded by jobs after which the latest postings may not contain it.
HIGHEST_ID = Table("highest_id", "id bigint")
SALARIES = Table("salaries", INPUT_SCHEMAS["salaries"])


def _add_missing_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(
        "*", *[F.lit(None).alias(c) for c in columns if c not in df.columns]
    )


def to_postings_schema(postings: DataFrame) -> DataFrame:
    """Add the columns required by ``POSTINGS``. Untagged postings get null skills."""
    padded_df = _add_missing_columns(postings, *SKILL_FIELDS, "crawl_id", "arrival_id")
    return padded_df.withColumn("advert_key", advert_key())


def to_rejects_schema(df: DataFrame) -> DataFrame:
    """Add the columns required by ``REJECTS`` to rejected rows from a crawl or the feed."""
    return _add_missing_columns(df, "crawl_id", "arrival_id", "run_ts")


class PostingStore(Warehouse):
    """The warehouse that the loads write to and the analyses read from."""

    def postings(self) -> DataFrame:
        """Read all postings."""
        return self.read(POSTINGS)

    def rejects(self) -> DataFrame:
        """Read the rows rejected by loads, each with its ``reject_reason``."""
        return self.read(REJECTS)

    def ever_held(self) -> DataFrame:
        """Return current and removed postings with an id, in the ``REMOVED_POSTINGS`` schema."""
        removed_df = self.read(REMOVED_POSTINGS).filter(F.isnotnull("id"))
        return self.postings().select(removed_df.columns).union(removed_df)

    def append(self, commit: Commit, postings: DataFrame) -> int:
        """Append postings and return the row count observed during the write.

        The commit is labelled with its row count and maximum id, so later jobs can avoid a scan.
        """
        metric_exprs = {"n": F.count("*"), "highest": F.zeroifnull(F.max("id"))}
        _, metrics = run_with_metrics(
            to_postings_schema(postings),
            partial(commit.append, POSTINGS),
            **metric_exprs,
        )
        commit.label(f"{POSTINGS.name}_{metrics['n']}_{metrics['highest']}")
        return metrics["n"]

    def count(self) -> int:
        """Count postings, scanning only commits that have no recorded row count."""
        commits = self.commits(POSTINGS)
        commit_stats = self._noted()
        commits_to_scan = [number for number in commits if number not in commit_stats]
        recorded_count = sum(
            commit_stats[number][0] for number in commits if number in commit_stats
        )
        return recorded_count + (
            self.read(POSTINGS, commits_to_scan).count() if commits_to_scan else 0
        )

    def last_id(self) -> int:
        """Return the id high-water mark, or 0. Ids only increase, so older commits are skipped."""
        (reserved_id,) = (
            self.read(HIGHEST_ID).first() if self.commits(HIGHEST_ID) else [None]
        )
        commit_stats = self._noted()
        for number in reversed(self.commits(POSTINGS)):
            stats_df = self.read(POSTINGS, [number]).agg(F.count("*"), F.max("id"))
            row_count, max_id = commit_stats.get(number) or stats_df.first()
            if row_count:
                return max_id if reserved_id is None else max(max_id, reserved_id)
        return reserved_id or 0

    def reserve_ids(self, commit: Commit, up_to: int | None = None) -> None:
        """Prevent later loads from assigning any id already used, or any up to ``up_to``."""
        max_id_rows = [{"id": max(self.last_id(), up_to or 0)}]
        commit.replace(
            HIGHEST_ID, create_literal_df(self.spark, max_id_rows, HIGHEST_ID.schema)
        )

    def _noted(self) -> dict[int, list[int]]:
        """Return the row count and maximum id of each commit written by :meth:`append`."""
        labels = self.labels(f"{POSTINGS.name}_*")
        return {
            number: list(map(int, label.split("_")[1:]))
            for number, label in labels.items()
        }
