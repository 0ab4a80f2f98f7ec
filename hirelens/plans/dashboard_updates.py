"""Incrementally update the published dashboard without reprocessing the store's history.

The counts used to rank the panels are stored alongside the serving table. An update counts only
the adverts added by new commits, appends those counts, and re-ranks only the selections with new
adverts. Previously processed descriptions are not read again, and nothing is read from the store
for positions unaffected by the new commits.
"""

from dataclasses import replace
from datetime import date
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.literals import create_literal_df
from hirelens.functions.skill_lists import or_empty
from hirelens.operators import dashboard, panels
from hirelens.operators.bloom import BloomFilter
from hirelens.operators.lists import collect_distinct_values
from hirelens.operators.metrics import run_with_metrics
from hirelens.operators.ranking import top_k
from hirelens.operators.selections import SELECTION, Selections
from hirelens.operators.terms import stop_word_list
from hirelens.plans.serving import DASHBOARD
from hirelens.schemas import strings
from hirelens.sources.store import POSTINGS, PostingStore
from hirelens.sources.warehouse import Commit, Table, Warehouse

MENTION_COUNTS = Table(
    "mention_counts",
    f"{strings(*SELECTION, 'panel', 'label')}, n bigint, first_id bigint, first_place bigint",
    sort_by=("panel", *SELECTION),
)
WORD_COUNTS = Table(
    "word_counts",
    "position string, countries array<string>, token string, follower string, n bigint",
    sort_by=("position",),
)
# The first card-eligible adverts per day, so that cards can be built for any as-of date.
CARD_CANDIDATES = Table(
    "card_candidates",
    f"{strings(*SELECTION, 'job_title', 'job_url', 'company', 'job_location')}, id bigint, "
    "date_posted date, technical_skills array<string>, soft_skills array<string>",
)
# Checkpoint for the counts: a hash of the store path, selections and stop words, plus the last
# processed commit and the id high-water mark.
PROGRESS = Table(
    "dashboard_progress", "basis string, store_commit int, highest_id bigint"
)

# Compact the appended counts after this many updates to keep reads fast.
MAX_PARTS = 32
# These panels depend on the as-of date or salaries, and are cheap to recompute for all selections.
_ALWAYS_REFRESHED_PANELS = ("day", "latest", "salary")


def update_dashboard(
    store: PostingStore,
    selections: Selections,
    salaries: DataFrame,
    stop_words: DataFrame,
    as_of: date,
    serving: Warehouse,
) -> None:
    """Atomically update the dashboard to match a full ``publish_dashboard`` run over the store.

    All counts are recomputed on the first run, when the selections or stop words have changed, or
    when the store has been rewritten or has new ids at or below the high-water mark.
    """
    config = store.path, selections, stop_word_list(stop_words)
    config_hash = sha256(repr(config).encode()).hexdigest()
    commits = store.commits(POSTINGS)
    high_water_marks = {
        "store_commit": max(commits, default=0),
        "highest_id": store.last_id(),
    }
    grid = selections.grid(store.spark)
    with serving.commit() as commit:
        processed_commits = _get_reusable_commits(store, serving, config_hash, commits)
        occurrences = _read_new_adverts(
            store,
            selections,
            processed_commits,
            commits[len(processed_commits) :],
            commit,
        )
        adverts = dashboard.adverts_of(occurrences)
        affected_selections = (
            commit.spool(adverts.select(SELECTION).distinct())
            if processed_commits
            else grid
        )
        increments = {
            MENTION_COUNTS: dashboard.mention_counts(adverts, affected_selections),
            WORD_COUNTS: dashboard.word_counts(occurrences, stop_words),
            CARD_CANDIDATES: _select_card_candidates(
                adverts.filter(panels.title_contains_position())
            ),
        }
        mention_counts, word_counts, cards = (
            _write_incremental_counts(
                serving, commit, table, df, bool(processed_commits)
            )
            for table, df in increments.items()
        )

        position_filter = F.col("position").isin(
            collect_distinct_values(affected_selections, "position")
        )
        rankings = dashboard.ranking_panels(
            _sum_mention_counts(mention_counts.filter(position_filter))
        )
        published = serving.read(DASHBOARD, None if processed_commits else [])
        panel_dfs = [
            rankings.join(affected_selections, SELECTION, "semi"),
            dashboard.term_panel(
                _filter_word_counts(
                    word_counts.filter(position_filter), affected_selections
                )
            ),
            published.filter(~F.col("panel").isin(*_ALWAYS_REFRESHED_PANELS)).join(
                affected_selections, SELECTION, "anti"
            ),
            dashboard.day_panel(_sum_mention_counts(mention_counts), as_of),
            dashboard.latest_panel(cards, as_of),
            dashboard.salary_panel(grid, salaries),
        ]
        commit.replace(
            DASHBOARD, reduce(DataFrame.unionByName, panel_dfs).repartition(*SELECTION)
        )
        progress = create_literal_df(
            store.spark, [{"basis": config_hash, **high_water_marks}], PROGRESS.schema
        )
        commit.replace(PROGRESS, progress)


def _get_reusable_commits(
    store: PostingStore, serving: Warehouse, config_hash: str, commits: list[int]
) -> list[int]:
    """Return the already processed store commits whose counts can be reused."""
    progress = serving.read(PROGRESS, serving.commits(DASHBOARD)).first()
    if progress is None or progress.basis != config_hash:
        return []
    if (new_commits := store.appended_since(POSTINGS, progress.store_commit)) is None:
        return []
    # An out-of-order posting could be the first for an advert already counted under a later one.
    out_of_order = store.read(POSTINGS, new_commits).filter(
        F.col("id") <= progress.highest_id
    )
    return (
        [n for n in commits if n <= progress.store_commit]
        if out_of_order.isEmpty()
        else []
    )


def _read_new_adverts(
    store: PostingStore,
    selections: Selections,
    processed_commits: list[int],
    new_commits: list[int],
    commit: Commit,
) -> DataFrame:
    """Read adverts from the new commits, limiting ``firsts`` to selections they are new to."""
    occurrences, metrics = run_with_metrics(
        selections.sightings(store.read(POSTINGS, new_commits)),
        commit.spool,
        adverts=F.count("*"),
        positions=F.collect_set("position"),
    )
    if not processed_commits:
        return occurrences
    join_keys = ["advert_key", "position"]
    affected_selections = replace(selections, positions=tuple(metrics["positions"]))
    history = affected_selections.postings(
        store.read(POSTINGS, processed_commits)
    ).select(*join_keys, "country")
    candidates = BloomFilter.of(
        occurrences.select(join_keys), metrics["adverts"]
    ).passing(history, *join_keys)
    known_countries = candidates.groupBy(join_keys).agg(
        F.collect_set("country").alias("known_in")
    )
    new_entries = F.filter(
        "firsts", lambda x: ~F.array_contains(or_empty("known_in"), x["country"])
    )
    occurrences = occurrences.join(known_countries, join_keys, "left").withColumn(
        "firsts", new_entries
    )
    return commit.spool(occurrences.filter(F.size("firsts") > 0))


def _write_incremental_counts(
    serving: Warehouse,
    commit: Commit,
    table: Table,
    counts: DataFrame,
    incremental: bool,
) -> DataFrame:
    """Write new counts to ``table`` and return its full updated contents."""
    existing = serving.read(table)
    if incremental and len(serving.commits(table)) < MAX_PARTS:
        commit.append(table, counts)
        return existing.union(commit.written(table))
    if incremental:
        counts = _AGGREGATORS[table](existing.union(counts.select(existing.columns)))
    commit.replace(table, counts)
    return commit.written(table)


def _filter_word_counts(
    word_counts: DataFrame, affected_selections: DataFrame
) -> DataFrame:
    """Filter word counts to the affected selections."""
    # Safe to broadcast: one row per selection, bounded by the position and country lists.
    return (
        word_counts.withColumn("country", F.explode("countries"))
        .join(F.broadcast(affected_selections), SELECTION, "semi")
        .withColumn("countries", F.array("country"))
        .drop("country")
    )


def _sum_mention_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*SELECTION, "panel", "label").agg(
        F.sum("n").alias("n"),
        F.min("first_id").alias("first_id"),
        F.min_by("first_place", "first_id").alias("first_place"),
    )


def _sum_word_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("position", "countries", "token", "follower").agg(
        F.sum("n").alias("n")
    )


def _select_card_candidates(adverts: DataFrame) -> DataFrame:
    return top_k(adverts, [*SELECTION, "date_posted"], ["id"], panels.LATEST_CARDS)


_AGGREGATORS = {
    MENTION_COUNTS: _sum_mention_counts,
    WORD_COUNTS: _sum_word_counts,
    CARD_CANDIDATES: _select_card_candidates,
}
