"""Command-line interface: ``python -m hirelens <command> ...``.

Each command is a function below. Its parameters after the session become its CLI options.
"""

import argparse
import inspect
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import queries
from hirelens.operators.dashboard import dashboard_panels
from hirelens.operators.known_adverts import get_arrival_history
from hirelens.operators.lists import collect_distinct_values
from hirelens.operators.selections import ALL_COUNTRIES, SELECTION, Selections
from hirelens.plans import (
    bi_dataset,
    crawl_loads,
    current_adverts,
    dashboard_updates,
    database_dashboard,
    database_loads,
    database_sync,
    exports,
    feed_loads,
    imports,
    maintenance,
    serving,
)
from hirelens.queries.defaults import COUNTRY, POSITION
from hirelens.schemas import BACKFILL, DAILY, FETCH_LOGS
from hirelens.session import build_session
from hirelens.sources.catalog import AdvertTable, CatalogTable, read_dashboard_postings
from hirelens.sources.database import DatabaseTable
from hirelens.sources.inputs import Inputs
from hirelens.sources.starter_lists import write_seed_tables
from hirelens.sources.store import POSTINGS, REJECTS, PostingStore
from hirelens.sources.warehouse import Warehouse
from hirelens.sources.web_archive import WebArchive
from hirelens.streaming import ingest as streaming_ingest
from hirelens.streaming.card_details import match_card_details
from hirelens.streaming.daily_counts import update_daily_counts
from hirelens.streaming.latest_jobs import FIRST_ARRIVALS, update_latest_jobs
from hirelens.streaming.listing_spells import LISTING_SPELLS, update_listing_spells
from hirelens.streaming.micro_batches import read_landing_stream
from hirelens.streaming.new_adverts import ANNOUNCEMENTS, announce_new_adverts
from hirelens.streaming.top_skills import update_top_skills

_FEED_LOADERS = {
    "strict": feed_loads.append_strictly,
    "quarantine": feed_loads.append_with_quarantine,
    "merge": feed_loads.merge_into_days,
}

_INCREMENTAL_TABLES = [
    POSTINGS,
    REJECTS,
    ANNOUNCEMENTS,
    FIRST_ARRIVALS,
    LISTING_SPELLS,
    current_adverts.CURRENT_ADVERTS,
]

_OPTIONS = {
    "data": {"required": True, "help": "the folder with the input tables"},
    "store": {"required": True, "help": "the folder of the posting store"},
    "target": {"required": True, "help": "the folder to write to"},
    "landing": {"required": True, "help": "the folder in which Parquet files arrive"},
    "archives": {
        "help": "a folder with the fetch logs as web archives (default: use --data)"
    },
    "statement": {
        "required": True,
        "help": "a SQL query on the tables postings and adverts",
    },
    "journal": {
        "required": True,
        "help": "the folder for the load's memory, rejects and report",
    },
    "rejects": {
        "help": "a folder for the rows that the database refuses (default: fail instead)"
    },
    "url": {"required": True, "help": "the JDBC address of the database"},
    "table": {"default": "job_postings", "help": "the database's table of postings"},
    "salaries": {"default": "salaries", "help": "the database's table of salaries"},
    "properties": {
        "help": "a TOML file of connection properties, such as user and password"
    },
    "skills": {"choices": ["arrays", "list-text"], "default": "arrays"},
    "published": {
        "required": True,
        "help": "the folder that the dashboard was published to",
    },
    "name": {
        "required": True,
        "choices": list(queries.get_query_registry()),
        "metavar": "QUERY",
    },
    "policy": {"choices": list(_FEED_LOADERS), "default": "quarantine"},
    "longest": {
        "action": "store_true",
        "help": "tag no skill that is only part of a longer one",
    },
    "crawls": {
        "nargs": "+",
        "type": int,
        "help": "crawl ids (default: all not yet loaded)",
    },
    "position": {"default": POSITION},
    "country": {"default": COUNTRY, "help": f"a country or '{ALL_COUNTRIES}'"},
    "as_of": {
        "type": date.fromisoformat,
        "default": datetime.now(UTC).date(),
        "help": "the day to report for, as YYYY-MM-DD (default: today)",
    },
    "output": {
        "help": "a new folder for the whole result as Parquet (default: print some rows)"
    },
    "rows": {"type": int, "default": 20, "help": "how many rows to print"},
}


def init_lists(spark: SparkSession, data: str) -> None:
    """Write seed tables of countries, positions, skills and stop words to an input directory."""
    write_seed_tables(Inputs(spark, data))


def migrate(spark: SparkSession, data: str, store: str) -> None:
    """Initialize a posting store from the legacy text store."""
    stored_postings = Inputs(spark, data).read("stored_postings")
    maintenance.migrate_store(stored_postings, PostingStore(spark, store))


def backfill(
    spark: SparkSession,
    data: str,
    archives: str | None,
    store: str,
    crawls: list[int] | None,
    longest: bool,
) -> None:
    """Load backfill crawls into the store."""
    inputs = Inputs(spark, data, archives, longest)
    target = PostingStore(spark, store)
    crawl_loads.load_backfill(inputs, target, _select_crawls(inputs, crawls, BACKFILL))


def daily_load(
    spark: SparkSession,
    data: str,
    archives: str | None,
    store: str,
    crawls: list[int] | None,
    longest: bool,
    rows: int,
) -> None:
    """Load daily crawls into the store and print the latest rows of the load report."""
    inputs = Inputs(spark, data, archives, longest)
    target = PostingStore(spark, store)
    crawl_loads.load_daily(inputs, target, _select_crawls(inputs, crawls, DAILY))
    target.read(crawl_loads.CRAWL_REPORT).orderBy(F.desc("crawl_id")).show(rows)


def export_archives(spark: SparkSession, data: str, target: str) -> None:
    """Write the fetch logs as web archives, which the crawl loads read with --archives."""
    Inputs(spark, data).archived(target)


def check_archives(spark: SparkSession, target: str, rows: int) -> None:
    """List the corrupt sections of the fetch logs' web archives."""
    for log in FETCH_LOGS:
        WebArchive(spark, f"{target}/{log}").damage().show(rows, truncate=False)


def check_feed(
    spark: SparkSession, data: str, store: str, output: str | None, rows: int
) -> None:
    """Classify the feed's adverts as new or already stored, without loading anything."""
    feed = Inputs(spark, data).read("raw_postings")
    _write_or_show(
        get_arrival_history(
            feed, read_dashboard_postings(_open_existing_store(spark, store))
        ),
        output,
        rows,
    )


def load_feed(
    spark: SparkSession, data: str, store: str, policy: str, longest: bool
) -> None:
    """Tag the raw postings feed with skills and load it into the store."""
    inputs = Inputs(spark, data, longest=longest)
    loader = _FEED_LOADERS[policy]
    loader(inputs.read("raw_postings"), PostingStore(spark, store), inputs.vocabulary())


def ingest(
    spark: SparkSession, data: str, store: str, landing: str, longest: bool, rows: int
) -> None:
    """Load the feed files that have arrived since the last run and print the latest audit rows."""
    feed = read_landing_stream(spark, "raw_postings", landing)
    target = PostingStore(spark, store)
    streaming_ingest.ingest(
        feed, target, Inputs(spark, data, longest=longest).vocabulary()
    )
    target.read(streaming_ingest.INGEST_REPORT).orderBy(F.desc("run_date")).show(rows)


def follow_feed(
    spark: SparkSession, data: str, store: str, landing: str, target: str, longest: bool
) -> None:
    """Update the streaming counts, rankings, announcements and listing periods from feed files."""
    feed = read_landing_stream(spark, "raw_postings", landing)
    warehouse = Warehouse(spark, target)
    announce_new_adverts(feed, warehouse, _open_existing_store(spark, store))
    update_daily_counts(feed, warehouse)
    update_top_skills(
        feed, warehouse, Inputs(spark, data, longest=longest).vocabulary()
    )
    update_latest_jobs(feed, warehouse)
    update_listing_spells(feed, warehouse)


def follow_crawl(spark: SparkSession, landing: str, target: str) -> None:
    """Join the job cards and descriptions streamed from search_pages and detail_pages."""
    streams = (
        read_landing_stream(spark, log, f"{landing}/{log}")
        for log in ("search_pages", "detail_pages")
    )
    match_card_details(*streams, Warehouse(spark, target))


def update_adverts(spark: SparkSession, data: str, store: str, target: str) -> None:
    """Upsert the feed into the current adverts table, which is bootstrapped from the store."""
    warehouse = Warehouse(spark, target)
    current_adverts.bootstrap_from_store(
        _open_existing_store(spark, store).postings(), warehouse
    )
    current_adverts.merge_feed(Inputs(spark, data).read("raw_postings"), warehouse)


def retag(spark: SparkSession, data: str, store: str, longest: bool) -> None:
    """Retag all stored postings with the current vocabulary."""
    vocabulary = Inputs(spark, data, longest=longest).vocabulary()
    maintenance.retag_store(_open_existing_store(spark, store), vocabulary)


def compact(spark: SparkSession, store: str) -> None:
    """Compact the store by removing duplicates that the dashboard never shows."""
    maintenance.compact_store(_open_existing_store(spark, store))


def consolidate(spark: SparkSession, store: str) -> None:
    """Consolidate small incremental commits in a store or a directory of streaming tables."""
    warehouse = Warehouse(spark, store)
    tables = [table for table in _INCREMENTAL_TABLES if warehouse.commits(table)]
    if not tables:
        raise SystemExit(f"There is nothing to consolidate in {store}")
    for table in tables:
        maintenance.consolidate(warehouse, table)


def catalog(spark: SparkSession, store: str) -> None:
    """Refresh the store's partitioned and bucketed tables, used by SQL and the dashboard."""
    for table_cls in (CatalogTable, AdvertTable):
        table_cls(_open_existing_store(spark, store)).update()


def sql(
    spark: SparkSession, store: str, statement: str, output: str | None, rows: int
) -> None:
    """Run a SQL query on the store's tables 'postings' and 'adverts'."""
    source = _open_existing_store(spark, store)
    for table in (CatalogTable(source), AdvertTable(source)):
        if not table.is_current():
            raise SystemExit(
                f"The table {table.name} is behind the store; run 'catalog' first"
            )
        table.register()
    _write_or_show(spark.sql(statement), output, rows)


def dashboard(
    spark: SparkSession,
    data: str,
    store: str,
    position: str,
    country: str,
    as_of: date,
    output: str | None,
    rows: int,
) -> None:
    """Compute every dashboard panel for one position and country."""
    inputs = Inputs(spark, data)
    postings = read_dashboard_postings(_open_existing_store(spark, store))
    lookups = inputs.read("salaries"), inputs.read("stop_words")
    panels = dashboard_panels(
        postings, Selections.of(position, country), *lookups, as_of
    )
    _write_or_show(panels.drop(*SELECTION).orderBy("rank", "panel"), output, rows)


def publish_dashboard(
    spark: SparkSession, data: str, store: str, target: str, as_of: date
) -> None:
    """Publish every dashboard panel for every position and country."""
    inputs = Inputs(spark, data)
    postings = read_dashboard_postings(_open_existing_store(spark, store))
    lookups = inputs.selections(), inputs.read("salaries"), inputs.read("stop_words")
    serving.publish_dashboard(postings, *lookups, as_of, Warehouse(spark, target))


def update_dashboard(
    spark: SparkSession, data: str, store: str, target: str, as_of: date
) -> None:
    """Publish the same as publish-dashboard, counting only what the store has gained since."""
    inputs = Inputs(spark, data)
    source = _open_existing_store(spark, store)
    lookups = inputs.selections(), inputs.read("salaries"), inputs.read("stop_words")
    dashboard_updates.update_dashboard(
        source, *lookups, as_of, Warehouse(spark, target)
    )


def serve(
    spark: SparkSession,
    published: str,
    position: str,
    country: str,
    output: str | None,
    rows: int,
) -> None:
    """Read the panels for one position and country from the published dashboard."""
    source = Warehouse(spark, published)
    if not source.commits(serving.DASHBOARD):
        raise SystemExit(f"There is no published dashboard in {published}")
    panels = serving.published_panels(source, position, country)
    _write_or_show(panels.orderBy("rank", "panel"), output, rows)


def refresh_skills(spark: SparkSession, data: str, store: str) -> None:
    """Update the published skill ranking with the postings loaded since the last refresh."""
    serving.refresh_top_skills(
        _open_existing_store(spark, store), Inputs(spark, data).selections()
    )


def publish_bi(
    spark: SparkSession, data: str, store: str, target: str, as_of: date
) -> None:
    """Publish the star schema for business-intelligence tools."""
    postings = _open_existing_store(spark, store).postings()
    salaries = Inputs(spark, data).read("salaries")
    bi_dataset.publish_bi_dataset(postings, salaries, as_of, Warehouse(spark, target))


def export_csv(spark: SparkSession, store: str, target: str) -> None:
    """Export the store as CSV for a database with array columns."""
    exports.export_array_literals(_open_existing_store(spark, store).postings(), target)


def export_database(
    spark: SparkSession,
    store: str,
    url: str,
    table: str,
    properties: str | None,
    skills: str,
    rejects: str | None,
) -> None:
    """Insert the postings missing from a database table, in a single transaction."""
    source = _open_existing_store(spark, store)
    target = _database_table(spark, url, table, properties)
    quarantine = Warehouse(spark, rejects) if rejects else None
    counts = exports.export_to_database(
        source, target, skills == "list-text", quarantine
    )
    print(f"The table had {counts.before} rows and now has {counts.after}.")


def import_database(
    spark: SparkSession,
    store: str,
    url: str,
    table: str,
    salaries: str,
    properties: str | None,
) -> None:
    """Import salaries and any text-format postings not yet in the store from a database."""
    source = _database_table(spark, url, table, properties)
    imported_count = imports.import_database(
        source, salaries, PostingStore(spark, store)
    )
    print(f"Imported {imported_count} postings.")


def load_database(
    spark: SparkSession,
    data: str,
    url: str,
    table: str,
    properties: str | None,
    journal: str,
    longest: bool,
    rows: int,
) -> None:
    """Load the feed into a database table with auto-generated ids and print the load report."""
    inputs = Inputs(spark, data, longest=longest)
    state_store = Warehouse(spark, journal)
    target = _database_table(spark, url, table, properties)
    database_loads.load_feed(
        inputs.read("raw_postings"), inputs.vocabulary(), target, state_store
    )
    state_store.read(database_loads.LOAD_REPORT).orderBy(F.desc("rows_after")).show(
        rows
    )


def sync_database(
    spark: SparkSession, store: str, url: str, table: str, properties: str | None
) -> None:
    """Sync new postings both ways between the store and a database table, using database ids."""
    target = _database_table(spark, url, table, properties)
    counts = database_sync.synchronise(_open_existing_store(spark, store), target)
    print(f"Sent {counts.sent} postings and received {counts.received}.")


def ask_database(
    spark: SparkSession,
    data: str,
    url: str,
    table: str,
    salaries: str,
    properties: str | None,
    position: str,
    country: str,
    as_of: date,
    output: str | None,
    rows: int,
) -> None:
    """Compute every dashboard panel for one position and country directly from a database."""
    source = _database_table(spark, url, table, properties)
    stop_words = Inputs(spark, data).read("stop_words")
    panels = database_dashboard.answer(
        source, salaries, [(position, country)], stop_words, as_of
    )
    _write_or_show(
        panels.drop("request_no", *SELECTION).orderBy("rank", "panel"), output, rows
    )


def query(
    spark: SparkSession, name: str, data: str, output: str | None, rows: int
) -> None:
    """Run a registered query on a directory of input tables."""
    _write_or_show(queries.get_query_registry()[name](spark, data), output, rows)


COMMANDS: list[Callable[..., None]] = [
    init_lists,
    migrate,
    backfill,
    daily_load,
    export_archives,
    check_archives,
    check_feed,
    load_feed,
    ingest,
    follow_feed,
    follow_crawl,
    update_adverts,
    retag,
    compact,
    consolidate,
    catalog,
    sql,
    dashboard,
    publish_dashboard,
    update_dashboard,
    serve,
    refresh_skills,
    publish_bi,
    export_csv,
    export_database,
    import_database,
    load_database,
    sync_database,
    ask_database,
    query,
]


def _open_existing_store(spark: SparkSession, path: str) -> PostingStore:
    """Open a store or exit if it is missing, so a mistyped path cannot publish empty results."""
    store = PostingStore(spark, path)
    if not store.commits(POSTINGS):
        raise SystemExit(f"There is no posting store in {path}")
    return store


def _database_table(
    spark: SparkSession, url: str, name: str, file: str | None
) -> DatabaseTable:
    """Build a DatabaseTable. Properties come from a file to keep passwords off the command line."""
    properties = tomllib.loads(Path(file).read_text(encoding="utf-8")) if file else {}
    return DatabaseTable(
        spark, url, name, {key: str(value) for key, value in properties.items()}
    )


def _select_crawls(
    inputs: Inputs, crawl_ids: list[int] | None, kind: str
) -> DataFrame | None:
    if crawl_ids is None:
        return None
    is_selected = F.col("crawl_id").isin(crawl_ids) & (F.col("kind") == kind)
    crawls = inputs.read("crawls").filter(is_selected)
    if unknown_ids := set(crawl_ids) - set(collect_distinct_values(crawls, "crawl_id")):
        raise SystemExit(f"These are not {kind} crawls: {sorted(unknown_ids)}")
    return crawls


def _write_or_show(df: DataFrame, output: str | None, rows: int) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hirelens", description="Job-market analytics on Spark."
    )
    parser.add_argument(
        "--master", help="such as 'local[*]' (default: that of spark-submit)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active SparkSession if there is one."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    command(SparkSession.getActiveSession() or build_session(master), **options)
