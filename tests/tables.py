"""Helpers for building small input tables. All companies, adverts and pages are synthetic."""

from datetime import datetime
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hirelens.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

_TERMS = {
    "data": ["SQL", "Python", "Excel", " R ", "C#", "C++", ".NET"],
    "engineering": [" CAD ", "Lean", "Python"],
    "soft": ["Teamwork", "Planning"],
}

LOOKUP_TABLES = {
    "countries": [
        {"country": "Canada", "country_ord": 1, "host_prefix": "ca"},
        {"country": "Spain", "country_ord": 0, "host_prefix": "es"},
    ],
    "positions": [
        {"position": "Data Analyst", "position_ord": 0, "family": "data"},
        {"position": "Test Engineer", "position_ord": 1, "family": "engineering"},
    ],
    "skill_terms": [
        {"version": version, "family": family, "ord": ordinal, "term": term}
        for version in ("backfill", "daily")
        for family, terms in _TERMS.items()
        for ordinal, term in enumerate(terms)
    ],
    "stop_words": [{"word": word} for word in ("a", "and", "the", "it", "we'll")],
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    columns = (column.split() for column in INPUT_SCHEMAS[name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Any table missing from ``tables`` is written empty."""
    for name in INPUT_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _texts(advert: object) -> dict:
    return {
        "position": "Data Analyst",
        "country": "Canada",
        "job_title": "Senior Data Analyst",
        "job_location": "Lakeside",
        "company": "Oak & Elm",
        "job_description": f"Advert {advert} needs SQL",
        "job_url": job_url(advert),
    }


def make_stored_posting(posting_id: int, advert: object = None, **overrides) -> dict:
    """Build a ``stored_postings`` row. Pass the same ``advert`` to create duplicate postings."""
    skill_fields = {"technical_skills": "['SQL']", "soft_skills": "[]"}
    text_fields = _texts(posting_id if advert is None else advert)
    return {
        "id": posting_id,
        **text_fields,
        "date_posted": "01/08/2022",
        **skill_fields,
        **overrides,
    }


def make_arrival(
    arrival_id: int, advert: object = None, day: int = 1, **overrides
) -> dict:
    """Build a ``raw_postings`` feed row collected at 23:30 on the given day of September 2022."""
    text_fields = _texts(arrival_id if advert is None else advert)
    run_ts = datetime(2022, 9, day, 23, 30)
    return {
        "arrival_id": arrival_id,
        **text_fields,
        "posted_label": "Today",
        "run_ts": run_ts,
        **overrides,
    }


def make_crawl(crawl_id: int, kind: str = "daily", day: int = 1) -> dict:
    return {
        "crawl_id": crawl_id,
        "kind": kind,
        "started_at": datetime(2022, 9, day, 23, 30),
    }


def make_fetch(
    fetch_id: int, crawl_id: int, url: str, html: str | None, **overrides
) -> dict:
    row = {"fetch_id": fetch_id, "crawl_id": crawl_id, "url": url, "html": html}
    return {**row, "fetched_at": datetime(2022, 9, 1, 23, 40), **overrides}


def job_url(advert: object, host: str = "ca") -> str:
    return f"https://{host}.example.com/viewjob?jk={advert}"


def search_url(
    kind: str = "daily", position: str = "data analyst", host: str = "ca"
) -> str:
    last_day_filter = "&fromage=1" if kind == "daily" else ""
    return f"https://{host}.example.com/jobs?q={position}&sort=date{last_day_filter}"


def card(advert: object, company: str = "Oak & Elm", age: str = "3 days ago") -> str:
    return (
        '<div class="job_seen_beacon"><table><tbody><tr><td class="resultContent"><div><h2>'
        f'<a href="/viewjob?jk={advert}"><span>Senior Data Analyst</span></a></h2></div>'
        f'<span class="companyName">{escape(company)}</span>'
        '<div class="companyLocation">Lakeside</div></td></tr></tbody></table>'
        f'<span class="date"><span>Posted</span>{age}</span></div>'
    )


def pagination(*items: object) -> str:
    return f'<ul class="pagination-list">{"".join(f"<li>{item}</li>" for item in items)}</ul>'


def make_detail_page(description: str) -> str:
    return f'<html><body><div class="jobsearch-jobDescriptionText">{description}</div><p>Report'


def make_crawl_tables(
    kind: str, adverts_by_crawl: dict[int, str]
) -> dict[str, list[dict]]:
    """Build crawl tables: one search page per crawl, one card and detail page per advert letter."""
    tables = {"crawls": [], "search_pages": [], "detail_pages": []}
    for crawl_id, adverts in adverts_by_crawl.items():
        search_html = "".join(map(card, adverts))
        tables["crawls"].append(make_crawl(crawl_id, kind, day=10))
        tables["search_pages"].append(
            make_fetch(crawl_id, crawl_id, search_url(kind), search_html)
        )
        for advert in adverts:
            fetch_id = len(tables["detail_pages"])
            detail_html = make_detail_page(f"{advert} SQL")
            tables["detail_pages"].append(
                make_fetch(fetch_id, crawl_id, job_url(advert), detail_html)
            )
    return tables
