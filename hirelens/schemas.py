"""Column groups and input table schemas.

An *advert* is what an employer published: title, location, company, description and URL. A
*posting* is one occurrence of an advert in the results of a *search*, a (position, country) pair.
Timestamps are UTC stored as ``timestamp_ntz``, so results do not depend on the session time zone.
"""

SEARCH_FIELDS = ("position", "country")
ADVERT_FIELDS = ("job_title", "job_location", "company", "job_description", "job_url")
TEXT_FIELDS = (*SEARCH_FIELDS, *ADVERT_FIELDS)
SKILL_FIELDS = ("technical_skills", "soft_skills")
POSTING_COLUMNS = ("id", *TEXT_FIELDS, "date_posted", *SKILL_FIELDS)

# Crawl types. Each has a skill vocabulary version with the same name.
BACKFILL = "backfill"
DAILY = "daily"

FETCH_LOGS = ("search_pages", "detail_pages")


def strings(*columns: str) -> str:
    """Return a DDL schema fragment that declares the given columns as strings."""
    return ", ".join(f"{column} string" for column in columns)


_FETCH_LOG_SCHEMA = "fetch_id bigint, crawl_id bigint, url string, fetched_at timestamp_ntz, html string"

INPUT_SCHEMAS = {
    "countries": "country string, country_ord bigint, host_prefix string",
    "positions": "position string, position_ord bigint, family string",
    "skill_terms": "version string, family string, ord bigint, term string",
    "stop_words": "word string",
    "salaries": strings(*SEARCH_FIELDS, "salary", "url"),
    "crawls": "crawl_id bigint, kind string, started_at timestamp_ntz",
    "search_pages": _FETCH_LOG_SCHEMA,
    "detail_pages": _FETCH_LOG_SCHEMA,
    "raw_postings": (
        f"arrival_id bigint, {strings(*TEXT_FIELDS)}, posted_label string, run_ts timestamp_ntz"
    ),
    "stored_postings": f"id bigint, {strings(*TEXT_FIELDS, 'date_posted', *SKILL_FIELDS)}",
}
