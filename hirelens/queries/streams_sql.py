"""DuckDB SQL equivalents of the queries in ``streams`` after the full feed is processed."""

from hirelens.queries.shared_sql import (
    ADVERT_COLUMNS,
    ARRIVALS,
    IS_VALID,
    TEXT_COLUMNS,
    VALID_ARRIVALS,
    with_skill_tags,
)

_DAILY_POSTINGS = f"(SELECT DISTINCT {TEXT_COLUMNS}, run_date FROM {VALID_ARRIVALS})"

INGESTED_POSTINGS_WITHOUT_IDS = f"""
SELECT {TEXT_COLUMNS}, run_date AS date_posted, technical AS technical_skills, soft AS soft_skills
FROM {with_skill_tags(_DAILY_POSTINGS)}
"""

INGEST_REPORT = f"""
WITH days AS (
    SELECT run_date, sum(copies)::BIGINT AS collected, collected - count(*) AS duplicates,
        count(*) FILTER (NOT {IS_VALID}) AS rejected, count(*) FILTER ({IS_VALID}) AS added
    FROM (SELECT run_date, {TEXT_COLUMNS}, count(*) AS copies FROM {ARRIVALS} GROUP BY ALL)
    GROUP BY run_date
)
SELECT *, (sum(added) OVER (ORDER BY run_date))::BIGINT - added AS rows_before,
    rows_before + added AS rows_after
FROM days
"""

DAILY_COUNTS = f"""
WITH listings AS (
    SELECT DISTINCT {TEXT_COLUMNS}, run_date, min(run_date) OVER (PARTITION BY {TEXT_COLUMNS}) AS first_day
    FROM {VALID_ARRIVALS}
)
SELECT position, country, run_date, count(*) AS listed,
    count(*) FILTER (run_date = first_day) AS new_jobs
FROM listings
GROUP BY ALL
"""

_LISTED_ADVERTS = f"""(
    SELECT position, {ADVERT_COLUMNS}, min(arrival_id) AS arrival_id
    FROM {VALID_ARRIVALS} SEMI JOIN positions USING (position)
    GROUP BY ALL
)"""

TOP_SKILLS = f"""
SELECT position, (row_number() OVER by_jobs)::INT AS rank, skill, count(*) AS jobs
FROM (
    SELECT *, unnest(technical) AS skill, generate_subscripts(technical, 1) AS place
    FROM {with_skill_tags(_LISTED_ADVERTS)}
)
GROUP BY position, skill
WINDOW by_jobs AS (PARTITION BY position ORDER BY count(*) DESC, min([arrival_id, place]))
QUALIFY rank <= 10
"""

NEW_ADVERTS = f"SELECT {ADVERT_COLUMNS} FROM {VALID_ARRIVALS} EXCEPT SELECT {ADVERT_COLUMNS} FROM stored_postings"

LATEST_JOBS = f"""
SELECT position, country, (row_number() OVER newest_first)::INT AS rank, arrival_id, job_title,
    company, job_location, job_url, run_date AS date_posted
FROM (
    SELECT * FROM {VALID_ARRIVALS} QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY {TEXT_COLUMNS})
)
WHERE run_date <= '2022-09-28' AND contains(job_title, position)
WINDOW newest_first AS (PARTITION BY position, country ORDER BY run_date DESC, arrival_id)
QUALIFY rank <= 6
"""

LISTING_SPELLS = f"""
WITH days AS (
    SELECT job_url, run_date AS day, count(*) AS n,
        run_date - lag(run_date) OVER (PARTITION BY job_url ORDER BY run_date) AS gap
    FROM {ARRIVALS}
    WHERE job_url IS NOT NULL
    GROUP BY job_url, run_date
), spells AS (
    SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY job_url ORDER BY day) AS spell FROM days
)
SELECT job_url, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days_seen,
    sum(n)::BIGINT AS sightings
FROM spells
GROUP BY job_url, spell
"""
