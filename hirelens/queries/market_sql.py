"""DuckDB SQL equivalents of the queries in ``market``."""

from hirelens.queries.shared_sql import (
    ADVERT_COLUMNS,
    ADVERTS,
    EMPLOYER_NAMES,
    POSITION_ADVERTS,
    POSTINGS,
    SELECTION_ADVERTS,
    SELECTIONS,
    STOP_WORDS,
    TEXT_COLUMNS,
    TOKENS,
)

MARKET_CUBE = f"""
SELECT grouping(p.position, p.country, p.month)::INT AS level,
    coalesce(p.position, '(all)') AS position, coalesce(p.country, '(all)') AS country,
    coalesce(p.month, '(all)') AS month, count(*) AS postings,
    count(DISTINCT ({ADVERT_COLUMNS})) AS adverts, count(DISTINCT company) AS companies
FROM (SELECT *, coalesce(strftime(date_posted, '%Y-%m'), 'unknown') AS month FROM {POSTINGS}) p
GROUP BY CUBE (p.position, p.country, p.month)
HAVING count(*) > 0
"""

COMPANY_PROFILES = f"""
WITH adverts AS {ADVERTS}, spread AS (
    SELECT company, count(*) AS postings, count(DISTINCT ({ADVERT_COLUMNS})) AS adverts,
        count(DISTINCT position) AS positions, count(DISTINCT country) AS countries,
        count(DISTINCT job_location) AS locations
    FROM stored_postings
    GROUP BY company
), by_position AS (
    SELECT company, first(position ORDER BY n DESC, position) AS top_position
    FROM (SELECT company, position, count(*) AS n FROM adverts GROUP BY ALL)
    GROUP BY company
), skills AS (
    SELECT company, unnest(list_distinct(technical_skills)) AS skill FROM adverts
), by_skill AS (
    SELECT company, first(skill ORDER BY n DESC, skill) AS top_skill
    FROM (SELECT company, skill, count(*) AS n FROM skills GROUP BY ALL)
    GROUP BY company
)
SELECT * FROM spread JOIN by_position USING (company) LEFT JOIN by_skill USING (company)
"""

ADVERT_LIFETIMES = f"""
WITH sightings AS (
    SELECT min(id) OVER (PARTITION BY {ADVERT_COLUMNS}) AS id,
        CASE WHEN date_posted BETWEEN '2022-06-15' AND '2022-08-29' THEN date_posted END AS day
    FROM {POSTINGS}
)
SELECT id, count(*) AS postings, count(DISTINCT day)::INT AS days_listed, min(day) AS first_date,
    max(day) AS last_date, (max(day) - min(day))::INT AS span_days,
    max(nullif(gap, 0))::INT AS longest_gap
FROM (SELECT *, day - lag(day) OVER (PARTITION BY id ORDER BY day) AS gap FROM sightings)
GROUP BY id
"""

POSITION_OVERLAP = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY position) AS adverts
    FROM (SELECT DISTINCT position, {ADVERT_COLUMNS} FROM stored_postings)
)
SELECT a.position AS position_a, b.position AS position_b, count(*) AS shared,
    a.adverts AS adverts_a, b.adverts AS adverts_b,
    count(*) / (a.adverts + b.adverts - count(*)) AS jaccard
FROM members a JOIN members b USING ({ADVERT_COLUMNS})
WHERE a.position < b.position
GROUP BY a.position, b.position, a.adverts, b.adverts
"""

DAILY_TREND = f"""
WITH series AS (
    SELECT position, country, DATE '2022-06-15' + unnest(range(76))::INT AS day FROM {SELECTIONS}
), counts AS (
    SELECT position, country, day, count(id) AS jobs
    FROM series LEFT JOIN (SELECT *, date_posted AS day FROM {SELECTION_ADVERTS})
        USING (position, country, day)
    GROUP BY ALL
)
SELECT *, avg(jobs) OVER (by_day ROWS 6 PRECEDING) AS mean_7d,
    (sum(jobs) OVER by_day)::BIGINT AS running_jobs,
    NOT EXISTS (SELECT 1 FROM {POSTINGS} p WHERE p.date_posted = day) AS no_load
FROM counts
WINDOW by_day AS (PARTITION BY position, country ORDER BY day)
"""

DISTINCTIVE_TERMS = f"""
WITH adverts AS (
    SELECT *, count(*) OVER (PARTITION BY position) AS own, count(*) OVER () AS everything
    FROM {POSITION_ADVERTS}
), shares AS (
    SELECT position, word, count(DISTINCT id) AS jobs, jobs / own AS p,
        sum(jobs) OVER (PARTITION BY word) / everything AS q
    FROM (SELECT position, id, own, everything, lower(unnest({TOKENS})) AS word FROM adverts)
    WHERE word NOT IN {STOP_WORDS}
    GROUP BY position, word, own, everything
)
SELECT position, (row_number() OVER by_score)::INT AS rank, word, jobs, score
FROM (SELECT *, p * ln(p / q) AS score FROM shares WHERE p > q)
WINDOW by_score AS (PARTITION BY position ORDER BY round(score, 9) DESC, word)
QUALIFY rank <= 20
"""

REPOST_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT job_url AS a,
        min(job_url) OVER (PARTITION BY job_title, job_location, company, job_description) AS b
    FROM stored_postings
    WHERE job_description <> ''
), reachable (job_url, other) AS (
    SELECT job_url, job_url FROM stored_postings
    UNION
    SELECT job_url, b
    FROM reachable JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = other
)
SELECT id, min(id) OVER vacancy AS group_id, count(*) OVER vacancy AS group_rows,
    count(DISTINCT job_url) OVER vacancy AS group_urls
FROM stored_postings
JOIN (SELECT job_url, min(other) AS first_url FROM reachable GROUP BY job_url) USING (job_url)
WINDOW vacancy AS (PARTITION BY first_url)
"""

BI_ADVERT_VIEW = f"""
WITH adverts AS (
    SELECT *, count(*) OVER (PARTITION BY {TEXT_COLUMNS}) AS postings, date_posted AS day
    FROM {POSTINGS}
    QUALIFY id = min(id) OVER (PARTITION BY {TEXT_COLUMNS})
), figures AS (
    SELECT DISTINCT ON (position, country) * FROM salaries
    ORDER BY salary NULLS LAST, url NULLS LAST
)
SELECT id, day, job_title, job_url, postings, position, country, company, job_location,
    if(country = 'All Countries', '', salary) AS salary,
    if(country = 'All Countries', '', url) AS salary_url,
    dayname(day) AS weekday, date_trunc('week', day)::DATE AS week,
    strftime(day, '%Y-%m') AS month, day BETWEEN '2022-06-15' AND '2022-08-29' AS in_chart_range,
    coalesce(array_to_string(list_sort(list_distinct(technical_skills)), ', '), '')
        AS technical_skills,
    coalesce(array_to_string(list_sort(list_distinct(soft_skills)), ', '), '') AS soft_skills
FROM adverts LEFT JOIN figures USING (position, country)
"""

COMPANY_ALIASES = rf"""
WITH spellings AS (
    SELECT company, count(*) AS adverts,
        trim(regexp_replace(lower(nfc_normalize(company)), '[\pZ\t-\r\x85]+', ' ', 'g'))
            AS company_key
    FROM {ADVERTS}
    GROUP BY company
)
SELECT *, first(company) OVER (PARTITION BY company_key ORDER BY adverts DESC, company) AS employer,
    count(*) OVER (PARTITION BY company_key) AS spellings,
    sum(adverts) OVER (PARTITION BY company_key)::BIGINT AS employer_adverts
FROM spellings
"""

REGIONAL_DEMAND = rf"""
WITH places AS (
    SELECT position, country,
        trim(regexp_replace(job_location, '\+[0-9]+ locations$', ''), ' ') AS place
    FROM (SELECT DISTINCT {TEXT_COLUMNS} FROM stored_postings)
), counts AS (
    SELECT position, country, regexp_extract(place, '(?s)^.*, (.*)$', 1) AS region,
        CASE WHEN place = 'Remote' THEN 'remote' WHEN place ^@ 'Hybrid in ' THEN 'hybrid'
            WHEN place = '' THEN 'unknown' ELSE 'on_site' END AS work_mode,
        count(*) AS jobs
    FROM places
    GROUP BY ALL
)
SELECT *, jobs / sum(jobs) OVER (PARTITION BY position, country) AS share FROM counts
"""

EMPLOYER_MENTIONS = f"""
SELECT name AS company, count(*) FILTER (poster = name) AS own_adverts,
    count(*) FILTER (poster <> name) AS other_adverts,
    count(DISTINCT poster) FILTER (poster <> name) AS other_companies
FROM (SELECT company AS poster, lower(job_description) AS text FROM {ADVERTS})
JOIN {EMPLOYER_NAMES} ON contains(text, needle)
GROUP BY name
"""
