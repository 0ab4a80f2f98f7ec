"""DuckDB SQL equivalents of the queries in ``feed``."""

from hirelens.queries.shared_sql import (
    ADVERT_COLUMNS,
    ARRIVALS,
    EMPLOYER_NAMES,
    POSTINGS,
    TEXT_COLUMNS,
    longest_term_matches,
    with_skill_tags,
    with_family,
)

POSTED_DATES = f"""
WITH digits AS (
    SELECT arrival_id, run_date, ltrim(regexp_replace(
        translate(coalesce(posted_label, ''), '٠١٢٣٤٥٦٧٨٩', '0123456789'), '[^0-9]', '', 'g'
    ), '0') AS number
    FROM {ARRIVALS}
)
SELECT arrival_id,
    CASE WHEN length(number) > 2 THEN 30 ELSE least(('0' || number)::INT, 30) END AS age_days,
    run_date - age_days AS date_posted
FROM digits
"""

TAGGED_ARRIVALS = f"""
SELECT arrival_id, family, technical AS technical_skills, soft AS soft_skills
FROM {with_skill_tags(ARRIVALS)}
"""

LONGEST_MATCHES = f"""
WITH texts AS (
    SELECT arrival_id AS id, unnest(list_distinct([family, 'soft'])) AS family,
        lower(job_description) AS text
    FROM {with_family(ARRIVALS)}
)
SELECT arrival_id, a.family,
    coalesce(list(term ORDER BY ord, term) FILTER (t.family = a.family), []) AS technical_skills,
    coalesce(list(term ORDER BY ord, term) FILTER (t.family = 'soft'), []) AS soft_skills
FROM {with_family(ARRIVALS)} a LEFT JOIN {longest_term_matches("texts")} t ON id = arrival_id
GROUP BY arrival_id, a.family
"""

ARRIVAL_HISTORY = f"""
WITH in_search AS (
    SELECT {TEXT_COLUMNS}, min(id) AS first_id_in_search FROM stored_postings GROUP BY ALL
), anywhere AS (
    SELECT {ADVERT_COLUMNS}, min(id) AS first_id, first(date_posted ORDER BY id) AS first_posted,
        count(DISTINCT (position, country)) AS n
    FROM {POSTINGS}
    GROUP BY ALL
)
SELECT arrival_id, first_id, first_posted, coalesce(n, 0) AS searches, first_id_in_search,
    CASE WHEN first_id IS NULL THEN 'new' WHEN first_id_in_search IS NULL THEN 'other_search'
        ELSE 'repost' END AS status
FROM {ARRIVALS} LEFT JOIN anywhere USING ({ADVERT_COLUMNS}) LEFT JOIN in_search USING ({TEXT_COLUMNS})
"""

NAMED_EMPLOYERS = f"""
SELECT arrival_id, coalesce(list(name ORDER BY name) FILTER (name IS NOT NULL), []) AS employers
FROM (SELECT arrival_id, lower(job_description) AS text FROM {ARRIVALS})
LEFT JOIN {EMPLOYER_NAMES} ON contains(text, needle)
GROUP BY arrival_id
"""

FIRST_ARRIVALS = f"""
SELECT min(arrival_id) AS arrival_id, run_date,
    first(posted_label ORDER BY arrival_id) AS posted_label, count(*) AS copies
FROM {ARRIVALS}
GROUP BY run_date, {TEXT_COLUMNS}
"""
