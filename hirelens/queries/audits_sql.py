"""DuckDB reference SQL for the queries in ``audits``."""

from hirelens.queries.shared_sql import (
    DAY_FIRST,
    MONTH_FIRST,
    longest_term_matches,
    with_family,
)

# One row per stored description and applicable term family.
_TEXTS_BY_FAMILY = f"""(
    SELECT id, unnest(list_distinct([family, 'soft'])) AS family, lower(job_description) AS text
    FROM {with_family("stored_postings")}
)"""

VERSION_DIFF = f"""
WITH found AS (
    SELECT family, trim(term, ' ') AS skill, id,
        bool_or(version = 'backfill' AND contains(text, lower(term))) AS backfill,
        bool_or(version = 'daily' AND contains(text, lower(term))) AS daily
    FROM skill_terms LEFT JOIN {_TEXTS_BY_FAMILY} USING (family)
    WHERE version IN ('backfill', 'daily')
    GROUP BY ALL
)
SELECT family, skill, count(*) FILTER (backfill) AS backfill_rows,
    count(*) FILTER (daily) AS daily_rows,
    count(*) FILTER (backfill AND NOT daily) AS only_backfill,
    count(*) FILTER (daily AND NOT backfill) AS only_daily
FROM found
GROUP BY ALL
"""

NESTED_TERMS = f"""
WITH found AS (
    SELECT family, term, count(*) FILTER (contains(text, lower(term))) AS found_rows
    FROM skill_terms LEFT JOIN {_TEXTS_BY_FAMILY} USING (family)
    WHERE version = 'daily'
    GROUP BY ALL
)
SELECT family, term, found_rows, count(id) AS standalone_rows, found_rows - count(id) AS nested_rows
FROM found LEFT JOIN {longest_term_matches(_TEXTS_BY_FAMILY)} USING (family, term)
GROUP BY family, term, found_rows
"""


def _mark_word_boundaries(text: str) -> str:
    """Build SQL that marks both ends of ``text`` and both sides of each non-alphanumeric char."""
    marked = rf"regexp_replace({text}, '[^\pL\pN]', chr(1) || '\0' || chr(1), 'g')"
    return f"chr(1) || {marked} || chr(1)"


MATCH_AUDIT = f"""
WITH terms AS (
    SELECT *, {_mark_word_boundaries("trim(lower(term), ' ')")} AS word
    FROM skill_terms
    WHERE version = 'daily'
), found AS (
    SELECT family, term, contains(text, lower(term)) AS part, contains(words, word) AS whole
    FROM terms
    LEFT JOIN (SELECT *, {_mark_word_boundaries("text")} AS words FROM {_TEXTS_BY_FAMILY}) USING (family)
)
SELECT family, term, count(*) FILTER (part) AS substring_rows, count(*) FILTER (whole) AS word_rows,
    count(*) FILTER (part AND NOT whole) AS false_hits,
    count(*) FILTER (whole AND NOT part) AS missed
FROM found
GROUP BY ALL
"""

HOST_WORDS = rf"""
WITH words AS (
    SELECT family, unnest(list_distinct(regexp_extract_all(text, '[\pL\pN]+'))) AS word
    FROM {_TEXTS_BY_FAMILY}
)
SELECT family, term, word, postings
FROM (SELECT family, word, count(*) AS postings FROM words GROUP BY ALL)
JOIN skill_terms USING (family)
WHERE version = 'daily' AND contains(word, lower(term)) AND word <> lower(term)
"""

LEGACY_SKILL_LOSS = """
WITH lists AS (
    SELECT 'technical' AS kind, technical_skills AS text FROM stored_postings
    UNION ALL SELECT 'soft', soft_skills FROM stored_postings
), labels AS (
    SELECT kind, false AS legacy, unnest(regexp_extract_all(text, '''([^'']*)''', 1)) AS label
    FROM lists
    UNION ALL
    SELECT kind, true, unnest([piece FOR piece IN string_split(text, '''') IF length(piece) >= 3])
    FROM lists
)
SELECT kind, label, count(*) FILTER (NOT legacy) AS occurrences,
    count(*) FILTER (legacy) AS legacy_occurrences
FROM labels
GROUP BY kind, label
HAVING occurrences <> legacy_occurrences
"""

DATE_AUDIT = f"""
WITH dated AS (
    SELECT country, date_posted AS text, {DAY_FIRST} AS day_first,
        coalesce(day_first, {MONTH_FIRST}) AS day
    FROM stored_postings
)
SELECT country,
    CASE WHEN text IS NULL THEN 'missing' WHEN day_first IS NOT NULL THEN 'day_first'
        WHEN day IS NOT NULL THEN 'month_first' ELSE 'unreadable' END AS reading,
    CASE WHEN day < '2022-06-15' THEN 'early' WHEN day <= '2022-08-28' THEN 'in_range'
        WHEN day = '2022-08-29' THEN 'tomorrow' WHEN day > '2022-08-29' THEN 'future'
        ELSE 'none' END AS placement,
    count(*) AS postings, min(day) AS first_date, max(day) AS last_date
FROM dated
GROUP BY ALL
"""
