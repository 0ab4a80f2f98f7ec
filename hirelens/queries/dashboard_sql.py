"""DuckDB SQL equivalents of the queries in ``dashboard``.

The panel queries read three CTEs defined by ``_scope_ctes``: ``selections``, their ``adverts``,
and ``report``, which holds the as-of date.
"""

from hirelens.queries.shared_sql import (
    ADVERT_COLUMNS,
    POSTINGS,
    SELECTIONS,
    STOP_WORDS,
    TEXT_COLUMNS,
    TOKENS,
    VALID_ARRIVALS,
    selection_adverts,
    with_skill_tags,
)


def _scope_ctes(
    selections: str, postings: str = POSTINGS, as_of: str = "2022-08-28"
) -> str:
    return f"""
    WITH report AS (SELECT DATE '{as_of}' AS as_of), selections AS {selections},
        adverts AS {selection_adverts(postings, "selections")}"""


_ALL_SELECTIONS_CTES = _scope_ctes(SELECTIONS)
_DEFAULT_SELECTION_CTES = _scope_ctes(
    "(SELECT 'Data Analyst' AS position, 'Canada' AS country)"
)


def _rank(order_by: str) -> str:
    return f"(row_number() OVER (PARTITION BY position, country ORDER BY {order_by}))::INT AS rank"


def _top_skills(column: str) -> str:
    return f"""(
        SELECT position, country, {_rank("count(*) DESC, min([id, place])")}, skill,
            count(*) AS jobs
        FROM (
            SELECT *, unnest({column}) AS skill, generate_subscripts({column}, 1) AS place
            FROM adverts
        )
        GROUP BY position, country, skill
        QUALIFY rank <= 10
    )"""


def _top_values(column: str) -> str:
    return f"""(
        SELECT position, country, {_rank("count(*) DESC, min(id)")}, {column}, count(*) AS jobs
        FROM adverts
        GROUP BY position, country, {column}
        QUALIFY rank <= 10
    )"""


def _log_likelihood_term(count: str, row_total: str, column_total: str) -> str:
    ratio = f"({count})::DOUBLE * total / (({row_total})::DOUBLE * ({column_total}))"
    return f"CASE WHEN {count} > 0 THEN ({count}) * ln({ratio}) ELSE 0 END"


_HEADLINES = """(
    SELECT position, country, coalesce(jobs, 0) AS jobs,
        if(country = 'All Countries', '', salary) AS salary,
        if(country = 'All Countries', '', url) AS salary_url
    FROM selections
    LEFT JOIN (SELECT position, country, count(*) AS jobs FROM adverts GROUP BY ALL)
        USING (position, country)
    LEFT JOIN (
        SELECT DISTINCT ON (position, country) * FROM salaries
        ORDER BY salary NULLS LAST, url NULLS LAST
    ) USING (position, country)
)"""

_DAYS = """(
    SELECT position, country, date_posted, count(*) AS jobs
    FROM adverts
    WHERE date_posted BETWEEN '2022-06-15' AND (SELECT as_of + 1 FROM report)
    GROUP BY ALL
)"""

_CARDS = f"""(
    SELECT position, country, {_rank("date_posted DESC, id")}, id, job_title, job_url, company,
        job_location, date_posted::VARCHAR AS posted,
        array_to_string(coalesce(technical_skills, []) || coalesce(soft_skills, []), ', ') AS skills
    FROM adverts
    WHERE date_posted <= (SELECT as_of FROM report) AND contains(job_title, position)
    QUALIFY rank <= 6
)"""

_WORDS_AND_PAIRS = f"""
tokens AS (
    SELECT position, country, id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT position, country, id, {TOKENS} AS found FROM adverts)
), counted AS (
    SELECT *, lower(token) AS form FROM tokens WHERE lower(token) NOT IN {STOP_WORDS}
), merged AS (
    SELECT position, country, id, place, coalesce(singular, form) AS word,
        if(singular IS NULL, token, left(token, -1)) AS spelling
    FROM counted LEFT JOIN (
        SELECT DISTINCT position, country, form AS singular, form || 's' AS form
        FROM counted WHERE form NOT LIKE '%s'
    ) USING (position, country, form)
), words AS (
    SELECT position, country, word, first(spelling ORDER BY uses DESC, spelling) AS term,
        sum(uses)::BIGINT AS n
    FROM (SELECT position, country, word, spelling, count(*) AS uses FROM merged GROUP BY ALL)
    GROUP BY ALL
), neighbours AS (
    SELECT position, country, x.word AS word1, y.word AS word2, count(*) AS n
    FROM merged x
    JOIN (SELECT * REPLACE (place - 1 AS place) FROM merged) y USING (position, country, id, place)
    GROUP BY ALL
), pairs AS (
    SELECT position, country, word1, word2, term1, term2, n,
        CASE WHEN total IN (a, b) THEN 0 ELSE 2 * (
            {_log_likelihood_term("n", "a", "b")} + {_log_likelihood_term("a - n", "a", "total - b")}
            + {_log_likelihood_term("b - n", "total - a", "b")}
            + {_log_likelihood_term("total - a - b + n", "total - a", "total - b")}
        ) END AS score
    FROM neighbours
    JOIN words AS x (position, country, word1, term1, a) USING (position, country, word1)
    JOIN words AS y (position, country, word2, term2, b) USING (position, country, word2)
    JOIN (SELECT position, country, sum(n)::BIGINT AS total FROM words GROUP BY ALL)
        USING (position, country)
    WHERE round(score, 6) > 30
)"""

_WORD_CLOUD = f"""(
    WITH used AS (
        SELECT position, country, word, sum(n)::BIGINT AS in_pairs
        FROM (SELECT position, country, unnest([word1, word2]) AS word, n FROM pairs)
        GROUP BY ALL
    ), candidates AS (
        SELECT position, country, term, n - coalesce(in_pairs, 0) AS n
        FROM words LEFT JOIN used USING (position, country, word)
        UNION ALL SELECT position, country, term1 || ' ' || term2, n FROM pairs
    )
    SELECT position, country, {_rank("n DESC, term")}, term, n,
        n / max(n) OVER (PARTITION BY position, country) AS weight
    FROM candidates
    WHERE n > 0
    QUALIFY rank <= 200
)"""

_PANELS = f"""(
    SELECT position, country, 'count' AS panel, 1 AS rank, NULL::VARCHAR AS label, jobs AS n,
        NULL::VARCHAR AS url, NULL::VARCHAR[] AS details
    FROM {_HEADLINES}
    UNION ALL SELECT position, country, 'salary', 1, salary, NULL, salary_url, NULL
    FROM {_HEADLINES}
    UNION ALL SELECT position, country, 'technical', rank, skill, jobs, NULL, NULL
    FROM {_top_skills("technical_skills")}
    UNION ALL SELECT position, country, 'soft', rank, skill, jobs, NULL, NULL
    FROM {_top_skills("soft_skills")}
    UNION ALL SELECT position, country, 'company', rank, company, jobs, NULL, NULL
    FROM {_top_values("company")}
    UNION ALL SELECT position, country, 'location', rank, job_location, jobs, NULL, NULL
    FROM {_top_values("job_location")}
    UNION ALL
    SELECT position, country, 'day', {_rank("date_posted")}, date_posted::VARCHAR, jobs, NULL, NULL
    FROM {_DAYS}
    UNION ALL SELECT position, country, 'latest', rank, job_title, NULL, job_url,
        [company, job_location, posted, skills]
    FROM {_CARDS}
    UNION ALL SELECT position, country, 'term', rank, term, n, NULL, NULL
    FROM {_WORD_CLOUD}
)"""

DEFAULT_PANELS = f"""
{_DEFAULT_SELECTION_CTES}, {_WORDS_AND_PAIRS}
SELECT * EXCLUDE (position, country) FROM {_PANELS}
"""
ALL_PANELS = f"{_ALL_SELECTIONS_CTES}, {_WORDS_AND_PAIRS} SELECT * FROM {_PANELS}"
HEADLINES = f"{_ALL_SELECTIONS_CTES} SELECT * FROM {_HEADLINES}"
TOP_TECHNICAL_SKILLS = (
    f"{_ALL_SELECTIONS_CTES} SELECT * FROM {_top_skills('technical_skills')}"
)
TOP_SOFT_SKILLS = f"{_ALL_SELECTIONS_CTES} SELECT * FROM {_top_skills('soft_skills')}"
TOP_COMPANIES = f"{_ALL_SELECTIONS_CTES} SELECT * FROM {_top_values('company')}"
DAILY_JOB_COUNTS = f"{_ALL_SELECTIONS_CTES} SELECT * FROM {_DAYS}"
LATEST_JOB_CARDS = f"{_ALL_SELECTIONS_CTES} SELECT * FROM {_CARDS}"
TERM_COUNTS = f"{_ALL_SELECTIONS_CTES}, {_WORDS_AND_PAIRS} SELECT * FROM words"
COLLOCATIONS = f"{_ALL_SELECTIONS_CTES}, {_WORDS_AND_PAIRS} SELECT * EXCLUDE (term1, term2) FROM pairs"
WORD_CLOUD_TERMS = (
    f"{_ALL_SELECTIONS_CTES}, {_WORDS_AND_PAIRS} SELECT * FROM {_WORD_CLOUD}"
)

TOP_LOCATIONS = f"""
{_ALL_SELECTIONS_CTES}
SELECT t.*, t.jobs / h.jobs AS share_of_all,
    t.jobs / sum(t.jobs) OVER (PARTITION BY position, country) AS share_of_top
FROM {_top_values("job_location")} t JOIN {_HEADLINES} h USING (position, country)
"""

SELECTION_POSTINGS = f"""
SELECT scope, id, {TEXT_COLUMNS}, date_posted, coalesce(technical_skills, []) AS technical_skills,
    coalesce(soft_skills, []) AS soft_skills
FROM (SELECT *, unnest(['Canada', 'All Countries']) AS scope FROM {POSTINGS})
WHERE position = 'Data Analyst' AND scope IN (country, 'All Countries')
QUALIFY id = min(id) OVER (PARTITION BY scope, {ADVERT_COLUMNS})
"""

ANSWERED_REQUESTS = f"""
SELECT * FROM ({ALL_PANELS}) JOIN (
    VALUES (1, 'Data Analyst', 'Canada'), (2, 'Backend Developer', 'All Countries'),
        (3, 'Clinical Engineer', 'Jordan'), (4, 'data analyst', 'Canada')
) requests(request_no, position, country) USING (position, country)
"""

SELECTED_ADVERTS = f"""
{_ALL_SELECTIONS_CTES}
SELECT position, country, id, job_title, company, date_posted, technical_skills FROM adverts
"""

_STORE_WITH_FEED = f"""(
    SELECT * FROM {POSTINGS}
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM stored_postings)
        + row_number() OVER (ORDER BY arrival_id), {TEXT_COLUMNS}, run_date, technical, soft
    FROM {with_skill_tags(VALID_ARRIVALS)}
)"""
PANELS_AFTER_FEED = f"""
{_scope_ctes(SELECTIONS, _STORE_WITH_FEED, "2022-09-28")}, {_WORDS_AND_PAIRS}
SELECT * FROM {_PANELS}
"""

_DATABASE_REQUESTS = """(
    VALUES (1, 'Data Analyst', 'Canada'), (2, 'Backend Developer', 'All Countries'),
        (3, 'Data Analyst ', 'All Countries'), (4, 'Data Analyst', 'Canada'' OR ''a''=''a')
) requests(request_no, position, country)"""
REQUESTED_PANELS = f"""
{_scope_ctes(f"(SELECT position, country FROM {_DATABASE_REQUESTS})")}, {_WORDS_AND_PAIRS}
SELECT * FROM {_PANELS} JOIN {_DATABASE_REQUESTS} USING (position, country)
"""
