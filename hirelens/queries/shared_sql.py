"""DuckDB SQL fragments shared by multiple queries."""

ADVERT_COLUMNS = "job_title, job_location, company, job_description, job_url"
TEXT_COLUMNS = f"position, country, {ADVERT_COLUMNS}"

IS_VALID = """(
    position IS NOT NULL AND country IS NOT NULL AND job_title IS NOT NULL
    AND job_location IS NOT NULL AND company IS NOT NULL AND job_description IS NOT NULL
    AND job_url IS NOT NULL AND length(position) <= 255 AND length(country) <= 255
)"""

REJECT_REASON = """CASE
    WHEN position IS NULL THEN 'position_null'
    WHEN length(position) > 255 THEN 'position_too_long'
    WHEN country IS NULL THEN 'country_null'
    WHEN length(country) > 255 THEN 'country_too_long'
    WHEN job_title IS NULL THEN 'job_title_null'
    WHEN job_location IS NULL THEN 'job_location_null'
    WHEN company IS NULL THEN 'company_null'
    WHEN job_description IS NULL THEN 'job_description_null'
    WHEN job_url IS NULL THEN 'job_url_null'
END"""

# The feed with duplicate deliveries removed.
ARRIVALS = "(SELECT DISTINCT *, run_ts::DATE AS run_date FROM raw_postings)"
VALID_ARRIVALS = f"(SELECT * FROM {ARRIVALS} WHERE {IS_VALID})"

_MATCHES_DATE_FORMAT = """regexp_full_match(date_posted, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND date_posted NOT LIKE '%/0000'"""
DAY_FIRST = f"CASE WHEN {_MATCHES_DATE_FORMAT} THEN try_strptime(date_posted, '%d/%m/%Y')::DATE END"
MONTH_FIRST = f"CASE WHEN {_MATCHES_DATE_FORMAT} THEN try_strptime(date_posted, '%m/%d/%Y')::DATE END"

# The text store with dates and skill arrays parsed from strings.
POSTINGS = f"""(
    SELECT id, {TEXT_COLUMNS}, coalesce({DAY_FIRST}, {MONTH_FIRST}) AS date_posted,
        regexp_extract_all(technical_skills, '''([^'']*)''', 1) AS technical_skills,
        regexp_extract_all(soft_skills, '''([^'']*)''', 1) AS soft_skills
    FROM stored_postings
)"""

ADVERTS = f"(SELECT * FROM {POSTINGS} QUALIFY id = min(id) OVER (PARTITION BY {ADVERT_COLUMNS}))"
POSITION_ADVERTS = f"""(
    SELECT * FROM {POSTINGS} QUALIFY id = min(id) OVER (PARTITION BY position, {ADVERT_COLUMNS})
)"""

SELECTIONS = """(
    SELECT position, unnest((SELECT list(country) FROM countries)) AS country FROM positions
    UNION SELECT position, 'All Countries' FROM positions
)"""


def selection_adverts(postings: str, selections: str = SELECTIONS) -> str:
    """Build a subquery that keeps the first posting of each advert per selection."""
    return f"""(
        SELECT p.* REPLACE (s.country AS country)
        FROM {selections} s
        JOIN {postings} p ON p.position = s.position AND s.country IN (p.country, 'All Countries')
        QUALIFY id = min(id) OVER (PARTITION BY s.position, s.country, {ADVERT_COLUMNS})
    )"""


SELECTION_ADVERTS = selection_adverts(POSTINGS)

EMPLOYER_NAMES = r"""(
    SELECT DISTINCT company AS name, lower(company) AS needle
    FROM stored_postings WHERE regexp_matches(company, '[\p{L}\p{N}]')
)"""

# Tokenize job_description, stripping possessive suffixes and dropping numeric tokens.
TOKENS = r"""list_filter(
    list_transform(
        regexp_extract_all(job_description, '[\p{L}\p{N}_][\p{L}\p{N}_'']*'),
        lambda t: regexp_replace(t, '''[sS]$', '')
    ),
    lambda t: NOT regexp_full_match(t, '\p{Nd}+')
)"""
STOP_WORDS = "(SELECT lower(word) FROM stop_words)"


def with_family(source: str) -> str:
    """Build a subquery that adds the position's ``family`` to each row."""
    return f"""(
        SELECT r.*, coalesce(p.family, 'engineering') AS family
        FROM {source} r LEFT JOIN positions p ON r.position = p.position
    )"""


def with_skill_tags(source: str) -> str:
    """Build a subquery that adds ``technical`` and ``soft`` skills from the daily vocabulary."""

    def matched_terms_sql(family: str) -> str:
        return f"""coalesce((
            SELECT list(term ORDER BY ord, term) FROM skill_terms t
            WHERE version = 'daily' AND t.family = {family}
                AND contains(lower(r.job_description), lower(term))
        ), [])"""

    technical = matched_terms_sql("r.family")
    soft = matched_terms_sql("'soft'")
    return f"(SELECT r.*, {technical} AS technical, {soft} AS soft FROM {with_family(source)} r)"


def longest_term_matches(source: str) -> str:
    """Build a subquery that matches daily vocabulary terms in each ``id``'s ``text``.

    Terms that only occur within a longer match are excluded.
    """
    return f"""(
        WITH RECURSIVE spans AS (
            SELECT id, family, ord, term, text, length(lower(term)) AS size,
                instr(text, lower(term)) AS start
            FROM {source} JOIN skill_terms USING (family)
            WHERE version = 'daily' AND contains(text, lower(term))
            UNION ALL
            SELECT * REPLACE (start + instr(text[start + 1:], lower(term)) AS start)
            FROM spans WHERE size > 0 AND contains(text[start + 1:], lower(term))
        )
        SELECT DISTINCT id, family, ord, term
        FROM spans s
        ANTI JOIN spans host ON host.id = s.id AND host.family = s.family
            AND s.size BETWEEN 1 AND host.size - 1
            AND s.start BETWEEN host.start AND host.start + host.size - s.size
    )"""


def format_list_sql(labels: str) -> str:
    """Build an expression that serializes a list of labels in the text store's format."""
    quoted = r"'''' || replace(replace(label, '\', '\\'), '''', '\''') || ''''"
    return f"'[' || array_to_string([{quoted} FOR label IN {labels}], ', ') || ']'"
