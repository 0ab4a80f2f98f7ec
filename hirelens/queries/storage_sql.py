"""DuckDB SQL equivalents of the queries in ``storage``."""

from hirelens.queries.shared_sql import (
    POSTINGS,
    TEXT_COLUMNS,
    VALID_ARRIVALS,
    format_list_sql,
    with_skill_tags,
)


def _array_literal_sql(column: str) -> str:
    quoted = r"""'"' || replace(replace(label, '\', '\\'), '"', '\"') || '"'"""
    return f"'{{' || array_to_string([{quoted} FOR label IN {column}], ',') || '}}'"


TYPED_POSTINGS = f"SELECT * FROM {POSTINGS}"

SEARCH_TOTALS = f"""
SELECT position, country, count(*) AS postings, count(DISTINCT ({TEXT_COLUMNS})) AS adverts,
    min(date_posted) AS first_posted, max(date_posted) AS last_posted, max(id) AS last_id
FROM {POSTINGS}
GROUP BY position, country
"""

COMPACTED_POSTINGS = f"""
SELECT min(id) AS id, position, country, job_url, first(date_posted ORDER BY id) AS date_posted,
    count(*) AS copies
FROM stored_postings
GROUP BY {TEXT_COLUMNS}
"""

RETAGGED_POSTINGS = f"""
WITH compared AS (
    SELECT id, technical, soft, coalesce(technical_skills, []) AS old_technical,
        coalesce(soft_skills, []) AS old_soft
    FROM {with_skill_tags(POSTINGS)}
)
SELECT id, technical AS technical_skills, soft AS soft_skills,
    (list_unique(technical || old_technical) - list_unique(old_technical)
        + list_unique(soft || old_soft) - list_unique(old_soft))::INT AS gained,
    (list_unique(technical || old_technical) - list_unique(technical)
        + list_unique(soft || old_soft) - list_unique(soft))::INT AS lost
FROM compared
WHERE technical <> old_technical OR soft <> old_soft
"""

ARRAY_LITERAL_EXPORT = f"""
SELECT id, {TEXT_COLUMNS}, strftime(date_posted, '%d/%m/%Y') AS date_posted,
    {_array_literal_sql("technical_skills")} AS technical_skills,
    {_array_literal_sql("soft_skills")} AS soft_skills
FROM {POSTINGS}
"""

LIST_TEXT_EXPORT = f"""
SELECT arrival_id, {TEXT_COLUMNS}, strftime(run_date, '%d/%m/%Y') AS date_posted,
    {format_list_sql("technical")} AS technical_skills, {format_list_sql("soft")} AS soft_skills
FROM {with_skill_tags(VALID_ARRIVALS)}
"""

POSITION_FROM_DATABASE = """
SELECT *, (SELECT count(*) FROM stored_postings) AS table_rows
FROM stored_postings
WHERE position = 'Data Analyst'
"""

EXPORTED_POSTINGS = f"""
SELECT * REPLACE (strftime(date_posted, '%d/%m/%Y') AS date_posted) FROM {POSTINGS}
"""
