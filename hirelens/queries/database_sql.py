"""DuckDB SQL equivalent of the load in ``database``, excluding database-generated IDs."""

from hirelens.queries.shared_sql import (
    ARRIVALS,
    REJECT_REASON,
    TEXT_COLUMNS,
    format_list_sql,
    with_skill_tags,
)

_FIRST_ARRIVALS = f"""(
    SELECT min(arrival_id) AS arrival_id, run_date, {TEXT_COLUMNS}, {REJECT_REASON} AS reject_reason
    FROM {ARRIVALS}
    GROUP BY run_date, {TEXT_COLUMNS}
)"""

LOADED_ARRIVALS_WITHOUT_IDS = f"""
SELECT arrival_id, {TEXT_COLUMNS}, strftime(run_date, '%d/%m/%Y') AS date_posted, reject_reason,
    CASE WHEN reject_reason IS NULL THEN {format_list_sql("technical")} END AS technical_skills,
    CASE WHEN reject_reason IS NULL THEN {format_list_sql("soft")} END AS soft_skills,
    (SELECT count(*) FROM stored_postings)
        + count(*) FILTER (reject_reason IS NULL) OVER (ORDER BY run_date) AS rows_after
FROM {with_skill_tags(_FIRST_ARRIVALS)}
"""
