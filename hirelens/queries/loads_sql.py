"""DuckDB SQL equivalents of the feed loads in ``loads``."""

from hirelens.queries.shared_sql import (
    ARRIVALS,
    IS_VALID,
    REJECT_REASON,
    TEXT_COLUMNS,
    VALID_ARRIVALS,
)

STRICT_BATCHES = f"""
SELECT run_date, count(*) AS batch_rows, count(*) FILTER (NOT {IS_VALID}) AS invalid_rows,
    if(invalid_rows = 0, 'loaded', 'refused') AS status,
    if(invalid_rows = 0, batch_rows, 0) AS stored_rows
FROM {ARRIVALS}
GROUP BY run_date
"""

ARRIVAL_OUTCOMES = f"""
WITH checked AS (SELECT arrival_id, run_date, {REJECT_REASON} AS reject_reason FROM {ARRIVALS})
SELECT arrival_id,
    CASE WHEN reject_reason IS NULL THEN (SELECT coalesce(max(id), 0) FROM stored_postings)
        + row_number() OVER (PARTITION BY reject_reason ORDER BY arrival_id) END AS id,
    run_date AS date_posted, reject_reason
FROM checked
"""

LATE_ROW_MERGE = f"""
WITH marked AS (
    SELECT *, {IS_VALID} AS valid, max(run_date) OVER (ORDER BY arrival_id) > run_date AS late
    FROM {ARRIVALS}
), days AS (
    SELECT run_date,
        count(DISTINCT ({TEXT_COLUMNS})) FILTER (valid AND NOT late) AS rows_before,
        count(*) FILTER (valid AND late) AS late_rows,
        count(DISTINCT ({TEXT_COLUMNS})) FILTER (valid) AS rows_after
    FROM marked
    GROUP BY run_date
)
SELECT run_date, rows_before, late_rows, rows_after - rows_before AS inserted, rows_after FROM days
"""

CURRENT_ADVERTS = f"""
WITH held AS (
    SELECT position, country, job_url, [job_title, job_location, company, job_description] AS was
    FROM stored_postings
    QUALIFY id = max(id) OVER (PARTITION BY position, country, job_url)
), arrived AS (
    SELECT position, country, job_url, [job_title, job_location, company, job_description] AS now
    FROM {VALID_ARRIVALS}
    QUALIFY row_number() OVER (
        PARTITION BY position, country, job_url ORDER BY run_ts DESC, arrival_id DESC
    ) = 1
)
SELECT position, country, job_url,
    coalesce(now, was)[1] AS job_title, coalesce(now, was)[2] AS job_location,
    coalesce(now, was)[3] AS company, coalesce(now, was)[4] AS job_description,
    CASE WHEN was IS NULL THEN 'inserted' WHEN now IS NULL THEN 'not_seen'
        WHEN now = was THEN 'unchanged' ELSE 'updated' END AS action
FROM held FULL JOIN arrived USING (position, country, job_url)
"""
