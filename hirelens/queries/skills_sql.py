"""DuckDB SQL equivalents of the queries in ``skills``."""

from hirelens.queries.shared_sql import ADVERTS, POSITION_ADVERTS, SELECTION_ADVERTS

SKILL_DEMAND = f"""
WITH adverts AS (
    SELECT *, count(*) OVER (PARTITION BY position, country) AS total FROM {SELECTION_ADVERTS}
), labels AS (
    SELECT *, 'technical' AS kind, unnest(list_distinct(technical_skills)) AS skill FROM adverts
    UNION ALL SELECT *, 'soft', unnest(list_distinct(soft_skills)) FROM adverts
), shares AS (
    SELECT position, country, kind, skill, count(*) AS jobs, count(*) / max(total) AS share
    FROM labels
    GROUP BY ALL
)
SELECT s.*, s.share / usual.share AS relative_demand
FROM shares s
LEFT JOIN (SELECT * FROM shares WHERE country = 'All Countries') usual USING (position, kind, skill)
"""

WEEKLY_TREND = f"""
WITH adverts AS (
    SELECT position, date_trunc('week', date_posted)::DATE AS week, technical_skills,
        count(*) OVER (PARTITION BY position, week) AS total
    FROM {POSITION_ADVERTS}
    WHERE date_posted BETWEEN '2022-06-15' AND '2022-08-28'
), weekly AS (
    SELECT position, week, skill, count(*) AS jobs, count(*) / max(total) AS share
    FROM (SELECT *, unnest(list_distinct(technical_skills)) AS skill FROM adverts)
    GROUP BY ALL
)
SELECT w.*, CASE WHEN week <> '2022-06-13' THEN w.jobs - coalesce(p.jobs, 0) END AS jobs_change
FROM weekly w
LEFT JOIN (SELECT * REPLACE (week + 7 AS week) FROM weekly) p USING (position, week, skill)
"""

RISING_SKILLS = f"""
WITH adverts AS (
    SELECT position, technical_skills, date_posted >= '2022-08-01' AS is_recent,
        count(*) FILTER (is_recent) OVER (PARTITION BY position) AS all_recent,
        count(*) FILTER (NOT is_recent) OVER (PARTITION BY position) AS all_earlier
    FROM {POSITION_ADVERTS}
    WHERE date_posted BETWEEN '2022-07-04' AND '2022-08-28'
), counts AS (
    SELECT position, skill, all_recent, all_earlier, count(*) FILTER (is_recent) AS recent,
        count(*) FILTER (NOT is_recent) AS earlier
    FROM (SELECT *, unnest(list_distinct(technical_skills)) AS skill FROM adverts)
    WHERE all_recent > 0 AND all_earlier > 0
    GROUP BY ALL
)
SELECT position,
    (row_number() OVER (PARTITION BY position ORDER BY growth DESC, skill))::INT AS rank, skill,
    earlier / all_earlier AS share_earlier, recent / all_recent AS share_recent
FROM (SELECT *, recent * all_earlier - earlier * all_recent AS growth FROM counts)
WHERE growth > 0
QUALIFY rank <= 5
"""

SKILL_PAIRS = f"""
WITH adverts AS (
    SELECT *, count(*) OVER (PARTITION BY position) AS total FROM {POSITION_ADVERTS}
), holders AS (
    SELECT *, count(*) OVER (PARTITION BY position, skill) AS n
    FROM (
        SELECT position, id, total,
            unnest(list_distinct(list_concat(technical_skills, soft_skills))) AS skill
        FROM adverts
    )
)
SELECT position, a.skill AS skill_a, b.skill AS skill_b, count(*) AS jobs, a.n AS jobs_a,
    b.n AS jobs_b, count(*) * total / (a.n * b.n) AS lift
FROM holders a JOIN holders b USING (position, id, total)
WHERE a.skill < b.skill
GROUP BY position, total, a.skill, b.skill, a.n, b.n
"""

SKILL_BUNDLES = f"""
WITH RECURSIVE adverts AS (SELECT *, count(*) OVER () AS total FROM {ADVERTS}), holders AS (
    SELECT id, unnest(list_distinct(technical_skills)) AS skill FROM adverts
), frequent (id, total, skills) AS (
    SELECT id, total, []::VARCHAR[] FROM adverts
    UNION ALL
    SELECT id, total, list_append(skills, skill)
    FROM frequent JOIN holders USING (id)
    WHERE skills = [] OR skill > skills[-1]
    QUALIFY count(*) OVER (PARTITION BY skills, skill) * 100 >= greatest(total, 500)
)
SELECT '''' || array_to_string(skills, ''', ''') || '''' AS bundle, len(skills)::INT AS size,
    count(*) AS jobs, count(*) / total AS support
FROM frequent
WHERE skills <> []
GROUP BY skills, total
"""

LEARNING_ORDER = f"""
WITH RECURSIVE adverts AS (
    SELECT position, list_distinct(technical_skills) AS skills,
        count(*) OVER (PARTITION BY position) AS total
    FROM {POSITION_ADVERTS} SEMI JOIN positions USING (position)
), steps (position, total, picked, new_jobs, reached) AS (
    SELECT DISTINCT position, total, []::VARCHAR[], 0::BIGINT, 0::BIGINT FROM adverts
    UNION ALL
    SELECT position, total, list_append(picked, skill), count(*), reached + count(*)
    FROM (
        SELECT position, total, picked, reached, unnest(skills) AS skill
        FROM steps JOIN adverts USING (position, total)
        WHERE len(picked) < 10 AND NOT list_has_any(skills, picked)
    )
    GROUP BY position, total, picked, reached, skill
    QUALIFY row_number() OVER (PARTITION BY position ORDER BY count(*) DESC, skill) = 1
)
SELECT position, len(picked)::INT AS step, picked[-1] AS skill, new_jobs,
    reached / total AS reached_share
FROM steps
WHERE picked <> []
"""
