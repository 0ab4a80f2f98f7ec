"""DuckDB reference SQL for the fetch logs as read back from web archives."""

FETCH_DIGESTS = """
SELECT log, fetch_id, crawl_id, url, fetched_at::TIMESTAMP AS fetched_at,
    sha256(html) AS html_sha256, count(*) AS copies
FROM (
    SELECT 'search_pages' AS log, * FROM search_pages
    UNION ALL BY NAME SELECT 'detail_pages' AS log, * FROM detail_pages
)
GROUP BY ALL
"""
