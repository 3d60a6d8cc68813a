"""DuckDB SQL version of the request statistics query over the page log."""

REQUEST_RETRY_STATS = """
WITH requests AS (
    SELECT *,
           coalesce(http_status >= 400, true) AS is_bad,
           attempt = max(attempt) OVER page AS is_last,
           bool_or(coalesce(http_status >= 400, true)) OVER page AS had_trouble
    FROM (SELECT DISTINCT * FROM api_pages)
    WINDOW page AS (PARTITION BY tenant_id, loaded_at, resource, page_offset)
)
SELECT loaded_at, resource,
       count(*) AS requests,
       count(*) FILTER (is_last) AS page_count,
       count(*) FILTER (is_last AND had_trouble AND NOT is_bad) AS recovered_pages,
       count(*) FILTER (is_last AND is_bad) AS lost_pages,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (is_bad AND attempt = 1) + 2 * count(*) FILTER (is_bad AND attempt = 2)
           AS backoff_seconds
FROM requests
GROUP BY ALL
"""
