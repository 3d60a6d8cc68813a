"""DuckDB SQL that computes the final state of the request health stream."""

STREAM_REQUEST_HEALTH = """
SELECT resource,
       to_timestamp(floor(epoch(requested_at) / 900) * 900) AS window_start,
       count(*) AS requests,
       count(*) FILTER (attempt > 1) AS retries,
       count(*) FILTER (http_status IS NULL OR http_status >= 400) AS errors,
       count(*) FILTER (http_status = 429) AS throttled,
       max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * FROM api_pages)
GROUP BY ALL
"""
