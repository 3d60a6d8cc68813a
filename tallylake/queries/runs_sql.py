"""DuckDB SQL versions of the run log queries."""

RUN_REPORT = """
SELECT tenant_id, loaded_at,
       max(run_id) AS run_id, min(started_at) AS started_at, max(finished_at) AS finished_at,
       count(*) FILTER (status = 'ok') AS resources_ok,
       count(*) FILTER (status IN ('skipped_forbidden', 'skipped_not_found')) AS resources_skipped,
       count(*) - resources_ok - resources_skipped AS resources_failed,
       coalesce(sum(extracted_rows) FILTER (status = 'ok'), 0)::BIGINT AS extracted_rows,
       coalesce(sum(rows_new) FILTER (status = 'ok'), 0)::BIGINT AS rows_new,
       coalesce(sum(rows_updated) FILTER (status = 'ok'), 0)::BIGINT AS rows_updated,
       coalesce(sum(rows_unchanged) FILTER (status = 'ok'), 0)::BIGINT AS rows_unchanged,
       coalesce(sum(rows_without_id) FILTER (status = 'ok'), 0)::BIGINT AS rows_without_id,
       row_number() OVER (PARTITION BY tenant_id ORDER BY max(finished_at) DESC, loaded_at DESC) = 1
           AS is_last
FROM resource_runs
GROUP BY tenant_id, loaded_at
"""

LAST_RUN = """
WITH logged AS (
    SELECT *
    FROM resource_runs
    QUALIFY loaded_at = first_value(loaded_at)
        OVER (PARTITION BY tenant_id ORDER BY finished_at DESC, loaded_at DESC)
), expected AS (
    SELECT DISTINCT tenant_id, loaded_at,
           unnest((SELECT list(resource) FROM resource_catalog)) AS resource
    FROM logged
)
SELECT tenant_id, resource, loaded_at,
       coalesce(status, 'not_run') AS status,
       if(status = 'ok', extracted_rows, NULL) AS extracted_rows,
       if(status = 'failed', error, NULL) AS error
FROM logged
FULL JOIN expected USING (tenant_id, loaded_at, resource)
"""

RESOURCE_FRESHNESS = """
WITH feeds AS (
    SELECT tenant_id, resource,
           last(status ORDER BY loaded_at) AS last_status,
           max(loaded_at) FILTER (status = 'ok') AS last_ok_at,
           max(loaded_at) FILTER (status = 'ok' AND (rows_new > 0 OR rows_updated > 0))
               AS last_change_at
    FROM resource_runs
    GROUP BY ALL
)
SELECT tenant_id, resource, last_status, last_ok_at, last_change_at,
       count(*) FILTER (coalesce(loaded_at > last_ok_at, true)) AS runs_since_ok,
       coalesce(epoch_us(last_ok_at) + 36 * 3600000000
                    < (SELECT epoch_us(max(loaded_at)) FROM resource_runs), true) AS is_stale
FROM feeds
JOIN resource_runs USING (tenant_id, resource)
GROUP BY 1, 2, 3, 4, 5
"""

FAILURE_STREAKS = """
WITH numbered AS (
    SELECT *, count(*) FILTER (status != 'failed')
                  OVER (PARTITION BY tenant_id, resource ORDER BY loaded_at) AS series
    FROM resource_runs
), streaks AS (
    SELECT tenant_id, resource,
           min(loaded_at) AS first_failed_at, max(loaded_at) AS last_failed_at,
           count(*) AS failed_runs, last(error ORDER BY loaded_at) AS last_error
    FROM numbered
    WHERE status = 'failed'
    GROUP BY tenant_id, resource, series
)
SELECT *, (SELECT min(loaded_at)
           FROM resource_runs AS r
           WHERE r.tenant_id = s.tenant_id AND r.resource = s.resource
             AND status = 'ok' AND loaded_at > last_failed_at) AS recovered_at
FROM streaks AS s
"""

VOLUME_ANOMALIES = """
SELECT tenant_id, resource, loaded_at, extracted_rows,
       median(extracted_rows) OVER recent AS baseline,
       if(extracted_rows < baseline, 'drop', 'spike') AS anomaly
FROM resource_runs
WHERE status = 'ok' AND extracted_rows IS NOT NULL
WINDOW recent AS (
    PARTITION BY tenant_id, resource ORDER BY loaded_at ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent >= 3 AND baseline >= 5
    AND extracted_rows NOT BETWEEN baseline / 2 AND baseline * 1.5
"""
