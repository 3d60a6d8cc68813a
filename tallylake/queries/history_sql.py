"""DuckDB reference SQL for the history queries that do not parse payloads."""

_ENTITY_PARTITION = "PARTITION BY tenant_id, resource, entity_id"
_OLDEST_FIRST = f"{_ENTITY_PARTITION} ORDER BY valid_from, row_hash"
_NEWEST_FIRST = f"{_ENTITY_PARTITION} ORDER BY valid_from DESC, row_hash DESC"

HISTORY_CURRENT = f"""
SELECT tenant_id, resource, row_hash, valid_from, entity_id, payload,
       entity_id IS NULL OR row_number() OVER ({_NEWEST_FIRST}) = 1 AS is_latest
FROM entity_history
WHERE valid_to IS NULL
"""

HISTORY_AS_OF = """
SELECT as_of, tenant_id, resource, row_hash, valid_from, entity_id, payload
FROM (VALUES (TIMESTAMPTZ '2026-03-08 00:00:00+00'),
             (TIMESTAMPTZ '2026-03-15 00:00:00+00'),
             (TIMESTAMPTZ '2026-03-22 00:00:00+00')) AS instants (as_of)
JOIN entity_history ON valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)
"""

HISTORY_DIFF = """
WITH versions AS (
    SELECT *, TIMESTAMPTZ '2026-03-08 00:00:00+00' AS t0, TIMESTAMPTZ '2026-03-22 00:00:00+00' AS t1
    FROM entity_history
    WHERE entity_id IS NOT NULL
), states AS (
    SELECT tenant_id, resource, entity_id,
           last(row_hash ORDER BY valid_from, row_hash)
               FILTER (valid_from <= t0 AND coalesce(valid_to > t0, true)) AS old_hash,
           last(row_hash ORDER BY valid_from, row_hash)
               FILTER (valid_from <= t1 AND coalesce(valid_to > t1, true)) AS new_hash,
           count(*) FILTER (valid_from > t0 AND valid_from <= t1) AS versions_between
    FROM versions
    GROUP BY ALL
)
SELECT tenant_id, resource, entity_id,
       if(old_hash IS NULL, 'added', if(new_hash IS NULL, 'removed', 'changed')) AS change,
       old_hash, new_hash, versions_between
FROM states
WHERE old_hash IS DISTINCT FROM new_hash
"""

HISTORY_CHANGE_FEED = f"""
WITH versions AS (
    SELECT *,
           row_number() OVER ({_OLDEST_FIRST}) AS number,
           lag(valid_to) OVER ({_OLDEST_FIRST}) AS last_end,
           lead(valid_from) OVER ({_OLDEST_FIRST}) AS next_start,
           valid_from > min(valid_from) OVER ({_ENTITY_PARTITION}, row_hash) AS is_revert
    FROM entity_history
    WHERE entity_id IS NOT NULL
)
SELECT tenant_id, resource, row_hash, valid_from,
       if(number = 1, 'insert', if(last_end < valid_from, 'reinsert', 'update')) AS operation,
       entity_id, valid_from AS changed_at, is_revert
FROM versions
UNION ALL
SELECT tenant_id, resource, row_hash, valid_from, 'delete', entity_id, valid_to, false
FROM versions
WHERE valid_to IS NOT NULL AND (next_start IS NULL OR next_start > valid_to)
"""

HISTORY_DAILY_COUNTS = """
WITH days AS (
    SELECT DATE '2026-03-01' + n::INTEGER AS day FROM range(31) AS numbers (n)
), versions AS (
    SELECT tenant_id, resource,
           make_timestamp(epoch_us(valid_from))::DATE AS opened_on,
           make_timestamp(epoch_us(valid_to))::DATE AS closed_on,
           unnest((SELECT list(day) FROM days)) AS day
    FROM entity_history
)
SELECT tenant_id, resource, day,
       count(*) FILTER (opened_on = day) AS opened,
       count(*) FILTER (closed_on = day) AS closed,
       count(*) FILTER (opened_on <= day AND coalesce(closed_on > day, true)) AS active_at_end
FROM versions
GROUP BY ALL
"""

HISTORY_RETENTION = f"""
SELECT tenant_id, resource, row_hash, valid_from,
       if(epoch_us(valid_to) <= epoch_us(max(valid_from) OVER ()) - 14 * 86400000000
              AND (entity_id IS NULL OR row_number() OVER ({_NEWEST_FIRST}) > 1),
          'archived', 'kept') AS disposition
FROM entity_history
"""

RECONCILE_COUNTS = """
SELECT r.tenant_id, r.loaded_at, r.resource,
       coalesce(max(rows_new), 0) + coalesce(max(rows_updated), 0) AS reported_changes,
       count(*) FILTER (valid_from = loaded_at) AS versions_opened,
       count(*) FILTER (valid_from = loaded_at AND entity_id IS NULL) AS opened_without_id,
       count(*) FILTER (valid_to = loaded_at) AS versions_closed,
       reported_changes - versions_opened + opened_without_id AS unexplained
FROM resource_runs AS r
LEFT JOIN entity_history AS h ON (h.tenant_id, h.resource) = (r.tenant_id, r.resource)
WHERE status = 'ok'
GROUP BY 1, 2, 3
"""

HISTORY_ROLLBACK = """
SELECT tenant_id, resource, row_hash, valid_from, entity_id,
       CASE WHEN valid_to < TIMESTAMPTZ '2026-03-22 00:00:00+00' THEN valid_to END AS valid_to
FROM entity_history
WHERE valid_from < TIMESTAMPTZ '2026-03-22 00:00:00+00'
"""
