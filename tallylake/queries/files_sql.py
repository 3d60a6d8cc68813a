"""DuckDB reference SQL for the file queries that do not parse id lists or headers."""

MANUAL_ENTRY_REFS = """
WITH lines AS (
    SELECT entry_seq, unnest(entries) AS line, generate_subscripts(entries, 1) AS line_no
    FROM manual_entries
), holders AS (
    SELECT entry_seq, line_no, 'line' AS attachment_level, line.id, line.description
    FROM lines
    WHERE line.id IS NOT NULL
    UNION ALL
    SELECT entry_seq, 0, 'compound', NULL, NULL
    FROM manual_entries
)
SELECT entry_seq, line_no::INTEGER AS line_no, file_seq, tenant_id, file_uuid, manual_entry_id,
       reference_nr, entry_date, booking_type, attachment_level, entry_id, description
FROM manual_entries
JOIN holders USING (entry_seq)
JOIN entry_files USING (tenant_id, manual_entry_id)
WHERE entry_id IS NOT DISTINCT FROM id AND file_uuid != ''
"""

INBOX_PLAN = r"""
WITH cleaned AS (
    SELECT inbox_seq, tenant_id, file_id,
           regexp_replace(name, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
               AS trimmed,
           trim(regexp_replace(trimmed, '[<>:"/\\|?*\x00-\x1f]', '_', 'g'), ' .') AS allowed,
           coalesce(nullif(allowed, ''), 'file_' || file_id) AS stem,
           coalesce('.' || nullif(lower(ltrim(extension, '.')), ''), '') AS ending,
           file_id || '_' || stem || if(suffix(lower(stem), ending), '', ending) AS fallback_name
    FROM inbox_files
    WHERE file_id IS NOT NULL
)
SELECT inbox_seq, tenant_id, file_id, fallback_name,
       NOT EXISTS (SELECT 1
                   FROM stored_files AS s
                   WHERE s.tenant_id = cleaned.tenant_id
                     AND s.file_path = 'inbox/' || fallback_name
                     AND s.size_bytes > 0) AS to_fetch
FROM cleaned
"""
