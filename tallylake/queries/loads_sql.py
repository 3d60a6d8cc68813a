"""DuckDB SQL versions of the load queries that do not require JSON parsing."""

FINGERPRINT_REBUILD = """
SELECT tenant_id, resource, entity_id, row_hash, valid_from AS loaded_at
FROM entity_history
WHERE valid_to IS NULL AND entity_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, resource, entity_id ORDER BY valid_from DESC, row_hash DESC) = 1
"""
