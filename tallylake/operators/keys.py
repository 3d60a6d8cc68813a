"""Key columns and sort orders shared by the operators.

A *feed* is one tenant's copy of one resource. A *scan* is one full read of a feed, identified by
its run's load time. If a table has at most one row per scan and additional key, its group sizes
are bounded by the number of runs regardless of data volume, so a plain window can sort them.
"""

FEED_KEY = ("tenant_id", "resource")
RUN_KEY = ("tenant_id", "loaded_at")
SCAN_KEY = ("tenant_id", "loaded_at", "resource")
ITEM_KEY = (*SCAN_KEY, "item_no")
REQUEST_KEY = (*SCAN_KEY, "page_offset", "attempt")

ENTITY_KEY = (*FEED_KEY, "entity_id")
VERSION_KEY = (*FEED_KEY, "row_hash", "valid_from")
VERSION_ORDER = ("valid_from", "row_hash")

STAGED_FILE_KEY = ("tenant_id", "file_path")
LINE_KEY = (*STAGED_FILE_KEY, "line_no")
EXTRACT_LINE_ORDER = ("file_path", "line_no")
LINE_ORDER = ("loaded_at", *EXTRACT_LINE_ORDER)
