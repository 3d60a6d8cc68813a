"""Reconcile the file store against the download plans for attachments and inbox documents.

A stored file's ``owner`` is the id prefix of its file name, up to the first underscore.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.downloads import INBOX_FOLDER, STORED_FILE_KEY, prepend_folder
from tallylake.operators.hot_keys import get_last_row_per_key, skew_join
from tallylake.sources.scratch import materialize

_FOLDER_OWNER_PATTERN = r"\A([^/]*)/([^_]*)_"
_LOCATION_KEY = ("tenant_id", "folder", "owner")


def _with_owner(store: DataFrame) -> DataFrame:
    has_owner = F.col("file_path").rlike(_FOLDER_OWNER_PATTERN)
    return store.withColumns(
        {
            "folder": F.regexp_extract("file_path", _FOLDER_OWNER_PATTERN, 1),
            "owner": F.when(
                has_owner, F.regexp_extract("file_path", _FOLDER_OWNER_PATTERN, 2)
            ),
        }
    )


def _union_download_targets(attachments: DataFrame, documents: DataFrame) -> DataFrame:
    common_columns = (
        "tenant_id",
        "folder",
        "fallback_name",
        "size_bytes AS listed_bytes",
    )
    return attachments.selectExpr(*common_columns, "file_uuid AS owner").unionByName(
        documents.selectExpr(*common_columns, "string(file_id) AS owner", "inbox_seq"),
        allowMissingColumns=True,
    )


def classify_stored_files(
    store: DataFrame, attachments: DataFrame, documents: DataFrame
) -> DataFrame:
    """Classify each stored file as empty, planned, renamed, misplaced or orphan."""
    targets = materialize(
        _union_download_targets(attachments, documents).select(
            *_LOCATION_KEY, "fallback_name"
        )
    )
    lookups = {
        "has_name": targets.select(
            "tenant_id", prepend_folder("fallback_name").alias("file_path")
        ),
        "has_folder": targets.select(*_LOCATION_KEY),
        "has_owner": targets.filter(F.col("folder") != INBOX_FOLDER).select(
            "tenant_id", "owner"
        ),
    }
    files = _with_owner(store)
    for flag, lookup in lookups.items():
        flagged = lookup.distinct().withColumn(flag, F.lit(True))
        files = skew_join(files, flagged, lookup.columns, "left")
    state_sql = f"""
        CASE WHEN size_bytes <= 0 THEN 'empty'
             WHEN has_name THEN 'planned'
             WHEN has_folder THEN 'renamed'
             WHEN has_owner AND folder != '{INBOX_FOLDER}' THEN 'misplaced'
             ELSE 'orphan' END AS state"""
    return files.selectExpr(*STORED_FILE_KEY, state_sql)


def find_size_mismatches(
    store: DataFrame, attachments: DataFrame, documents: DataFrame
) -> DataFrame:
    """Find non-empty files whose size differs from the latest size the API listed for their owner.

    The download skip checks only test whether a file is empty, so they treat these as complete.
    """
    targets_with_size = _union_download_targets(attachments, documents).filter(
        "listed_bytes IS NOT NULL"
    )
    expected_sizes = get_last_row_per_key(
        targets_with_size.drop("fallback_name"), _LOCATION_KEY, ["inbox_seq"]
    )
    return (
        skew_join(
            _with_owner(store.filter("size_bytes > 0")), expected_sizes, _LOCATION_KEY
        )
        .filter("size_bytes != listed_bytes")
        .selectExpr(*STORED_FILE_KEY, "size_bytes AS stored_bytes", "listed_bytes")
    )
