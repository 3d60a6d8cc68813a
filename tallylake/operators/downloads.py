"""Determine which planned files to download and resolve the outcome of each.

A plan has the columns ``tenant_id``, ``folder`` and ``fallback_name``. A store has ``tenant_id``,
``file_path`` and ``size_bytes``, with one row per tenant and path.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.file_names import header_name, build_inbox_name
from tallylake.operators.attachments import FILE_KEY
from tallylake.operators.hot_keys import get_last_row_per_key, skew_join
from tallylake.sources.scratch import materialize

INBOX_FOLDER = "inbox"
DOCUMENT_KEY = ("tenant_id", "file_id")
STORED_FILE_KEY = ("tenant_id", "file_path")
STATUSES = ("downloaded", "skipped_existing", "failed")
OUTCOME_COLUMNS = ("status", "local_path", "bytes", "error")

# Identifies existing files to skip: takes a plan and a store, and adds ``stored_path`` to the plan.
MatchStrategy = Callable[[DataFrame, DataFrame], DataFrame]


def prepend_folder(file_name: Column | str) -> Column:
    """Return the path of ``file_name`` within the row's ``folder``."""
    return F.concat("folder", F.lit("/"), file_name)


def plan_inbox_downloads(inbox: DataFrame) -> DataFrame:
    """Keep inbox documents that have an id, adding their folder and a sanitized file name."""
    file_name = build_inbox_name(F.col("file_id"), F.col("name"), F.col("extension"))
    documents = inbox.filter("file_id IS NOT NULL")
    return documents.withColumns(
        {"folder": F.lit(INBOX_FOLDER), "fallback_name": file_name}
    )


def match_by_name(plan: DataFrame, store: DataFrame) -> DataFrame:
    """Add ``stored_path``: the planned path if a non-empty file exists there, otherwise null."""
    existing_files = store.filter("size_bytes > 0").selectExpr(
        *STORED_FILE_KEY, "file_path AS stored_path"
    )
    planned_files = plan.withColumn("file_path", prepend_folder("fallback_name"))
    return skew_join(planned_files, existing_files, STORED_FILE_KEY, "left").drop(
        "file_path"
    )


def match_by_prefix(plan: DataFrame, store: DataFrame) -> DataFrame:
    """Add ``stored_path``: the path of a non-empty file that starts with ``folder/file_uuid``.

    This also matches attachments stored under a server-provided name. Stored paths are truncated
    to each of the tenant's few distinct prefix lengths, which turns the match into an equi-join.
    """
    planned_files = plan.withColumn("prefix", prepend_folder("file_uuid"))
    prefix_lengths = planned_files.groupBy("tenant_id").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    prefixes_expr = "transform(filter(lengths, n -> n <= length(file_path)), n -> left(file_path, n))"
    existing_files = (
        skew_join(store.filter("size_bytes > 0"), prefix_lengths, ["tenant_id"])
        .selectExpr(*STORED_FILE_KEY, f"explode({prefixes_expr}) AS prefix")
        .groupBy("prefix", "tenant_id")
        .agg(F.min("file_path").alias("stored_path"))
    )
    return skew_join(
        planned_files, existing_files, ("tenant_id", "prefix"), "left"
    ).drop("prefix")


def attachment_prefix() -> Column:
    """Return the file name prefix for a stored attachment."""
    return F.col("file_uuid")


def document_prefix() -> Column:
    """Return the file name prefix for a stored inbox document."""
    return F.concat(F.col("file_id").cast("string"), F.lit("_"))


def build_download_path(id_column: str, prefix: Column) -> Column:
    """Build the destination path from the Content-Disposition file name, or else ``fallback_name``.

    The value of ``id_column`` is prepended unless the name already starts with ``prefix``.
    """
    file_name = F.coalesce(header_name(F.col("content_disposition")), "fallback_name")
    prefixed_name = F.concat(F.col(id_column).cast("string"), F.lit("_"), file_name)
    return prepend_folder(
        F.when(file_name.startswith(prefix), file_name).otherwise(prefixed_name)
    )


def _with_last_response(
    plan: DataFrame, responses: DataFrame, join_key: Sequence[str], prefix: Column
) -> DataFrame:
    """Join each file to its latest HTTP response, setting ``download_path`` if it succeeded."""
    keyed_responses = responses.filter(F.isnotnull(join_key[-1])).select(
        *join_key,
        "response_seq",
        "http_status",
        "content_disposition",
        "body_bytes",
        "error",
    )
    joined = skew_join(
        plan,
        get_last_row_per_key(keyed_responses, join_key, ["response_seq"]),
        join_key,
        "left",
    )
    path = F.when(F.col("http_status") < 400, build_download_path(join_key[-1], prefix))
    return joined.withColumn("download_path", path)


def _with_outcome(with_responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    status = F.expr("""
        CASE WHEN stored_path IS NOT NULL THEN 'skipped_existing'
             WHEN http_status < 400 THEN 'downloaded'
             ELSE 'failed' END""")
    path = F.coalesce("stored_path", "download_path")
    return with_responses.withColumns(
        {"status": status, "local_path": path}
    ).selectExpr(
        *columns,
        "status",
        "local_path",
        "if(status = 'downloaded', body_bytes, NULL) AS bytes",
        "if(status = 'failed', error, NULL) AS error",
    )


def resolve_attachment_outcomes(
    matched_plan: DataFrame, responses: DataFrame
) -> DataFrame:
    """Add ``OUTCOME_COLUMNS`` to an attachment plan that was matched against the store."""
    with_responses = _with_last_response(
        matched_plan, responses, FILE_KEY, attachment_prefix()
    )
    return _with_outcome(with_responses, matched_plan.columns)


def resolve_inbox_outcomes(matched_plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``OUTCOME_COLUMNS`` to an inbox plan that was matched against the store.

    A duplicate entry is skipped if an earlier one already downloaded the document to its planned
    path. All entries for a document share a response, so the first to target a path writes it.
    """
    with_responses = materialize(
        _with_last_response(matched_plan, responses, DOCUMENT_KEY, document_prefix())
    )
    first_downloads = (
        with_responses.filter(
            "stored_path IS NULL AND download_path IS NOT NULL AND body_bytes > 0"
        )
        .groupBy(*DOCUMENT_KEY, F.col("download_path").alias("file_path"))
        .agg(F.min("inbox_seq").alias("filled_by"))
    )
    planned_files = with_responses.withColumn(
        "file_path", prepend_folder("fallback_name")
    )
    updated_stored_path = F.expr("if(filled_by < inbox_seq, file_path, stored_path)")
    joined = skew_join(
        planned_files, first_downloads, (*DOCUMENT_KEY, "file_path"), "left"
    )
    return _with_outcome(
        joined.withColumn("stored_path", updated_stored_path), matched_plan.columns
    )


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count files by source and status, and sum downloaded bytes, per tenant and job."""

    def count_attachments_outside(folder: str) -> Column:
        return F.sum(
            F.expr(f"if(job = 'attachments', bigint(folder != '{folder}'), NULL)")
        )

    job = F.when(F.col("folder") == INBOX_FOLDER, "inbox").otherwise("attachments")
    return (
        outcomes.withColumn("job", job)
        .groupBy("tenant_id", "job")
        .agg(
            F.count("*").alias("total"),
            count_attachments_outside("manual_entries").alias("from_bills"),
            count_attachments_outside("purchase_bills").alias("from_manual_entries"),
            *(
                F.count_if(F.col("status") == status).alias(status)
                for status in STATUSES
            ),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes_downloaded"),
        )
    )


def upsert_stored_files(
    store: DataFrame, outcomes: DataFrame, order_column: str
) -> DataFrame:
    """Upsert downloaded files into the store, keeping the last per path by ``order_column``."""
    downloads = outcomes.filter("status = 'downloaded'").selectExpr(
        "tenant_id", "local_path AS file_path", "bytes AS size_bytes", order_column
    )
    combined = store.select(*STORED_FILE_KEY, "size_bytes").unionByName(
        downloads, allowMissingColumns=True
    )
    return get_last_row_per_key(combined, STORED_FILE_KEY, [order_column]).drop(
        order_column
    )
