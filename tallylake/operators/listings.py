"""Parse API responses into the listings used as input to the file jobs.

Each item has a ``tenant_id``, an ``item_no`` within the tenant's listing, a ``seq`` that is unique
across tenants, and its full payload in ``item_json``. Payload fields are extracted as strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.conversions import as_instant, parse_integer
from tallylake.functions.file_names import percent_encode
from tallylake.functions.json_columns import (
    extract_array_elements,
    extract_array_objects,
    extract_object_fields,
)
from tallylake.operators.attachments import (
    BILL_DETAIL_COLUMNS,
    FILE_METADATA_COLUMNS,
    ATTACHMENT_PARENT_KEY,
    extract_attachment_parents,
)
from tallylake.operators.hot_keys import (
    in_order,
    get_last_row_per_key,
    skew_join,
    sum_before,
)
from tallylake.sources.scratch import materialize

FILE_LIST_REQUEST_KEY = ("tenant_id", "request_path")

_ITEM_COLUMNS = ("tenant_id", "item_no", "item_json")


def with_sequence(items: DataFrame) -> DataFrame:
    """Add ``seq``, a global sequence number across all tenants, to materialized items."""
    sizes = items.groupBy("tenant_id").agg(
        F.max("item_no").alias("size"), F.lit(0).alias("all")
    )
    offsets = in_order(
        sizes, ["all"], ["tenant_id"], {"seq": sum_before(F.col("size"))}
    )
    numbered = skew_join(items, offsets.select("tenant_id", "seq"), ["tenant_id"])
    return numbered.withColumn("seq", F.col("seq") + F.col("item_no"))


def _with_fields(items: DataFrame, *names: str) -> DataFrame:
    return items.withColumn("fields", extract_object_fields("item_json", names)).select(
        "*", "fields.*"
    )


def _file_columns() -> list[Column | str]:
    size = parse_integer(F.col("size_bytes")).alias("size_bytes")
    return [F.col("uuid").alias("file_uuid"), "name", "extension", "mime_type", size]


def bill_listing(items: DataFrame) -> DataFrame:
    """Parse bill items into the ``purchase_bills`` schema."""
    detail_columns = *BILL_DETAIL_COLUMNS[1:], "attachment_ids"
    bills = _with_fields(items, "id", *detail_columns)
    return bills.selectExpr(
        "seq AS bill_seq", *_ITEM_COLUMNS, "id AS bill_id", *detail_columns
    )


def entry_listing(items: DataFrame) -> DataFrame:
    """Parse manual entry items into the ``manual_entries`` schema, keeping the id as a string."""
    lines = extract_array_objects(
        "item_json", "entries", ("id", "description", "amount")
    )
    entries = _with_fields(
        items.withColumn("entries", lines), "id", "reference_nr", "date", "booking_type"
    )
    return entries.selectExpr(
        "seq AS entry_seq",
        *_ITEM_COLUMNS,
        "id AS manual_entry_id",
        "reference_nr",
        "date AS entry_date",
        "booking_type",
        "entries",
    )


def inbox_listing(items: DataFrame) -> DataFrame:
    """Parse inbox document items into the ``inbox_files`` schema."""
    return _with_fields(
        items, "id", "uuid", *FILE_METADATA_COLUMNS, "created_at"
    ).select(
        F.col("seq").alias("inbox_seq"),
        *_ITEM_COLUMNS,
        parse_integer(F.col("id")).alias("file_id"),
        *_file_columns(),
        as_instant(F.col("created_at")).alias("created_at"),
    )


def entry_file_listing(items: DataFrame) -> DataFrame:
    """Parse the output of ``explode_response_files`` into the ``entry_files`` schema."""
    return _with_fields(items, "uuid", *FILE_METADATA_COLUMNS).select(
        F.col("seq").alias("file_seq"),
        *_ITEM_COLUMNS,
        *ATTACHMENT_PARENT_KEY[1:],
        *_file_columns(),
        "request_path",
        "is_repeat",
    )


def file_list_path(entries_path: str, encoded: bool = False) -> Column:
    """Build the request path that lists the files of a manual entry or one of its lines."""
    entry, line = (
        percent_encode(F.col(name)) if encoded else F.col(name)
        for name in ATTACHMENT_PARENT_KEY[1:]
    )
    return F.concat_ws(
        "/",
        F.lit(entries_path),
        entry,
        F.concat(F.lit("entries/"), line),
        F.lit("files"),
    )


def build_file_list_requests(entries: DataFrame) -> DataFrame:
    """Build a ``request_path`` and a sort key, ``place``, for each entry and each of its lines."""
    sort_key = F.struct("entry_seq", "line_no").alias("place")
    return extract_attachment_parents(entries).select(
        *ATTACHMENT_PARENT_KEY,
        sort_key,
        file_list_path("manual_entries").alias("request_path"),
    )


def with_latest_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the ``files`` from each request's latest attempt, and a ``problem`` code if it failed."""
    content = extract_array_elements(F.when(F.col("http_status") < 400, F.col("body")))
    parsed = responses.select(
        *FILE_LIST_REQUEST_KEY, "attempt", "http_status", content.alias("content")
    )
    problem_sql = """
        CASE WHEN http_status IS NULL THEN 'no_response'
             WHEN http_status >= 400 THEN 'http_error'
             WHEN content IS NULL THEN 'not_json'
             WHEN exists(content, file -> NOT startswith(file, '{')) THEN 'bad_item' END"""
    joined = skew_join(
        requests,
        get_last_row_per_key(parsed, FILE_LIST_REQUEST_KEY, ["attempt"]),
        FILE_LIST_REQUEST_KEY,
        "left",
    )
    return joined.selectExpr(
        *requests.columns, "content AS files", f"{problem_sql} AS problem"
    )


def explode_response_files(responses: DataFrame) -> DataFrame:
    """Explode materialized ``with_latest_responses`` output into files numbered in listing order.

    A duplicate entry produces duplicate requests. Files from all but the first request are flagged
    ``is_repeat``, because joining with the entries reproduces those duplicates.
    """
    non_empty = responses.filter("size(files) > 0")
    first_requests = non_empty.groupBy(*ATTACHMENT_PARENT_KEY).agg(
        F.min("place").alias("first_place")
    )
    with_offsets = in_order(
        non_empty, ["tenant_id"], ["place"], {"before": sum_before(F.size("files"))}
    )
    files = skew_join(with_offsets, first_requests, ATTACHMENT_PARENT_KEY).selectExpr(
        "*", "posexplode(files) AS (at, item_json)"
    )
    columns = (
        "before + at + 1 AS item_no",
        "item_json",
        "place != first_place AS is_repeat",
    )
    return materialize(
        files.selectExpr(*ATTACHMENT_PARENT_KEY, "request_path", *columns)
    )
