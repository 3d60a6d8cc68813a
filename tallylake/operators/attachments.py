"""Resolve the files referenced by bills and manual entries, and assign each a target folder."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.conversions import parse_integer
from tallylake.functions.file_names import build_attachment_name, default_if_empty
from tallylake.functions.id_lists import attachment_ids
from tallylake.functions.json_columns import (
    serialize_object_members,
    extract_object_fields,
)
from tallylake.operators.hot_keys import (
    in_order,
    get_last_row_per_key,
    skew_join,
    sum_before,
)
from tallylake.sources.scratch import materialize

FILE_KEY = ("tenant_id", "file_uuid")
FILE_METADATA_COLUMNS = ("name", "extension", "mime_type", "size_bytes")
BILL_DETAIL_COLUMNS = (
    "bill_id",
    "document_no",
    "title",
    "status",
    "bill_date",
    "vendor",
)
ENTRY_DETAIL_COLUMNS = (
    "manual_entry_id",
    "reference_nr",
    "entry_date",
    "booking_type",
    "attachment_level",
    "entry_id",
    "description",
)

# Identifies a manual entry file's parent: one line, or the whole entry if entry_id is null.
ATTACHMENT_PARENT_KEY = ("tenant_id", "manual_entry_id", "entry_id")


def extract_bill_file_references(bills: DataFrame) -> DataFrame:
    """Explode each bill record into one row per attachment id."""
    file_ids = F.posexplode(attachment_ids(F.col("attachment_ids"))).alias(
        "position", "file_uuid"
    )
    return (
        bills.select("*", file_ids)
        .withColumn(
            "document_no", default_if_empty(F.col("document_no"), F.col("bill_id"))
        )
        .selectExpr(
            "bill_seq", "position + 1 AS ref_no", *FILE_KEY, *BILL_DETAIL_COLUMNS
        )
    )


def extract_attachment_parents(entries: DataFrame) -> DataFrame:
    """Return one row per entry record (line 0), plus one for each of its lines that has an id."""
    lines = F.expr("concat(array(NULL), coalesce(entries, array()))")
    return (
        entries.filter("manual_entry_id IS NOT NULL")
        .select("*", F.posexplode(lines).alias("line_no", "line"))
        .filter("line_no = 0 OR line.id IS NOT NULL")
        .selectExpr(
            "* EXCEPT (entries, line)",
            "if(line_no = 0, 'compound', 'line') AS attachment_level",
            "line.id AS entry_id",
            "line.description",
        )
    )


def extract_entry_file_references(
    entries: DataFrame, entry_files: DataFrame
) -> DataFrame:
    """Return one row per file attached to each manual entry record or to one of its lines."""
    attached = skew_join(
        entry_files.filter("file_uuid != ''"),
        extract_attachment_parents(entries),
        ATTACHMENT_PARENT_KEY,
    )
    return attached.select(
        "entry_seq", "line_no", "file_seq", *FILE_KEY, *ENTRY_DETAIL_COLUMNS
    )


@dataclass(frozen=True)
class Bookings:
    """The source listings of bills, manual entries and manual entry files.

    ``entry_files`` may include each file's raw JSON payload in ``item_json``.
    """

    bills: DataFrame
    entries: DataFrame
    entry_files: DataFrame
    stored_references: DataFrame | None = None

    def parsed_once(self) -> "Bookings":
        """Return a copy with the bills' file references materialized, to avoid parsing them twice."""
        return replace(self, stored_references=materialize(self._bill_references()))

    def _bill_references(self) -> DataFrame:
        materialized = self.stored_references
        return (
            extract_bill_file_references(self.bills)
            if materialized is None
            else materialized
        )

    def _attached_entry_files(self) -> DataFrame:
        """Return each referenced file row once, with its reference count and first and last parent.

        Parents are aggregated before the join, so duplicate entries do not cause a fan-out.
        """
        parent_stats = (
            extract_attachment_parents(self.entries)
            .groupBy(*ATTACHMENT_PARENT_KEY)
            .agg(
                F.count("*").alias("from_entries"),
                F.min(F.struct("entry_seq", "line_no")).alias("first_holder"),
                F.max(F.struct("entry_seq", "line_no")).alias("last_holder"),
            )
        )
        return skew_join(
            self.entry_files.filter("file_uuid != ''"),
            parent_stats,
            ATTACHMENT_PARENT_KEY,
        )

    def _uses(self) -> DataFrame:
        bill_refs = self._bill_references().selectExpr(
            *FILE_KEY, "1L AS from_bills", "array(0, bill_seq, ref_no) AS place"
        )
        entry_refs = self._attached_entry_files().withColumn(
            "place",
            F.expr("array(1, first_holder.entry_seq, first_holder.line_no, file_seq)"),
        )
        return bill_refs.unionByName(entry_refs, allowMissingColumns=True)

    def _sent_metadata(self) -> DataFrame:
        """Merge each file's JSON payloads by top-level key, keeping the latest value even if null."""
        payloads = self._attached_entry_files().withColumn(
            "members", serialize_object_members("item_json")
        )
        members = "sort_array(collect_list(struct(key, member))).member"
        return (
            payloads.selectExpr(
                *FILE_KEY,
                "struct(last_holder, file_seq) AS position",
                "explode(members)",
            )
            .groupBy(*FILE_KEY, "key")
            .agg(F.max_by("value", "position").alias("member"))
            .groupBy(*FILE_KEY)
            .agg(F.expr(f"'{{' || array_join({members}, ', ') || '}}' AS file_meta"))
            .withColumn(
                "known", extract_object_fields("file_meta", FILE_METADATA_COLUMNS)
            )
            .select(*FILE_KEY, "known.*", "file_meta")
            .withColumn("size_bytes", parse_integer(F.col("size_bytes")))
        )

    def plan(self) -> DataFrame:
        """Return one row per referenced file, with its folder, merged metadata and sanitized name."""
        return self.full_plan().drop("first_source", "file_meta")

    def full_plan(self) -> DataFrame:
        """Return ``plan`` plus each file's ``first_source`` position and ``file_meta`` JSON."""
        position = F.struct("last_holder", "file_seq")
        folder = F.expr("""
            CASE WHEN count(from_entries) = 0 THEN 'purchase_bills'
                 WHEN count(from_bills) = 0 THEN 'manual_entries'
                 ELSE 'mixed' END""")
        metadata_aggs = [
            F.max_by(c, F.when(F.isnotnull(c), position)).alias(c)
            for c in FILE_METADATA_COLUMNS
        ]
        source_count = F.sum(F.coalesce("from_bills", "from_entries")).alias(
            "source_count"
        )
        reference_aggs = (
            folder.alias("folder"),
            source_count,
            F.min("place").alias("first_source"),
        )
        files = self._uses().groupBy(*FILE_KEY).agg(*reference_aggs, *metadata_aggs)
        if "item_json" in self.entry_files.columns:
            files = files.drop(*FILE_METADATA_COLUMNS).join(
                self._sent_metadata(), list(FILE_KEY), "left"
            )
            files = files.fillna({"file_meta": "{}"})
        else:
            files = files.withColumn(
                "file_meta", F.to_json(F.struct(*FILE_METADATA_COLUMNS))
            )
        name = build_attachment_name(
            F.col("file_uuid"), F.col("name"), F.col("extension")
        )
        return files.withColumn("fallback_name", name)

    def sources(self, at_most: int | None = None) -> DataFrame:
        """Return every reference with its details, numbered per file in listing order, bills first.

        ``at_most`` is an upper bound on the number of references per file, if known.
        """
        bills = self._bill_references().selectExpr(
            *FILE_KEY,
            "'purchase_bill' AS source_type",
            "array(0, bill_seq, ref_no) AS place",
            *BILL_DETAIL_COLUMNS,
        )
        entries = extract_entry_file_references(
            self.entries, self.entry_files
        ).selectExpr(
            *FILE_KEY,
            "'manual_entry' AS source_type",
            "array(1, entry_seq, line_no, file_seq) AS place",
            *ENTRY_DETAIL_COLUMNS,
        )
        references = bills.unionByName(entries, allowMissingColumns=True)
        running_count = {"earlier": sum_before(F.lit(1))}
        numbered = in_order(
            references, FILE_KEY, ["place"], running_count, at_most=at_most
        )
        return numbered.withColumn("source_no", F.col("earlier") + 1).drop(
            "earlier", "place"
        )

    def without_files(self) -> DataFrame:
        """Return the bills and manual entries that have no attachment in any of their records."""
        bills = self.bills.filter("bill_id IS NOT NULL").select(
            "tenant_id",
            F.lit("purchase_bill").alias("source_type"),
            F.col("bill_id").alias("booking_id"),
            F.col("document_no").alias("booking_ref"),
            F.col("bill_date").alias("booking_date"),
            F.col("bill_seq").alias("seq"),
            F.isnotnull(F.get(attachment_ids(F.col("attachment_ids")), 0)).alias(
                "has_file"
            ),
        )
        entry_key = ("tenant_id", "manual_entry_id")
        entries_with_files = self._attached_entry_files().select(*entry_key).distinct()
        entries = self.entries.filter("manual_entry_id IS NOT NULL")
        entries = skew_join(
            entries, entries_with_files, entry_key, "left_anti"
        ).selectExpr(
            "tenant_id",
            "'manual_entry' AS source_type",
            "string(manual_entry_id) AS booking_id",
            "reference_nr AS booking_ref",
            "entry_date AS booking_date",
            "entry_seq AS seq",
            "false AS has_file",
        )
        booking_key = ("tenant_id", "source_type", "booking_id")
        listings = bills.unionByName(entries)
        latest = get_last_row_per_key(
            listings, booking_key, ["seq"], is_covered=F.bool_or("has_file")
        )
        return latest.filter("NOT is_covered").select(
            *booking_key, "booking_ref", "booking_date"
        )

    def unlinked(self, inbox: DataFrame) -> DataFrame:
        """Return the latest record of each inbox document that no booking references."""
        valid_inbox = inbox.filter("file_id IS NOT NULL")
        documents = get_last_row_per_key(
            valid_inbox, ("tenant_id", "file_id"), ["inbox_seq"]
        )
        return skew_join(
            documents, self._uses().select(*FILE_KEY).distinct(), FILE_KEY, "left_anti"
        )
