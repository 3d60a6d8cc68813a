"""Attachment and inbox sync jobs, each of which writes a manifest of per-file outcomes.

The manifest, summary and inventory are committed together and overwrite those of the previous run.
Manifests are JSON Lines, with one entry per file. An attachment can have any number of sources, so
these are written as separate records to ``attachments_sources``, numbered by ``source_no``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.json_columns import extract_object_fields
from tallylake.operators import downloads
from tallylake.operators.attachments import FILE_KEY, Bookings
from tallylake.plans.layout import JSON_OPTIONS
from tallylake.sources.dataset import Dataset, StagedWrite, Table, Write
from tallylake.sources.scratch import materialize_with_metrics, scratch_scope

INVENTORY = Table("inventory", "tenant_id bigint, file_path string, size_bytes bigint")


def _prepare_json_write(output: Dataset, name: str, df: DataFrame) -> Write:
    return output.replacement(
        Table(name, df.schema, format="json", options=JSON_OPTIONS), df
    )


def _as_text_table(table: Table) -> Table:
    return replace(table, schema="value string", format="text")


def _publish_manifest(
    output: Dataset,
    job: str,
    entries: DataFrame,
    outcomes: DataFrame,
    *extra_writes: Write,
    keep_nulls: bool = False,
) -> DataFrame:
    """Commit a job's manifest and summary along with ``extra_writes``, and return the manifest.

    ``file_meta`` is already serialized JSON, so it is embedded in each entry verbatim.
    """
    options = JSON_OPTIONS | {"ignoreNullFields": str(not keep_nulls)}
    fields = F.rtrim(
        F.to_json(F.struct(*entries.drop("file_meta").columns), options), F.lit("}")
    )
    line = F.concat(
        F.concat_ws(',"file_meta":', fields, "file_meta"), F.lit("}")
    ).alias("value")
    manifest = _prepare_json_write(output, f"{job}_manifest", entries)
    summary = downloads.summarize_outcomes(outcomes).withColumn(
        "output_dir", F.lit(output.root)
    )
    staged_lines, *staged_writes = output.draft(
        Write(_as_text_table(manifest.table), entries.select(line)),
        _prepare_json_write(output, f"{job}_summary", summary),
        *extra_writes,
    )
    output.commit(StagedWrite(manifest, staged_lines.parts), *staged_writes)
    return output.read(manifest.table)


def read_manifest_fields(output: Dataset, job: str, *names: str) -> DataFrame:
    """Read the named manifest fields as text, with ``file_meta`` as canonical JSON of any depth."""
    lines = output.read(_as_text_table(output.tables()[f"{job}_manifest"]))
    return lines.select(extract_object_fields("value", names).alias("entry")).select(
        "entry.*"
    )


def sync_attachments(
    output: Dataset,
    bookings: Bookings,
    responses: DataFrame,
    store: DataFrame | None = None,
    match: downloads.MatchStrategy = downloads.match_by_name,
) -> DataFrame:
    """Record the outcome of each bill and manual entry attachment, and return the manifest.

    ``store`` lists the existing files and defaults to the previous run's inventory. ``match``
    decides whether a file is already stored and can be skipped.
    """
    store = output.read(INVENTORY) if store is None else store
    with scratch_scope(output.spark):
        bookings = bookings.parsed_once()
        outcomes = downloads.resolve_attachment_outcomes(
            match(bookings.full_plan(), store), responses
        )
        outcomes, metrics = materialize_with_metrics(
            outcomes, most=F.max("source_count")
        )
        metadata = "if(status = 'downloaded', file_meta, NULL) AS file_meta"
        return _publish_manifest(
            output,
            "attachments",
            outcomes.selectExpr(
                *FILE_KEY,
                "folder",
                "source_count",
                *downloads.OUTCOME_COLUMNS,
                metadata,
            ),
            outcomes,
            _prepare_json_write(
                output, "attachments_sources", bookings.sources(at_most=metrics["most"])
            ),
            output.replacement(
                INVENTORY,
                downloads.upsert_stored_files(store, outcomes, "first_source"),
            ),
        )


def sync_inbox(
    output: Dataset,
    inbox: DataFrame,
    responses: DataFrame,
    store: DataFrame | None = None,
) -> DataFrame:
    """Record the outcome of each inbox document with all its columns, and return the manifest.

    If ``inbox`` includes the raw ``item_json``, it becomes each entry's ``file_meta``.
    """
    store = output.read(INVENTORY) if store is None else store
    raw_json = (
        F.col("item_json")
        if "item_json" in inbox.columns
        else F.lit(None).cast("string")
    )
    inbox = inbox.withColumn("file_meta", raw_json).drop("item_json")
    matched = downloads.match_by_name(downloads.plan_inbox_downloads(inbox), store)
    with scratch_scope(output.spark):
        outcomes = downloads.resolve_inbox_outcomes(matched, responses)
        entries = outcomes.select(*inbox.columns, *downloads.OUTCOME_COLUMNS)
        inventory = output.replacement(
            INVENTORY, downloads.upsert_stored_files(store, outcomes, "inbox_seq")
        )
        return _publish_manifest(
            output, "inbox", entries, outcomes, inventory, keep_nulls=True
        )
