"""Commit streaming micro-batches to a dataset with exactly-once semantics."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallylake.sources.dataset import Dataset, StagedWrite, Write
from tallylake.sources.file_system import Folder
from tallylake.sources.scratch import scratch_scope
from tallylake.streaming.logs import Log, Transform

# Computes the rows to append to a result log from new journal entries and their day partitions.
Refresh = Callable[[Dataset, DataFrame, set[str]], DataFrame]


def start_batch_writer(
    stream: DataFrame,
    root: str,
    job_name: str,
    build_writes: Callable[[Dataset, DataFrame], Sequence[Write | StagedWrite]],
    every: str | None = None,
    logs: Sequence[Log] = (),
) -> StreamingQuery:
    """Commit each batch's writes to the dataset at ``root``, resuming from the job's checkpoint.

    The batch ID is committed with the data, so replayed batches are detected and skipped. IDs are
    scoped to a checkpoint: if it is lost, all rows are reprocessed as harmless duplicates.
    The query processes the available data and stops, unless ``every`` sets a trigger interval.
    After each batch, the job's ``logs`` are compacted if needed.
    """
    checkpoint_dir = (
        f"{Dataset(stream.sparkSession, root).root}/_checkpoints/{job_name}"
    )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query_id = json.loads(Folder(spark, checkpoint_dir).read_text("metadata"))["id"]
        dataset = Dataset(spark, root)
        progress_key = f"{job_name} {query_id}"
        if batch_id > dataset.mark(progress_key, default=-1):
            with scratch_scope(spark):
                dataset.commit(
                    *build_writes(dataset, batch), marks={progress_key: batch_id}
                )
        if compactions := [write for log in logs for write in log.folding(dataset)]:
            dataset.commit(*compactions)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.foreachBatch(commit_batch).trigger(**trigger).start()


def start_journal_writer(
    stream: DataFrame,
    root: str,
    journal: Log,
    build_entries: Transform,
    result_log: Log,
    refresh: Refresh,
    every: str | None = None,
) -> StreamingQuery:
    """Append each batch's entries to ``journal`` and the resulting updates to ``result_log``.

    The journal holds the job's state and is committed atomically with the result.
    """

    def build_writes(dataset: Dataset, batch: DataFrame) -> list[Write | StagedWrite]:
        [staged_write] = dataset.draft(journal.appending(dataset, build_entries(batch)))
        if not staged_write.parts:
            return []
        days = {part.folders["day"] for part in staged_write.parts}
        updates_df = refresh(dataset, journal.rows(dataset, staged_write.parts), days)
        return [staged_write, result_log.appending(dataset, updates_df)]

    return start_batch_writer(
        stream, root, journal.table.name, build_writes, every, [journal, result_log]
    )
