"""Initialize a dataset's history and fingerprints, and apply merges to its history.

``PROGRESS`` is committed together with history. It holds each feed's merge watermark, ``until``, so
that a merge need not read closed versions. The job that last wrote a feed can rewind it to include
late-arriving data, but not past ``final_until``: history that was imported, archived or written by
another job cannot be recomputed.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallylake.operators import changes
from tallylake.operators.history_merge import (
    MergePlan,
    get_last_change_times,
    rewind_history,
)
from tallylake.operators.hot_keys import get_last_row_per_key, skew_join
from tallylake.operators.keys import FEED_KEY
from tallylake.plans.layout import (
    PartitionKey,
    by_place,
    by_place_and_state,
    prune_parts,
    collect_partition_keys,
)
from tallylake.sources.dataset import Dataset, StagedWrite, Part, Table, Write
from tallylake.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)

_FEED = "tenant_id bigint, resource string"

HISTORY = Table(
    "entity_history",
    f"{SCHEMAS['entity_history']}, load_id string",
    by_place_and_state,
    sorted_by=("tenant_id",),
)
PROGRESS = Table(
    "history_progress",
    f"{_FEED}, until timestamp, final_until timestamp, writer string",
)
FINGERPRINTS = Table(
    "fingerprints",
    f"{_FEED}, entity_id string, row_hash string, loaded_at timestamp",
    by_place,
)
# The dataset's initial fingerprints, used as the baseline when a feed's first scan is reprocessed.
INITIAL_FINGERPRINTS = replace(FINGERPRINTS, name="first_fingerprints")
CORRUPT_FINGERPRINTS = Table("damaged_fingerprint_files", _FEED)

# Metadata key for the columns that a compacted dataset excludes from all its hashes.
UNHASHED_COLUMNS_KEY = "unhashed columns"

MAX_FILES_IN_WARNING = 10


def get_unhashed_columns(dataset: Dataset) -> Sequence[str]:
    return dataset.mark(UNHASHED_COLUMNS_KEY, default=[])


def prepare_initial_history(history: DataFrame, table: Table = HISTORY) -> list[Write]:
    """Return the writes that initialize a dataset's history."""
    return [Write(table, history), Write(PROGRESS, get_last_change_times(history))]


def prepare_initial_fingerprints(staged: StagedWrite) -> list[StagedWrite]:
    """Stage the same files as both the current and the initial fingerprints."""
    tables = FINGERPRINTS, INITIAL_FINGERPRINTS
    return [
        StagedWrite(replace(staged.write, table=table), staged.parts)
        for table in tables
    ]


def import_state(
    dataset: Dataset,
    history: DataFrame | None = None,
    fingerprint_files: DataFrame | None = None,
) -> None:
    """Import external history and fingerprints, unless the dataset already has its own.

    Fingerprint files that are not valid JSON are treated as empty and reported with a warning.
    """
    tables = dataset.tables()
    writes = (
        []
        if history is None or HISTORY.name in tables
        else prepare_initial_history(history)
    )
    if fingerprint_files is None or FINGERPRINTS.name in tables:
        if writes:
            dataset.commit(*writes)
        return

    # Route corrupt files to their own partition, so one pass writes them and the valid entries.
    def get_partition_columns() -> dict:
        return {
            name: F.when(~F.col("is_damaged"), expr).otherwise(".")
            for name, expr in by_place().items()
        }

    observation = Observation()
    entries = changes.read_fingerprint_files(fingerprint_files)
    entries = entries.observe(observation, F.count_if("is_damaged").alias("damaged"))
    staged, *history_writes = dataset.draft(
        Write(replace(FINGERPRINTS, folders=get_partition_columns), entries), *writes
    )
    corrupt_parts = [part for part in staged.parts if part.folders["bucket"] == "."]
    valid = replace(
        staged, parts=[part for part in staged.parts if part not in corrupt_parts]
    )
    dataset.commit(
        *history_writes,
        *prepare_initial_fingerprints(valid),
        StagedWrite(Write(CORRUPT_FINGERPRINTS, entries), corrupt_parts),
    )
    if corrupt_parts:
        _warn_corrupt_fingerprints(
            dataset.read(CORRUPT_FINGERPRINTS), observation.get["damaged"]
        )


def _warn_corrupt_fingerprints(corrupt_files: DataFrame, count: int) -> None:
    logger.warning(
        "%d fingerprint files are not JSON and count as empty, such as %s; the table %s lists them",
        count,
        ", ".join(
            f"{tenant}/{name}"
            for tenant, name in corrupt_files.head(MAX_FILES_IN_WARNING)
        ),
        CORRUPT_FINGERPRINTS.name,
    )


def read_progress(dataset: Dataset) -> DataFrame:
    """Read ``PROGRESS``, or derive it from history if the table does not exist."""
    progress = dataset.read(PROGRESS)
    if PROGRESS.name in dataset.tables():
        return progress
    return progress.unionByName(
        get_last_change_times(dataset.read(HISTORY)), allowMissingColumns=True
    )


def with_start_watermark(dataset: Dataset, writer: str, df: DataFrame) -> DataFrame:
    """Add ``until``, the watermark from which the job ``writer`` merges each row's feed.

    ``is_rewound`` is true if the row's ``redo_from`` moves it back from the stored watermark.
    """
    final_until = F.when(F.col("writer") == writer, F.col("final_until")).otherwise(
        F.col("until")
    )
    watermarks = read_progress(dataset).select(
        *FEED_KEY, F.col("until").alias("reached"), final_until.alias("final_until")
    )
    rewound_until = "greatest(final_until, redo_from - INTERVAL 1 MICROSECOND)"
    return (
        skew_join(df, watermarks, FEED_KEY, "left")
        .withColumn(
            "until", F.expr(f"if(redo_from <= reached, {rewound_until}, reached)")
        )
        .withColumns(
            {"is_rewound": F.expr("(until < reached) IS TRUE"), "writer": F.lit(writer)}
        )
    )


class HistoryUpdate:
    """A merge into the history of ``feeds``, the materialized output of ``with_start_watermark``.

    ``places`` holds the feeds' partition keys, and ``rewound_partitions`` those of rewound feeds.
    """

    def __init__(
        self,
        dataset: Dataset,
        feeds: DataFrame,
        places: Collection[PartitionKey],
        rewound_partitions: Collection[PartitionKey],
    ) -> None:
        self._dataset = dataset
        self._feeds = feeds
        self._rewound_places = rewound_partitions
        rewinds = feeds.filter("is_rewound").select(*FEED_KEY, "until")
        self._rewinds = rewinds if rewound_partitions else rewinds.limit(0)
        self._active_parts = prune_parts(
            dataset.parts(HISTORY, state={"active"}), places
        )
        self._reopened_parts = dataset.parts_holding(
            HISTORY,
            lambda closed: skew_join(closed, self._rewinds, FEED_KEY).filter(
                "valid_to > until"
            ),
            prune_parts(dataset.parts(HISTORY, state={"closed"}), rewound_partitions),
        )

    def _versions(self, active_parts: list[Part]) -> DataFrame:
        history = self._dataset.read(HISTORY, active_parts + self._reopened_parts)
        return rewind_history(history, self._rewinds)

    def active(self) -> DataFrame:
        """Return the versions that are active when the merge starts."""
        return self._versions(self._active_parts).filter("valid_to IS NULL")

    def changes(
        self,
        merge: MergePlan,
        with_content: Callable[[DataFrame, int], DataFrame],
        reached: DataFrame | None = None,
    ) -> tuple[StagedWrite | Write, Write]:
        """Return the progress and history writes for ``merge``.

        Each watermark advances to the feed's latest change or its latest scan in ``reached``. Only
        partitions in which a version opens or closes are rewritten. Staging the progress write
        identifies them; if there is nothing to rewrite, the history write need not wait for it.
        """
        observation = Observation()
        updates = [
            self._feeds.selectExpr(*PROGRESS.struct.names, "2 AS rank"),
            merge.changed.selectExpr(
                *FEED_KEY, "loaded_at AS reached", "true AS is_changed"
            ),
        ]
        if reached is not None:
            updates.append(reached.selectExpr(*FEED_KEY, "loaded_at AS reached"))
        combined = read_progress(self._dataset).withColumn("rank", F.lit(1))
        for update in updates:
            combined = combined.unionByName(update, allowMissingColumns=True)
        progress = (
            get_last_row_per_key(
                combined,
                FEED_KEY,
                ["rank"],
                last=F.max("reached"),
                changed=F.max("is_changed"),
            )
            .withColumn("until", F.greatest("until", "last"))
            .observe(observation, collect_partition_keys("changed").alias("places"))
        )
        progress_write = self._dataset.replacement(PROGRESS, progress)
        parts = self._active_parts
        if parts:
            [progress_write] = self._dataset.draft(progress_write)
            parts = prune_parts(
                parts, [*observation.get["places"], *self._rewound_places]
            )

        versions = merge.versions(
            self._versions(parts).filter("valid_to IS NULL"), with_content
        )
        still_closed = self._versions([]).filter("valid_to IS NOT NULL")
        replaced_parts = parts + self._reopened_parts
        return progress_write, Write(
            HISTORY, versions.unionByName(still_closed), replaced_parts
        )
