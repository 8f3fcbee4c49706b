"""The snapshot table: a persistent SCD Type 2 history with one commit per run.

The table is stored in parts, so a run processes only the source plus one version per key,
regardless of history size. ``latest`` holds each key's latest version and is rewritten by every
run. ``settled`` holds the versions that no run can change, and is append-only. ``stray`` holds the
extra open versions of an imported history until later runs close them.

A snapshot can be clustered by its key. ``latest`` is then bucketed, so runs do not shuffle it. The
other parts are range-partitioned and sorted, so a skewed key simply spans more files.
"""

import logging
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, expr, lit, when
from pyspark.sql.types import StructType

from tierline.errors import CheckFailed, CommitConflict
from tierline.functions.versions import is_open
from tierline.operators.skew import filter_by_batch_keys
from tierline.operators.versioning import (
    EARLIER_END,
    EVENT,
    EVENTS,
    IS_LATEST,
    KEYLESS,
    SnapshotRun,
    SnapshotSpec,
    mark_latest,
)
from tierline.scratch import materialize
from tierline.session import run_concurrently
from tierline.sources.buckets import BucketSpec
from tierline.sources.table import PART_COLUMN, Table, get_part_folders

log = logging.getLogger(__name__)

LATEST = "latest"
SETTLED = "settled"
STRAY = "stray"
REPEATS = "repeats"


@dataclass(frozen=True)
class RunReport:
    """Metrics for a committed run: key counts per event and the resulting table size.

    ``unstamped`` counts source rows that could not be versioned because they lack a change timestamp.
    """

    run_at: datetime
    new: int
    returned: int
    changed: int
    deleted: int
    unstamped: int
    open_versions: int
    settled_versions: int
    total_versions: int

    def __str__(self) -> str:
        return (
            f"run of {self.run_at}: {self.new} new, {self.returned} returned, "
            f"{self.changed} changed, {self.deleted} deleted, {self.unstamped} without a stamp; "
            f"{self.open_versions} versions open, {self.total_versions - self.open_versions} closed"
        )


class SourceVersion(NamedTuple):
    """The version of a source read by a run: its extraction time and revision since then."""

    extracted_at: datetime | None
    revision: int = 0

    def recorded(self) -> list:
        return [(self.extracted_at or datetime.min).isoformat(), self.revision]


class Snapshot:
    """A versioned history of one source, stored in ``table`` and configured by ``spec``."""

    def __init__(self, table: Table, spec: SnapshotSpec):
        self.table = table
        self.spec = spec

    def read(self) -> DataFrame:
        """Return all versions: ``scd_id``, the source columns, ``valid_from`` and ``valid_to``."""
        head, schema = self.table.head, self.table.schema
        if not (self.buckets and head.summary):
            return self.table.read()
        return self._read_latest(head.folders, schema).union(
            self._read_earlier(head.folders)
        )

    @property
    def buckets(self) -> BucketSpec | None:
        """The bucket spec of the latest versions, if the snapshot is clustered."""
        num_buckets = self.table.head.progress.get("buckets")
        return num_buckets and BucketSpec(self.spec.key, num_buckets)

    def has_run(self, run_at: datetime) -> bool:
        """Return whether a run at or after ``run_at`` is already committed."""
        last_run_at = self.table.head.progress.get("run_at")
        return last_run_at is not None and run_at <= datetime.fromisoformat(last_run_at)

    def lacks(self, source_version: SourceVersion | None) -> bool:
        """Return whether ``source_version`` is known to be newer than the last merged version."""
        last_version = self.table.head.progress.get("origin")
        return (
            source_version is not None
            and last_version is not None
            and source_version.recorded() > last_version
        )

    def run(
        self,
        source_df: DataFrame,
        run_at: datetime,
        source_version: SourceVersion | None = None,
    ) -> RunReport | None:
        """Merge a full extract of the source as of ``run_at``.

        The run is atomic and safe to retry or submit concurrently: only one submission commits,
        and the others return ``None``. A newer ``source_version`` counts as a new run even at the
        last run's timestamp; at an earlier timestamp it is rejected.
        """
        while not self.has_run(run_at) or self.lacks(source_version):
            last_run_at = self.table.head.progress.get("run_at")
            if last_run_at and run_at < datetime.fromisoformat(last_run_at):
                raise CheckFailed(
                    f"the source has changed; give a run time from {last_run_at} on"
                )
            try:
                return self._merge(
                    SnapshotRun(source_df, self.spec, run_at),
                    source_version,
                    not self.table.exists,
                )
            except CommitConflict:
                self.table.refresh()
        log.info(
            "%s already holds the run of %s or a later one", self.table.path, run_at
        )
        return None

    def reset(
        self,
        source_df: DataFrame,
        run_at: datetime,
        source_version: SourceVersion | None = None,
    ) -> RunReport:
        """Drop the entire history and reinitialize it from the source in a single commit."""
        return self._merge(
            SnapshotRun(source_df, self.spec, run_at), source_version, fresh=True
        )

    def adopt(self, history_df: DataFrame, *, with_repeats: bool = False) -> None:
        """Import an existing history and commit it in the layout that runs use.

        Exact duplicates are dropped. If ``with_repeats`` is set, they are instead kept in a
        separate part that the first run drops.
        """

        def write_versions() -> tuple[list[str], dict[str, int]]:
            return self._write_parts(
                mark_latest(history_df, self.spec.key), self.buckets
            )

        def write_duplicates() -> list[str]:
            duplicate_ids_df = history_df.groupBy("scd_id").count().where("count > 1")
            candidates_df = filter_by_batch_keys(history_df, duplicate_ids_df, "scd_id")
            duplicates_df = candidates_df.exceptAll(candidates_df.distinct())
            return self.table.write(duplicates_df.withColumn(PART_COLUMN, lit(REPEATS)))

        write_tasks = write_versions, write_duplicates if with_repeats else list
        (folders, row_counts), duplicate_folders = run_concurrently(
            self.table.spark, *write_tasks
        )
        self._commit_layout(
            folders + duplicate_folders,
            history_df.schema,
            row_counts["settled"],
            inherited=True,
        )

    def replace(self, history_df: DataFrame) -> None:
        """Overwrite the stored history with a corrected one, preserving any clustering."""
        if self.buckets:
            self.adopt(history_df)
        else:
            self.table.replace(history_df)

    def cluster(self, num_buckets: int) -> None:
        """Cluster the history by its key in a single commit. Later runs preserve the clustering."""
        stored_folders, _, is_imported = self._stored_parts()
        latest_df = self._latest(stored_folders, is_imported).withColumn(
            IS_LATEST, lit(True)
        )
        versions_df = latest_df.unionByName(
            self._read_earlier(stored_folders), allowMissingColumns=True
        )
        folders, row_counts = self._write_parts(
            versions_df, BucketSpec(self.spec.key, num_buckets)
        )
        layout = {"inherited": is_imported, "buckets": num_buckets}
        self._commit_layout(folders, self.table.schema, row_counts["settled"], **layout)

    def runs(self) -> list[RunReport]:
        """Return the reports of all committed runs, oldest first."""
        summaries = (commit.summary for commit in self.table.commits())
        return [
            RunReport(**summary | {"run_at": datetime.fromisoformat(summary["run_at"])})
            for summary in summaries
            if "run_at" in summary
        ]

    def _merge(
        self, run: SnapshotRun, source_version: SourceVersion | None, fresh: bool
    ) -> RunReport:
        stored_folders, settled_count, is_imported = (
            ([], 0, False) if fresh else self._stored_parts()
        )
        latest_df = (
            run.no_versions() if fresh else self._latest(stored_folders, is_imported)
        )
        observation = Observation()
        count_exprs = (
            expr(f"count_if({EVENT} = '{event}') AS {event}") for event in EVENTS
        )
        versions_df = run.apply(
            run.compare(latest_df).observe(observation, *count_exprs)
        )
        if extra_open_folders := get_part_folders(stored_folders, STRAY):
            closed_df = run.close_outdated(
                self.table.read_folders(extra_open_folders, self.table.schema)
            )
            versions_df = versions_df.unionByName(closed_df, allowMissingColumns=True)
        new_folders, row_counts = self._write_parts(versions_df, self.buckets)

        event_counts = observation.get
        if event_counts.pop(KEYLESS):
            raise CheckFailed(
                f"the source of the run at {run.at} has rows without {self.spec.key}"
            )
        report = RunReport(
            run_at=run.at,
            open_versions=row_counts["open"],
            settled_versions=settled_count + row_counts["settled"],
            total_versions=settled_count + row_counts["written"],
            **event_counts,
        )
        run_metadata = {"run_at": run.at.isoformat()}
        serialized_version = (source_version or SourceVersion(None)).recorded()
        progress = run_metadata | {
            "key": self.spec.key,
            "origin": serialized_version,
            "inherited": is_imported,
        }
        self.table.commit(
            get_part_folders(stored_folders, SETTLED) + new_folders,
            versions_df.drop(IS_LATEST, EARLIER_END).schema,
            progress=self.table.head.progress | progress,
            summary=asdict(report) | run_metadata,
        )
        log.log(logging.WARNING if report.unstamped else logging.INFO, "%s", report)
        return report

    def _commit_layout(
        self, folders: list[str], schema: StructType, settled_count: int, **layout
    ) -> None:
        progress = self.table.head.progress | layout | {"key": self.spec.key}
        self.table.commit(
            folders,
            schema,
            progress=progress,
            summary={"settled_versions": settled_count},
        )

    def _stored_parts(self) -> tuple[list[str], int, bool]:
        """Return the part folders, the settled version count, and whether the history is imported.

        A history written in full, rather than by a run, is split into parts first. It is treated
        as imported, since its versions may end in any order.
        """
        head = self.table.head
        if head.progress.get("key", self.spec.key) != self.spec.key:
            raise ValueError(
                f"{self.table.path} is versioned by {head.progress['key']}"
            )
        if head.summary:
            is_imported = head.progress.get("inherited", False)
            return head.folders, head.summary["settled_versions"], is_imported
        flagged_df = mark_latest(self.table.read(), self.spec.key)
        folders, row_counts = self._write_parts(flagged_df, self.buckets)
        return folders, row_counts["settled"], True

    def _latest(self, stored_folders: list[str], is_imported: bool) -> DataFrame:
        schema = self.table.schema
        if is_imported:
            schema = schema.add(EARLIER_END, "timestamp_ntz")
        return self._read_latest(stored_folders, schema)

    def _read_latest(self, stored_folders: list[str], schema: StructType) -> DataFrame:
        folders = get_part_folders(stored_folders, LATEST)
        if self.buckets and folders:
            return self.buckets.read(
                self.table.spark, self.table.location(*folders), schema
            )
        return self.table.read_folders(folders, schema)

    def _read_earlier(self, stored_folders: list[str]) -> DataFrame:
        folders = get_part_folders(stored_folders, SETTLED) + get_part_folders(
            stored_folders, STRAY
        )
        return self.table.read_folders(folders, self.table.schema)

    def _write_parts(
        self, versions_df: DataFrame, bucket_spec: BucketSpec | None
    ) -> tuple[list[str], dict[str, int]]:
        part = when(col(IS_LATEST), LATEST).when(is_open(), STRAY).otherwise(SETTLED)
        observation = Observation()
        observed_df = versions_df.withColumn(PART_COLUMN, part).observe(
            observation,
            count("*").alias("written"),
            count_if(is_open()).alias("open"),
            count_if(col(PART_COLUMN) == SETTLED).alias("settled"),
        )
        if not bucket_spec:
            return self.table.write(observed_df.drop(IS_LATEST)), observation.get

        parts_df = materialize(observed_df.drop(IS_LATEST), PART_COLUMN)
        is_latest = col(PART_COLUMN) == LATEST
        if not observation.get["written"]:
            return [], observation.get
        latest_folder = f"{self.table.new_folder()}/{PART_COLUMN}={LATEST}"
        bucket_spec.write(
            parts_df.where(is_latest).drop(PART_COLUMN),
            self.table.location(latest_folder),
        )
        other_folders = self.table.write(
            _range_partition_and_sort(parts_df.where(~is_latest), self.spec.key)
        )
        return [latest_folder, *other_folders], observation.get


def _range_partition_and_sort(versions_df: DataFrame, key: str) -> DataFrame:
    sort_cols = (PART_COLUMN, key, "valid_from", "scd_id")
    return versions_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def compact(table: Table) -> None:
    """Compact the small files that each run adds to a snapshot's ``settled`` part."""
    head = table.head
    settled_folders = get_part_folders(head.folders, SETTLED)
    if len(settled_folders) > 1:
        df = table.read(SETTLED).withColumn(PART_COLUMN, lit(SETTLED))
        is_clustered = "buckets" in head.progress
        df = (
            _range_partition_and_sort(df, head.progress["key"])
            if is_clustered
            else df.hint("rebalance")
        )
        compacted_folders = table.write(df)
        other_folders = [
            folder for folder in head.folders if folder not in settled_folders
        ]
        summary = {"settled_versions": head.summary["settled_versions"]}
        table.commit(compacted_folders + other_folders, table.schema, summary=summary)
