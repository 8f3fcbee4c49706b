"""Parquet tables with atomic commits.

Plain Parquet cannot be updated safely: overwriting a folder deletes it before the new rows are
written. Instead, every write goes to a new folder, and a numbered commit file then lists the
folders that make up the table. A job that stops before committing leaves the table unchanged.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tierline.errors import CommitConflict
from tierline.partitioned import write_partitioned
from tierline.storage import Storage

# Rows written with this column are partitioned by it, and each partition can be read separately.
PART_COLUMN = "_part"
# In a patch folder, this column flags deleted keys.
TOMBSTONE_COLUMN = "_removed"
# The number of appends or upserts that are compacted into one folder.
MERGE_EVERY = 16

_COMMIT_FILE = "commit.json"
_PATCH = "_patch"


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table.

    ``patches`` are folders of upserts, oldest first: each replaces the earlier rows of every
    ``key`` it contains. ``progress`` tracks the writer's position in its input and carries over
    between commits; ``summary`` describes only this commit.
    """

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    key: str | None = None
    progress: dict = field(default_factory=dict)
    summary: dict = field(default_factory=dict)
    writer: str = ""


def get_part_folders(folders: Sequence[str], part: str) -> list[str]:
    """Return the folders that belong to the given partition."""
    return [folder for folder in folders if folder.endswith(f"/{PART_COLUMN}={part}")]


class Table:
    """A table handle pinned to the latest commit at the time it is opened.

    Reads see that commit and writes build on it. If another writer has committed in the meantime,
    a write raises ``CommitConflict`` and leaves the other writer's commit intact.

    With a ``schema``, the table reads as empty until its first commit. ``written`` tracks the
    folders written by this run, and may be shared by several handles.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        written: set[str] | None = None,
    ):
        self.spark = spark
        self._storage = Storage(spark, path)
        self.path = self._storage.absolute(path)
        self._declared_schema = schema
        self._written = set() if written is None else written
        self.head = Commit()
        self.refresh()

    def refresh(self) -> None:
        """Advance to the latest commit, using exponential search since numbers are contiguous."""
        number, step = self.head.number, 1
        while step:
            if self._storage.exists(self._commit_folder(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self.head.number:
            self.head = self._load(number)

    @property
    def exists(self) -> bool:
        return self.head.number > 0

    @property
    def schema(self) -> StructType:
        if self.exists:
            return StructType.fromJson(self.head.schema)
        if self._declared_schema is None:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return StructType.fromDDL(self._declared_schema)

    def commits(self) -> Iterator[Commit]:
        """Iterate over all commits up to this handle's head, oldest first."""
        return map(self._load, range(1, self.head.number + 1))

    def location(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def read(self, part: str | None = None) -> DataFrame:
        """Read the table or one partition. Later commits do not affect the returned DataFrame."""
        folders = (
            self.head.folders
            if part is None
            else get_part_folders(self.head.folders, part)
        )
        base_df = self.read_folders(folders, self.schema)
        return self._patched(base_df, self.head.patches, self.head.key)

    def read_with_superseded(self) -> DataFrame:
        """Read the table without a join. The result may include rows superseded by upserts."""
        return self.read_folders(self.head.folders + self.head.patches, self.schema)

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given data folders, whether or not they are committed."""
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*map(self.location, folders))

    def replace(self, rows: DataFrame, *, progress: dict | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self.commit(self.write(rows), rows.schema, progress=progress)

    def append(self, rows: DataFrame, *, progress: dict | None = None) -> None:
        """Append rows, using tiered compaction to keep the folder count low."""
        num_retained = len(self.head.folders)
        number = self.head.number + 1
        while number % MERGE_EVERY == 0:
            num_retained = max(0, num_retained - MERGE_EVERY + 1)
            number = number // MERGE_EVERY
        if self.head.patches:
            num_retained = 0
            rows = self.read().unionByName(rows)
        elif folders_to_compact := self.head.folders[num_retained:]:
            rows = self.read_folders(folders_to_compact, self.schema).unionByName(rows)
        self.commit(
            self.head.folders[:num_retained] + self.write(rows),
            rows.schema,
            progress=progress,
        )

    def upsert(
        self,
        rows: DataFrame,
        key: str,
        *,
        removed: DataFrame | None = None,
        progress: dict | None = None,
    ) -> None:
        """Replace all existing rows whose key is in ``rows`` or ``removed`` with ``rows``.

        Only the changes are written, as a patch. Every ``MERGE_EVERY`` upserts, the patches are
        compacted into the table. Until then reads join on ``key``, so each key should have few rows.
        """
        if not self.exists:
            self.replace(rows, progress=progress)
            return
        patch_df = rows.withColumn(TOMBSTONE_COLUMN, lit(False))
        if removed is not None:
            tombstones_df = removed.select(key, lit(True).alias(TOMBSTONE_COLUMN))
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        patches = self.head.patches + self.write(patch_df)
        if len(patches) < MERGE_EVERY:
            self.commit(
                self.head.folders,
                self.schema,
                patches=patches,
                key=key,
                progress=progress,
            )
        else:
            base_df = self.read_folders(self.head.folders, self.schema)
            self.replace(self._patched(base_df, patches, key), progress=progress)

    def new_folder(self) -> str:
        """Allocate a data folder name. Readers do not see the folder until a commit lists it."""
        folder = uuid.uuid4().hex
        self._written.add(self.location(folder))
        return folder

    def write(self, rows: DataFrame) -> list[str]:
        """Write the rows without committing them, and return their folders."""
        folder = self.new_folder()
        if PART_COLUMN not in rows.columns:
            rows.write.parquet(self.location(folder))
            return [folder]
        write_partitioned(rows, self.location(folder), PART_COLUMN)
        return self._parts_in(folder)

    def commit(
        self,
        folders: Sequence[str],
        schema: StructType,
        *,
        patches: Sequence[str] = (),
        key: str | None = None,
        progress: dict | None = None,
        summary: dict | None = None,
    ) -> None:
        """Publish written folders as the table's next version."""
        commit = Commit(
            number=self.head.number + 1,
            schema=StructType(
                [column for column in schema if column.name != PART_COLUMN]
            ).jsonValue(),
            folders=list(folders),
            patches=list(patches),
            key=key,
            progress=self.head.progress if progress is None else progress,
            summary=summary or {},
            writer=uuid.uuid4().hex,
        )
        commit_json = json.dumps(asdict(commit))
        if not self._storage.claim(
            self._commit_folder(commit.number), _COMMIT_FILE, commit_json
        ):
            raise CommitConflict(f"{self.path} already has commit {commit.number}")
        self.head = commit

    def stale_folders(self) -> list[str]:
        """Return the data paths not referenced by this handle's commit: superseded or uncommitted."""
        referenced = {*self.head.folders, *self.head.patches}
        partially_referenced = {
            folder.split("/")[0] for folder in referenced
        } - referenced
        candidates = [
            candidate
            for folder in self._storage.names_in(f"{self.path}/data")
            for candidate in (
                self._parts_in(folder) if folder in partially_referenced else [folder]
            )
        ]
        return [
            self.location(candidate)
            for candidate in candidates
            if candidate not in referenced
        ]

    def remove_own_stale_folders(self) -> None:
        """Delete stale folders written by this run. Folders from other runs are never deleted."""
        for folder in self._written.intersection(self.stale_folders()):
            self._storage.remove(folder)
            self._written.discard(folder)

    def _parts_in(self, folder: str) -> list[str]:
        names = self._storage.names_in(self.location(folder))
        return [
            f"{folder}/{name}" for name in names if name.startswith(f"{PART_COLUMN}=")
        ]

    def _patched(
        self, base_df: DataFrame, patches: Sequence[str], key: str | None
    ) -> DataFrame:
        if not patches:
            return base_df
        schema = StructType(list(base_df.schema)).add(TOMBSTONE_COLUMN, "boolean")
        patches_df = reduce(
            DataFrame.unionByName,
            (
                self.read_folders([folder], schema).withColumn(_PATCH, lit(number))
                for number, folder in enumerate(patches)
            ),
        )
        latest_patch_df = patches_df.groupBy(key).agg(F.max(_PATCH).alias(_PATCH))
        upserted_df = patches_df.where(~col(TOMBSTONE_COLUMN)).join(
            latest_patch_df, [key, _PATCH], "left_semi"
        )
        unchanged_df = base_df.join(latest_patch_df, key, "left_anti")
        return unchanged_df.select(base_df.columns).union(
            upserted_df.select(base_df.columns)
        )

    def _commit_folder(self, number: int) -> str:
        return f"{self.path}/commits/{number:010d}"

    def _load(self, number: int) -> Commit:
        commit_json = self._storage.read_text(
            f"{self._commit_folder(number)}/{_COMMIT_FILE}"
        )
        return Commit(**json.loads(commit_json))
