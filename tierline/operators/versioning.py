"""SCD Type 2 snapshot logic: compare a full source extract with each key's latest version.

These are pure transformations. ``tierline.sources.snapshot`` persists their results to a table.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tierline.functions.values import quoted
from tierline.functions.versions import is_open, surrogate_key
from tierline.operators.ordered import OrderedRows, next_row, max_before
from tierline.operators.ranking import last_per_key
from tierline.operators.skew import salted_join

# Per-key change events. The first three open a version; the last two mark invalid rows.
EVENTS = ("new", "returned", "changed", "deleted", "unstamped", "keyless")
NEW, RETURNED, CHANGED, DELETED, UNSTAMPED, KEYLESS = EVENTS

EVENT = "_event"
IS_LATEST = "_is_latest"
EARLIER_END = "_earlier_end"

_VERSION_COLUMNS = ("scd_id", "valid_from", "valid_to")


@dataclass(frozen=True)
class SnapshotSpec:
    """Change detection strategy for a source. Set either ``updated_at`` or ``check_columns``.

    With ``updated_at``, a row has changed when that timestamp is later than its version's start,
    and new versions start at that timestamp. With ``check_columns``, a row has changed when any of
    them differs, and new versions start at the run time. ``close_deleted`` closes, at the run time,
    the versions of keys that were hard-deleted from the source.
    """

    key: str
    updated_at: str | None = None
    check_columns: tuple[str, ...] = ()
    close_deleted: bool = True

    def __post_init__(self):
        if bool(self.updated_at) == bool(self.check_columns):
            raise ValueError("give either updated_at or check_columns")


@dataclass(frozen=True)
class SnapshotRun:
    """A single snapshot run over the source as of the run time ``at``."""

    source: DataFrame
    spec: SnapshotSpec
    at: datetime

    def __post_init__(self):
        if conflicting_cols := set(_VERSION_COLUMNS).intersection(self.source.columns):
            raise ValueError(
                f"the history adds these columns itself: {sorted(conflicting_cols)}"
            )

    def no_versions(self) -> DataFrame:
        """Return an empty DataFrame with the history schema for this source."""
        null_timestamp = "CAST(NULL AS TIMESTAMP_NTZ)"
        return self.source.limit(0).selectExpr(
            "'' AS scd_id",
            "*",
            f"{null_timestamp} AS valid_from",
            f"{null_timestamp} AS valid_to",
        )

    def compare(self, latest_versions: DataFrame) -> DataFrame:
        """Join each key's latest version to its source row and classify the change in ``_event``.

        The version's columns get the prefix ``_old_``. Both sides have one row per key, so the
        join cannot be skewed.
        """
        joined = self._old(latest_versions).join(self._new(), self.spec.key, "full")
        return joined.withColumn(EVENT, self._event())

    def apply(self, compared: DataFrame) -> DataFrame:
        """Apply changes and return existing and new versions, with one ``_is_latest`` row per key.

        A version never starts before the previous one ended, even if its timestamp is older. Nor
        does it start before ``_earlier_end``, which is carried forward to new versions if present.
        A column added to or dropped from the source is null in the versions that lack it.
        """
        opens_version = f"({EVENT} IN ('{NEW}', '{RETURNED}', '{CHANGED}')) IS TRUE"
        end_cols = [
            c for c in ("_old_valid_to", f"_old_{EARLIER_END}") if c in compared.columns
        ]
        valid_from = f"greatest({self._stamp()}, {', '.join(end_cols)})"
        old_exprs = self._afterwards(compared) | {IS_LATEST: f"NOT {opens_version}"}
        new_exprs = {name: quoted(name) for name in self.source.columns}
        new_exprs |= {"scd_id": "_new_id", "valid_from": valid_from, IS_LATEST: "true"}
        if EARLIER_END in old_exprs:
            new_exprs[EARLIER_END] = (
                f"greatest({old_exprs[EARLIER_END]}, {old_exprs['valid_to']})"
            )
        columns = (
            f"if(_is_new, {new_exprs.get(name, 'NULL')}, {expr}) AS {quoted(name)}"
            for name, expr in old_exprs.items()
        )
        return (
            compared.selectExpr("*", "explode(array(false, true)) AS _is_new")
            .where(f"if(_is_new, {opens_version}, _old_scd_id IS NOT NULL)")
            .withColumn(
                "_new_id", surrogate_key(col(self.spec.key), F.expr(valid_from))
            )
            .selectExpr(*columns)
        )

    def close_outdated(self, versions: DataFrame) -> DataFrame:
        """Apply the run to open versions that are not their key's latest, without opening new ones.

        Conflicting runs can leave any number of such versions.
        """
        compared = salted_join(
            self._old(versions), self._new(), [self.spec.key], "left"
        )
        old_exprs = self._afterwards(compared) | {IS_LATEST: "false"}
        return compared.withColumn(EVENT, self._event()).selectExpr(
            *(f"{expr} AS {quoted(name)}" for name, expr in old_exprs.items())
        )

    def _old(self, versions: DataFrame) -> DataFrame:
        exprs = {name: quoted(name) for name in versions.columns}
        exprs |= {name: "NULL" for name in self.source.columns if name not in exprs}
        prefixed = (
            f"{expr} AS {quoted('_old_' + name)}" for name, expr in exprs.items()
        )
        return versions.selectExpr(quoted(self.spec.key), *prefixed)

    def _new(self) -> DataFrame:
        order_by = [self.spec.updated_at] if self.spec.updated_at else []
        return last_per_key(self.source, [self.spec.key], order_by).selectExpr(
            "*", "true AS _present"
        )

    def _run_time(self) -> str:
        return f"TIMESTAMP_NTZ '{self.at.isoformat()}'"

    def _stamp(self) -> str:
        if self.spec.updated_at:
            return f"CAST({quoted(self.spec.updated_at)} AS TIMESTAMP_NTZ)"
        return self._run_time()

    def _has_changed(self) -> str:
        if self.spec.updated_at:
            return f"{self._stamp()} > _old_valid_from"
        return " OR ".join(
            f"{quoted(name)} IS DISTINCT FROM {quoted('_old_' + name)}"
            for name in self.spec.check_columns
        )

    def _event(self) -> Column:
        should_close = f"{self.spec.close_deleted} AND _old_valid_to IS NULL"
        return F.expr(f"""
            CASE
                WHEN _present IS NULL THEN if({should_close}, '{DELETED}', NULL)
                WHEN {quoted(self.spec.key)} IS NULL THEN '{KEYLESS}'
                WHEN {self._stamp()} IS NULL THEN '{UNSTAMPED}'
                WHEN _old_scd_id IS NULL THEN '{NEW}'
                WHEN _old_valid_to IS NOT NULL THEN '{RETURNED}'
                WHEN {self._has_changed()} THEN '{CHANGED}'
            END""")

    def _afterwards(self, compared: DataFrame) -> dict[str, str]:
        """Map each column of an existing version to the SQL for its value after the run."""
        old_cols = [name for name in compared.columns if name.startswith("_old_")]
        exprs = {name.removeprefix("_old_"): quoted(name) for name in old_cols}
        exprs["valid_to"] = f"""
            CASE {EVENT}
                WHEN '{CHANGED}' THEN {self._stamp()}
                WHEN '{DELETED}' THEN {self._run_time()}
                ELSE _old_valid_to
            END"""
        return exprs


def mark_latest(versions: DataFrame, key: str) -> DataFrame:
    """Prepare an unvalidated history for snapshot runs by flagging one ``_is_latest`` row per key.

    The latest is the open version that started last, or else the version that ended last. Its
    ``_earlier_end`` is the maximum end of the key's other versions. Exact duplicates count once.
    """
    sort_cols = {"_open": is_open(), "_moment": coalesce("valid_to", "valid_from")}
    return (
        OrderedRows.of(versions.withColumns(sort_cols), [key], [*sort_cols, "scd_id"])
        .scan(_next=next_row("_open"), **{EARLIER_END: max_before(col("valid_to"))})
        .rows()
        .withColumn(IS_LATEST, col("_next").isNull())
        .drop(*sort_cols, "_next")
    )
