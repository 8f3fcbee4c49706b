"""Access to the loan book's tables, and constants shared by the jobs."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tierline.operators.change_log import ChangeLogSpec
from tierline.operators.timeline import Timeline
from tierline.operators.versioning import SnapshotSpec
from tierline.sources.delivered import get_latest_extract, read_table, table_path
from tierline.sources.schemas import CUSTOMER_VERSIONS_SCHEMA, to_ddl
from tierline.sources.snapshot import SourceVersion, Snapshot
from tierline.sources.warehouse import RAW, SNAPSHOTS, ScratchWarehouse, Warehouse
from tierline.storage import Storage

# Accepted values for customer risk tier, loan type and loan status.
TIERS = ("Standard", "Premium", "High-Risk")
LOAN_TYPES = ("Personal", "SMB", "Home", "Auto")
LOAN_STATUSES = ("active", "closed", "defaulted")
STANDARD, PREMIUM, HIGH_RISK = TIERS
ACTIVE, _, DEFAULTED = LOAN_STATUSES

# Report labels for a version with a null tier and a customer with no version, respectively.
UNRESOLVED, EXITED = "Unresolved", "Exited"

SNAPSHOT = "dim_customers_snapshot"
TIMESTAMP_SNAPSHOT_SPEC = SnapshotSpec(key="customer_id", updated_at="updated_at")
CUSTOMER_LOG = ChangeLogSpec("customer_id")
LOAN_LOG = ChangeLogSpec("loan_id")


class Book:
    """Reads tables from the warehouse when they exist, falling back to the input tables.

    This lets jobs be chained on one warehouse: after a load, a change batch or a snapshot run,
    the next job reads the previous job's output. The stored customer source records the extract
    it was derived from, and is superseded by any later extract.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._warehouse = warehouse

    @property
    def warehouse(self) -> Warehouse:
        if self._warehouse is None:
            self._warehouse = ScratchWarehouse(self.spark)
        return self._warehouse

    def holds(self, name: str, layer: str) -> bool:
        return self._warehouse is not None and self.warehouse.table(name, layer).exists

    def delivered(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def extracts(self) -> DataFrame:
        """The customer source extracts, one per snapshot run."""
        return self.delivered("customer_extracts")

    def last_run_time(self) -> datetime | None:
        """Return the timestamp of the latest customer extract, or None if there is none."""
        path = table_path(self.data_dir, "customer_extracts")
        if not Storage(self.spark, path).exists(path):
            return None
        return self.extracts.agg(F.max("extracted_at")).first()[0]

    def origin(self) -> SourceVersion:
        """Return the source version of ``customers``: the latest extract and its stored revision."""
        version = SourceVersion(self.last_run_time())
        if not self.holds("customers", RAW):
            return version
        head = self.warehouse.table("customers", RAW).head
        is_superseded = (
            head.progress.get("origin", version.recorded()) < version.recorded()
        )
        return version if is_superseded else version._replace(revision=head.number)

    def stores_customers(self) -> bool:
        """Return whether the warehouse has a customer source not superseded by a later extract."""
        return self.holds("customers", RAW) and self.origin().revision > 0

    def customers(self) -> DataFrame:
        """Return the current customer source."""
        if self.stores_customers():
            return self.warehouse.table("customers", RAW).read()
        return get_latest_extract(self.extracts)

    def store_customers(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the customer source, valid until the next extract arrives."""
        progress = {"origin": SourceVersion(self.last_run_time()).recorded()}
        return self.warehouse.publish("customers", df, RAW, progress)

    def loans(self) -> DataFrame:
        """Return the loan source."""
        if self.holds("loans", RAW):
            return self.warehouse.table("loans", RAW).read()
        return self.delivered("raw_loans")

    def versions(self) -> DataFrame:
        """Return the SCD Type 2 customer history."""
        if self.holds(SNAPSHOT, SNAPSHOTS):
            snapshot = Snapshot(
                self.warehouse.table(SNAPSHOT, SNAPSHOTS), TIMESTAMP_SNAPSHOT_SPEC
            )
            return snapshot.read().select(*CUSTOMER_VERSIONS_SCHEMA)
        return self.delivered("customer_versions")

    def snapshot(
        self, name: str = SNAPSHOT, spec: SnapshotSpec = TIMESTAMP_SNAPSHOT_SPEC
    ) -> Snapshot:
        """Return the named customer snapshot, which is empty before its first run."""
        return Snapshot(
            self.warehouse.kept_table(
                name, SNAPSHOTS, to_ddl(CUSTOMER_VERSIONS_SCHEMA)
            ),
            spec,
        )

    def inherited_snapshot(self) -> Snapshot:
        """Return the warehouse snapshot, initialising it from the input history if it is missing."""
        snapshot = self.snapshot()
        if not snapshot.table.exists:
            snapshot.table.replace(self.delivered("customer_versions"))
        return snapshot

    def running_snapshot(self, *, with_repeats: bool = False) -> Snapshot:
        """Like ``inherited_snapshot``, but write the history in the layout used by snapshot runs."""
        snapshot = self.snapshot()
        if not snapshot.table.exists:
            snapshot.adopt(
                self.delivered("customer_versions"), with_repeats=with_repeats
            )
        return snapshot

    def timeline(self, *columns: str) -> Timeline:
        """Return a timeline of the customer version valid each day, with its tier and ``columns``."""
        return Timeline.of(self.versions(), "customer_id", ["risk_tier", *columns])

    def attributed_loans(self, *columns: str) -> DataFrame:
        """Return one row per loan with ``columns``, ``origination_tier`` and ``current_tier``.

        Missing tiers are null.
        """
        loans = self.loans().select(
            *dict.fromkeys(["customer_id", "origination_date", *columns])
        )
        return (
            self.timeline()
            .lookup(loans, "origination_date")
            .select(
                *columns,
                col("version.risk_tier").alias("origination_tier"),
                col("current.risk_tier").alias("current_tier"),
            )
        )
