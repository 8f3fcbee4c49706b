"""A warehouse of tables under one root folder, with one Spark catalog database per layer."""

import threading
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tierline.functions.values import to_sql_literal
from tierline.operators.skew import HotKeys
from tierline.scratch import new_scratch_path
from tierline.sources.buckets import BucketSpec
from tierline.sources.schemas import to_ddl
from tierline.sources.table import Table
from tierline.sources.views import build_committed_query
from tierline.storage import Storage

RAW = "raw"
STAGING = "staging"
SNAPSHOTS = "snapshots"
MARTS = "marts"
AUDIT = "audit"
MODELS = "models"
STREAMS = "streams"
# In a clustered table's files, this column flags rows of hot keys too large for a single task.
OVERSIZED = "_oversized"

_catalog_lock = threading.Lock()


class CatalogTable(Table):
    """A table whose catalog view is refreshed after each commit."""

    announce: Callable[[], None]

    def commit(self, *args, **kwargs) -> None:
        super().commit(*args, **kwargs)
        self.announce()


class Warehouse:
    """Manages tables and views by layer, using ``default_layer`` when none is given.

    ``prefix`` is prepended to database names so that several warehouses can share a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        default_layer: str = "analytics",
        prefix: str = "",
    ):
        self.spark = spark
        self.root = Storage(spark, root).absolute(root)
        self.default_layer = default_layer
        self.prefix = prefix
        self._written: set[str] = set()

    def layer(self, layer: str | None) -> str:
        return self.default_layer if layer is None else layer.strip()

    def path(self, name: str, layer: str | None = None) -> str:
        return f"{self.root}/{self.layer(layer)}/{name}"

    def table(
        self, name: str, layer: str | None = None, schema: str | None = None
    ) -> Table:
        return Table(self.spark, self.path(name, layer), schema, self._written)

    def kept_table(
        self,
        name: str,
        layer: str | None = None,
        schema: str | None = None,
        shown: str = "SELECT * FROM stored",
    ) -> Table:
        """Open an incrementally updated table that SQL can query as ``<layer>.<name>``.

        The catalog entry is a view over the latest commit's files. It is replaced atomically after
        every commit, and on open, in case an earlier run stopped between committing and refreshing
        the view. ``shown`` is the view's query over the ``stored`` CTE.
        """

        def refresh_view() -> None:
            with _catalog_lock:
                latest_table = self.table(name, layer, schema)
                if latest_table.exists or schema:
                    query = f"WITH stored AS ({build_committed_query(latest_table)}) {shown}"
                    self._replace_view(self.catalog_name(name, layer), query)

        table = CatalogTable(self.spark, self.path(name, layer), schema, self._written)
        table.announce = partial(self._keep_name, self.path(name, layer), refresh_view)
        table.announce()
        return table

    def sql(self, query: str) -> DataFrame:
        """Query the stored tables under the names ``<layer>_<table>``, without a metastore."""
        storage = Storage(self.spark, self.root)
        for layer in storage.names_in(self.root):
            for name in storage.names_in(f"{self.root}/{layer}"):
                if (
                    f"{layer}_{name}".lower() in query.lower()
                    and self.table(name, layer).exists
                ):
                    self.table(name, layer).read().createOrReplaceTempView(
                        f"`{layer}_{name}`"
                    )
        return self.spark.sql(query)

    def publish(
        self,
        name: str,
        df: DataFrame,
        layer: str | None = None,
        progress: dict | None = None,
    ) -> DataFrame:
        """Overwrite a table, register it in the catalog, and return the stored rows."""
        table = self.table(name, layer)
        table.replace(df, progress=progress)
        self.register_table(name, table, layer)
        return table.read()

    def publish_clustered(
        self,
        name: str,
        df: DataFrame,
        bucket_spec: BucketSpec,
        hot_keys: HotKeys,
        layer: str | None = None,
    ) -> DataFrame:
        """Like ``publish``, but write sorted buckets so joins on the bucket key avoid a shuffle.

        The table contains every row. Rows of ``hot_keys`` are salted across tasks and written to
        separate files within their bucket. The returned DataFrame flags them as ``_oversized``,
        and filtering on that column skips the non-matching files.
        """
        table = self.table(name, layer)
        folder = table.new_folder()
        flagged_df = df.withColumn(OVERSIZED, hot_keys.is_hot())
        location = table.location(folder)
        salted_df = flagged_df.where(OVERSIZED).repartition(
            bucket_spec.key, hot_keys.salt(df.columns)
        )
        bucket_spec.write(
            flagged_df.where(~col(OVERSIZED)), location, as_they_lie=salted_df
        )
        table.commit([folder], df.schema)
        self.register_files(name, location, df.schema, layer, bucket_spec.clause)
        return bucket_spec.read(self.spark, location, flagged_df.schema)

    def publish_view(
        self, name: str, query: str, layer: str | None = None
    ) -> DataFrame:
        """Create or replace a non-materialized view and return it as a DataFrame."""
        qualified_name = self.catalog_name(name, layer)
        self._replace_view(qualified_name, query)
        return self.spark.table(qualified_name)

    def catalog_name(self, name: str, layer: str | None = None) -> str:
        """Return an object's qualified name, creating the layer's database if needed."""
        database = f"`{self.prefix}{self.layer(layer)}`"
        location = to_sql_literal(f"{self.root}/{self.layer(layer)}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
        return f"{database}.`{name}`"

    def register_table(self, name: str, table: Table, layer: str | None = None) -> str:
        """Register a table whose last write was a full overwrite, and return its qualified name."""
        (folder,) = (*table.head.folders, *table.head.patches)
        return self.register_files(name, table.location(folder), table.schema, layer)

    def register_files(
        self,
        name: str,
        path: str,
        schema: StructType,
        layer: str | None = None,
        layout_clause: str = "",
    ) -> str:
        """Register Parquet files as an external table, and return its qualified name."""
        qualified_name = self.catalog_name(name, layer)
        location = to_sql_literal(Storage(self.spark, path).absolute(path))
        columns_ddl = to_ddl(
            {column.name: column.dataType.simpleString() for column in schema}
        )
        if self.spark.catalog.tableExists(qualified_name):
            # Dropping a non-external table would delete its data files.
            if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} exists and is not an external table"
                )
            existing_columns = self.spark.catalog.listColumns(qualified_name)
            is_unbucketed = not layout_clause and not any(
                column.isBucket for column in existing_columns
            )
            if (
                is_unbucketed
                and to_ddl(
                    {column.name: column.dataType for column in existing_columns}
                )
                == columns_ddl
            ):
                # Switch the location atomically so that readers never find the table missing.
                self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
                return qualified_name
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({columns_ddl}) USING parquet {layout_clause} LOCATION {location}"
        )
        return qualified_name

    def _keep_name(self, path: str, refresh_view: Callable[[], None]) -> None:
        refresh_view()

    def _replace_view(self, qualified_name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {query}")


class ScratchWarehouse(Warehouse):
    """A new, empty warehouse in the cluster's shared folder, for stateless runs.

    Its objects are temporary views, so nothing is left behind in a shared catalog. Their names have
    a random prefix, so the view for a ``kept_table`` is created lazily when its name is requested.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, new_scratch_path(spark), prefix=f"scratch_{uuid.uuid4().hex[:12]}_"
        )
        self._asked_for: set[str] = set()
        self._put_off: dict[str, Callable[[], None]] = {}

    def catalog_name(self, name: str, layer: str | None = None) -> str:
        self._asked_for.add(path := self.path(name, layer))
        if refresh_view := self._put_off.pop(path, None):
            refresh_view()
        return f"`{self.prefix}{self.layer(layer)}_{name}`"

    def register_files(
        self,
        name: str,
        path: str,
        schema: StructType,
        layer: str | None = None,
        layout_clause: str = "",
    ) -> str:
        qualified_name = self.catalog_name(name, layer)
        self.spark.read.schema(schema).parquet(path).createOrReplaceTempView(
            qualified_name
        )
        return qualified_name

    def _keep_name(self, path: str, refresh_view: Callable[[], None]) -> None:
        if path in self._asked_for:
            refresh_view()
        else:
            self._put_off[path] = refresh_view

    def _replace_view(self, qualified_name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {qualified_name} AS {query}")
