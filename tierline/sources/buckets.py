"""Parquet datasets bucketed and sorted by a key, so that joins on that key avoid a shuffle.

Spark supports bucketed reads and writes only through the catalog, so each dataset is temporarily
registered as an external table. Dropping the table leaves its files in place.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierline.functions.values import to_sql_literal, quoted
from tierline.sources.schemas import to_ddl


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets, hash-partitioned by ``key``."""

    key: str
    count: int

    @property
    def clause(self) -> str:
        """The bucketing clause for a ``CREATE TABLE`` statement."""
        key = quoted(self.key)
        return f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.count} BUCKETS"

    def write(
        self, df: DataFrame, path: str, as_they_lie: DataFrame | None = None
    ) -> None:
        """Write a new dataset with one task and file per bucket, so ``df`` must have no hot keys.

        Rows in ``as_they_lie`` are written without repartitioning and add files to their buckets.
        """
        output_df = df.repartition(self.count, self.key)
        if as_they_lie is not None:
            output_df = output_df.union(as_they_lie)
        writer = output_df.write.bucketBy(self.count, self.key).sortBy(self.key)
        with _temp_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, format="parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a bucketed dataset as a DataFrame that retains its bucketing metadata."""
        columns_ddl = to_ddl(
            {field.name: field.dataType.simpleString() for field in schema}
        )
        table_ddl = f"({columns_ddl}) USING parquet {self.clause} LOCATION {to_sql_literal(path)}"
        with _temp_table_name(spark) as table_name:
            spark.sql(f"CREATE TABLE {table_name} {table_ddl}")
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
