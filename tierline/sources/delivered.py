"""Readers for the lender's source tables, each stored as a ``<name>.parquet`` file or directory."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tierline.functions.time import timestamp_literal
from tierline.scratch import materialize
from tierline.sources.schemas import CUSTOMERS_SCHEMA, SOURCE_SCHEMAS, to_ddl

# Rewriting the extracts costs about as much as scanning them this many times.
LONG_BACKLOG_RUNS = 10


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(to_ddl(SOURCE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a source table as a file stream with its declared schema."""
    # A file stream cannot read a single file path, but it accepts a glob that matches one.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(to_ddl(SOURCE_SCHEMAS[name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def get_run_times(extracts: DataFrame) -> list[datetime]:
    """Return the sorted, distinct extraction timestamps, for jobs that process runs in order."""
    return sorted(
        run_at for (run_at,) in extracts.select("extracted_at").distinct().collect()
    )


def iter_extracts_by_run(
    extracts: DataFrame, run_times: Sequence[datetime]
) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield each run time with its customer extract. ``run_times`` must be in ascending order.

    If files contain rows from multiple runs, each run scans them all. A long backlog is therefore
    first rewritten with one partition per day.
    """
    day = col("extracted_at").cast("date")
    if len(run_times) > LONG_BACKLOG_RUNS:
        pending_df = extracts.where(
            col("extracted_at") >= timestamp_literal(run_times[0])
        )
        extracts = materialize(pending_df.withColumn("day", day), "day")
        day = col("day")
    for run_at in run_times:
        run_filter = (day == lit(run_at.date())) & (
            col("extracted_at") == timestamp_literal(run_at)
        )
        yield run_at, extracts.where(run_filter).select(*CUSTOMERS_SCHEMA)


def get_latest_extract(extracts: DataFrame) -> DataFrame:
    """Return the customer rows from the most recent extract."""
    last_run_at = extracts.agg(F.max("extracted_at")).scalar()
    return extracts.where(col("extracted_at") == last_run_at).select(*CUSTOMERS_SCHEMA)
