"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tierline.partitioned import write_partitioned
from tierline.storage import Storage

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_INLINE_ROWS = 1_000

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_scope.get() or _get_checkpoint_dir(spark)}/tierline-{uuid.uuid4().hex}"


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write the DataFrame to a scratch directory and read it back, so it is computed only once.

    The result survives executor loss, has no lineage, and gives Spark accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    if partition_by:
        write_partitioned(df, path, *partition_by)
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Materialize a DataFrame that is usually small, or return ``None`` if it is empty.

    Results of up to ``MAX_INLINE_ROWS`` are inlined in the plan to avoid a write and a second pass.
    """
    head = df.limit(MAX_INLINE_ROWS + 1).toArrow()
    if len(head) > MAX_INLINE_ROWS:
        return materialize(df)
    return df.sparkSession.createDataFrame(head, df.schema) if len(head) else None


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit.

    DataFrames built in the block must be consumed in it. Scratch directories created outside any
    scope are not cleaned up, like Spark's own checkpoints.
    """
    path = new_scratch_path(spark)
    token = _scope.set(path)
    try:
        yield
    finally:
        _scope.reset(token)
        Storage(spark, path).remove(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")
