"""Write partitioned Parquet with concurrent file writers to avoid sorting rows first."""

import threading

from pyspark.sql import DataFrame, SparkSession

OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Exceeds a stored table's partition count. Each open file buffers at most one Parquet row group.
MAX_OPEN_FILES = 8

_lock = threading.Lock()
_active_writes: list[str] = []
_changed_sessions: list[SparkSession] = []


def write_partitioned(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write ``df`` to a new Parquet directory, partitioned by ``partition_cols``.

    By default a task buffers all its rows to sort them by the partition columns. Here it keeps one
    file open per partition, and sorts the remaining rows only after reaching ``MAX_OPEN_FILES``.

    Spark reads that limit from the session config. Unless already configured, it is set until the
    last active write finishes, because a write fails if the setting is removed while it runs.
    """
    spark = df.sparkSession
    with _lock:
        if spark.conf.get(OPEN_FILES_CONF, None) is None:
            spark.conf.set(OPEN_FILES_CONF, MAX_OPEN_FILES)
            _changed_sessions.append(spark)
        _active_writes.append(path)
    try:
        df.write.partitionBy(*partition_cols).parquet(path)
    finally:
        with _lock:
            _active_writes.remove(path)
            while _changed_sessions and not _active_writes:
                _changed_sessions.pop().conf.unset(OPEN_FILES_CONF)
