"""Run corpus pipeline stages with checkpoints so that an interrupted run can resume."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tierline.sources.delivered import table_path
from tierline.sources.table import Table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_log = logging.getLogger(__name__)


def run_with_checkpoints(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str,
    side_tables: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Run the stages on ``documents`` in ``data_dir``, checkpointing each result in ``work_dir``.

    A result is committed atomically and reused while its input files are unchanged: the upstream
    output and the ``side_tables`` listed under the stage's name. An interrupted run loses at most
    one stage, and a new benchmark reruns only the stage that reads it and those downstream.
    Changes to a stage's code or settings are not detected and require a new ``work_dir``.
    """
    source_path = table_path(data_dir, "documents")
    docs = spark.read.parquet(source_path)
    upstream = _hash_file_metadata(spark, source_path)
    for name, stage in stages:
        side_paths = (
            table_path(data_dir, side) for side in (side_tables or {}).get(name, ())
        )
        input_fingerprint = [
            upstream,
            *(_hash_file_metadata(spark, path) for path in side_paths),
        ]
        table = Table(spark, f"{work_dir}/{name}")
        is_current = table.head.progress.get("origin") == input_fingerprint
        if not is_current:
            result = stage(spark, docs, data_dir)
            folder = table.new_folder()
            result.write.parquet(table.location(folder))
            table.commit(
                [folder], result.schema, progress={"origin": input_fingerprint}
            )
        (upstream,) = table.head.folders
        # Read as plain Parquet so that no column name is treated as reserved.
        docs = spark.read.parquet(table.location(upstream))
        _log.info(
            "%s: %d rows, %s",
            name,
            docs.count(),
            "reused" if is_current else "computed",
        )
    return docs


def _hash_file_metadata(spark: SparkSession, path: str) -> int | None:
    """Hash the paths, sizes and modification times of a table's files without opening them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
