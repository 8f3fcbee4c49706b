"""Helpers for writing small test datasets and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tierline.session import HOT_KEY_ROWS_CONF, LONG_HISTORY_ROWS_CONF, create_small_df
from tierline.sources.schemas import SOURCE_SCHEMAS
from tierline.sources.table import Table
from tierline.sources.warehouse import Warehouse
from tierline.statements import get_job_statement

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,2)": pa.decimal128(14, 2),
}
# DuckDB type names that differ in Spark; DuckDB sums integers in 128 bits (hugeint).
_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "hugeint": "bigint",
    "timestamp": "timestamp_ntz",
}

# Settings that force small tables through the code paths for large, skewed tables.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_CONF: "25",
    LONG_HISTORY_ROWS_CONF: "6",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

at = datetime.fromisoformat


def create_df(spark, schema, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    columns = StructType.fromDDL(schema).names
    return create_small_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def append_table_file(data_dir, table, rows):
    """Append a Parquet file to a table. Rows are dicts; omitted columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SOURCE_SCHEMAS[table].items()}
    )
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"{file_index:04d}.parquet")


def write_tables(data_dir, **tables):
    """Write all source tables, leaving unspecified ones empty, and return the directory."""
    for table in SOURCE_SCHEMAS:
        append_table_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over a dataset and return the column names and rows."""
    columns, rows = _run_typed_sql(data_dir, sql)
    return [name for name, _ in columns], rows


def _run_typed_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table in SOURCE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        result = connection.execute(sql)
        dtypes = [(name, str(dtype).lower()) for name, dtype, *_ in result.description]
        return [
            (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in dtypes
        ], result.fetchall()


def to_multiset(rows):
    """Count rows for order-independent comparison, rounding floats to nine significant digits."""
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_matches_reference_sql(job, result_df, data_dir):
    """Assert that the result's columns, types and rows match the job's reference SQL."""
    expected_dtypes, expected_rows = _run_typed_sql(data_dir, get_job_statement(job))
    assert result_df.dtypes == expected_dtypes
    assert to_multiset(result_df.collect()) == to_multiset(expected_rows)


def reopen_warehouse(warehouse):
    """Reopen the warehouse without any in-memory state, as a later run would."""
    return Warehouse(warehouse.spark, warehouse.root, prefix=warehouse.prefix)


def read_catalog_table(warehouse, name):
    """Read a catalog table with plain SQL in a new session that has not used the library."""
    return warehouse.spark.newSession().sql(f"SELECT * FROM {warehouse.prefix}{name}")


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@contextmanager
def stopping_before_commit(table_name, number):
    """Inject a failure just before the table's commit ``number`` and assert the block raises."""
    original_commit = Table.commit

    def fail_or_commit(table, *args, **kwargs):
        if table.path.endswith(f"/{table_name}") and table.head.number + 1 == number:
            raise InterruptedError("stopped for the test")
        original_commit(table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "commit", fail_or_commit)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
