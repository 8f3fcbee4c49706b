"""Express a table's commit as plain SQL over Parquet files that any Spark session can run."""

from tierline.functions.values import quoted
from tierline.sources.table import TOMBSTONE_COLUMN, Table


def build_committed_query(table: Table) -> str:
    """Build a query that returns exactly the same rows as ``table.read()``."""
    head = table.head
    columns = ", ".join(map(quoted, table.schema.names))
    if head.folders:
        base_query = f"SELECT {columns} FROM {_parquet_relation(table, '{' + ','.join(head.folders) + '}')}"
    else:
        null_columns = (
            f"NULL::{c.dataType.simpleString()} AS {quoted(c.name)}"
            for c in table.schema
        )
        base_query = f"SELECT {', '.join(null_columns)} WHERE false"
    if not head.patches:
        return base_query

    key = quoted(head.key)
    patches_query = " UNION ALL ".join(
        f"SELECT {columns}, {TOMBSTONE_COLUMN}, {patch_index} AS _patch FROM {_parquet_relation(table, folder)}"
        for patch_index, folder in enumerate(head.patches)
    )
    return f"""
        WITH patches AS ({patches_query})
        SELECT {columns} FROM ({base_query}) ANTI JOIN patches USING ({key})
        UNION ALL
        SELECT {columns}
        FROM (SELECT *, max(_patch) OVER (PARTITION BY {key}) AS _newest FROM patches)
        WHERE _patch = _newest AND NOT {TOMBSTONE_COLUMN}"""


def _parquet_relation(table: Table, pattern: str) -> str:
    return f"parquet.{quoted(table.location(pattern))}"
