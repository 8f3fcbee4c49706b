"""Reference SQL that defines each job's expected output and is not optimized for scale.

Each statement is a DuckDB query over the source tables, stored in the ``sql`` folder next to its
job. ``$name`` in a statement is a placeholder for the query in ``name.sql``. The tests run the
statements and compare the results with the jobs' output.
"""

import re
from collections.abc import Callable
from importlib.resources import files

# Contains the statements shared by several packages.
_SHARED_SQL_PACKAGE = "tierline.plans"


def get_job_statement(job: Callable) -> str | None:
    """Return a job's reference SQL; ``None`` for estimates and models, which have no exact result."""
    return load_statement(
        job.__name__, job.__module__.rpartition(".")[0] or _SHARED_SQL_PACKAGE
    )


def load_statement(name: str, package: str = _SHARED_SQL_PACKAGE) -> str | None:
    """Load a statement from ``package`` or the shared package, expanding ``$name`` placeholders."""
    for search_package in (package, _SHARED_SQL_PACKAGE):
        sql_file = files(search_package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\$([a-z_0-9]+)",
                lambda match: f"(\n{load_statement(match[1], package)})",
                sql,
            )
    return None
