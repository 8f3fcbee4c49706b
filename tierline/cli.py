"""Command-line interface with one subcommand per job, plus generic table commands."""

import argparse
import inspect
import logging
import sys
import warnings
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tierline.errors import CheckFailed, CheckFailedWarning, CheckWarning
from tierline.jobs import Job, get_all_jobs
from tierline.operators.attribution import AttributionSpec, compare_attributions
from tierline.operators.versioning import SnapshotSpec
from tierline.plans.source_changes import TierMove
from tierline.scratch import scratch_scope
from tierline.session import session_builder
from tierline.sources.snapshot import Snapshot, compact
from tierline.sources.table import Table
from tierline.sources.warehouse import Warehouse

_PREVIEW_ROWS = 50
_OUTPUT_HELP = (
    f"new folder for the result; by default its first {_PREVIEW_ROWS} rows are shown"
)
_ARGUMENT_CONVERTERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    TierMove: TierMove.parse,
}

# A job's keyword-only parameters are exposed as CLI options.
_OPTION_HELP = {
    "attribute": "the customer attribute to total by",
    "baseline_at": "time of the first of the three runs",
    "buckets": "number of buckets",
    "check_columns": "the columns to compare",
    "close_deleted": "close the versions of customers who have left the source",
    "end": "last day of the reported period",
    "error_hours": "age beyond which the status is error",
    "every_hours": "the cadences to compare",
    "every_seconds": "keep running, and look for new files this often",
    "files_per_batch": "most files in one micro-batch",
    "horizon_days": "how far ahead to predict",
    "loaded_at": "the column that holds the load time",
    "moment": "the instant to reconstruct",
    "moves": "each written as tier:new_tier:customers",
    "per_stratum": "loans to draw from each pair of tiers",
    "per_tier": "customers to list for each tier",
    "period": "day, week, month or quarter",
    "quarters": "how far ahead to project",
    "rows": "rows to show",
    "run_at": "time of the snapshot run",
    "score_from": "first origination day to score; earlier loans are learnt from",
    "score_on": "the day on which customers are scored",
    "seed": "seed of the sample",
    "share": "a fraction of all loans",
    "staged": "treat soft-deleted customers as gone",
    "start": "first day of the reported period",
    "submitters": "simultaneous submissions of each run",
    "table": "name of the snapshot table",
    "tracked": "the columns whose change starts a version",
    "warn_hours": "age beyond which the status is warn",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. If a data quality check fails, report the failure and return exit code 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tierline").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession() or session_builder(args.command).getOrCreate()
    )
    with warnings.catch_warnings(record=True) as caught_warnings, scratch_scope(spark):
        warnings.simplefilter("always", CheckWarning)
        try:
            args.run(spark, args)
        except CheckFailed as exc:
            print(f"check failed: {exc}", file=sys.stderr)
            return 1
    for warning in caught_warnings:
        label = "check failed" if warning.category is CheckFailedWarning else "warning"
        print(f"{label}: {warning.message}", file=sys.stderr)
    return int(
        any(warning.category is CheckFailedWarning for warning in caught_warnings)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tierline",
        description="Versioned dimensions and point-in-time attribution.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, job: Job | None = None
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(job or handler).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(run=handler)
        return subparser

    snapshot = add_command("snapshot", _run_snapshot)
    snapshot.add_argument(
        "--source", required=True, help="Parquet files with the whole source"
    )
    snapshot.add_argument("--table", required=True, help="folder of the snapshot table")
    snapshot.add_argument(
        "--run-at", required=True, type=datetime.fromisoformat, help="run time"
    )
    snapshot.add_argument(
        "--key", required=True, help="the column that identifies a row"
    )
    strategy = snapshot.add_mutually_exclusive_group(required=True)
    strategy.add_argument("--updated-at", help="the column that stamps a change")
    strategy.add_argument(
        "--check-columns", nargs="+", default=(), help="the columns to compare"
    )
    snapshot.add_argument(
        "--keep-deleted", action="store_true", help="leave deleted keys open"
    )

    compare = add_command("compare", _run_compare)
    compare.add_argument("--facts", required=True, help="Parquet files with the facts")
    compare.add_argument("--table", required=True, help="folder of the snapshot table")
    compare.add_argument("--key", required=True, help="the column that both have")
    compare.add_argument(
        "--attribute", required=True, help="the snapshot's column to total by"
    )
    compare.add_argument(
        "--fact-date", required=True, help="the column that dates a fact"
    )
    compare.add_argument("--measure", required=True, help="the facts' column to total")
    compare.add_argument("--output", help=_OUTPUT_HELP)

    sql = add_command("sql", _run_sql)
    sql.add_argument("query")
    sql.add_argument("--warehouse", required=True, help="folder of the warehouse")
    sql.add_argument("--output", help=_OUTPUT_HELP)

    compaction = add_command("compact", _run_compact)
    compaction.add_argument(
        "--table", required=True, help="folder of the snapshot table"
    )

    stale = add_command("stale_folders", _list_stale_folders)
    stale.add_argument("--table", required=True, help="folder of the table")

    for name, job in sorted(get_all_jobs().items()):
        _add_job_arguments(add_command(name, partial(_run_job, job), job), job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("--data", required=True, help="folder of the delivered tables")
    parser.add_argument("--warehouse", help="folder that keeps tables between runs")
    parser.add_argument("--output", help=_OUTPUT_HELP)
    for option in _get_job_options(job):
        annotation = option.annotation
        help_text = _OPTION_HELP[option.name]
        value_type = get_args(annotation)[0] if get_args(annotation) else annotation
        if value_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            is_sequence = get_origin(annotation) is Sequence
            kwargs = {
                "type": _ARGUMENT_CONVERTERS.get(value_type, value_type),
                "nargs": "+" if is_sequence else None,
            }
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            default=option.default,
            help=(
                help_text
                if option.default is None
                else f"{help_text} (default: %(default)s)"
            ),
            **kwargs,
        )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job's keyword-only parameters except ``strict``, which the exit code replaces."""
    parameters = inspect.signature(job).parameters.values()
    return [p for p in parameters if p.kind is p.KEYWORD_ONLY and p.name != "strict"]


def _run_job(job: Job, spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse) if args.warehouse else None
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    _write_or_show(job(spark, args.data, warehouse, **options), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_PREVIEW_ROWS, truncate=40)


def _run_snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a full source extract into an SCD Type 2 snapshot table."""
    spec = SnapshotSpec(
        args.key, args.updated_at, tuple(args.check_columns), not args.keep_deleted
    )
    Snapshot(Table(spark, args.table), spec).run(
        spark.read.parquet(args.source), args.run_at
    )


def _run_compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare fact totals by the current and point-in-time values of a snapshot attribute."""
    spec = AttributionSpec(args.key, args.attribute, args.fact_date, args.measure)
    facts = spark.read.parquet(args.facts)
    versions = Table(spark, args.table).read()
    _write_or_show(compare_attributions(facts, versions, spec), args.output)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query against a warehouse. Tables are named <layer>_<table>."""
    _write_or_show(Warehouse(spark, args.warehouse).sql(args.query), args.output)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files in a snapshot table."""
    compact(Table(spark, args.table))


def _list_stale_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a table's unreferenced data folders. Delete them only when no writer is active."""
    for folder in Table(spark, args.table).stale_folders():
        print(folder)
