"""Command-line interface with one subcommand per corpus job."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tierline.llm import jobs
from tierline.scratch import scratch_scope
from tierline.session import session_builder

JOBS = (
    jobs.language_id,
    jobs.line_dedup,
    jobs.secret_scan,
    jobs.personal_data,
    jobs.near_dedup,
    jobs.embedding_dedup,
    jobs.decontamination,
    jobs.source_mix,
    jobs.sharding,
    jobs.chat_examples,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on a data folder and write the full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tierline.llm", description="Prepare training text."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.description = job.__doc__
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession() or session_builder(args.command).getOrCreate()
    )
    with scratch_scope(spark):
        args.job(spark, args.data).write.parquet(args.output)
