"""Turn raw documents into training shards in five stages, each materialized as Parquet.

Each stage takes the Spark session, the previous stage's output and the data directory. All
stages preserve the input columns; the last also adds ``shard`` and ``slot``.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierline.llm import jobs
from tierline.llm.decontamination import drop_contaminated
from tierline.llm.language import fit_language_model, filter_by_language
from tierline.llm.mixing import assign_round_robin_weights, mix_sources
from tierline.llm.near_duplicates import drop_near_duplicates
from tierline.llm.sharding import assign_shards, write_shards
from tierline.llm.stages import run_with_checkpoints
from tierline.scratch import materialize, new_scratch_path, scratch_scope
from tierline.session import session_builder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or a low-confidence language prediction."""
    return filter_by_language(docs, fit_language_model(docs.where(~jobs.is_held_out())))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (five-word shingles, 80% similarity)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, jobs.SOURCE_WEIGHTS), jobs.TRAINING_MIX
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and a slot to each row of the training mix."""
    return assign_shards(docs, jobs.SHARD_DIMENSIONS, shards=jobs.NUM_SHARDS)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("sharding", shard),
]
# Input tables that a stage reads in addition to the documents.
SIDE_TABLES = {"decontamination": ["benchmark"]}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages from the command line and write the shards."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training shards."
    )
    parser.add_argument(
        "--data", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    parser.add_argument(
        "--work", help="folder that keeps each stage's result for later runs"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tierline").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or session_builder("corpus_pipeline").getOrCreate()
    )
    with scratch_scope(spark):
        work_dir = args.work or new_scratch_path(spark)
        write_shards(
            run_with_checkpoints(spark, STAGES, args.data, work_dir, SIDE_TABLES),
            args.output,
        )


if __name__ == "__main__":
    main()
