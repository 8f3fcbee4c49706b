"""The end-to-end pipeline as a single job."""

from pyspark.sql import DataFrame, SparkSession

from tierline.plans.book import Book
from tierline.plans.marts import REPORT, build_tables
from tierline.plans.quality import record_tests
from tierline.plans.snapshots import apply_pending_extracts
from tierline.sources.warehouse import Warehouse


def misattribution_end_to_end(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """Snapshot every new extract, rebuild the marts, test them, and return the report.

    The job is safe to rerun after an interruption: committed runs are skipped, and marts and test
    results are fully overwritten.
    """
    book = Book(spark, data_dir, warehouse)
    apply_pending_extracts(book.snapshot(), book.extracts)
    marts = build_tables(book)
    record_tests(book.warehouse, marts, strict)
    return marts[REPORT].orderBy("risk_tier")
