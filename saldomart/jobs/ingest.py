"""Ingest pages and sheets from the landing zone into typed DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.sources.datasets import COST_PLAN, GL_ENTRIES, VENDORS, Dataset
from saldomart.sources.landing import Landing
from saldomart.sources.pages import extract_service_records, find_unreadable_pages
from saldomart.sources.sheets import parse_sheet_records
from saldomart.storage.warehouse import Warehouse


def read_service(
    spark: SparkSession, source: str, dataset: Dataset, target: str | None = None
) -> DataFrame:
    """Read the typed records of one service across all runs.

    Unreadable pages are quarantined in the ``unreadable_<service>_pages`` table in ``target``.
    """
    pages_df = (
        Landing(spark, source)
        .service_pages()
        .filter(F.col("service") == dataset.source)
    )
    Warehouse(spark, target).replace(
        f"unreadable_{dataset.source}_pages", find_unreadable_pages(pages_df)
    )
    return extract_service_records(pages_df, dataset)


def read_gl_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Read general ledger entries from all landed pages, quarantining unreadable pages."""
    return read_service(spark, source, GL_ENTRIES, target)


def read_vendor_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Read vendor master records from all landed pages, quarantining unreadable pages."""
    return read_service(spark, source, VENDORS, target)


def read_plan_sheets(spark: SparkSession, source: str) -> DataFrame:
    """Read all draft budget sheets into one typed plan table, using each sheet's own header."""
    return parse_sheet_records(Landing(spark, source).plan_sheets(), COST_PLAN)
