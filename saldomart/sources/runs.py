"""Validate and read incremental extraction runs. Only complete runs may replace stored data."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldomart.sources.datasets import SERVICES, Dataset
from saldomart.sources.landing import to_staging_rows
from saldomart.sources.pages import inspect_pages, extract_service_records

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClassifiedRuns:
    """Dates of complete runs and of runs rejected as incomplete, each in ascending order."""

    complete: list[date]
    refused: list[date]


def compute_run_status(pages_df: DataFrame) -> DataFrame:
    """Count requests, pages and records per run and service, and flag complete runs.

    A request is complete if its readable pages are numbered 1 to n and only the last one has no
    next link, so a failed page is tolerated once it has been retried successfully. A run is
    complete if it covers all seven services and all its requests are complete.
    """
    request_keys = ["run_date", "service", "request_id"]
    # Parse and drop the bodies before the shuffle so that only per-page metadata is shuffled.
    page_stats_df = inspect_pages(pages_df).drop("body").distinct()
    request_stats_df = page_stats_df.groupBy(*request_keys).agg(
        F.expr("count_if(readable) as readable_pages"),
        F.expr("count_if(not readable) as unreadable_pages"),
        F.expr("sum(record_count) as record_count"),
        F.expr(
            "count(distinct if(readable and page_no > 0, page_no, null)) as page_numbers"
        ),
        F.expr("max(if(readable, page_no, null)) as highest_page"),
        F.expr("min(if(readable and not continues, page_no, null)) as closing_page"),
    )
    is_complete_sql = """page_numbers = readable_pages
        and highest_page <=> readable_pages
        and closing_page <=> readable_pages"""
    service_stats_df = request_stats_df.groupBy("run_date", "service").agg(
        F.count("*").alias("request_count"),
        F.count_if(~F.expr(is_complete_sql)).alias("broken_requests"),
        *(
            F.sum(name).alias(name)
            for name in ("readable_pages", "unreadable_pages", "record_count")
        ),
    )
    run_window = Window.partitionBy("run_date")
    service_count = F.count_if(
        F.col("service").isin([dataset.source for dataset in SERVICES])
    ).over(run_window)
    incomplete_count = F.sum("broken_requests").over(run_window)
    return service_stats_df.withColumn(
        "run_complete", (service_count == len(SERVICES)) & (incomplete_count == 0)
    )


def classify_runs(pages_df: DataFrame) -> ClassifiedRuns:
    """Classify the runs in ``pages_df`` as complete or rejected. There is at most one run per day."""
    run_statuses = sorted(
        compute_run_status(pages_df)
        .select("run_date", "run_complete")
        .distinct()
        .collect()
    )
    runs = ClassifiedRuns(
        complete=[run_date for run_date, is_complete in run_statuses if is_complete],
        refused=[run_date for run_date, is_complete in run_statuses if not is_complete],
    )
    for run_date in runs.refused:
        log.warning(
            "Refusing the extraction run of %s: it did not land in full.", run_date
        )
    return runs


def filter_pages_by_run_date(
    pages_df: DataFrame, after_date: date, end_date: date | None = None
) -> DataFrame:
    """Return pages with a run date after ``after_date`` and, if given, on or before ``end_date``."""
    if after_date > date.min:
        pages_df = pages_df.filter(F.col("run_date") > after_date)
    return (
        pages_df if end_date is None else pages_df.filter(F.col("run_date") <= end_date)
    )


def extract_run_rows(
    pages_df: DataFrame, dataset: Dataset, run_dates: list[date]
) -> DataFrame:
    """Return a dataset's records from the given runs as staging rows."""
    return to_staging_rows(
        extract_service_records(
            pages_df.filter(F.col("run_date").isin(run_dates)), dataset
        )
    )
