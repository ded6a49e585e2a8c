"""Streaming jobs that process service pages on arrival, without waiting for a complete run."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.functions import money
from saldomart.operators.joins import lookup
from saldomart.operators.rows import first_per_key, union_all
from saldomart.session import run_concurrently
from saldomart.sources.datasets import SERVICES, VENDOR_LEDGER, Dataset
from saldomart.sources.landing import (
    LOAD_ORDER,
    Landing,
    to_staging_rows,
    load_order_columns,
)
from saldomart.sources.pages import extract_service_records, find_unreadable_pages
from saldomart.storage.scratch import materialize
from saldomart.storage.warehouse import Draft, Release, Warehouse
from saldomart.streaming.runner import TriggerConfig, read_page_stream, run_stream
from saldomart.streaming.tables import KeyedTable, LiveTable, TotalsTable

SEEN_PAGES = KeyedTable("landed_pages", ("page_id",), version=("page_id",))
UNREADABLE_PAGES = LiveTable("landed_unreadable_pages")

VENDOR_ENTRIES = KeyedTable(
    "live_vendor_entries", ("entry_no",), tuple(LOAD_ORDER), latest=True
)
OPEN_ITEMS = TotalsTable(
    "live_open_items", ("vendor_no", "due_date"), sums=("open_count", "open_amount")
)

TABLES = (SEEN_PAGES, UNREADABLE_PAGES, VENDOR_ENTRIES, OPEN_ITEMS)


def landed_table(dataset: Dataset) -> LiveTable:
    """Return the append-only table for a service's streamed records."""
    return LiveTable(f"landed_{dataset.source}")


def stream_page_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest deduplicated pages into typed per-service tables and return the stored totals.

    Unreadable pages are quarantined in a separate table.
    """
    services = [dataset.source for dataset in SERVICES]
    stream_df = read_page_stream(spark, source, pace).filter(
        F.col("service").isin(services)
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        pages_df = materialize(batch_df)
        inserted_df = SEEN_PAGES.merge(draft, pages_df.drop("body"))
        new_pages_df = lookup(
            pages_df, inserted_df.select("page_id"), "page_id", "left_semi"
        )

        def ingest(dataset: Dataset) -> None:
            landed_table(dataset).append(
                draft, extract_service_records(new_pages_df, dataset)
            )

        quarantine = partial(
            UNREADABLE_PAGES.append, draft, find_unreadable_pages(new_pages_df)
        )
        run_concurrently(
            spark, [quarantine, *(partial(ingest, dataset) for dataset in SERVICES)]
        )

    release = run_stream(
        Warehouse(spark, target), "page_ingest", stream_df, process_batch, pace
    )
    return _aggregate_landed_totals(release)


def stream_open_items(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    as_of: date = date(2026, 7, 20),
    start_date: date | None = None,
) -> DataFrame:
    """Incrementally update each vendor's open and overdue payables as entry versions arrive.

    State is bootstrapped from the full extract, and the version from the latest run and page takes
    precedence. Totals are stored per due date, so ``as_of`` may change between calls.
    """
    is_vendor_ledger = F.col("service") == VENDOR_LEDGER.source
    stream_df = read_page_stream(spark, source, pace).filter(is_vendor_ledger)
    columns = [
        "entry_no",
        *LOAD_ORDER,
        "vendor_no",
        "due_date",
        "remaining_amount_lcy",
        "open",
    ]

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        version_dfs = [
            to_staging_rows(extract_service_records(batch_df, VENDOR_LEDGER))
        ]
        if VENDOR_ENTRIES.name not in draft.tables:
            extract_df = Landing(spark, source, start_date).staged(VENDOR_LEDGER)
            version_dfs.append(
                first_per_key(extract_df, ["entry_no"], load_order_columns(extract_df))
            )
        changes_df = VENDOR_ENTRIES.merge(
            draft, union_all(version_dfs).select(*columns)
        )
        sign = F.col("sign")
        signed_amounts = {
            "open_count": sign.cast("bigint"),
            "open_amount": money.as_total(F.col("remaining_amount_lcy") * sign),
        }
        OPEN_ITEMS.add(draft, changes_df.filter("open").withColumns(signed_amounts))

    release = run_stream(
        Warehouse(spark, target), "open_items", stream_df, process_batch, pace
    )
    return (
        OPEN_ITEMS.read(release)
        .groupBy("vendor_no")
        .agg(
            F.sum("open_count").alias("open_count"),
            money.sum_amount("open_amount").alias("open_amount"),
            money.sum_amount("open_amount", F.col("due_date") < as_of).alias(
                "overdue_amount"
            ),
        )
    )


def _aggregate_landed_totals(release: Release) -> DataFrame:
    records_df = union_all(
        landed_table(dataset)
        .read(release)
        .selectExpr(
            "run_date",
            f"'{dataset.source}' as service",
            f"string({dataset.key}) as key",
            (
                f"zeroifnull({dataset.measure}) as amount"
                if dataset.measure
                else "null as amount"
            ),
        )
        for dataset in SERVICES
    )
    return records_df.groupBy("run_date", "service").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("key").alias("distinct_keys"),
        F.sum("amount").cast(money.TOTAL_TYPE).alias("amount_total"),
    )
