"""Open item and due date reports. Amounts keep the ledger sign, so payables are negative."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldomart.defaults import EXTRACT_DATE
from saldomart.functions import money
from saldomart.operators.ordering import with_row_number
from saldomart.operators.rows import filter_by_values
from saldomart.plans.books import Books, open_books
from saldomart.plans.schema import DIM_VENDOR
from saldomart.plans.views import with_entry_labels, with_labels, with_open_status

REMAINING_AMOUNT_COLUMN = "remaining_amount_lcy"

# Maps each aging report column to its predicate on days overdue.
_AGING_BUCKETS = {
    "not_due": "age <= 0",
    "days_1_30": "age between 1 and 30",
    "days_31_60": "age between 31 and 60",
    "days_61_90": "age between 61 and 90",
    "days_over_90": "age > 90",
    "no_due_date": "age is null",
}


def filter_vendor_entries(
    books: Books, vendor=None, project=None, year=None, status=None
) -> DataFrame:
    """Return the vendor entries that match the filters.

    Each filter accepts a value or a list. Valid ``status`` values are Open, Closed and Unknown.
    """
    entries = with_open_status(books.party_entries("vendor"))
    return filter_by_values(
        entries,
        vendor_no=vendor,
        project_no=project,
        posting_year=year,
        open_status=status,
    )


def open_items_kpis(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE, **filters
) -> DataFrame:
    """Return invoice and payment status counts, and open and overdue amounts, per vendor and year.

    ``filters`` are passed to ``filter_vendor_entries``.
    """
    books = open_books(spark, source)
    is_open = F.col("open")
    grouped = filter_vendor_entries(books, **filters).groupBy(
        "vendor_no", "posting_year"
    )
    kpis = grouped.agg(
        F.expr(
            "count(distinct if(document_type = 'Invoice', document_no, null)) invoice_count"
        ),
        F.count_if(is_open).alias("open_count"),
        F.count_if(~is_open).alias("closed_count"),
        F.count_if(is_open.isNull()).alias("unknown_count"),
        money.sum_amount(REMAINING_AMOUNT_COLUMN, is_open).alias("open_amount"),
        money.sum_amount(
            REMAINING_AMOUNT_COLUMN, is_open & (F.col("due_date") < as_of)
        ).alias("overdue_amount"),
    )
    labeled_kpis = with_labels(kpis, books, DIM_VENDOR)
    return labeled_kpis.select("vendor_no", "vendor_name", *kpis.columns[1:])


def open_items_list(
    spark: SparkSession,
    source: str,
    as_of: date = EXTRACT_DATE,
    vendor=None,
    project=None,
    year=None,
    status="Open",
) -> DataFrame:
    """List each vendor's open documents with their days overdue, numbered in due date order.

    The filters are passed to ``filter_vendor_entries``.
    """
    books = open_books(spark, source)
    detail_columns = [
        "project_no",
        "document_no",
        "document_type",
        "posting_date",
        "due_date",
    ]
    items = filter_vendor_entries(books, vendor, project, year, status)
    numbered_items = with_row_number(
        items.select(
            "source_entry_no", "vendor_no", *detail_columns, REMAINING_AMOUNT_COLUMN
        ),
        "list_position",
        order_by=[F.asc_nulls_last("due_date"), "source_entry_no"],
        group_by=["vendor_no"],
    )
    age = F.datediff(F.lit(as_of), "due_date")
    return with_entry_labels(numbered_items, books, "vendor", DIM_VENDOR).select(
        "source_entry_no",
        "vendor_no",
        "vendor_name",
        "list_position",
        *detail_columns,
        F.when(age < 0, 0).otherwise(age).alias("days_overdue"),
        REMAINING_AMOUNT_COLUMN,
    )


def open_status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate entry counts and amounts by subledger, year and payment status, including Unknown."""
    entries = open_books(spark, source).subledger_entries()
    return (
        with_open_status(entries)
        .groupBy("ledger", "posting_year", "open_status")
        .agg(
            F.count("*").alias("entry_count"),
            money.sum_amount("amount_lcy").alias("amount_total"),
            money.sum_amount(REMAINING_AMOUNT_COLUMN).alias("remaining_total"),
        )
    )


def open_items_aging(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return the open amount per vendor and customer, split into aging buckets by days overdue."""
    items = open_books(spark, source).subledger_entries().filter("open")
    items_with_age = items.withColumn("age", F.datediff(F.lit(as_of), "due_date"))
    return items_with_age.groupBy("ledger", "party_no").agg(
        F.count("*").alias("open_count"),
        *(
            money.sum_amount(REMAINING_AMOUNT_COLUMN, F.expr(predicate)).alias(bucket)
            for bucket, predicate in _AGING_BUCKETS.items()
        ),
        money.sum_amount(REMAINING_AMOUNT_COLUMN).alias("open_amount"),
    )


def cash_flow_by_due_week(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Forecast weekly receipts and payments. Overdue and undated items count as due on ``as_of``."""
    items = open_books(spark, source).subledger_entries().filter("open")
    week_start = F.trunc(F.greatest("due_date", F.lit(as_of)), "week")
    weekly_totals = items.groupBy(week_start.alias("week_start")).agg(
        F.count("*").alias("item_count"),
        money.sum_amount(REMAINING_AMOUNT_COLUMN, F.col("ledger") == "customer").alias(
            "receipts"
        ),
        money.sum_amount(REMAINING_AMOUNT_COLUMN, F.col("ledger") == "vendor").alias(
            "payments"
        ),
        money.sum_amount(REMAINING_AMOUNT_COLUMN).alias("net_flow"),
    )
    # An unpartitioned window is safe: parseable dates end in 2261, which bounds the number of
    # weeks regardless of ledger size.
    running_total = F.sum("net_flow").over(Window.orderBy("week_start"))
    return weekly_totals.withColumn("cumulative_flow", money.as_total(running_total))
