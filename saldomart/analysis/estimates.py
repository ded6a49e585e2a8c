"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.functions import calendar
from saldomart.functions.money import AMOUNT_TYPE
from saldomart.plans.books import open_books

# 2^14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# This sketch size keeps the rank error below 0.1%.
_KLL_SIZE = 8192

_DISTINCT_COUNT_COLUMNS = {
    "approx_documents": "document_no",
    "approx_vendors": "vendor_no",
    "approx_projects": "project_no",
}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_activity(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct documents, vendors and projects per ``pnl_level_0``, by month and year.

    Monthly sketches are merged into yearly ones, so the entries are scanned only once.
    """
    books = open_books(spark, source)
    month = calendar.month_start("posting_date").alias("month")
    monthly_sketches = (
        books.with_members(books.pnl_entries())
        .groupBy(month, "pnl_level_0")
        .agg(
            F.count("*").alias("entries"),
            *(
                F.hll_sketch_agg(column, _HLL_REGISTER_BITS).alias(name)
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            ),
        )
    )
    periods = monthly_sketches.withColumn(
        "period", calendar.explode_month_and_year("month")
    )
    return periods.groupBy("period", "pnl_level_0").agg(
        F.sum("entries").alias("entry_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )


def approx_invoice_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of absolute invoice amounts per ledger, year and currency.

    The sketch stores integer cents, so each estimate exactly matches an actual invoice amount.
    """
    entries = open_books(spark, source).subledger_entries()
    invoices = entries.filter("document_type = 'Invoice' and amount_lcy is not null")
    cents = (F.abs("amount_lcy") * 100).cast("bigint")
    sketches = invoices.groupBy("ledger", "posting_year", "currency_code").agg(
        F.count("*").alias("invoice_count"),
        F.kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("sizes"),
    )
    estimates = {
        name: F.kll_sketch_get_quantile_bigint("sizes", F.lit(rank)).cast("decimal(20)")
        / 100
        for name, rank in _QUANTILES.items()
    }
    quantile_cols = {
        name: estimate.cast(AMOUNT_TYPE) for name, estimate in estimates.items()
    }
    return sketches.withColumns(quantile_cols).drop("sizes")
