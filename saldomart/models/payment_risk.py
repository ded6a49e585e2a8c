"""Non-payment risk scores for customer invoices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.operators.joins import lookup
from saldomart.plans.books import open_books
from saldomart.storage.scratch import checkpoint


def predict_unpaid_invoices(
    spark: SparkSession,
    source: str,
    cutoff: date = date(2025, 7, 1),
    prior_invoices: int = 8,
) -> DataFrame:
    """Score invoices posted on or after ``cutoff`` using the customer's earlier invoices.

    The score is the fraction of those earlier invoices that are still open, smoothed toward the
    overall unpaid rate with ``prior_invoices`` as the pseudocount. A short history therefore has
    little effect, and a new or unknown customer gets the overall rate.
    """
    entries = open_books(spark, source).party_entries("customer")
    invoices = checkpoint(
        entries.filter("document_type = 'Invoice' and open is not null").selectExpr(
            "source_entry_no", "customer_no", "posting_date", "open as still_open"
        )
    )
    before_cutoff = F.col("posting_date") < cutoff
    count_exprs = [
        F.count_if("still_open").alias("unpaid"),
        F.count("*").alias("billed"),
    ]
    totals = invoices.filter(before_cutoff).agg(*count_exprs).first()
    prior_rate = (totals.unpaid + 1) / (totals.billed + 2)

    customer_counts = (
        invoices.filter(before_cutoff).dropna().groupBy("customer_no").agg(*count_exprs)
    )
    smoothed_unpaid = F.zeroifnull("unpaid") + prior_invoices * prior_rate
    smoothed_billed = F.zeroifnull("billed") + prior_invoices
    joined = lookup(invoices.filter(~before_cutoff), customer_counts, "customer_no")
    return joined.select(
        *invoices.columns, (smoothed_unpaid / smoothed_billed).alias("risk_score")
    )
