"""Duplicate detection for vendor invoices and vendor master records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.functions import money
from saldomart.operators.graphs import connected_components
from saldomart.operators.joins import lookup
from saldomart.plans.books import open_books
from saldomart.plans.schema import DIM_VENDOR
from saldomart.storage.scratch import checkpoint

MIN_PHONE_DIGITS = 6


def duplicate_vendor_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Find invoices with the same vendor, amount and external document number as an earlier one.

    Document numbers are compared ignoring case and punctuation. Each duplicate is paired with the
    lowest entry number in its group, giving one row per duplicate regardless of group size.
    """
    match_keys = ["vendor_no", "invoice_key", "amount_lcy"]
    entries = (
        open_books(spark, source)
        .party_entries("vendor")
        .filter("document_type = 'Invoice'")
    )
    invoice_key = F.upper(F.regexp_replace("external_document_no", "[^A-Za-z0-9]", ""))
    invoices = checkpoint(
        entries.withColumn("invoice_key", invoice_key)
        .filter(
            "vendor_no is not null and amount_lcy is not null and invoice_key != ''"
        )
        .select(*match_keys, "source_entry_no", "posting_date", "document_no", "open")
    )
    originals = invoices.groupBy(*match_keys).agg(
        F.min("source_entry_no").alias("original_entry_no"),
        F.min_by("posting_date", "source_entry_no").alias("original_date"),
        F.count("*").alias("copies"),
    )
    matched = lookup(invoices, originals.filter("copies > 1"), match_keys, "inner")
    return matched.filter("source_entry_no != original_entry_no").select(
        "source_entry_no",
        "original_entry_no",
        "vendor_no",
        "invoice_key",
        "document_no",
        "amount_lcy",
        F.datediff("posting_date", "original_date").alias("days_apart"),
        "open",
    )


def duplicate_vendor_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group vendor numbers that belong to the same company and add each group's open balance."""
    books = open_books(spark, source)
    clusters = connected_components(build_vendor_edges(books.dimension(DIM_VENDOR)))
    open_items = books.party_entries("vendor").filter("open")
    balances = open_items.groupBy("vendor_no").agg(
        F.sum("remaining_amount_lcy").alias("owed")
    )
    members = checkpoint(
        lookup(clusters.toDF("vendor_no", "group_vendor_no"), balances, "vendor_no")
    )
    group_totals = members.groupBy("group_vendor_no").agg(
        F.count("*").alias("group_size"),
        money.sum_amount("owed").alias("group_open_amount"),
    )
    return lookup(members.drop("owed"), group_totals, "group_vendor_no")


def build_vendor_edges(vendors: DataFrame) -> DataFrame:
    """Build ``(one, other)`` edges between vendors matching on phone digits, or post code and name.

    Vendors that share a match key are linked to the smallest vendor number with that key. This
    gives the same connected components as pairwise linking, with one edge per vendor and key.
    """
    digits = F.regexp_replace("phone_no", "[^0-9]", "")
    name = F.lower(F.regexp_replace("vendor_name", r"\p{IsWhite_Space}", ""))
    phone = F.when(F.length(digits) >= MIN_PHONE_DIGITS, F.array(digits))
    address = F.when(
        F.col("post_code").isNotNull() & name.isNotNull(), F.array("post_code", name)
    )
    candidates = vendors.select(
        F.col("vendor_no").alias("one"),
        F.explode(F.array(phone, address)).alias("trait"),
    )
    match_keys = checkpoint(candidates.dropna())
    groups = match_keys.groupBy("trait").agg(
        F.min("one").alias("other"), F.count("*").alias("holders")
    )
    return lookup(match_keys, groups.filter("holders > 1"), "trait", "inner").select(
        "one", "other"
    )
