"""FIFO matching of customer payments to charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.functions.money import AMOUNT_TYPE
from saldomart.operators.joins import lookup
from saldomart.operators.ordering import with_row_number
from saldomart.plans.books import open_books


def fifo_payment_matching(spark: SparkSession, source: str) -> DataFrame:
    """Match each customer's credits to their charges in FIFO order and compute days to pay."""
    return match_payments_fifo(open_books(spark, source).party_entries("customer"))


def match_payments_fifo(entries: DataFrame) -> DataFrame:
    """Return one row per matched charge and credit, with the amount settled.

    Separate running totals of a customer's charges and credits give each entry an interval. A
    charge and a credit match where their intervals overlap, and every overlap ends at the end of
    one of the two. Sorting all interval ends and counting the preceding ones from the opposite side
    therefore identifies the match: the next entry on that side. No step needs to hold all of a
    customer's entries in memory.
    """
    items = entries.filter("customer_no is not null and amount_lcy != 0").selectExpr(
        "customer_no",
        "amount_lcy > 0 as is_charge",
        "abs(amount_lcy) as size",
        "posting_date",
        "source_entry_no",
    )
    intervals = with_row_number(
        items,
        "turn",
        order_by=["posting_date", "source_entry_no"],
        group_by=["customer_no", "is_charge"],
        running={"reach": "size"},
    )
    endpoints = with_row_number(
        intervals, "place", ["reach", "is_charge"], ["customer_no"]
    )

    item = "struct(source_entry_no, posting_date, reach - size as start)"
    left = endpoints.selectExpr(
        "customer_no",
        "not is_charge as side",
        "place - turn + 1 as turn",
        "reach",
        f"{item} own",
    )
    right = endpoints.selectExpr(
        "customer_no", "is_charge as side", "turn", f"{item} as partner"
    )
    pairs = lookup(left, right, ["customer_no", "side", "turn"], "inner").selectExpr(
        "customer_no",
        "if(side, partner, own) as charge",
        "if(side, own, partner) as credit",
        "reach - greatest(own.start, partner.start) as overlap",
    )
    return pairs.filter("overlap > 0").select(
        F.col("charge.source_entry_no").alias("charge_entry_no"),
        F.col("credit.source_entry_no").alias("credit_entry_no"),
        "customer_no",
        F.col("overlap").cast(AMOUNT_TYPE).alias("matched_amount"),
        F.datediff("credit.posting_date", "charge.posting_date").alias("days_to_pay"),
    )
