"""Monetary-unit sampling for audits."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.functions import money
from saldomart.operators.ordering import with_row_number
from saldomart.plans.books import open_books


def audit_sample(
    spark: SparkSession, source: str, interval: Decimal = Decimal("25000.00")
) -> DataFrame:
    """Select entries where the cumulative absolute amount crosses a multiple of ``interval``.

    Sampling is deterministic. Larger amounts are more likely to be selected, and amounts of at
    least ``interval`` are always selected.
    """
    if interval <= 0:
        raise ValueError(f"The interval must be positive, not {interval}.")
    output_cols = ["source_entry_no", "document_no", "gl_account_no", "amount"]
    entries = open_books(spark, source).gl_entries().filter("amount != 0")
    ordered = with_row_number(
        entries.select(*output_cols, F.abs("amount").alias("size")),
        "place",
        order_by=["source_entry_no"],
        running={"running_amount": "size"},
    )
    cumulative = ordered.withColumns(
        {
            "running_amount": money.as_total("running_amount"),
            "step": F.lit(Decimal(str(interval))),
        }
    )
    hits_expr = (
        "running_amount div step - (running_amount - size) div step as hit_count"
    )
    return cumulative.selectExpr(*output_cols, "running_amount", hits_expr).filter(
        "hit_count > 0"
    )
