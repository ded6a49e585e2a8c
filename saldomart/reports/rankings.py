"""Yearly vendor and customer rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.functions import money
from saldomart.operators.joins import lookup
from saldomart.operators.ordering import top_n_per_group, with_row_number
from saldomart.plans.books import open_books
from saldomart.plans.schema import DIM_CUSTOMER, DIM_VENDOR
from saldomart.plans.views import with_labels
from saldomart.storage.scratch import checkpoint


def vendor_spend_abc(
    spark: SparkSession, source: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all vendors with positive spend per year and assign each an ABC class.

    A vendor is class A if higher-ranked vendors account for less than ``a_percent`` of the year's
    spend, class B if they account for less than ``b_percent``, and class C otherwise.
    """
    books = open_books(spark, source)
    costs = books.with_vendor(books.pnl_entries()).filter("vendor_no is not null")
    spend = costs.groupBy("posting_year", "vendor_no").agg(
        money.sum_amount("amount").alias("spend")
    )
    ranked = with_row_number(
        spend.filter("spend > 0"),
        "spend_rank",
        order_by=[F.desc("spend"), "vendor_no"],
        group_by=["posting_year"],
        running={"spend_so_far": "spend"},
    )
    yearly_totals = ranked.groupBy("posting_year").agg(
        money.sum_amount("spend").alias("year_spend")
    )
    vendors = books.dimension(DIM_VENDOR).select("vendor_no", "vendor_name", "blocked")

    preceding_spend_x100 = money.difference("spend_so_far", "spend") * 100
    year_spend = F.col("year_spend")
    abc_class = F.when(preceding_spend_x100 < year_spend * a_percent, "A").when(
        preceding_spend_x100 < year_spend * b_percent, "B"
    )
    return lookup(
        lookup(ranked, yearly_totals, "posting_year"), vendors, "vendor_no"
    ).select(
        "posting_year",
        "vendor_no",
        "vendor_name",
        "blocked",
        "spend",
        "spend_rank",
        money.ratio("spend_so_far", year_spend).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def top_customers_by_year(spark: SparkSession, source: str, top: int = 20) -> DataFrame:
    """Return each year's top customers by net sales, with their sales share and prior-year sales."""
    books = open_books(spark, source)
    key_columns = ["posting_year", "customer_no"]
    entries = books.party_entries("customer").filter("customer_no is not null")
    sales = checkpoint(
        entries.groupBy(*key_columns).agg(
            money.sum_amount("sales_lcy").alias("net_sales")
        )
    )

    sort_order = [F.desc("net_sales"), "customer_no"]
    top_customers = top_n_per_group(
        sales, "sales_rank", top, sort_order, ["posting_year"]
    )
    yearly_totals = sales.groupBy("posting_year").agg(
        F.sum("net_sales").alias("year_sales")
    )
    prior_year_sales = sales.selectExpr(
        "posting_year + 1 as posting_year",
        "customer_no",
        "net_sales as prior_year_sales",
    )
    enriched = lookup(
        lookup(top_customers, yearly_totals, "posting_year"),
        prior_year_sales,
        key_columns,
    )
    return with_labels(enriched, books, DIM_CUSTOMER).select(
        "posting_year",
        "sales_rank",
        "customer_no",
        "customer_name",
        "net_sales",
        money.ratio("net_sales", "year_sales").alias("sales_share"),
        "prior_year_sales",
    )
