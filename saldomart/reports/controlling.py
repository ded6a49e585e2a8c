"""Controlling reports by account, project and cost center."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldomart.defaults import REVENUE
from saldomart.functions import calendar, money
from saldomart.operators.joins import lookup
from saldomart.operators.time_series import fill_missing_months
from saldomart.plans.books import open_books
from saldomart.plans.schema import DIM_COST_CENTER, DIM_PROJECT
from saldomart.plans.views import with_labels
from saldomart.storage.scratch import checkpoint


def trial_balance(spark: SparkSession, source: str) -> DataFrame:
    """Return the opening balance, debits, credits and closing balance per account and month."""
    entries = open_books(spark, source).gl_entries().filter("gl_account_no is not null")
    month = calendar.month_start("posting_date").alias("month")
    movements = entries.groupBy("gl_account_no", month).agg(
        money.sum_debits().alias("debit"), money.sum_credits().alias("credit")
    )
    net_change = money.difference("debit", "credit")
    closing_balance = money.as_total(
        F.sum(net_change).over(Window.partitionBy("gl_account_no").orderBy("month"))
    )
    return fill_missing_months(movements, ["gl_account_no"], common_start=False).select(
        "gl_account_no",
        calendar.year_month("month").alias("year_month"),
        money.as_total(closing_balance - net_change).alias("opening_balance"),
        "debit",
        "credit",
        closing_balance.alias("closing_balance"),
    )


def project_profitability(
    spark: SparkSession, source: str, revenue_label: str = REVENUE
) -> DataFrame:
    """Return each project's revenue, costs, margin and count of postings outside its date range."""
    books = open_books(spark, source)
    entries = books.with_members(books.pnl_entries()).filter("project_no is not null")
    is_revenue = F.col("pnl_level_0").eqNullSafe(revenue_label).alias("is_revenue")
    # Pre-aggregate by day so that even the largest project contributes few rows to the join.
    daily_totals = entries.groupBy("project_no", "posting_date", is_revenue).agg(
        F.count("*").alias("entries"), F.sum("amount").alias("amount")
    )
    outside_term_sql = "posting_date < starting_date or posting_date > ending_date"
    revenue = money.result(F.col("is_revenue"))
    return (
        books.dimension(DIM_PROJECT)
        .join(daily_totals, "project_no", "left")
        .groupBy("project_no", "project_name", "status")
        .agg(
            F.zeroifnull(F.sum("entries")).alias("entry_count"),
            revenue.alias("revenue"),
            money.result(~F.col("is_revenue")).alias("costs"),
            money.result().alias("result_amount"),
            money.ratio(money.result(), revenue).alias("margin"),
            F.expr(f"sum(if({outside_term_sql}, entries, 0)) as outside_term"),
        )
    )


def cost_center_monthly_costs(
    spark: SparkSession, source: str, revenue_label: str = REVENUE
) -> DataFrame:
    """Return monthly costs by cost center and cost block, with each center's share of the block."""
    books = open_books(spark, source)
    entries = books.pnl_entries().filter(
        ~F.col("pnl_level_0").eqNullSafe(revenue_label)
    )
    month = calendar.month_start("posting_date").alias("month")
    costs = checkpoint(
        books.with_members(entries)
        .groupBy(month, "pnl_level_0", "cost_center_code")
        .agg(
            F.count("*").alias("entry_count"),
            money.sum_amount("amount").alias("cost_amount"),
        )
    )
    block_keys = ["month", "pnl_level_0"]
    block_totals = costs.groupBy(*block_keys).agg(
        F.sum("cost_amount").alias("block_amount")
    )
    return with_labels(
        lookup(costs, block_totals, block_keys), books, DIM_COST_CENTER
    ).select(
        calendar.year_month("month").alias("year_month"),
        "cost_center_code",
        "cost_center_name",
        "pnl_level_0",
        "entry_count",
        "cost_amount",
        money.ratio("cost_amount", "block_amount").alias("block_share"),
    )
