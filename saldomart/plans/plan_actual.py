"""Compare actual costs to the budget by month, P&L path and vendor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldomart.functions import calendar, money
from saldomart.plans.books import Books
from saldomart.plans.pnl_paths import LEVELS

# Comparison statuses, based on which of the plan and actual totals are non-zero.
BOTH = "Plan and actual"
ACTUAL_ONLY = "Actual without plan"
PLAN_ONLY = "Plan without actual"
NEITHER = "No values"


def aggregate_monthly_actuals(books: Books) -> DataFrame:
    """Return ``actual_amount`` per ``month``, ``path`` and vendor, for postings with all three."""
    costs_df = books.with_vendor(books.pnl_entries()).dropna(
        subset=["posting_date", "vendor_no"]
    )
    return _group_by_line(costs_df, "posting_date").agg(
        F.sum("amount").alias("actual_amount")
    )


def aggregate_monthly_plan(books: Books) -> DataFrame:
    """Return ``plan_amount`` per ``month``, ``path`` and vendor; path and vendor may be unknown."""
    plan_df = books.plan_costs().filter("plan_date is not null")
    return _group_by_line(plan_df, "plan_date").agg(
        F.sum("plan_amount").alias("plan_amount"), F.max("frequency").alias("frequency")
    )


def compare_plan_to_actuals(books: Books) -> DataFrame:
    """Full outer join actual and plan totals on month, path and vendor; add variance and status.

    Both sides are aggregated on the join key, so the join itself needs no shuffle and has no
    hot keys.
    """
    joined_df = aggregate_monthly_actuals(books).join(
        aggregate_monthly_plan(books), ["month", "path", "vendor_no"], "full"
    )
    total_columns = [
        money.as_total(name).alias(name) for name in ("actual_amount", "plan_amount")
    ]
    has_actual = F.col("actual_amount") != 0
    has_plan = F.col("plan_amount") != 0
    status = (
        F.when(has_actual & has_plan, BOTH)
        .when(has_actual, ACTUAL_ONLY)
        .when(has_plan, PLAN_ONLY)
        .otherwise(NEITHER)
    )
    flattened_df = joined_df.select(
        "month", "path.*", "vendor_no", "frequency", *total_columns
    )
    return with_variance(flattened_df).withColumn("comparison_status", status)


def with_variance(totals_df: DataFrame) -> DataFrame:
    """Add ``actual_amount`` minus ``plan_amount``, as an amount and as a percentage of the plan."""
    variance_df = totals_df.withColumn(
        "variance_amount", money.difference("actual_amount", "plan_amount")
    )
    percent = money.variance_percent(F.col("variance_amount"), F.col("plan_amount"))
    return variance_df.withColumn("variance_percent", percent)


def _group_by_line(df: DataFrame, date_column: str):
    """Group by month, path and vendor. The path is a struct so that joins on it are null-safe."""
    return df.groupBy(
        calendar.month_start(date_column).alias("month"),
        F.struct(*LEVELS).alias("path"),
        "vendor_no",
    )
