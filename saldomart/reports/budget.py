"""Plan-versus-actual, year-end outlook and draft budget reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.defaults import EXTRACT_DATE
from saldomart.functions import calendar, money
from saldomart.operators.rows import as_list, filter_by_values, union_all
from saldomart.plans import plan_actual
from saldomart.plans.books import Books, open_books
from saldomart.plans.pnl_paths import LEVELS, PLAN_LINE_LEVELS
from saldomart.plans.schema import DIM_VENDOR
from saldomart.plans.views import with_labels
from saldomart.sources.datasets import COST_PLAN
from saldomart.sources.landing import Landing
from saldomart.sources.sheets import parse_sheet_records
from saldomart.storage.scratch import checkpoint

_STATUS_COUNTS = {
    "both_lines": plan_actual.BOTH,
    "actual_only_lines": plan_actual.ACTUAL_ONLY,
    "plan_only_lines": plan_actual.PLAN_ONLY,
    "empty_lines": plan_actual.NEITHER,
}


def filter_budget_lines(
    books: Books, year=None, month=None, vendor=None, pnl_line=None
) -> DataFrame:
    """Return the plan-versus-actual lines that match the filters.

    Each filter accepts a value or a list. ``pnl_line`` matches a label at any level of the P&L path.
    """
    period_columns = calendar.calendar_attributes(
        "month", "year", "month", prefix="analysis_"
    )
    lines = plan_actual.compare_plan_to_actuals(books).withColumns(period_columns)
    if pnl_line is not None:
        lines = lines.filter(
            F.arrays_overlap(F.array(*LEVELS), F.lit(as_list(pnl_line)))
        )
    return filter_by_values(
        lines, analysis_year=year, analysis_month=month, vendor_no=vendor
    )


def plan_actual_page(spark: SparkSession, source: str, **filters) -> DataFrame:
    """Return the yearly variance per vendor and cost type, with line counts by comparison status.

    ``filters`` are passed to ``filter_budget_lines``. The variance percentage is computed from the
    yearly totals.
    """
    books = open_books(spark, source)
    status = F.col("comparison_status")
    grouped = filter_budget_lines(books, **filters).groupBy(
        "analysis_year", "vendor_no", "pnl_level_1"
    )
    totals = grouped.agg(
        money.sum_amount("actual_amount").alias("actual_amount"),
        money.sum_amount("plan_amount").alias("plan_amount"),
        *(
            F.count_if(status == label).alias(name)
            for name, label in _STATUS_COUNTS.items()
        ),
    )
    return plan_actual.with_variance(with_labels(totals, books, DIM_VENDOR)).select(
        "analysis_year",
        "vendor_no",
        "vendor_name",
        "pnl_level_1",
        "actual_amount",
        "plan_amount",
        "variance_amount",
        "variance_percent",
        *_STATUS_COUNTS,
    )


def plan_actual_status_counts(spark: SparkSession, source: str, **filters) -> DataFrame:
    """Aggregate line counts and amounts by month and comparison status.

    Shows unbudgeted spend and unused budget. ``filters`` are passed to ``filter_budget_lines``.
    """
    lines = filter_budget_lines(open_books(spark, source), **filters)
    return lines.groupBy("analysis_year", "analysis_month", "comparison_status").agg(
        F.count("*").alias("line_count"),
        money.sum_amount("actual_amount").alias("actual_amount"),
        money.sum_amount("plan_amount").alias("plan_amount"),
    )


def plan_actual_outlook(
    spark: SparkSession,
    source: str,
    year: int = EXTRACT_DATE.year,
    closed_months: int = EXTRACT_DATE.month,
) -> DataFrame:
    """Forecast yearly costs per vendor and cost type as closed-month actuals plus remaining budget.

    ``first_overrun_month`` is the first closed month that ends with year-to-date actuals above the
    year-to-date plan.
    """
    if not 0 <= closed_months <= 12:
        raise ValueError(f"A year has 0 to 12 closed months, not {closed_months}.")
    month = F.col("analysis_month")
    is_closed = month <= closed_months
    overrun_months = [
        F.when(money.sum_amount("variance_amount", month <= end_month) > 0, end_month)
        for end_month in range(1, closed_months + 1)
    ]
    lines = filter_budget_lines(open_books(spark, source), year=year)
    totals = lines.groupBy("vendor_no", "pnl_level_1").agg(
        money.sum_amount("actual_amount", is_closed).alias("actual_ytd"),
        money.sum_amount("plan_amount", is_closed).alias("plan_ytd"),
        money.sum_amount("plan_amount").alias("plan_year"),
        F.coalesce(*overrun_months, F.lit(None))
        .cast("int")
        .alias("first_overrun_month"),
    )
    variance = money.difference("actual_ytd", "plan_ytd")
    return totals.select(
        "vendor_no",
        "pnl_level_1",
        "actual_ytd",
        "plan_ytd",
        "plan_year",
        money.as_total(F.col("plan_year") + variance).alias("outlook"),
        variance.alias("outlook_variance"),
        "first_overrun_month",
    )


def draft_budget_changes(
    spark: SparkSession, source: str, year: int = EXTRACT_DATE.year + 1
) -> DataFrame:
    """Compare the draft budget for ``year`` with the prior year's plan, per vendor and cost type.

    The draft amount and its change are null if no sheet provides an amount. Amounts from multiple
    sheets are summed; ``overlapping_months`` counts the (line, month) pairs that appear in more than
    one sheet, which may indicate a duplicate submission. ``source`` is a landing folder, so drafts
    can be reviewed before ``load_budget_sheets`` loads them into a warehouse.
    """
    landing = Landing(spark, source)
    drafts = checkpoint(
        parse_sheet_records(landing.plan_sheets(), COST_PLAN)
        .filter((F.col("plan_year") == year) & F.isnotnull("plan_amount"))
        .groupBy("vendor_no", *PLAN_LINE_LEVELS, "plan_month", "file_id")
        .agg(F.sum("plan_amount").alias("draft_amount"))
    )
    sheet_counts = drafts.groupBy("vendor_no", *PLAN_LINE_LEVELS, "plan_month").agg(
        F.count("*").alias("sheets")
    )
    prior_plan = landing.staged(COST_PLAN).filter(F.col("plan_year") == year - 1)
    totals = (
        union_all([drafts, sheet_counts, prior_plan])
        .groupBy("vendor_no", "pnl_level_1")
        .agg(
            money.sum_amount("plan_amount").alias("plan_amount"),
            F.sum("draft_amount").cast(money.TOTAL_TYPE).alias("draft_amount"),
            F.count_distinct("file_id").alias("sheet_count"),
            F.count_if(F.col("sheets") > 1).alias("overlapping_months"),
        )
    )
    change = money.difference("draft_amount", "plan_amount")
    status = (
        F.when(F.col("sheet_count") == 0, "No draft")
        .when(F.col("overlapping_months") > 0, "Overlapping drafts")
        .otherwise("Drafted")
    )
    return totals.select(
        *"vendor_no pnl_level_1 plan_amount draft_amount".split(),
        change.alias("change_amount"),
        money.variance_percent(change, F.col("plan_amount")).alias("change_percent"),
        status.alias("draft_status"),
        "sheet_count",
        "overlapping_months",
    )
