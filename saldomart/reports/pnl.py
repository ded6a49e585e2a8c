"""Profit-and-loss (P&L) reports and KPIs. Revenue is positive and costs are negative.

Only entries whose account has a P&L path are included. ``filters`` are passed to
``filter_pnl_entries``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldomart import defaults
from saldomart.functions import calendar, money
from saldomart.operators.rows import as_list, filter_by_values
from saldomart.operators.time_series import fill_missing_months
from saldomart.plans.books import Books, open_books
from saldomart.plans.pnl_paths import LEVELS


def filter_pnl_entries(
    books: Books, customer=None, vendor=None, project=None, year=None, month=None
) -> DataFrame:
    """Return matching P&L entries with a ``month`` column. Each filter accepts a value or a list."""
    entries = books.pnl_entries().withColumns(
        {
            "month": calendar.month_start("posting_date"),
            "posting_month": F.month("posting_date"),
        }
    )
    entries = filter_by_values(entries, posting_year=year, posting_month=month)
    if year and month and "posting_date_id" in entries.columns:
        # Stored fact tables are sorted by this column, so Parquet pushdown can skip other months.
        periods = [
            100 * year_no + month_no
            for year_no in as_list(year)
            for month_no in as_list(month)
        ]
        in_date_range = F.col("posting_date_id").between(
            100 * min(periods), 100 * max(periods) + 31
        )
        entries = entries.filter(in_date_range)
    if customer is None and vendor is None and project is None:
        return entries
    enriched = books.with_members(entries)
    return filter_by_values(
        enriched, customer_no=customer, vendor_no=vendor, project_no=project
    )


def pnl_by_month(spark: SparkSession, source: str, **filters) -> DataFrame:
    """Return the result per P&L path and month, in long format for charts and exports."""
    entries = filter_pnl_entries(open_books(spark, source), **filters)
    lines = entries.groupBy("month", *LEVELS).agg(*_count_and_result_aggs())
    return lines.select(
        calendar.year_month("month").alias("year_month"), *lines.columns[1:]
    )


def pnl_matrix(spark: SparkSession, source: str, **filters) -> DataFrame:
    """Return one row per year and P&L path, with months pivoted into columns ``m01`` to ``m12``."""
    entries = filter_pnl_entries(open_books(spark, source), **filters)
    month_aggs = [
        money.result(F.col("posting_month") == n).alias(f"m{n:02d}")
        for n in range(1, 13)
    ]
    return entries.groupBy("posting_year", *LEVELS).agg(
        *month_aggs, money.result().alias("year_total")
    )


def pnl_subtotals(spark: SparkSession, source: str, **filters) -> DataFrame:
    """Return monthly subtotals at every ``depth``, from the grand total (0) to single lines (5)."""
    lines = pnl_by_month(spark, source, **filters)
    grouping_sets = [
        ["year_month", *LEVELS[:depth]] for depth in range(len(LEVELS) + 1)
    ]
    subtotals = lines.groupingSets(grouping_sets, "year_month", *LEVELS).agg(
        (len(LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("entry_count").alias("entry_count"),
        money.sum_amount("result_amount").alias("result_amount"),
    )
    return subtotals.select(
        "year_month", "depth", *LEVELS, "entry_count", "result_amount"
    )


def pnl_by_filter(spark: SparkSession, source: str) -> DataFrame:
    """Return the monthly result per P&L block for each customer, vendor and project."""
    books = open_books(spark, source)
    unpivoted = books.with_members(filter_pnl_entries(books)).selectExpr(
        """stack(3, 'customer', customer_no, 'vendor', vendor_no, 'project', project_no)
        as (filter_kind, member_no)""",
        "posting_year",
        "posting_month",
        "pnl_level_0",
        "amount",
    )
    return (
        unpivoted.filter("member_no is not null")
        .groupBy(
            "filter_kind", "member_no", "posting_year", "posting_month", "pnl_level_0"
        )
        .agg(*_count_and_result_aggs())
    )


def pnl_year_over_year(spark: SparkSession, source: str, **filters) -> DataFrame:
    """Return monthly results per P&L group, with year-over-year change and rolling 12-month sum."""
    group_keys = ["pnl_level_0", "pnl_level_1"]
    entries = filter_pnl_entries(open_books(spark, source), **filters)
    results = entries.groupBy(*group_keys, "month").agg(
        money.result().alias("result_amount")
    )
    filled_results = fill_missing_months(results, group_keys, common_start=True)

    group_window = Window.partitionBy(*group_keys).orderBy("month")
    prior_amount = F.lag("result_amount", 12).over(group_window)
    rolling_total = F.sum("result_amount").over(group_window.rowsBetween(-11, 0))
    return filled_results.select(
        *group_keys,
        calendar.year_month("month").alias("year_month"),
        "result_amount",
        prior_amount.alias("prior_year_amount"),
        money.ratio(F.col("result_amount") - prior_amount, F.abs(prior_amount)).alias(
            "change_ratio"
        ),
        money.as_total(rolling_total).alias("rolling_12_months"),
    )


def kpi_ebitda(
    spark: SparkSession,
    source: str,
    revenue_label: str = defaults.REVENUE,
    ebitda_label: str = defaults.EBITDA,
    **filters,
) -> DataFrame:
    """Return monthly and year-to-date revenue, EBITDA and EBITDA margin."""
    entries = filter_pnl_entries(open_books(spark, source), **filters)
    monthly_totals = entries.groupBy("month").agg(
        money.result(F.col("pnl_level_0") == revenue_label).alias("revenue"),
        money.result(F.col("pnl_level_00") == ebitda_label).alias("ebitda"),
    )
    ytd_window = Window.partitionBy(F.year("month")).orderBy("month")
    totals_with_ytd = monthly_totals.withColumns(
        {
            f"{name}_ytd": money.as_total(F.sum(name).over(ytd_window))
            for name in ("revenue", "ebitda")
        }
    )
    return totals_with_ytd.select(
        calendar.year_month("month").alias("year_month"),
        "revenue",
        "ebitda",
        money.ratio("ebitda", "revenue").alias("ebitda_margin"),
        "revenue_ytd",
        "ebitda_ytd",
        money.ratio("ebitda_ytd", "revenue_ytd").alias("ebitda_margin_ytd"),
    )


def kpi_cost_ratios(
    spark: SparkSession,
    source: str,
    revenue_label: str = defaults.REVENUE,
    project_label: str = defaults.PROJECT_COSTS,
    personnel_label: str = defaults.PERSONNEL_COSTS,
    operating_label: str = defaults.OPERATING_COSTS,
    **filters,
) -> DataFrame:
    """Return project, personnel and operating costs as shares of revenue, per month and per year."""
    cost_labels = {
        "project": project_label,
        "personnel": personnel_label,
        "operating": operating_label,
    }
    labels = {"revenue": revenue_label} | {
        f"{cost_type}_costs": label for cost_type, label in cost_labels.items()
    }
    entries = filter_pnl_entries(open_books(spark, source), **filters)
    block_totals = entries.groupBy("month", "pnl_level_0").agg(
        F.sum("amount").alias("amount")
    )
    grouped = block_totals.withColumn(
        "period", calendar.explode_month_and_year("month")
    ).groupBy("period")
    totals = grouped.agg(
        *(
            money.result(F.col("pnl_level_0") == label).alias(name)
            for name, label in labels.items()
        )
    )
    return totals.withColumns(
        {
            f"{cost_type}_ratio": money.ratio(-F.col(f"{cost_type}_costs"), "revenue")
            for cost_type in cost_labels
        }
    )


def _count_and_result_aggs() -> list[Column]:
    return [F.count("*").alias("entry_count"), money.result().alias("result_amount")]
