"""Audits of ambiguous or missing mappings for accounts, documents, codes and plan lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.functions import calendar, money
from saldomart.operators.joins import lookup
from saldomart.operators.rows import union_all
from saldomart.plans import dimensions, pnl_paths
from saldomart.plans.books import open_books
from saldomart.plans.entries import CODE_SOURCES, document_priority_struct
from saldomart.plans.pnl_paths import HAS_PATH, LEVELS, PLAN_LINE_LEVELS
from saldomart.sources.datasets import COST_PLAN, PNL_LAYOUT, SUBLEDGERS


def unmapped_gl_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Find accounts with postings but no P&L line, and the amounts excluded as a result."""
    books = open_books(spark, source)
    unmapped = books.with_path(books.gl_entries()).filter(f"not {HAS_PATH}")
    postings = unmapped.groupBy("gl_account_no").agg(
        F.count("*").alias("entry_count"),
        money.sum_amount("amount").alias("amount_total"),
        F.max("posting_date").alias("last_posted"),
    )
    return lookup(
        postings, dimensions.build_accounts(books.staged), "gl_account_no"
    ).selectExpr(
        "gl_account_no",
        "gl_account_name",
        """case when gl_account_no is null then 'no_account'
        when in_layout then 'no_levels' else 'not_in_layout' end as reason""",
        *postings.columns[1:],
    )


def ambiguous_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Find accounts mapped to multiple layout paths, and the path selected for their postings."""
    books = open_books(spark, source)
    by_account = books.staged(PNL_LAYOUT).filter(HAS_PATH).groupBy("gl_account_no")
    path_counts = by_account.agg(
        F.count_distinct(F.struct(*LEVELS)).alias("path_count")
    )
    ambiguous = books.account_paths().join(
        path_counts.filter("path_count > 1"), "gl_account_no"
    )
    postings = (
        books.gl_entries()
        .groupBy("gl_account_no")
        .agg(
            F.count("*").alias("entry_count"),
            money.sum_amount("amount").alias("amount_total"),
        )
    )
    return ambiguous.join(postings, "gl_account_no", "left").fillna(0)


def ambiguous_documents(spark: SparkSession, source: str) -> DataFrame:
    """Find documents with multiple vendors or customers, and the party assigned to all lines."""
    books = open_books(spark, source)

    def find_multi_party_documents(party: str) -> DataFrame:
        entries = books.staged(SUBLEDGERS[party]).filter("document_no is not null")
        documents = entries.groupBy(F.lit(party).alias("ledger"), "document_no").agg(
            F.count_distinct(f"{party}_no").alias("party_count"),
            F.min(document_priority_struct(entries, party))[f"{party}_no"].alias(
                "chosen_party_no"
            ),
        )
        return documents.filter("party_count > 1")

    gl_totals = (
        books.with_path(books.gl_entries())
        .groupBy("document_no")
        .agg(
            F.count("*").alias("gl_entry_count"),
            money.sum_amount("amount", F.expr(HAS_PATH)).alias("pnl_amount"),
        )
    )
    ambiguous = union_all(map(find_multi_party_documents, SUBLEDGERS))
    return lookup(ambiguous, gl_totals, "document_no").fillna(
        0, ["gl_entry_count", "pnl_amount"]
    )


def gl_attribution_sources(spark: SparkSession, source: str) -> DataFrame:
    """Summarize monthly P&L by project and cost center attribution: direct, by document or none."""
    books = open_books(spark, source, use_mart=False)
    entries = books.with_members(books.pnl_entries())
    monthly_totals = entries.groupBy(
        calendar.month_start("posting_date").alias("month"),
        _origin_of("project_no").alias("project"),
        _origin_of("cost_center_code").alias("cost_center"),
    ).agg(F.count("*").alias("entries"), F.sum("amount").alias("amount"))
    origins = monthly_totals.unpivot(
        ["month", "entries", "amount"],
        ["project", "cost_center"],
        "member_kind",
        "origin",
    )
    year_month = calendar.year_month("month").alias("year_month")
    return origins.groupBy(year_month, "member_kind", "origin").agg(
        F.sum("entries").alias("entry_count"),
        money.sum_amount("amount").alias("amount_total"),
    )


def plan_path_matches(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of matching layout paths and the selected path for each budget line."""
    books = open_books(spark, source, use_mart=False)
    layout = books.staged(PNL_LAYOUT)
    plan_lines = (
        books.staged(COST_PLAN)
        .groupBy(*PLAN_LINE_LEVELS)
        .agg(
            F.count("*").alias("plan_rows"),
            money.sum_amount("plan_amount").alias("plan_total"),
        )
    )
    path_counts = pnl_paths.get_layout_paths(layout).groupBy(*PLAN_LINE_LEVELS).count()
    resolved = books.with_path_id(pnl_paths.complete_plan_paths(plan_lines, layout))
    return lookup(resolved, path_counts, PLAN_LINE_LEVELS).select(
        *PLAN_LINE_LEVELS,
        F.zeroifnull("count").alias("layout_paths"),
        "pnl_structure_id",
        "pnl_level_00",
        "pnl_level_0",
        "plan_rows",
        "plan_total",
    )


def _origin_of(code_col: str) -> Column:
    sources = CODE_SOURCES[code_col].items()
    origin_exprs = (
        F.when(F.col(column).isNotNull(), origin) for origin, column in sources
    )
    return F.coalesce(*origin_exprs, F.lit("none"))
