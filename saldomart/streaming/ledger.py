"""Streaming jobs over incoming general ledger entries.

Entries are deduplicated by entry number, keeping the lowest ``row_no`` even if it arrives last. In
that case the superseded version is retracted from all aggregates. Lookup data from the other
landing tables is snapshotted when a stream starts and is not refreshed while it runs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.functions import calendar, money
from saldomart.operators.joins import hot_codes, lookup, salted_lookup
from saldomart.operators.rows import union_all
from saldomart.plans.books import LandedBooks
from saldomart.plans.entries import attribute_entries, document_priority_struct
from saldomart.sources.datasets import GL_ENTRIES, SUBLEDGERS, VENDOR_LEDGER
from saldomart.sources.landing import Landing
from saldomart.storage.scratch import materialize
from saldomart.storage.warehouse import Draft, Warehouse
from saldomart.streaming.runner import TriggerConfig, read_ledger_stream, run_stream
from saldomart.streaming.tables import KeyedTable, TotalsTable, filter_by_batch_ranges

GL_FACT = KeyedTable("live_fact_gl_entries", ("source_entry_no",))

PNL_ENTRIES = KeyedTable("live_pnl_entries", ("entry_no",))
PNL_TOTALS = TotalsTable(
    "live_pnl_by_month",
    ("month", "pnl_level_00", "pnl_level_0"),
    sums=("entry_count", "amount"),
)

_BUDGET_LINE_KEYS = ("vendor_no", "year_month", "pnl_structure_id")
BUDGET_ENTRIES = KeyedTable("live_budget_entries", ("entry_no",))
BUDGET_ACTUALS = TotalsTable("live_budget_actuals", _BUDGET_LINE_KEYS, sums=("amount",))
BUDGET_OVERRUNS = TotalsTable(
    "live_budget_overruns",
    _BUDGET_LINE_KEYS,
    sums=("actual_amount", "plan_amount", "overrun_amount"),
)

DOCUMENT_ENTRIES = KeyedTable("live_document_entries", ("entry_no",))
DOCUMENTS = TotalsTable(
    "live_documents",
    ("document_no",),
    sums=("entry_count", "amount"),
    minima=("vendor_row",),
)

TABLES = (
    GL_FACT,
    PNL_ENTRIES,
    PNL_TOTALS,
    BUDGET_ENTRIES,
    BUDGET_ACTUALS,
    BUDGET_OVERRUNS,
    DOCUMENT_ENTRIES,
    DOCUMENTS,
)


def stream_gl_fact_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    start_date: date | None = None,
) -> DataFrame:
    """Maintain a cleaned, deduplicated general ledger fact table with all codes resolved."""
    books = LandedBooks(Landing(spark, source, start_date))
    bridge_df = materialize(books.document_bridge(*SUBLEDGERS).orderBy("document_no"))
    entries_df = read_ledger_stream(books.landing, GL_ENTRIES, pace)
    stream_df = lookup(entries_df, books.account_path_ids(), "gl_account_no").select(
        F.col("entry_no").alias("source_entry_no"),
        calendar.date_id("posting_date").alias("posting_date_id"),
        *"pnl_structure_id gl_account_no document_no amount row_no".split(),
        *"job_no global_dimension_1_code global_dimension_2_code".split(),
    )
    fact_columns = (
        """source_entry_no posting_date_id pnl_structure_id gl_account_no vendor_no
        customer_no project_no cost_center_code document_no amount row_no""".split()
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        attributed_df = attribute_entries(
            batch_df,
            filter_by_batch_ranges(bridge_df, batch_df, "document_no"),
            _hot_documents(batch_df),
        )
        GL_FACT.merge(draft, attributed_df.select(*fact_columns))

    release = run_stream(
        Warehouse(spark, target), "gl_fact_load", stream_df, process_batch, pace
    )
    return GL_FACT.read(release).drop("row_no")


def stream_pnl_by_month(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    start_date: date | None = None,
) -> DataFrame:
    """Maintain monthly totals per P&L section. Backdated entries update their posting month."""
    landing = Landing(spark, source, start_date)
    account_paths_df = materialize(LandedBooks(landing).account_paths())
    pnl_accounts_df = account_paths_df.selectExpr(
        "gl_account_no", "pnl_level_00", "pnl_level_0", "true as in_pnl"
    )
    entries_df = lookup(
        read_ledger_stream(landing, GL_ENTRIES, pace), pnl_accounts_df, "gl_account_no"
    )
    with_month_df = entries_df.withColumn("month", calendar.month_start("posting_date"))
    stream_df = with_month_df.select(
        "entry_no", "row_no", *PNL_TOTALS.keys, "in_pnl", "amount"
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        changes_df = PNL_ENTRIES.merge(draft, batch_df)
        PNL_TOTALS.add(draft, changes_df.filter("in_pnl").withColumns(_signed_deltas()))

    release = run_stream(
        Warehouse(spark, target), "pnl_by_month", stream_df, process_batch, pace
    )
    return PNL_TOTALS.read(release).select(
        calendar.year_month("month").alias("year_month"),
        "pnl_level_00",
        "pnl_level_0",
        "entry_count",
        (-F.col("amount")).alias("result_amount"),
    )


def stream_budget_overruns(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    start_date: date | None = None,
) -> DataFrame:
    """Maintain a table of monthly vendor budget overruns. A later credit can clear an overrun."""
    books = LandedBooks(Landing(spark, source, start_date))
    plan_costs_df = books.with_path_id(books.plan_costs())
    budgets_df = materialize(
        plan_costs_df.withColumn("year_month", calendar.year_month("plan_date"))
        .groupBy(*_BUDGET_LINE_KEYS)
        .agg(money.sum_amount("plan_amount").alias("plan_amount"))
        .filter("plan_amount > 0")
        .orderBy(*_BUDGET_LINE_KEYS)
    )
    vendors_df = materialize(books.document_vendors().orderBy("document_no"))
    entries_df = read_ledger_stream(books.landing, GL_ENTRIES, pace)
    stream_df = lookup(entries_df, books.account_path_ids(), "gl_account_no").select(
        *"entry_no row_no document_no pnl_structure_id amount".split(),
        calendar.year_month("posting_date").alias("year_month"),
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        pruned_vendors_df = filter_by_batch_ranges(vendors_df, batch_df, "document_no")
        costs_df = salted_lookup(
            batch_df,
            pruned_vendors_df,
            "document_no",
            "row_no",
            _hot_documents(batch_df),
        )
        changes_df = BUDGET_ENTRIES.merge(
            draft, costs_df.drop("document_no")
        ).withColumns(_signed_deltas())
        changed_lines_df = BUDGET_ACTUALS.add(
            draft, changes_df.dropna(subset=_BUDGET_LINE_KEYS)
        )
        _refresh_alerts(
            draft,
            changed_lines_df,
            filter_by_batch_ranges(budgets_df, changed_lines_df, "vendor_no"),
        )

    release = run_stream(
        Warehouse(spark, target), "budget_overruns", stream_df, process_batch, pace
    )
    output_columns = [
        "year_month",
        "pnl_structure_id",
        "vendor_no",
        *BUDGET_OVERRUNS.sums,
    ]
    return BUDGET_OVERRUNS.read(release).select(*output_columns)


def stream_document_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    start_date: date | None = None,
) -> DataFrame:
    """Match vendor documents to their general ledger entries, streaming both ledgers.

    Both streams aggregate into one row per document, so either side may arrive arbitrarily late.
    """
    landing = Landing(spark, source, start_date)
    account_paths_df = materialize(LandedBooks(landing).account_paths())
    pnl_accounts_df = account_paths_df.selectExpr("gl_account_no", "true as in_pnl")
    gl_entries_df = lookup(
        read_ledger_stream(landing, GL_ENTRIES, pace), pnl_accounts_df, "gl_account_no"
    )
    vendor_entries_df = read_ledger_stream(landing, VENDOR_LEDGER, pace)
    vendor_priority = document_priority_struct(vendor_entries_df, "vendor").alias(
        "vendor_row"
    )
    stream_df = union_all(
        [
            gl_entries_df.selectExpr(
                "entry_no", "row_no", "document_no", "if(in_pnl, amount, null) amount"
            ),
            vendor_entries_df.select("document_no", vendor_priority),
        ]
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        changes_df = DOCUMENT_ENTRIES.merge(draft, batch_df.drop("vendor_row"))
        vendor_candidates_df = batch_df.filter("vendor_row is not null").select(
            "document_no", "vendor_row"
        )
        updates_df = union_all(
            [changes_df.withColumns(_signed_deltas()), vendor_candidates_df]
        )
        DOCUMENTS.add(draft, updates_df.filter("document_no is not null"))

    release = run_stream(
        Warehouse(spark, target), "document_match", stream_df, process_batch, pace
    )
    return (
        DOCUMENTS.read(release)
        .filter("vendor_row is not null")
        .selectExpr(
            "document_no",
            "vendor_row.vendor_no",
            "entry_count as gl_entry_count",
            "amount as cost_amount",
            "entry_count > 0 as is_matched",
        )
    )


def _hot_documents(batch_df: DataFrame) -> dict[str, int]:
    return hot_codes(batch_df.select("document_no"))["document_no"]


def _refresh_alerts(
    draft: Draft, changed_lines_df: DataFrame, budgets_df: DataFrame
) -> None:
    """Retract the stored alerts for changed budget lines and add alerts for those now over budget."""
    actuals_vs_budget_df = BUDGET_ACTUALS.read_for(draft, changed_lines_df).join(
        budgets_df, list(_BUDGET_LINE_KEYS)
    )
    alerts_df = actuals_vs_budget_df.filter("amount > plan_amount").select(
        *_BUDGET_LINE_KEYS,
        F.col("amount").alias("actual_amount"),
        "plan_amount",
        money.difference("amount", "plan_amount").alias("overrun_amount"),
    )
    if BUDGET_OVERRUNS.has_rows(draft):
        negated_amounts = {name: -F.col(name) for name in BUDGET_OVERRUNS.sums}
        alerts_df = alerts_df.unionByName(
            BUDGET_OVERRUNS.read_for(draft, changed_lines_df).withColumns(
                negated_amounts
            )
        )
    BUDGET_OVERRUNS.add(draft, alerts_df)


def _signed_deltas() -> dict[str, Column]:
    """Return expressions for a changed entry's signed count and amount deltas."""
    sign = F.col("sign")
    return {
        "entry_count": sign.cast("bigint"),
        "amount": money.as_total(F.col("amount") * sign),
    }
