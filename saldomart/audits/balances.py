"""Reconciliations within the general ledger, against subledgers and across warehouse layers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.functions import calendar, money
from saldomart.jobs.load import stored_mart
from saldomart.operators.repeats import (
    build_duplicate_bitmap,
    split_duplicate_candidates,
)
from saldomart.operators.rows import create_literal_df, union_all
from saldomart.plans import views
from saldomart.plans.books import open_release_books, open_books
from saldomart.session import run_concurrently
from saldomart.sources.datasets import (
    COST_PLAN,
    CUSTOMER_LEDGER,
    GL_ENTRIES,
    LEDGERS,
    VENDOR_LEDGER,
    Dataset,
)
from saldomart.sources.landing import load_order_columns

# General ledger control accounts for each subledger.
PAYABLES_ACCOUNTS = ("21000", "21100")
RECEIVABLES_ACCOUNTS = ("12000", "12100")


def check_gl_balance(spark: SparkSession, source: str) -> DataFrame:
    """Check that debits equal credits for each month and overall (period ``all``)."""
    entries = open_books(spark, source).gl_entries()
    monthly_totals = entries.groupBy(
        calendar.month_start("posting_date").alias("month")
    ).agg(
        F.count("*").alias("entry_count"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        money.sum_debits().alias("debit"),
        money.sum_credits().alias("credit"),
    )
    exploded = monthly_totals.withColumn(
        "period", F.explode(F.array(calendar.year_month("month"), F.lit("all")))
    )
    default_total_row = create_literal_df(spark, ["period"], [("all",)])
    period_totals = (
        union_all([exploded, default_total_row])
        .groupBy("period")
        .agg(
            *(
                F.zeroifnull(F.sum(column)).alias(column)
                for column in ("entry_count", "null_amounts")
            ),
            *(money.sum_amount(side).alias(side) for side in ("debit", "credit")),
        )
    )
    balance = money.difference("debit", "credit")
    return period_totals.withColumns({"balance": balance, "is_balanced": balance == 0})


def check_unbalanced_documents(spark: SparkSession, source: str) -> DataFrame:
    """Find documents whose lines do not sum to zero or contain a null amount."""
    documents = open_books(spark, source).gl_entries().groupBy("document_no")
    return documents.agg(
        F.count("*").alias("entry_count"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        money.sum_amount("amount").alias("balance"),
        F.min("posting_date").alias("first_date"),
        F.max("posting_date").alias("last_date"),
    ).filter("balance != 0 or null_amounts > 0")


def check_subledger_vs_gl(
    spark: SparkSession,
    source: str,
    payables_accounts: Sequence[str] = PAYABLES_ACCOUNTS,
    receivables_accounts: Sequence[str] = RECEIVABLES_ACCOUNTS,
) -> DataFrame:
    """Find documents that differ between a subledger and its control accounts or are unmatched."""
    books = open_books(spark, source)
    # Finding duplicates first lets the scan filter out nearly all lines on other accounts.
    run_concurrently(spark, (partial(books.find_repeats, ledger) for ledger in LEDGERS))
    account = F.col("gl_account_no")
    ledger_names = F.array(
        F.when(account.isin(list(payables_accounts)), "vendor"),
        F.when(account.isin(list(receivables_accounts)), "customer"),
    )
    gl_entries = books.gl_entries().filter(
        account.isin([*payables_accounts, *receivables_accounts])
    )
    control = gl_entries.select(
        F.explode(ledger_names).alias("ledger"), "document_no", "amount"
    )
    lines = union_all(
        [
            control.filter("ledger is not null").withColumn("in_gl", F.lit(True)),
            books.subledger_entries().selectExpr(
                "ledger", "document_no", "amount_lcy", "false in_gl"
            ),
        ]
    )
    documents = lines.groupBy("ledger", "document_no").agg(
        F.count_if(~F.col("in_gl")).alias("subledger_entries"),
        F.count_if("in_gl").alias("gl_entry_count"),
        money.sum_amount("amount_lcy").alias("subledger_amount"),
        money.sum_amount("amount").alias("gl_amount"),
    )
    compared = documents.withColumn(
        "difference", money.difference("subledger_amount", "gl_amount")
    )
    return compared.filter(
        "difference != 0 or subledger_entries = 0 or gl_entry_count = 0"
    )


def check_layer_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return each dataset's staged, dropped, fact and view row counts and amounts.

    Each total is computed independently. Staged must equal dropped plus fact, and a ledger's view
    must equal its fact; the plan view excludes values with no calendar date. A landing folder is
    first loaded into a temporary warehouse, so that every layer is measured from persisted data.
    """
    books = open_release_books(stored_mart(spark, source))
    gl_fact = books.with_members(books.gl_entries())
    lineage = {
        "gl": (GL_ENTRIES, gl_fact, views.GL_VIEW),
        "vendor": (VENDOR_LEDGER, books.party_entries("vendor"), views.VENDOR_VIEW),
        "customer": (
            CUSTOMER_LEDGER,
            books.party_entries("customer"),
            views.CUSTOMER_VIEW,
        ),
        "plan": (COST_PLAN, books.plan_costs(), views.PLAN_ACTUAL_VIEW),
    }
    layers = ("staged", "dropped", "fact", "view")
    summaries = []
    for name, (dataset, fact, view) in lineage.items():
        staged = books.staged(dataset)
        for layer, df in zip(
            layers,
            (staged, _summarize_excluded_rows(staged, dataset), fact, view.plan(books)),
        ):
            count_expr = "sum(row_count)" if layer == "dropped" else "count(*)"
            labels = [f"'{name}' as dataset", f"'{layer}' as layer"]
            summaries.append(
                df.selectExpr(
                    *labels, f"{count_expr} as n", f"sum({dataset.measure}) as amount"
                )
            )
    by_layer = union_all(summaries).groupBy("dataset").pivot("layer", list(layers))
    totals = by_layer.agg(
        F.sum("n").alias("rows"), money.sum_amount("amount").alias("amount")
    )
    return totals.fillna(0)


def _summarize_excluded_rows(staged: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the grouped ``row_count`` and measure of staged rows excluded from the fact table."""
    measure = dataset.measure
    if dataset is COST_PLAN:
        return staged.filter(f"{measure} is null").selectExpr(
            "1L as row_count", measure
        )
    first_value = f"min_by({measure}, struct({', '.join(load_order_columns(staged))}))"
    # Selecting the first row requires a sort, so limit it to duplicate candidates.
    _, candidates = split_duplicate_candidates(
        staged, "entry_no", build_duplicate_bitmap(staged, "entry_no")
    )
    exclusion_candidates = candidates.unionByName(staged.filter("entry_no is null"))
    return exclusion_candidates.groupBy("entry_no").agg(
        F.expr("count(*) - if(entry_no is null, 0, 1) as row_count"),
        F.expr(
            f"sum({measure}) - if(entry_no is null, 0, zeroifnull({first_value})) as {measure}"
        ),
    )
