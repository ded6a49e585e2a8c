"""Audits of entries changed or missed by incremental loads. Both read from a landing folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.defaults import WINDOW_DAYS
from saldomart.functions import calendar, money
from saldomart.jobs.refresh import is_retained_after_runs
from saldomart.operators.rows import union_all
from saldomart.plans.books import LandedBooks
from saldomart.plans.entries import deduplicate_entries
from saldomart.plans.pnl_paths import HAS_PATH
from saldomart.sources.conform import conform_table
from saldomart.sources.datasets import GL_ENTRIES, SUBLEDGERS
from saldomart.sources.landing import LOAD_ORDER, Landing
from saldomart.sources.runs import classify_runs, extract_run_rows


def check_incremental_vs_full(
    spark: SparkSession,
    source: str,
    windows: Sequence[int] = (WINDOW_DAYS, 30, 90),
    start_date: date | None = None,
) -> DataFrame:
    """Report the entries and P&L result that daily loads would miss, per lookback window and month.

    A late-arriving entry is missed if the lag from posting date to creation exceeds the window.
    """
    landing = Landing(spark, source, start_date)
    raw = landing.raw(GL_ENTRIES, extra={"system_created_at": "timestamp_ntz"})
    staged = conform_table(raw, GL_ENTRIES, keep=["row_no", "system_created_at"])
    entries = deduplicate_entries(
        staged.filter(F.col("posting_date") >= landing.start_date)
    )
    totals_by_lag = (
        LandedBooks(landing)
        .with_path(entries)
        .groupBy(
            calendar.month_start("posting_date").alias("month"),
            F.datediff(F.to_date("system_created_at"), "posting_date").alias("lag"),
        )
        .agg(
            F.count("*").alias("entries"),
            money.sum_amount("amount", F.expr(HAS_PATH)).alias("amount"),
        )
    )
    is_missed = F.col("lag") > F.col("window_days")
    return (
        totals_by_lag.withColumn("window_days", F.explode(F.lit(sorted(set(windows)))))
        .groupBy("window_days", calendar.year_month("month").alias("year_month"))
        .agg(
            F.sum("entries").alias("full_entries"),
            F.sum(F.when(is_missed, F.col("entries")).otherwise(0)).alias(
                "missed_entries"
            ),
            money.result().alias("full_result"),
            money.result(is_missed).alias("missed_result"),
        )
    )


def refresh_change_audit(
    spark: SparkSession, source: str, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Find ledger entries that complete runs add, remove or change relative to the full extract.

    Compares the posting date, the amount in local currency and the open flag.
    """
    landing = Landing(spark, source)
    pages = landing.service_pages()
    run_dates = classify_runs(pages).complete

    ledgers = []
    for name, ledger in {"gl": GL_ENTRIES, **SUBLEDGERS}.items():
        loaded = union_all(
            [landing.staged(ledger), extract_run_rows(pages, ledger, run_dates)]
        )
        is_open = "open" if "open" in ledger.columns else "boolean(null)"
        state = f"struct(posting_date, {ledger.measure} as amount, {is_open} as open) as state"
        version = f"struct({', '.join(LOAD_ORDER)}, {state}) as version"
        ledgers.append(loaded.selectExpr(f"'{name}' as ledger", "entry_no", version))

    version = F.col("version")
    entries = (
        union_all(ledgers).filter("entry_no is not null").groupBy("ledger", "entry_no")
    )
    is_retained = is_retained_after_runs(
        version.run_date, version.state.posting_date, run_dates, window_days
    )
    states = entries.agg(
        F.min(F.when(version.run_date.isNull(), version)).state.alias("old"),
        F.min(F.when(is_retained, version)).state.alias("new"),
    )
    return states.filter("not old <=> new").selectExpr(
        "ledger",
        "entry_no",
        "if(old is null, 'added', if(new is null, 'removed', 'changed')) as change_kind",
        *(
            f"{side}.{field} as {side}_{field}"
            for field in ("posting_date", "amount", "open")
            for side in ("old", "new")
        ),
    )
