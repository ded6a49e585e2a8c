"""Refresh stored staging tables from incremental extraction runs.

A run contains a full snapshot of the master data and the ledger entries in its lookback window.
Master tables are overwritten in full and ledgers from the window start onward, which removes
entries that were deleted or re-dated in the ERP. This is only safe for complete runs, so
incomplete runs are rejected.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.defaults import WINDOW_DAYS
from saldomart.jobs import staging
from saldomart.operators.rows import union_all
from saldomart.plans.dimensions import NAME_COLUMNS
from saldomart.session import run_concurrently
from saldomart.sources.datasets import (
    GL_ENTRIES,
    MASTERS,
    SUBLEDGERS,
    Dataset,
    DatasetRole,
)
from saldomart.sources.landing import Landing
from saldomart.sources.runs import (
    ClassifiedRuns,
    classify_runs,
    filter_pages_by_run_date,
    extract_run_rows,
)
from saldomart.storage.warehouse import Draft, Release, Warehouse

log = logging.getLogger(__name__)

_GAP_WARNING = (
    "No run covers the entries of %s between %s and %s; a full load will bring them in."
)


def validate_window_days(window_days: int) -> int:
    """Return ``window_days``, raising ``ValueError`` if it is negative."""
    if window_days < 0:
        raise ValueError(f"The window must not be negative, but is {window_days} days.")
    return window_days


def window_start(today: date, window_days: int) -> date:
    """Return the first posting date in the lookback window of a run dated ``today``."""
    return today - timedelta(days=validate_window_days(window_days))


def get_last_run_date(release: Release, table: str) -> date:
    """Return the date of the last run applied to a table, or ``date.min`` if there is none."""
    watermark = release.marks.get(table)
    return date.fromisoformat(watermark) if watermark else date.min


def replace_window(
    draft: Draft, ledger: Dataset, start_date: date, incoming_df: DataFrame
) -> None:
    """Delete ledger rows posted on or after ``start_date`` and append the cleaned ``incoming_df``.

    Rows with a null posting date are never deleted. Only the month partition containing
    ``start_date`` is read and rewritten: later partitions are dropped, and earlier ones are at
    most appended to.
    """
    start_period = start_date.year * 100 + start_date.month
    replaced_partitions = {
        period for period in draft.partitions(ledger.table) if period >= start_period
    }
    retained_df = draft.read(ledger.table, {start_period}).filter(
        F.col("posting_date") < start_date
    )
    combined_df = retained_df.unionByName(
        staging.add_load_metadata(incoming_df, ledger)
    ).hint("rebalance", staging.PERIOD)
    draft.append(
        ledger.table, combined_df, staging.PERIOD, replacing=replaced_partitions
    )


def is_retained_after_runs(
    load_date: Column, posting_date: Column, run_dates: Sequence[date], window_days: int
) -> Column:
    """Return whether a row is retained after all later runs are applied.

    Only the next run needs checking, because its window starts earliest. ``load_date`` is the date
    of the run that loaded the row, or null for the full extract.
    """
    run_date_array = F.lit(list(run_dates)).cast("array<date>")
    next_run_date = F.get(
        F.filter(
            run_date_array, lambda run_date: load_date.isNull() | (run_date > load_date)
        ),
        0,
    )
    return F.coalesce(
        posting_date < F.date_sub(next_run_date, validate_window_days(window_days)),
        F.lit(True),
    )


def apply_runs(
    draft: Draft,
    dataset: Dataset,
    pages: DataFrame,
    run_dates: Sequence[date],
    window_days: int,
) -> None:
    """Apply a table's pending complete runs in one write, equivalent to applying them in order."""
    last_run_date = get_last_run_date(draft, dataset.table)
    pending_dates = [run_date for run_date in run_dates if run_date > last_run_date]
    if not pending_dates:
        return
    if dataset.role is DatasetRole.LEDGER:
        window_starts = [
            window_start(run_date, window_days) for run_date in pending_dates
        ]
        for previous_run_date, start_date in zip(
            [last_run_date, *pending_dates], window_starts
        ):
            if date.min < previous_run_date < start_date:
                log.warning(_GAP_WARNING, dataset.table, previous_run_date, start_date)
        is_retained = is_retained_after_runs(
            F.col("run_date"), F.col("posting_date"), pending_dates, window_days
        )
        replace_window(
            draft,
            dataset,
            window_starts[0],
            extract_run_rows(pages, dataset, pending_dates).filter(is_retained),
        )
    else:
        staging.replace_table(
            draft, dataset, extract_run_rows(pages, dataset, pending_dates[-1:])
        )
    draft.marks[dataset.table] = pending_dates[-1].isoformat()


def pending_runs(
    release: Release,
    pages: DataFrame,
    chosen: Sequence[Dataset],
    today: date | None = None,
) -> ClassifiedRuns:
    """Classify the runs up to ``today`` that are pending for at least one ``chosen`` dataset."""
    if any(staging.is_trial_load(release, dataset) for dataset in chosen):
        raise ValueError(
            f"{release.root} holds a trial load, which no run can make complete."
        )
    min_watermark = min(get_last_run_date(release, dataset.table) for dataset in chosen)
    return classify_runs(filter_pages_by_run_date(pages, min_watermark, today))


def apply_pending_runs(
    warehouse: Warehouse,
    pages: DataFrame,
    chosen: Sequence[Dataset],
    runs: ClassifiedRuns,
    window_days: int,
) -> None:
    """Apply the complete runs returned by ``pending_runs``.

    The tables and their watermarks are published atomically, so an interrupted job changes nothing.
    """
    if runs.complete:
        draft = warehouse.draft()
        run_args = (pages, runs.complete, window_days)
        run_concurrently(
            draft.spark,
            (partial(apply_runs, draft, dataset, *run_args) for dataset in chosen),
        )
        draft.publish()


def refresh_gl_window(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Incrementally refresh the staged general ledger and return its rows with their run dates."""
    release = _refresh(spark, source, target, [GL_ENTRIES], window_days)
    return release.read(GL_ENTRIES.table).select(
        "run_date",
        "entry_no",
        "posting_date",
        "document_no",
        "gl_account_no",
        "amount",
        "reversed",
    )


def refresh_subledger_window(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Incrementally refresh the staged vendor and customer ledgers and return their rows.

    An entry posted before the window keeps its old ``open`` flag, even if it has since been settled.
    """
    release = _refresh(spark, source, target, list(SUBLEDGERS.values()), window_days)
    return union_all(
        release.read(ledger.table).selectExpr(
            f"'{party}' as ledger",
            "run_date",
            "entry_no",
            f"{party}_no as party_no",
            "posting_date",
            "due_date",
            "document_no",
            "amount_lcy",
            "remaining_amount",
            "remaining_amount_lcy",
            "open",
        )
        for party, ledger in SUBLEDGERS.items()
    )


def refresh_master_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the four master tables from the latest complete run and return their records."""
    release = _refresh(spark, source, target, MASTERS, WINDOW_DAYS)
    return union_all(
        release.read(master.table).selectExpr(
            f"'{master.table}' as table_name",
            "run_date",
            f"{master.key} as member_no",
            f"{NAME_COLUMNS[master]} as member_name",
        )
        for master in MASTERS
    )


def _refresh(
    spark: SparkSession,
    source: str,
    target: str | None,
    chosen: Sequence[Dataset],
    window_days: int,
) -> Release:
    """Load any tables missing in ``target`` from the full extract, then apply pending runs."""
    landing = Landing(spark, source)
    warehouse = Warehouse(spark, target)
    pages = landing.service_pages()
    release = warehouse.current()
    upstream_tasks = [partial(pending_runs, release, pages, chosen)]
    if missing_datasets := [
        dataset for dataset in chosen if dataset.table not in release.tables
    ]:
        upstream_tasks.append(
            partial(staging.load_staging, landing, warehouse, missing_datasets)
        )
    runs, *_ = run_concurrently(spark, upstream_tasks)
    apply_pending_runs(warehouse, pages, chosen, runs, window_days)
    return warehouse.current()
