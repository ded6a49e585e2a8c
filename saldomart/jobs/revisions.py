"""Warehouse updates that need no new extract: P&L layout, budget and start date changes.

Each job publishes the changed staging tables and the mart derived from them in a single release,
then recreates the views. Entries loaded by incremental runs are preserved.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.defaults import MOVED_START_DATE
from saldomart.functions import calendar, money
from saldomart.jobs import staging
from saldomart.jobs.load import loaded_warehouse, publish_mart, publish_views
from saldomart.jobs.mart import is_mart_up_to_date, write_mart
from saldomart.operators.joins import lookup
from saldomart.operators.rows import union_all
from saldomart.plans import control_totals, schema
from saldomart.plans.books import (
    START_DATE_KEY,
    PublishedBooks,
    RevisedBooks,
    StagedBooks,
    get_start_date,
)
from saldomart.plans.plan_actual import compare_plan_to_actuals
from saldomart.plans.pnl_paths import LEVELS
from saldomart.plans.views import PLAN_ACTUAL_VIEW
from saldomart.session import run_concurrently
from saldomart.sources.conform import conform_table
from saldomart.sources.datasets import COST_PLAN, LEDGERS, PNL_LAYOUT, Dataset
from saldomart.sources.landing import Landing
from saldomart.sources.sheets import parse_sheet_records
from saldomart.storage.warehouse import Draft, Release, Warehouse

# Mart tables that depend on each sheet. Both supply P&L paths; the plan adds dates and vendors.
_PNL_PATH_TABLES = (schema.DIM_PNL_STRUCTURE, schema.DIM_GL_ACCOUNT, schema.FACT_PLAN)
_DEPENDENTS = {
    PNL_LAYOUT: _PNL_PATH_TABLES,
    COST_PLAN: (*_PNL_PATH_TABLES, schema.DIM_DATE, schema.DIM_VENDOR),
}
# Ledger facts depend on the sheets only through the foreign keys they get from these dimensions.
_REFERENCING_FACTS = {
    schema.DIM_GL_ACCOUNT: (schema.FACT_GL,),
    schema.DIM_VENDOR: (schema.FACT_GL, schema.FACT_VENDOR),
}


def replace_sheet(warehouse: Warehouse, sheet: Dataset, rows: DataFrame) -> Release:
    """Overwrite the staged layout or plan with cleaned ``rows`` and rebuild its dependent tables.

    A ledger fact table is rewritten only if an id it may reference has changed. If the mart may be
    stale relative to staging, e.g. after an interrupted load, it is rebuilt in full.
    """
    draft = warehouse.draft()
    previous_release = warehouse.release(draft.number - 1)
    staging.replace_table(draft, sheet, rows)
    if is_mart_up_to_date(previous_release):
        books = RevisedBooks(draft, previous_release)
        write_mart(draft, books, _DEPENDENTS[sheet])
        rebuilt_dims = [
            table for table in _REFERENCING_FACTS if table in _DEPENDENTS[sheet]
        ]
        rekeyed_dims = [
            table
            for table in rebuilt_dims
            if _ids_changed(previous_release, draft, table)
        ]
        if rekeyed_dims:
            write_mart(
                draft,
                books,
                {fact for table in rekeyed_dims for fact in _REFERENCING_FACTS[table]},
            )
    else:
        write_mart(draft, StagedBooks(draft))
    return publish_mart(draft)


def restate_layout(warehouse: Warehouse, revised_layout: DataFrame) -> DataFrame:
    """Apply a revised layout to all history and report the amounts moved between P&L lines.

    ``revised_layout`` may use sheet or staging column names, and is cleaned like any other layout.
    Every load rereads the layout from the landing folder, so update that copy too.

    The result has one row per ``dataset`` (``actual`` or ``plan``), month and path present in the
    views before or after the change; entries without a path are grouped under null levels. Totals
    are preserved, so ``moved_amount`` sums to 0 for each dataset and month.
    """
    before_df = _amounts_by_path(warehouse.current(), "amount_before")
    release = replace_sheet(
        warehouse, PNL_LAYOUT, conform_table(revised_layout, PNL_LAYOUT)
    )
    totals_df = (
        union_all([before_df, _amounts_by_path(release, "amount_after")])
        .groupBy("dataset", "month", *LEVELS)
        .agg(
            *(
                money.sum_amount(name).alias(name)
                for name in ("amount_before", "amount_after")
            )
        )
    )
    return totals_df.select(
        "dataset",
        calendar.year_month("month").alias("year_month"),
        *totals_df.columns[2:],
        money.difference("amount_after", "amount_before").alias("moved_amount"),
    )


def add_budget_sheets(warehouse: Warehouse, sheets: DataFrame) -> Release:
    """Stage ``sheets`` alongside the current plan, replacing any previously loaded sheets.

    No sheet supersedes another or the plan: values for the same vendor, line and month are summed.
    Incremental loads preserve the sheets, while a full load resets to the current plan.
    """
    current_plan_df = staging.stored_plan(warehouse.current(), from_sheets=False)
    combined_df = union_all([current_plan_df, parse_sheet_records(sheets, COST_PLAN)])
    return replace_sheet(warehouse, COST_PLAN, combined_df)


def load_budget_sheets(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add all landed budget sheets to the plan and compare it with actuals, flagging overlaps.

    ``sheet_count`` is the number of sheets contributing to a line; more than one may indicate a
    duplicate submission. The job is idempotent. An empty target gets a full load first.
    """
    sheets = Landing(spark, source).plan_sheets()
    release = add_budget_sheets(loaded_warehouse(spark, source, target), sheets)

    month_columns = calendar.calendar_attributes(
        "plan_date", "year", "month", prefix="analysis_"
    )
    join_keys = [*month_columns, *LEVELS, "vendor_no"]
    budget_df = (
        StagedBooks(release).plan_costs().dropna(subset=[staging.SHEET_ID, "plan_date"])
    )
    sheet_count = F.count_distinct(staging.SHEET_ID).alias("sheet_count")
    counts_df = (
        budget_df.withColumns(month_columns).groupBy(*join_keys).agg(sheet_count)
    )
    return lookup(spark.table(PLAN_ACTUAL_VIEW.name), counts_df, join_keys).selectExpr(
        *join_keys,
        *"vendor_name frequency actual_amount plan_amount comparison_status".split(),
        "zeroifnull(sheet_count) as sheet_count",
    )


def purge_history(warehouse: Warehouse, start_date: date) -> Release:
    """Drop ledger rows posted before ``start_date`` and rebuild the mart from that date onward.

    The date is persisted for reports and incremental loads. A date earlier than the current start
    date is rejected, since only a full load can restore history.
    """
    draft = warehouse.draft()
    if start_date < (current_start := get_start_date(draft)):
        raise ValueError(
            f"{draft.root} starts on {current_start}; {start_date} needs a full load."
        )
    run_concurrently(
        draft.spark,
        (partial(_drop_before, draft, ledger, start_date) for ledger in LEDGERS),
    )
    draft.marks[START_DATE_KEY] = start_date.isoformat()
    write_mart(draft, StagedBooks(draft))
    return publish_mart(draft)


def move_start_date(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    start_date: date = MOVED_START_DATE,
) -> DataFrame:
    """Purge history before a later start date and return each object's totals before and after.

    In addition to the control totals, ``undated_rows`` counts facts whose due or plan date is not
    in the date dimension, and ``open_amount`` sums outstanding amounts: old items are purged even
    if they are still open. An empty target gets a full load first.
    """
    warehouse = loaded_warehouse(spark, source, target)
    release = warehouse.current()
    publish_views(release)
    before_df = _history_totals(release, "before")
    return before_df.unionByName(
        _history_totals(purge_history(warehouse, start_date), "after")
    )


def _ids_changed(before: Release, after: Release, dimension: schema.MartTable) -> bool:
    """Check if a member in both releases has a new id or path id. Members with postings are in both."""
    keys_expr = f"struct({', '.join([dimension.primary_key, *dimension.foreign_keys])})"
    old_df = before.read(dimension.name).selectExpr(
        dimension.natural_key, f"{keys_expr} as old"
    )
    new_df = after.read(dimension.name).selectExpr(
        dimension.natural_key, f"{keys_expr} as new"
    )
    return (
        not old_df.join(new_df, dimension.natural_key)
        .filter("not old <=> new")
        .isEmpty()
    )


def _amounts_by_path(release: Release, amount_alias: str) -> DataFrame:
    """Return the amounts of the ledger and plan views, skipping the joins for their labels."""
    books = PublishedBooks(release)
    month = calendar.month_start("posting_date")
    entries_df = books.with_path(books.gl_entries()).withColumn("month", month)
    inputs = [
        ("actual", entries_df, "amount"),
        ("plan", compare_plan_to_actuals(books), "plan_amount"),
    ]
    return union_all(
        rows.selectExpr(
            f"'{dataset}' as dataset", "month", *LEVELS, f"{measure} as {amount_alias}"
        )
        for dataset, rows, measure in inputs
    )


def _drop_before(draft: Draft, ledger: Dataset, start: date) -> None:
    """Rewrite only the partition of ``start`` and drop earlier ones; keep later and undated rows."""
    first_period = start.year * 100 + start.month
    retained_df = draft.read(ledger.table, {first_period}).filter(
        F.col("posting_date") >= start
    )
    replaced_periods = range(staging.UNDATED_PERIOD + 1, first_period + 1)
    draft.append(ledger.table, retained_df, staging.PERIOD, replacing=replaced_periods)


def _history_totals(release: Release, phase: str) -> DataFrame:
    totals_df = control_totals.published_objects(release, _undated_and_open_aggregates)
    return totals_df.selectExpr(f"'{phase}' as phase", "* except (layer)")


def _undated_and_open_aggregates(rows: DataFrame, layer: str) -> list[str]:
    date_keys = [key for key in ("due_date_id", "plan_date_id") if key in rows.columns]
    undated_expr = (
        f"count_if({date_keys[0]} is null)"
        if date_keys and layer == "mart"
        else "bigint(null)"
    )
    open_expr = (
        "if(open, remaining_amount_lcy, null)" if "open" in rows.columns else None
    )
    return [
        f"{undated_expr} as undated_rows",
        f"{control_totals.total_of(open_expr)} as open_amount",
    ]
