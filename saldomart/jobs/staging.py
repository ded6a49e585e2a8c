"""Load raw sources into typed staging tables.

Staging keeps every cleaned row, including duplicates and rows with a null key. Ledgers are
partitioned by posting month, so an incremental run rewrites only the months in its window.

Each job takes a landing folder as ``source`` and a warehouse folder as ``target``. Without a
target it writes to a temporary warehouse. ``extract_date`` is the date of the full extract and
sets the watermark: runs up to that date are never applied on top of it.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.functions import calendar
from saldomart.operators.joins import lookup
from saldomart.operators.rows import create_literal_df, stack_expr, union_all
from saldomart.plans.books import START_DATE_KEY, get_start_date
from saldomart.session import run_concurrently
from saldomart.sources import datasets
from saldomart.sources.datasets import (
    COST_PLAN,
    DATASETS,
    SERVICES,
    Dataset,
    DatasetRole,
)
from saldomart.sources.landing import LOAD_ORDER, Landing
from saldomart.storage.warehouse import Draft, Release, Warehouse

PERIOD = "posting_period"
UNDATED_PERIOD = 0
# Identifies the budget sheet a plan value came from; null for values from the current plan.
SHEET_ID = "file_id"


def stored_columns(dataset: Dataset) -> dict[str, str]:
    """Return the schema of a staging table as a mapping of column name to type."""
    partition_columns = {PERIOD: "int"} if dataset.role is DatasetRole.LEDGER else {}
    audit_columns = {"source_system": "string", "loaded_at": "timestamp"}
    return (
        _lineage_columns(dataset) | dataset.columns | audit_columns | partition_columns
    )


def add_load_metadata(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Add lineage, audit and partition columns to cleaned rows and select ``stored_columns``."""
    metadata_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _lineage_columns(dataset).items()
        if name not in rows.columns
    }
    metadata_columns |= {
        "source_system": F.lit(dataset.source_system),
        "loaded_at": F.current_timestamp(),
    }
    if dataset.role is DatasetRole.LEDGER:
        metadata_columns[PERIOD] = F.coalesce(
            calendar.month_id("posting_date"), F.lit(UNDATED_PERIOD)
        )
    return rows.withColumns(metadata_columns).selectExpr(*stored_columns(dataset))


def replace_table(draft: Draft, dataset: Dataset, rows: DataFrame) -> None:
    """Overwrite a staging table with cleaned ``rows``."""
    partition_by = PERIOD if dataset.role is DatasetRole.LEDGER else None
    draft.replace(dataset.table, add_load_metadata(rows, dataset), partition_by)


def stored_plan(release: Release, from_sheets: bool) -> DataFrame:
    """Return the staged budget sheet values if ``from_sheets``, otherwise the current plan's."""
    plan_df = add_load_metadata(release.read(COST_PLAN.table), COST_PLAN)
    return plan_df.filter(F.isnotnull(SHEET_ID) if from_sheets else F.isnull(SHEET_ID))


def is_trial_load(release: Release, dataset: Dataset) -> bool:
    """Return whether a staging table was loaded with a row cap."""
    return _row_cap_mark(dataset) in release.marks


def validate_trial_target(release: Release) -> None:
    """Raise ``ValueError`` unless the warehouse is empty or contains only trial load data."""
    populated_tables = {name for name, table in release.tables.items() if table.folders}
    trial_flags = [
        is_trial_load(release, dataset)
        for dataset in SERVICES
        if dataset.table in populated_tables
    ]
    if populated_tables and not (trial_flags and all(trial_flags)):
        raise ValueError(
            f"{release.root} holds real data; give a trial load a target of its own."
        )


def load_staging(
    landing: Landing,
    warehouse: Warehouse,
    chosen: Sequence[Dataset] = DATASETS,
    start_date: date | None = None,
    row_cap: int | None = None,
    extract_date: date | None = None,
) -> Release:
    """Overwrite staging tables from the full extract and publish them in a single release.

    ``start_date`` defaults to the warehouse's start date. Runs up to ``extract_date`` count as
    applied. If it is omitted, the extract is assumed to be newer than previously applied runs and
    the watermark is kept; replaying those runs would delete the extract's latest entries.
    """
    draft = warehouse.draft()
    if row_cap is not None:
        validate_trial_target(draft)
    landing = landing.starting(start_date or get_start_date(draft))
    landing.require(chosen)
    draft.marks[START_DATE_KEY] = landing.start_date.isoformat()

    def load_dataset(dataset: Dataset) -> None:
        watermark = (
            extract_date.isoformat() if extract_date else draft.marks.get(dataset.table)
        )
        replace_table(draft, dataset, landing.staged(dataset, row_cap, by_month=True))
        if watermark:
            draft.marks[dataset.table] = watermark
        if row_cap and dataset.role is not DatasetRole.SHEET:
            draft.marks[_row_cap_mark(dataset)] = row_cap
        else:
            draft.marks.pop(_row_cap_mark(dataset), None)

    run_concurrently(
        warehouse.spark, (partial(load_dataset, dataset) for dataset in chosen)
    )
    return draft.publish()


def reload_sheets(landing: Landing, warehouse: Warehouse) -> Release:
    """Overwrite the staged layout and current plan, preserving any loaded budget sheets."""
    draft = warehouse.draft()
    sheet_dfs = {sheet: landing.staged(sheet) for sheet in datasets.SHEETS}
    if COST_PLAN.table in draft.tables:
        sheet_dfs[COST_PLAN] = union_all(
            [sheet_dfs[COST_PLAN], stored_plan(draft, from_sheets=True)]
        )
    run_concurrently(
        draft.spark,
        (partial(replace_table, draft, *item) for item in sheet_dfs.items()),
    )
    return draft.publish()


def stage_and_profile(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Load all nine staging tables and profile each column that a source can populate.

    ``field_count`` is the number of extract columns mapped to it, so 0 indicates a caption that
    needs an alias. ``filled_rows`` and ``distinct_values`` are computed from the written tables.
    """
    release = load_staging(landing, warehouse, start_date=landing.start_date)
    column_metadata, unpivoted_dfs = [], []
    for dataset in DATASETS:
        indexed_fields = list(
            enumerate(landing.field_counts(dataset).items(), len(column_metadata))
        )
        column_metadata += [
            (index, dataset.table, name, count)
            for index, (name, count) in indexed_fields
        ]
        stack_args = [
            f"{index}, string(`{name}`)" for index, (name, _) in indexed_fields
        ]
        unpivoted_dfs.append(
            release.read(dataset.table).selectExpr(
                stack_expr(stack_args, "column_no, value")
            )
        )
    # Values are partially aggregated before the shuffle, so frequent values do not cause skew.
    value_counts_df = (
        union_all(unpivoted_dfs).dropna().groupBy("column_no", "value").count()
    )
    stats_df = value_counts_df.groupBy("column_no").agg(
        F.expr("sum(count) filled"), F.expr("count(*) kinds")
    )
    names = ["column_no", "table_name", "column_name", "field_count"]
    return lookup(
        create_literal_df(release.spark, names, column_metadata), stats_df, "column_no"
    ).selectExpr(
        "table_name",
        "column_name",
        "int(field_count) as field_count",
        "zeroifnull(filled) as filled_rows",
        "zeroifnull(kinds) as distinct_values",
    )


def staging_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    start_date: date | None = None,
    extract_date: date | None = None,
) -> DataFrame:
    """Load all nine staging tables and return per-table counts of rows read, excluded and written."""
    landing = Landing(spark, source, start_date)
    warehouse = Warehouse(spark, target)
    start_date = landing.start_date
    release = load_staging(
        landing, warehouse, start_date=start_date, extract_date=extract_date
    )

    metric_dfs = []
    for dataset in DATASETS:
        name_expr = f"'{dataset.table}' as table_name"
        source_aggs = ["count(*) as source_rows"]
        if dataset.role is DatasetRole.LEDGER:
            source_aggs.append(
                f"count_if(posting_date < date'{start_date}') as early_rows"
            )
            source_aggs.append("count_if(posting_date is null) as undated_rows")
        target_aggs = [
            "count(*) as loaded_rows",
            f"count(distinct {dataset.key}) as distinct_keys",
            f"count_if({dataset.key} is null) as keyless_rows",
        ]
        metric_dfs.append(landing.cleaned(dataset).selectExpr(name_expr, *source_aggs))
        metric_dfs.append(
            release.read(dataset.table).selectExpr(name_expr, *target_aggs)
        )
    audit_df = union_all(metric_dfs)
    return audit_df.groupBy("table_name").agg(
        *(F.zeroifnull(F.max(metric)).alias(metric) for metric in audit_df.columns[1:])
    )


def extract_top_rows(
    spark: SparkSession, source: str, row_cap: int = 1000
) -> DataFrame:
    """Preview a trial load by listing the first ``row_cap`` staged rows of each service."""
    landing = Landing(spark, source)

    def preview_dataset(dataset: Dataset) -> DataFrame:
        is_ledger = dataset.role is DatasetRole.LEDGER
        columns = (
            ["entry_no", "posting_date"]
            if is_ledger
            else [f"{dataset.key} as member_no"]
        )
        rows = landing.staged(dataset, row_cap=row_cap)
        return rows.selectExpr(
            f"'{dataset.source}' as source_table", "row_no", *columns
        )

    return union_all(map(preview_dataset, SERVICES))


def stage_dataset(
    spark: SparkSession,
    source: str,
    dataset: Dataset,
    target: str | None = None,
    extract_date: date | None = None,
) -> DataFrame:
    """Overwrite one staging table and return its rows without the load timestamp."""
    landing = Landing(spark, source)
    warehouse = Warehouse(spark, target)
    release = load_staging(landing, warehouse, [dataset], extract_date=extract_date)
    position_columns = [] if dataset.role is DatasetRole.SHEET else ["row_no"]
    return release.read(dataset.table).selectExpr(
        *position_columns, *dataset.columns, "source_system"
    )


def stg_gl_ledger_entries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    extract_date: date | None = None,
) -> DataFrame:
    """Stage the general ledger entries posted on or after the start date."""
    return stage_dataset(spark, source, datasets.GL_ENTRIES, target, extract_date)


def stg_vendor_ledger_entries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    extract_date: date | None = None,
) -> DataFrame:
    """Stage the vendor invoices, credit memos and payments posted on or after the start date."""
    return stage_dataset(spark, source, datasets.VENDOR_LEDGER, target, extract_date)


def stg_customer_ledger_entries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    extract_date: date | None = None,
) -> DataFrame:
    """Stage the customer invoices, credit memos and payments posted on or after the start date."""
    return stage_dataset(spark, source, datasets.CUSTOMER_LEDGER, target, extract_date)


def stg_vendors(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    extract_date: date | None = None,
) -> DataFrame:
    """Stage the vendor master data; a vendor with any blocking option counts as blocked."""
    return stage_dataset(spark, source, datasets.VENDORS, target, extract_date)


def stg_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    extract_date: date | None = None,
) -> DataFrame:
    """Stage the customer master data."""
    return stage_dataset(spark, source, datasets.CUSTOMERS, target, extract_date)


def stg_projects(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    extract_date: date | None = None,
) -> DataFrame:
    """Stage the project master data, merging its two manager fields."""
    return stage_dataset(spark, source, datasets.PROJECTS, target, extract_date)


def stg_cost_centers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    extract_date: date | None = None,
) -> DataFrame:
    """Stage the chart of cost centers, merging its two name fields."""
    return stage_dataset(spark, source, datasets.COST_CENTERS, target, extract_date)


def stg_financial_statement_layout(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    extract_date: date | None = None,
) -> DataFrame:
    """Stage the sheet that maps accounts to P&L lines."""
    return stage_dataset(spark, source, datasets.PNL_LAYOUT, target, extract_date)


def stg_plan_values(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    extract_date: date | None = None,
) -> DataFrame:
    """Stage the vendor cost plan, deriving year and month from its date, not the entered values."""
    return stage_dataset(spark, source, datasets.COST_PLAN, target, extract_date)


def _lineage_columns(dataset: Dataset) -> dict[str, str]:
    if dataset.role is not DatasetRole.SHEET:
        return LOAD_ORDER
    return {SHEET_ID: "bigint"} if dataset is COST_PLAN else {}


def _row_cap_mark(dataset: Dataset) -> str:
    return f"{dataset.table}.row_cap"
