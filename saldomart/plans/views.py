"""The four denormalized reporting views. Names always come from a dimension, not a ledger row."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from saldomart.functions import calendar
from saldomart.operators.joins import HotKeys, lookup, salted_lookup
from saldomart.plans import schema
from saldomart.plans.books import Books
from saldomart.plans.plan_actual import compare_plan_to_actuals
from saldomart.plans.schema import MartTable
from saldomart.session import run_concurrently

# The attributes that each dimension exposes in the views.
_LABEL_COLUMNS = {
    schema.DIM_GL_ACCOUNT: ["gl_account_name"],
    schema.DIM_VENDOR: ["vendor_name"],
    schema.DIM_CUSTOMER: ["customer_name", "phone_no as customer_phone_no"],
    schema.DIM_PROJECT: [
        "project_name",
        "status as project_status",
        "project_manager_name",
        "starting_date as project_starting_date",
        "ending_date as project_ending_date",
    ],
    schema.DIM_COST_CENTER: ["cost_center_name"],
}


@dataclass(frozen=True)
class View:
    """A reporting view, with the year, party and amount columns of its control totals."""

    name: str
    rows: Callable[[Books], DataFrame]
    columns: str
    year: str
    party: str
    measure: str

    def plan(self, books: Books) -> DataFrame:
        """Build the view's DataFrame."""
        return self.rows(books).selectExpr(*self.columns.split())

    def publish(self, books: Books) -> DataFrame:
        """Register the view as a temporary view and read it back from the session catalog."""
        df = self.plan(books)
        df.createOrReplaceTempView(self.name)
        return df.sparkSession.table(self.name)


def with_labels(rows: DataFrame, books: Books, table: MartTable) -> DataFrame:
    """Join a dimension's names and attributes to aggregated rows."""
    labels_df = _select_labels(books, table)
    return lookup(rows.drop(*labels_df.columns[1:]), labels_df, table.natural_key)


def with_entry_labels(
    entries_df: DataFrame,
    books: Books,
    party: str,
    *tables: MartTable,
    ids: bool = False,
) -> DataFrame:
    """Join dimension labels, and optionally ids, to a party's entries, salting hot and null keys."""
    return _join_labels(*_prepare_labels(books, party, tables, ids), entries_df)


def _select_labels(books: Books, table: MartTable, ids: bool = False) -> DataFrame:
    key = table.natural_key
    label_columns = _LABEL_COLUMNS[table]
    if ids:
        return books.dimension(table).selectExpr(key, table.primary_key, *label_columns)
    return books.member_details(table).selectExpr(key, *label_columns)


def _prepare_labels(
    books: Books, party: str | None, tables: Sequence[MartTable], ids: bool = False
) -> tuple[HotKeys, list[DataFrame]]:
    """Build the label DataFrames while concurrently sampling for hot keys."""
    label_tasks = (partial(_select_labels, books, table, ids) for table in tables)
    hot_keys, *label_dfs = run_concurrently(
        books.spark, [partial(books.hot_members, party), *label_tasks]
    )
    return hot_keys, label_dfs


def _join_labels(
    hot: HotKeys,
    labels: list[DataFrame],
    rows: DataFrame,
    row_id: str = "source_entry_no",
) -> DataFrame:
    rows = rows.drop(
        *(column for labels_df in labels for column in labels_df.columns[1:])
    )
    for labels_df in labels:
        join_key = labels_df.columns[0]
        rows = salted_lookup(rows, labels_df, join_key, row_id, hot[join_key])
    return rows


def _build_gl_view(books: Books) -> DataFrame:
    # Join the dimensions that may need a shuffle first, while the rows are still narrow.
    tables = (
        schema.DIM_CUSTOMER,
        schema.DIM_VENDOR,
        schema.DIM_PROJECT,
        schema.DIM_COST_CENTER,
        schema.DIM_GL_ACCOUNT,
    )
    hot_keys, (customers_df, vendors_df, *other_label_dfs) = _prepare_labels(
        books, None, tables
    )
    add_party_labels = partial(_join_labels, hot_keys, [customers_df, vendors_df])
    labelled_df = _join_labels(
        hot_keys,
        other_label_dfs,
        books.with_members(books.gl_entries(), add_party_labels),
    )
    posting_attributes = calendar.calendar_attributes(
        "posting_date", "quarter", "month", "month_name", prefix="posting_"
    )
    return books.with_path(labelled_df).withColumns(posting_attributes)


def _build_party_view(books: Books, party: str, ids: bool = False) -> DataFrame:
    labelled_df = with_entry_labels(
        books.party_entries(party),
        books,
        party,
        schema.PARTY_DIMENSIONS[party],
        schema.DIM_PROJECT,
        schema.DIM_COST_CENTER,
        ids=ids,
    )
    date_parts = ("date_id", "quarter", "month", "month_name", "year_month")
    posting_attributes = calendar.calendar_attributes(
        "posting_date", *date_parts, prefix="posting_"
    )
    due_attributes = calendar.calendar_attributes(
        "due_date", "year", *date_parts, prefix="due_"
    )
    return with_open_status(
        labelled_df.withColumns(posting_attributes | due_attributes)
    )


def with_open_status(entries_df: DataFrame) -> DataFrame:
    """Add ``open_status``: Open, Closed, or Unknown where the ``open`` flag is null."""
    status_expr = (
        "case open when true then 'Open' when false then 'Closed' else 'Unknown' end"
    )
    return entries_df.selectExpr("*", f"{status_expr} as open_status")


def _build_plan_actual_view(books: Books) -> DataFrame:
    month_attributes = calendar.calendar_attributes(
        "month", "year", "quarter", "month", "month_name", prefix="analysis_"
    )
    return with_labels(
        compare_plan_to_actuals(books), books, schema.DIM_VENDOR
    ).withColumns(month_attributes)


GL_VIEW = View(
    "v_gl_entries",
    _build_gl_view,
    """posting_date posting_year posting_quarter posting_month posting_month_name
    gl_account_no gl_account_name pnl_level_00 pnl_level_0 pnl_level_1 pnl_level_2 pnl_level_3
    vendor_no vendor_name customer_no customer_name
    project_no project_name project_status project_manager_name
    project_starting_date project_ending_date cost_center_code cost_center_name
    document_no external_document_no document_type description amount""",
    year="posting_year",
    party="vendor_no",
    measure="amount",
)
VENDOR_VIEW = View(
    "v_vendor_ledger_entries",
    lambda books: _build_party_view(books, "vendor"),
    """posting_date posting_year posting_quarter posting_month posting_month_name due_date
    vendor_no vendor_name project_no project_name project_status cost_center_code cost_center_name
    document_no external_document_no document_type description currency_code
    amount amount_lcy remaining_amount remaining_amount_lcy open open_status""",
    year="posting_year",
    party="vendor_no",
    measure="amount_lcy",
)
CUSTOMER_VIEW = View(
    "v_customer_ledger_entries",
    lambda books: _build_party_view(books, "customer", ids=True),
    """customer_ledger_entry_id posting_date_id posting_date posting_year posting_quarter
    posting_month posting_month_name posting_year_month
    due_date_id due_date due_year due_month due_month_name due_year_month
    customer_id customer_no customer_name customer_phone_no
    project_id project_no project_name project_status
    cost_center_id cost_center_code cost_center_name
    source_entry_no document_no external_document_no document_type description currency_code
    amount amount_lcy remaining_amount remaining_amount_lcy sales_lcy open open_status loaded_at""",
    year="posting_year",
    party="customer_no",
    measure="amount_lcy",
)
PLAN_ACTUAL_VIEW = View(
    "v_plan_actual_vendor",
    _build_plan_actual_view,
    """analysis_year analysis_month analysis_month_name analysis_quarter
    pnl_level_00 pnl_level_0 pnl_level_1 pnl_level_2 pnl_level_3 vendor_no vendor_name frequency
    actual_amount plan_amount variance_amount variance_percent comparison_status""",
    year="analysis_year",
    party="vendor_no",
    measure="variance_amount",
)

VIEWS = (GL_VIEW, VENDOR_VIEW, CUSTOMER_VIEW, PLAN_ACTUAL_VIEW)


def build_views(books: Books) -> dict[str, DataFrame]:
    """Build the DataFrames of all four views, keyed by view name."""
    view_dfs = run_concurrently(
        books.spark, (partial(view.plan, books) for view in VIEWS)
    )
    return {view.name: df for view, df in zip(VIEWS, view_dfs)}
