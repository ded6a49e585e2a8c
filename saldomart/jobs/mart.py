"""Build the star schema, in full or one table at a time."""

import logging
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from saldomart.jobs import sharing
from saldomart.operators.ordering import with_row_number
from saldomart.plans import constraints, facts, schema
from saldomart.plans.books import Books, StagedBooks, open_books
from saldomart.plans.schema import MartTable
from saldomart.session import run_concurrently
from saldomart.sources.datasets import GL_ENTRIES, LEDGERS
from saldomart.storage.warehouse import Draft, Release, Warehouse

log = logging.getLogger(__name__)

_BUILT_MARK = "mart_built_for_release"


def build_mart(
    warehouse: Warehouse, on_written: Callable[[str], None] | None = None
) -> Release:
    """Rebuild all eleven tables from stored staging, validate their keys and publish atomically.

    ``on_written`` is called with each table's name after it is written. If the build fails before
    publishing, readers continue to see the previous mart.
    """
    draft = draft_mart(warehouse, on_written)
    constraints.enforce_keys(draft)
    return sharing.publish(draft)


def draft_mart(
    warehouse: Warehouse, on_written: Callable[[str], None] | None = None
) -> Draft:
    """Write all eleven tables from stored staging without validating or publishing them."""
    draft = warehouse.draft()
    write_mart(draft, StagedBooks(draft), on_written=on_written)
    return draft


def is_mart_up_to_date(release: Release) -> bool:
    """Return whether the mart was built for this release, which guarantees it matches staging."""
    return release.marks.get(_BUILT_MARK) == release.number


def write_mart(
    draft: Draft,
    books: Books,
    stale_tables: Collection[MartTable] = schema.MART_TABLES,
    on_written: Callable[[str], None] | None = None,
) -> None:
    """Sync a draft's mart with its staging tables by rebuilding ``stale_tables``."""

    def write_table(
        table: MartTable, id_collisions: facts.IdCollisions | None = None
    ) -> None:
        if table in schema.FACTS:
            draft.replace(
                table.name,
                facts.build_fact(books, table, id_collisions),
                table.partition_by,
            )
        else:
            draft.replace(table.name, books.dimension(table))
            books.use_dimension(table, draft.read(table.name))
        log.info("Wrote %s.", table.name)
        if on_written:
            on_written(table.name)

    def write_pnl_and_account_dims() -> None:
        if schema.DIM_PNL_STRUCTURE in stale_tables:
            write_table(schema.DIM_PNL_STRUCTURE)
        books.account_path_ids()
        if schema.DIM_GL_ACCOUNT in stale_tables:
            write_table(schema.DIM_GL_ACCOUNT)

    # Facts depend on path IDs, ID collisions, duplicates and skewed document keys; compute those first.
    ordered_tables = (schema.DIM_PNL_STRUCTURE, schema.DIM_GL_ACCOUNT, *schema.FACTS)
    upstream_tasks = [write_pnl_and_account_dims, books.hot_documents]
    upstream_tasks += [
        partial(write_table, table)
        for table in stale_tables
        if table not in ordered_tables
    ]
    upstream_tasks += [partial(books.find_repeats, ledger) for ledger in LEDGERS]
    run_concurrently(draft.spark, upstream_tasks)
    id_collisions = facts.read_id_collisions(draft)
    stale_facts = [fact for fact in schema.FACTS if fact in stale_tables]
    run_concurrently(
        draft.spark, (partial(write_table, fact, id_collisions) for fact in stale_facts)
    )
    draft.marks[_BUILT_MARK] = draft.number


def replace_mart_table(
    spark: SparkSession, source: str, table: MartTable, target: str | None = None
) -> DataFrame:
    """Overwrite one dimension or fact table in ``target`` and return its stored rows.

    ``source`` is a landing folder, or a warehouse whose staging tables are read. Dimension member
    IDs are stable across builds, but path IDs shift when a line is added to the layout or plan.
    Raises ``ValueError`` if the table's path IDs would be inconsistent with the stored ones; in
    that case, rebuild the whole mart.
    """
    books = open_books(spark, source, use_mart=False)
    if table in schema.FACTS:
        upstream_tasks = [partial(facts.prepare, books, [table])]
        if table is schema.FACT_GL:
            upstream_tasks.append(books.account_path_ids)
        elif table is schema.FACT_PLAN:
            upstream_tasks.append(partial(books.dimension, schema.DIM_PNL_STRUCTURE))
        id_collisions, *_ = run_concurrently(spark, upstream_tasks)
        df = facts.build_fact(books, table, id_collisions)
    else:
        df = books.dimension(table)
    draft = Warehouse(spark, target).draft()
    _validate_pnl_paths_unchanged(books, draft, table)
    draft.replace(table.name, df, table.partition_by)
    return table.project(sharing.publish(draft).read(table.name))


def dim_date(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build a contiguous date dimension covering all posting, due and plan dates."""
    return replace_mart_table(spark, source, schema.DIM_DATE, target)


def dim_pnl_structure(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the profit-and-loss hierarchy from layout paths and plan-only lines."""
    return replace_mart_table(spark, source, schema.DIM_PNL_STRUCTURE, target)


def dim_gl_account(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the account dimension: layout accounts with their paths, plus unmapped posted accounts."""
    return replace_mart_table(spark, source, schema.DIM_GL_ACCOUNT, target)


def dim_vendor(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the vendor dimension from master data; ledger and plan supply missing vendors and names."""
    return replace_mart_table(spark, source, schema.DIM_VENDOR, target)


def dim_customer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the customer dimension from master data; the ledger supplies missing customers and names."""
    return replace_mart_table(spark, source, schema.DIM_CUSTOMER, target)


def dim_project(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the project dimension from master data and every project code used in a ledger."""
    return replace_mart_table(spark, source, schema.DIM_PROJECT, target)


def dim_cost_center(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the cost center dimension from master data and every code used in a ledger."""
    return replace_mart_table(spark, source, schema.DIM_COST_CENTER, target)


def fact_gl_entries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the general ledger fact table, resolving counterparties and codes by document."""
    return replace_mart_table(spark, source, schema.FACT_GL, target)


def fact_vendor_ledger_entries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the vendor ledger fact table, deduplicated to the first record received per entry."""
    return replace_mart_table(spark, source, schema.FACT_VENDOR, target)


def fact_customer_ledger_entries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the customer ledger fact table, deduplicated to the first record received per entry."""
    return replace_mart_table(spark, source, schema.FACT_CUSTOMER, target)


def fact_plan_costs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the plan fact table: every budget value with its date, path and vendor keys."""
    return replace_mart_table(spark, source, schema.FACT_PLAN, target)


def gl_dense_ids(spark: SparkSession, source: str) -> DataFrame:
    """Assign consecutive IDs from 1 to GL entries by entry number, for tools that allow no gaps."""
    staged_df = open_books(spark, source).staged(GL_ENTRIES)
    entry_numbers_df = (
        staged_df.selectExpr("entry_no as source_entry_no").dropna().distinct()
    )
    entry_ids_df = with_row_number(entry_numbers_df, "gl_entry_id", ["source_entry_no"])
    return entry_ids_df.select("source_entry_no", "gl_entry_id")


def _validate_pnl_paths_unchanged(
    books: Books, release: Release, target_table: MartTable
) -> None:
    pnl_dim = schema.DIM_PNL_STRUCTURE
    tables_with_path_id = {
        table.name
        for table in schema.MART_TABLES
        if pnl_dim.primary_key in table.columns
    }
    related_tables = (tables_with_path_id - {target_table.name}) & release.tables.keys()
    if (
        target_table.name not in tables_with_path_id
        or pnl_dim.name not in release.tables
        or not related_tables
    ):
        return
    combined_df = books.dimension(pnl_dim).unionByName(release.read(pnl_dim.name))
    if not combined_df.groupBy(*pnl_dim.columns).count().filter("count = 1").isEmpty():
        raise ValueError(
            f"The profit-and-loss paths have changed, so {target_table.name} alone would not fit "
            f"{', '.join(sorted(related_tables))}. Rebuild the whole mart."
        )
