"""Build the four fact tables. Unresolved foreign keys stay null; there is no "unknown" member."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldomart.functions import calendar
from saldomart.operators.joins import find_hot_keys, lookup
from saldomart.operators.member_ids import (
    attach_member_id,
    crowded_dimensions,
    find_id_collisions,
    has_id_collision,
)
from saldomart.operators.rows import union_all
from saldomart.plans import schema
from saldomart.plans.books import Books
from saldomart.plans.schema import MartTable
from saldomart.session import run_concurrently
from saldomart.storage.scratch import checkpoint
from saldomart.storage.warehouse import Release

IdCollisions = Mapping[MartTable, DataFrame]


def prepare(books: Books, facts: Sequence[MartTable]) -> IdCollisions:
    """Find the id collisions that ``facts`` must resolve by lookup, per dimension (usually none).

    The same narrow scan of staging also sets the hot documents on ``books``.
    """
    referenced_dimensions = {
        dimension for fact in facts for dimension in fact.foreign_keys.values()
    }
    tables = [
        table for table in schema.MEMBER_DIMENSIONS if table in referenced_dimensions
    ]
    keys_df = books.member_numbers(tables, documents=schema.FACT_GL in facts)
    counts_df = checkpoint(keys_df.dropna().groupBy("dimension", "number").count())

    def find_hot_documents() -> None:
        if schema.FACT_GL in facts:
            code_counts_df = counts_df.selectExpr(
                "0 table_no", "dimension column_name", "number code", "count"
            )
            books.use_hot_documents(
                find_hot_keys(code_counts_df.filter("column_name = 'document_no'"))
            )

    detect_collisions = partial(
        crowded_dimensions, counts_df.filter("dimension != 'document_no'")
    )
    tables_with_collisions, _ = run_concurrently(
        counts_df.sparkSession, [detect_collisions, find_hot_documents]
    )
    return {
        table: find_id_collisions(
            books.dimension(table), table.natural_key, table.primary_key
        )
        for table in tables
        if table.name in tables_with_collisions
    }


def read_id_collisions(release: Release) -> IdCollisions:
    """Read id collisions from the stored dimensions instead of scanning the ledgers."""
    keys_by_table = {
        table: (table.natural_key, table.primary_key)
        for table in schema.MEMBER_DIMENSIONS
    }
    collisions_df = union_all(
        release.read(table.name)
        .filter(has_id_collision(*keys))
        .select(F.lit(table.name).alias("name"))
        for table, keys in keys_by_table.items()
    )
    tables_with_collisions = {name for (name,) in collisions_df.distinct().collect()}
    return {
        table: find_id_collisions(release.read(table.name), *keys)
        for table, keys in keys_by_table.items()
        if table.name in tables_with_collisions
    }


def build_fact(books: Books, fact: MartTable, id_collisions: IdCollisions) -> DataFrame:
    """Build a fact table for storage, with its foreign keys and load timestamp."""
    df = _build_base_fact(books, fact)
    for column, dimension in fact.foreign_keys.items():
        if dimension is schema.DIM_DATE:
            df = df.withColumn(column, calendar.date_id(column.removesuffix("_id")))
        elif dimension in schema.MEMBER_DIMENSIONS:
            df = attach_member_id(
                df, dimension.natural_key, column, id_collisions.get(dimension)
            )
    output_df = df.withColumn("loaded_at", F.current_timestamp()).selectExpr(
        *fact.stored_columns
    )
    if fact.partition_by:
        # The write sorts by partition anyway; also sorting by date enables file skipping by month.
        output_df = output_df.sortWithinPartitions(fact.partition_by, "posting_date_id")
    return output_df


def _build_base_fact(books: Books, fact: MartTable) -> DataFrame:
    """Return the fact's rows with their primary key and, where applicable, P&L path id.

    A ledger entry's id is its entry number, which needs no sort and is stable across rebuilds.
    """
    if fact is schema.FACT_GL:
        entries_df = books.with_members(books.gl_entries())
        mapped_df = lookup(entries_df, books.account_path_ids(), "gl_account_no")
        return mapped_df.withColumn(fact.primary_key, F.col("source_entry_no"))
    if fact is schema.FACT_PLAN:
        mapped_df = books.with_path_id(books.plan_costs())
        return mapped_df.withColumn(
            fact.primary_key, F.monotonically_increasing_id() + 1
        )
    return books.party_entries("vendor" if fact is schema.FACT_VENDOR else "customer")
