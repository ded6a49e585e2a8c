"""Deduplicate staged ledger rows by entry number and join them to their documents' parties."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldomart.operators.joins import salted_lookup
from saldomart.operators.repeats import split_duplicate_candidates
from saldomart.operators.rows import first_per_key, stack_expr, union_all
from saldomart.sources.landing import load_order_columns

# Source columns for each code of a general ledger entry, keyed by source name in priority order.
# The first non-null value is used.
CODE_SOURCES = {
    "project_no": {
        "job_no": "job_no",
        "own_code": "global_dimension_2_code",
        "vendor_document": "vendor_row.global_dimension_2_code",
        "customer_document": "customer_row.global_dimension_2_code",
    },
    "cost_center_code": {
        "own_code": "global_dimension_1_code",
        "vendor_document": "vendor_row.global_dimension_1_code",
        "customer_document": "customer_row.global_dimension_1_code",
    },
}


def deduplicate_entries(
    staged_df: DataFrame, duplicate_bitmap: DataFrame | None = None
) -> DataFrame:
    """Keep the earliest loaded row per ``entry_no`` and rename that column to ``source_entry_no``.

    If ``duplicate_bitmap`` is given, only the rows that it flags are shuffled.
    """
    valid_df = staged_df.filter("entry_no is not null")
    if duplicate_bitmap is None:
        deduplicated_df = first_per_key(
            valid_df, ["entry_no"], load_order_columns(staged_df)
        )
    else:
        unique_df, candidates_df = split_duplicate_candidates(
            valid_df, "entry_no", duplicate_bitmap
        )
        deduplicated_df = unique_df.unionByName(
            first_per_key(candidates_df, ["entry_no"], load_order_columns(staged_df))
        )
    return deduplicated_df.withColumnRenamed("entry_no", "source_entry_no")


def document_priority_struct(subledger_df: DataFrame, party: str) -> Column:
    """Pack a subledger row into a struct that sorts by priority within its document.

    Rows sort by ascending entry number with nulls last; ties go to the earliest loaded.
    """
    return F.expr(
        f"""struct(entry_no is null as unnumbered, entry_no, {", ".join(load_order_columns(subledger_df))},
        {party}_no, global_dimension_1_code, global_dimension_2_code)"""
    )


def document_bridge(subledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per document, with each subledger's highest-priority row as ``<party>_row``.

    Both subledgers go through one aggregation, so the general ledger is joined only once.
    """
    candidates_df = union_all(
        df.select(
            "document_no", document_priority_struct(df, party).alias(f"{party}_row")
        )
        for party, df in subledgers.items()
    )
    agg_exprs = [F.min(f"{party}_row").alias(f"{party}_row") for party in subledgers]
    return (
        candidates_df.filter("document_no is not null")
        .groupBy("document_no")
        .agg(*agg_exprs)
    )


def attribute_entries(
    entries_df: DataFrame,
    bridge_df: DataFrame,
    hot_documents: Mapping[str, int] | None = None,
) -> DataFrame:
    """Enrich general ledger entries with their vendor, customer, project and cost center."""
    code_columns = {
        code: F.coalesce(*sources.values()) for code, sources in CODE_SOURCES.items()
    }
    party_columns = {
        f"{party}_no": F.col(f"{party}_row.{party}_no")
        for party in ("vendor", "customer")
    }
    joined_df = salted_lookup(
        entries_df, bridge_df, "document_no", "source_entry_no", hot_documents
    )
    return joined_df.withColumns(party_columns | code_columns)


def select_direct_codes(staged_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns``, then the project and cost center set directly on each ledger row."""
    code_columns = (
        F.coalesce(
            *(column for column in sources.values() if column in staged_df.columns)
        ).alias(code)
        for code, sources in CODE_SOURCES.items()
    )
    return staged_df.select(*extra_columns, *code_columns)


def select_inherited_codes(bridge_df: DataFrame) -> DataFrame:
    """Unpivot the codes entries can inherit from documents to ``document_no, column_name, code``."""
    stack_args = [
        f"'{party}_no', {party}_row.{party}_no" for party in ("vendor", "customer")
    ]
    for code, sources in CODE_SOURCES.items():
        stack_args += [
            f"'{code}', {column}"
            for name, column in sources.items()
            if "document" in name
        ]
    return bridge_df.selectExpr(
        "document_no", stack_expr(stack_args, "column_name, code")
    ).dropna()
