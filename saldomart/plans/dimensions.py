"""Build the members of each dimension.

Master data supplies the attributes and transactions add inferred members, so every code that was
posted to is included. The ``read_staging`` argument returns a dataset's staging table.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldomart.functions import calendar
from saldomart.operators.joins import SAMPLE_STEP
from saldomart.operators.rows import first_per_key, stack_expr, union_all
from saldomart.sources.datasets import (
    COST_CENTERS,
    COST_PLAN,
    CUSTOMER_LEDGER,
    CUSTOMERS,
    DATE,
    GL_ENTRIES,
    LEDGERS,
    PNL_LAYOUT,
    PROJECTS,
    VENDOR_LEDGER,
    VENDORS,
    Dataset,
)
from saldomart.sources.landing import load_order_columns

StagingReader = Callable[[Dataset], DataFrame]

# For each master table, the foreign key columns that reference it in other tables.
MEMBER_REFERENCES = {
    VENDORS: {VENDOR_LEDGER: ["vendor_no"], COST_PLAN: ["vendor_no"]},
    CUSTOMERS: {CUSTOMER_LEDGER: ["customer_no"]},
    PROJECTS: {
        GL_ENTRIES: ["job_no", "global_dimension_2_code"],
        VENDOR_LEDGER: ["global_dimension_2_code"],
        CUSTOMER_LEDGER: ["global_dimension_2_code"],
    },
    PNL_LAYOUT: {GL_ENTRIES: ["gl_account_no"]},
    COST_CENTERS: {ledger: ["global_dimension_1_code"] for ledger in LEDGERS},
}

# The column that holds the member name in each master table.
NAME_COLUMNS = {
    VENDORS: "vendor_name",
    CUSTOMERS: "customer_name",
    PROJECTS: "description",
    COST_CENTERS: "cost_center_name",
}


def build_calendar(read_staging: StagingReader, start_date: date) -> DataFrame:
    """Build one row per day spanning all posting, due and plan dates, from ``start_date`` on."""
    date_ranges = []
    for dataset in (*LEDGERS, COST_PLAN):
        dates = ", ".join(field.name for field in dataset.fields if field.kind is DATE)
        date_ranges.append(
            read_staging(dataset).selectExpr(
                f"least({dates}, null) low", f"greatest({dates}, null) high"
            )
        )
    bounds_df = union_all(date_ranges).agg(
        F.greatest(F.min("low"), F.lit(start_date)).alias("low"),
        F.max("high").alias("high"),
    )
    dates = bounds_df.filter("low <= high").selectExpr(
        "explode(sequence(low, high)) as date_value"
    )
    return dates.withColumns(calendar.calendar_attributes("date_value"))


def deduplicate_master(
    df: DataFrame, master: Dataset, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per non-null key and ``within``, ordered by name, then load order."""
    order_by = [F.asc_nulls_last(NAME_COLUMNS[master]), *load_order_columns(df)]
    return first_per_key(
        df.dropna(subset=[master.key]), [master.key, *within], order_by
    )


def build_members(read_staging: StagingReader, master: Dataset) -> DataFrame:
    """Return deduplicated master records plus inferred members, with the master's columns.

    A missing name falls back to the maximum name in the member's transactions, if they have one.
    """
    key_column = master.key
    name_column = NAME_COLUMNS[master]
    reference_dfs = []
    for dataset, columns in MEMBER_REFERENCES[master].items():
        key_expr = (
            columns[0] if len(columns) == 1 else f"explode(array({', '.join(columns)}))"
        )
        name_expr = name_column if columns == [key_column] else "string(null)"
        reference_dfs.append(
            read_staging(dataset).selectExpr(
                f"{key_expr} {key_column}", f"{name_expr} spoken_name"
            )
        )
    master_df = read_staging(master)
    attribute_columns = [
        column for column in master.columns if column not in (key_column, name_column)
    ]
    record_expr = f"struct({name_column} is null as unnamed, {', '.join([name_column, *load_order_columns(master_df), *attribute_columns])})"
    # Select master records as in ``deduplicate_master``, but in one aggregation with the references:
    # Spark would estimate a join's result as too large to broadcast. Min/max over strings requires a
    # sort aggregate, so the references are first deduplicated with a hash aggregate.
    candidates_df = union_all(
        [
            master_df.selectExpr(key_column, f"{record_expr} as card"),
            union_all(reference_dfs).distinct(),
        ]
    )
    members_df = candidates_df.groupBy(key_column).agg(
        F.min("card").alias("card"), F.max("spoken_name").alias("spoken_name")
    )
    return members_df.filter(f"{key_column} is not null").selectExpr(
        key_column,
        f"coalesce(card.{name_column}, spoken_name) as {name_column}",
        *(f"card.{column}" for column in attribute_columns),
    )


def member_numbers(
    read_staging: StagingReader, masters: Mapping[str, Dataset], documents: bool
) -> DataFrame:
    """Return every member key occurrence as ``(dimension, number)``, scanning each table once.

    With ``documents``, a sample of the general ledger's lines adds the dimension ``document_no``.
    """
    stack_args_by_dataset = defaultdict(list)
    if documents:
        sample_condition = f"pmod(hash({', '.join(load_order_columns(read_staging(GL_ENTRIES)))}), {SAMPLE_STEP}) = 0"
        stack_args_by_dataset[GL_ENTRIES].append(
            f"'document_no', if({sample_condition}, document_no, null)"
        )
    for dimension, master in masters.items():
        for dataset, columns in {
            master: [master.key],
            **MEMBER_REFERENCES[master],
        }.items():
            stack_args_by_dataset[dataset] += [
                f"'{dimension}', {column}" for column in columns
            ]
    return union_all(
        read_staging(dataset).selectExpr(stack_expr(stack_args, "dimension, number"))
        for dataset, stack_args in stack_args_by_dataset.items()
    )


def build_accounts(read_staging: StagingReader) -> DataFrame:
    """Return all accounts with an ``in_layout`` flag. Layout accounts always use the layout name."""
    layout_df = read_staging(PNL_LAYOUT).selectExpr(
        "gl_account_no", "gl_account_name", "true in_layout"
    )
    posted_df = read_staging(GL_ENTRIES).selectExpr(
        "gl_account_no", "gl_account_name", "false in_layout"
    )
    return (
        layout_df.unionByName(posted_df.distinct())
        .filter("gl_account_no is not null")
        .groupBy("gl_account_no")
        .agg(F.expr("max(struct(in_layout, gl_account_name)) as best"))
        .select("gl_account_no", "best.*")
    )
