"""Checks for duplicate keys, referential integrity and sequence gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldomart.functions import money
from saldomart.operators.joins import lookup
from saldomart.operators.ordering import with_row_number
from saldomart.operators.rows import union_all
from saldomart.plans.books import open_books
from saldomart.plans.dimensions import MEMBER_REFERENCES
from saldomart.plans.pnl_paths import PLAN_LINE_LEVELS
from saldomart.sources import datasets
from saldomart.sources.datasets import Dataset, DatasetRole
from saldomart.sources.landing import Landing
from saldomart.storage.scratch import materialize

_MASTER_DATASETS = {
    "vendor": datasets.VENDORS,
    "customer": datasets.CUSTOMERS,
    "project": datasets.PROJECTS,
    "cost_center": datasets.COST_CENTERS,
}
_BLOCK_BITS = 16


def check_repeated_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate keys in staging. A ``version_count`` above 1 means that the rows conflict."""
    books = open_books(spark, source)
    key_cols = ["table_name", "entry_no", "member_no"]

    def select_keys(dataset: Dataset, df: DataFrame, *extra_exprs: str) -> DataFrame:
        is_ledger = dataset.role is DatasetRole.LEDGER
        return df.selectExpr(
            f"'{dataset.table}' as table_name",
            f"bigint({dataset.key if is_ledger else 'null'}) as entry_no",
            f"string({'null' if is_ledger else dataset.key}) as member_no",
            *extra_exprs,
        )

    # Duplicates are rare, so find them by key before comparing full rows.
    keys = union_all(
        select_keys(dataset, books.staged(dataset)) for dataset in datasets.SERVICES
    )
    counts = keys.dropna(how="all", subset=key_cols[1:]).groupBy(*key_cols).count()
    duplicates = materialize(counts.filter("count > 1"))

    def get_duplicate_versions(dataset: Dataset) -> DataFrame:
        column = "entry_no" if dataset.role is DatasetRole.LEDGER else "member_no"
        duplicate_keys = (
            duplicates.filter(F.col("table_name") == dataset.table)
            .select(column)
            .toDF(dataset.key)
        )
        duplicate_rows = lookup(
            books.staged(dataset), duplicate_keys, dataset.key, "left_semi"
        )
        version = f"to_json(struct({', '.join(dataset.columns)})) as version"
        return select_keys(dataset, duplicate_rows, "row_no", version)

    return (
        union_all(map(get_duplicate_versions, datasets.SERVICES))
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("version").alias("version_count"),
            F.min("row_no").alias("first_row_no"),
        )
    )


def check_repeated_plan_values(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate budget values and the amount by which they overstate the plan.

    The plan has no primary key, so the mart keeps and sums all duplicates.
    """
    plan = (
        open_books(spark, source).staged(datasets.COST_PLAN).filter("plan_amount != 0")
    )
    grouped = plan.groupBy(*PLAN_LINE_LEVELS, "vendor_no", "plan_date", "plan_amount")
    duplicates = grouped.agg(F.count("*").alias("row_count")).filter("row_count > 1")
    surplus = F.col("plan_amount") * (F.col("row_count") - 1)
    return duplicates.withColumn("surplus_amount", money.as_total(surplus))


def check_missing_master_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find referenced vendors, customers, projects and cost centers that have no master record."""
    books = open_books(spark, source)
    key_dfs = []
    for kind, master in _MASTER_DATASETS.items():
        label = f"'{kind}' as member_kind"
        key_dfs.append(
            books.staged(master).selectExpr(
                label, f"{master.key} as member_no", "true as is_card"
            )
        )
        for dataset, columns in MEMBER_REFERENCES[master].items():
            date_col = (
                "posting_date" if dataset.role is DatasetRole.LEDGER else "plan_date"
            )
            key_expr = f"explode(array({', '.join(columns)})) as member_no"
            key_dfs.append(
                books.staged(dataset).selectExpr(
                    label, key_expr, f"{date_col} as used_on"
                )
            )
    members = (
        union_all(key_dfs)
        .filter("member_no is not null")
        .groupBy("member_kind", "member_no")
    )
    counts = members.agg(
        F.count("is_card").alias("cards"),
        F.count("*").alias("use_count"),
        F.max("used_on").alias("last_used"),
    )
    return counts.filter("cards = 0").drop("cards")


def check_entry_number_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find ranges of entry numbers missing from a landing folder's general ledger extract."""
    return find_sequence_gaps(
        Landing(spark, source).cleaned(datasets.GL_ENTRIES), "entry_no"
    )


def find_sequence_gaps(df: DataFrame, column: str) -> DataFrame:
    """Return the ranges of integers missing between a column's minimum and maximum.

    Uses gaps and islands: within fixed-size blocks, each run of consecutive numbers is reduced to
    its endpoints. Only these are sorted globally, so each run's end precedes the next run's start.
    """
    numbers = df.selectExpr(f"{column} as number").dropna().distinct()
    block_window = Window.partitionBy(F.shiftright("number", _BLOCK_BITS)).orderBy(
        "number"
    )
    number = F.col("number")
    boundary_flags = numbers.select(
        number,
        (~(number - F.lag(number).over(block_window)).eqNullSafe(1)).alias("starts"),
        (~(F.lead(number).over(block_window) - number).eqNullSafe(1)).alias("ends"),
    )
    endpoints = (
        boundary_flags.filter("starts or ends")
        .selectExpr(
            "number", "stack(2, false, starts, true, ends) as (is_end, applies)"
        )
        .filter("applies")
    )
    ordered = with_row_number(endpoints, "place", ["number", "is_end"])
    adjacent_pairs = ordered.groupBy(F.expr("place div 2")).agg(
        F.min(number).alias("before"), F.max(number).alias("after")
    )
    return adjacent_pairs.filter("cast(after as decimal(20)) - before > 1").selectExpr(
        "before + 1 as gap_start",
        "after - 1 as gap_end",
        "try_subtract(after - 1, before) as missing_count",
    )
