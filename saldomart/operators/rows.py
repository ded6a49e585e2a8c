"""Helpers for creating, combining, deduplicating and filtering DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    # Each union analyses its whole subplan, so a balanced tree is cheaper than a linear chain.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def stack_expr(rows: Sequence[str], columns: str) -> str:
    """Build a ``stack`` expression for ``selectExpr`` from ``rows`` of comma-separated values."""
    return f"stack({len(rows)}, {', '.join(rows)}) as ({columns})"


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame from literal rows.

    Passing them as Arrow embeds them in the plan, so no Python worker is needed.
    """
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=list(columns))
    )


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    null_exprs = (
        f"cast(null as {data_type}) as `{name}`" for name, data_type in schema.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Spark plans the row number filter as a window group limit on both sides of the shuffle. Each
    map task therefore emits at most one row per key, regardless of skew. Unlike an aggregation
    over a struct, this still allows unused columns to be pruned from the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def filter_by_values(df: DataFrame, **filters) -> DataFrame:
    """Filter each named column by a value or list of values; ``None`` skips that filter."""
    for column, allowed in filters.items():
        if allowed is not None:
            df = df.filter(F.col(column).isin(as_list(allowed)))
    return df


def as_list(value) -> list:
    """Convert a list, tuple or set to a list, or wrap a single value in one."""
    return list(value) if isinstance(value, (list, tuple, set)) else [value]
