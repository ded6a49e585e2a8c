"""Column helpers shared by the text operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def utf8_bytes(column: str = "text") -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return (
        F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias(column)
    )


def doc_id() -> Column:
    """Cast the ``doc_id`` column from any integer type to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def with_columns_evaluated_once(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Spark inlines an ordinary column into downstream filters and lambdas, where it is re-evaluated
    for every array element. It cannot inline the output of a generator.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return input_df.select("*", F.inline(F.array(struct_col)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once. Intended for use inside a lambda."""
    return F.transform(F.array(value), body)[0]


def index_range(start: Column | int, stop: Column) -> Column:
    """Return the integers in ``[start, stop)``. Unlike ``sequence``, the result can be empty."""
    start = F.lit(start)
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(
        F.array().cast("array<int>")
    )


def array_sum(array_col: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)


def typed_literal(value, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of the given Spark type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
