"""Conform raw rows to the schema of a staging table.

Several source fields may map to one column. They are coalesced before cleaning, so a blank or
unparseable value takes precedence over a later one. Missing columns are filled with nulls and
unknown columns are dropped.
"""

import json
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldomart.functions.names import normalize_name, quote_identifier
from saldomart.installation import get_column_mapping
from saldomart.sources.datasets import BIGINT, Dataset, DerivedField, Field


def conform_table(
    raw: DataFrame, dataset: Dataset, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform a table of source fields, in any spelling and type, to the staging schema.

    The columns in ``keep`` pass through unchanged.
    """
    column_mapping = get_column_mapping(raw.sparkSession, dataset)
    source_columns = [
        (column_mapping.get(normalize_name(name)), quote_identifier(name), dtype)
        for name, dtype in raw.dtypes
    ]
    coalesce_exprs, already_typed = [], []
    for field in dataset.fields:
        source_types = {
            column: dtype
            for target, column, dtype in source_columns
            if target == field.name
        }
        cast_type = "string"
        if field.kind is BIGINT and set(source_types.values()) == {field.data_type}:
            cast_type = field.data_type
            already_typed.append(field.name)
        casts_sql = ", ".join(
            f"cast({column} as {cast_type})" for column in source_types or ["null"]
        )
        coalesce_exprs.append(f"coalesce({casts_sql}) as `{field.name}`")
    return _clean(raw.selectExpr(*keep, *coalesce_exprs), dataset, keep, already_typed)


def conform_records(
    records: DataFrame, dataset: Dataset, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform records with per-record field names to the staging schema.

    A record is a pair of arrays: the normalized ``names`` and the raw ``values``.
    """
    indexed_fields = list(enumerate(dataset.fields))
    index_by_target = {field.name: index for index, field in indexed_fields}
    index_by_source = {
        name: index_by_target[target]
        for name, target in get_column_mapping(records.sparkSession, dataset).items()
    }
    index_map = F.from_json(F.lit(json.dumps(index_by_source)), "map<string, int>")
    target_indices = F.zip_with(
        "names",
        "values",
        lambda name, value: F.when(value.isNotNull(), index_map[name]),
    )
    # Keep these lookups outside the lambda, or Spark would recompute the ``fed`` column for each.
    positions_sql = ", ".join(
        f"array_position(fed, {index})" for index, _ in indexed_fields
    )
    values_sql = (
        f"transform(array({positions_sql}), place -> get(values, int(place) - 1))"
    )
    coalesced = (
        records.select(*keep, "values", target_indices.alias("fed"))
        # This explode blocks pushdown of filters on cleaned columns, which would otherwise
        # duplicate all upstream expressions.
        .selectExpr(*keep, f"explode(array({values_sql})) as chosen").selectExpr(
            *keep,
            *(f"chosen[{index}] as `{field.name}`" for index, field in indexed_fields),
        )
    )
    return _clean(coalesced, dataset, keep, already_typed=[])


def _clean(
    df: DataFrame, dataset: Dataset, keep: Sequence[str], already_typed: Sequence[str]
) -> DataFrame:
    cleaning_exprs = [
        _cleaning_expr(field)
        for field in dataset.fields
        if field.name not in already_typed
    ]
    output_exprs = (
        (
            f"{column.expression} as `{column.name}`"
            if isinstance(column, DerivedField)
            else f"`{column.name}`"
        )
        for column in dataset.layout
    )
    return df.select(*keep, *already_typed, *cleaning_exprs).selectExpr(
        *keep, *output_exprs
    )


@cache
def _cleaning_expr(field: Field) -> Column:
    """Return a field's cleaning expression, cached because building it takes many JVM calls."""
    return field.kind.clean(F.col(field.name)).alias(field.name)
