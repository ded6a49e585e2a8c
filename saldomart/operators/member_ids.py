"""Surrogate ids that a fact table can compute without joining its dimensions.

An id is a hash of the member's natural key followed by a few bits for collision resolution.
Collisions are rare, so a fact table derives the id from the natural key it already has and saves
one shuffle per dimension. Only members displaced by a collision need a lookup, which keeps the
mapping between keys and ids one-to-one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldomart.operators.joins import lookup
from saldomart.storage.scratch import materialize

HASH_BITS = 56
_COLLISION_SLOTS = 2 ** (63 - HASH_BITS)


def assign_member_ids(members: DataFrame, key: str, id_column: str) -> DataFrame:
    """Assign unique positive ids to a table with one row per non-null ``key``.

    Ids previously assigned by this function are preserved.
    """
    existing_first = (
        [F.asc_nulls_last(id_column)] if id_column in members.columns else []
    )
    slot = F.row_number().over(
        Window.partitionBy(_base_hash_id(key)).orderBy(*existing_first, key)
    )
    overflow_error = F.raise_error(f"Too many values of {key} share one hash.")
    return members.withColumn(
        id_column,
        F.when(slot < _COLLISION_SLOTS, _base_hash_id(key) + (slot - 1)).otherwise(
            overflow_error
        ),
    )


def crowded_dimensions(members: DataFrame) -> set[str]:
    """Return the dimensions with hash collisions, given distinct ``(dimension, number)`` rows."""
    hash_counts = members.groupBy("dimension", _base_hash_id("number")).count()
    return {
        name
        for (name,) in hash_counts.filter("count > 1")
        .select("dimension")
        .distinct()
        .collect()
    }


def has_id_collision(key: str, id_column: str) -> Column:
    """Return whether a member's id differs from the base hash id of its natural key."""
    return F.col(id_column) != _base_hash_id(key)


def find_id_collisions(dimension: DataFrame, key: str, id_column: str) -> DataFrame:
    """Return the members whose id differs from the base hash id of their natural key.

    The result is materialized so Spark can plan the lookup with accurate size statistics.
    """
    return materialize(
        dimension.filter(has_id_collision(key, id_column)).select(key, id_column)
    )


def attach_member_id(
    df: DataFrame, key: str, id_column: str, collisions: DataFrame | None
) -> DataFrame:
    """Add the surrogate id for ``key``; it is null if and only if the key is null."""
    base_id = F.when(F.col(key).isNotNull(), _base_hash_id(key))
    if collisions is None:
        return df.withColumn(id_column, base_id)
    return lookup(df, collisions, key).withColumn(
        id_column, F.coalesce(id_column, base_id)
    )


def _base_hash_id(key: str) -> Column:
    return F.expr(
        f"shiftrightunsigned(xxhash64(`{key}`), {64 - HASH_BITS}) * {_COLLISION_SLOTS} + 1"
    )
