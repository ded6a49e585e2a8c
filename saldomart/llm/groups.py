"""Join helpers that handle skew with salting and avoid needless shuffling with a Bloom filter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldomart.operators.joins import lookup

# Each salt takes one bit in a 64-bit mask.
_SALTS = 64
# Bitmap size in longs for ``with_bloom_filter_flag``; caps the broadcast at about a million rows.
_BITMAP_WORDS = 1 << 20


def add_salt(input_df: DataFrame, salt_by: Column | str) -> DataFrame:
    """Add a ``salt`` column by hashing ``salt_by``, which should vary within each group."""
    return input_df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(_SALTS)).cast("int")
    )


def aggregate_salted(
    salted_df: DataFrame, key: str, **aggregations: Column
) -> DataFrame:
    """Aggregate salted rows by key, adding a ``salts`` bitmask of the salts in each group."""
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return salted_df.groupBy(key).agg(
        *agg_exprs, F.expr("bit_or(shiftleft(1L, salt))").alias("salts")
    )


def join_salted(salted_df: DataFrame, aggregates_df: DataFrame, key: str) -> DataFrame:
    """Inner join salted rows to the output of ``aggregate_salted``, dropping unmatched rows.

    Each aggregate row is replicated only for the salts present in its group. Small groups therefore
    cost nothing extra and large ones are split 64 ways, without knowing the skewed keys in advance.
    Adaptive query execution can split them further.
    """
    salts = F.expr(f"filter(sequence(0, {_SALTS - 1}), bit -> getbit(salts, bit) = 1)")
    replicated_df = aggregates_df.withColumn("salt", F.explode(salts)).drop("salts")
    return lookup(salted_df, replicated_df, [key, "salt"], "inner").drop("salt")


def with_group_aggregates(
    input_df: DataFrame,
    key: str,
    salt_by: str,
    having: str = "true",
    **aggregations: Column,
) -> DataFrame:
    """Add aggregates to each row like a window over ``key``, keeping groups that match ``having``.

    ``input_df`` is read twice, so it should be materialized or cheap to recompute.
    """
    input_df = add_salt(input_df, salt_by)
    return join_salted(
        input_df, aggregate_salted(input_df, key, **aggregations).filter(having), key
    )


def with_bloom_filter_flag(
    input_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Add a ``maybe`` flag that is true for every key in ``keys_df``, with few false positives.

    The filter is a fixed-size broadcast bitmap, so ``input_df`` is not shuffled. With hundreds of
    millions of keys, the bitmap saturates and nearly every row is flagged.
    """
    hash_expr = f"xxhash64(`{key}`)"
    word_index = F.expr(f"pmod(shiftright({hash_expr}, 6), {_BITMAP_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int({hash_expr} & 63))")
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = input_df.join(
        F.broadcast(bitmap_df), word_index == F.col("_word"), "left"
    )
    is_set = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.withColumn("maybe", is_set).drop("_word", "_bits")
