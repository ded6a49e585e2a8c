"""Many-to-one joins against tables with one row per key."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldomart.operators.rows import as_list, stack_expr, union_all

# Hot key detection samples one in this many rows.
SAMPLE_STEP = 100
# Lower sampled counts are noise, and too small to cause meaningful skew.
_MIN_HOT_KEY_COUNT = 10
_SALT_BUCKETS_PER_PARTITION = 4
_MIN_SALT_BUCKETS = 64

# Column name -> {key that would overload a shuffle partition: number of salt buckets}.
HotKeys = defaultdict[str, dict[str, int]]


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the columns of ``lookup_df`` to ``df`` using a null-safe join.

    No broadcast hint is applied: Spark broadcasts ``lookup_df`` if it is below the session's
    threshold and shuffles otherwise. In a shuffle join, adaptive query execution splits partitions
    skewed by a hot or null key, but only if both inputs come directly from their own shuffle and
    no downstream step relies on the join's partitioning. A plain equi-join next to an aggregation
    on the same key does not qualify. The null-safe comparison partitions on expressions that no
    adjacent step shares, so skew join optimization is always available.
    """
    return _join_with_aliased_keys(
        df,
        lookup_df,
        as_list(on),
        [_null_safe_key_condition(key) for key in as_list(on)],
        how,
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    row_id: str,
    hot_keys: Mapping[str, int] | None = None,
) -> DataFrame:
    """Perform a left ``lookup`` salted by ``row_id``. The first join key must be a cleaned code.

    Rows with a null first key match nothing and can go to any partition. Each key in ``hot_keys``
    is split into the given number of salt buckets, and its ``lookup_df`` rows are replicated to
    each. The salt is a separate numeric join key, which avoids per-row string concatenation.
    """
    first_key, *other_keys = as_list(on)
    left_bucket, right_bucket = F.lit(0), F.lit(0)
    if hot_keys:
        # Check isin first: Spark scans maps linearly but uses a hash set for long literal lists.
        bucket_counts = F.map_from_arrays(
            F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
        )
        num_buckets = F.when(
            F.col(first_key).isin(list(hot_keys)), bucket_counts[F.col(first_key)]
        ).otherwise(1)
        left_bucket = F.pmod(F.hash(row_id), num_buckets)
        right_bucket = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    base_salt = F.hash(first_key).cast("bigint")
    salt = F.when(F.isnull(first_key), F.xxhash64(row_id)).otherwise(
        base_salt + left_bucket
    )
    lookup_df = lookup_df.withColumn("_salt", right_bucket).withColumn(
        "_salt", base_salt + F.col("_salt")
    )
    condition = [
        salt == F.col("_salt"),
        F.col(first_key) == F.col(_right_key_alias(first_key)),
        *map(_null_safe_key_condition, other_keys),
    ]
    return _join_with_aliased_keys(df, lookup_df, as_list(on), condition, "left").drop(
        "_salt"
    )


def hot_codes(*tables: DataFrame) -> HotKeys:
    """Detect hot keys in every column of the tables, in one pass over a sample of each.

    Sampling affects only how well a join is balanced, never its result.
    """
    samples = []
    for table_no, df in enumerate(tables):
        stack_rows = [f"{table_no}, '{column}', `{column}`" for column in df.columns]
        sample = df.sample(1 / SAMPLE_STEP, seed=0)
        samples.append(
            sample.selectExpr(stack_expr(stack_rows, "table_no, column_name, code"))
        )
    return find_hot_keys(
        union_all(samples).groupBy("table_no", "column_name", "code").count()
    )


def find_hot_keys(counts: DataFrame) -> HotKeys:
    """Return the keys whose count exceeds half the average shuffle partition size.

    ``counts`` has the columns ``table_no, column_name, code, count``. The number of hot keys per
    column is at most twice the number of partitions.
    """
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_cols = ["table_no", "column_name"]
    partition_sizes = counts.groupBy(*group_cols).agg(
        (F.sum("count") / num_partitions).alias("share")
    )
    skewed = counts.join(F.broadcast(partition_sizes), group_cols).filter(
        f"2 * count > share and if(code is null, 0, count) >= {_MIN_HOT_KEY_COUNT}"
    )
    hot_keys: HotKeys = defaultdict(dict)
    skew_ratios = skewed.selectExpr("count / share", "column_name", "code").collect()
    for ratio, column, key in sorted(skew_ratios, reverse=True):
        hot_keys[column].setdefault(
            key, max(_MIN_SALT_BUCKETS, math.ceil(_SALT_BUCKETS_PER_PARTITION * ratio))
        )
    return hot_keys


def upsert(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Insert new keys and update existing ones; a null never overwrites an existing value.

    Both inputs must have unique, non-null keys. Columns missing from ``incoming`` are unchanged.
    """
    aliases = {name: f"_incoming_{name}" for name in incoming.columns if name != key}
    joined = existing.join(incoming.withColumnsRenamed(aliases), key, "full")
    merged = joined.withColumns(
        {name: F.coalesce(alias, name) for name, alias in aliases.items()}
    )
    return merged.select(*existing.columns)


def _right_key_alias(key: str) -> str:
    return f"_table_{key}"


def _null_safe_key_condition(key: str) -> Column:
    return F.expr(f"`{key}`").eqNullSafe(F.col(_right_key_alias(key)))


def _join_with_aliased_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    condition: list[Column],
    how: str,
) -> DataFrame:
    """Join on a condition that references ``lookup_df``'s keys by their ``_right_key_alias``."""
    aliases = {key: _right_key_alias(key) for key in keys}
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
