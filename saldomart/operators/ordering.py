"""Row numbers and running sums over ordered data that is too large for a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldomart.operators.joins import lookup
from saldomart.storage.scratch import checkpoint

# The lower bits of ``monotonically_increasing_id`` hold the row index; the rest, the partition id.
_INDEX_BITS = 33


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``, and optionally running sums.

    ``running`` maps each new column to the column it sums, up to and including the current row.
    ``order_by`` must uniquely order the rows within a group.

    A window over the group would send a skewed group, or the whole table, through one task.
    Instead, the data is range-partitioned, each partition is numbered independently, and a group
    that spans several partitions is offset by its totals from the preceding ones.
    """
    if not group_by and not running:
        return _with_global_row_number(df, output_col, order_by)
    addends = {output_col: F.lit(1)} | {
        target: F.zeroifnull(source) for target, source in (running or {}).items()
    }
    partition_keys = ["_slice", *group_by]

    # Range boundaries come from sampling, so checkpoint to give all consumers the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    num_partitions = max(partitioned.rdd.getNumPartitions(), 1)

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = {
        column: F.sum(addend).over(running_window) for column, addend in addends.items()
    }
    # Hash partitioning would put several ranges into one task and leave other tasks idle.
    with_local_sums = partitioned.repartitionById(num_partitions, "_slice").withColumns(
        local_sums
    )

    # Each group has one row per partition here, so this window is small even with a single group.
    offset_cols = {column: f"_carried_{column}" for column in addends}
    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(addend).alias(column) for column, addend in addends.items()))
        .select(
            *partition_keys,
            *(
                F.sum(column).over(preceding).alias(offset)
                for column, offset in offset_cols.items()
            ),
        )
        .dropna(subset=[offset_cols[output_col]])
    )
    # Safe to broadcast: only a partition's first group can continue from an earlier partition,
    # so there is at most one offset row per partition.
    joined = lookup(with_local_sums, F.broadcast(offsets), partition_keys)
    totals = {
        column: F.col(column) + F.zeroifnull(offset)
        for column, offset in offset_cols.items()
    }
    return joined.withColumns(totals).drop("_slice", *offset_cols.values())


def top_n_per_group(
    df: DataFrame,
    output_col: str,
    n: int,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered in ``output_col``.

    Up to the window group limit threshold, Spark truncates each group before the shuffle. Larger
    limits use the range-partitioned ``with_row_number``.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= threshold:
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        numbered = df.withColumn(output_col, F.row_number().over(window))
    else:
        numbered = with_row_number(df, output_col, order_by, group_by)
    return numbered.filter(F.col(output_col) <= n).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def _with_global_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Number all rows in one shuffle by adding a partition offset to each row's local index."""
    indexed = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _INDEX_BITS).cast("int")
    row_index = F.col(output_col) % 2**_INDEX_BITS
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return indexed.withColumn(output_col, offset_array[partition_id] + row_index)
