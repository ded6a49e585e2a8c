"""Append-only warehouse tables written by micro-batches.

Late rows must never be dropped, so a watermark could never evict streaming state. State is
therefore stored in the warehouse. Each batch appends new versions or signed deltas, sorted by key,
which are merged on read. Small folders are compacted as they accumulate, but a large one is only
included once the newer folders total half its size. This keeps both the folder count and the write
amplification logarithmic.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldomart.operators.joins import lookup
from saldomart.operators.rows import first_per_key
from saldomart.storage.scratch import materialize
from saldomart.storage.warehouse import Draft, Release

MAX_UNCOMPACTED_FOLDERS = 8
_NUM_KEY_RANGES = 32


def filter_by_batch_ranges(
    df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Keep rows where ``column`` is null or within a few ranges covering the batch's values.

    The predicate is pushed down to the scan, which skips most files if sorted by that column.
    """
    values_df = (
        batch_df.select(column)
        .dropna()
        .distinct()
        .repartitionByRange(_NUM_KEY_RANGES, column)
    )
    ranges = (
        values_df.groupBy(F.spark_partition_id())
        .agg(F.min(column), F.max(column))
        .collect()
    )
    predicates = (F.col(column).between(low, high) for _, low, high in ranges)
    return df.filter(reduce(or_, predicates, F.isnull(column)))


@dataclass(frozen=True)
class LiveTable:
    """An append-only table whose rows are read back unchanged."""

    name: str
    keys: tuple[str, ...] = ()

    def read(self, release: Release) -> DataFrame:
        """Return the current rows."""
        return self.resolve(release.read(self.name))

    def read_for(self, release: Release, batch_df: DataFrame) -> DataFrame:
        """Return the current rows for only the keys in ``batch_df``."""
        pruned_df = filter_by_batch_ranges(
            release.read(self.name), batch_df, self.keys[0]
        )
        return self.resolve(
            lookup(pruned_df, batch_df.select(*self.keys), self.keys, "left_semi")
        )

    def has_rows(self, release: Release) -> bool:
        """Return whether any data has been appended."""
        return self.name in release.tables and bool(release.tables[self.name].folders)

    def resolve(self, df: DataFrame) -> DataFrame:
        """Resolve appended rows to their current state; a no-op unless overridden."""
        return df

    def append(self, draft: Draft, df: DataFrame) -> None:
        """Append rows and compact the newest folders if the folder limit is exceeded."""
        draft.append(self.name, df.orderBy(*self.keys) if self.keys else df)
        if len(draft.tables[self.name].folders) <= MAX_UNCOMPACTED_FOLDERS:
            return
        sizes = draft.folder_bytes(self.name)
        num_folders = 1
        while num_folders < len(sizes) and sizes[-num_folders - 1] <= 2 * sum(
            sizes[-num_folders:]
        ):
            num_folders += 1
        if num_folders > 1:
            draft.merge_last_folders(self.name, num_folders, self._merged)

    def _merged(self, df: DataFrame) -> DataFrame:
        return (
            self.resolve(df).orderBy(*self.keys) if self.keys else df.hint("rebalance")
        )


@dataclass(frozen=True)
class KeyedTable(LiveTable):
    """A table deduplicated on a single non-null, increasing numeric key.

    Keeps the first row per key in ``version`` order, or the last if ``latest`` is set.
    """

    version: tuple[str, ...] = ("row_no",)
    latest: bool = False

    def resolve(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, self._best_first())

    def merge(self, draft: Draft, batch_df: DataFrame) -> DataFrame:
        """Upsert rows that are new or supersede the stored version, and return the changes.

        Appended rows have ``sign`` 1 in the result, and the rows they supersede have ``sign`` -1.
        """
        (key,), max_key_mark = self.keys, f"{self.name}.highest_key"
        incoming_df = materialize(self.resolve(batch_df.dropna(subset=[key])))
        changes_df = incoming_df.withColumn("sign", F.lit(1))
        max_key = draft.marks.get(max_key_mark)
        if max_key is not None:
            existing_df = self.read_for(
                draft, incoming_df.filter(F.col(key) <= max_key)
            )
            candidates_df = changes_df.unionByName(
                existing_df.withColumn("sign", F.lit(-1))
            )
            # There are at most two rows per key; ties keep the existing row.
            window = Window.partitionBy(key).orderBy(*self._best_first(), "sign")
            ranked_df = candidates_df.withColumn(
                "wins", F.row_number().over(window) == 1
            )
            changes_df = materialize(ranked_df.filter("wins = (sign = 1)").drop("wins"))
        self.append(draft, changes_df.filter("sign = 1").drop("sign"))
        draft.marks[max_key_mark] = incoming_df.agg(
            F.greatest(F.max(key), F.lit(max_key))
        ).first()[0]
        return changes_df

    def _best_first(self) -> list:
        return [F.desc(column) if self.latest else column for column in self.version]


@dataclass(frozen=True)
class TotalsTable(LiveTable):
    """A table of running aggregates grouped by ``keys``.

    Columns in ``sums`` are summed, and columns in ``minima`` keep their minimum. A group is
    dropped when all its sums are zero and all its minima are null.
    """

    sums: tuple[str, ...] = ()
    minima: tuple[str, ...] = ()

    def resolve(self, df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        aggregated_df = df.groupBy(*self.keys).agg(
            *(
                F.zeroifnull(F.sum(name)).cast(dtypes[name]).alias(name)
                for name in self.sums
            ),
            *(F.min(name).alias(name) for name in self.minima),
        )
        keep_conditions = [
            *(F.col(name) != 0 for name in self.sums),
            *map(F.isnotnull, self.minima),
        ]
        return aggregated_df.filter(reduce(or_, keep_conditions))

    def add(self, draft: Draft, amounts_df: DataFrame) -> DataFrame:
        """Aggregate signed amounts by key, then append and return the resulting deltas."""
        delta_df = materialize(self.resolve(amounts_df))
        self.append(draft, delta_df)
        return delta_df
