"""Exact deduplication using Grace hash partitioning.

Records are spilled to shared storage and partitioned by a hash of their text. Buckets that fit in
memory are deduplicated with an open-addressing hash table that compares full texts, so hash
collisions cannot cause false matches. Oversized buckets are spilled again and repartitioned with a
new hash until all fit. Identical texts always hash to the same bucket, so duplicates are merged
locally before each spill.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldomart.llm.batches import lengths_to_offsets, to_list_array, as_contiguous_array
from saldomart.llm.columns import doc_id, utf8_bytes
from saldomart.operators.rows import union_all
from saldomart.storage.scratch import materialize

BUCKET_BYTES = 16 << 20
# Per-record memory overhead in a task, excluding the text and other columns.
_RECORD_BYTES = 200
_RESULT_COLUMNS = ("keep_id", "group_size", "text_sha256")


class _SpillLevel(NamedTuple):
    """One recursion level: its spill and the deduplicated records of buckets that fit in memory."""

    spill: DataFrame
    settled: DataFrame


def exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every input row.

    Texts are compared byte for byte, with null treated as empty. In each duplicate group, only the
    row with the largest id is ``kept``; null ids rank lowest. Identical rows all count towards
    ``group_size``, but only one of them is kept. A task holds ``bucket_bytes`` of text at a time,
    or a few texts if they exceed that size.
    """
    result_dfs = []
    for level in reversed(
        _partition(
            _deduplicate_batches(documents.select("doc_id", "text")), bucket_bytes
        )
    ):
        digest = F.sha2("content", 256)
        deduplicated_df = level.settled.withColumns(
            {"text_sha256": digest, "kept": F.lit(True)}
        )
        level_results_df = union_all(
            [*result_dfs, _propagate_to_members(deduplicated_df)]
        )
        result_dfs = [
            _propagate_to_members(
                level.spill.select("record", "members").join(level_results_df, "record")
            )
        ]
    return result_dfs[0].selectExpr(
        "record as doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all their columns.

    Ties between rows with the same id and text are broken deterministically by the other columns.
    """
    deduplicated_df = union_all(
        level.settled
        for level in _partition(_deduplicate_batches(documents), bucket_bytes)
    )
    text = F.when(F.col("document.text").isNotNull(), F.col("content").cast("string"))
    restored_document = F.col("document").withField("text", text)
    return deduplicated_df.select(restored_document.alias("document")).select(
        "document.*"
    )


def find_first_occurrences(
    contents: Sequence[bytes],
    hash_of: Callable[[bytes], int] = xxhash.xxh3_64_intdigest,
) -> np.ndarray:
    """Return the index of the first occurrence of each value in ``contents``.

    Uses a linear-probing hash table with a load factor below 0.5.
    """
    mask = (1 << (2 * len(contents)).bit_length()) - 1
    slots = [-1] * (mask + 1)
    first_indices = np.empty(len(contents), np.int64)
    for index, content in enumerate(contents):
        slot = hash_of(content) & mask
        while slots[slot] >= 0 and contents[slots[slot]] != content:
            slot = (slot + 1) & mask
        if slots[slot] < 0:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


def _deduplicate_batches(documents: DataFrame) -> DataFrame:
    """Deduplicate texts within each Arrow batch, collecting their document ids in ``members``."""
    # The text is stored in ``content``; the struct field only records whether it was null.
    document = F.struct("*").withField("text", F.when(F.col("text").isNotNull(), ""))
    records_df = documents.select(
        doc_id().alias("record"),
        utf8_bytes().alias("content"),
        doc_id().alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        document.alias("document"),
        F.xxhash64(document.cast("string")).alias("tie_break"),
    )

    def merge_batch_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _merge_duplicates(pa.table(batch)).to_batches()

    return records_df.mapInArrow(merge_batch_duplicates, _merged_schema(records_df))


def _partition(
    records: DataFrame, bucket_bytes: int, depth: int = 0
) -> list[_SpillLevel]:
    """Spill ``records``, deduplicate the buckets that fit in memory, and recurse on the rest."""
    record_size = (
        F.length("content")
        + F.octet_length(F.col("document").cast("string"))
        + _RECORD_BYTES
    )
    spill_columns = {
        "record": F.monotonically_increasing_id(),
        "hash": F.xxhash64(F.lit(depth), "content"),
        "bytes": record_size,
    }
    spill_df = materialize(records.withColumns(spill_columns))
    spilled_bytes = spill_df.agg(F.sum("bytes")).first()[0] or 0
    shuffle_partitions = int(
        spill_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(
        8 * shuffle_partitions, math.ceil(2 * spilled_bytes / bucket_bytes)
    )
    bucketed_df = spill_df.withColumn("bucket", F.pmod("hash", F.lit(num_buckets)))

    # With fewer splits than records, some duplicates always merge, so the recursion terminates.
    num_splits = F.least(
        F.ceil(F.sum("bytes") / bucket_bytes), F.floor(F.count("*") / 2)
    )
    oversized_df = materialize(
        bucketed_df.groupBy("bucket")
        .agg(num_splits.alias("pieces"))
        .filter("pieces > 1")
    )
    bucketed_df = bucketed_df.drop("members", "hash", "bytes")
    if oversized_df.isEmpty():
        return [_SpillLevel(spill_df, _merge_buckets(bucketed_df))]

    within_limit_df = bucketed_df.join(oversized_df, "bucket", "left_anti")
    split_key = F.xxhash64("bucket", F.pmod(F.xxhash64("record"), "pieces"))
    overflow_df = (
        bucketed_df.join(oversized_df, "bucket")
        .withColumn("bucket", split_key)
        .drop("pieces")
    )
    deeper_levels = _partition(_merge_buckets(overflow_df), bucket_bytes, depth + 1)
    return [_SpillLevel(spill_df, _merge_buckets(within_limit_df)), *deeper_levels]


def _merge_buckets(records: DataFrame) -> DataFrame:
    merged_df = records.groupBy("bucket").applyInArrow(
        _merge_duplicates, _merged_schema(records)
    )
    return merged_df.drop("bucket")


def _merged_schema(records: DataFrame):
    members = F.lit(None).cast("array<long>")
    return records.drop("record").withColumn("members", members).schema


def _merge_duplicates(records: pa.Table) -> pa.Table:
    """Keep the top-ranked record per text; ``members`` lists its id, then its duplicates' ids."""
    sort_keys = [
        ("keep_id", "descending"),
        ("tie_break", "descending"),
        ("record", "descending"),
    ]
    sorted_indices = pc.sort_indices(records, sort_keys).to_numpy()
    contents = records["content"].to_numpy()[sorted_indices]
    first_indices = find_first_occurrences(contents.tolist())
    keep_indices, counts = np.unique(first_indices, return_counts=True)
    member_indices = sorted_indices[np.argsort(first_indices, kind="stable")]
    offsets = lengths_to_offsets(counts)
    group_sizes = np.add.reduceat(
        records["group_size"].to_numpy()[member_indices], offsets[:-1]
    )

    merged = records.drop_columns("record").take(sorted_indices[keep_indices])
    merged = merged.set_column(
        merged.column_names.index("group_size"), "group_size", [group_sizes]
    )
    return merged.append_column(
        "members",
        to_list_array(
            as_contiguous_array(records["record"].take(member_indices)), offsets
        ),
    )


def _propagate_to_members(merged_df: DataFrame) -> DataFrame:
    """Propagate each merged record's result to its members; only the first member can be kept."""
    members_df = merged_df.select(
        F.posexplode("members").alias("place", "record"), "kept", *_RESULT_COLUMNS
    )
    return members_df.selectExpr(
        "record", "kept and place = 0 as kept", *_RESULT_COLUMNS
    )
