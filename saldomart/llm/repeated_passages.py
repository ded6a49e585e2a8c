"""Exact substring deduplication using a partitioned suffix array.

Only suffixes that match over a full window matter, and those share an anchor (minimizer): the
smallest hash of a shorter substring within the window. The suffix array is therefore partitioned
by anchor. Consecutive windows with the same anchor are shuffled as a single text fragment.

1. Hash-partition documents into blocks, co-locating small duplicate groups, and emit their anchors.
2. Find the anchors shared between blocks. A window whose anchor occurs once overall is unique.
3. Group the fragments of each recurring anchor, locally if only one block has it. Bucket-pointer
   refinement sorts their suffixes on the actual bytes; all but a bucket's first window are repeats.
4. Shuffle the repeats back to their blocks and remove them from the texts.

Hashes only decide where bytes are compared, so a collision cannot change the result. Fragments are
deduplicated before each shuffle, and a skewed anchor too large for one task is split by window.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from saldomart.llm.batches import (
    lengths_to_offsets,
    from_byte_buffer,
    slices_by_size,
    to_list_array,
    concat_ranges,
    run_start_mask,
    to_byte_buffer,
    as_contiguous_array,
    hash_words,
)
from saldomart.llm.columns import doc_id, utf8_bytes
from saldomart.llm.groups import with_bloom_filter_flag
from saldomart.llm.suffix_buckets import sort_suffixes, window_anchors
from saldomart.storage.scratch import materialize

_BLOCKS_PER_SHARD = 8
_FRAGMENT_WINDOWS = 1024
_SORT_BYTES = 1 << 17
_SPLIT_WINDOWS = 1 << 16

# ``place`` is the byte offset within the block's texts. ``text`` is null for a confirmed repeat.
_FRAGMENT_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "doc_id": pa.int64(),
        "tag": pa.int64(),
        "block": pa.int32(),
        "place": pa.int32(),
        "length": pa.int32(),
        "text": pa.binary(),
    }
)
_OWNER_COLUMNS = ["doc_id", "tag", "block"]
_CORPUS_ORDER = [("doc_id", "ascending"), ("tag", "ascending"), ("place", "ascending")]
_REPEAT_SCHEMA = pa.schema(
    {"block": pa.int32(), "place": pa.int32(), "length": pa.int32()}
)


@dataclass(frozen=True)
class Settings:
    """``window`` is the minimum repeat length in bytes. The other fields do not affect the result.

    Longer anchors recur less often by chance but produce shorter fragments. A task needs about 50
    times ``block_bytes`` or its longest text in memory, and more if most anchors are skewed.
    """

    window: int = 100
    anchor: int = 40
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if not 0 < self.anchor <= self.window:
            raise ValueError("The anchor must fit into the window.")

    @property
    def crowd_bytes(self) -> int:
        """Skew threshold: the size at which a duplicate group or an anchor's fragments are split."""
        return self.block_bytes // 4


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor, with byte ranges and occurrence counts."""

    anchors: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    occurrences: np.ndarray


def remove_repeated_passages(
    documents: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Remove repeated passages and return ``doc_id, n_bytes, removed, remaining`` for every row.

    A byte is removed if it is covered by a window that also occurs earlier in the input: in a
    document with a smaller id, or at a lower offset in the same one. Windows never span documents.
    ``removed`` lists the maximal removed spans as byte offsets, end exclusive. ``remaining`` is
    binary because a span boundary may fall inside a multi-byte character.

    Null text is treated as empty, and text shorter than the window is unchanged. Null ids sort
    last. Rows with the same id are ordered by text hash, and a duplicate row counts as a later
    occurrence.
    """
    texts = documents.select(doc_id(), utf8_bytes()).withColumn(
        "tag", F.xxhash64("text")
    )
    group_bytes = F.sum(F.length("text") + settings.window).alias("bytes")
    duplicate_groups = materialize(texts.groupBy("tag").agg(group_bytes))
    skewed_groups = duplicate_groups.where(F.col("bytes") >= settings.crowd_bytes)
    corpus_bytes = duplicate_groups.agg(F.sum("bytes")).first()[0] or 1
    partition_count = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Cap the partition count so that a small corpus does not launch hundreds of Python tasks.
    partition_count = min(
        partition_count, math.ceil(4 * corpus_bytes / settings.crowd_bytes)
    )
    block_count = partition_count * math.ceil(
        corpus_bytes / settings.block_bytes / partition_count
    )
    shard_count = max(partition_count, block_count // _BLOCKS_PER_SHARD)

    def repartition_and_group(df: DataFrame, id_column: str) -> GroupedData:
        return df.repartitionById(partition_count, id_column).groupBy(id_column)

    def group_by_block() -> GroupedData:
        """Group texts by block. All three calls build the same plan, so Spark reuses the shuffle."""
        partition_key = F.when(F.col("maybe"), F.xxhash64("doc_id", "tag")).otherwise(
            F.col("tag")
        )
        block_id = F.pmod(partition_key, F.lit(block_count)).cast("int")
        keyed_texts = (
            with_bloom_filter_flag(texts, skewed_groups, "tag")
            .withColumn("block", block_id)
            .drop("maybe")
        )
        return repartition_and_group(keyed_texts, "block")

    block_anchors = group_by_block().applyInArrow(
        lambda block: _partition_anchors(block, shard_count, settings),
        "shard int, anchors array<long>, bytes array<int>, block int",
    )
    shared_anchors = repartition_and_group(block_anchors, "shard").applyInArrow(
        lambda shard: _find_shared_anchors(shard, settings),
        "block int, anchors array<long>, crowded array<boolean>",
    )
    blocks_with_anchors = group_by_block().cogroup(
        repartition_and_group(shared_anchors, "block")
    )
    fragments = blocks_with_anchors.applyInArrow(
        lambda block, anchors: _emit_fragments(block, anchors, settings),
        from_arrow_schema(_FRAGMENT_SCHEMA),
    )
    repeats = (
        fragments.repartition(partition_count, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            lambda batches: _find_repeats(batches, settings.window),
            from_arrow_schema(_REPEAT_SCHEMA),
        )
    )
    base_schema = (
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>"
    )
    blocks_with_repeats = group_by_block().cogroup(
        repartition_and_group(repeats, "block")
    )
    return blocks_with_repeats.applyInArrow(
        _remove_repeats, f"{base_schema}, remaining binary"
    )


def _sort_block(block: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Sort a block so offsets agree across stages; return it with its bytes and text offsets."""
    block = block.sort_by(
        [("doc_id", "ascending"), ("tag", "ascending"), ("text", "ascending")]
    )
    return block, *to_byte_buffer(block["text"])


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, settings: Settings
) -> _AnchorRuns:
    change_points, anchors = window_anchors(data, settings.window, settings.anchor)
    has_window = np.diff(offsets) >= settings.window
    range_starts = offsets[:-1][has_window]
    range_stops = offsets[1:][has_window] - settings.window + 1
    boundaries = np.sort(
        np.concatenate(
            [change_points[run_start_mask(anchors)], range_starts, range_stops]
        )
    )
    within_text = range_starts.searchsorted(
        boundaries[:-1], "right"
    ) > range_stops.searchsorted(boundaries[:-1], "right")
    run_starts = boundaries[:-1][within_text]
    window_counts = np.diff(boundaries)[within_text]

    # Split long runs, because periodic text can keep the same anchor indefinitely.
    fragment_counts = -(-window_counts // _FRAGMENT_WINDOWS)
    offsets_in_run = (
        concat_ranges(np.zeros_like(fragment_counts), fragment_counts)
        * _FRAGMENT_WINDOWS
    )
    positions = np.repeat(run_starts, fragment_counts) + offsets_in_run
    window_counts = np.minimum(
        np.repeat(window_counts, fragment_counts) - offsets_in_run, _FRAGMENT_WINDOWS
    )
    first_change = change_points.searchsorted(positions, "right") - 1
    occurrences = change_points.searchsorted(positions + window_counts) - first_change
    return _AnchorRuns(
        anchors[first_change],
        positions,
        window_counts + settings.window - 1,
        occurrences,
    )


def _partition_anchors(
    block: pa.Table, shard_count: int, settings: Settings
) -> pa.Table:
    """Return the block's anchors and their fragment sizes in bytes, one row of lists per shard."""
    runs = _find_anchor_runs(*_sort_block(block)[1:], settings)
    anchors, inverse = np.unique(runs.anchors, return_inverse=True)
    sizes = (
        np.bincount(inverse, runs.lengths)
        .clip(max=settings.crowd_bytes)
        .astype(np.int32)
    )
    by_shard = _group_into_lists(
        "shard", anchors % shard_count, anchors=anchors, bytes=sizes
    )
    return by_shard.append_column("block", pa.repeat(block["block"][0], len(by_shard)))


def _find_shared_anchors(shard: pa.Table, settings: Settings) -> pa.Table:
    """Return each block's anchors that also occur in another block, flagging the skewed ones."""
    anchors, sizes = (
        as_contiguous_array(shard[name]).flatten().to_numpy()
        for name in ("anchors", "bytes")
    )
    block_ids = np.repeat(
        shard["block"].to_numpy(), pc.list_value_length(shard["anchors"]).to_numpy()
    )
    _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[inverse]
    is_skewed = (np.bincount(inverse, sizes) >= settings.crowd_bytes)[inverse]
    return _group_into_lists(
        "block",
        block_ids[is_shared],
        anchors=anchors[is_shared],
        crowded=is_skewed[is_shared],
    )


def _group_into_lists(
    key_name: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Group by an integer key and collect the values of each column into a list."""
    order = np.argsort(keys)
    distinct_keys, counts = np.unique(keys, return_counts=True)
    offsets = lengths_to_offsets(counts)
    list_columns = {
        column: to_list_array(values[order], offsets)
        for column, values in columns.items()
    }
    return pa.table({key_name: distinct_keys.astype(np.int32)} | list_columns)


def _emit_fragments(block: pa.Table, shared: pa.Table, settings: Settings) -> pa.Table:
    """Return the fragments that need cross-block comparison, plus the repeats found locally."""
    block, data, offsets = _sort_block(block)
    runs = _find_anchor_runs(data, offsets, settings)
    shared_anchors = as_contiguous_array(shared["anchors"]).flatten()
    skewed_anchors = shared_anchors.filter(
        as_contiguous_array(shared["crowded"]).flatten()
    )

    def build_fragments(
        anchors, positions: np.ndarray, lengths: np.ndarray, texts: pa.Array
    ) -> pa.Table:
        doc_keys = block.select(_OWNER_COLUMNS).take(
            offsets.searchsorted(positions, "right") - 1
        )
        return pa.table(
            [anchors, *doc_keys.columns, positions, lengths, texts],
            schema=_FRAGMENT_SCHEMA,
        )

    repeats = []

    def deduplicate(candidates: pa.Table) -> pa.Table:
        distinct, duplicates = _split_duplicate_fragments(candidates)
        repeats.extend(duplicates.to_batches())
        return distinct

    _, inverse = np.unique(runs.anchors, return_inverse=True)
    is_recurring = (np.bincount(inverse, runs.occurrences) > 1)[inverse]
    is_recurring |= np.asarray(pc.is_in(runs.anchors, shared_anchors))
    anchors, positions, lengths, _ = (column[is_recurring] for column in runs)
    recurring = deduplicate(
        build_fragments(
            anchors, positions, lengths, _slice_bytes(data, positions, lengths)
        )
    )
    is_shared = pc.is_in(recurring["anchor"], shared_anchors)
    is_skewed = pc.is_in(recurring["anchor"], skewed_anchors)
    repeats.extend(
        _find_repeated_windows(recurring.filter(pc.invert(is_shared)), settings.window)
    )
    outputs = [recurring.filter(pc.and_not(is_shared, is_skewed))]

    # Spread out skewed anchors by emitting one fragment per window, keyed by the full window hash.
    skewed = recurring.filter(is_skewed)
    starts = concat_ranges(
        skewed["place"].to_numpy(), skewed["length"].to_numpy() - settings.window + 1
    )
    for chunk_start in range(0, len(starts), _SPLIT_WINDOWS):
        positions = starts[chunk_start : chunk_start + _SPLIT_WINDOWS]
        lengths = np.full(len(positions), settings.window)
        texts = _slice_bytes(data, positions, lengths)
        anchors = hash_words(texts).view(np.int64)
        outputs.append(deduplicate(build_fragments(anchors, positions, lengths, texts)))

    # Confirmed repeats only pass through the shuffle, so their anchor value is arbitrary.
    _, starts, ends = _compute_repeat_coverage(
        pa.Table.from_batches(repeats, _REPEAT_SCHEMA), offsets
    )
    outputs.append(
        build_fragments(
            starts, starts, ends - starts, pa.nulls(len(starts), pa.binary())
        )
    )
    return pa.concat_tables(outputs)


def _slice_bytes(
    data: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    content = data.tobytes()
    bounds = zip(positions.tolist(), (positions + lengths).tolist())
    return pa.array([content[start:stop] for start, stop in bounds], pa.binary())


def _split_duplicate_fragments(fragments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return first occurrences, sorted by anchor and position, and their duplicates as repeats."""
    fragments = fragments.sort_by([("anchor", "ascending"), *_CORPUS_ORDER])
    text_ids = (
        as_contiguous_array(fragments["text"]).dictionary_encode().indices.to_numpy()
    )
    is_first = run_start_mask(np.maximum.accumulate(text_ids))
    return fragments.filter(is_first), fragments.select(_REPEAT_SCHEMA.names).filter(
        ~is_first
    )


def _find_repeats(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeats in a stream of fragment batches, which must be sorted by anchor."""
    pending = _FRAGMENT_SCHEMA.empty_table()
    for batch in batches:
        yield batch.select(_REPEAT_SCHEMA.names).filter(batch["text"].is_null())
        candidates = (
            pa.table(batch).cast(_FRAGMENT_SCHEMA).filter(batch["text"].is_valid())
        )
        distinct, duplicates = _split_duplicate_fragments(
            pa.concat_tables([pending, candidates])
        )
        yield from duplicates.to_batches()
        anchors = distinct["anchor"].to_numpy()
        last_group_start = np.count_nonzero(anchors < anchors[-1:])
        yield from _find_repeated_windows(distinct[:last_group_start], window)
        pending = distinct[last_group_start:]
    yield from _find_repeated_windows(pending, window)


def _find_repeated_windows(
    fragments: pa.Table, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated windows by sorting the suffixes of a few anchors at a time.

    Fragments must be grouped by anchor and in corpus order within each group.
    """
    is_group_start = run_start_mask(fragments["anchor"].to_numpy())
    group_offsets = np.append(np.flatnonzero(is_group_start), len(fragments))
    for group_slice in slices_by_size(
        lengths_to_offsets(fragments["length"].to_numpy())[group_offsets], _SORT_BYTES
    ):
        row_slice = slice(
            group_offsets[group_slice.start], group_offsets[group_slice.stop]
        )
        chunk = fragments[row_slice]
        data, offsets = to_byte_buffer(chunk["text"])
        lengths = np.diff(offsets)
        _, buckets = sort_suffixes(
            data, np.cumsum(is_group_start[row_slice]).repeat(lengths), window
        )

        starts = concat_ranges(offsets[:-1], lengths - window + 1)
        first_occurrence = np.full(len(data), len(data))
        np.minimum.at(first_occurrence, buckets[starts], starts)
        repeated = starts[first_occurrence[buckets[starts]] < starts]

        fragment_indices = offsets.searchsorted(repeated, "right") - 1
        run_starts = np.flatnonzero(
            run_start_mask(repeated - np.arange(len(repeated)))
            | run_start_mask(fragment_indices)
        )
        positions = (chunk["place"].to_numpy() - offsets[:-1])[
            fragment_indices[run_starts]
        ] + repeated[run_starts]
        span_lengths = np.diff(run_starts, append=len(repeated)) + window - 1
        block_ids = chunk["block"].to_numpy()[fragment_indices[run_starts]]
        yield pa.record_batch(
            [block_ids, positions, span_lengths], schema=_REPEAT_SCHEMA
        )


def _compute_repeat_coverage(
    repeats: pa.Table, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of repeated bytes and its span starts and ends, split at text boundaries."""
    positions = repeats["place"].to_numpy()
    coverage = np.zeros(offsets[-1] + 1, np.int32)
    np.add.at(coverage, positions, np.int32(1))
    np.add.at(coverage, positions + repeats["length"].to_numpy(), np.int32(-1))
    is_repeat = np.cumsum(coverage, out=coverage) > 0
    boundaries = np.union1d(np.flatnonzero(run_start_mask(is_repeat)), offsets)
    return (
        is_repeat[:-1],
        boundaries[:-1][is_repeat[boundaries[:-1]]],
        boundaries[1:][is_repeat[boundaries[:-1]]],
    )


def _remove_repeats(block: pa.Table, repeats: pa.Table) -> pa.Table:
    block, data, offsets = _sort_block(block)
    is_repeat, starts, ends = _compute_repeat_coverage(repeats, offsets)
    span_offsets = starts.searchsorted(offsets)
    text_starts = offsets[:-1].repeat(np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    remaining_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": to_list_array(spans, span_offsets),
            "remaining": from_byte_buffer(data[~is_repeat], remaining_offsets),
        }
    )
