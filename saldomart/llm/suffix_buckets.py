"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007) and anchor selection."""

import numpy as np

from saldomart.llm.batches import mix64, run_start_mask

_GRAM_BYTES = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Hashing in chunks of this many bytes keeps the intermediate arrays in the CPU cache.
_STEP_BYTES = 1 << 15


def sort_suffixes(
    data: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by group and first ``depth`` bytes; return the suffix array and bucket pointers.

    Suffixes are initially bucketed by their first q bytes. A suffix's bucket pointer is the index
    where its bucket starts in the array, so pointers sort in the same order as bucket prefixes.
    Each pass sorts every bucket that still holds multiple suffixes by the pointers at a fixed
    offset ahead. The updated pointers are the next pass's sort keys, doubling the sorted depth.

    Two suffixes whose first ``depth`` bytes lie within one group end up in the same bucket if and
    only if those bytes are equal.
    """
    count = len(data)
    sorted_depth = min(_GRAM_BYTES, depth)
    padded = np.append(data, np.zeros(sorted_depth, np.uint8))
    keys = groups.astype(np.int64)
    for offset in range(sorted_depth):
        keys = keys << 8 | padded[offset : offset + count]

    suffixes = np.arange(count, dtype=np.int32)
    pointers = np.full(count + depth, -1, np.int32)
    positions = np.arange(count, dtype=np.int32)
    while True:
        order = np.argsort(keys)
        active_suffixes = suffixes[positions[order]]
        is_bucket_start = run_start_mask(keys[order])
        suffixes[positions] = active_suffixes
        pointers[active_suffixes] = np.maximum.accumulate(
            np.where(is_bucket_start, positions, 0)
        )
        is_tied = ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        positions = positions[is_tied]
        active_suffixes = active_suffixes[is_tied]
        offset = min(sorted_depth, depth - sorted_depth)
        if not offset or not len(positions):
            return suffixes, pointers[:count]
        keys = (pointers[active_suffixes].astype(np.int64) << 32) + pointers[
            active_suffixes + offset
        ]
        sorted_depth += offset


def window_anchors(
    data: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the anchor hash at each.

    A window's anchor (minimizer) is its leftmost substring of ``anchor_length`` bytes with the
    lowest-ranked hash. Identical windows therefore have the same anchor at the same offset, and
    adjacent windows usually share an anchor.
    """
    offset_bits = np.uint64((_STEP_BYTES + window).bit_length())
    offsets = np.arange(_STEP_BYTES + window, dtype=np.uint64)
    chunk_results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(data) - window + 1, _STEP_BYTES):
        hashes = _gram_hashes(
            data[start : start + _STEP_BYTES + window - 1], anchor_length
        )
        ranks = hashes << offset_bits | offsets[: len(hashes)]
        min_ranks = _sliding_minimum(ranks, window - anchor_length + 1)
        change_points = np.flatnonzero(run_start_mask(min_ranks))
        positions = (min_ranks[change_points] % (np.uint64(1) << offset_bits)).astype(
            np.int64
        )
        chunk_results.append(
            np.stack(
                [
                    start + change_points,
                    start + positions,
                    hashes[positions].view(np.int64),
                ]
            )
        )
    change_points, positions, anchors = np.concatenate(chunk_results, axis=1)
    is_new_position = run_start_mask(positions)
    return change_points[is_new_position], anchors[is_new_position]


def _gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes, width = data + _HASH_MULTIPLIER, 1
    while width < length:
        step = min(width, length - width)
        left = hashes[:-step] * _HASH_MULTIPLIER
        hashes = (left ^ left >> np.uint64(29)) + hashes[step:]
        width = width + step
    return mix64(hashes)


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
