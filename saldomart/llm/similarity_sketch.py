"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from saldomart.llm.batches import mix64, run_start_mask, split_words, hash_words

_EMPTY_BIN = np.iinfo(np.uint64).max
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = 0xFFFFFFFF


class ShingleSets(NamedTuple):
    """The distinct shingles of a batch of texts, as ``(row, id)`` pairs sorted by row.

    Ids identify shingles uniquely, but only within one ``shingle_sets`` call. ``hashes[id]`` is
    stable across calls.
    """

    rows: np.ndarray
    ids: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build ASCII-lowercased shingles of ``width`` words. A shorter text is a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    pad_id = len(words.vocabulary)
    word_hashes = np.append(hash_words(words.vocabulary), np.uint64(0))
    rows = np.append(words.rows, np.full(width, -1))
    word_ids = np.append(words.ids, np.full(width, pad_id))
    is_full_shingle = words.rows == rows[width - 1 : width - 1 + len(words.rows)]
    starts = np.flatnonzero(is_full_shingle | run_start_mask(words.rows))

    # Dictionary-encode the n-grams incrementally: unigrams, then bigrams, and so on.
    shingle_rows = rows[starts]
    ids = word_ids[starts]
    hashes = word_hashes
    for step in range(1, width):
        next_word_ids = np.where(
            rows[starts + step] == shingle_rows, word_ids[starts + step], pad_id
        )
        encoded = pa.array(ids << 32 | next_word_ids).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        hashes = mix64(hashes[distinct >> 32]) + word_hashes[distinct & _LOW_HALF_MASK]
        ids = encoded.indices.to_numpy().astype(np.int64)

    pairs = np.sort(shingle_rows << 32 | ids)
    pairs = pairs[run_start_mask(pairs)]
    sizes = np.bincount(pairs >> 32, minlength=len(texts))
    return ShingleSets(pairs >> 32, pairs & _LOW_HALF_MASK, hashes, sizes)


def compute_sketches(sets: ShingleSets, bins: int, seed: int = 0) -> np.ndarray:
    """Compute a sketch of ``bins`` values for each shingle set.

    Two sketches match in a given bin with probability equal to the sets' Jaccard similarity.

    Each of the first ``bins`` passes assigns every shingle to a bin using a new hash. A bin keeps
    the minimum value from the earliest pass that hits it. Each of the next ``bins`` passes assigns
    all shingles to a single bin, which guarantees that every bin of a non-empty set is filled.
    A set is skipped once its sketch is full, which takes a single pass for large sets. Later passes
    never overwrite a value, so passes can be batched.
    """
    sketches = np.full((len(sets.sizes), bins), _EMPTY_BIN)
    rows, shingles = sets.rows, sets.hashes[sets.ids]
    next_pass = 0
    while len(rows):
        passes = np.arange(
            next_pass, min(next_pass + 1 + next_pass // 2, 2 * bins), dtype=np.uint64
        )
        hashes = mix64(
            shingles[:, None] + mix64(passes + np.uint64(2 * bins * seed + 1))
        )
        hashed_bins = (hashes >> _HALF_BITS) * np.uint64(bins) >> _HALF_BITS
        bin_ids = np.where(passes < bins, hashed_bins, passes % np.uint64(bins)).astype(
            np.int64
        )
        candidates = passes << _HALF_BITS | hashes & np.uint64(_LOW_HALF_MASK)
        np.minimum.at(
            sketches.ravel(),
            (rows[:, None] * bins + bin_ids).ravel(),
            candidates.ravel(),
        )
        has_empty_bin = (sketches.max(axis=1) == _EMPTY_BIN)[rows]
        rows = rows[has_empty_bin]
        shingles = shingles[has_empty_bin]
        next_pass = next_pass + len(passes)
    return sketches


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Split each sketch into ``bands`` equal LSH bands and hash each to a signed 64-bit key."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for values in np.moveaxis(sketches.reshape(len(sketches), bands, -1), 2, 0):
        keys = mix64(keys) + values
    return keys.view(np.int64)
