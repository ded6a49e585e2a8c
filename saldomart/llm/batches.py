"""Array helpers for the code that runs inside tasks, on Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

_SLICE_BYTES = 1 << 20
# What a row counts on top of its text, so that a slice of empty texts is bounded too.
_ROW_BYTES = 512
_PYTHON_ROWS = 256


class TokenizedTexts(NamedTuple):
    """The words of some texts, in reading order."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray


def map_rows(
    rows: DataFrame,
    convert: Callable[[Iterator[dict]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition through ``convert``; only a few rows at a time are Python objects."""

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            piece
            for batch in batches
            for piece in pa.table(batch).to_batches(_PYTHON_ROWS)
        )
        converted = convert(row for piece in pieces for row in piece.to_pylist())
        for some in batched(converted, _PYTHON_ROWS):
            yield pa.RecordBatch.from_pylist(list(some), schema)

    return rows.mapInArrow(convert_batches, from_arrow_schema(schema))


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts back to back, and the ``len(texts) + 1`` borders between them."""
    texts = as_contiguous_array(texts).cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[borders[0] : borders[-1]],
        borders - borders[0],
    )


def from_byte_buffer(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    """The reverse of ``text_bytes``."""
    buffers = [None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(borders) - 1, buffers)


def to_list_array(values, borders: np.ndarray) -> pa.Array:
    """``values`` cut into one list per row."""
    return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), values)


def as_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where pieces of the given lengths begin when laid back to back, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after another."""
    borders = lengths_to_offsets(lengths)
    return np.repeat(starts - borders[:-1], lengths) + np.arange(borders[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """A mask of the values that differ from the one before."""
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )


def slices_by_size(borders: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of consecutive pieces that together stay within ``limit``; a larger one runs alone."""
    start = 0
    while start < len(borders) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(borders, borders[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = _SLICE_BYTES) -> Iterator[slice]:
    """Runs of about ``limit`` bytes of text, which bound a task's working memory."""
    return slices_by_size(
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES), limit
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one; the constants are those of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at ASCII white space. Equal words get equal ids, and no others do."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(filled).dictionary_encode()
    rows = pc.list_parent_indices(pieces).filter(filled)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), rows.to_numpy()
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
