"""Byte-level BPE over Arrow batches.

The tokenizers library applies the merges to text in which every byte is mapped to one printable
character. Decoding inverts that mapping. A token may end in the middle of a multi-byte character,
so bytes are concatenated before they are decoded as text.
"""

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from saldomart.llm.batches import (
    lengths_to_offsets,
    from_byte_buffer,
    slices_by_size,
    to_list_array,
    to_byte_buffer,
    text_slices,
)
from saldomart.llm.columns import sanitize_text

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
OUTPUTS = {
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "offsets": "array<struct<start: int, end: int>>",
    "decoded": "binary",
}

# Possible final UTF-8 bytes of a whitespace character; the highest such code point is U+3000.
_WHITESPACE_LAST_BYTES = sorted(
    {char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()}
)
# Words are deduplicated within slices of this size before encoding. The library uses on the order
# of a hundred bytes per token, so it is called with much smaller chunks.
_DEDUP_SLICE_BYTES = 8 << 20
_CHUNK_BYTES = 4096
_DECODE_TOKENS = 1 << 20
_UNKNOWN = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class Vocabulary:
    """A JSON-serialized tokenizer and the byte sequence of each token id."""

    definition: str
    token_bytes: pa.Array

    @classmethod
    def from_ranks(cls, path: str | None = None) -> "Vocabulary":
        """Load a file of base64 tokens and their ranks, by default from ``$TOKENIZER_DIR``.

        Any adjacent pair that forms a token can be merged, lowest rank first. Text is pre-tokenized
        with the library's byte-level pattern, and there are no special tokens.
        """
        ranks_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        )
        byte_encoder = bytes_to_unicode()
        ranks = {
            base64.b64decode(token).decode("latin-1").translate(byte_encoder): int(rank)
            for token, rank in map(bytes.split, ranks_path.read_bytes().splitlines())
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(ranks, key=ranks.get)
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)

        byte_decoder = {ord(char): byte for byte, char in byte_encoder.items()}
        token_bytes = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            token_bytes[rank] = token.translate(byte_decoder).encode("latin-1")
        return cls(tokenizer.to_str(), pa.array(token_bytes, pa.binary()))


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to its Latin-1 character if visible, else to the next code point from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    identity_map = {byte: chr(byte) for byte in range(256)}
    return identity_map | {
        byte: chr(256 + index) for index, byte in enumerate(remapped_bytes)
    }


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    outputs: Sequence[str] = ("token_ids", "offsets"),
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row and return ``keep_columns``, ``n_tokens`` and the requested ``outputs``.

    - ``token_ids``: the token ids.
    - ``packed_ids``: the ids as little-endian unsigned 32-bit integers, the format trainers read.
    - ``offsets``: the code point span of each token, end exclusive. If a character is split across
      tokens, each of their spans includes it.
    - ``decoded``: the ids decoded back to bytes, to verify the round trip.

    Rows are processed independently, so null ids and duplicate rows pass through. Null or empty
    text produces no tokens. No shuffle is required.
    """
    if not set(outputs) <= OUTPUTS.keys():
        raise ValueError(f"Choose outputs from {list(OUTPUTS)}.")
    sc = documents.sparkSession.sparkContext
    broadcast_vocab = sc.broadcast((vocabulary.definition, vocabulary.token_bytes))
    output_types = {"n_tokens": "long"} | {name: OUTPUTS[name] for name in outputs}
    keep_columns = [name for name in keep_columns if name not in output_types]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        definition, token_bytes = broadcast_vocab.value
        tokenizer = Tokenizer.from_str(definition)
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in text_slices(batch.columns[-1], _DEDUP_SLICE_BYTES)
            ):
                id_lists = _encode_texts(chunk.columns[-1], tokenizer, token_bytes)
                for row_slice in text_slices(chunk.columns[-1]):
                    *passthrough, texts = chunk[row_slice].columns
                    encoded = _build_outputs(
                        texts, id_lists[row_slice], token_bytes, outputs
                    )
                    yield pa.record_batch(
                        [*passthrough, *encoded], names=[*keep_columns, *output_types]
                    )

    placeholders = (
        F.lit(None).cast(dtype).alias(name) for name, dtype in output_types.items()
    )
    schema = documents.select(*keep_columns, *placeholders).schema
    return documents.select(*keep_columns, sanitize_text().alias("_text")).mapInArrow(
        encode_batches, schema
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids, adding or replacing ``decoded`` (the exact bytes) and ``decoded_text``.

    If the ids start or end mid-character, as a training window may, the text contains the Unicode
    replacement character. Unknown and null ids also decode to it. A null list is treated as empty.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(
        vocabulary.token_bytes
    )

    @F.arrow_udf("binary")
    def to_bytes(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunks = [
            _decode_ids(
                id_lists[row_slice].flatten(),
                lengths_to_offsets(lengths[row_slice]),
                broadcast_vocab.value,
            )
            for row_slice in slices_by_size(lengths_to_offsets(lengths), _DECODE_TOKENS)
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    decoded_df = encoded_df.withColumn("decoded", to_bytes(ids_column))
    return decoded_df.withColumn("decoded_text", sanitize_text("decoded"))


def _encode_texts(
    texts: pa.Array, tokenizer: Tokenizer, token_bytes: pa.Array
) -> pa.Array:
    """Return each text's token ids, encoding each distinct word once because merges are expensive.

    No token spans from a non-whitespace character into a space or newline, so splitting the text
    into words at those positions does not affect the result.
    """
    data, text_offsets = to_byte_buffer(texts)
    before_separator = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
    split_offsets = (
        before_separator[~np.isin(data[before_separator], _WHITESPACE_LAST_BYTES)] + 1
    )
    word_offsets = np.sort(np.concatenate([split_offsets, text_offsets]))
    words = from_byte_buffer(data, word_offsets).view(pa.string()).dictionary_encode()

    _, dict_offsets = to_byte_buffer(words.dictionary)
    chunks = (
        words.dictionary[word_slice].to_pylist()
        for word_slice in slices_by_size(dict_offsets, _CHUNK_BYTES)
    )
    encodings = (
        tokenizer.encode_batch_fast([chunk], is_pretokenized=True)[0]
        for chunk in chunks
    )
    ids = np.concatenate([np.array(encoding.ids, np.int32) for encoding in encodings])
    ids_per_word = to_list_array(
        ids, _token_byte_offsets(ids, token_bytes).searchsorted(dict_offsets)
    )

    ordered_ids = ids_per_word.take(words.indices)
    first_word_indices = word_offsets.searchsorted(text_offsets)
    return to_list_array(
        ordered_ids.flatten(), ordered_ids.offsets.to_numpy()[first_word_indices]
    )


def _token_byte_offsets(ids: np.ndarray, token_bytes: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.binary_length(token_bytes).take(ids).to_numpy())


def _build_outputs(
    texts: pa.Array, id_lists: pa.Array, token_bytes: pa.Array, outputs: Sequence[str]
) -> list[pa.Array]:
    ids = id_lists.flatten().to_numpy()
    row_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
    builders = {
        "token_ids": lambda: to_list_array(ids, row_offsets),
        "packed_ids": lambda: from_byte_buffer(ids.astype("<u4"), 4 * row_offsets),
        "offsets": lambda: to_list_array(
            _token_spans(texts, ids, row_offsets, token_bytes), row_offsets
        ),
        "decoded": lambda: _decode_ids(pa.array(ids), row_offsets, token_bytes),
    }
    return [pa.array(np.diff(row_offsets)), *(builders[name]() for name in outputs)]


def _token_spans(
    texts: pa.Array, ids: np.ndarray, row_offsets: np.ndarray, token_bytes: pa.Array
) -> pa.Array:
    data, text_offsets = to_byte_buffer(texts)
    # Count the characters that start before each byte; UTF-8 continuation bytes are 10xxxxxx.
    char_counts = lengths_to_offsets(data & 0xC0 != 0x80)
    token_offsets = _token_byte_offsets(ids, token_bytes)
    text_starts = np.repeat(char_counts[text_offsets[:-1]], np.diff(row_offsets))
    starts = char_counts[token_offsets[:-1] + 1] - 1 - text_starts
    ends = char_counts[token_offsets[1:]] - text_starts
    return pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )


def _decode_ids(
    ids: pa.Array, row_offsets: np.ndarray, token_bytes: pa.Array
) -> pa.Array:
    is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    tokens = token_bytes.take(pc.if_else(is_in_range, ids, None)).fill_null(_UNKNOWN)
    data, token_offsets = to_byte_buffer(tokens)
    return from_byte_buffer(data, token_offsets[row_offsets])
