import base64
import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from saldomart.llm.byte_bpe import DEFAULT_RANKS, OUTPUTS, Vocabulary, decode, encode
from saldomart.llm.queries import token_round_trip
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    read_stored_rows,
    with_clashing_columns,
)

# The pre-tokenizer regex used to build the rank files.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def ranks_path(name=DEFAULT_RANKS):
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(path):
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_ranks()


def test_corpus_encoding_matches_tiktoken(spark, corpus):
    reference_encoder = load_reference_encoder(ranks_path())
    expected = [
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_stored_rows(corpus, "doc_id", "text")
        for ids in [reference_encoder(text)]
    ]
    result_df = token_round_trip(spark, corpus)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("ranks", [DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_encodes_edge_cases_and_long_whitespace_runs(spark, ranks):
    fragments = [*" \n\t\r\x1c\x85\xa0'sa1é!.=😀漢", "  ", "'ll", "the", "\n\n", "----"]
    fragments += ["\N{IDEOGRAPHIC SPACE}", "\N{COMBINING ACUTE ACCENT}"]
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(fragments, k=size)) for size in [*range(200), 300_000]
    ]
    rows = [*make_edge_case_rows(), *enumerate(random_texts, 100)]
    vocabulary = Vocabulary.from_ranks(ranks_path(ranks))
    df = with_clashing_columns(make_documents_df(spark, rows))
    result = encode(
        df, vocabulary, list(OUTPUTS), ["doc_id", "text", "n_tokens"]
    ).toArrow()

    reference_encoder = load_reference_encoder(ranks_path(ranks))
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert_same_rows(
        zip(result["doc_id"].to_pylist(), result["text"].to_pylist()), rows
    )
    for row in result.to_pylist():
        text = row["text"] or ""
        ids = reference_encoder(text)
        assert (row["n_tokens"], row["token_ids"]) == (len(ids), ids)
        assert (row["packed_ids"], row["decoded"]) == (
            pack_token_ids(ids),
            text.encode(),
        )
        assert [tuple(span.values()) for span in row["offsets"]] == tokenizer.encode(
            text
        ).offsets


def test_decode_joins_multibyte_characters_and_replaces_invalid_ones(spark, vocabulary):
    ids = load_reference_encoder(ranks_path())("a😀")
    assert len(ids) > 2
    cases = [
        (ids, "a😀"),
        (ids[:-1], "a�"),
        ([], ""),
        (None, ""),
        ([-1, None, 10**6], "���"),
    ]
    rows = decode(
        spark.createDataFrame(cases, "token_ids array<int>, wanted string"), vocabulary
    )
    rows = rows.collect()
    assert [row.decoded_text for row in rows] == [row.wanted for row in rows]
    assert "a😀".encode().startswith(rows[1].decoded)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )
