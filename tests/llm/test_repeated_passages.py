import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saldomart.llm.queries import repeated_passage_removal
from saldomart.llm.repeated_passages import Settings, remove_repeated_passages
from saldomart.llm.suffix_buckets import sort_suffixes
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)


def reference_passage_removal(rows, window=100):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def run_passage_removal(documents_df, options=Settings()):
    rows = remove_repeated_passages(documents_df, options).collect()
    return [
        (*row[:2], tuple(map(tuple, row.removed)), bytes(row.remaining)) for row in rows
    ]


def test_corpus_results_match_brute_force_and_text_is_scanned_once(spark, corpus):
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in reference_passage_removal(
            read_stored_rows(corpus, "doc_id", "text")
        )
    ]
    result = repeated_passage_removal(spark, corpus)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4 + ["string"]
    assert_same_rows(result, expected)
    final_plan = get_physical_plan(result).partition("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*text#", final_plan)) == 1


def test_handles_edge_case_rows_and_boundaries(spark):
    passage = "".join(random.Random(0).choices("abcdefghij", k=100))
    rows = [
        *make_edge_case_rows(),
        (20, f"A{passage}A"),
        (21, f"B{passage[:99]}B"),
        (22, passage),
        (23, f"C{passage}{passage}D{passage}"),
        (24, passage[:50]),
        (25, passage[50:]),
        (26, "z" * 101),
        (27, "0123456" * 15 + "01"),
        (28, "ä" + "😀漢" * 40),
        (None, passage),
    ]
    assert_same_rows(
        run_passage_removal(with_clashing_columns(make_documents_df(spark, rows))),
        reference_passage_removal(rows),
    )


@pytest.mark.parametrize(
    "options",
    [Settings(12, 5, 300), Settings(13, 13, 2000), Settings(3, 1), Settings(17, 4)],
)
def test_highly_repetitive_texts_match_reference(spark, configure, options):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(options.window)
    texts = (
        "".join(rng.choices("ab", [3, 2], k=rng.randrange(150))) for _ in range(300)
    )
    rows = list(enumerate(texts))
    assert_same_rows(
        run_passage_removal(make_documents_df(spark, rows), options),
        reference_passage_removal(rows, options.window),
    )


def test_passage_in_every_document_matches_reference_when_split_into_blocks(spark):
    shared_passage = generate_text("shared", 30)
    rows = [
        (i, f"{generate_text(i, 15)} {shared_passage} {generate_text(-i, 15)}")
        for i in range(400)
    ]
    assert_same_rows(
        run_passage_removal(make_documents_df(spark, rows), Settings(block_bytes=5000)),
        reference_passage_removal(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert run_passage_removal(make_documents_df(spark, [])) == []


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=80), st.integers(1, 90))
def test_suffixes_are_sorted_to_the_given_depth(text, depth):
    data = np.frombuffer(text.encode(), np.uint8)
    suffixes, buckets = sort_suffixes(data, np.zeros(len(data)), depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    assert list(buckets[suffixes]) == [prefixes.index(prefix) for prefix in prefixes]
