"""Tests for PII detection. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

from saldomart.llm.identifiers import find_mentions
from saldomart.llm.personal_data import Settings, find_personal_data
from saldomart.llm.queries import personal_data_spans
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    read_stored_rows,
    with_clashing_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted_digits = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return sum(x - 9 * (x > 9) for x in weighted_digits) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def detect_identifiers(spark, texts, settings=Settings()):
    rows = find_personal_data(
        make_documents_df(spark, enumerate(texts)), settings
    ).collect()
    return {
        texts[row.doc_id][span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "identifier"
    }


def test_corpus_spans_match_brute_force(spark, corpus):
    expected = {}
    for doc_id, text in read_stored_rows(corpus, "doc_id", "text"):
        spans = reference_pii_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        expected[doc_id] = (
            doc_id,
            *counts,
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )
    result = personal_data_spans(spark, corpus)
    rows = result.collect()
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 5 + ["string"] * 2
    assert_same_rows([row[:6] for row in rows], [row[:6] for row in expected.values()])
    assert all(row.spans.startswith(expected[row.doc_id][6]) for row in rows)


def test_linear_time_patterns_match_reference_patterns():
    fragments = [*"@@..+-_ ()é😀a1", "a@b.c", "255", "256", "0001", "1.2.3", "+49"]
    fragments += ["4111 1111", "11111111"]
    rng = random.Random(0)
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert tuple(
            mention[:3] for mention in find_mentions(text) if mention.kind
        ) == reference_pii_spans(text), text
        seen_kinds |= {kind for kind, *_ in reference_pii_spans(text)}
    assert seen_kinds == RULES.keys()


def test_long_repetitive_input_is_scanned_in_linear_time():
    text = (
        " ".join(fragment * 300_000 for fragment in ("a", "7", "1.", "a@", "+1", "1 "))
        + " x@example.org"
    )
    assert [
        mention[1:3] for mention in find_mentions(text) if mention.kind == "email"
    ] == [(len(text) - 13, len(text))]


def test_discovers_identifiers_iteratively_from_trusted_contexts(spark):
    local_numbers = [f"555-01{number:02}" for number in range(20)]
    texts = [
        *(f"Call me on +1 202 555 01{number:02}" for number in range(100)),
        *(f"Call me on {number}" for number in local_numbers),
        *(f"Pager: {number}" for number in local_numbers),
        "Pager: PX-90417.",
        *(f"Order number 77-1{number:03}" for number in range(20)),
        *["Order number +1 202 555 0100"] * 100,
    ]
    assert detect_identifiers(spark, texts, Settings(0.75, iterations=1)) == set(
        local_numbers
    )
    assert detect_identifiers(spark, texts, Settings(0.75)) == {
        *local_numbers,
        "PX-90417",
    }


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *[(None, "😀 a@example.org, 10.0.0.1 +4111111111119")] * 2,
    ]
    result = find_personal_data(
        with_clashing_columns(make_documents_df(spark, rows))
    ).collect()
    actual = [(row.doc_id, tuple(span[:3] for span in row.spans)) for row in result]
    assert_same_rows(
        actual, [(doc_id, reference_pii_spans(text)) for doc_id, text in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []
