import re

from saldomart.llm.license_notices import BASE_PHRASES, NOTICES
from saldomart.llm.license_scan import scan_licenses
from saldomart.llm.queries import license_labels
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)


def reference_license_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in BASE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return len(words), tuple(matches)


def scan_notices(spark, texts):
    rows = scan_licenses(make_documents_df(spark, enumerate(texts))).collect()
    return [row.notices for row in sorted(rows)]


def test_corpus_scan_matches_brute_force_without_python_udfs_or_shuffle(spark, corpus):
    expected = []
    for doc_id, text in read_stored_rows(corpus, "doc_id", "text"):
        num_words, matches = reference_license_scan(text)
        starts = [start for start, _ in matches] or [None]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (doc_id, num_words, len(matches), starts[0], starts[-1], labels)
        )
    result_df = license_labels(spark, corpus)
    rows = result_df.collect()
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 5 + [
        "string",
        "string",
        "double",
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    label_lists = {row.labels for row in rows}
    assert label_lists >= {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc-4.0"}
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_scans_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "CC_BY cc-by;cc\nby cc cc by écc by cc"),
        (
            21,
            "ALL RIGHTS RESERVED all rights reserved General Public License general public",
        ),
        (22, "Released under the MIT License. All rights reserved. " * 3000),
    ]
    result = scan_licenses(
        with_clashing_columns(make_documents_df(spark, rows))
    ).collect()
    actual = [
        (row.doc_id, row.n_words, tuple(map(tuple, row.phrases))) for row in result
    ]
    assert_same_rows(
        actual, [(doc_id, *reference_license_scan(text)) for doc_id, text in rows]
    )
    assert {row.doc_id: len(row.notices) for row in result if row.notices} == {22: 3000}


def test_detects_each_notice_at_correct_offset_without_other_labels(spark):
    texts = [
        f"{generate_text(0, 40)} {notice.text} {generate_text(1, 20)}"
        for notice in NOTICES
    ]
    for notice, matches in zip(NOTICES, scan_notices(spark, texts)):
        assert (40, notice.label, 1.0) in map(tuple, matches)
        assert {match.label for match in matches} == {notice.label}


def test_fuzzy_match_requires_key_phrases_and_word_positions(spark):
    (mit_text,) = (
        notice.text for notice in NOTICES if notice.text.startswith("Permission is")
    )
    reworded, restricted, scattered, reversed_, dual_licensed = scan_notices(
        spark,
        [
            mit_text.replace("any person", "any natural or legal entity"),
            mit_text.replace("without restriction", "with one restriction"),
            f" {generate_text(0, 10)} ".join(mit_text.split()),
            " ".join(reversed(mit_text.split())),
            f"{mit_text} {generate_text(0, 5000)} Licensed under the Apache License, Version 2.0",
        ],
    )
    assert {match.label for match in reworded} == {"mit"}
    assert all(0.7 <= match.score < 1 for match in reworded)
    assert restricted == scattered == reversed_ == []
    assert {match.label for match in dual_licensed} == {"mit", "apache-2.0"}


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
