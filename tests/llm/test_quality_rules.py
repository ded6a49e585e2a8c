import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from saldomart.llm.quality_rules import jensen_shannon_distance, evaluate_quality
from saldomart.llm.queries import quality_rule_results
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_corpus_metrics_match_reference_and_low_quality_documents_are_rejected(
    spark, corpus
):
    result = quality_rule_results(spark, corpus)
    assert [dtype for _, dtype in result.dtypes[:8]] == ["bigint"] * 6 + ["boolean"] * 2
    rows = result.collect()
    expected = [
        reference_quality_metrics(*row)
        for row in read_stored_rows(corpus, "doc_id", "text")
    ]
    assert_same_rows([row[:7] for row in rows], expected)

    quality_labels = dict(read_stored_rows(corpus, "doc_id", "quality", table="labels"))
    labelled_rows = [
        row for row in rows if row.doc_id in quality_labels and not row.base_failed
    ]
    assert all(row.kept == quality_labels[row.doc_id] for row in labelled_rows)
    assert not any(row.kept for row in rows if row.base_failed)


def test_handles_edge_case_rows(spark):
    repeated_text = " ".join(f"w{i}" for i in range(15))
    unique_text = " ".join(f"v{i}" for i in range(30))
    rows = [
        *make_edge_case_rows(),
        (20, "a a a a"),
        (21, "a b c x a b c\n \n \nline\nline\r\nline\n<#>"),
        (22, f"{repeated_text} {unique_text} {repeated_text}"),
        (23, f"{repeated_text} {unique_text[3:]} {repeated_text}"),
        (24, "again and again " * 30_000),
    ]
    result = evaluate_quality(
        with_clashing_columns(make_documents_df(spark, rows))
    ).collect()
    assert_same_rows(
        [row[:7] for row in result], [reference_quality_metrics(*row) for row in rows]
    )
    assert all(row.kept != row.base_failed for row in result)


def test_histogram_rules_reject_outliers_unless_exempt(spark):
    languages = enumerate(["en", "de"] * 30)
    clean_rows = [
        (i, generate_text(i, 60 + 5 * i, lang), lang) for i, lang in languages
    ]
    # Synthetic texts, deliberately corrupted for this test.
    keywords = [
        word for word in generate_text("keywords", 600).split() if len(word) > 4
    ]
    cases = {
        100: (generate_text("shouted", 80).upper(), "en", False),
        101: (" ".join(keywords), "en", False),
        102: (" ".join(keywords[:90]), "en", True),
        103: (generate_text("mislabelled", 400, "de"), "en", True),
        104: (generate_text("unlabelled", 400), None, True),
        105: (" ".join(keywords), None, False),
        106: (" ".join(keywords), "rare", True),
    }
    rows = [
        *clean_rows,
        *((doc_id, text, lang) for doc_id, (text, lang, _) in cases.items()),
    ]
    result = evaluate_quality(make_documents_df(spark, rows)).collect()
    assert {row.doc_id for row in result if not row.kept} == {
        doc_id for doc_id, (*_, should_keep) in cases.items() if not should_keep
    }
    assert [row.closest_lang for row in result if row.doc_id == 103] == ["de"]


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.3, 0.7], [0.3, 0.7]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs)
    expected = (0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)))
    assert tuple(spark.range(1).select(*distances).first()) == pytest.approx(expected)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
