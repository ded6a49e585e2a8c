import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from saldomart.llm.components import connected_components
from saldomart.llm.near_duplicates import (
    Settings,
    drop_near_duplicates,
    near_duplicates,
)
from saldomart.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from saldomart.llm.similarity_sketch import shingle_sets, compute_sketches
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def reference_near_duplicates(rows, width):
    doc_shingles = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(doc_shingles, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            low, high = sorted([component_ids[left_id], component_ids[right_id]])
            component_ids = {
                node: low if root == high else root
                for node, root in component_ids.items()
            }
    return [
        (node, len(shingle_set), component_ids[node], component_ids[node] == node)
        for node, shingle_set in doc_shingles
    ]


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_corpus_groups_match_reference_sql(spark, corpus):
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
    expected = conn.sql(NEAR_DUPLICATE_GROUPS_SQL)
    result = near_duplicate_groups(spark, corpus)
    assert result.dtypes == list(zip(expected.columns, ["bigint"] * 3 + ["boolean"]))
    assert_same_rows(result, expected.fetchall())


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    rows = [
        *make_edge_case_rows(),
        (9, " "),
        (10, "Word"),
        (11, "\twORD "),
        (12, "ÉÉN"),
        (13, generate_text("one", 80)),
        # A Jaccard similarity of 80/100 meets the threshold; 79/100 does not.
        (20, make_number_text(0, 101)),
        (21, make_number_text(0, 81)),
        (22, make_number_text(1000, 1101)),
        (23, make_number_text(1000, 1080)),
        # A transitive chain: each document matches only its immediate neighbours.
        *(
            (50 - step, make_number_text(2000 + 8 * step, 2100 + 8 * step))
            for step in range(12)
        ),
    ]
    result = near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows)), Settings(2)
    ).collect()
    assert_same_rows(result, reference_near_duplicates(rows, 2))
    component_ids = {row.doc_id: row.component_id for row in result}
    assert [component_ids[doc_id] for doc_id in (9, 11, 12, 21, 23, 50)] == [
        9,
        10,
        12,
        20,
        23,
        39,
    ]


def test_group_exceeding_block_size_stays_connected(spark):
    base_text = generate_text("base", 150)
    rows = [(i, apply_random_edits(base_text, 12 - i % 13, i)) for i in range(200)]
    # Each of these has a single edge, either to the group or to a document outside it.
    rows += [(500 + i, apply_random_edits(rows[i][1], 7, -i - 1)) for i in range(60)]
    rows += [(1000 + i, base_text) for i in range(100)]
    result = near_duplicates(
        make_documents_df(spark, rows), Settings(2, block_bytes=10_000)
    )
    assert_same_rows(result, reference_near_duplicates(rows, 2))


def test_finds_pairs_among_texts_sharing_a_long_passage(spark):
    passage = generate_text("passage", 110)
    rows = [(i, f"{passage} {generate_text(i, 40)}") for i in range(300)]
    rows += [(1000 + i, apply_random_edits(rows[i][1], 8, i)) for i in range(40)]
    # Duplicate doc_id whose second text has no near-duplicate.
    rows.append((1000, f"{passage} {generate_text('second', 40)}"))
    result = near_duplicates(
        make_documents_df(spark, rows), Settings(2, block_bytes=10_000)
    )
    assert_same_rows(result, reference_near_duplicates(rows, 2))


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = [
        *make_edge_case_rows(),
        (20, apply_random_edits(generate_text("long", 60_000), 100, 0)),
        (21, "ÉéN"),
        (22, "ÉéN "),
    ]
    documents_df = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert set(deduplicated_df.collect()) <= set(documents_df.collect())
    expected_ids = [None, None, -8, 1, 2, 3, 4, 5, 6, 7, 21, 2**62]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


@pytest.mark.parametrize("operator", [near_duplicates, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_connected_components_maps_long_chain_and_large_hub_to_min_id(spark):
    chain = random.Random(0).sample(range(500), 500)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(1000, 9000)),
        (-1, -1),
    ]
    expected = [(node, 0) for node in range(1, 500)] + [
        (node, 1000) for node in range(1001, 9001)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "one long, other long")),
        expected,
    )


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_sketches_estimate_jaccard_similarity_with_bounded_variance(size):
    num_bins, starts = 320, range(0, 200 * size, size)
    texts = [
        make_number_text(start, start + length)
        for start in starts
        for length in (size, size * 4 // 5)
    ]
    sketches = compute_sketches(shingle_sets(pa.array(texts), 1), num_bins)
    matches = sketches[0::2] == sketches[1::2]
    assert matches.mean() == pytest.approx(0.8, abs=0.006)
    assert matches.mean(axis=1).var() < 1.25 * 0.8 * 0.2 / num_bins
    assert (
        matches.reshape(200, 64, 5).all(axis=2).sum(axis=1).min()
        >= Settings().shared_bands
    )


def test_sketches_fill_every_bin_and_are_independent_of_batching():
    texts = pa.array(["one", "", generate_text(0, 30), generate_text(1, 3000)])
    batch_sketches = compute_sketches(shingle_sets(texts, 5), 64)
    assert (batch_sketches[[0, 2, 3]] < np.iinfo(np.uint64).max).all()
    for i in range(len(texts)):
        assert (
            compute_sketches(shingle_sets(texts[i : i + 1], 5), 64)[0]
            == batch_sketches[i]
        ).all()
