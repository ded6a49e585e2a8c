from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest

from saldomart.llm import exact_duplicates as grace
from saldomart.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def reference_exact_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest()


def test_corpus_duplicates_match_reference_sql(spark, corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
    expected = connection.sql(EXACT_DUPLICATE_GROUPS_SQL)
    result_df = exact_duplicate_groups(spark, corpus)
    assert result_df.dtypes == list(
        zip(expected.columns, ["bigint"] * 3 + ["boolean", "string"])
    )
    assert_same_rows(result_df, expected.fetchall())


def test_deduplicates_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (20, "Case"), (21, "case"), (22, "case ")]
    df = with_clashing_columns(make_documents_df(spark, rows))
    assert_same_rows(grace.exact_duplicates(df), reference_exact_duplicates(rows))

    deduped_df = grace.drop_exact_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert not deduped_df.exceptAll(df).collect()
    assert_same_rows(
        deduped_df.select("doc_id"),
        [row[:1] for row in reference_exact_duplicates(rows) if row[3]],
    )


def test_repartitions_oversized_buckets(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    depths, original_partition = [], grace._partition

    def partition_spy(records, bucket_bytes, depth=0):
        depths.append(depth)
        return original_partition(records, bucket_bytes, depth)

    monkeypatch.setattr(grace, "_partition", partition_spy)
    # Skewed input: a third of the rows share one text, and another text exceeds the bucket size.
    rows = [(i, generate_text(i % 3 and i % 200, 20)) for i in range(600)]
    rows += [(1000 + i, generate_text("large", 2000)) for i in range(6)]
    df = make_documents_df(spark, rows)
    assert_same_rows(
        grace.exact_duplicates(df, bucket_bytes=3000), reference_exact_duplicates(rows)
    )
    assert max(depths) >= 2
    deduped_df = grace.drop_exact_duplicates(df, bucket_bytes=3000).select("doc_id")
    assert_same_rows(
        deduped_df, [row[:1] for row in reference_exact_duplicates(rows) if row[3]]
    )


def test_hash_collisions_do_not_merge_distinct_texts():
    contents = [b"a", b"b", b"", b"a", b"ab", b"", b"b"]
    assert list(grace.find_first_occurrences(contents, hash_of=lambda _: 15)) == [
        0,
        1,
        2,
        0,
        4,
        2,
        1,
    ]


@pytest.mark.parametrize(
    "operator", [grace.exact_duplicates, grace.drop_exact_duplicates]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []
