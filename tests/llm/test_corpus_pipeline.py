import subprocess
import sys
from hashlib import sha256

import pytest
from pyspark import cloudpickle

from corpus_pipeline import STAGES, run
from saldomart.llm.similarity_sketch import shingle_sets
from tests.llm import test_near_duplicates
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    read_stored_rows,
    with_clashing_columns,
)


def test_pipeline_applies_all_stages(spark, small_corpus):
    texts = dict(read_stored_rows(small_corpus, "doc_id", "text"))
    quality = dict(read_stored_rows(small_corpus, "doc_id", "quality", table="labels"))
    rows = run(spark, small_corpus).collect()
    sampled_ids = {row.doc_id for row in rows}

    assert len(texts) / 3 < len(sampled_ids) < len(rows)
    assert all(quality.get(doc_id, 1) for doc_id in sampled_ids)
    groups = test_near_duplicates.reference_near_duplicates(
        [(doc_id, texts[doc_id]) for doc_id in sampled_ids], 5
    )
    assert all(is_kept for *_, is_kept in groups)
    for row in rows:
        assert row.n_tokens == len(row.token_ids)
        assert row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_edge_cases_and_empty_input(spark, small_corpus, name, tmp_path):
    stage = dict(STAGES)[name]
    df = with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    stage(spark, df, small_corpus).write.parquet(f"{tmp_path}/odd")
    stage(spark, df.limit(0), small_corpus).write.parquet(f"{tmp_path}/empty")
    result_df = spark.read.parquet(f"{tmp_path}/odd")
    assert spark.read.parquet(f"{tmp_path}/empty").collect() == []
    if name == STAGES[-1][0]:
        assert result_df.count() == df.count()
    else:
        assert result_df.dtypes == df.dtypes
        assert set() < set(result_df.collect()) <= set(df.collect())


def test_pickled_task_runs_without_library_installed(tmp_path):
    script = "import pickle, sys, pyarrow; pickle.load(sys.stdin.buffer)(pyarrow.array(['a b']), 2)"
    pickled = cloudpickle.dumps(shingle_sets)
    subprocess.run(
        [sys.executable, "-I", "-c", script], input=pickled, cwd=tmp_path, check=True
    )
