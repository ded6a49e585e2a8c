import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saldomart.llm import quality_classifier as classifier
from saldomart.llm.queries import (
    is_held_out,
    train_quality_model,
    quality_scores,
    read_table,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_quality_model(spark, corpus)


def test_classifies_held_out_documents_accurately(spark, corpus):
    scores_df = quality_scores(spark, corpus)
    assert [dtype for _, dtype in scores_df.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    assert scores_df.count() == read_table(spark, corpus).count()
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, corpus, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.98
    assert positive_rate_by_label[0] <= 0.1


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, corpus, model, tmp_path
):
    read_table(spark, corpus).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_labels_df = read_table(spark, corpus, "labels").withColumn(
        "quality", flipped_quality
    )
    flipped_labels_df.repartition(3).write.parquet(f"{tmp_path}/labels.parquet")
    assert np.array_equal(
        train_quality_model(spark, str(tmp_path)).embeddings, model.embeddings
    )


def test_scores_match_softmax_of_averaged_embeddings(spark, model):
    rows = make_edge_case_rows()
    documents_df = with_clashing_columns(make_documents_df(spark, rows))
    bags = classifier._build_feature_bags(
        pa.array([text or "" for _, text in rows]), model.settings
    )
    logits = np.array(
        [
            weights @ model.embeddings[feature_ids] @ model.output
            for feature_ids, weights in bags
        ]
    )
    expected = 1 / (1 + np.exp(logits[:, 0].astype(float) - logits[:, 1]))

    scored_rows = classifier.score_documents(documents_df, model).collect()
    assert [row.doc_id for row in scored_rows] == [doc_id for doc_id, _ in rows]
    assert [row.score for row in scored_rows] == pytest.approx(expected, abs=1e-4)
    assert [row.predicted for row in scored_rows] == list(expected >= 0.3)
    passing_rows = [
        row for row, score in zip(documents_df.collect(), expected) if score >= 0.3
    ]
    assert_same_rows(classifier.keep_good_documents(documents_df, model), passing_rows)


def test_scoring_does_not_truncate_long_text(spark, model):
    # Synthetic text, deliberately corrupted for this test.
    clean, corrupted = generate_text(0, 3000), generate_text(1, 30_000).replace(
        " ", "### "
    )
    scores_df = classifier.score_documents(
        make_documents_df(spark, [(1, clean), (2, clean + corrupted)]), model
    )
    assert [row.predicted for row in scores_df.collect()] == [1, 0]


def test_training_limits_sample_size_and_handles_edge_case_labels(spark):
    regular_rows = [(20 + i, generate_text(i, 50 if i % 2 else 500)) for i in range(50)]
    documents_df = make_documents_df(spark, [*make_edge_case_rows(100), *regular_rows])
    edge_case_labels_df = labels(
        spark, [(None, 1), (1, 0), (2, None), (3, 7), (6, 1), (6, 1), (7, 0), (7, 1)]
    )
    assert np.isfinite(
        classifier.train(
            with_clashing_columns(documents_df), edge_case_labels_df
        ).embeddings
    ).all()

    labels_df = labels(spark, [(20 + i, i % 2) for i in range(50)])
    row_limited_df = classifier._sample_training_data(
        documents_df, labels_df, classifier.Settings(max_training_rows=7)
    )
    byte_limited_df = classifier._sample_training_data(
        documents_df, labels_df, classifier.Settings(max_training_bytes=1000)
    )
    assert row_limited_df.count() == 7
    assert (
        500 < sum(len(row.text.encode()) for row in byte_limited_df.collect()) <= 1000
    )


def test_model_trained_without_labels_returns_neutral_scores(spark):
    untrained_model = classifier.train(make_documents_df(spark, []), labels(spark, []))
    scores_df = classifier.score_documents(
        make_documents_df(spark, make_edge_case_rows(100)), untrained_model
    )
    assert {row.score for row in scores_df.collect()} == {0.5}
    assert (
        classifier.score_documents(
            make_documents_df(spark, []), untrained_model
        ).collect()
        == []
    )


def test_collects_all_weights_to_driver_in_small_chunks(spark, monkeypatch):
    text = generate_text(0, 30)
    settings = classifier.Settings(steps=5)
    documents_df = make_documents_df(spark, [(1, text)])
    chunk_sizes = []
    original_to_local_iterator = type(documents_df).toLocalIterator

    def record_chunk_sizes(df):
        for row in original_to_local_iterator(df):
            chunk_sizes.append(len(row.piece))
            yield row

    monkeypatch.setattr(type(documents_df), "toLocalIterator", record_chunk_sizes)
    trained_model = classifier.train(documents_df, labels(spark, [(1, 1)]), settings)
    bags = classifier._build_feature_bags(pa.array([text]), settings)
    embeddings, output = classifier._run_sgd(bags, [1], settings)
    assert np.allclose(trained_model.embeddings, embeddings) and np.allclose(
        trained_model.output, output
    )
    assert (
        sum(chunk_sizes) == embeddings.nbytes + output.nbytes
        and max(chunk_sizes) < 1 << 19
    )
