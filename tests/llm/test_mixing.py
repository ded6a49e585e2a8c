import math
from collections import Counter

import numpy as np
import pytest

from saldomart.llm.mixing import mix_sources, poisson_table
from saldomart.llm.queries import read_table, source_mix
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)

SIZES = {"web": 16_000, "books": 4000, "code": 1000}


@pytest.fixture(scope="module")
def table(spark):
    sources = [source for source, count in SIZES.items() for _ in range(count)]
    return make_documents_df(
        spark, [(doc_id, "text", "en", source) for doc_id, source in enumerate(sources)]
    )


def test_copy_counts_are_poisson_and_sources_match_weights(table):
    mixed_df = mix_sources(table, {"web": 1, "books": 3, "absent": 5}, epochs=2)
    rows = mixed_df.select("document.doc_id", "document.source", "copy_no").collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx({"web": 10_500, "books": 31_500}, rel=0.03)

    copies_per_doc = Counter(row.doc_id for row in rows if row.source == "web")
    rate = 10_500 / 16_000
    copy_histogram = Counter(copies_per_doc.values())
    for count in (1, 2, 3):
        probability = math.exp(-rate) * rate**count / math.factorial(count)
        assert copy_histogram[count] / 16_000 == pytest.approx(probability, abs=0.012)
    assert len(set(rows)) == len(rows)


def test_default_weights_are_proportional_to_sqrt_of_source_size(table):
    weights = dict(
        mix_sources(table).select("document.source", "target_weight").collect()
    )
    assert weights == pytest.approx({"web": 4 / 7, "books": 2 / 7, "code": 1 / 7})


def test_order_is_shuffled_and_depends_only_on_seed(table, configure):
    def collect_order(df, seed=0):
        return (
            mix_sources(df, seed=seed)
            .select("shuffle_key", "document.doc_id")
            .collect()
        )

    baseline = collect_order(table)
    assert baseline == sorted(baseline)
    assert (
        abs(np.corrcoef(range(len(baseline)), [row.doc_id for row in baseline])[0, 1])
        < 0.03
    )
    assert collect_order(table, seed=1) != baseline
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert collect_order(table.repartition(5)) == baseline


@pytest.mark.parametrize("mean", [0, 1e-9, 0.3, 7, 5000])
def test_poisson_table_has_expected_mean_and_variance(mean):
    cdf_table = poisson_table(mean)
    pmf = np.diff(cdf_table["cumulative"], prepend=0)
    counts = cdf_table["low"] + np.arange(len(pmf))
    assert (counts @ pmf, (counts - mean) ** 2 @ pmf) == pytest.approx((mean, mean))


def test_preserves_edge_case_rows(spark):
    df = with_clashing_columns(
        make_documents_df(
            spark, [*make_edge_case_rows(5000), (30, None, None, "textless")]
        )
    )
    mixed_df = mix_sources(df, epochs=25).select("document.*")
    assert mixed_df.dtypes == df.dtypes
    assert set(mixed_df.collect()) == set(df.filter("source is null").collect())


def test_handles_empty_input_and_unknown_source_and_rejects_negative_weight(
    spark, table
):
    assert mix_sources(make_documents_df(spark, [])).collect() == []
    assert mix_sources(table, {"absent": 1}).collect() == []
    with pytest.raises(ValueError):
        mix_sources(table, {"web": -1})


def test_corpus_mix_is_approximately_one_epoch(spark, corpus):
    mixed_df = source_mix(spark, corpus)
    original_df = read_table(spark, corpus)
    assert mixed_df.count() == pytest.approx(original_df.count(), rel=0.1)
    assert mixed_df.select(original_df.columns).subtract(original_df).isEmpty()
