"""Test that query plans scale to large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from saldomart.audits import balances
from saldomart.catalog import JOBS
from saldomart.jobs import mart, staging
from saldomart.operators import repeats
from saldomart.operators.joins import hot_codes, lookup, salted_lookup
from saldomart.operators.ordering import with_row_number
from saldomart.operators.rows import first_per_key
from saldomart.plans.books import open_books
from saldomart.plans.facts import build_fact, prepare
from saldomart.plans.schema import FACT_GL
from saldomart.reports.pnl import pnl_matrix
from saldomart.sources.datasets import GL_ENTRIES
from saldomart.sources.landing import Landing
from saldomart.sources.pages import deduplicate_pages
from saldomart.storage.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.landing import write_landing

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "v_gl_entries",
        "v_customer_ledger_entries",
        "v_plan_actual_vendor",
        "pnl_by_filter",
    ],
)
def test_no_forced_broadcast_single_partition_or_python_udf(
    spark, odd_company, configure, plan_of, name
):
    configure(NO_BROADCASTS)
    plan = plan_of(JOBS[name](spark, odd_company))
    assert not re.findall("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_skew_join_is_optimized_between_aggregations_on_join_key(
    spark, configure, plan_of
):
    configure(
        NO_BROADCASTS
        | {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    lines_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) document", "xxhash64(id) x"
    )
    documents_df = lines_df.groupBy("document").agg(F.min("x").alias("first"))
    result_df = (
        lookup(lines_df, documents_df, "document")
        .groupBy("document")
        .agg(F.max("x"), F.max("first"))
    )
    assert len(result_df.collect()) == 60_001
    assert "skew=true" in plan_of(result_df)


def test_hot_and_null_keys_are_salted_without_adaptive_execution(spark, configure):
    configure(NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"})
    code_expr = "case id % 3 when 0 then 'hot' when 1 then string(id) end as code"
    lines_df = spark.range(90_000).selectExpr("id", code_expr)
    lookup_df = lines_df.selectExpr("code", "code as label").dropna().distinct()
    hot_keys = hot_codes(lines_df.select("code"))["code"]
    assert list(hot_keys) == ["hot"]

    joined_df = salted_lookup(lines_df, lookup_df, "code", "id", hot_keys)
    assert joined_df.columns == ["id", "code", "label"]
    agg_exprs = [
        F.count("*").alias("size"),
        F.expr("count_if(code <=> label) as right"),
    ]
    partitions = joined_df.groupBy(F.spark_partition_id()).agg(*agg_exprs).collect()
    assert (
        sum(row.size for row in partitions)
        == sum(row.right for row in partitions)
        == 90_000
    )
    assert max(row.size for row in partitions) < 90_000 / 5


def test_row_numbering_spreads_skewed_group_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(80_000).selectExpr("id", "if(id % 10 = 0, id, 0) as owner")
    result_df = with_row_number(df, "place", ["id"], ["owner"])
    partitions = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("place"))
        .collect()
    )
    assert max(size for _, size, _ in partitions) < 80_000 / 4


def test_partial_deduplication_runs_before_shuffle(spark, odd_company, plan_of):
    plan = plan_of(open_books(spark, odd_company).gl_entries())
    assert re.search(
        r"Exchange hashpartitioning\(entry_no.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_report_prunes_unused_columns(spark, odd_company, plan_of):
    schemas = re.findall(
        r"ReadSchema: struct<(row_no.*)>", plan_of(pnl_matrix(spark, odd_company))
    )
    scanned_columns = [re.findall(r"(\w+):", schema) for schema in schemas]
    assert scanned_columns == [
        ["row_no", "entry_no", "posting_date", "g_l_account_no", "amount"]
    ]


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    """Write skewed data: one document and one vendor each account for a third of the G/L lines."""
    defaults = {"posting_date": "2026-01-10"}
    documents = [f"D{number}" if number % 3 else "HOT" for number in range(30_000)]
    vendors = {
        doc_no: "BIG" if n % 3 == 1 else f"V{n}" for n, doc_no in enumerate(documents)
    }
    return write_landing(
        tmp_path_factory.mktemp("lopsided"),
        pnl_layout=[{"sachkonto": "60", "level_1": "IT"}],
        gl_entries=[
            {
                **defaults,
                "entry_no": n,
                "document_no": doc_no,
                "g_l_account_no": "60",
                "amount": "1",
            }
            for n, doc_no in enumerate(documents)
        ],
        vendor_ledger=[
            {**defaults, "entry_no": n, "document_no": doc_no, "vendor_no": vendor}
            for n, (doc_no, vendor) in enumerate(vendors.items())
        ],
    )


@pytest.mark.parametrize(
    ("name", "joined_on"),
    [
        ("v_gl_entries", 6),
        ("v_vendor_ledger_entries", 3),
        ("v_plan_actual_vendor", 1),
        ("fact_gl_entries", 1),
        ("stream_gl_fact_load", 1),
        ("stream_budget_overruns", 1),
    ],
)
def test_salted_join_partitions_stay_below_twice_the_average_size(
    spark, lopsided, configure, monkeypatch, name, joined_on
):
    configure(NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"})
    max_partition_fractions = []

    def salted_lookup_spy(*args):
        joined_df = salted_lookup(*args)
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        max_partition_fractions.append(max(sizes) / sum(sizes))
        return joined_df

    for module in ("plans.books", "plans.entries", "plans.views", "streaming.ledger"):
        monkeypatch.setattr(f"saldomart.{module}.salted_lookup", salted_lookup_spy)
    JOBS[name](spark, lopsided)
    assert len(max_partition_fractions) == joined_on
    assert max(max_partition_fractions) < 2 / 8


def test_number_of_hot_keys_is_not_capped(spark, configure):
    configure({"spark.sql.shuffle.partitions": "200"})
    assert (
        len(hot_codes(spark.range(800_000).selectExpr("string(id % 80) code"))["code"])
        == 80
    )


def test_gl_fact_finds_hot_documents_without_extra_scan(spark, lopsided, monkeypatch):
    books = open_books(spark, lopsided)
    prepare(books, [FACT_GL])
    monkeypatch.setattr("saldomart.plans.books.hot_codes", pytest.fail)
    assert list(books.hot_documents()) == ["HOT"]


def test_global_row_numbering_does_not_shuffle_after_sort(spark, configure, plan_of):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = with_row_number(spark.range(5000), "place", [F.desc("id")])
    assert result_df.filter("place != 5000 - id").isEmpty()
    assert "Exchange" not in plan_of(result_df)


def test_only_duplicate_pages_are_shuffled(spark, odd_company, plan_of):
    plan = plan_of(deduplicate_pages(Landing(spark, odd_company).service_pages()))
    assert re.search(r"Union\n.*BroadcastHashJoin.*LeftAnti.*\n.*FileScan.*body", plan)


@pytest.mark.parametrize("words", [2, repeats.BITMAP_WORDS])
def test_bitmap_flags_every_duplicate_key(spark, monkeypatch, words):
    monkeypatch.setattr(repeats, "BITMAP_WORDS", words)
    counts = {
        -(2**63): 2,
        -1: 2,
        0: 2,
        1: 1,
        63: 2,
        70: 3,
        71: 1,
        200: 4,
        2**63 - 1: 5,
        None: 2,
    }
    keys = [(key,) for key, count in counts.items() for _ in range(count)]
    df = spark.createDataFrame(keys, "key bigint")
    unflagged_df, candidates_df = repeats.split_duplicate_candidates(
        df, "key", repeats.build_duplicate_bitmap(df, "key")
    )
    assert {None, 1} <= {key for (key,) in unflagged_df.collect()} <= {None, 1, 71}
    assert_same_rows(unflagged_df.union(candidates_df), keys)


@pytest.fixture(scope="module")
def one_repeat(tmp_path_factory):
    """Write 1,000 payables lines, a duplicate with a different amount and a null-key line."""
    line = {"posting_date": "2026-01-10", "g_l_account_no": "21000", "document_no": "D"}
    lines = [{**line, "entry_no": entry_no, "amount": "1"} for entry_no in range(1000)]
    lines += [{**line, "entry_no": 7, "amount": "50"}, {**line, "amount": "200"}]
    invoices = [{**line, "entry_no": 0, "vendor_no": "V1", "amount_lcy": "999"}]
    return write_landing(
        tmp_path_factory.mktemp("once"), gl_entries=lines, vendor_ledger=invoices
    )


@pytest.fixture
def contested(monkeypatch):
    """Record the input row count of each first_per_key call that deduplicates entries."""
    counts = []

    def first_per_key_spy(df, *args):
        counts.append(df.count())
        return first_per_key(df, *args)

    monkeypatch.setattr("saldomart.plans.entries.first_per_key", first_per_key_spy)
    return counts


def test_mart_build_shuffles_only_duplicates_by_entry_number(
    spark, one_repeat, contested
):
    warehouse = Warehouse(spark)
    staging.load_staging(Landing(spark, one_repeat), warehouse)
    fact_df = mart.build_mart(warehouse).read(FACT_GL.name)
    assert_same_rows(fact_df.selectExpr("count(*)", "sum(amount)"), [(1000, 1000)])
    assert sum(contested) == 2


def test_party_names_are_joined_at_document_grain(spark, one_repeat, monkeypatch):
    counts = {}

    def salted_lookup_spy(df, lookup_df, key, *args):
        counts[key] = df.count()
        return salted_lookup(df, lookup_df, key, *args)

    monkeypatch.setattr("saldomart.plans.views.salted_lookup", salted_lookup_spy)
    JOBS["v_gl_entries"](spark, one_repeat)
    assert (counts["customer_no"], counts["vendor_no"], counts["project_no"]) == (
        1,
        1,
        1000,
    )


def test_anomaly_ranking_repeats_only_the_party_join(spark, one_repeat, monkeypatch):
    party_join_flags = []

    def salted_lookup_spy(df, lookup_df, key, *args):
        party_join_flags.append("party" in lookup_df.columns)
        return salted_lookup(df, lookup_df, key, *args)

    monkeypatch.setattr("saldomart.models.anomalies.salted_lookup", salted_lookup_spy)
    scored_df = JOBS["posting_anomaly_scores"](spark, one_repeat)
    ranks_df = scored_df.select("source_entry_no", "anomaly_score", "anomaly_rank")
    assert_same_rows(
        ranks_df, [(entry_no, 0.0, entry_no + 1) for entry_no in range(1000)]
    )
    assert party_join_flags == [False, False, False, True, True]


def test_subledger_check_sorts_only_duplicates_regardless_of_account(
    spark, tmp_path, contested
):
    entries = [
        (1, "60"),
        (1, "21000"),
        (2, "21000"),
        (2, "60"),
        (3, "21000"),
        (4, "60"),
    ]
    line = {"posting_date": "2026-01-10", "document_no": "D"}
    lines = [
        {
            **line,
            "entry_no": entry_no,
            "g_l_account_no": account,
            "amount": str(entry_no),
        }
        for entry_no, account in entries
    ]
    diff_df = JOBS["check_subledger_vs_gl"](
        spark, write_landing(tmp_path, gl_entries=lines)
    )
    assert_same_rows(diff_df, [("vendor", "D", 0, 2, 0, 5, -5)])
    assert sum(contested) == 4


def test_excluded_rows_are_summarized_without_grouping_unique_entries(
    spark, one_repeat
):
    excluded_df = balances._summarize_excluded_rows(
        Landing(spark, one_repeat).staged(GL_ENTRIES), GL_ENTRIES
    )
    assert_same_rows(excluded_df, [(7, 1, 50), (None, 1, 200)])
