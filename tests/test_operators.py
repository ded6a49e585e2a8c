"""Test the generic operators against brute-force results on multi-partition input."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from saldomart.audits.keys import find_sequence_gaps
from saldomart.operators import graphs, member_ids
from saldomart.operators.joins import lookup, upsert
from saldomart.operators.ordering import top_n_per_group, with_row_number
from saldomart.operators.ranges import range_join
from saldomart.operators.rows import create_literal_df
from tests.comparing import assert_same_rows


@pytest.fixture
def many_tasks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr(
        "id",
        "case id % 4 when 0 then null when 1 then string(id % 97) else 'hot' end as owner",
        "if(id % 11 = 0, null, id * 7919 % 101 - 50) as amount",
    )


@pytest.mark.parametrize("group_by", [[], ["owner"]])
def test_row_numbers_and_running_sums_match_window_functions(
    many_tasks, skewed, group_by
):
    order = [F.desc_nulls_last("amount"), "id"]
    window = Window.partitionBy(*group_by).orderBy(*order)
    expected = skewed.select(
        "*", F.row_number().over(window), F.zeroifnull(F.sum("amount").over(window))
    )
    assert_same_rows(
        with_row_number(skewed, "place", order, group_by, {"sum": "amount"}), expected
    )


def test_top_n_is_independent_of_window_group_limit_threshold(
    many_tasks, skewed, configure
):
    expected = top_n_per_group(skewed, "rank", 5, ["amount", "id"], ["owner"]).collect()
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "2"})
    assert_same_rows(
        top_n_per_group(skewed, "rank", 5, ["amount", "id"], ["owner"]), expected
    )


def test_lookup_is_null_safe(spark):
    df = create_literal_df(spark, ["a", "b"], [("x", None), ("x", "y"), (None, None)])
    lookup_df = create_literal_df(
        spark, ["a", "b", "value"], [("x", None, 1), ("", "", 2)]
    )
    expected = [("x", None, 1), ("x", "y", None), (None, None, None)]
    assert_same_rows(lookup(df, lookup_df, ["a", "b"]), expected)


def test_upsert_never_replaces_a_value_with_null(spark):
    target_df = create_literal_df(
        spark, ["key", "a", "b", "own"], [(1, "a", "b", 9), (2, "a", "b", 9)]
    )
    updates_df = create_literal_df(
        spark, ["key", "a", "b"], [(1, "A", None), (3, None, "B")]
    )
    expected = [(1, "A", "b", 9), (2, "a", "b", 9), (3, None, "B", None)]
    assert_same_rows(upsert(target_df, updates_df, "key"), expected)


def test_member_ids_stay_unique_and_stable_when_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(member_ids, "HASH_BITS", 4)
    keys_df = spark.range(200).selectExpr("string(id) as number")
    initial_df = member_ids.assign_member_ids(
        keys_df.filter("number >= '5'"), "number", "id"
    )
    updated_df = member_ids.assign_member_ids(
        lookup(keys_df, initial_df, "number"), "number", "id"
    )
    ids = dict(updated_df.collect())
    assert len(set(ids.values())) == 200 and min(ids.values()) > 0
    assert dict(initial_df.collect()).items() <= ids.items()

    fact_df = keys_df.union(spark.sql("select null"))
    collisions = member_ids.find_id_collisions(updated_df, "number", "id")
    result_df = member_ids.attach_member_id(fact_df, "number", "id", collisions)
    assert dict(result_df.collect()) == ids | {None: None}


def test_find_roots_handles_deep_and_wide_trees(spark):
    parents = {node: node - 1 for node in range(1, 150)} | dict.fromkeys(
        range(1001, 1500), 1000
    )
    result_df = graphs.find_roots(
        create_literal_df(spark, ["node", "parent"], list(parents.items()))
    )
    expected = [(node, 0, node) if node < 1000 else (node, 1000, 1) for node in parents]
    assert_same_rows(result_df, expected)


def test_connected_components_handles_shuffled_path_and_random_edges(spark):
    rng = random.Random(3)
    path = rng.sample(range(60), 60)
    edges = list(zip(path, path[1:])) + [
        tuple(rng.sample(range(100, 200), 2)) for _ in range(60)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    result_df = graphs.connected_components(
        create_literal_df(spark, ["one", "other"], [*edges, (777, 777)])
    )
    assert_same_rows(
        result_df, [(node, min(component)) for node, component in components.items()]
    )


def test_transitive_closure_handles_cycles(spark):
    edges = [(node, node + 1) for node in range(11)] + [(6, 2), (20, 20)]
    reachable = defaultdict(set)
    for _ in edges:
        for start, end in edges:
            reachable[start] |= {end} | reachable[end]
    result_df = graphs.transitive_closure(
        create_literal_df(spark, ["start", "end"], edges)
    )
    assert_same_rows(
        result_df, [(start, end) for start, ends in reachable.items() for end in ends]
    )


def test_range_join(spark, many_tasks):
    bounds = [
        (0, 0),
        (1, 1),
        (5, 3),
        (-9, 4),
        (3, 19_001),
        (3, 19_001),
        (19_998, 10**6),
    ]
    values_df = spark.range(0, 20_000, 2)
    result_df = range_join(
        create_literal_df(spark, ["low", "high"], bounds), values_df, "id"
    )
    expected = [
        (lo, hi, n)
        for lo, hi in set(bounds)
        for n in range(0, 20_000, 2)
        if lo <= n <= hi
    ]
    assert_same_rows(result_df, expected)


def test_finds_sequence_gaps_across_blocks_and_at_bigint_limits(spark, many_tasks):
    rng = random.Random(5)
    numbers = {
        -(2**63),
        -(2**62),
        -2,
        -1,
        0,
        63,
        64,
        65_535,
        65_536,
        131_071,
        2**62,
        2**63 - 1,
    }
    numbers = sorted(numbers | {rng.randrange(-200, 2000) for _ in range(1500)})
    df = create_literal_df(spark, ["n"], [(n,) for n in [*numbers, None, *numbers]])
    expected = [
        (a + 1, b - 1, b - a - 1) for a, b in zip(numbers, numbers[1:]) if b - a > 1
    ]
    assert_same_rows(find_sequence_gaps(df, "n"), expected)
