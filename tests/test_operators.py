"""Test the skew-handling operators against naive reference implementations."""

import math
from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.builders import create_df
from tests.support.compare import sort_rows, collect_sorted
from topicmill.operators import joins
from topicmill.operators.bitsets import explode_runs, to_bitsets, without_numbers
from topicmill.operators.components import connected_components
from topicmill.operators.joins import (
    fits_broadcast,
    join_salted,
    prefilter_duplicate_keys,
)
from topicmill.operators.ordered import (
    preceding_max,
    preceding_sum,
    sampled_block,
    with_preceding_aggregates,
)
from topicmill.operators.percentiles import exact_percentiles
from topicmill.session import default_settings

PAIR_SCHEMA = "key string, number bigint"


def generate_skewed_pairs(count: int, max_abs_value: int) -> list[tuple[str, int]]:
    rng = Random(0)
    return [
        (rng.choice("aaabc"), rng.randint(-max_abs_value, max_abs_value))
        for _ in range(count)
    ]


def largest_task_share(spark, df) -> float:
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows_per_task = Counter(
            collect_sorted(df.select(spark_partition_id().alias("task")))
        )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.fixture
def half_on_one_key(spark):
    return spark.range(20_000, numPartitions=64).selectExpr(
        "if(id % 2 = 0, 0, id div 4) AS key"
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("in_blocks", [False, True])
def test_running_totals(spark, as_if_large, descending, in_blocks):
    pairs = sorted(set(generate_skewed_pairs(300, 1000)))
    df = create_df(spark, PAIR_SCHEMA, pairs)
    result_df = with_preceding_aggregates(
        df,
        ["key"],
        ["number"],
        sampled_block(df, "number") if in_blocks else None,
        descending=descending,
        total=preceding_sum("number"),
        highest=preceding_max("number"),
    )

    def get_preceding_values(key, number):
        return [
            n
            for k, n in pairs
            if k == key and (n > number if descending else n < number)
        ]

    assert collect_sorted(result_df) == [
        (
            *pair,
            sum(get_preceding_values(*pair)),
            max(get_preceding_values(*pair), default=None),
        )
        for pair in pairs
    ]


def test_sampled_blocks_are_balanced_on_skewed_values(spark):
    df = spark.range(1_000_000).selectExpr("if(id % 3 = 0, 7, id * id) AS major", "id")
    block_sizes = collect_sorted(
        df.groupBy(sampled_block(df, "major", "id")).count(), "count"
    )
    assert max(block_sizes)[0] < 3 * 2**16


def test_exact_percentiles(spark):
    pairs = [
        *generate_skewed_pairs(2000, 50),
        *generate_skewed_pairs(500, 10**15),
        ("lone", 0),
    ]
    percentiles = {"lowest": 0, "p1": 1, "p50": 50, "p99": 99, "highest": 100}
    result_df = exact_percentiles(
        create_df(spark, PAIR_SCHEMA, pairs), ["key"], "number", percentiles
    )

    expected = []
    for key, group in groupby(sorted(pairs), key=lambda pair: pair[0]):
        values = [number for _, number in group]
        ranks = (
            max(math.ceil(len(values) * percentile / 100), 1)
            for percentile in percentiles.values()
        )
        expected.append((key, len(values), *(values[rank - 1] for rank in ranks)))
    assert collect_sorted(result_df, "key", "count", *percentiles) == expected


def test_bitsets_preserve_exact_membership(spark):
    edge_cases = [("a", -(2**63)), ("a", 2**63 - 1), *(("full", n) for n in range(64))]
    members = [*generate_skewed_pairs(600, 200), *edge_cases]
    bitsets_df = to_bitsets(create_df(spark, PAIR_SCHEMA, members), ["key"], "number")

    runs = collect_sorted(bitsets_df.select("key", explode_runs()))
    decoded_members = [
        (key, n) for key, low, high in runs for n in range(low, high + 1)
    ]
    assert decoded_members == sorted(set(members))

    candidates = {(key, n) for key in "abz" for n in range(-250, 250)} | set(edge_cases)
    non_members_df = without_numbers(
        create_df(spark, PAIR_SCHEMA, list(candidates)), bitsets_df, ["key"], "number"
    )
    assert collect_sorted(non_members_df) == sorted(candidates - set(members))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = create_df(
        spark, PAIR_SCHEMA, [*generate_skewed_pairs(500, 3), (None, 1), ("rare", 1)]
    )
    lookup_df = create_df(
        spark, "key string, tag int", [("a", 1), ("a", 2), ("rare", 3), (None, 4)]
    )
    salted_df = join_salted(facts_df.repartition(40), lookup_df, ["key"], how)
    assert collect_sorted(salted_df) == collect_sorted(
        facts_df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_tasks(spark, half_on_one_key):
    keys_df = spark.range(5_000).toDF("key")
    assert (
        largest_task_share(spark, half_on_one_key.join(keys_df.hint("merge"), "key"))
        > 0.5
    )
    assert (
        largest_task_share(spark, join_salted(half_on_one_key, keys_df, ["key"])) < 0.25
    )


def test_prefilter_keeps_all_duplicates_and_distributes_hot_key(spark, half_on_one_key):
    unique_keys_df = spark.range(-9_000, -1).toDF("key")
    filtered_df = prefilter_duplicate_keys(
        half_on_one_key.union(unique_keys_df), ["key"], sample=half_on_one_key
    )
    assert collect_sorted(filtered_df) == collect_sorted(half_on_one_key)
    assert largest_task_share(spark, filtered_df) < 0.25


def test_broadcast_size_estimate_includes_strings_and_arrays(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(1).selectExpr("repeat('x', 20000) AS text"))
    assert not fits_broadcast(spark.range(1).selectExpr("sequence(1, 1000) AS numbers"))


def test_connected_components(spark):
    rng = Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(200)),
        (700, 700),
    ]
    roots = {node: node for edge in edges for node in edge}
    for left, right in edges:
        low, high = sorted([roots[left], roots[right]])
        roots = {node: low if root == high else root for node, root in roots.items()}

    components_df = connected_components(create_df(spark, "a int, b int", edges))
    assert collect_sorted(components_df) == sort_rows(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
