from collections import Counter
from itertools import cycle

import pyarrow as pa
import pytest

from tests.llm.corpora import create_docs_df, create_df, generate_text, split_words
from tests.support.compare import collect_sorted
from topicmill.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from topicmill.session import default_settings

DOCUMENTS_BY_SOURCE = {"": 2, "B": 150, "a": 40, "b": 12, "é": 25, None: 30}
ROWS = [
    *(
        (
            1000 * source_idx + n,
            generate_text((source, n), 5 + n * 7 % 60),
            None,
            source,
        )
        for source_idx, (source, count) in enumerate(DOCUMENTS_BY_SOURCE.items())
        for n in range(count)
    ),
    *[(7, " twice\tthe  same\n", None, "a")] * 2,
    (None, generate_text("anonymous", 9), None, "a"),
    (8, None, None, "a"),
    (9, "", None, "wordless"),
    (10, generate_text("long", 20_000), None, "B"),
]


def expected_redistributed_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source for source in sizes if scale * weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(scale * weights[source], 3 * sizes[source])
                for source in sizes
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def docs(spark):
    return create_docs_df(spark, ROWS)


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1))).collect()


def test_targets_are_capped_redistributed_and_met_within_rounding(plan):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(split_words(text))
    weights = {"": 5, "B": 2, "a": 1, "b": 5, "wordless": 2, "é": 1, None: 5}
    targets = expected_redistributed_targets(sizes, weights)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        sampled_words[row.source] += row.taken
    assert len(plan) == len(ROWS)
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_documents_are_sampled_evenly_with_one_truncated_per_source(plan):
    for row in plan:
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    truncated_counts = Counter(
        row.source for row in plan if row.size and row.taken % row.size
    )
    assert set(truncated_counts.values()) == {1}


def test_mix_matches_plan_regardless_of_partitioning(docs, plan, as_if_large):
    mixed_rows = mix_sources(
        docs.repartition(5), assign_cyclic_weights(docs, (5, 2, 1))
    ).collect()
    text_by_id = {row[0]: row[1] for row in ROWS}
    actual_words = Counter()
    planned_words = Counter()
    for row in mixed_rows:
        assert text_by_id[row.doc_id].startswith(row.text)
        assert (row.taken, row.n_chars) == (len(split_words(row.text)), len(row.text))
        assert row.size == "extra" and row.epoch in (0, 1, 2)
        actual_words[row.doc_id] += row.taken
    for row in plan:
        planned_words[row.doc_id] += row.taken
    assert actual_words == planned_words


def test_sources_with_zero_or_missing_weight_are_not_sampled(spark):
    docs = create_docs_df(
        spark, [(n, "one two", None, source) for n, source in enumerate("abcccc")]
    )
    weights_df = create_df(
        spark, [("a", 1), ("b", 0)], {"source": pa.string(), "weight": pa.float64()}
    )
    assert collect_sorted(
        plan_mix(docs, weights_df).filter("taken > 0"), "source", "taken"
    ) == [("a", 6)]


def test_handles_high_cardinality_sources(spark):
    sizes = {f"site{i:06}": 1 + i % 50 for i in range(100_000)}
    docs = spark.range(len(sizes)).selectExpr(
        "id AS doc_id",
        "format_string('site%06d', id) AS source",
        "repeat('word ', 1 + int(id % 50)) AS text",
    )
    targets = expected_redistributed_targets(sizes, dict(zip(sizes, cycle((5, 2, 1)))))
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    sampled_words = dict(plan_df.select("source", "taken").collect())
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_cyclic_weights_continue_across_range_partitions(spark):
    sources = [*sorted(f"{letter}{i}" for letter in "aZé" for i in range(40)), None]
    docs = create_docs_df(
        spark, [(n, "", None, source) for n, source in enumerate(sources[::-1])]
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assigned_weights = dict(assign_cyclic_weights(docs, range(1, 8)).collect())
    assert assigned_weights == dict(zip(sources, cycle(range(1, 8))))


def test_excess_budget_cascades_across_capped_sources(spark):
    sizes = {"a": 1, "b": 10, "c": 50, "d": 939}
    weights = {"a": 1, "b": 1e-2, "c": 1e-4, "d": 1e-6}
    docs = create_docs_df(
        spark, [(0, "word " * size, None, source) for source, size in sizes.items()]
    )
    weights_df = create_df(
        spark, list(weights.items()), {"source": pa.string(), "weight": pa.float64()}
    )
    sampled_words = dict(collect_sorted(plan_mix(docs, weights_df), "source", "taken"))
    assert sampled_words == {"a": 3, "b": 30, "c": 150, "d": 817}


def test_empty_input(spark):
    docs = create_docs_df(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, (1,))).collect() == []
