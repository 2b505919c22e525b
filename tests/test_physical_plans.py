"""Tests for physical plan properties that cannot be verified from results on small tables."""

import re

import pytest

from topicmill.plans.catalog import QUERIES
from topicmill.sources.tables import Selection


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain_query(name: str, **filters: list[str]) -> str:
        QUERIES[name](spark, Selection(data_dir, **filters)).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("validate_requests", 0),
        ("search_messages", 0),
        ("generate_messages", 1),
        ("encode_records", 1),
        ("delivery_audit", 1),
    ],
)
def test_core_queries_avoid_python_udfs_and_extra_shuffles(plan_of, name, shuffles):
    plan = plan_of(name)
    assert count_plan_nodes(plan, "Exchange") == shuffles
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize(
    "name",
    ["end_offsets", "consumer_lag", "member_report", "offset_gaps", "commit_rewinds"],
)
def test_offset_reports_prune_record_value_and_avoid_cross_joins(plan_of, name):
    assert not re.search("record_value|Cartesian|NestedLoop", plan_of(name))


def test_selection_filters_are_pushed_down_to_scans(plan_of):
    plan = plan_of("consumer_lag", topics=["a"], groups=["g"])
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert all("EqualTo(topic,a)" in filters for filters in pushed_filters)
    assert any("EqualTo(group_id,g)" in filters for filters in pushed_filters)


def test_peek_pushes_offset_upper_bound_down_to_parquet(plan_of):
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(record_offset", plan_of("peek_topics")
    )


@pytest.mark.parametrize("name", ["peek_topics", "slowest_receipts"])
def test_top_n_limit_is_applied_before_first_shuffle(plan_of, name):
    first_match = re.search(
        r"^\(\d+\) (Exchange|WindowGroupLimit)", plan_of(name), re.MULTILINE
    )
    assert first_match[1] == "WindowGroupLimit"
