"""Tests for consistent-hash shard assignment with ``ShardTable``."""

import os
from collections import Counter

import pytest

from rentmill.llm import jobs, sharding
from rentmill.llm.sharding import ShardTable
from tests.llm.support import EDGE_CASE_ROWS, make_documents, sort_rows, collect_tuples


def test_assigns_slots_round_robin_in_preference_order():
    names, owners = ["a", "b", "c"], [None] * 13
    preferences = {name: list(sharding._slot_permutation(name, 13)) for name in names}
    assert all(sorted(slots) == list(range(13)) for slots in preferences.values())
    for name in (names * 5)[:13]:
        owners[next(slot for slot in preferences[name] if owners[slot] is None)] = name
    assert ShardTable(reversed(names), 13).owners == owners


def test_slot_counts_are_balanced_or_proportional_to_weights():
    assert set(Counter(ShardTable.numbered(100).owners).values()) == {655, 656}
    slot_counts = Counter(ShardTable({"a": 1, "b": 3, "c": 0.5}, 9_001).owners)
    assert slot_counts == pytest.approx({"a": 2_000, "b": 6_000, "c": 1_000}, abs=2)


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    before = ShardTable.numbered(64).owners
    after = ShardTable.numbered(65).owners
    extra_reassignments = sum(
        old != new != "shard-00064" for old, new in zip(before, after)
    )
    assert extra_reassignments < 0.01 * len(before)


@pytest.mark.parametrize(
    "arguments", [([], 7), ("ab", 9), ("abc", 2), ({"a": 0}, 7), ("a", 2**31 - 1)]
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        ShardTable(*arguments)


def test_edge_case_rows_round_trip_through_shard_partitions(spark, output):
    table = ShardTable.numbered(3, 31)
    docs_df = make_documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "'old' AS slot", "0 AS shard"
    )
    stored_df = table.write(docs_df, output)
    assert collect_tuples(stored_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    assignments = set(collect_tuples(stored_df, "doc_id", "slot", "shard"))
    assert len(assignments) == len(dict(EDGE_CASE_ROWS))
    assert all(table.owners[slot] == shard for _, slot, shard in assignments)
    partition_dirs = {name for name in os.listdir(output) if "=" in name}
    assert partition_dirs == {f"shard={shard}" for _, _, shard in assignments}


def test_placement_plan_has_no_shuffle_or_python_execution(spark, given):
    sharded_df = ShardTable.numbered(4).place(
        jobs.read(spark, given("sf0.01").path, "documents")
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1
    assert "Python" not in plan and "RDD" not in plan


def test_shard_placement_preserves_documents_and_balances_shards(spark, given):
    data = given("sf0.01")
    rows = jobs.shard_placement(spark, data.path, shards=4).collect()
    expected_sizes = [
        (row["doc_id"], len(row["text"].encode())) for row in data["documents"]
    ]
    assert sorted((row.doc_id, row.text_bytes) for row in rows) == sorted(
        expected_sizes
    )
    assert min(Counter(row.shard for row in rows).values()) > 0.2 * len(rows)


def test_handles_empty_input(spark, output):
    assert (
        ShardTable.numbered(2, 7).write(make_documents(spark, []), output).count() == 0
    )
