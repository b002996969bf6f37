"""Tests for consistent-hash sharding with a permutation-based lookup table."""

import re
from collections import Counter

import pytest

from phraseshelf.llm import jobs
from phraseshelf.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns


def test_slots_are_balanced_across_shards():
    slot_counts = Counter(build_lookup_table(range(50), 5003))
    assert set(slot_counts) == set(range(50)) and set(slot_counts.values()) == {
        100,
        101,
    }


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(50))
    after = build_lookup_table(set(range(50)) - {17})
    num_reassigned = sum(old != new for old, new in zip(before, after) if old != 17)
    assert num_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"), [([1], 100), ([], 7), (range(8), 7), ([1], 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_parameters(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_shard_assignment_uses_broadcast_join(spark, sample_dir):
    plan = get_physical_plan(
        assign_shards(jobs.read(spark, sample_dir, "documents"), range(4), size=101)
    )
    assert "BroadcastHashJoin" in plan
    assert not re.search("hashpartitioning|Python|Arrow|ExistingRDD", plan)


def test_writes_every_sample_to_its_assigned_shard(spark, sample_dir, sample_documents):
    stored_rows = jobs.shard_documents(spark, sample_dir).collect()
    lookup_table = build_lookup_table(range(64))
    assert sorted(row.doc_id for row in stored_rows) == sorted(
        r["doc_id"] for r in sample_documents
    )
    assert all(row.shard == lookup_table[row.slot] for row in stored_rows)
    assert len({row.shard for row in stored_rows}) == 64


def test_preserves_edge_case_rows_and_colocates_equal_keys(documents, tmp_path):
    df = with_conflicting_columns(
        documents([*EDGE_CASE_TEXTS, (4, "a"), (None, "b"), (None, "c")])
    )
    stored_df = write_shards(
        assign_shards(df, range(5), size=101), str(tmp_path / "shards")
    )
    assert collect_sorted_rows(stored_df.drop("slot", "shard")) == collect_sorted_rows(
        df.drop("slot", "shard")
    )
    assert (
        stored_df.select("doc_id", "shard").distinct().count()
        == len(EDGE_CASE_TEXTS) + 1
    )


def test_empty_input_returns_no_rows(documents, tmp_path):
    assigned_df = assign_shards(documents([]), range(3), size=7)
    assert write_shards(assigned_df, str(tmp_path / "shards")).collect() == []
