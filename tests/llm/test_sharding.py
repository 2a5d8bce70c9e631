import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    assert_native_plan,
    documents,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import to_multiset
from trailkeeper.llm import jobs
from trailkeeper.llm.sharding import SlotMapStore, rebalance, shard_records
from trailkeeper.workspace import create_small_dataframe


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "maps"))


@pytest.fixture
def sizes():
    rng = random.Random(9)
    return [int(rng.lognormvariate(7, 1)) for _ in range(4096)]


def shard(spark, rows, num_shards, store):
    records_df = with_conflicting_columns(
        create_small_dataframe(spark, list(rows), "id bigint, bytes bigint")
    )
    return shard_records(records_df, ["id"], "bytes", num_shards, store)


def compute_shard_loads(owners, sizes):
    return [
        sum(size for owner, size in zip(owners, sizes) if owner == shard_id)
        for shard_id in range(max(owners) + 1)
    ]


def moved_fraction(before, after, sizes):
    return sum(
        size for old, new, size in zip(before.owners, after.owners, sizes) if old != new
    ) / sum(sizes)


def assert_contiguous_positions(assignments):
    positions_by_shard = defaultdict(list)
    for shard_id, position in assignments:
        positions_by_shard[shard_id].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.mark.parametrize("shards", [23, 25, 48])
def test_resharding_keeps_data_movement_near_minimum(sizes, shards):
    before = rebalance(None, sizes, 24)
    after = rebalance(before, sizes, shards)
    assert (
        after.version == 2
        and max(compute_shard_loads(after.owners, sizes)) < 1.01 * sum(sizes) / shards
    )
    assert moved_fraction(before, after, sizes) < 1.1 * abs(shards - 24) / max(
        shards, 24
    )


def test_slot_map_changes_only_when_balance_improves(sizes):
    before = rebalance(None, sizes, 24)
    assert rebalance(before, sizes, 24) is before
    new_sizes = [
        size * (2 if owner == 3 else 1) for owner, size in zip(before.owners, sizes)
    ]
    after = rebalance(before, new_sizes, 24)
    assert (
        max(compute_shard_loads(after.owners, new_sizes)) < 1.01 * sum(new_sizes) / 24
        and moved_fraction(before, after, new_sizes) < 0.045
    )
    skewed_map = rebalance(None, [100, 1, 1], 2)
    assert rebalance(skewed_map, [100, 1, 1], 2) is skewed_map


def test_shard_assignments_match_stored_slot_map_versions(spark, store, sizes):
    v1_df = shard(spark, enumerate(sizes), 6, store)
    assert_native_plan(v1_df)
    assert to_multiset(
        shard(spark, reversed(list(enumerate(sizes))), 6, store)
    ) == to_multiset(v1_df)
    v2_df = shard(spark, enumerate(sizes), 7, store)
    assert to_multiset(v1_df, "id", "virtual_slot") == to_multiset(
        v2_df, "id", "virtual_slot"
    )
    for version, rows in enumerate([v1_df.collect(), v2_df.collect()], 1):
        slot_map = store.read(version)
        assert all(
            (row.map_version, row.shard) == (version, slot_map.owners[row.virtual_slot])
            for row in rows
        )
        assert (
            max(compute_shard_loads(*zip(*((row.shard, row.bytes) for row in rows))))
            < 1.01 * sum(sizes) / slot_map.shards
        )
        assert_contiguous_positions((row.shard, row.position) for row in rows)
    with pytest.raises(FileExistsError):
        store.publish(store.latest())


def test_sharding_handles_empty_input_and_null_sizes(spark, store):
    assert shard(spark, [], 4, store).isEmpty()
    assert set(Counter(store.latest().owners).values()) == {2048}
    assert to_multiset(
        shard(spark, [(None, None)] * 2, 4, store), "position"
    ) == Counter([(0,), (1,)])


def test_sharding_job_balances_duplicate_texts_and_preserves_edge_case_rows(
    spark, tmp_path
):
    docs = [(n, "the same text " * 40) for n in range(3000)] + edge_case_documents(3000)
    documents(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.shard_documents(spark, str(tmp_path)).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert Counter(row[:3] for row in rows) == Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded
    )
    shard_loads = compute_shard_loads(*zip(*((row.shard, row.size) for row in rows)))
    assert len(shard_loads) == 24 and max(shard_loads) < 1.02 * min(shard_loads)
    assert_contiguous_positions((row.shard, row.slot) for row in rows)
