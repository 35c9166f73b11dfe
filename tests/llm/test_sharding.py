"""Tests for virtual slots, the versioned slot-to-shard map, and row positions within shards."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tallymill.llm.sharding import (
    SlotMapStore,
    rebalance_slots,
    get_rows_to_move,
    run_shard,
    shard_assignments,
    with_positions,
    with_shards,
    with_slots,
)
from tests.llm.support import (
    assert_clashing_columns_intact,
    collect_by_id,
    frame,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_rows


def compute_shard_loads(owners, loads):
    totals = Counter()
    for owner, load in zip(owners, loads):
        totals[owner] += load
    return totals


def assert_contiguous_positions(shard_positions):
    by_shard = defaultdict(list)
    for shard, position in sorted(shard_positions):
        by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions))) for positions in by_shard.values()
    )


def test_sample_shards_are_balanced_by_size(spark, sample_dir):
    result = shard_assignments(spark, sample_dir)
    actual = collect_by_id(result)
    rows = read_sample_rows(sample_dir, "doc_id", "text")
    expected = {
        doc_id: (len(raw := text.encode()) + 1, zlib.crc32(raw))
        for doc_id, text in rows
    }
    assert {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in actual.items()
    } == expected
    loads = compute_shard_loads(
        *zip(*((row["shard"], row["size"]) for row in actual.values()))
    )
    assert sorted(loads) == list(range(16)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )
    assert_contiguous_positions((row["shard"], row["slot"]) for row in actual.values())
    assert collect_by_id(shard_assignments(spark, sample_dir)) == actual
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "RDD")
        if keyword in get_physical_plan(result)
    ]


@pytest.mark.parametrize(
    ("n_shards", "needed"), [(16, 0), (17, 1 / 17), (32, 1 / 2), (12, 1 / 4)]
)
def test_rebalance_data_movement_is_near_minimal(n_shards, needed):
    rng = random.Random(1)
    loads = [int(rng.expovariate(1e-6)) for _ in range(4096)]
    before = rebalance_slots([None] * 4096, loads, 16)
    after = rebalance_slots(before, loads, n_shards)
    totals = compute_shard_loads(after, loads)
    assert (
        sorted(totals) == list(range(n_shards))
        and max(totals.values()) < 1.02 * sum(loads) / n_shards
    )
    assert sum(
        load for load, old, new in zip(loads, before, after) if old != new
    ) <= 1.05 * needed * sum(loads)


def test_empty_slots_are_distributed_evenly():
    assert set(Counter(rebalance_slots([None] * 64, [0] * 64, 4)).values()) == {16}


def test_map_versions_are_created_only_on_change_and_remain_readable(
    spark, sample_dir, tmp_path
):
    input_path = f"{sample_dir}/documents.parquet"
    output_path = str(tmp_path / "shards")
    maps_dir = tmp_path / "maps"
    assert run_shard(spark, input_path, output_path, str(maps_dir), n_shards=4) == {
        "map_version": 1,
        "slots_moved": 0,
    }
    before = collect_by_id(spark.read.parquet(output_path))
    assert run_shard(spark, input_path, output_path, str(maps_dir), n_shards=4) == {
        "map_version": 1,
        "slots_moved": 0,
    }
    (maps_dir / "version-000002").mkdir()
    assert (
        run_shard(spark, input_path, output_path, str(maps_dir), n_shards=5)[
            "map_version"
        ]
        == 3
    )
    after = collect_by_id(spark.read.parquet(output_path))
    assert {row["shard"] for doc_id, row in after.items() if row != before[doc_id]} == {
        4
    }
    first_map = SlotMapStore(spark, str(maps_dir)).read(1)
    assert all(
        first_map.owners[row["virtual_slot"]] == row["shard"] for row in before.values()
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, None), (None, "é"), (1, ""), (2, "x"), (2, "x"), (3, "y" * 2_000_000)],
    ],
)
def test_edge_case_rows_are_assigned_shard_and_position(spark, tmp_path, rows):
    slotted_df = with_slots(with_clashing_columns(frame(spark, rows)))
    assigned_df = with_positions(
        with_shards(
            slotted_df, SlotMapStore(spark, str(tmp_path)).rebalance(slotted_df, 2)
        )
    )
    assert (
        sorted(size for (size,) in collect_rows(assigned_df.select("size")))
        == [1, 1, 2, 2, 3, 2_000_001][: len(rows)]
    )
    assert_contiguous_positions(collect_rows(assigned_df.select("shard", "position")))
    if rows:
        assert_clashing_columns_intact(assigned_df)


def test_only_rows_in_reassigned_slots_move(spark, tmp_path):
    slotted_df = with_slots(frame(spark, [(i, "x" * (i % 50)) for i in range(2000)]))
    map_store = SlotMapStore(spark, str(tmp_path))
    empty_map = map_store.current
    old_map = map_store.rebalance(slotted_df, 4)
    new_map = map_store.rebalance(slotted_df, 5)
    before, after = (
        dict(collect_rows(with_shards(slotted_df, slot_map).select("doc_id", "shard")))
        for slot_map in (old_map, new_map)
    )
    expected = {
        (doc_id, shard, after[doc_id])
        for doc_id, shard in before.items()
        if shard != after[doc_id]
    }
    assert (
        set(
            collect_rows(
                get_rows_to_move(slotted_df, old_map, new_map).select(
                    "doc_id", "earlier_shard", "shard"
                )
            )
        )
        == expected
    )
    assert 0 < len(expected) < 500
    assert [
        get_rows_to_move(slotted_df, source_map, new_map).count()
        for source_map in (empty_map, new_map)
    ] == [2000, 0]


def test_run_shard_preserves_columns_and_refuses_to_overwrite_input(spark, tmp_path):
    input_path, output_path, maps_dir = (
        str(tmp_path / name) for name in ("documents", "shards", "maps")
    )
    rows = [(1, "a", "small"), (2, "b", "large")]
    frame(spark, rows, "doc_id bigint, text string, size string").write.parquet(
        input_path
    )
    run_shard(spark, input_path, output_path, maps_dir, n_shards=2)
    with pytest.raises(ValueError, match="holds the input"):
        run_shard(spark, output_path, output_path, maps_dir, n_shards=3)
    assert (
        sorted(
            collect_rows(
                spark.read.parquet(output_path).select("doc_id", "text", "size")
            )
        )
        == rows
    )
    assert SlotMapStore(spark, maps_dir).current.version == 1
