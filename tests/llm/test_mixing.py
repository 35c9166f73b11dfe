"""Tests for source mixing: per-source targets, block packing and scheduling."""

from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import spark_partition_id

from tallymill.llm.mixing import cyclic_weights, named_weights, plan_mix, source_mix
from tallymill.session import session_settings
from tests.llm.support import (
    assert_clashing_columns_intact,
    collect_by_id,
    frame,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

SCHEMA = "doc_id bigint, text string, source string"


def compute_reference_targets(sizes):
    weights = {
        source: (5, 2, 1)[i % 3]
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: (sum(sizes.values()) - sum(capped.values()))
            * uncapped_weights[source]
            / sum(uncapped_weights.values())
            for source in uncapped_weights
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_matches_targets(allocation_df, rows):
    allocations = collect_by_id(allocation_df)
    sizes = Counter()
    sampled_words = Counter()
    for doc_id, text, source in rows:
        assert allocations[doc_id]["size"] == len((text or "").encode().split())
        assert 0 <= allocations[doc_id]["taken"] <= 3 * allocations[doc_id]["size"]
        sizes[source] += allocations[doc_id]["size"]
        sampled_words[source] += allocations[doc_id]["taken"]
    targets = compute_reference_targets(sizes)
    for doc_id, _, source in rows:
        assert allocations[doc_id]["source_size"] == sizes[source]
        assert allocations[doc_id]["target"] == pytest.approx(targets[source])
    assert len(allocations) == len(rows) and all(
        abs(sampled_words[source] - targets[source]) <= 0.5001 for source in sizes
    )


def test_sample_mix_matches_targets(spark, sample_dir):
    result_df = source_mix(spark, sample_dir)
    assert_matches_targets(
        result_df, read_sample_rows(sample_dir, "doc_id", "text", "source")
    )
    assert not [
        operator
        for operator in ("Python", "Arrow", "RDD", "NestedLoop", "Cartesian")
        if operator in get_physical_plan(result_df)
    ]


def test_small_sources_are_capped_iteratively(spark, nothing_broadcast):
    sizes = [
        ("B", 2),
        ("a", 300_000),
        ("b", 0),
        ("c", 45_000),
        ("é", 25_000),
        ("😀", 9),
        (None, 90_000),
        (None, 1),
    ]
    rows = [(i, "w " * size, source) for i, (source, size) in enumerate(sizes)] + [
        (-1, None, "a")
    ]
    assert_matches_targets(
        plan_mix(frame(spark, rows, SCHEMA), cyclic_weights()).account, rows
    )


def test_blocks_are_full_and_follow_the_van_der_corput_sequence(spark):
    documents_df = frame(
        spark, [(i, "w " * (1 + i % 23), "abc"[i % 3]) for i in range(900)], SCHEMA
    )
    columns = [
        "slot",
        "block_offset",
        "source",
        "doc_id",
        "pass_no",
        "first_word",
        "n_words",
    ]
    segments = sorted(
        collect_rows(
            plan_mix(documents_df, cyclic_weights(), block_words=16).pieces.select(
                columns
            )
        )
    )
    block_sizes = Counter()
    source_by_slot = {}
    next_word = defaultdict(int)
    for slot, block_offset, source, doc_id, pass_no, first_word, n_words in segments:
        assert (block_offset, first_word) == (
            block_sizes[slot],
            next_word[doc_id, pass_no],
        )
        assert source_by_slot.setdefault(slot, source) == source
        block_sizes[slot] += n_words
        next_word[doc_id, pass_no] += n_words
    source_order = [source_by_slot[slot] for slot in range(len(source_by_slot))]
    assert (
        max(block_sizes.values()) == 16
        and sum(n != 16 for n in block_sizes.values()) <= 3
    )

    points = [int(f"{i:010b}"[::-1], 2) for i in range(1024)]
    assert source_order == [
        sorted(source_order)[point] for point in points if point < len(source_order)
    ]
    assert all(
        abs(source_order[:n].count("a") - n * 5 / 8) < 3
        for n in range(len(source_order))
    )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_mix = plan_mix(
            documents_df.repartition(5), cyclic_weights(), block_words=16
        )
        assert (
            sorted(collect_rows(repartitioned_mix.pieces.select(columns))) == segments
        )


def test_documents_follow_schedule_and_each_partition_matches_target_weights(spark):
    sources = "a" * 3 + "b" * 6 + "c"
    documents_df = frame(
        spark, [(i, "w " * 8, sources[i % 10]) for i in range(3200)], SCHEMA
    )
    mix = plan_mix(documents_df, cyclic_weights(), block_words=16)
    mixed_df = mix.documents().select(
        "doc_id", "source", spark_partition_id().alias("task")
    )
    assert not [
        operator
        for operator in ("Python", "Arrow", "RDD")
        if operator in get_physical_plan(mixed_df)
    ]
    rows = mixed_df.collect()
    scheduled = sorted(
        collect_rows(
            mix.pieces.filter("first_word = 0").select("slot", "block_offset", "doc_id")
        )
    )
    assert [row.doc_id for row in rows] == [doc_id for _, _, doc_id in scheduled]
    assert sum(prev_row.doc_id == row.doc_id for prev_row, row in pairwise(rows)) <= 2

    counts = Counter((row.task, row.source) for row in rows)
    for partition_id, (source, weight) in product(
        range(8), {"a": 5, "b": 2, "c": 1}.items()
    ):
        assert counts[partition_id, source] == pytest.approx(50 * weight, abs=6)


def test_upsamples_or_drops_documents_and_preserves_columns(spark):
    rows = [
        (None, "a b", None),
        (1, "c d", None),
        (1, "c d", None),
        (2, "e f g h i j", "unwanted"),
        (3, None, None),
    ]
    documents_df = with_clashing_columns(frame(spark, rows, SCHEMA))
    mixed_df = plan_mix(documents_df, named_weights({None: 1})).documents()
    assert mixed_df.columns == documents_df.columns
    assert_rows_equal(mixed_df.select("doc_id"), [(None,)] * 2 + [(1,)] * 4)
    assert_clashing_columns_intact(mixed_df)


@pytest.mark.parametrize("rows", [[], [(1, " ", "a")]])
def test_empty_or_blank_corpus_allocates_no_words(spark, rows):
    mix = plan_mix(frame(spark, rows, SCHEMA), cyclic_weights())
    assert_rows_equal(mix.account.select("target", "taken"), [(0.0, 0)] * len(rows))
