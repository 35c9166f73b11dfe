"""Tests for Order MinHash, banded edit distance, and near-duplicate clustering against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, array_union, collect_set, count, expr, lit

from tallymill.llm import near_duplicates
from tallymill.llm.near_duplicates import (
    NearDuplicateRule,
    drop_near_duplicates,
    cluster_near_duplicates,
    near_duplicate_report,
)
from tallymill.llm.order_minhash import (
    are_similar,
    banded_edit_distance,
    shingle_sequences,
    sketch,
)
from tallymill.llm.texts import odd_multipliers
from tallymill.operators.graph import connected_components
from tallymill.plans.lineage import combine
from tests.llm.support import (
    assert_clashing_columns_intact,
    collect_by_id,
    frame,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal, collect_rows


def edit_distance(first, second):
    offsets = np.arange(len(second) + 1)
    second = np.array(second)
    row = offsets
    for i, element in enumerate(first, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (second != element)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def compute_reference_clusters(rows):
    sequences = {}
    for doc_id, text in rows:
        tokens = (text or "").lower().encode().split()
        sequences[doc_id] = [
            hash(tuple(tokens[i : i + 5])) for i in range(max(len(tokens) - 4, 1))
        ]
    shingle_sets = {doc_id: set(sequence) for doc_id, sequence in sequences.items()}
    clusters = {doc_id: {doc_id} for doc_id in sequences}
    for left, right in combinations(sequences, 2):
        if right not in clusters[left] and 10 * len(
            shingle_sets[left] & shingle_sets[right]
        ) > len(shingle_sets[left]):
            if 5 * edit_distance(sequences[left], sequences[right]) <= max(
                len(sequences[left]), len(sequences[right])
            ):
                merged = clusters[left] | clusters[right]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


def apply_random_edits(tokens, n_edits, rng):
    tokens = list(tokens)
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randint(0, 2)] = [
            type(tokens[0])(rng.getrandbits(40))
        ] * rng.randint(0, 2)
    return tokens


def get_shingle_sequence(text):
    return next(shingle_sequences(pa.array([text]), 5))


def make_candidate_pairs(spark, n_query_docs, n_texts, n_needed):
    pairs_df = (
        spark.range(n_texts)
        .toDF("src")
        .join(spark.range(n_query_docs).toDF("dst"), expr("src > dst"))
    )
    cluster_exprs = ["src AS src_family", "dst AS dst_family", "0L AS largest"]
    return pairs_df.selectExpr(
        "*", *cluster_exprs, "dst AS seeker", f"bigint({n_needed}) AS n_needed"
    )


def test_banded_distance_is_exact_within_band_and_never_underestimates():
    rng = random.Random(1)
    for _ in range(120):
        original = rng.choices(range(rng.choice([2, 50])), k=rng.randint(150, 500))
        shorter, longer = sorted(
            [
                original,
                apply_random_edits(original, rng.randint(0, 40), rng)[
                    rng.randint(0, 30) :
                ],
            ],
            key=len,
        )
        distance = edit_distance(longer, shorter)
        assert banded_edit_distance(longer, shorter, int(distance)) == distance
        assert banded_edit_distance(longer, shorter, int(distance) // 2) >= distance


def test_sketches_are_sensitive_to_order_and_repetition():
    paragraphs = [generate_text(seed, 200) for seed in range(12)]
    multipliers = odd_multipliers(400, 0)

    def estimate_similarity(first, second):
        return np.mean(
            sketch(get_shingle_sequence(first), multipliers, 3)
            == sketch(get_shingle_sequence(second), multipliers, 3)
        )

    text = " ".join(paragraphs)
    assert estimate_similarity(text, text.upper().replace(" ", "\n")) == 1
    assert 0.7 < estimate_similarity(text, " ".join(paragraphs[:11])) < 0.85
    assert estimate_similarity(text, " ".join(reversed(paragraphs))) < 0.05
    assert estimate_similarity(text, f"{text} {text} {text}") < 0.1


def test_similarity_threshold_is_inclusive():
    assert are_similar(
        get_shingle_sequence(generate_text(1, 104)),
        get_shingle_sequence(generate_text(1, 84)),
        0.8,
    )
    assert not are_similar(
        get_shingle_sequence(generate_text(1, 104)),
        get_shingle_sequence(generate_text(1, 83)),
        0.8,
    )


def test_sample_clusters_match_brute_force_reference(spark, sample_dir):
    assert_rows_equal(
        near_duplicate_report(spark, sample_dir),
        compute_reference_clusters(read_sample_rows(sample_dir, "doc_id", "text")),
    )


def test_clusters_match_reference_for_edited_copies_chains_and_shared_passages(
    spark, nothing_broadcast
):
    rng = random.Random(2)
    chain_words = words(1, 400)
    passage = generate_text(2, 60)
    texts = [
        " ".join(apply_random_edits(words(3, 120), rng.randint(0, 6), rng))
        for _ in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{generate_text(10 + i, i % 7)} {passage} {generate_text(100 + i, i)}"
        for i in range(50)
    ]
    texts += [
        None,
        "",
        " ",
        "two words",
        "Two  words",
        "words two",
        f"{generate_text(4, 50)} {generate_text(5, 50)}",
    ]
    texts += [f"{generate_text(5, 50)} {generate_text(4, 50)}"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows_equal(
        cluster_near_duplicates(frame(spark, rows)), compute_reference_clusters(rows)
    )


def test_links_duplicates_when_their_only_bucket_has_an_unrelated_pivot(spark):
    texts_df = frame(
        spark,
        [
            (1, generate_text(1, 100)),
            (2, generate_text(1, 95)),
            (3, generate_text(2, 100)),
        ],
        "key bigint, text string",
    )
    single_bucket_df = texts_df.select(
        "key", array(lit(7).cast("bigint")).alias("sketch")
    )
    edge_batches = near_duplicates._find_duplicate_edges(
        single_bucket_df, texts_df, NearDuplicateRule()
    )
    assert [
        collect_rows(edges.frame.select("src", "dst")) for edges in edge_batches
    ] == [[], [(2, 1)]]


def test_large_cluster_missed_by_pivots_is_connected_without_all_pairs(spark):
    rows = [
        (key, f"{generate_text(1, 60)} {generate_text(10 + key, key % 10)}")
        for key in range(500)
    ] + [(999, generate_text(2, 60))]
    texts_df = frame(spark, rows, "key bigint, text string")
    single_bucket_df = texts_df.select(
        "key", array(lit(7).cast("bigint")).alias("sketch")
    )
    edges = combine(
        list(
            near_duplicates._find_duplicate_edges(
                single_bucket_df, texts_df, NearDuplicateRule()
            )
        )
    )
    assert edges.n_rows < 10 * len(rows)
    assert_rows_equal(
        connected_components(edges.frame.select("src", "dst"))
        .frame.groupBy("label")
        .count()
        .drop("label"),
        [(500,)],
    )


def test_large_groups_need_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []

    def with_pair_counting(verify_fn):
        return lambda pairs_df, *args: pair_counts.append(
            pairs_df.distinct().count()
        ) or verify_fn(pairs_df, *args)

    for name in ("_confirmed", "_confirmed_by_tile"):
        monkeypatch.setattr(
            near_duplicates, name, with_pair_counting(getattr(near_duplicates, name))
        )
    rng = random.Random(3)
    passage = generate_text(2, 60)
    long_doc = words(4, 60_000)
    texts = [" ".join(apply_random_edits(words(1, 150), 2, rng)) for _ in range(1000)]
    texts += [f"{passage} {generate_text(10 + i, 40)}" for i in range(1000)]
    texts += [
        " ".join(long_doc),
        " ".join(apply_random_edits(long_doc, 200, rng)),
        " ".join(long_doc[:40_000] + words(5, 20_000)),
    ]
    rows_by_id = collect_by_id(cluster_near_duplicates(frame(spark, enumerate(texts))))
    assert [rows_by_id[i]["class_size"] for i in range(len(texts))] == [1000] * 1000 + [
        1
    ] * 1000 + [2, 2, 1]
    assert sum(pair_counts) < 10 * len(texts)


@pytest.mark.parametrize("n_texts", [500, 2000])
def test_tiling_bounds_tile_size_and_avoids_shuffling_texts_per_pair(spark, n_texts):
    pairs_df = make_candidate_pairs(
        spark, 100, n_texts, n_needed="if(dst = 0, 20000, 300)"
    )
    distinct_keys = array_union(collect_set("src"), collect_set("dst"))
    tiles = collect_rows(
        near_duplicates._tile_pairs(pairs_df.union(pairs_df))
        .groupBy("tile")
        .agg(count("*"), distinct_keys)
    )
    n_pairs = pairs_df.count()
    assert sum(n for _, n, _ in tiles) == n_pairs
    assert sum(len(keys) for *_, keys in tiles) < n_pairs / 10
    assert all(len(keys) < (16 if 0 in keys else 200) for *_, keys in tiles)


def test_tiled_verification_matches_pairwise_for_null_blank_and_repetitive_texts(spark):
    rng = random.Random(4)
    texts = [
        None,
        "",
        " ",
        "two words",
        "Two  words",
        "la " * 40,
        "la " * 44,
        "la " * 90,
    ]
    texts += [generate_text(1, n_words) for n_words in (104, 84, 83)]
    texts += [" ".join(apply_random_edits(words(3, 120), 3, rng)) for _ in range(90)]
    pairs_df = near_duplicates._tile_pairs(
        make_candidate_pairs(spark, len(texts), len(texts), n_needed=100)
    )
    texts_df = frame(spark, enumerate(texts), "key bigint, text string")
    pairwise_matches = collect_rows(
        near_duplicates._confirmed(pairs_df.drop("tile"), texts_df, NearDuplicateRule())
    )
    assert 10 < len(pairwise_matches) < pairs_df.count() / 2
    assert_rows_equal(
        near_duplicates._confirmed_by_tile(pairs_df, texts_df, NearDuplicateRule()),
        pairwise_matches,
    )


def test_deduplication_handles_null_and_duplicate_ids(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (6, f"{text_b} more"),
        (None, text_c),
    ]
    documents_df = with_clashing_columns(frame(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(5, text_a), (5, text_b), (None, text_c)],
    )
    assert_clashing_columns_intact(deduplicated_df)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(frame(spark, [])).count() == 0
