"""Near-duplicate clustering, with Order MinHash for candidate generation and banded alignment for verification.

Exact duplicates are collapsed first. Texts with a matching sketch entry share a bucket, and no bucket
is capped or expanded into all pairs. Instead, each member is compared with the bucket's pivot (its most
representative text), which resolves a cluster of any size with one comparison per member. Members of
buckets that remain unresolved are regrouped by their rarest shingles (prefix filtering), which loses no
similar pair and is robust to boilerplate. Those candidate groups are then verified in turn.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    asc,
    bool_and,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.corpus import limit_arrow_batch_size, read_corpus, with_row_keys
from tallymill.llm.order_minhash import (
    max_edit_distance,
    are_similar,
    hash_shingle_occurrences,
    shingle_sequences,
    sketch,
    are_similar_batch,
)
from tallymill.llm.texts import odd_multipliers
from tallymill.operators.graph import connected_components
from tallymill.operators.joins import join_lookup, salted_join
from tallymill.operators.ranking import top_k_per_group
from tallymill.plans.barriers import with_column_once
from tallymill.plans.lineage import Stored, combine, store, working_space
from tallymill.session import shuffle_partitions

# Number of probe texts per group in the first pass, and the factor by which it grows on each pass.
_INITIAL_PROBES = 4
_PROBE_GROWTH_FACTOR = 8

# Approximate capacity of each side of a tile of pairs. The shingle limit lowers the text count for long texts.
_TILE_TEXTS = 64
_TILE_SHINGLES = 2**16


@dataclass(frozen=True)
class NearDuplicateRule:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two texts are near duplicates if their sequences of ``shingle_words``-word shingles have an edit similarity
    of at least ``similarity``. A sketch has ``n_entries`` entries of ``n_minima`` shingles each. With the defaults,
    the false negative rate is about 1 in 80,000 for long texts at the threshold, and far lower for closer pairs.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    n_minima: int = 3
    n_entries: int = 32
    seed: int = 0


def cluster_near_duplicates(
    documents: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``class_id``, ``class_size`` and ``kept`` flag.

    A cluster is a connected component of near duplicates. Its first document by id (nulls last, then by text)
    is kept and supplies the ``class_id``. Case and whitespace differences are ignored. Texts shorter than a shingle
    match only texts with the same words, so null and blank texts form one cluster. Long texts are not truncated.
    Identical rows count as duplicates.
    """
    keyed, key = with_row_keys(documents)
    with working_space(documents.sparkSession) as store_result:
        return store_result(_classes(keyed, key, rule).drop("key")).frame


def drop_near_duplicates(
    documents: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return the row that ``cluster_near_duplicates`` keeps for each cluster, with all its columns."""
    keyed, key = with_row_keys(documents)
    with working_space(documents.sparkSession) as store_result:
        duplicates = store_result(
            _classes(keyed, key, rule)
            .filter(~col("kept"))
            .select(col("key").alias(key))
        )
    return join_lookup(keyed, duplicates, [key], "left_anti").drop(key)


def near_duplicate_report(
    spark: SparkSession, data_dir: str, *, similarity: float = 0.8
) -> DataFrame:
    """Cluster each document with its exact and near duplicates, and flag one document per cluster to keep."""
    return cluster_near_duplicates(
        read_corpus(spark, data_dir), NearDuplicateRule(similarity)
    )


def _classes(keyed: DataFrame, key: str, rule: NearDuplicateRule) -> DataFrame:
    limit_arrow_batch_size(keyed.sparkSession)
    texts = keyed.select(
        col(key).alias("key"), "doc_id", make_valid_utf8("text").alias("text")
    )
    sketches = store(_compute_sketches(texts, rule)).frame
    dedup_aggs = [F.min("key").alias("key"), first("sketch").alias("sketch")]
    deduplicated = store(
        sketches.groupBy("digest").agg(*dedup_aggs, F.count("*").alias("n_copies"))
    ).frame
    edges = combine(
        list(_find_duplicate_edges(deduplicated, texts.drop("doc_id"), rule))
    )
    components = connected_components(edges.frame.select("src", "dst"))

    exact_duplicates = deduplicated.filter("n_copies > 1").select(
        "digest", col("key").alias("node")
    )
    nodes = join_lookup(sketches.drop("sketch"), exact_duplicates, ["digest"], "left")
    labeled_nodes = join_lookup(
        nodes.withColumn("node", coalesce("node", "key")), components, ["node"], "left"
    )
    members = store(
        labeled_nodes.select("key", "doc_id", coalesce("label", "node").alias("label"))
    ).frame
    clusters = members.groupBy("label").agg(
        F.min("key").alias("first_key"),
        F.min("doc_id").alias("class_id"),
        F.count("*").alias("class_size"),
    )
    return join_lookup(
        members, clusters.filter("class_size > 1"), ["label"], "left"
    ).select(
        "key",
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (coalesce("first_key", "key") == col("key")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Compute each text's ``sketch`` and a ``digest`` that identifies its exact duplicates."""
    multipliers = odd_multipliers(rule.n_entries, rule.seed)

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sketches = [], []
            for shingles in shingle_sequences(batch["text"], rule.shingle_words):
                digests.append(xxhash.xxh3_128_digest(shingles))
                sketches.append(
                    sketch(shingles, multipliers, rule.n_minima).view(np.int64)
                )
            columns = {
                "digest": pa.array(digests, pa.binary()),
                "sketch": pa.array(sketches, pa.list_(pa.int64())),
            }
            yield pa.record_batch(
                {"key": batch["key"], "doc_id": batch["doc_id"], **columns}
            )

    schema = "key bigint, doc_id bigint, digest binary, sketch array<bigint>"
    return texts.withColumn("doc_id", col("doc_id").cast("bigint")).mapInArrow(
        sketch_batches, schema
    )


def _find_duplicate_edges(
    sketches: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> Iterator[Stored]:
    """Yield enough (``src``, ``dst``) edges to connect all near duplicates that share a bucket."""
    entries = sketches.select("key", explode("sketch").alias("bucket"))
    shared = entries.groupBy("bucket").count().filter("count > 1")
    # The larger a text's total bucket size, the closer it is to the original that its cluster derives from.
    centrality = struct(
        F.sum("count").over(Window.partitionBy("key")).alias("company"), "key"
    )
    members = store(
        join_lookup(entries, shared, ["bucket"])
        .withColumn("rank", centrality)
        .select("bucket", "rank.*")
    )
    candidates = store(
        join_lookup(texts, members.frame.select("key").distinct(), ["key"], "left_semi")
    ).frame

    pivots = members.frame.groupBy("bucket").agg(
        F.max(struct("company", col("key").alias("dst"))).alias("pivot")
    )
    with_pivots = join_lookup(
        members.frame.drop("company"), pivots.select("bucket", "pivot.*"), ["bucket"]
    )
    pivot_pairs = store(
        with_pivots.withColumnRenamed("key", "src").filter("src != dst")
    ).frame
    pivot_edges = store(_confirmed(pivot_pairs.drop("bucket"), candidates, rule))
    yield pivot_edges

    # Texts that match the same pivot are already connected, so they share a cluster label (``family``).
    clusters = pivot_edges.frame.groupBy("src").agg(
        F.max(struct("company", "dst"))["dst"].alias("family")
    )
    labeled = join_lookup(pivot_pairs, clusters, ["src"], "left")
    non_pivots = store(
        labeled.select(
            "bucket", col("src").alias("key"), coalesce("family", "src").alias("family")
        )
    ).frame
    mixed_buckets = store(
        non_pivots.groupBy("bucket")
        .agg((F.min("family") != F.max("family")).alias("mixed"))
        .filter("mixed")
    )
    if mixed_buckets.n_rows:
        unresolved = (
            join_lookup(non_pivots, mixed_buckets, ["bucket"], "left_semi")
            .select("key", "family")
            .distinct()
        )
        regrouped = _group_by_rarest_shingles(
            join_lookup(candidates, unresolved, ["key"]), rule
        )
        group_texts = join_lookup(
            candidates, regrouped.select("key").distinct(), ["key"], "left_semi"
        )
        yield from _verify_candidate_groups(regrouped, store(group_texts).frame, rule)


def _group_by_rarest_shingles(texts: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Build candidate groups, keyed by ``shingle``, such that any two near duplicates share a group.

    This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): if a near duplicate can lack at most k of a
    text's occurrence-labeled shingles, it must contain at least one of the k + 1 rarest.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = [
                hash_shingle_occurrences(shingles)
                for shingles in shingle_sequences(batch["text"], rule.shingle_words)
            ]
            lengths = [len(shingles) for shingles in sequences]
            min_overlap = np.array(
                [
                    length - max_edit_distance(length, rule.similarity)
                    for length in lengths
                ]
            )
            per_text = {
                "key": batch["key"].to_numpy(),
                "family": batch["family"].to_numpy(),
                "n_needed": min_overlap,
            }
            columns = {
                name: np.repeat(values, lengths) for name, values in per_text.items()
            }
            yield pa.record_batch(
                {**columns, "shingle": np.concatenate(sequences).view(np.int64)}
            )

    repartitioned = texts.repartition(shuffle_partitions(texts.sparkSession), "key")
    shingles = store(
        repartitioned.mapInArrow(
            explode_shingles,
            "key bigint, family bigint, n_needed bigint, shingle bigint",
        )
    )
    shared = store(shingles.frame.groupBy("shingle").count().filter("count > 1")).frame
    # Dropping the most frequent shingles is equivalent to keeping the rarest. Shingles unique to one text need no row.
    frequency_window = Window.partitionBy("key").orderBy(desc("count"), "shingle")
    rank_cols = {
        "commonness": row_number().over(frequency_window),
        "rarer": lead("shingle").over(frequency_window),
    }
    ranked = salted_join(shingles.frame, shared, ["shingle"]).withColumns(rank_cols)
    rarest = store(
        ranked.filter("commonness >= n_needed").drop("count", "commonness")
    ).frame
    # A group whose members all have the same next shingle is a subset of that shingle's group, so it is redundant.
    is_subset = bool_and(isnotnull("rarer")) & (F.min("rarer") == F.max("rarer"))
    group_flags = rarest.groupBy("shingle").agg(
        (~is_subset & (F.min("family") != F.max("family"))).alias("needed")
    )
    return join_lookup(
        rarest.drop("rarer"), group_flags.filter("needed"), ["shingle"], "left_semi"
    )


def _verify_candidate_groups(
    members: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> Iterator[Stored]:
    """Yield edges that connect all near duplicates among the ``members`` of each group.

    Each pass picks the shortest few texts outside a group's largest cluster (``family``) as probes, compares them
    with the group's other clusters, then removes them from the group. Connected clusters are merged, and a group
    with one cluster is resolved. A group of similar texts therefore converges in a pass or two, whatever its size.
    """
    for iteration in count():
        sizes = members.groupBy("shingle", "family").count().groupBy("shingle")
        groups = sizes.agg(
            F.max(struct("count", "family"))["family"].alias("largest"),
            F.count("*").alias("n"),
        )
        unresolved = store(groups.filter("n > 1").drop("n"))
        if not unresolved.n_rows:
            return
        active = join_lookup(members, unresolved, ["shingle"])
        eligible = active.filter("family != largest")
        n_probes = _INITIAL_PROBES * _PROBE_GROWTH_FACTOR**iteration
        shortest = top_k_per_group(
            eligible, ["shingle"], [asc("n_needed"), asc("key")], n_probes
        )
        probes = store(shortest, most=F.max("rank"))

        member = struct("key", "family", "n_needed")
        probe_lookup = probes.narrowed(
            probes.frame.select("shingle", member.alias("seeker"))
        )
        candidates = join_lookup(active, probe_lookup, ["shingle"]).filter(
            "family != seeker.family"
        )
        src, dst = (func("seeker", member) for func in (greatest, least))
        pairs = candidates.select(
            src["key"].alias("src"),
            dst["key"].alias("dst"),
            src["family"].alias("src_family"),
            dst["family"].alias("dst_family"),
            col("seeker.key").alias("seeker"),
            greatest("n_needed", "seeker.n_needed").alias("n_needed"),
            "largest",
        )
        edges = store(_confirmed_by_tile(_tile_pairs(pairs), texts, rule))
        yield edges
        if probes.measures["most"] < n_probes:
            return

        remaining = join_lookup(active, probes, ["shingle", "key"], "left_anti")
        if edges.n_rows:
            components = connected_components(
                edges.frame.select("src_family", "dst_family").toDF("src", "dst")
            )
            labels = components.narrowed(
                components.frame.withColumnRenamed("node", "family")
            )
            labeled = join_lookup(remaining, labels, ["family"], "left")
            remaining = labeled.withColumn("family", coalesce("label", "family"))
        members = store(remaining.select(members.columns)).frame


def _confirmed(
    pairs: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return the distinct pairs whose texts meet the similarity threshold."""

    @arrow_udf("boolean")
    def are_similar_udf(src_texts: pa.Array, dst_texts: pa.Array) -> pa.Array:
        shingled = zip(
            shingle_sequences(src_texts, rule.shingle_words),
            shingle_sequences(dst_texts, rule.shingle_words),
        )
        return pa.array(
            [are_similar(src, dst, rule.similarity) for src, dst in shingled],
            pa.bool_(),
        )

    pairs = with_texts = store(pairs.distinct()).frame
    for side in ("src", "dst"):
        with_texts = salted_join(
            with_texts, texts.toDF(side, f"{side}_text"), [side], keys_like=pairs
        )
    flagged = with_column_once(
        with_texts, "similar", are_similar_udf("src_text", "dst_text")
    )
    return flagged.filter(col("similar")).select(pairs.columns)


def _tile_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate the pairs and assign each to a ``tile`` of pairs that share a small set of texts.

    Groups with the same ``largest`` cluster pair mostly the same probes with the same partners. Both sides are
    hashed into slices of a fixed target size, so a larger cluster produces more tiles rather than larger ones.
    """
    edge_cols = ["src", "dst", "src_family", "dst_family"]
    # Bucket pairs by length (powers of two), so that one long text does not shrink every tile.
    size_bucket = greatest(
        2 ** ceil(log2(F.max("n_needed"))), lit(_TILE_SHINGLES / _TILE_TEXTS)
    )
    deduplicated = pairs.groupBy(edge_cols).agg(
        F.min("seeker").alias("seeker"),
        F.min("largest").alias("largest"),
        size_bucket.alias("room"),
    )
    partner = when(col("seeker") == col("src"), col("dst")).otherwise(col("src"))
    distinct_pairs = store(deduplicated).frame.withColumn("partner", partner)

    group_cols = ["largest", "room"]
    sides = ["seeker", "partner"]
    n_slices = [
        ceil(approx_count_distinct(side, 0.1) * col("room") / _TILE_SHINGLES).alias(
            f"{side}_slices"
        )
        for side in sides
    ]
    with_slice_counts = join_lookup(
        distinct_pairs, distinct_pairs.groupBy(group_cols).agg(*n_slices), group_cols
    )
    slice_ids = [pmod(xxhash64(side), f"{side}_slices") for side in sides]
    return with_slice_counts.select(
        xxhash64(*group_cols, *slice_ids).alias("tile"), *edge_cols
    )


def _confirmed_by_tile(
    pairs: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Like ``_confirmed``, for texts in many pairs: each is shuffled and shingled once per ``tile``, not per pair."""

    def verify_tile(tile: pa.Table, text_table: pa.Table) -> pa.Table:
        shingles = shingle_sequences(
            text_table["text"].combine_chunks(), rule.shingle_words
        )
        sequences = dict(zip(text_table["key"].to_pylist(), shingles))
        key_pairs = zip(tile["src"].to_pylist(), tile["dst"].to_pylist())
        return tile.filter(
            list(are_similar_batch(key_pairs, sequences, rule.similarity))
        ).drop_columns("tile")

    tile_keys = store(
        pairs.select("tile", explode(array("src", "dst")).alias("key")).distinct()
    ).frame
    tile_texts = salted_join(tile_keys, texts, ["key"])
    return (
        pairs.groupBy("tile")
        .cogroup(tile_texts.groupBy("tile"))
        .applyInArrow(verify_tile, pairs.drop("tile").schema)
    )
