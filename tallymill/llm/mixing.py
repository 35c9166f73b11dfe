"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count. The
van der Corput sequence, mapped through the sources' cumulative weights, assigns a source to each slot
of the training order, and a source's k-th slot gets its k-th block. The target proportions therefore
hold in every contiguous range of the order, not just overall. Only DataFrame functions are used.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    getbit,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallymill.llm.corpus import (
    WORD_PATTERN,
    read_corpus,
    get_unique_column_name,
    with_row_keys,
)
from tallymill.operators.joins import join_lookup
from tallymill.plans.lineage import Stored, store
from tallymill.session import shuffle_partitions

WORDS_PER_BLOCK = 1024
MAX_PASSES = 3
WEIGHT_CYCLE = (5.0, 2.0, 1.0)

_BANDS_PER_TASK = 8


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Return a column that maps source names to weights. Unlisted sources get weight 0."""
    cases = (
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def cyclic_weights(cycle: Sequence[float] = WEIGHT_CYCLE) -> Column:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in cycle]), source_index % len(cycle))


@dataclass(frozen=True)
class MixPlan:
    """The training order and per-document usage of a source mix.

    ``pieces`` defines the training order. Each row places ``n_words`` words of document ``doc_id``, starting
    at ``first_word``, at word offset ``block_offset`` of the block in ``slot`` (0 <= slot < ``n_slots``).
    All blocks have the same length, except for the last block of each source.

    ``account`` has one row per document: its ``size`` in words, its source's ``source_size`` and ``target``,
    the words sampled including repeats (``taken``), and the number of passes that sample it (``n_passes``).
    """

    pieces: DataFrame
    account: DataFrame
    n_slots: int
    keyed_documents: DataFrame
    key: str

    def documents(self) -> DataFrame:
        """Return the input rows in training order, once for each pass that samples words from them.

        Rows are ordered by the scheduled position of their first word, so repeats are a pass apart. Each partition
        covers an equal range of slots, so it matches the target weights regardless of source size.
        The document that reaches its source's target is returned in full, not truncated.
        """
        slot_col, offset_col = (
            get_unique_column_name(self.keyed_documents, name)
            for name in ("slot", "block_offset")
        )
        starts_df = (
            self.pieces.filter("first_word = 0")
            .select("key", "slot", "block_offset")
            .toDF(self.key, slot_col, offset_col)
        )
        scheduled_df = join_lookup(self.keyed_documents, starts_df, [self.key])
        # Slots are contiguous, so partition boundaries are known without the sampling pass of a global sort.
        n_partitions = shuffle_partitions(scheduled_df.sparkSession)
        partition_id = floor(col(slot_col) * n_partitions / max(self.n_slots, 1)).cast(
            "int"
        )
        sorted_df = scheduled_df.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions(slot_col, offset_col)
        return sorted_df.drop(self.key, slot_col, offset_col)


def plan_mix(
    documents: DataFrame,
    weight: Column,
    fraction: float = 1.0,
    max_passes: int = MAX_PASSES,
    block_words: int = WORDS_PER_BLOCK,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the corpus word count, allocated across sources by ``weight``.

    ``weight`` is evaluated on a table with one row per ``source``, which also has a ``source_size`` column.
    No source is read more than ``max_passes`` times, and any shortfall is redistributed to the others by
    weight. Each source contributes its target, rounded to the nearest word, and is reshuffled on every pass.

    Null is treated as a regular source. Documents without words and sources without a positive weight are
    not sampled. A long document spans several blocks. Duplicate rows count as separate documents. The mix
    is deterministic for the same rows and ``seed``, regardless of partitioning.
    """
    if fraction < 0 or max_passes < 1 or block_words < 1:
        raise ValueError(
            "The share must not be negative, and passes and words per block must be at least 1."
        )
    keyed_df, key_col = with_row_keys(documents)
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    # Structs with null fields compare equal, so wrapping the source gives a null-safe join key.
    source_key = struct("source").alias("origin")
    doc_sizes_df = store(
        keyed_df.select(
            col(key_col).alias("key"), "doc_id", source_key, word_count.alias("size")
        )
    ).frame

    source_sizes_df = (
        doc_sizes_df.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "origin.source")
    )
    targets_df = _with_targets(
        source_sizes_df.withColumn("weight", weight), fraction, max_passes
    )
    sources = store(_with_block_ranges(targets_df, block_words), n_blocks=F.max("high"))

    doc_sources_df = store(join_lookup(doc_sizes_df, sources, ["origin"])).frame
    n_slots = sources.measures["n_blocks"] or 0
    segments_df = _split_into_blocks(doc_sources_df, block_words, seed).join(
        _schedule_slots(sources, n_slots), ["low", "block"]
    )
    segments_df = segments_df.select(
        "slot",
        "block_offset",
        "source",
        "key",
        "doc_id",
        "pass_no",
        "first_word",
        "n_words",
    )
    n_passes = count_if(col("first_word") == 0).alias("n_passes")
    usage_df = segments_df.groupBy("key").agg(F.sum("n_words").alias("taken"), n_passes)
    doc_stats_df = doc_sources_df.select(
        "key", "doc_id", "source", "size", "source_size", "target"
    ).join(usage_df, "key", "left")
    return MixPlan(
        segments_df,
        doc_stats_df.fillna(0, ["taken", "n_passes"]),
        n_slots,
        keyed_df,
        key_col,
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    cycle: Sequence[float] = WEIGHT_CYCLE,
    seed: int = 0,
) -> DataFrame:
    """Reweight the sources into a corpus-sized mix and report the number of words sampled from each document."""
    doc_stats_df = plan_mix(
        read_corpus(spark, data_dir), cyclic_weights(cycle), seed=seed
    ).account
    return doc_stats_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "n_passes"
    )


def _with_targets(sources_df: DataFrame, fraction: float, max_passes: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a common level, capped at its capacity.

    Sources are exhausted in order of capacity per unit weight. Each source yields a candidate level by
    assuming that all earlier sources are exhausted, and the largest candidate is the correct level.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity = when(weight > 0, col("source_size") * max_passes).otherwise(0)
    exhaustion_window = Window.orderBy(try_divide(capacity, weight), "source")
    full_window = exhaustion_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_budget = fraction * F.sum("source_size").over(full_window)
    exhausted_capacity = (
        F.sum(capacity).over(
            exhaustion_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - capacity
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(try_divide(capacity, weight).desc(), desc("source"))
    )
    candidates_df = sources_df.withColumn(
        "level", try_divide(word_budget - exhausted_capacity, remaining_weight)
    )
    target = least(capacity.cast("double"), weight * F.max("level").over(full_window))
    return candidates_df.withColumn("target", target).drop("level", "weight")


def _with_block_ranges(sources_df: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota`` and its cumulative block range [``low``, ``high``)."""
    n_blocks = expr(f"(quota + {block_words - 1}) DIV {block_words}")
    high = F.sum(n_blocks).over(Window.orderBy("source"))
    quota = F.round("target").cast("bigint")
    return sources_df.withColumn("quota", quota).withColumns(
        {"low": high - n_blocks, "high": high}
    )


def _schedule_slots(sources: Stored, n_blocks: int) -> DataFrame:
    """Assign each ``slot`` a source (identified by ``low``) and a ``block``, its rank among that source's slots.

    The first 2^k van der Corput points, scaled to integers, are the bit-reversed numbers below 2^k.
    Keeping only the points below ``n_blocks`` visits each block index exactly once.
    """
    n_bits = max(n_blocks - 1, 1).bit_length()
    point = sum(
        shiftleft(getbit("id", lit(bit)).cast("bigint"), n_bits - 1 - bit)
        for bit in range(n_bits)
    )
    points_df = (
        sources.frame.sparkSession.range(2**n_bits)
        .select(point.alias("point"))
        .filter(col("point") < n_blocks)
    )

    # Bin the points, using as many bins as there are sources, to turn the range join into an equi-join.
    bin_width = math.ceil((n_blocks + 1) / max(sources.n_rows, 1))
    bin_id = explode(
        expr(f"sequence(low DIV {bin_width}, (high - 1) DIV {bin_width})")
    ).alias("cell")
    bins_df = sources.frame.filter("high > low").select("low", "high", bin_id)
    candidates_df = join_lookup(
        points_df.withColumn("cell", expr(f"point DIV {bin_width}")), bins_df, ["cell"]
    )

    def count_earlier_points_below(bound: Column) -> Column:
        """Count earlier points below ``bound`` without sorting: each set bit represents evenly spaced earlier points."""
        return sum(
            getbit("point", lit(bit))
            * shiftright(bound - col("point") % 2**bit + (2 * 2**bit - 1), bit + 1)
            for bit in range(n_bits)
        )

    return candidates_df.filter("low <= point AND point < high").select(
        count_earlier_points_below(lit(n_blocks)).alias("slot"),
        "low",
        (
            count_earlier_points_below(col("high"))
            - count_earlier_points_below(col("low"))
        ).alias("block"),
    )


def _split_into_blocks(
    doc_sources_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split each source's shuffled documents into numbered blocks, returning one row per document segment.

    A document's offset within its source is a running total. It is computed within narrow bands of the shuffled
    order and then shifted by the word count of earlier bands, so a large source is spread across all tasks.
    """
    band_bits = (
        shuffle_partitions(doc_sources_df.sparkSession) * _BANDS_PER_TASK
    ).bit_length()
    shuffled_df = (
        doc_sources_df.filter("size > 0 AND quota > 0")
        .withColumn(
            "pass_no", explode(expr("sequence(0, (quota - 1) DIV source_size)"))
        )
        .withColumn("order", xxhash64(lit(seed), "pass_no", "key"))
        .withColumn("band", shiftright("order", 64 - band_bits))
    )
    band_keys = ["low", "pass_no", "band"]
    band_start = F.sum("words").over(
        Window.partitionBy("low").orderBy("pass_no", "band")
    ) - col("words")
    bands_df = (
        shuffled_df.groupBy(band_keys)
        .agg(F.sum("size").alias("words"))
        .select(*band_keys, band_start.alias("band_start"))
    )
    doc_start = (
        col("band_start")
        + F.sum("size").over(Window.partitionBy(band_keys).orderBy("order", "key"))
        - col("size")
    )
    doc_offsets_df = (
        join_lookup(shuffled_df, bands_df, band_keys)
        .withColumn("start", doc_start)
        .filter("start < quota")
    )

    segments_df = doc_offsets_df.withColumn(
        "end", least(col("start") + col("size"), "quota")
    ).withColumn(
        "block",
        explode(
            expr(f"sequence(start DIV {block_words}, (end - 1) DIV {block_words})")
        ),
    )
    block_start = col("block") * block_words
    segment_start = greatest("start", block_start)
    return segments_df.withColumns(
        {
            "block_offset": segment_start - block_start,
            "first_word": segment_start - col("start"),
            "n_words": least("end", block_start + block_words) - segment_start,
        }
    )
