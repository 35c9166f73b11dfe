"""Exact substring deduplication across a corpus, using run-length indexes.

A corpus is too large to index on one machine, so it is first partitioned by content. Each window of
``min_bytes`` is keyed by its anchor (minimizer), the smallest hash of a shorter substring inside it. Equal
windows have equal anchors, so a window with a unique anchor cannot repeat. All others are routed to a bucket
(``home``) derived from the anchor's first occurrence. Adjacent windows usually share a bucket and are shuffled
as one passage. Each bucket receives all copies of one region of text: a small, highly repetitive collection
that suits a run-length index. Only the indexes determine what repeats; hashes are used just for routing.

An oversized bucket is salted into slices that are indexed separately. Windows that are the first occurrence
in their slice are routed again with longer anchors, until no bucket needs slicing.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallymill.llm.corpus import (
    limit_arrow_batch_size,
    read_corpus,
    get_unique_column_name,
    with_row_keys,
)
from tallymill.llm.run_index import RunLengthIndex, flag_repeated_substrings
from tallymill.llm.texts import (
    GOLDEN_RATIO_64,
    uint64_windows,
    flag_run_starts,
    mix64,
    texts_from_arrow,
)
from tallymill.operators.joins import join_lookup, salted_join
from tallymill.plans.barriers import with_column_once
from tallymill.plans.lineage import Stored, combine, store, working_space
from tallymill.session import shuffle_partitions

MIN_BYTES = 100

_WINDOWS_PER_CHUNK = 2**15
_HOME_BYTES = 2048

# Per routing pass: (anchor length as a fraction of the window, slice size in window lengths). The last setting uses
# the whole window as its anchor, so a bucket has few distinct windows, a slice holds more, and slicing makes progress.
_FIRST_ROUTINGS = ((0.32, _HOME_BYTES // 2), (0.84, _HOME_BYTES // 2))
_LAST_ROUTING = (1.0, 2 * _HOME_BYTES)

# Target bytes of text per index, and windows per string for the strings streamed through it in parallel.
_INDEX_BYTES = 2**18
_WINDOWS_PER_STRING = 448

_RANGE_SCHEMA = "key bigint, start int, stop int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


class _Passage(NamedTuple):
    """The ``text`` at byte offset ``start`` of document ``key``. ``shelf`` is the salted bucket it is indexed in."""

    key: int
    start: int
    text: bytes
    shelf: int
    sliced: bool


def with_repeated_spans(
    documents: DataFrame, min_bytes: int = MIN_BYTES, name: str = "repeated_spans"
) -> DataFrame:
    """Add a column with the byte ranges (``start``, ``end``) of each text that duplicate earlier text.

    A byte is in a range if it lies in a substring of ``min_bytes`` UTF-8 bytes that also starts in a document
    with a smaller id, or earlier in the same one. Ranges are maximal and sorted, and no match crosses document
    boundaries. Null, empty and short texts have no ranges, and long texts are not truncated. Null ids sort
    last, ties on id are broken by text, and all but one of a set of identical rows count as duplicates.
    """
    if min_bytes < 8:
        raise ValueError("A passage must be at least 8 bytes long.")
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    keyed, key = with_row_keys(documents.drop(name))
    texts = keyed.select(
        col(key).alias("key"),
        lit(0).alias("start"),
        col("text").cast("binary").alias("text"),
    )

    with working_space(spark) as store_result:
        results = []
        for anchor_fraction, slice_windows in chain(
            _FIRST_ROUTINGS, repeat(_LAST_ROUTING)
        ):
            routes = _route_candidate_windows(
                texts, min_bytes, max(int(anchor_fraction * min_bytes), 8)
            )
            results.append(_search(texts, routes, min_bytes, slice_windows * min_bytes))
            routes.release()
            if not results[-1].measures["n_undecided"]:
                break
            texts = results[-1].frame.filter(isnotnull("text")).drop("stop")
        repeats = combine(results).frame.filter(isnull("text"))
        spans = store_result(_covered_spans(repeats, min_bytes)).frame.toDF(key, name)
    return (
        keyed.join(spans, key, "left")
        .withColumn(name, coalesce(name, array().cast(_SPANS_TYPE)))
        .drop(key)
    )


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove the spans found by ``with_repeated_spans`` from each document, and update ``n_chars`` if present.

    A character is removed entirely if any of its bytes is in a span. Documents left empty are dropped;
    documents without repeats are unchanged, even if their text is null or empty.
    """
    spans_col = get_unique_column_name(documents, "spans")
    cleaned_col = get_unique_column_name(documents, "shortened")
    has_repeats = size(spans_col) > 0
    new_text = _remove_spans(
        when(has_repeats, col("text")), col(spans_col), whole_characters=True
    ).cast("string")
    cleaned = with_column_once(
        with_repeated_spans(documents, min_bytes, spans_col), cleaned_col, new_text
    )
    new_values = {"text": col(cleaned_col), "n_chars": length(cleaned_col)}
    dtypes = dict(documents.dtypes)
    updates = {
        column: when(has_repeats, value.cast(dtypes[column])).otherwise(col(column))
        for column, value in new_values.items()
        if column in dtypes
    }
    return (
        cleaned.filter(~has_repeats | (col(cleaned_col) != ""))
        .withColumns(updates)
        .drop(spans_col, cleaned_col)
    )


def repeated_passage_report(
    spark: SparkSession, data_dir: str, *, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Report how many bytes of each document duplicate earlier text, with a digest of the remaining bytes."""
    with_spans = with_repeated_spans(
        read_corpus(spark, data_dir).select("doc_id", "text"), min_bytes, "spans"
    )
    n_removed = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return with_spans.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(
            _remove_spans(col("text"), col("spans"), whole_characters=False), 256
        ).alias("kept_sha256"),
    )


def _route_candidate_windows(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> Stored:
    """Return the windows that may repeat, as ranges of start offsets with their target bucket (``home``).

    ``base`` is the start offset of the ``texts`` row that contains the range.
    """
    find_anchors = partial(_group_windows_by_anchor, min_bytes, anchor_bytes)
    ranges = store(
        texts.mapInArrow(
            find_anchors, f"anchor bigint, n int, base int, {_RANGE_SCHEMA}"
        )
    )
    bucket = xxhash64(
        F.min("key"), expr(f"min_by(start, key) DIV {_HOME_BYTES}")
    ).alias("home")
    anchor_buckets = store(
        ranges.frame.groupBy("anchor")
        .agg(bucket, F.sum("n").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    candidates = salted_join(
        ranges.frame.drop("n"), anchor_buckets.frame, ["anchor"]
    ).drop("anchor")

    # Merge a bucket's adjacent ranges only within a chunk, to bound passage size and each task's share of a text.
    chunked = candidates.withColumn("chunk", expr(f"start DIV {_WINDOWS_PER_CHUNK}"))
    passages = _merge_ranges(chunked, ["key", "base", "chunk", "home"], reach=0)
    routes = store(passages.drop("chunk"))
    combine([ranges, anchor_buckets]).release()
    return routes


def _search(
    texts: DataFrame, routes: Stored, min_bytes: int, slice_bytes: int
) -> Stored:
    """Return ranges of repeated windows (null ``text``) and of first occurrences within a slice (with ``text``)."""
    n_bytes = F.sum(col("stop") - col("start") + (min_bytes - 1))
    n_slices = ceil(n_bytes / slice_bytes).alias("n_slices")
    oversized_buckets = (
        routes.frame.groupBy("home").agg(n_slices).filter("n_slices > 1")
    )
    salted_bucket = xxhash64("home", pmod(xxhash64("key", "start"), "n_slices")).alias(
        "shelf"
    )
    request = struct(
        "start", "stop", salted_bucket, isnotnull("n_slices").alias("sliced")
    )
    by_text = join_lookup(routes.frame, oversized_buckets, ["home"], "left").groupBy(
        "key", "base"
    )
    requests = by_text.agg(collect_list(request).alias("requests")).withColumnRenamed(
        "base", "start"
    )

    passages = texts.join(requests.hint("merge"), ["key", "start"]).mapInArrow(
        partial(_extract_passages, min_bytes),
        "key bigint, start int, text binary, shelf bigint, sliced boolean",
    )
    partitioned = passages.repartition(
        shuffle_partitions(texts.sparkSession), "shelf"
    ).sortWithinPartitions("shelf")
    results = partitioned.mapInArrow(
        partial(_search_buckets, min_bytes), f"{_RANGE_SCHEMA}, text binary"
    )
    return store(results, n_undecided=count("text"))


def _covered_spans(repeats: DataFrame, min_bytes: int) -> DataFrame:
    """Return the maximal byte ranges covered by repeated windows for each ``key``."""
    span = struct("start", (col("stop") + (min_bytes - 1)).alias("end"))
    return (
        _merge_ranges(repeats, ["key"], reach=min_bytes - 1)
        .groupBy("key")
        .agg(array_sort(collect_list(span)))
    )


def _merge_ranges(ranges: DataFrame, keys: list[str], reach: int) -> DataFrame:
    """Group disjoint ranges by ``keys`` and merge those separated by a gap of at most ``reach``."""
    window = Window.partitionBy(keys).orderBy("start")
    is_run_start = coalesce(col("start") > lag("stop").over(window) + reach, lit(True))
    with_runs = ranges.withColumn("opens", is_run_start).withColumn(
        "run", count_if("opens").over(window)
    )
    return (
        with_runs.groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )


def _group_windows_by_anchor(
    min_bytes: int, anchor_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group adjacent windows with the same anchor into ranges. ``n`` counts the anchor's occurrences in a range."""
    for batch in batches:
        data, offsets = texts_from_arrow(batch["text"])
        n_windows = len(data) - (min_bytes - 1)
        if n_windows < 1:
            continue
        window_stops = np.maximum(offsets[1:] - (min_bytes - 1), offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[window_stops] = is_boundary[
            ::_WINDOWS_PER_CHUNK
        ] = True
        anchors, starts, counts = [], [], []
        for offset in range(0, n_windows, _WINDOWS_PER_CHUNK):
            hashes = _hash_byte_windows(
                data[offset : offset + _WINDOWS_PER_CHUNK + min_bytes - 1], anchor_bytes
            )
            positions = _sliding_argmin(hashes, min_bytes - anchor_bytes + 1)
            run_starts = np.flatnonzero(
                flag_run_starts(positions)
                | is_boundary[offset : offset + len(positions)]
            )
            min_hashes = hashes[positions[run_starts]]
            anchor_changes = np.flatnonzero(
                flag_run_starts(min_hashes) | is_boundary[offset + run_starts]
            )
            anchors.append(min_hashes[anchor_changes])
            starts.append(offset + run_starts[anchor_changes])
            counts.append(np.diff(anchor_changes, append=len(run_starts)))

        anchors, starts, counts = map(np.concatenate, (anchors, starts, counts))
        rows = np.searchsorted(offsets, starts, "right") - 1
        bases = batch["start"].to_numpy()[rows]
        columns = {
            "anchor": anchors.view(np.int64),
            "n": counts.astype(np.int32),
            "base": bases,
            "key": batch["key"].to_numpy()[rows],
            "start": (starts - offsets[rows] + bases).astype(np.int32),
            "stop": (np.append(starts[1:], n_windows) - offsets[rows] + bases).astype(
                np.int32
            ),
        }
        yield pa.record_batch(columns).filter(starts < window_stops[rows])


def _hash_byte_windows(data: np.ndarray, n_bytes: int) -> np.ndarray:
    """Hash every sliding window of ``n_bytes`` bytes."""
    hashes = mix64(uint64_windows(data)[: len(data) - 7])
    for shift in _doubling_shifts(8, n_bytes):
        prefix_hashes = hashes[:-shift]
        hashes = (prefix_hashes ^ (prefix_hashes >> 29)) * GOLDEN_RATIO_64 + hashes[
            shift:
        ]
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes. Indices are packed in the low bits."""
    index_mask = np.uint64(2 ** (_WINDOWS_PER_CHUNK + width).bit_length() - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(1, width):
        packed = np.minimum(packed[:-shift], packed[shift:])
    return (packed & index_mask).view(np.int64)


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a range from ``width`` to ``target_width`` by merging it with shifted copies."""
    while width < target_width:
        shift = min(width, target_width - width)
        yield shift
        width += shift


def _extract_passages(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes covered by the window ranges in each text's ``requests``."""
    for batch in batches:
        data, offsets = texts_from_arrow(batch["text"])
        rows = batch["requests"].value_parent_indices().to_numpy()
        start, stop, bucket, sliced = batch["requests"].flatten().flatten()
        shift = offsets[rows] - batch["start"].to_numpy()[rows]
        ranges, raw = (
            zip(start.to_numpy() + shift, stop.to_numpy() + shift + (min_bytes - 1)),
            data.tobytes(),
        )
        text = pa.array([raw[begin:end] for begin, end in ranges], pa.binary())
        yield pa.record_batch(
            [batch["key"].take(rows), start, text, bucket, sliced],
            names=list(_Passage._fields),
        )


def _search_buckets(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search for repeats, buffering whole buckets until they reach the target index size."""
    rows = (
        _Passage(*row)
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    buffer, buffered_bytes = [], 0
    for _, bucket in groupby(rows, lambda passage: passage.shelf):
        for passage in bucket:
            buffer.append(passage)
            buffered_bytes += len(passage.text)
        if buffered_bytes >= _INDEX_BYTES:
            yield _find_repeats(buffer, min_bytes)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _find_repeats(buffer, min_bytes)


def _find_repeats(passages: list[_Passage], min_bytes: int) -> pa.RecordBatch:
    """Find repeated and undecided windows. Passages are indexed in corpus order, so lower positions are earlier."""
    strings = [
        (
            key,
            start + offset,
            text[offset : offset + _WINDOWS_PER_STRING + min_bytes - 1],
            sliced,
        )
        for key, start, text, _, sliced in sorted(passages)
        for offset in range(0, len(text) - min_bytes + 1, _WINDOWS_PER_STRING)
    ]
    index = RunLengthIndex(
        texts_from_arrow(pa.array([text for _, _, text, _ in strings], pa.binary()))
    )
    repeated = flag_repeated_substrings(index.matching_statistics(), min_bytes)
    undecided = np.zeros(index.size, bool)
    for (*_, sliced), offset, end in zip(
        strings, index.starts.tolist(), index.ends.tolist()
    ):
        undecided[offset : end - min_bytes + 1] = sliced
    undecided &= ~repeated

    rows = []
    for flags, include_text in ((repeated, False), (undecided, True)):
        bounds = np.flatnonzero(np.diff(flags, prepend=False)).reshape(-1, 2)
        string_ids = np.searchsorted(index.ends, bounds[:, 0])
        for string_id, (offset, stop) in zip(
            string_ids.tolist(), (bounds - index.starts[string_ids, None]).tolist()
        ):
            key, start, text, _ = strings[string_id]
            range_text = text[offset : stop + min_bytes - 1] if include_text else None
            rows.append((key, start + offset, start + stop, range_text))
    row_type = pa.struct(
        {
            "key": pa.int64(),
            "start": pa.int32(),
            "stop": pa.int32(),
            "text": pa.binary(),
        }
    )
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` that fall outside ``spans``."""

    def strip_spans(raw: bytes, bounds: list[int]) -> bytes:
        segments = []
        for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(raw)]):
            while whole_characters and start < end and raw[start] >> 6 == 2:
                start += 1
            while whole_characters and start < end < len(raw) and raw[end] >> 6 == 2:
                end -= 1
            segments.append(raw[start:end])
        return b"".join(segments)

    @arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        return pa.array(
            map(strip_spans, texts.fill_null(b"").to_pylist(), bounds.to_pylist()),
            pa.binary(),
        )

    return strip_spans_udf(
        text.cast("binary"),
        flatten(transform(spans, lambda span: array(span["start"], span["end"]))),
    )
