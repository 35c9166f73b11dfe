"""Aggregate per-block key counts into corpus-wide totals.

One row per key would make the shuffle many times larger than the text, so each block's counts are shuffled
as compressed arrays, partitioned by key range. Each group sums one key range across up to ``fan_out`` blocks.
With more blocks than that, the partial sums are split and summed again (tree aggregation), and the totals are
propagated back down the tree. Every group is thus about the size of one block's counts, regardless of key skew.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallymill.llm.texts import lengths_to_offsets, flag_run_starts

FAN_OUT = 512

COUNT_TABLE_SCHEMA = "block bigint, low bigint, entries binary"
_PART_SCHEMA = "block bigint, low bigint, part bigint, entries binary"


def pack_int_rows(rows: np.ndarray) -> bytes:
    """Compress a few rows of integers. Bytes are grouped by significance, as most high-order bytes are zero."""
    byte_planes = np.ascontiguousarray(rows, "<i8").view(np.uint8).reshape(-1, 8).T
    return bytes([len(rows)]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack_int_rows(packed: bytes) -> np.ndarray:
    """Decompress rows serialised by ``pack_int_rows``."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        8, -1
    )
    return byte_planes.T.copy().view("<i8").reshape(packed[0], -1)


def pack_entries(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialise a count table's ``entries``: delta-encoded ascending keys, and one row of counts per metric."""
    return pack_int_rows(np.vstack([np.diff(keys, prepend=0), counts]))


def compute_corpus_totals(
    count_tables: DataFrame, n_blocks: int, n_keys: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """Compute corpus-wide totals for each table's keys, as several rows per ``block`` for ``concat_totals``.

    ``count_tables`` follows COUNT_TABLE_SCHEMA. Keys should be uniformly distributed over ``[low, low + n_keys)``.
    """
    n_groups = math.ceil(n_blocks / fan_out)
    width = -(-n_keys // max(min(n_blocks, fan_out), 1))
    parent = (
        pmod(xxhash64("block"), n_groups).alias("parent")
        if n_groups > 1
        else lit(0).alias("parent")
    )

    def group_parts():
        return (
            count_tables.mapInArrow(partial(_split_by_key_range, width), _PART_SCHEMA)
            .select("*", parent)
            .groupBy("parent", "part")
        )

    if n_groups <= 1:
        return group_parts().applyInArrow(
            lambda parts: _lookup_totals(parts, None), _PART_SCHEMA
        )
    partial_sums = group_parts().applyInArrow(_merge_parts, COUNT_TABLE_SCHEMA)
    parent_totals = compute_corpus_totals(
        partial_sums, n_groups, width, fan_out
    ).groupBy("block", "low")
    return (
        group_parts().cogroup(parent_totals).applyInArrow(_lookup_totals, _PART_SCHEMA)
    )


def concat_totals(block_totals: pa.Table) -> np.ndarray:
    """Concatenate one block's rows from ``compute_corpus_totals`` into an array of totals in key order."""
    return np.hstack(
        [
            unpack_int_rows(entries)
            for entries in block_totals.sort_by("part")["entries"].to_pylist()
        ]
    )


def _unpack_entries(entries: bytes) -> np.ndarray:
    rows = unpack_int_rows(entries)
    np.cumsum(rows[0], out=rows[0])
    return rows


def _split_by_key_range(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each table's entries into ranges of ``width`` keys; ``part`` is the range's lower bound."""
    for batch in batches:
        for table in batch.to_pylist():
            rows = _unpack_entries(table["entries"])
            parts = rows[0] - ((rows[0] - table["low"]).view(np.uint64) % width).view(
                np.int64
            )
            part_records = [
                {
                    **table,
                    "part": int(parts[start]),
                    "entries": pack_entries(rows[0, start:end], rows[1:, start:end]),
                }
                for start, end in pairwise(
                    [*np.flatnonzero(flag_run_starts(parts)), len(parts)]
                )
            ]
            if part_records:
                yield pa.RecordBatch.from_pylist(part_records).select(
                    ["block", "low", "part", "entries"]
                )


def _sum_counts_by_key(
    parts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each part's indices into the distinct keys."""
    unpacked = [_unpack_entries(entries) for entries in parts["entries"].to_pylist()]
    rows = np.hstack(unpacked)
    keys, key_indices = np.unique(rows[0], return_inverse=True)
    sums = np.zeros((len(rows) - 1, len(keys)), np.int64)
    for total, counts in zip(sums, rows[1:]):
        np.add.at(total, key_indices, counts)
    return (
        keys,
        sums,
        np.split(
            key_indices, lengths_to_offsets([part.shape[1] for part in unpacked])[1:-1]
        ),
    )


def _merge_parts(parts: pa.Table) -> pa.Table:
    keys, sums, _ = _sum_counts_by_key(parts)
    return pa.table(
        {
            "block": parts["parent"][:1],
            "low": parts["part"][:1],
            "entries": [pack_entries(keys, sums)],
        }
    )


def _lookup_totals(parts: pa.Table, from_above: pa.Table | None) -> pa.Table:
    _, sums, indices_by_part = _sum_counts_by_key(parts)
    totals = sums if from_above is None else concat_totals(from_above)
    packed_totals = pa.array(
        [pack_int_rows(totals[:, key_indices]) for key_indices in indices_by_part],
        pa.binary(),
    )
    return parts.select(["block", "low", "part"]).append_column(
        "entries", packed_totals
    )
