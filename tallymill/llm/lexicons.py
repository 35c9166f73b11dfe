"""A distributed lexicon that maps word hashes to integer IDs.

Each corpus block looks up each of its distinct words once. Lookup requests are encoded as count tables of
zeros, and the lexicon as count tables whose counts are the IDs, so summing by word yields that word's ID.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from tallymill.llm.count_tables import (
    COUNT_TABLE_SCHEMA,
    FAN_OUT,
    compute_corpus_totals,
    concat_totals,
    pack_int_rows,
    pack_entries,
    unpack_int_rows,
)
from tallymill.llm.texts import lengths_to_offsets
from tallymill.plans.lineage import Stored, store

BLOCK_WORD_FIELDS = "hashes binary, places binary"

_LOWEST_HASH, _N_HASHES = -(2**63), 2**64


class Lexicon:
    """Assign IDs 1 to ``n_words`` to a single-column DataFrame of distinct 64-bit hashes, stored with ``store_fn``."""

    def __init__(self, hashes: DataFrame, store_fn: Callable[..., Stored] = store):
        sorted_df = hashes.toDF("hash").sortWithinPartitions("hash")
        chunks_df = sorted_df.mapInArrow(
            _chunks, "hashes binary, n_before bigint, n bigint"
        )
        indexed_df = chunks_df.withColumns(
            {"task": spark_partition_id(), "block": -1 - monotonically_increasing_id()}
        )
        self._chunks = store_fn(indexed_df, n_words=F.sum("n"))
        self.n_words = self._chunks.measures["n_words"] or 0

    def look_up(
        self,
        blocks: Stored,
        transform_block: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
        fan_out: int = FAN_OUT,
    ) -> DataFrame:
        """Apply ``transform_block`` to each block row and its word IDs, in word order. Unknown words get ID 0.

        ``blocks`` must have a unique, non-negative ``block`` ID and the BLOCK_WORD_FIELDS columns from ``pack_words``.
        """

        def apply_transform(block: pa.Table, totals: pa.Table) -> pa.Table:
            word_ids = (
                concat_totals(totals)[0] if len(totals) else np.zeros(0, np.int64)
            )
            return transform_block(
                block, word_ids[unpack_int_rows(block["places"][0].as_py())[0]]
            )

        partition_sizes = dict(
            self._chunks.frame.groupBy("task").agg(F.sum("n")).collect()
        )
        partition_offsets = dict(
            zip(
                partition_sizes,
                lengths_to_offsets(
                    np.array([*partition_sizes.values()], np.int64)
                ).tolist(),
            )
        )
        entries_df = self._chunks.frame.mapInArrow(
            partial(_tables, partition_offsets), COUNT_TABLE_SCHEMA
        )
        requests_df = blocks.frame.select("block", "hashes").mapInArrow(
            partial(_tables, None), COUNT_TABLE_SCHEMA
        )
        # Use at least two key ranges so that the range width fits in 64 bits.
        n_tables = max(blocks.n_rows + self._chunks.n_rows, 2)
        totals_df = compute_corpus_totals(
            requests_df.union(entries_df), n_tables, _N_HASHES, fan_out
        ).filter("block >= 0")
        return (
            blocks.frame.groupBy("block")
            .cogroup(totals_df.groupBy("block"))
            .applyInArrow(apply_transform, schema)
        )


def pack_words(word_hashes: np.ndarray) -> dict[str, list[bytes]]:
    """Dictionary-encode a block's words as BLOCK_WORD_FIELDS: the distinct hashes and each word's index into them."""
    encoded = pa.array(word_hashes, pa.int64()).dictionary_encode()
    hashes, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return {
        "hashes": [pack_int_rows(hashes[None])],
        "places": [pack_int_rows(ranks[encoded.indices.to_numpy()][None])],
    }


def unpack_words(block: pa.Table) -> np.ndarray:
    """Decode a block row into the word hashes originally passed to ``pack_words``."""
    hashes, indices = (
        unpack_int_rows(block[name][0].as_py())[0] for name in ("hashes", "places")
    )
    return hashes[indices]


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch of sorted hashes into one row, along with its offset within the partition."""
    offset = 0
    for batch in batches:
        hashes = pack_int_rows(batch["hash"].to_numpy()[None])
        yield pa.record_batch(
            {"hashes": [hashes], "n_before": [offset], "n": [len(batch)]}
        )
        offset += len(batch)


def _tables(
    starts: dict[int, int] | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a count table per row: word IDs based on the partition offsets in ``starts``, or zeros if it is None."""
    for batch in batches:
        for row in batch.to_pylist():
            hashes = unpack_int_rows(row["hashes"])[0]
            word_ids = np.zeros_like(hashes)
            if starts is not None:
                word_ids = (
                    starts[row["task"]]
                    + row["n_before"]
                    + np.arange(1, len(hashes) + 1)
                )
            entries = pack_entries(hashes, word_ids)
            yield pa.record_batch(
                {"block": [row["block"]], "low": [_LOWEST_HASH], "entries": [entries]}
            )
