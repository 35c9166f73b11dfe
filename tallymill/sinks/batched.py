"""Write rows in parallel from the executors to a store that accepts small batches."""

import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.storage.folders import list_child_names, make_folder, qualify_path

DEFAULT_BATCH_SIZE = 100

_ROWS_PER_ROW_GROUP = 200_000

BatchSender = Callable[[int, pa.RecordBatch], None]

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordStore(Protocol):
    """A store to which each task writes one shard of the output. It is pickled and sent to the executors."""

    def connect(
        self, shard: int, schema: pa.Schema
    ) -> AbstractContextManager[BatchSender]:
        """Open a shard and yield ``send(batch_no, records)``.

        Writes must be idempotent, as a batch or a whole shard may be resent. ``send`` raises
        ``ConnectionError`` or ``TimeoutError`` for retryable failures.
        """


@dataclass(frozen=True)
class FolderStore:
    """A folder-backed store for a single write, identified by ``delivery``. Each shard adds a Parquet file.

    The file is committed only when its connection closes cleanly, replacing any earlier attempt at that shard.
    """

    folder: str
    delivery: str = field(default_factory=lambda: uuid.uuid4().hex)

    def locate(self) -> tuple[pyarrow.fs.FileSystem, str]:
        """Resolve the folder to a PyArrow file system and a path within it."""
        return pyarrow.fs.FileSystem.from_uri(
            quote(self.folder, safe=":/@").replace("s3a://", "s3://", 1)
        )

    @contextmanager
    def connect(self, shard: int, schema: pa.Schema) -> Iterator[BatchSender]:
        file_system, folder = self.locate()
        temp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
        buffer: list[pa.RecordBatch] = []
        n_buffered_rows, last_batch_no = 0, -1

        with pq.ParquetWriter(temp_path, schema, filesystem=file_system) as writer:

            def flush() -> None:
                writer.write_table(
                    pa.Table.from_batches(buffer, schema).combine_chunks()
                )
                buffer.clear()

            def send(batch_no: int, records: pa.RecordBatch) -> None:
                nonlocal n_buffered_rows, last_batch_no
                if batch_no <= last_batch_no:
                    return
                last_batch_no = batch_no
                buffer.append(records)
                n_buffered_rows += records.num_rows
                if n_buffered_rows >= _ROWS_PER_ROW_GROUP:
                    flush()
                    n_buffered_rows = 0

            yield send
            flush()
        file_system.move(
            temp_path, f"{folder}/shard-{shard:05d}-{self.delivery}.parquet"
        )


def write_in_batches(
    df: DataFrame,
    store: RecordStore,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_attempts: int = 3,
) -> Row:
    """Write every record once, in batches of at most ``batch_size``, and return write statistics.

    Each partition of ``df`` is one shard, so there is no shuffle and a retried task resends the
    same shard.
    """
    if batch_size < 1 or max_attempts < 1:
        raise ValueError(
            "The batch size and the number of attempts must be at least 1."
        )
    schema = to_arrow_schema(df.schema)

    def send_with_retry(
        send: BatchSender, batch_no: int, batch: pa.RecordBatch
    ) -> None:
        for attempts_left in reversed(range(max_attempts)):
            try:
                return send(batch_no, batch)
            except (ConnectionError, TimeoutError):
                if not attempts_left:
                    raise

    def write_shard(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_records = n_batches = largest_batch = 0
        with store.connect(TaskContext.get().partitionId(), schema) as send:
            for chunk in chunks:
                typed_chunk = chunk.cast(schema)
                for start in range(0, typed_chunk.num_rows, batch_size):
                    batch = typed_chunk.slice(start, batch_size)
                    send_with_retry(send, n_batches, batch)
                    n_batches += 1
                    n_records += batch.num_rows
                    largest_batch = max(largest_batch, batch.num_rows)
        stats = {
            "n_records": n_records,
            "n_batches": n_batches,
            "largest_batch": largest_batch,
        }
        yield pa.RecordBatch.from_pylist([stats])

    shard_stats = df.mapInArrow(
        write_shard, "n_records bigint, n_batches bigint, largest_batch bigint"
    )
    totals = shard_stats.agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n_batches").alias("n_batches"),
        F.max("largest_batch").alias("largest_batch"),
    )
    return totals.fillna(0).first()


def write_to_folder_store(
    df: DataFrame, folder: str, key_col: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> Row:
    """Append records to the ``FolderStore`` in ``folder``, skipping those whose unique ``key_col`` already exists.

    Existing records are preserved, so rerunning or resuming a write creates no duplicates.
    """
    spark = df.sparkSession
    store = FolderStore(qualify_path(spark, folder))
    try:
        store.locate()
    except (OSError, pa.ArrowException) as error:
        raise ValueError(
            f"The store must lie on storage that PyArrow can open, and {folder} does not."
        ) from error
    make_folder(spark, folder)
    if any(name.startswith("shard-") for name in list_child_names(spark, folder)):
        existing_keys = spark.read.schema(df.schema).parquet(folder).select(key_col)
        df = df.join(existing_keys.hint("merge"), key_col, "left_anti").select(
            df.columns
        )
    return write_in_batches(df, store, batch_size)
