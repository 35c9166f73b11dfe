"""Helpers for running streaming queries and writing their updates to tables."""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymill.plans.lineage import store
from tallymill.session import session_settings
from tallymill.storage.catalog import Namespace
from tallymill.storage.folders import short_lived_scratch
from tallymill.storage.keyed import KeyedTableSpec, KeyedTable

# Keep state that grows with the input off-heap in RocksDB. Changelog checkpointing uploads only the changes.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Each shuffle partition writes a state file per batch, so use few for small state (one row, or one per hour).
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

_POLL_SECONDS = 0.005

_stream_start_lock = threading.Lock()


@dataclass
class StopPolicy:
    """Controls when a query stops: after processing all available input, unless ``follow`` is set.

    After ``time_limit`` seconds, the query finishes its current batch and stops; the next run resumes from
    the checkpoint. After a run, ``caught_up`` indicates whether the query found no remaining input.
    """

    follow: bool = False
    time_limit: float | None = None
    caught_up: bool = field(default=False, init=False)

    def report(self) -> dict[str, bool]:
        """Report whether the last run caught up with its input. If not, its results are incomplete."""
        return {"caught_up": self.caught_up}


UNTIL_CAUGHT_UP = StopPolicy()


def run_stream(
    writer: DataStreamWriter,
    namespace: Namespace,
    checkpoint_name: str,
    stop_policy: StopPolicy,
    state_conf: Mapping[str, str] | None = None,
) -> None:
    """Run a streaming query until ``stop_policy`` ends it, checkpointing next to its output in the namespace."""
    writer = writer.option(
        "checkpointLocation", f"{namespace.location}/_checkpoints/{checkpoint_name}"
    )
    if not stop_policy.follow:
        writer = writer.trigger(availableNow=True)
    # A query copies the session config on startup, so queries must not start concurrently.
    with _stream_start_lock, session_settings(namespace.spark, state_conf or {}):
        query = writer.start()
    try:
        query.awaitTermination(stop_policy.time_limit)
        stop_policy.caught_up = _await_idle(query)
    finally:
        query.stop()


def _await_idle(query: StreamingQuery) -> bool:
    """Wait for any in-flight batch to finish and return whether the query ran out of input."""

    def get_last_batch_id() -> int | None:
        # Use the JVM object: the next batch would start before the full progress report was converted to Python.
        progress = query._jsq.lastProgress()
        return None if progress is None else progress.batchId()

    last_batch_id = get_last_batch_id()
    while not query.awaitTermination(_POLL_SECONDS) and not query.status[
        "message"
    ].startswith("Waiting for data"):
        if get_last_batch_id() != last_batch_id:
            return False
    return True


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each batch and its ID, then cleans up the batch's scratch space."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(stream_df.sparkSession):
            handler(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_with_cleanup)


def for_each_update(
    aggregated_df: DataFrame, handler: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each non-empty output batch of a streaming aggregation.

    The batch is materialized first, so ``handler`` can read it repeatedly without recomputing stateful
    operators, and can use adaptive query execution, which Spark disables in the query's own session.
    """

    def materialize_and_process(batch_df: DataFrame, _: int) -> None:
        materialized = store(batch_df)
        if materialized.n_rows:
            handler(
                aggregated_df.sparkSession.read.schema(batch_df.schema).parquet(
                    *materialized.paths
                )
            )

    return for_each_batch(aggregated_df, materialize_and_process)


def upsert_stream(
    aggregated_df: DataFrame,
    namespace: Namespace,
    spec: KeyedTableSpec,
    stop_policy: StopPolicy,
    state_conf: Mapping[str, str],
) -> DataFrame:
    """Upsert each batch's updated rows into a table, and return the table once the query stops.

    A batch replayed after a restart produces the same rows, so the upsert is idempotent.
    """
    table = KeyedTable(namespace, spec)
    writer = for_each_update(aggregated_df, table.merge)
    run_stream(
        writer.outputMode("update"), namespace, spec.table.name, stop_policy, state_conf
    )
    return table.read()


def accumulate_stream_totals(
    stream_df: DataFrame,
    compute_subtotals: Callable[[DataFrame], DataFrame],
    namespace: Namespace,
    spec: KeyedTableSpec,
    stop_policy: StopPolicy,
) -> DataFrame:
    """Add each batch's per-key subtotals to a table of running totals, and return it once the query stops.

    Use this for sums that need batch-only operators, such as a join with hot-key detection. Each row
    records the last batch applied to it in ``last_batch``, so a replayed batch is not double-counted.
    """
    table = KeyedTable(namespace, spec)

    def accumulate_batch(batch_df: DataFrame, batch_id: int) -> None:
        subtotals_df = compute_subtotals(batch_df)
        sum_exprs = [
            F.sum(f.name).cast(f.dataType).alias(f.name)
            for f in subtotals_df.schema
            if f.name not in spec.key
        ]
        combined_df = table.read().unionByName(
            subtotals_df.withColumn("last_batch", lit(-1))
        )
        needs_update = (F.min("last_batch") == -1) & (F.max("last_batch") < batch_id)
        totals_df = combined_df.groupBy(*spec.key).agg(
            *sum_exprs, needs_update.alias("is_due")
        )
        table.merge(totals_df.filter("is_due").withColumn("last_batch", lit(batch_id)))

    run_stream(
        for_each_batch(stream_df, accumulate_batch),
        namespace,
        spec.table.name,
        stop_policy,
    )
    return table.read().drop("last_batch")
