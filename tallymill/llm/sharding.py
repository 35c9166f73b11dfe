"""Shard documents using fixed virtual slots.

Each document always hashes to the same one of thousands of slots. A small, versioned map assigns each
slot to a shard. Rebalancing or changing the number of shards updates that map, and only documents
in reassigned slots have to move. Rows are processed with DataFrame functions only.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    from_json,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from tallymill.llm.corpus import read_corpus, get_unique_column_name
from tallymill.plans.lineage import store
from tallymill.storage.folders import (
    list_child_names,
    has_success_marker,
    write_success_marker,
    validate_overwrite_target,
    validate_not_input_folder,
    new_scratch_path,
)

N_SLOTS = 4096
N_SHARDS = 16

_VERSION_PREFIX = "version-"
_SLOT_MAP_SCHEMA = "virtual_slot int, shard int, n_shards int"


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping where ``owners[slot]`` is the slot's shard. In version 0 all slots are unassigned."""

    version: int
    n_shards: int
    owners: tuple[int | None, ...]

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``virtual_slot``, with its ``shard``."""
        owners = from_json(lit(json.dumps(self.owners)), "array<int>")
        return spark.range(1, numPartitions=1).select(
            posexplode(owners).alias("virtual_slot", "shard")
        )


def virtual_slot(n_slots: int = N_SLOTS) -> Column:
    """Return an expression that hashes a document to its virtual slot.

    Only the id is hashed, so duplicate texts spread across slots and rows with the same id stay together.
    Rows with a null id are hashed by text instead.
    """
    doc_hash = when(isnull("doc_id"), xxhash64("text")).otherwise(
        xxhash64(col("doc_id").cast("bigint"))
    )
    return pmod(doc_hash, n_slots).cast("int")


def with_slots(documents: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """Add ``virtual_slot`` and ``size``, the full text's length in UTF-8 bytes (0 if null) plus 1."""
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + 1
    return documents.withColumns({"virtual_slot": virtual_slot(n_slots), "size": size})


def compute_slot_loads(slotted_df: DataFrame, n_slots: int) -> list[int]:
    """Return total bytes per slot. Tasks pre-aggregate their rows, and at most ``n_slots`` totals are collected."""
    totals = dict(slotted_df.groupBy("virtual_slot").agg(F.sum("size")).collect())
    return [totals.get(slot, 0) for slot in range(n_slots)]


def rebalance_slots(
    owners: Sequence[int | None],
    loads: Sequence[int],
    n_shards: int,
    tolerance: float = 0.01,
) -> tuple[int, ...]:
    """Assign slots to ``n_shards`` shards of similar byte size, preserving existing assignments where possible.

    A shard more than ``tolerance`` above the mean load releases slots without dropping below the mean.
    Released and unassigned slots are then assigned, largest first, to the least loaded shard.
    """
    if not 1 <= n_shards <= len(owners):
        raise ValueError(
            f"There can be from 1 to {len(owners)} shards, one for each slot."
        )
    # Count empty slots as one byte, so slots that future documents will use are also spread across shards.
    weights = [max(load, 1) for load in loads]
    target_load = sum(weights) / n_shards
    new_owners = [
        owner if owner is not None and owner < n_shards else None for owner in owners
    ]
    shard_loads = [0] * n_shards
    for slot, owner in enumerate(new_owners):
        if owner is not None:
            shard_loads[owner] += weights[slot]

    largest_first = sorted(range(len(new_owners)), key=lambda slot: -weights[slot])
    overloaded = {
        shard
        for shard in range(n_shards)
        if shard_loads[shard] > target_load * (1 + tolerance)
    }
    for slot in largest_first:
        if (
            new_owners[slot] in overloaded
            and shard_loads[new_owners[slot]] - weights[slot] >= target_load
        ):
            shard_loads[new_owners[slot]] -= weights[slot]
            new_owners[slot] = None

    load_heap = sorted((load, shard) for shard, load in enumerate(shard_loads))
    for slot in largest_first:
        if new_owners[slot] is None:
            load, new_owners[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + weights[slot], new_owners[slot]))
    return tuple(new_owners)


class SlotMapStore:
    """An append-only folder of slot map versions. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, n_slots: int = N_SLOTS):
        """Load the latest committed version. ``n_slots`` is only used if there is none."""
        self._spark, self._folder = spark, folder
        committed = (
            version
            for version in self._versions()
            if has_success_marker(spark, self._path(version))
        )
        latest = next(committed, 0)
        self.current = self.read(latest) if latest else SlotMap(0, 0, (None,) * n_slots)
        self.n_slots = len(self.current.owners)

    def read(self, version: int) -> SlotMap:
        """Read a stored version, which can be used to locate shards written with it."""
        rows = sorted(
            self._spark.read.schema(_SLOT_MAP_SCHEMA)
            .parquet(self._path(version))
            .collect()
        )
        return SlotMap(version, rows[0].n_shards, tuple(row.shard for row in rows))

    def rebalance(self, slotted_df: DataFrame, n_shards: int) -> SlotMap:
        """Rebalance the current map for these documents, and write a new version if it changed."""
        owners = rebalance_slots(
            self.current.owners, compute_slot_loads(slotted_df, self.n_slots), n_shards
        )
        if (owners, n_shards) != (self.current.owners, self.current.n_shards):
            new_map = SlotMap(max(self._versions(), default=0) + 1, n_shards, owners)
            path = self._path(new_map.version)
            new_map.frame(self._spark).withColumn(
                "n_shards", lit(n_shards)
            ).write.parquet(path)
            write_success_marker(self._spark, path)
            self.current = new_map
        return self.current

    def _versions(self) -> list[int]:
        """List all versions, including uncommitted ones, newest first."""
        names = (
            name
            for name in list_child_names(self._spark, self._folder)
            if name.startswith(_VERSION_PREFIX)
        )
        return sorted(
            (int(name.removeprefix(_VERSION_PREFIX)) for name in names), reverse=True
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{_VERSION_PREFIX}{version:06d}"


def with_shards(slotted_df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each row's ``shard``. The map has one row per slot and is broadcast to avoid a shuffle."""
    return slotted_df.drop("shard").join(
        broadcast(slot_map.frame(slotted_df.sparkSession)), "virtual_slot"
    )


def get_rows_to_move(
    slotted_df: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return rows that change shard between two map versions, with their ``earlier_shard`` and new ``shard``."""
    spark = slotted_df.sparkSession
    joined = (
        old_map.frame(spark)
        .withColumnRenamed("shard", "earlier_shard")
        .join(new_map.frame(spark), "virtual_slot")
    )
    moved_slots = joined.filter(~col("earlier_shard").eqNullSafe(col("shard")))
    return slotted_df.drop("earlier_shard", "shard").join(
        broadcast(moved_slots), "virtual_slot"
    )


def with_positions(df: DataFrame) -> DataFrame:
    """Add each row's zero-based, contiguous ``position`` in its shard, ordered by virtual slot, id and size.

    Rows are numbered within each slot and offset by the row count of the preceding slots, so no task sorts
    a whole shard. Tied rows get consecutive positions.
    """
    offset_col = get_unique_column_name(df, "first_position")
    slot_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("virtual_slot")
    ) - col("count")
    offsets = (
        df.groupBy("shard", "virtual_slot")
        .count()
        .select("virtual_slot", slot_offset.alias(offset_col))
    )
    row_index = (
        row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "size"))
        - 1
    )
    return (
        df.join(broadcast(offsets), "virtual_slot")
        .withColumn("position", col(offset_col) + row_index)
        .drop(offset_col)
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, *, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign documents to shards of similar byte size, and return a manifest with a checksum of each text.

    ``slot`` is the position in the shard, and ``law`` names the balancing metric. ``grown_shard`` is always null,
    because the assignment after adding a shard depends on the loads at that time. A null text has the same
    checksum as an empty one.
    """
    map_store = SlotMapStore(spark, new_scratch_path(spark, "slot-map"))
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    documents = with_slots(read_corpus(spark, data_dir), map_store.n_slots)
    slotted_df = store(
        documents.select("doc_id", "size", checksum, "virtual_slot")
    ).frame
    slot_map = map_store.rebalance(slotted_df, n_shards)
    return with_positions(with_shards(slotted_df, slot_map)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def run_shard(
    spark: SparkSession,
    documents: str,
    output_folder: str,
    map_folder: str,
    *,
    n_shards: int = N_SHARDS,
    n_slots: int = N_SLOTS,
) -> dict[str, int]:
    """Rebalance the stored slot map, then write a Parquet table of documents partitioned by shard.

    The output keeps all input columns and adds ``virtual_slot``.
    """
    input_df = spark.read.parquet(documents)
    validate_overwrite_target(spark, output_folder, "shard=")
    validate_not_input_folder(input_df, output_folder)
    map_store = SlotMapStore(spark, map_folder, n_slots)
    old_map = map_store.current
    slot_map = map_store.rebalance(with_slots(input_df, map_store.n_slots), n_shards)
    slotted_df = input_df.withColumn("virtual_slot", virtual_slot(map_store.n_slots))
    sharded_df = with_shards(slotted_df, slot_map).hint("rebalance", "shard")
    sharded_df.write.partitionBy("shard").parquet(output_folder, mode="overwrite")
    n_moved = sum(
        old not in (None, new) for old, new in zip(old_map.owners, slot_map.owners)
    )
    return {"map_version": slot_map.version, "slots_moved": n_moved}
