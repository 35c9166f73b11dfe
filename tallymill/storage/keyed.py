"""Upserts into partitioned tables, implemented as an aggregation, an append and a partition overwrite."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    struct,
    when,
)

from tallymill.operators.joins import join_lookup
from tallymill.operators.ranking import greatest_per_key
from tallymill.plans.lineage import store
from tallymill.storage.catalog import Namespace, TableSpec, repartition_for_write
from tallymill.storage.folders import (
    TempFolder,
    list_child_names,
    read_text_file,
    short_lived_scratch,
    write_text_file,
)

_NULL_PARTITION = ""


@dataclass(frozen=True)
class KeyedTableSpec:
    """Specification of a partitioned table with one row per key.

    On a key conflict, the row with the greatest ``precedence`` values is kept, with nulls ranked lowest.
    On a tie, or without precedence columns, the last write wins. Set ``keys_move`` if a key can
    move between partitions, in which case a merge must scan all of them.
    """

    table: TableSpec
    key: tuple[str, ...]
    precedence: tuple[str, ...] = ()
    keys_move: bool = False


class KeyedTable:
    """A table that supports upserts by key. Concurrent writers are not supported.

    New keys are appended, and only partitions with updated rows are rewritten. Their new content
    is fully staged and recorded in a manifest before any existing file is replaced, so an interrupted
    merge is completed on the next read or merge.
    """

    def __init__(self, namespace: Namespace, spec: KeyedTableSpec):
        self._spark = namespace.spark
        self._spec = spec
        self._table = namespace.table(spec.table)
        self._partition = spec.table.partition_by
        self._schema = self._table.read().schema
        self._columns = self._schema.names
        self._unranked = [
            name for name in self._columns if name not in (*spec.key, *spec.precedence)
        ]
        self._pending_note = f"{self._table.folder}/_pending_merge"

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        self._publish_pending()
        return self._table.read()

    def bucket_of(self, value: Column) -> Column:
        """Return the bucket for ``value`` in a hash-partitioned table."""
        return self._table.bucket_of(value)

    def merge(self, source_df: DataFrame) -> None:
        """Upsert ``source_df``, which may contain duplicate keys. The merge is idempotent."""
        self._publish_pending()
        deduplicated_df = greatest_per_key(
            source_df, self._spec.key, [*self._spec.precedence, *self._unranked]
        )
        deduplicated_df = deduplicated_df.select(
            [col(field.name).cast(field.dataType) for field in self._schema]
        )
        if not self._has_partitions():
            self._table.append(repartition_for_write(deduplicated_df, self._partition))
            return
        partition_value = _partition_as_string(self._partition)
        with short_lived_scratch(self._spark):
            source = store(deduplicated_df, labels=collect_set(partition_value))
            matched_df = self._rivals(source.frame, source.measures["labels"])
            changes = store(
                self._contest(matched_df, source.frame).filter("is_change"),
                touched=collect_set(partition_value),
                left=collect_set("came_from"),
                entered=collect_set(when(isnotnull("came_from"), partition_value)),
            )
            partitions_to_rewrite = sorted(
                {*changes.measures["left"], *changes.measures["entered"]}
            )
            if partitions_to_rewrite:
                self._rewrite(
                    partitions_to_rewrite, changes.frame.select(self._columns)
                )
            if set(changes.measures["touched"]).difference(partitions_to_rewrite):
                self._table.append(
                    repartition_for_write(
                        changes.frame.filter(
                            ~partition_value.isin(partitions_to_rewrite)
                        ),
                        self._partition,
                    )
                )

    def _rivals(self, source_df: DataFrame, source_partitions: list[str]) -> DataFrame:
        """Return existing rows with a key in ``source_df``, pruning to ``source_partitions`` unless keys can move."""
        target_df = (
            self.read()
            if self._spec.keys_move
            else self.read().filter(
                _partition_as_string(self._partition).isin(source_partitions)
            )
        )
        return self._matched_by_key(target_df, source_df, "left_semi")

    def _matched_by_key(
        self, left_df: DataFrame, right_df: DataFrame, how: str
    ) -> DataFrame:
        # Wrap the join key in a struct to make the join null-safe: null struct fields compare as equal.
        join_key = struct(*self._spec.key).alias("whole_key")
        return join_lookup(
            left_df.select("*", join_key), right_df.select(join_key), ["whole_key"], how
        ).select(left_df.columns)

    def _contest(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Resolve conflicts to one row per key, adding ``is_change`` and the previous partition (``came_from``)."""
        key = self._spec.key
        precedence = self._spec.precedence
        values = struct(*precedence, *self._unranked)
        is_existing = ~col("is_new")
        combined_df = target_df.withColumn("is_new", lit(False)).unionByName(
            source_df.withColumn("is_new", lit(True))
        )
        aggregated_df = combined_df.groupBy(*key).agg(
            F.max(struct(*precedence, "is_new", *self._unranked)).alias("winner"),
            F.max(when(is_existing, values)).alias("before"),
            F.max(when(is_existing, _partition_as_string(self._partition))).alias(
                "came_from"
            ),
        )
        resolved_df = aggregated_df.select(*key, "winner.*", "before", "came_from")
        return resolved_df.select(
            *self._columns,
            (~values.eqNullSafe(col("before"))).alias("is_change"),
            "came_from",
        )

    def _rewrite(self, partitions: list[str], changes_df: DataFrame) -> None:
        """Overwrite ``partitions`` with their unchanged rows plus the changed rows that belong in them."""
        partition_value = _partition_as_string(self._partition)
        unchanged_df = self._matched_by_key(
            self.read().filter(partition_value.isin(partitions)),
            changes_df,
            "left_anti",
        )
        staging_dir = TempFolder(self._spark, self._table.folder, "_stage")
        observation = Observation()
        merged_df = unchanged_df.unionByName(
            changes_df.filter(partition_value.isin(partitions))
        )
        merged_df.observe(
            observation, collect_set(partition_value).alias("labels")
        ).write.parquet(f"{staging_dir.path}/rows")
        staged_partitions = set(observation.get["labels"])
        manifest = {
            "stage": staging_dir.name,
            "rewritten": sorted(staged_partitions),
            "emptied": sorted(set(partitions) - staged_partitions),
        }
        write_text_file(self._spark, self._pending_note, json.dumps(manifest))
        self._publish_pending()
        staging_dir.remove()

    def _publish_pending(self) -> None:
        """Commit the staged rewrite recorded in the manifest, if any. This is idempotent."""
        manifest_json = read_text_file(self._spark, self._pending_note)
        if not manifest_json:
            return
        manifest = json.loads(manifest_json)
        if manifest["rewritten"]:
            staged_df = self._spark.read.schema(self._schema).parquet(
                f"{self._table.folder}/{manifest['stage']}/rows"
            )
            self._table.replace_partitions(
                repartition_for_write(staged_df, self._partition)
            )
        for partition in manifest["emptied"]:
            self._table.clear_partition(
                None if partition == _NULL_PARTITION else partition
            )
        write_text_file(self._spark, self._pending_note, "")

    def _has_partitions(self) -> bool:
        return any(
            name.startswith(f"{self._partition}=")
            for name in list_child_names(self._spark, self._table.folder)
        )


def _partition_as_string(partition_column: str) -> Column:
    """Cast the partition value to a string. Distinct values are safe to collect: there is one per directory."""
    return coalesce(col(partition_column).cast("string"), lit(_NULL_PARTITION))
