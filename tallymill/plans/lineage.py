"""Truncate lineage by materializing intermediate results to the cluster's shared storage."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tallymill.plans.quoting import quote_name
from tallymill.session import session_settings
from tallymill.storage.folders import (
    TempFolder,
    create_scratch_folder,
    short_lived_scratch,
)

BROADCAST_LIMIT_SETTING = "spark.tallymill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Estimated size per row and per field in a join's hash table, excluding variable-length data.
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


@dataclass(frozen=True)
class Stored:
    """A DataFrame materialized to shared storage, with the metrics collected during the write."""

    frame: DataFrame
    folders: tuple[TempFolder, ...]
    n_rows: int
    n_bytes: int
    measures: Mapping[str, Any]

    @property
    def paths(self) -> list[str]:
        """The paths of the folders that contain the data files."""
        return [folder.path for folder in self.folders]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured size is within the broadcast limit."""
        limit = self.frame.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
        return self.n_bytes <= int(limit or DEFAULT_BROADCAST_LIMIT)

    def narrowed(self, frame: DataFrame) -> "Stored":
        """Wrap a filter or projection of this result, keeping the measured size as an upper bound."""
        return replace(self, frame=frame)

    def reduced(self, frame: DataFrame) -> "Stored":
        """Wrap an aggregate of this result, materializing it only if this result is too large to broadcast."""
        return self.narrowed(frame) if self.fits_broadcast else store(frame)

    def release(self) -> None:
        """Delete the files immediately. No pending computation may depend on this result."""
        for folder in self.folders:
            folder.remove()


def store(frame: DataFrame, **measures: Column) -> Stored:
    """Materialize ``frame`` as Parquet and read it back.

    The files survive executor loss, give the planner accurate sizes and keep iterative plans short.
    The size and any extra ``measures`` (aggregate expressions) are collected in the same pass.
    """
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, "stored")
    observation = Observation()
    frame.observe(
        observation,
        count(lit(1)).alias("n_rows"),
        F.sum(_estimate_row_bytes(frame.schema)).alias("n_bytes"),
        *(measure.alias(name) for name, measure in measures.items()),
    ).write.parquet(folder.path, mode="append")
    metrics = observation.get
    return Stored(
        frame=spark.read.schema(frame.schema).parquet(folder.path),
        folders=(folder,),
        n_rows=metrics["n_rows"],
        n_bytes=metrics["n_bytes"] or 0,
        measures={name: metrics[name] for name in measures},
    )


def combine(parts: Sequence[Stored]) -> Stored:
    """Read same-schema results, as originally written, in one scan. A union's plan would grow with every part."""
    first_df = parts[0].frame
    folders = tuple(folder for part in parts for folder in part.folders)
    return Stored(
        frame=first_df.sparkSession.read.schema(first_df.schema).parquet(
            *(folder.path for folder in folders)
        ),
        folders=folders,
        n_rows=sum(part.n_rows for part in parts),
        n_bytes=sum(part.n_bytes for part in parts),
        measures={},
    )


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[..., Stored]]:
    """Provide scratch space for a multi-step job whose intermediate results can be discarded.

    Inside the ``with`` block, shuffle files are deleted after each action, and stored results are
    deleted on exit. Yields a variant of ``store`` whose result outlives the block.
    """
    outer_context = copy_context()
    with short_lived_scratch(spark), session_settings(
        spark, {_SHUFFLE_CLEANUP_SETTING: "true"}
    ):
        yield partial(outer_context.run, store)


def _estimate_row_bytes(schema: StructType) -> Column:
    size = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(schema)).cast("bigint")
    for field in schema:
        column = col(quote_name(field.name))
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += coalesce(octet_length(column), lit(0))
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, IntegralType
        ):
            size += coalesce(
                array_size(column) * _BYTES_PER_FIELD + _BYTES_PER_ROW, lit(0)
            )
        elif isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
            size += coalesce(octet_length(to_json(column)), lit(0)) * _BYTES_PER_FIELD
    return size
