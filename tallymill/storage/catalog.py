"""External tables in the session's catalog.

The files are the source of truth; the catalog only stores metadata. A table is registered whenever it is
opened, so jobs behave the same with a persistent metastore and with Spark's in-memory catalog, and
dropping a table or a namespace never deletes data.
"""

import atexit
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tallymill.plans.quoting import quote_name, quote_literal
from tallymill.storage.folders import (
    list_child_names,
    exists,
    make_folder,
    move,
    qualify_path,
    read_text_file,
    validate_overwrite_target,
    new_scratch_path,
    write_text_file,
)

BUCKETS_SETTING = "spark.tallymill.tableBuckets"
DEFAULT_BUCKETS = 16

# Dropping a schema deletes its folder, so that folder is a sibling of the table folders, not their parent.
_SCHEMA_FOLDER = "/_schema"

# Marks tables registered by this module. Dropping or overwriting any other table risks data loss.
_TABLE_COMMENT = "External table kept by tallymill"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, partitioning and storage format."""

    name: str
    columns: str
    partition_by: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


class Table:
    """An external catalog table backed by a folder."""

    def __init__(self, spark: SparkSession, name: str, folder: str, spec: TableSpec):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.spec = spec

    def register(self) -> None:
        """Register the table and its partitions in the catalog without copying data."""
        options = {**self.spec.options, "partitionOverwriteMode": "dynamic"}
        options_sql = ", ".join(
            f"{quote_literal(k)} = {quote_literal(v)}" for k, v in options.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({self.spec.partition_by})"
            if self.spec.partition_by
            else ""
        )
        _validate_table_ownership(self.spark, self.name)
        make_folder(self.spark, self.folder)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.spec.columns}) "
            f"USING {self.spec.format} OPTIONS ({options_sql}) {partition_clause} "
            f"LOCATION {quote_literal(self.folder)} COMMENT {quote_literal(_TABLE_COMMENT)}"
        )
        self._sync()

    def _sync(self) -> None:
        """Sync the catalog's partitions and the session's cached file listing with the table folder."""
        if self.spec.partition_by:
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        """Refresh the table and return its current rows."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self.write_beside(rows, self.folder)
        self._sync()

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._in_table_order(rows).write.insertInto(self.name, overwrite=False)

    def write_beside(self, rows: DataFrame, folder: str) -> None:
        """Overwrite ``folder`` with ``rows``, using the table's format and partitioning."""
        partition_cols = [self.spec.partition_by] if self.spec.partition_by else []
        _overwrite(self._in_table_order(rows), folder, self.spec, partition_cols)

    def adopt(self, folder: str) -> None:
        """Move the partition files staged in ``folder`` by ``write_beside`` into the table, keeping existing files."""
        partitions = [
            name
            for name in list_child_names(self.spark, folder)
            if name.startswith(f"{self.spec.partition_by}=")
        ]
        for partition in partitions:
            source = f"{folder}/{partition}"
            target = f"{self.folder}/{partition}"
            if exists(self.spark, target):
                for name in list_child_names(self.spark, source):
                    move(self.spark, f"{source}/{name}", f"{target}/{name}")
            else:
                move(self.spark, source, target)
        if partitions:
            self._sync()

    def bucket_of(self, value: Column) -> Column:
        """Return the bucket ID for ``value`` in a hash-partitioned table."""
        return pmod(xxhash64(value), self._n_buckets).cast("int")

    @cached_property
    def _n_buckets(self) -> int:
        """The bucket count, read from the session config on first use and then persisted with the table."""
        metadata_path = f"{self.folder}/_n_buckets"
        if not read_text_file(self.spark, metadata_path):
            write_text_file(
                self.spark,
                metadata_path,
                self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)),
            )
        return int(read_text_file(self.spark, metadata_path))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._in_table_order(rows).write.insertInto(self.name, overwrite=True)

    def clear_partition(self, value: str | None) -> None:
        """Delete all rows from the partition with the given value."""
        partition_col = self.spec.partition_by
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({partition_col} = :value) "
            f"SELECT * EXCEPT ({partition_col}) FROM {{nothing}}",
            args={"value": value},
            nothing=_empty_like(self.spark.table(self.name)),
        )

    def _in_table_order(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.spark.table(self.name).columns)


class Namespace:
    """A catalog schema whose tables are stored in subfolders of one location."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        """Create the schema if it does not exist.

        The location defaults to the schema's existing location, falling back to ``<warehouse folder>/<name>``.
        """
        self.spark = spark
        self.name = name
        existing_location = self._known_location()
        self.location = qualify_path(
            spark,
            location or existing_location or f"{_get_warehouse_dir(spark)}/{name}",
        )
        if existing_location and existing_location != self.location:
            raise ValueError(
                f"The namespace {name} already lies in {existing_location}."
            )
        schema_location = quote_literal(self.location + _SCHEMA_FOLDER)
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_name(name)} LOCATION {schema_location}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Namespace":
        """Create an empty temporary namespace that lasts until the application exits."""
        namespace = cls(
            spark,
            f"{purpose}_{uuid.uuid4().hex[:12]}",
            new_scratch_path(spark, purpose),
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(
                lambda: SparkSession.getActiveSession() and namespace.drop()
            )
        return namespace

    def qualify(self, name: str) -> str:
        """Return the quoted, qualified name of a table or view in this namespace."""
        return f"{quote_name(self.name)}.{quote_name(name)}"

    def table(self, spec: TableSpec) -> Table:
        """Open a table in this namespace, creating an empty one if it does not exist."""
        table = Table(self.spark, self.qualify(spec.name), self._folder(spec), spec)
        table.register()
        return table

    def existing_table(self, spec: TableSpec) -> Table:
        """Open a previously written table. A mistyped name raises an error instead of creating an empty table."""
        self._require_written(spec)
        return self.table(spec)

    def table_over(self, spec: TableSpec, folder: str) -> Table:
        """Register an external table at an arbitrary location, replacing any previous definition."""
        table = Table(
            self.spark, self.qualify(spec.name), qualify_path(self.spark, folder), spec
        )
        self.drop_table(spec.name)
        table.register()
        return table

    def load(
        self, rows: DataFrame, spec: TableSpec, reject_columns: str
    ) -> tuple[Table, Table]:
        """Overwrite a table and its ``<name>_rejects`` table in a single pass over ``rows``.

        Rows with a null ``reason`` go to the main table. The rest go to the rejects table, which exposes
        ``reject_columns`` and the reason.
        """
        folder = self._folder(spec)
        status = when(col("reason").isNull(), "loaded").otherwise("rejected")
        partition_cols = (
            ["status", spec.partition_by] if spec.partition_by else ["status"]
        )
        _overwrite(rows.withColumn("status", status), folder, spec, partition_cols)
        rejects_spec = TableSpec(
            f"{spec.name}_rejects", f"{reject_columns}, reason string"
        )
        rejects_folder = f"{folder}/status=rejected"
        if spec.partition_by:
            rejects_folder += f"/{spec.partition_by}=__HIVE_DEFAULT_PARTITION__"
        return self.loaded_table(spec), self.table_over(rejects_spec, rejects_folder)

    def loaded_table(self, spec: TableSpec) -> Table:
        """Open a table written by ``load``."""
        self._require_written(spec)
        return self.table_over(spec, f"{self._folder(spec)}/status=loaded")

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view over the namespace's tables, and return its rows."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualify(name)} AS {query}")
        return self.spark.table(self.qualify(name))

    def drop_table(self, name: str) -> None:
        """Drop a table from the catalog if it exists, keeping its data files."""
        _validate_table_ownership(self.spark, self.qualify(name))
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualify(name)}")

    def drop(self) -> None:
        """Drop the schema and all its tables and views from the catalog, keeping the data files."""
        if (
            self.spark.catalog.databaseExists(quote_name(self.name))
            and not self._known_location()
        ):
            raise ValueError(f"The schema {self.name} belongs to someone else.")
        self.spark.sql(f"DROP SCHEMA IF EXISTS {quote_name(self.name)} CASCADE")

    def _known_location(self) -> str | None:
        if not self.spark.catalog.databaseExists(quote_name(self.name)):
            return None
        schema_location = unquote(
            self.spark.catalog.getDatabase(quote_name(self.name)).locationUri
        )
        return (
            schema_location.removesuffix(_SCHEMA_FOLDER)
            if schema_location.endswith(_SCHEMA_FOLDER)
            else None
        )

    def _require_written(self, spec: TableSpec) -> None:
        if not exists(self.spark, self._folder(spec)):
            raise LookupError(f"There is no table {spec.name} under {self.location}.")

    def _folder(self, spec: TableSpec) -> str:
        return f"{self.location}/{spec.name}"


def repartition_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance rows by the partition column to avoid writing many small files.

    Adaptive query execution splits skewed partitions across multiple tasks.
    """
    return rows.hint("rebalance", partition_col)


def _get_warehouse_dir(spark: SparkSession) -> str:
    folder = spark.conf.get("spark.sql.warehouse.dir")
    if folder.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"{folder} is on one machine only. Give a location, or set spark.sql.warehouse.dir."
        )
    return folder


def _validate_table_ownership(spark: SparkSession, table: str) -> None:
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).description != _TABLE_COMMENT
    ):
        raise ValueError(
            f"The name {table} is taken by a table or view of someone else."
        )


def _empty_like(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the columns of ``df`` but none of its lineage."""
    return df.sparkSession.range(0).select(
        [lit(None).cast(f.dataType).alias(f.name) for f in df.schema]
    )


def _overwrite(
    rows: DataFrame, folder: str, spec: TableSpec, partition_cols: list[str]
) -> None:
    validate_overwrite_target(
        rows.sparkSession,
        folder,
        f"{partition_cols[0]}=" if partition_cols else "part-",
    )
    writer = rows.write.format(spec.format).options(
        **spec.options, partitionOverwriteMode="static"
    )
    writer.partitionBy(partition_cols).mode("overwrite").save(folder)
