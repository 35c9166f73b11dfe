"""Tables in an external data store, accessed through a Spark connector on the classpath."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ConnectorTable:
    """A table in the ``connector`` data source, identified by the ``keyspace`` and ``table`` options."""

    spark: SparkSession
    connector: str
    keyspace: str
    table: str

    def read(self) -> DataFrame:
        """Read the table."""
        return self.spark.read.load(
            format=self.connector, keyspace=self.keyspace, table=self.table
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows. In a keyed store, this upserts by primary key."""
        rows.write.save(
            format=self.connector,
            mode="append",
            keyspace=self.keyspace,
            table=self.table,
        )
