"""A Spark data source that fakes a store keyed by host and id, using one file per row."""

import json
from urllib.parse import quote

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)


def register_keyed_store(spark, source_name, root, read_schema):
    """Register the data source. Its classes are defined locally so they are pickled by value for the executors."""

    class KeyedStoreReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options, schema):
            self.folder = root / options["keyspace"] / options["table"]
            self.columns = schema.names

        def write(self, iterator):
            self.folder.mkdir(parents=True, exist_ok=True)
            for row in iterator:
                (self.folder / quote(f"{row.host} {row.id}", safe="")).write_text(
                    json.dumps(row.asDict(), default=str)
                )
            return WriterCommitMessage()

        def read(self, partition):
            for path in self.folder.iterdir():
                yield tuple(map(json.loads(path.read_text()).get, self.columns))

    class KeyedStoreDataSource(DataSource):
        @classmethod
        def name(cls):
            return source_name

        def schema(self):
            return read_schema

        def reader(self, schema):
            return KeyedStoreReaderWriter(self.options, schema)

        def writer(self, schema, overwrite):
            return KeyedStoreReaderWriter(self.options, schema)

    spark.dataSource.register(KeyedStoreDataSource)
