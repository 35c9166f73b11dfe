"""The ``warc`` Spark data source for reading and writing directories of web archives.

Input partitions are planned from file sizes, and filters on the record type and other headers are
pushed down. The reader parses each record's headers first and reads the payload only if the record
passes the filters and the schema requires it. Files are opened through PyArrow, so any file system
that PyArrow supports can be used.
"""

import io
import operator
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.llm.corpus import limit_arrow_batch_size
from tallymill.llm.warc_records import (
    BLANK_LINE,
    CorruptArchiveError,
    RecordReader,
    encode_record,
    encode_gzip_member,
    split_http,
)
from tallymill.storage.folders import qualify_path

# Maps columns to standard headers. Other header columns map by name, with underscores replaced by hyphens.
HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
DEFAULT_COLUMNS = (
    "".join(f"{name} string, " for name in HEADER_NAMES)
    + "content_length bigint, headers map<string, string>, file string, http_headers string, payload binary"
)

_BLOCK_COLUMNS = ("http_headers", "payload")
_OTHER_COLUMNS = ("headers", "file")
_PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

_TASK_BYTES = 128 * 2**20
_BATCH_BYTES = 2 * 2**20
_BATCH_ROWS = 4096
_BUFFER_BYTES = 2**18

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: str = DEFAULT_COLUMNS,
    where: Column | str = "true",
    skip_damaged: bool = False,
) -> DataFrame:
    """Read the records matching ``where`` from a WARC file or from all non-hidden files under a directory.

    Spark does not support column pruning for Python data sources, so pass the required schema as ``columns``.
    Header columns must be string or bigint, and are null if the header is missing or cannot be parsed as that
    type. ``payload`` holds the body for HTTP messages and the whole content block for other records. A corrupt
    file fails the scan unless ``skip_damaged`` is set, in which case it is read up to the point of corruption.
    """
    _register_data_source(spark)
    options = {
        "min_tasks": spark.sparkContext.defaultParallelism,
        "skip_damaged": skip_damaged,
    }
    records_df = (
        spark.read.format("warc")
        .schema(columns)
        .options(**options)
        .load(qualify_path(spark, path))
        .where(where)
    )
    # Spark 4.1 reuses the filters last pushed down to a Python source for every query on that DataFrame. The
    # generator blocks further pushdown, so callers can safely apply different filters to the result.
    return records_df.select(inline(array(struct("*"))))


def write_warc(
    records_df: DataFrame,
    output_dir: str,
    gzip_level: int = 3,
    file_bytes: int = _TASK_BYTES,
) -> None:
    """Append rows to a directory as WARC files of about ``file_bytes`` each. ``gzip_level=0`` disables compression.

    Columns are the same as for ``read_warc``. Null headers are omitted and null payloads are written as empty. Files
    are committed only after all tasks finish, so failed writes and failed or duplicate task attempts leave no output.
    """
    spark = records_df.sparkSession
    _register_data_source(spark)
    writer = records_df.write.format("warc").options(
        gzip_level=gzip_level, file_bytes=file_bytes
    )
    writer.mode("append").save(qualify_path(spark, output_dir))


def _register_data_source(spark: SparkSession) -> None:
    limit_arrow_batch_size(spark)
    spark.conf.set(_PUSHDOWN_SETTING, "true")
    spark.dataSource.register(WarcSource)


class WarcSource(source.DataSource):
    """Python data source for the ``warc`` format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return DEFAULT_COLUMNS

    def reader(self, schema: StructType) -> "WarcReader":
        skip_damaged = self.options.get("skip_damaged") == "true"
        return WarcReader(
            self.options["path"],
            schema,
            int(self.options.get("min_tasks", 1)),
            skip_damaged,
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only ever added to; write in append mode.")
        level = int(self.options.get("gzip_level", 3))
        file_bytes = int(self.options.get("file_bytes", _TASK_BYTES))
        return WarcWriter(
            self.options["path"], f"_staging-{uuid.uuid4().hex}", level, file_bytes
        )


class WarcReader(source.DataSourceReader):
    """Batch reader for a single scan of WARC files."""

    def __init__(
        self,
        path: str,
        schema: StructType,
        min_tasks: int = 1,
        skip_damaged: bool = False,
    ):
        self._path = path
        self._schema = schema
        self._min_tasks = min_tasks
        self._skip_damaged = skip_damaged
        self._header_columns = {
            field.name: _make_header_reader(field)
            for field in schema
            if field.name not in _BLOCK_COLUMNS + _OTHER_COLUMNS
        }
        self._conditions: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        """Push down supported filters on header columns and return the rest for Spark to evaluate."""
        self._conditions = [
            condition for condition in filters if self._can_test(condition)
        ]
        return [condition for condition in filters if not self._can_test(condition)]

    def partitions(self) -> list[source.InputPartition]:
        """Bin-pack whole files, largest first, into partitions of roughly equal size.

        Files are not splittable: a payload may itself be an archive, so record boundaries can only be
        found by reading from the start of the file.
        """
        files = sorted(
            _list_files(self._path), key=lambda file: (-file.size, file.path)
        )
        target_bytes = min(
            sum(file.size for file in files) / self._min_tasks, _TASK_BYTES
        )
        file_groups, group_bytes = [[]], 0
        for file in files:
            if file_groups[-1] and group_bytes + file.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [source.InputPartition(paths) for paths in file_groups]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows, n_bytes = [], 0
        for row in chain.from_iterable(map(self._read_file, partition.value)):
            rows.append(row)
            n_bytes += len(row.get("payload", b""))
            if n_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _read_file(self, path: str) -> Iterator[dict]:
        needs_block = any(name in self._schema.names for name in _BLOCK_COLUMNS)
        with io.BufferedReader(
            _resolve_filesystem(self._path)[0].open_input_file(path), _BUFFER_BYTES
        ) as file:
            reader = RecordReader(file)
            try:
                for headers in reader:
                    row = {
                        name: read_header(headers)
                        for name, read_header in self._header_columns.items()
                    }
                    if all(
                        _evaluate_filter(condition, row)
                        for condition in self._conditions
                    ):
                        content = (
                            _decode_block(headers, reader.block())
                            if needs_block
                            else {}
                        )
                        yield {**row, **content, "headers": headers, "file": path}
            except CorruptArchiveError as error:
                if not self._skip_damaged:
                    raise CorruptArchiveError(f"{path}: {error}") from error

    def _can_test(self, condition: source.Filter) -> bool:
        if isinstance(condition, source.Not):
            return self._can_test(condition.child)
        is_supported = type(condition) in (
            *_COMPARISONS,
            source.IsNull,
            source.IsNotNull,
            source.EqualNullSafe,
        )
        return is_supported and condition.attribute[0] in self._header_columns


@dataclass
class _WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(source.DataSourceArrowWriter):
    """Batch writer for WARC files. Tasks write to ``staging``, a hidden subdirectory unique to this write."""

    folder: str
    staging: str
    gzip_level: int
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        fs, output_dir = _resolve_filesystem(self.folder)
        fs.create_dir(f"{output_dir}/{self.staging}")
        records, file_names = self._encode(iterator), []
        for first_record in records:
            suffix = ".warc.gz" if self.gzip_level else ".warc"
            file_names.append(
                f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
            )
            with fs.open_output_stream(
                f"{output_dir}/{self.staging}/{file_names[-1]}", None, _BUFFER_BYTES
            ) as file:
                n_bytes = file.write(first_record)
                while n_bytes < self.file_bytes and (record := next(records, None)):
                    n_bytes += file.write(record)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: Sequence[_WarcCommitMessage | None]) -> None:
        fs, output_dir = _resolve_filesystem(self.folder)
        for file_name in chain.from_iterable(
            message.names for message in messages if message
        ):
            fs.move(
                f"{output_dir}/{self.staging}/{file_name}", f"{output_dir}/{file_name}"
            )
        self._discard_staging()

    def abort(self, messages: Sequence[_WarcCommitMessage | None]) -> None:
        self._discard_staging()

    def _discard_staging(self) -> None:
        fs, output_dir = _resolve_filesystem(self.folder)
        with suppress(FileNotFoundError):
            fs.delete_dir(f"{output_dir}/{self.staging}")

    def _encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            http_headers = row.pop("http_headers", None)
            block = row.pop("payload", None) or b""
            if http_headers is not None:
                block = http_headers.encode() + BLANK_LINE + block
            row.pop("file", None)
            map_headers = row.pop("headers", None) or ()
            col_headers = [
                (_header_name(column), value) for column, value in row.items()
            ]
            headers = {
                name.lower(): (name, value)
                for name, value in [*map_headers, *col_headers]
                if value is not None
            }
            headers.pop("content-length", None)
            record = encode_record(dict(headers.values()), block)
            yield (
                encode_gzip_member(record, self.gzip_level)
                if self.gzip_level
                else record
            )


def _header_name(column: str) -> str:
    return HEADER_NAMES.get(column) or column.replace("_", "-").title()


def _make_header_reader(
    field: StructField,
) -> Callable[[dict[str, str]], str | int | None]:
    name = _header_name(field.name).lower()

    def parse_bigint(headers: dict[str, str]) -> int | None:
        text = headers.get(name, "")
        is_integer = len(text) <= 20 and text.removeprefix("-").isdecimal()
        return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None

    if field.dataType not in (StringType(), LongType()):
        raise ValueError(
            f"The header column {field.name} must be a string or a bigint."
        )
    return (
        parse_bigint
        if field.dataType == LongType()
        else operator.methodcaller("get", name)
    )


def _evaluate_filter(condition: source.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null is unknown (``None``)."""
    if isinstance(condition, source.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if type(condition) in _COMPARISONS:
        return (
            None
            if value is None
            else _COMPARISONS[type(condition)](value, condition.value)
        )
    if isinstance(condition, source.EqualNullSafe):
        return value == condition.value
    return (value is None) == isinstance(condition, source.IsNull)


def _decode_block(headers: dict[str, str], block: bytes) -> dict:
    if not headers.get("content-type", "").startswith("application/http"):
        return {"payload": block}
    http_headers, payload = split_http(block)
    return {"http_headers": http_headers.decode(errors="replace"), "payload": payload}


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if not urlsplit(path).scheme:
        return pyarrow.fs.LocalFileSystem(), os.path.abspath(path)
    return pyarrow.fs.FileSystem.from_uri(
        quote(path, safe=":/@").replace("s3a://", "s3://", 1)
    )


def _list_files(path: str) -> list[pyarrow.fs.FileInfo]:
    fs, root = _resolve_filesystem(path)
    if (root_info := fs.get_file_info(root)).is_file:
        return [root_info]
    entries = fs.get_file_info(pyarrow.fs.FileSelector(root, recursive=True))
    return [
        file
        for file in entries
        if file.is_file
        and not any(
            part.startswith(("_", "."))
            for part in file.path.removeprefix(root).split("/")
        )
    ]
