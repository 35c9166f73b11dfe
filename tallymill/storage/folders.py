"""File system helpers and scratch space for any Hadoop-compatible storage."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str | None], str] = {}
_scratch_lock = threading.Lock()
_scoped_scratch_dir: ContextVar[str | None] = ContextVar(
    "short_lived_scratch", default=None
)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a ``_SUCCESS`` marker, indicating a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` marker if missing, even on clusters that disable Spark's success markers."""
    if not has_success_marker(spark, folder):
        write_text_file(spark, f"{folder}/_SUCCESS", "")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of the direct children of ``folder``, or nothing if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if file_system.exists(hadoop_path):
        for status in file_system.listStatus(hadoop_path):
            yield status.getPath().getName()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within the same file system. The target must not exist."""
    file_system, source_path = _get_fs_and_path(spark, source)
    target_path = _get_fs_and_path(spark, target)[1]
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"{source} could not be moved to {target}.")


def validate_overwrite_target(
    spark: SparkSession, folder: str, *allowed_prefixes: str
) -> None:
    """Raise if the folder's contents do not look like previous output, to prevent data loss from a mistyped path."""
    for name in list_child_names(spark, folder):
        if not name.startswith(
            (*allowed_prefixes, "_", ".spark-staging")
        ) and not name.endswith(".crc"):
            raise FileExistsError(
                f"{folder} holds {name}, which is not from an earlier run of this job."
            )


def validate_not_input_folder(df: DataFrame, folder: str) -> None:
    """Raise if ``df`` reads from ``folder``, because Spark clears the output path before reading the input."""
    file_system, hadoop_path = _get_fs_and_path(df.sparkSession, folder)
    prefix = (
        _normalise_uri(
            file_system.makeQualified(hadoop_path).toUri().toString()
        ).rstrip("/")
        + "/"
    )
    if file_system.exists(hadoop_path) and any(
        _normalise_uri(uri).startswith(prefix) for uri in df.inputFiles()
    ):
        raise ValueError(
            f"{folder} holds the input of this job, so it cannot take the output."
        )


def _normalise_uri(uri: str) -> str:
    """Return a canonical form of a file URI for comparison."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file to ``path``, overwriting any existing file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TempFolder:
    """A randomly named temporary folder created by this run. These are the only folders a run deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._made = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._made)

    def remove(self) -> None:
        """Remove the folder now."""
        self._file_system.delete(self._made, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the application exits."""
        self._file_system.deleteOnExit(self._made)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors and lasts until the application exits.

    The path is under ``spark.checkpoint.dir``, which may only be left unset in local mode.
    """
    return f"{_scoped_scratch_dir.get() or _get_or_create_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> TempFolder:
    """Create a folder under the same root as ``new_scratch_path``. The caller may remove it before exit."""
    return TempFolder(
        spark, _scoped_scratch_dir.get() or _get_or_create_scratch_root(spark), prefix
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope new scratch paths to a ``with`` block and delete them when it exits."""
    folder = TempFolder(spark, _get_or_create_scratch_root(spark), "step")
    token = _scoped_scratch_dir.set(folder.path)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        folder.remove()


def _get_or_create_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _scratch_lock:
        if key not in _scratch_roots:
            root = TempFolder(
                spark, checkpoint_dir or _get_fallback_folder(spark), "tallymill"
            )
            root.remove_at_exit()
            _scratch_roots[key] = root.path
        return _scratch_roots[key]


def _get_fallback_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    if context.getCheckpointDir():
        return context.getCheckpointDir()
    if context.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueError(
        f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
    )
