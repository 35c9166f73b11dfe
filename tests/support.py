"""Helpers for building small inputs and comparing results."""

import csv
import gzip
import io
import json
import math
import threading
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.plans.lineage import BROADCAST_LIMIT_SETTING
from tallymill.plans.portable_sql import duckdb_sql
from tallymill.sources.schemas import TABLES

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_after(func):
    """Wrap ``func`` to raise ``SimulatedCrash`` immediately after it completes."""

    def wrapper(*args):
        func(*args)
        raise SimulatedCrash

    return wrapper


def collect_rows(df):
    """Collect rows as tuples in DataFrame order, with timestamps as naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*columns)
    ]


def assert_rows_equal(df, expected, tolerance=1e-9):
    """Assert that ``df`` has exactly the expected rows in any order, comparing floats within ``tolerance``."""

    def sort_key(row):
        exact = ["" if isinstance(value, float) else repr(value) for value in row]
        return exact, [
            (1,) if math.isnan(value) else (0, value)
            for value in row
            if isinstance(value, float)
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right

    actual = sorted(collect_rows(df), key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def query_sql_rows(data_dir, statement_name, query="SELECT * FROM result"):
    """Run ``query`` over the result of the named library SQL statement and return the rows."""
    return run_sql(data_dir, f"WITH result AS ({duckdb_sql(statement_name)}) {query}")[
        1
    ]


def assert_matches_sql(df, data_dir, statement_name):
    """Assert that ``df`` has the columns and rows returned by the named library SQL statement."""
    columns, rows = run_sql(data_dir, duckdb_sql(statement_name))
    assert df.columns == columns
    assert_rows_equal(df, rows)


def write_table(data_dir, name, rows, part=0):
    """Write ``rows`` as a Parquet part file of the named table in ``data_dir``."""
    schema = to_arrow_schema(StructType.fromDDL(TABLES[name]))
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, table_dir / f"part-{part}.parquet")


def read_table_rows(data_dir, name):
    """Read the named table in ``data_dir`` as a list of tuples."""
    columns = StructType.fromDDL(TABLES[name]).names
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=columns
        ).to_pylist()
    ]


def write_lines(path, lines):
    """Write a text file, gzipped if its name ends in .gz, and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path.parent)


def write_csv_file(path, rows):
    """Write a headerless CSV file and return its parent directory."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return write_lines(path, buffer.getvalue().splitlines())


def export_files(data_dir, name, folder):
    """Recreate the source files from a table of lines and return the output directory."""
    lines_by_file = {}
    for file_name, *_, line in read_table_rows(data_dir, name):
        lines_by_file.setdefault(file_name, []).append(line)
    for file_name, lines in lines_by_file.items():
        write_lines(folder / file_name, lines)
    return str(folder)


def read_output_lines(folder):
    """Read all lines from a Spark output directory in part file order."""
    contents = [
        (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )
        for path in sorted(Path(folder).glob("part-*"))
    ]
    return b"".join(contents).decode().split("\n")[:-1]


def read_output_json(folder):
    """Parse the JSON Lines records in a Spark output directory."""
    return [json.loads(line) for line in read_output_lines(folder)]


def get_data_file_mtimes(folder):
    """Map each data file under ``folder`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(str(folder).removeprefix("file:")).rglob("part-*")
    }


def get_physical_plan(df):
    """Return the current physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@contextmanager
def cached_sizes(spark):
    """Poll the size in bytes and partition count of each newly cached RDD until exit, yielding the snapshot list."""
    sc = spark.sparkContext._jsc.sc()
    baseline_rdd_id = sc.newRddId()
    snapshots = []
    stop_event = threading.Event()

    def take_snapshot():
        cached = (
            info for info in sc.getRDDStorageInfo() if info.id() > baseline_rdd_id
        )
        snapshots.append(
            [
                (info.memSize() + info.diskSize(), info.numCachedPartitions())
                for info in cached
            ]
        )

    def poll():
        while not stop_event.wait(0.05):
            take_snapshot()

    poll_thread = threading.Thread(target=poll)
    poll_thread.start()
    try:
        yield snapshots
    finally:
        stop_event.set()
        poll_thread.join()
    take_snapshot()
