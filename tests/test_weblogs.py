"""Tests for the file-based web log jobs, using synthetic requests and malformed lines."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from unittest import mock

import pytest

from tallymill.jobs.weblogs.delivery import run_log_batched_load
from tallymill.jobs.weblogs.loading import (
    log_load,
    run_log_host_lookup,
    run_log_load,
    run_log_table_correlation,
    run_log_total_bytes,
)
from tallymill.jobs.weblogs.rebalancing import (
    log_file_rebalance,
    run_log_file_rebalance,
)
from tallymill.jobs.weblogs.traffic import approx_daily_hosts, run_log_correlation
from tallymill.jobs.weblogs.upserts import log_table_upsert, run_log_table_upsert
from tallymill.session import session_settings
from tallymill.sinks.batched import FolderStore, write_in_batches, write_to_folder_store
from tallymill.sources.files import number_lines, read_lines
from tallymill.storage import catalog
from tallymill.storage.catalog import DEFAULT_BUCKETS, Table
from tests.keyed_store import register_keyed_store
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    get_data_file_mtimes,
    read_output_lines,
    collect_rows,
    query_sql_rows,
    read_table_rows,
    crash_after,
    write_lines,
    write_table,
)

TRAFFIC = [("a", 100), ("a", 200), ("b", 50), ("c", 80), ("c", 80), ("c", 80)]
EXPECTED_CORRELATION = {"n": 3, "r": 0.7279034580, "r2": 0.5298434442}


def make_log_line(host, size):
    return f'{host} - - [01/Aug/1995:00:00:01 -0400] "GET /p HTTP/1.0" 200 {size}'


@pytest.fixture
def folder(tmp_path):
    lines = [make_log_line(*entry) for entry in TRAFFIC]
    write_lines(
        tmp_path / "in" / "one.log",
        [*lines[:2], make_log_line("a", "-"), "", "free text"],
    )
    return write_lines(tmp_path / "in" / "two.log.gz", lines[2:])


@pytest.mark.parametrize("factor", [1, 4 * 10**16])
def test_correlation_avoids_int64_overflow(spark, tmp_path, factor):
    log_dir = write_lines(
        tmp_path / "a.log",
        [make_log_line(host, size * factor) for host, size in TRAFFIC],
    )
    assert run_log_correlation(spark, log_dir) == pytest.approx(EXPECTED_CORRELATION)


def test_load_appends_new_files_and_reports_read_table_by_name(
    spark, folder, namespace, tmp_path
):
    table = (namespace.name, "logs")
    assert [run_log_load(spark, folder, *table)["new_files"] for _ in range(2)] == [
        2,
        0,
    ]
    assert run_log_table_correlation(spark, *table) == pytest.approx(
        EXPECTED_CORRELATION
    )
    run_log_load(
        spark,
        write_lines(tmp_path / "later" / "one.log", [make_log_line("c", 80)]),
        *table,
    )
    assert run_log_total_bytes(spark, *table) == {"n_requests": 7, "total_bytes": 670}
    assert spark.table(namespace.qualify("logs")).select("id").distinct().count() == 7


@pytest.mark.parametrize(
    ("owner", "step"), [(Table, "write_beside"), (catalog, "move")]
)
def test_load_recovers_from_crash_without_data_loss_or_duplicates(
    spark, folder, namespace, owner, step
):
    with mock.patch.object(
        owner, step, crash_after(getattr(owner, step))
    ), pytest.raises(SimulatedCrash):
        run_log_load(spark, folder, namespace.name, "logs")
    run_log_load(spark, folder, namespace.name, "logs")
    assert run_log_total_bytes(spark, namespace.name, "logs") == {
        "n_requests": 6,
        "total_bytes": 590,
    }


def test_load_via_keyed_store_connector_is_idempotent(spark, folder, tmp_path):
    register_keyed_store(
        spark, "keyed_store", tmp_path / "store", "host string, bytes bigint"
    )
    for _ in range(2):
        run_log_load(spark, folder, "web", "logs", connector="keyed_store")
    assert run_log_total_bytes(spark, "web", "logs", connector="keyed_store") == {
        "n_requests": 6,
        "total_bytes": 590,
    }
    assert run_log_table_correlation(
        spark, "web", "logs", connector="keyed_store"
    ) == pytest.approx(EXPECTED_CORRELATION)


def test_load_preserves_all_requests_and_assigns_unique_ids(spark, any_dir):
    logs_df = log_load(spark, any_dir)
    requests = query_sql_rows(
        any_dir, "parsed_requests", "SELECT host, datetime, path, bytes FROM result"
    )
    assert_rows_equal(logs_df.drop("id"), requests)
    assert logs_df.select("id").dropna().distinct().count() == len(requests)


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    file_names = ["a b+c%.log", "deeper/b.log.gz"]
    for name in file_names:
        write_lines(tmp_path / "some logs" / name, range(1, 3_001))
    log_dir = str(tmp_path / "some logs")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered_df = number_lines(read_lines(spark, log_dir), log_dir)
    assert_rows_equal(
        numbered_df,
        [
            (name, line_no, str(line_no))
            for name in file_names
            for line_no in range(1, 3_001)
        ],
    )


def test_upsert_overwrites_rows_from_reingested_file(spark, namespace, tmp_path):
    initial_dir = write_lines(tmp_path / "first" / "x.log", ["", make_log_line("a", 9)])
    updated_dir = write_lines(
        tmp_path / "second" / "x.log",
        ["", make_log_line("a", 1), make_log_line("a", 1)],
    )
    for input_dir in (initial_dir, updated_dir, updated_dir):
        run_log_table_upsert(spark, input_dir, namespace.name, "logs")
    expected = [
        ("a", f"x.log:{line_no}", datetime(1995, 8, 1, 0, 0, 1), "/p", 1)
        for line_no in (2, 3)
    ]
    assert_rows_equal(
        spark.table(namespace.qualify("logs")).drop("file_bucket"), expected
    )


def test_batched_load_is_idempotent(spark, folder, tmp_path):
    for batch_size, partitions, n_new in ((1, "3", 6), (100, "5", 0)):
        with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            write_stats = run_log_batched_load(
                spark, folder, str(tmp_path / "the store"), batch_size=batch_size
            )
        assert (
            write_stats["n_records"] == n_new
            and write_stats["largest_batch"] <= batch_size
        )
        stored_df = spark.read.parquet(str(tmp_path / "the store"))
        assert_rows_equal(stored_df.select("host", "bytes"), TRAFFIC)
        assert stored_df.select("id").distinct().count() == 6


def test_batched_write_limits_batch_size_and_retries_lost_ack_without_duplicates(
    spark, tmp_path
):
    backing_store = FolderStore(str(tmp_path))

    class LostAckStore:
        @contextmanager
        def connect(self, shard, schema):
            attempted_batches = set()
            with backing_store.connect(shard, schema) as send:

                def send_and_time_out_once(batch_no, records):
                    if not 1 <= records.num_rows <= 100:
                        raise ValueError("The store refuses this batch.")
                    send(batch_no, records)
                    if batch_no not in attempted_batches:
                        attempted_batches.add(batch_no)
                        raise TimeoutError

                yield send_and_time_out_once

    write_stats = write_in_batches(spark.range(2_345), LostAckStore())
    assert (write_stats.n_records, write_stats.largest_batch) == (2_345, 100)
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(i,) for i in range(2_345)])


def test_folder_store_rejects_path_inaccessible_to_pyarrow(spark, tmp_path):
    with mock.patch.object(FolderStore, "locate", side_effect=OSError), pytest.raises(
        ValueError, match="PyArrow"
    ):
        write_to_folder_store(spark.range(250), str(tmp_path), "id")


def test_batched_load_appends_new_records_and_completes_partial_load(spark, tmp_path):
    host_a_lines = [make_log_line("a", size) for size in range(50)]
    host_b_lines = [make_log_line("b", size) for size in range(3)]
    row_counts = []
    for load_no, lines in enumerate(
        [host_a_lines[:20], host_a_lines, host_b_lines, host_a_lines]
    ):
        run_log_batched_load(
            spark,
            write_lines(tmp_path / str(load_no) / "access.log", lines),
            str(tmp_path / "store"),
        )
        row_counts.append(spark.read.parquet(str(tmp_path / "store")).count())
    assert row_counts == [20, 50, 53, 53]


def test_upsert_bounds_partition_count_for_many_input_files(spark, tmp_path):
    write_table(
        tmp_path,
        "log_lines",
        [(f"{file_no}.log", 1, make_log_line("a", 1)) for file_no in range(5_000)],
    )
    logs_df = log_table_upsert(spark, str(tmp_path))
    assert (
        logs_df.count() == 5_000
        and len({path.split("/")[-2] for path in logs_df.inputFiles()})
        == DEFAULT_BUCKETS
    )


def test_host_lookup_prunes_partitions(spark, folder, namespace, tmp_path):
    for input_dir in (
        folder,
        write_lines(
            tmp_path / "later" / "x.log",
            [make_log_line(host, 1) for host in "abcdefgh"],
        ),
    ):
        run_log_load(spark, input_dir, namespace.name, "logs")
    ((bucket,),) = collect_rows(
        spark.table(namespace.qualify("logs"))
        .filter("host = 'a'")
        .select("host_bucket")
        .distinct()
    )
    for path in get_data_file_mtimes(f"{namespace.location}/logs"):
        if path.parent.name != f"host_bucket={bucket}":
            path.write_text("This is no Parquet file, so opening it would fail.")
    run_log_host_lookup(
        spark, namespace.name, "logs", str(tmp_path / "out"), ["a", "a"]
    )
    sizes = [
        line.split(",")[-1]
        for line in read_output_lines(tmp_path / "out")
        if line[0] == "a"
    ]
    assert sorted(sizes) == ["1", "100", "200"]


def test_rebalance_preserves_all_lines_and_distributes_them_evenly(spark, any_dir):
    output_rows = collect_rows(log_file_rebalance(spark, any_dir))
    assert Counter(line for _, line in output_rows) == Counter(
        row[-1] for row in read_table_rows(any_dir, "log_lines")
    )
    line_counts = Counter(file_no for file_no, _ in output_rows)
    assert set(line_counts) <= set(range(80))
    assert [line_counts[file_no] for file_no in range(80)] == pytest.approx(
        [len(output_rows) / 80] * 80, abs=5
    )


def test_rebalance_distributes_duplicate_lines_across_gzip_files(spark, tmp_path):
    write_lines(tmp_path / "in" / "small.gz", [" padded ", ""])
    skewed_dir = write_lines(tmp_path / "in" / "large.gz", ["same"] * 998)
    run_log_file_rebalance(spark, skewed_dir, str(tmp_path / "out"), n_files=4)
    assert Counter(read_output_lines(tmp_path / "out")) == {
        "same": 998,
        " padded ": 1,
        "": 1,
    }
    line_counts_df = (
        read_lines(spark, str(tmp_path / "out"))
        .filter("file_name LIKE '%.gz'")
        .groupBy("file_name")
        .count()
    )
    assert [n_lines for _, n_lines in collect_rows(line_counts_df)] == pytest.approx(
        [250] * 4, abs=2
    )


def test_approx_daily_hosts_is_within_tolerance(spark, any_dir):
    query = "SELECT datetime::DATE, count(*), count(DISTINCT host) FROM result WHERE datetime IS NOT NULL GROUP BY 1"
    exact_counts = {
        row[:2]: row[2] for row in query_sql_rows(any_dir, "parsed_requests", query)
    }
    approx_counts = {
        row[:2]: row[2] for row in collect_rows(approx_daily_hosts(spark, any_dir))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
