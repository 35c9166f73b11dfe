"""Tests for WARC records, the WARC data source and page archives. All records and corruption are synthetic."""

import gzip
import hashlib
import io
import time

import pyarrow as pa
import pytest
from pyspark.sql import datasource as source
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from tallymill.llm.page_archives import (
    archive_pages,
    read_archived_pages,
    page_archive_audit,
)
from tallymill.llm.warc_records import (
    CorruptArchiveError,
    RecordReader,
    encode_record,
    encode_gzip_member,
    split_http,
)
from tallymill.llm.warc_source import WarcReader, read_warc, write_warc
from tests.llm.support import frame, generate_text, with_clashing_columns
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)

BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\n",
    generate_text(1, 30_000).encode(),
    b"x",
    generate_text(2, 500).encode(),
]
RECORDS = [
    encode_record(
        {"WARC-Type": ("resource", "metadata")[i % 2], "Rank": i} if i else {}, block
    )
    for i, block in enumerate(BLOCKS)
]
WARC_ENCODINGS = {
    "plain": b"".join(RECORDS),
    "members with lengths": b"".join(
        encode_gzip_member(record, 6) for record in RECORDS
    ),
    "ordinary members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


@pytest.mark.parametrize("packing", WARC_ENCODINGS)
def test_reads_any_subset_of_blocks(packing):
    for mask in range(2 ** len(BLOCKS)):
        reader = RecordReader(io.BytesIO(WARC_ENCODINGS[packing]))
        actual = [
            reader.block() if mask >> i & 1 else int(headers["content-length"])
            for i, headers in enumerate(reader)
        ]
        assert actual == [
            block if mask >> i & 1 else len(block) for i, block in enumerate(BLOCKS)
        ]


@pytest.mark.parametrize("packing", WARC_ENCODINGS)
def test_truncated_file_raises(packing):
    with pytest.raises(CorruptArchiveError):
        list(RecordReader(io.BytesIO(WARC_ENCODINGS[packing][:-100])))


def test_members_with_lengths_are_valid_gzip():
    assert (
        gzip.decompress(WARC_ENCODINGS["members with lengths"])
        == WARC_ENCODINGS["plain"]
    )


def test_parses_folded_headers_and_prevents_header_injection():
    folded = (
        b"WARC/1.0\r\nwarc-TYPE:  one\r\n\ttwo\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    injected = encode_record({"WARC-Target-URI": "a\r\nWARC-Type: response"}, b"")
    assert list(RecordReader(io.BytesIO(folded + injected))) == [
        {"warc-type": "one two", "content-length": "0"},
        {"warc-target-uri": "a%0D%0AWARC-Type: response", "content-length": "0"},
    ]


def test_header_names_are_escaped_to_prevent_injection():
    record = encode_record(
        {"WARC-Type": "resource", " folded": 1, "WARC-Type: x": 2, "a\r\n\r\nb": 3},
        b"block",
    )
    reader = RecordReader(io.BytesIO(record))
    escaped_headers = {"%20folded": "1", "warc-type%3a%20x": "2", "a%0d%0a%0d%0ab": "3"}
    expected = {"warc-type": "resource", **escaped_headers, "content-length": "5"}
    assert [(headers, reader.block()) for headers in reader] == [(expected, b"block")]


def test_chunked_payloads_are_reassembled():
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked"
    assert split_http(head + b"\r\n\r\n3\r\nab\n\r\n1;note\r\nc\r\n0\r\n\r\n") == (
        head,
        b"ab\nc",
    )
    assert split_http(head + b"\r\n\r\nalready joined\n") == (head, b"already joined\n")


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    corrupted = bytearray(WARC_ENCODINGS["members with lengths"])
    corrupted[50_000:50_100] = bytes(100)
    (tmp_path / "a.warc.gz").write_bytes(corrupted)
    input_dir = str(tmp_path)
    schema = "record_type string, rank bigint, payload binary"
    metadata_df = read_warc(spark, input_dir, schema, "record_type = 'metadata'")
    assert collect_rows(metadata_df) == [
        ("metadata", 1, BLOCKS[1]),
        ("metadata", 3, BLOCKS[3]),
    ]
    assert "Filter " not in get_physical_plan(metadata_df)
    assert read_warc(spark, input_dir, "rank bigint").count() == 5
    assert read_warc(spark, input_dir, schema, skip_damaged=True).count() == 2
    with pytest.raises(Exception, match="a.warc.gz"):
        read_warc(spark, input_dir, schema).collect()


def test_filter_pushdown_matches_where_and_does_not_mutate_dataframe(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(WARC_ENCODINGS["plain"])
    input_dir = str(tmp_path)
    schema = "record_type string, rank bigint, payload binary"
    records = read_warc(spark, input_dir, schema)
    expected = {
        "NOT record_type LIKE 'meta%'": [2, 4],
        "rank IN (1, 2) AND length(payload) < 99": [1],
        "true": [None, 1, 2, 3, 4],
        "NOT rank <=> 2": [None, 1, 3, 4],
        "rank > 3 OR rank IS NULL": [None, 4],
    }
    for condition, ranks in expected.items():
        assert [
            row.rank for row in read_warc(spark, input_dir, schema, condition).collect()
        ] == ranks
        assert [row.rank for row in records.filter(condition).collect()] == ranks
    assert (
        records.filter("rank = 1")
        .union(records.filter("rank >= 3"))
        .union(records)
        .count()
        == 8
    )


def test_files_are_packed_into_partitions_by_size(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    for name, size in {
        "a": 400,
        "deep/b": 200,
        "c": 100,
        "d": 100,
        "_hidden": 900,
        ".e.crc": 900,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(
        str(tmp_path),
        StructType.fromDDL("record_type string, payload binary"),
        min_tasks=2,
    )
    assert [
        [path[-1] for path in partition.value] for partition in reader.partitions()
    ] == [["a"], ["b", "c", "d"]]
    payload_filter = source.IsNull(("payload",))
    assert reader.pushFilters(
        [source.EqualTo(("record_type",), "response"), payload_filter]
    ) == [payload_filter]


def test_records_round_trip_through_multiple_files(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(WARC_ENCODINGS["one member"])
    records = read_warc(spark, str(tmp_path / "a.warc.gz"))
    write_warc(records, str(tmp_path / "the copy"), gzip_level=0, file_bytes=1000)
    columns = ["record_type", "headers.rank", "content_length", "payload"]
    assert_rows_equal(
        read_warc(spark, str(tmp_path / "the copy")).select(columns),
        collect_rows(records.select(columns)),
    )
    assert [path.suffix for path in (tmp_path / "the copy").iterdir()] == [
        ".warc",
        ".warc",
    ]


def test_failed_write_leaves_output_directory_unchanged(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(WARC_ENCODINGS["plain"])

    @arrow_udf("string")
    def fail_after_other_tasks_write(ids: pa.Array) -> pa.Array:
        if ids[0].as_py() == 3:
            while len(list(tmp_path.rglob("*.warc.gz"))) < 3:
                time.sleep(0.1)
            raise OSError("made-up failure")
        return ids.cast(pa.string())

    with pytest.raises(Exception, match="made-up failure"):
        write_warc(
            spark.range(4, numPartitions=4).select(
                fail_after_other_tasks_write("id").alias("record_id")
            ),
            str(tmp_path),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["a.warc"]


def test_page_archive_audit_matches_sql_on_sample(spark, sample_dir):
    assert_matches_sql(
        page_archive_audit(spark, sample_dir), sample_dir, "page_archive_audit"
    )


def test_large_payloads_are_deduplicated(spark, tmp_path, nothing_broadcast):
    large = "é" * 500
    small = "x" * 999
    huge = generate_text(3, 500_000)
    pages = [
        (1, large, 9),
        (9, large, None),
        (9, large, None),
        (None, large, 9),
        (2, small, None),
        (3, small, None),
    ]
    pages += [
        (4, None, None),
        (5, "", None),
        (6, huge, 7),
        (7, huge, None),
        (8, "\r\n\r\n0\r\n", None),
    ]
    rows = [
        (page_id, [None, "http://a.example/\r\n\r\n é"][i % 2], html)
        for i, (page_id, html, _) in enumerate(pages)
    ]
    archive_pages(
        with_clashing_columns(
            frame(spark, rows, "page_id bigint, url string, html string")
        ),
        str(tmp_path),
    )
    expected = [
        (
            page_id,
            len(raw := (html or "").encode()),
            hashlib.sha1(raw).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, html, refers_to in pages
    ]
    assert_rows_equal(read_archived_pages(spark, str(tmp_path)), expected)
    assert (
        b"".join(
            gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
        ).count(huge.encode())
        == 1
    )


def test_archiving_empty_input_writes_no_records(spark, tmp_path):
    archive_pages(
        frame(spark, [], "page_id bigint, url string, html string"),
        str(tmp_path / "new"),
    )
    assert read_archived_pages(spark, str(tmp_path / "new")).count() == 0
