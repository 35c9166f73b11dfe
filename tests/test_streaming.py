"""Tests for stopping and restarting streaming queries. Malformed messages and lines are synthetic test data."""

import json
import time
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal
from functools import partial
from unittest import mock

import pytest
from pyspark.ml import PipelineModel

from tallymill.jobs.colours.model import predict_colour_names
from tallymill.jobs.colours.studies import run_colour_classifier
from tallymill.jobs.colours.votes import filter_valid_votes
from tallymill.session import session_settings
from tallymill.sources.streams import (
    BATCH_BYTES_SETTING,
    as_messages,
    stream_table,
    stream_topic,
)
from tallymill.sources.tables import read_table
from tallymill.streaming import colour_scoring, line_fit, log_load, summaries
from tallymill.streaming.running import StopPolicy
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    read_table_rows,
    write_csv_file,
    write_lines,
    write_table,
)

NOON = datetime(2024, 11, 5, 12, tzinfo=timezone.utc)
STREAMS = {
    "stream_line_fit": ("xy_messages", line_fit.fit_running_line),
    "stream_line_fit_deduplicated": (
        "xy_messages",
        partial(line_fit.fit_running_line, deduplicate=True),
    ),
    "stream_line_fit_hourly": ("xy_messages", line_fit.fit_hourly_lines),
    "stream_subreddit_average": ("comment_lines", summaries.keep_forum_means),
    "stream_hourly_top_page": ("pagecount_lines", summaries.keep_hourly_leaders),
    "stream_station_range": ("observations", summaries.keep_station_ranges),
    "stream_spend_by_payment_type": ("purchases", summaries.keep_daily_spend),
    "stream_log_load": ("log_lines", log_load.load_continuously),
}


def test_prints_estimate_after_each_batch(spark, namespace, tmp_path, capsys):
    batches = [[b"1 2", b"2 4.5", b"bad", b"3 6"], [b"4 8"]]
    for shard, payloads in enumerate(batches):
        write_table(
            tmp_path,
            "xy_messages",
            [(shard, n, NOON, payload) for n, payload in enumerate(payloads)],
            shard,
        )
        report = line_fit.run_stream_line_fit(
            spark, str(tmp_path / "xy_messages.parquet"), namespace.name
        )
    assert report == pytest.approx(
        {"n": 4, "alpha": 0.25, "beta": 1.95, "caught_up": True}
    )
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "n=3",
        "n=4",
    ]
    line_fit.run_stream_line_fit_hourly(
        spark, str(tmp_path / "xy_messages.parquet"), namespace.name
    )
    hourly_df = spark.table(namespace.qualify("hourly_line_fits")).drop("day")
    assert_rows_equal(hourly_df, [(datetime(2024, 11, 5, 12), 4, 0.25, 1.95)])


def test_follow_mode_stops_at_time_limit(spark, namespace, tmp_path):
    start_time = time.monotonic()
    report = line_fit.run_stream_line_fit(
        spark, str(tmp_path), namespace.name, follow=True, time_limit=2
    )
    assert time.monotonic() - start_time >= 2
    assert report == {"n": 0, "alpha": None, "beta": None, "caught_up": True}
    assert spark.streams.active == []


def test_resumes_backlog_after_timeout(spark, small_sample_dir, namespace, tmp_path):
    rows = read_table_rows(small_sample_dir, "xy_messages")
    for part in range(8):
        write_table(tmp_path, "xy_messages", rows[part::8], part)
    with session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        messages = stream_table(spark, str(tmp_path), "xy_messages")
    counts = [
        line_fit.fit_running_line(messages, namespace, StopPolicy(time_limit=s))
        .first()
        .n
        for s in (1.3, 1.9, 2.5)
    ]
    assert counts == sorted(counts)
    assert_matches_sql(
        line_fit.fit_running_line(messages, namespace), tmp_path, "stream_line_fit"
    )


def test_timed_out_run_finishes_batch_and_reports_not_caught_up(
    spark, namespace, tmp_path
):
    for part in range(3):
        write_table(tmp_path, "xy_messages", [(part, 0, NOON, b"1 2")], part)
    run = partial(
        line_fit.run_stream_line_fit,
        spark,
        str(tmp_path / "xy_messages.parquet"),
        namespace.name,
    )
    with session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        reports = [run(time_limit=0.001), run()]
    assert [(report["n"], report["caught_up"]) for report in reports] == [
        (1, False),
        (3, True),
    ]


def test_reads_kafka_topic_from_earliest_offset_in_bounded_batches(spark):
    session = mock.Mock()
    session.sparkContext.defaultParallelism = 2
    stream_topic(session, "broker.example:9092", "xy")
    session.readStream.format.assert_called_once_with("kafka")
    assert session.readStream.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "xy",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 10_000_000,
    }


def test_converts_kafka_records_to_messages(spark):
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    records = spark.createDataFrame([("xy", 1, 7, NOON, b"1 2")], schema)
    assert_rows_equal(
        line_fit.parse_points(as_messages(records)),
        [(1, 7, datetime(2024, 11, 5, 12), 1.0, 2.0)],
    )


def test_commands_stream_raw_files(spark, namespace, tmp_path):
    def read_first_row(table):
        return collect_rows(spark.table(namespace.qualify(table)))[0][:-1]

    comments = write_lines(
        tmp_path / "comments" / "a.json.gz",
        [json.dumps({"subreddit": "tea", "score": 3}), "{"],
    )
    summaries.run_stream_subreddit_average(spark, comments, namespace.name)
    assert read_first_row("forum_means") == ("tea", 1, 3.0)

    views = write_lines(
        tmp_path / "views" / "pagecounts-20240101-050000.gz", ["en A 5 1", "en B 5 1"]
    )
    summaries.run_stream_hourly_top_page(spark, views, namespace.name)
    assert read_first_row("hourly_leaders") == ("20240101-05", "B", 5)

    readings = [
        "S,20240101,TMAX,100,,,,,2024-01-02",
        "S,20240101,TMIN,-5,,,,,2024-01-09",
    ]
    summaries.run_stream_station_range(
        spark, write_lines(tmp_path / "weather" / "a.csv", readings), namespace.name
    )
    assert read_first_row("station_ranges") == ("S", "20240101", 10.0, -0.5, 10.5)

    purchases = write_lines(
        tmp_path / "purchases" / "a.csv", ["p,c,m,a,2024-08-02,1.50"]
    )
    methods = write_lines(tmp_path / "methods" / "a.csv", ["m,c,,,debit"])
    summaries.run_stream_spend_by_payment_type(
        spark, purchases, methods, namespace.name
    )
    assert read_first_row("daily_spend") == (
        date(2024, 8, 2),
        "debit",
        1,
        Decimal("1.50"),
        0,
    )

    logs = write_lines(
        tmp_path / "logs" / "a.log",
        ["", 'h - - [01/Aug/1995:00:00:01 -0400] "GET / HTTP/1.0" 200 7'],
    )
    log_load.run_stream_log_load(spark, logs, namespace.name)
    assert read_first_row("streamed_requests") == (
        "a.log",
        2,
        "h",
        datetime(1995, 8, 1, 0, 0, 1),
        "/",
        7,
    )
    assert read_first_row("streamed_requests_rejects") == ("a.log", 1, "", "blank")


def test_streaming_colour_predictions_meet_accuracy_threshold(spark, small_sample_dir):
    predictions = collect_rows(
        colour_scoring.stream_colour_scoring(spark, small_sample_dir)
    )
    votes = collect_rows(
        filter_valid_votes(read_table(spark, small_sample_dir, "colour_votes"))
    )
    assert Counter(row[:4] for row in predictions) == Counter(votes)
    assert sum(
        label == predicted for *_, label, predicted in predictions
    ) >= 0.65 * len(predictions)


def test_restarted_colour_stream_reuses_original_model(
    spark, small_sample_dir, namespace, tmp_path
):
    votes = read_table_rows(small_sample_dir, "colour_votes")
    votes_dir = write_csv_file(tmp_path / "votes" / "a.csv", votes[::2])
    model_dir = str(tmp_path / "model")
    run_colour_classifier(spark, votes_dir, model_folder=model_dir)
    colour_scoring.run_stream_colour_scoring(
        spark, model_dir, votes_dir, namespace.name
    )
    write_csv_file(tmp_path / "votes" / "b.csv", votes[1::2])
    colour_scoring.run_stream_colour_scoring(
        spark, str(tmp_path / "no model"), votes_dir, namespace.name
    )
    expected_df = predict_colour_names(
        PipelineModel.load(model_dir),
        filter_valid_votes(read_table(spark, small_sample_dir, "colour_votes")),
    )
    assert_rows_equal(
        spark.read.parquet(f"{namespace.location}/named_colours"),
        collect_rows(expected_df),
    )
