"""Tests for the command-line interface."""

import json
from datetime import date
from pathlib import Path

import pytest

from tallymill.cli import build_parser, discover_commands, main, discover_table_queries
from tests.support import read_output_lines, write_lines


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for args in [
        *([name] for name in discover_commands()),
        *(["query", name] for name in discover_table_queries()),
        [],
        ["query"],
    ]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*(arg.replace("_", "-") for arg in args), "--help"])
        assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    names = [
        *discover_table_queries(),
        *(name.replace("_", "-") for name in discover_commands()),
    ]
    assert [name for name in names if f"`{name}`" not in readme] == []


def test_arguments_are_converted_to_parameter_types():
    parse = build_parser().parse_args
    forecast_args = parse(
        ["tmax-forecast-place", "model", "49.5", "-123", "330", "2024-11-22", "12"]
    )
    assert (forecast_args.longitude, forecast_args.today) == (
        -123.0,
        date(2024, 11, 22),
    )
    assert parse(["tmax-model-tuning", "in", "model", "--depths", "2", "4"]).depths == [
        2,
        4,
    ]
    stream_args = parse(["stream-line-fit", "topic", "fits", "--follow"])
    assert (stream_args.follow, stream_args.time_limit, stream_args.brokers) == (
        True,
        600,
        None,
    )


def test_command_prints_json_report(spark, tmp_path, capsys):
    graph_dir = write_lines(tmp_path / "graph" / "links.txt", ["1: 2"])
    main(["shortest-path", graph_dir, str(tmp_path / "out"), "1", "2"])
    assert json.loads(capsys.readouterr().out) == {"found": True, "path": [1, 2]}


def test_query_supports_show_explain_and_file_output(
    spark, small_sample_dir, tmp_path, capsys
):
    main(["query", "august-daily-spend", small_sample_dir, "--explain"])
    stdout = capsys.readouterr().out
    assert "Physical Plan" in stdout and "2024-08-05" in stdout
    main(
        [
            "query",
            "top-words",
            small_sample_dir,
            "--k",
            "3",
            "--output",
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    assert [line.split(",")[0] for line in read_output_lines(tmp_path / "out")] == [
        "1",
        "2",
        "3",
    ]
