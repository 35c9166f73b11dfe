"""Tests for the weather jobs on CSV input."""

from datetime import date

import pytest

from tallymill.jobs.weather.deliveries import run_observations_upsert
from tallymill.jobs.weather.history import run_tmax_history_extend
from tallymill.jobs.weather.ranges import (
    run_daily_max_temp_range,
    run_temp_range_views,
    get_max_daily_ranges,
)
from tallymill.jobs.weather.readings import run_weather_etl, weather_etl
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    read_output_lines,
    read_output_json,
    write_csv_file,
)

READINGS = [
    ("US2", "20200101", "TMAX", 200, None),
    ("US2", "20200101", "TMIN", 50, None),
    ("CA1", "20200101", "TMAX", 100, None),
    ("CA1", "20200101", "TMIN", -50, None),
    ("US3", "20200101", "TMAX", 500, "X"),
    ("US3", "20200101", "TMIN", 0, None),
    ("CA1", "20200102", "TMAX", 90, None),
    ("CA1", "20200102", "TMIN", 30, None),
    ("US2", "20200102", "TMAX", 80, None),
    ("CA1", "20200103", "TMAX", None, None),
]


def observation(station, obs_date, obs_type, value, qflag, *arrived):
    return station, obs_date, obs_type, value, None, qflag, None, None, *arrived


@pytest.fixture
def folder(tmp_path):
    return write_csv_file(
        tmp_path / "in" / "readings.csv.gz",
        [observation(*reading) for reading in READINGS],
    )


def test_weather_etl_overwrites_gzip_json_with_selected_country_tmax(
    spark, folder, tmp_path
):
    for country in ("US", "CA"):
        run_weather_etl(spark, folder, str(tmp_path / "out"), country=country)
    assert {path.suffix for path in (tmp_path / "out").glob("part-*")} == {".gz"}
    tmax_by_date = {"20200101": 10.0, "20200102": 9.0, "20200103": None}
    assert read_output_json(tmp_path / "out") == [
        {"station": "CA1", "date": d, "tmax": t} for d, t in tmax_by_date.items()
    ]


@pytest.mark.parametrize(
    ("job", "column"),
    [(run_daily_max_temp_range, "range"), (run_temp_range_views, "max_range")],
)
def test_both_range_jobs_write_the_same_sorted_rows(
    spark, folder, tmp_path, job, column
):
    job(spark, folder, str(tmp_path / "out"))
    expected = [
        f"date,station,{column}",
        "20200101,CA1,15.0",
        "20200101,US2,15.0",
        "20200102,CA1,6.0",
    ]
    assert read_output_lines(tmp_path / "out") == expected


def test_temp_range_job_registers_view_for_each_step(spark, folder, tmp_path):
    run_temp_range_views(spark, folder, str(tmp_path / "out"))
    row_counts = {
        "valid_readings": 9,
        "daily_highs": 5,
        "daily_lows": 4,
        "station_ranges": 3,
        "daily_max_ranges": 3,
    }
    assert {view: spark.table(view).count() for view in row_counts} == row_counts


def test_max_daily_ranges_avoids_join_fanout(spark):
    """Joining a million TMAX to a million TMIN readings for one station and date would produce 10^12 rows."""
    readings_df = spark.range(2_000_000).selectExpr(
        "'S' AS station",
        "'20200101' AS obs_date",
        "IF(id % 2 = 1, 'TMAX', 'TMIN') AS observation",
        "int(id) AS obs_value",
        "string(NULL) AS qflag",
    )
    assert_rows_equal(get_max_daily_ranges(readings_df), [("20200101", "S", 199_999.9)])


def test_weather_etl_pushes_down_filters_and_prunes_columns(spark, small_sample_dir):
    plan = get_final_plan(weather_etl(spark, small_sample_dir))
    assert (
        "EqualTo(observation,TMAX)" in plan and "StringStartsWith(station,CA)" in plan
    )
    assert "mflag" not in plan and "Exchange" not in plan


def test_upsert_keeps_correction_when_old_batch_is_replayed(spark, namespace, tmp_path):
    old_dir = write_csv_file(
        tmp_path / "old" / "a.csv",
        [observation("S", "20200101", "TMAX", 500, None, "2020-01-02")],
    )
    new_dir = write_csv_file(
        tmp_path / "new" / "a.csv",
        [observation("S", "20200101", "TMAX", None, "X", "2020-01-09")],
    )
    for batch_dir in (old_dir, new_dir, old_dir):
        run_observations_upsert(spark, batch_dir, namespace.name)
    observations_df = spark.table(namespace.qualify("observations")).select(
        "obs_value", "qflag", "arrived"
    )
    assert_rows_equal(observations_df, [(None, "X", date(2020, 1, 9))])


def test_tmax_history_extend_writes_only_missing_dates(spark, tmp_path):
    new_dir = write_csv_file(
        tmp_path / "fresh" / "a.csv",
        [observation(*row, "2020-02-01") for row in READINGS],
    )
    existing_rows = [
        ("CA1", "2019-12-31", 1.5, 2.5, 3.5, 0),
        ("CA1", "2020-01-01", 9, 9, None, 0),
    ]
    history_dir = write_csv_file(tmp_path / "history" / "a.csv", existing_rows)
    for _ in range(2):
        run_tmax_history_extend(spark, new_dir, history_dir, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == ["CA1,2020-01-02,1.5,2.5,3.5,9.0"]
