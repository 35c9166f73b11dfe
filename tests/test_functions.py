"""Edge-case tests for column expressions and the JSON reader."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, hll_sketch_estimate

from tallymill.functions.numbers import is_finite, rounded_mean, decimal_sum
from tallymill.functions.statistics import (
    distinct_sketch,
    line_fit,
    pearson,
    r_squared,
    rmse,
)
from tallymill.functions.text import digits_to_long, is_full_match
from tallymill.functions.times import (
    from_epoch_seconds,
    parse_compact_date,
    parse_utc,
    utc_day,
    utc_hour,
)
from tallymill.session import session_settings
from tallymill.sources.json_lines import json_string, with_json_record
from tests.support import assert_rows_equal, get_final_plan, collect_rows


def assert_expression_results(spark, value_type, expression, cases):
    values_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {value_type}"
    )
    assert dict(collect_rows(values_df.select("value", expression))) == cases


def test_digits_to_long_accepts_only_ascii_digits_in_int64_range(spark):
    invalid_cases = dict.fromkeys(
        ["", "-1", "+1", " 1", "1\n", "1.0", "٣", str(2**63), None]
    )
    cases = {"007": 7, str(2**63 - 1): 2**63 - 1, **invalid_cases}
    assert_expression_results(spark, "string", digits_to_long(col("value")), cases)


def test_full_match_rejects_leading_and_trailing_characters(spark):
    cases = {"a": True, "ab": False, "a\n": False, " b": False}
    assert_expression_results(
        spark, "string", is_full_match(col("value"), "a|b"), cases
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Vancouver", "Asia/Kathmandu"])
def test_timestamps_use_utc_regardless_of_session_time_zone(spark, zone):
    invalid_timestamps = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "0000-01-01 00:00:00",
        "2024-1-1 0:0:0",
        "",
    ]
    timestamp = parse_utc(col("value"), "yyyy-MM-dd HH:mm:ss")
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_expression_results(
            spark, "string", timestamp, dict.fromkeys(invalid_timestamps)
        )
        assert_expression_results(
            spark,
            "string",
            timestamp,
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
        )
        assert_expression_results(
            spark,
            "string",
            utc_hour(timestamp),
            {"1969-12-31 23:59:59": datetime(1969, 12, 31, 23)},
        )
        assert_expression_results(
            spark,
            "string",
            utc_day(timestamp),
            {"2024-03-10 00:30:00": date(2024, 3, 10)},
        )


def test_invalid_compact_dates_parse_to_null(spark):
    invalid_cases = dict.fromkeys(
        ["20250229", "2025-1-1", "2025011T", "2025011", "00000101", ""]
    )
    assert_expression_results(
        spark,
        "string",
        parse_compact_date(col("value")),
        {"20240229": date(2024, 2, 29), **invalid_cases},
    )


def test_out_of_range_epoch_seconds_convert_to_null(spark):
    cases = {-1: None, 0: datetime(1970, 1, 1), 253402300800: None, 2**62: None}
    assert_expression_results(spark, "bigint", from_epoch_seconds(col("value")), cases)


def test_nan_infinity_and_null_are_not_finite(spark):
    values_df = spark.createDataFrame(
        [(1.5,), (float("nan"),), (float("-inf"),), (None,)], "value float"
    )
    assert_rows_equal(values_df.filter(is_finite("value")), [(1.5,)])


def test_mean_rounds_to_nearest_cent_without_double_rounding(spark):
    cases = [
        (Decimal("0.01"), 2, Decimal("0.01")),
        (Decimal("-0.01"), 2, Decimal("-0.01")),
        (Decimal("0.01"), 3, Decimal("0.00")),
        (Decimal("4999.99"), 1_000_000, Decimal("0.00")),
        (Decimal("99999990000000000.00"), 10**12, Decimal("99999.99")),
        (None, 0, None),
    ]
    totals_df = spark.createDataFrame(
        [case[:2] for case in cases], "total decimal(38,2), n bigint"
    )
    assert_rows_equal(
        totals_df.select("*", rounded_mean(col("total"), col("n"))), cases
    )


def test_decimal_sum_avoids_int64_overflow(spark):
    values_df = spark.createDataFrame([(2**63 - 1,)] * 3, "value bigint")
    assert values_df.agg(decimal_sum("value")).first()[0] == 3 * (2**63 - 1)


def test_statistics_match_known_values_and_are_null_when_undefined(spark):
    groups = {
        "line": [(1, 2.0), (2, 4.5), (3, 6.0), (4, 8.0)],
        "far from zero": [(10**9 + 1, 1.0), (10**9 + 2, 2.0)],
        "one x": [(1, 2.0), (1, 4.0)],
        "one y": [(1, 0.1), (2, 0.1), (3, 0.1)],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    points_df = spark.createDataFrame(rows, "name string, x bigint, y double")
    x, y = points_df["x"], points_df["y"]
    expected = [
        ("line", 4, 0.25, 1.95, 9.75 / (5 * 19.1875) ** 0.5),
        ("far from zero", 2, -1e9, 1.0, 1.0),
        ("one x", 2, None, None, None),
        ("one y", 3, 0.1, 0.0, None),
    ]
    assert_rows_equal(
        points_df.groupBy("name").agg(*line_fit(x, y), pearson(x, y)), expected
    )
    metrics_df = (
        points_df.filter("name LIKE 'one%'")
        .groupBy("name")
        .agg(rmse(x, y), r_squared(x, y))
    )
    assert_rows_equal(
        metrics_df, [("one x", 5**0.5, -4.0), ("one y", (12.83 / 3) ** 0.5, None)]
    )


def test_distinct_sketch_counts_empty_string_and_ignores_null(spark):
    values_df = spark.createDataFrame([("",), ("a",), ("a",), (None,)], "value string")
    assert (
        values_df.agg(hll_sketch_estimate(distinct_sketch(col("value")))).first()[0]
        == 2
    )


def test_json_line_must_be_exactly_one_object(spark):
    # The malformed lines are synthetic test data.
    valid_line = '{"name": "x", "n": 1}'
    malformed = [
        *(
            "",
            "null",
            "5",
            valid_line[:-1],
            f"{valid_line} x",
            valid_line * 2,
            f"{valid_line},{valid_line}",
            f"[{valid_line}]",
            f"{valid_line}]}}",
        ),
        *(
            valid_line.replace('"', "'"),
            '{"n": 1,}',
            '{"n": 01}',
            '{"z": NaN}',
            r'{"z": "\q"}',
            '{"z": "a\tb"}',
        ),
    ]
    expected = [
        (f" {valid_line} ", True, "x", 1),
        (r'{"n": -2, "name": "café", "inner": {"n": 9}}', True, "café", -2),
        ('{"name": "first", "name": "last"}', True, "last", None),
        ('{"n": 1.0, "name": "x"}', True, "x", None),
        ('{"n": {"a": [1]}, "name": "x"}', True, "x", None),
        ('{"name": 5, "n": "1", "N": 1}', True, None, None),
        ("{}", True, None, None),
        *((line, False, None, None) for line in malformed),
    ]
    lines_df = spark.createDataFrame([row[:1] for row in expected], "line string")
    parsed_df = with_json_record(lines_df, "name variant, n bigint")
    name = json_string(col("record.name"))
    assert_rows_equal(
        parsed_df.select("line", col("record").isNotNull(), name, "record.n"), expected
    )


def test_filters_do_not_duplicate_json_parsing(spark):
    parsed_df = with_json_record(
        spark.createDataFrame([("{}",)], "line string"), "a bigint, b bigint"
    )
    filtered_df = parsed_df.filter("record.a > 0 AND record.b > 0").select("record.*")
    assert get_final_plan(filtered_df).count("from_json") == get_final_plan(
        parsed_df
    ).count("from_json")


def test_json_envelope_injection_is_rejected(spark):
    # Synthetic lines that are invalid JSON on their own but would parse inside a known envelope.
    lines = [
        '{"n":1}],"x":[1',
        '],"objects":[{"n":1}',
        '{"n":1},{"n":2}]}',
        '{"n":1}]}',
        '{"n":1},{"n":2}',
        '{"n":3}',
    ]
    parsed_df = with_json_record(
        spark.createDataFrame([(line,) for line in lines], "line string"), "n bigint"
    )
    assert_rows_equal(parsed_df.filter("record IS NOT NULL").select("record.n"), [(3,)])
