"""Check operators against brute-force results, and their partition balance when one key holds a third of the rows."""

import json
import random
import statistics
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    desc,
    lit,
    parse_json,
    repeat,
    spark_partition_id,
)

from tallymill.operators.copies import (
    COPIES_PER_CHUNK,
    drop_local_duplicates,
    number_duplicates,
    repeat_rows,
)
from tallymill.operators.joins import join_lookup, row_salt, salted_join
from tallymill.operators.medians import exact_median, array_median
from tallymill.operators.ranking import (
    greatest_per_key,
    number_rows,
    rows_at_group_max,
    top_k,
    top_k_per_group,
)
from tallymill.operators.splitting import (
    split_by_arrival_date,
    build_file_range_filters,
    random_split,
    count_by_split,
)
from tallymill.plans.lineage import BROADCAST_LIMIT_SETTING, store
from tallymill.session import session_settings
from tallymill.sinks.files import sort_globally
from tests.support import assert_rows_equal, get_final_plan, collect_rows

N_ROWS = 60_000


@pytest.fixture
def eight_tasks(spark, nothing_broadcast):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def make_skewed_df(spark, hot_key="0"):
    """Return a DataFrame in which a third of the rows are exact duplicates with the hot key."""
    return spark.range(N_ROWS, numPartitions=32).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["0", "-1", "NULL"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, eight_tasks, how, hot_key
):
    skewed_df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(N_ROWS).selectExpr("id - id % 2 AS key", "id AS detail")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
    assert Counter(collect_rows(joined_df)) == Counter(
        collect_rows(skewed_df.join(lookup_df, "key", how))
    )
    assert max_partition_fraction(joined_df) < 0.3


def test_inner_salted_join_handles_right_side_skew(spark, eight_tasks):
    joined_df = salted_join(
        spark.range(N_ROWS).selectExpr("id AS key"), make_skewed_df(spark), ["key"]
    )
    assert joined_df.count() == N_ROWS
    assert max_partition_fraction(joined_df) < 0.3


def test_salted_join_keeps_all_matches_when_both_sides_are_skewed(
    spark, nothing_broadcast
):
    left, right = (
        spark.range(2_500).selectExpr("id % 1 AS key", f"id AS {name}")
        for name in ("a", "b")
    )
    totals_df = salted_join(left, right, ["key"]).selectExpr("count(*)", "sum(a * b)")
    assert_rows_equal(totals_df, [(2_500**2, sum(range(2_500)) ** 2)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_key_with_few_rows_but_high_fanout(
    spark, eight_tasks, how
):
    left, right = (
        spark.range(400_000).selectExpr("IF(id < 2000, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = salted_join(left, right, ["key"], how)
    assert (
        joined_df.count() == 2_000**2 + 398_000
        and max_partition_fraction(joined_df) < 0.3
    )


def test_row_salt_is_independent_of_row_order_within_partition(spark):
    asc_df, desc_df = (
        make_skewed_df(spark).sortWithinPartitions("key", ascending=asc)
        for asc in (True, False)
    )
    assert collect_rows(asc_df.select("key", row_salt(asc_df))) != collect_rows(
        desc_df.select("key", row_salt(desc_df))
    )
    assert_rows_equal(
        asc_df.select("key", row_salt(asc_df)),
        collect_rows(desc_df.select("key", row_salt(desc_df))),
    )


def test_salted_join_preserves_arbitrary_column_names(spark, eight_tasks):
    column_names = [
        "a.b",
        "odd `name`",
        "left_slice",
        "Right_Slice",
        "n_left_slice",
        "hot_key",
    ]
    skewed_df = make_skewed_df(spark).withColumns(
        {name: lit(name) for name in column_names}
    )
    joined_df = salted_join(skewed_df, spark.range(N_ROWS).toDF("key"), ["key"])
    assert (
        joined_df.columns == skewed_df.columns
        and max_partition_fraction(joined_df) < 0.3
    )
    assert Counter(collect_rows(joined_df)) == Counter(collect_rows(skewed_df))


def test_variant_columns_support_size_measurement_and_salting(spark):
    df = spark.range(10).withColumn("meta", parse_json(lit(json.dumps("x" * 1000))))
    assert store(df.withColumn("salt", row_salt(df))).n_bytes > 10_000


def test_salted_join_rejects_join_types_unsafe_for_replication(spark):
    with pytest.raises(ValueError):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize(
    ("text_length", "strategy"), [(1, "BroadcastHashJoin"), (5_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(
    spark, text_length, strategy
):
    lookup_df = spark.range(100).withColumn("text", repeat(lit("x"), text_length))
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "100000"}):
        assert strategy in get_final_plan(
            join_lookup(spark.range(200), lookup_df, ["id"], "left")
        )


def test_greatest_per_key_returns_whole_rows_and_ranks_nulls_lowest(spark):
    rows = [
        ("k", 1, "z"),
        ("k", 2, None),
        ("k", None, "zz"),
        ("j", 1, None),
        ("j", 1, "a"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "key string, version int, value string")
    expected = [("k", 2, None), ("j", 1, "a"), (None, None, None)]
    assert_rows_equal(greatest_per_key(df, ["key"], ["version", "value"]), expected)


def test_rows_at_group_max_keeps_all_ties(spark):
    rows = [
        ("a", 5, "x"),
        ("a", 5, "x"),
        ("a", 5, "y"),
        ("a", 1, "z"),
        ("b", -2, "x"),
        ("c", None, "x"),
    ]
    df = spark.createDataFrame(rows, "key string, value int, name string")
    assert_rows_equal(rows_at_group_max(df, ["key"], "value"), [*rows[:3], rows[4]])


@pytest.mark.parametrize("k", [3, 1_200])
def test_top_k_per_group(spark, k):
    df = spark.range(6_000).selectExpr("int(id < 2) AS key", "id")
    expected = [
        (1, 1, 1),
        (1, 0, 2),
        *((0, 6_000 - rank, rank) for rank in range(1, k + 1)),
    ]
    assert_rows_equal(top_k_per_group(df, ["key"], [desc("id")], k), expected)


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    assert "3, Partial" in get_final_plan(top_k_per_group(df, ["key"], [desc("id")], 3))
    assert "TakeOrderedAndProject" in get_final_plan(
        top_k(df, [desc("key"), F.asc("id")], 3)
    )


def test_row_numbers_are_consecutive_across_partitions(spark, eight_tasks):
    numbered_df = number_rows(spark.range(1_000).repartition(5), [desc("id")])
    assert_rows_equal(
        numbered_df, [(999 - row_number, row_number) for row_number in range(1_000)]
    )


def test_global_sort_distributes_ties_across_partitions(spark, eight_tasks):
    sorted_df = sort_globally(make_skewed_df(spark), "key")
    keys = collect_rows(sorted_df)
    assert keys == sorted(keys)
    assert (
        max(Counter(collect_rows(sorted_df.select(spark_partition_id()))).values())
        < 0.25 * N_ROWS
    )


def test_repeat_rows_replicates_by_count_column(spark):
    counts = {"none": 0, "one": 1, "full run": 4, "two runs": 8, "more": 9}
    df = spark.createDataFrame(list(counts.items()), "name string, n bigint")
    expected = [
        (name, copy_no) for name, n in counts.items() for copy_no in range(1, n + 1)
    ]
    assert_rows_equal(repeat_rows(df, "n", copies_per_run=4), expected)


def test_repeat_rows_distributes_copies_across_partitions(spark, eight_tasks):
    assert (
        max_partition_fraction(
            repeat_rows(spark.sql("SELECT 'x' AS name, 20000000L AS n"), "n")
        )
        < 0.25
    )


def test_drop_local_duplicates_keeps_one_copy_per_partition(spark):
    row_counts = Counter(
        collect_rows(drop_local_duplicates(make_skewed_df(spark, "NULL")))
    )
    assert set(row_counts) == set(collect_rows(make_skewed_df(spark, "NULL")))
    assert row_counts[(None,)] == 32


def test_duplicate_rows_get_distinct_copy_numbers(spark):
    df = spark.createDataFrame(
        [("a",), ("a",), (None,), (None,), ("b",)], "name string"
    )
    assert_rows_equal(
        number_duplicates(df), [("a", 1), ("a", 2), (None, 1), (None, 2), ("b", 1)]
    )


@pytest.mark.parametrize("band_width", [1, 100])
def test_exact_medians_match_statistics_median(spark, band_width):
    rng = random.Random(3)
    groups = {
        key: [Decimal(rng.randrange(-12, 12) * 37) / 100 for _ in range(key)]
        for key in range(1, 40)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame(rows, "key int, value decimal(7,2)")
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_median(
            df.groupBy("key", "value").count(), ["key"], "value", "count", band_width
        ),
        expected,
    )
    assert_rows_equal(
        df.groupBy("key").agg(array_median(collect_list("value"))), expected
    )


def test_random_split_respects_weights_even_for_duplicate_rows(spark):
    split_df = random_split(make_skewed_df(spark), {"a": 1, "never": 0, "b": 2, "c": 1})
    assert Counter(collect_rows(split_df.select("key"))) == Counter(
        collect_rows(make_skewed_df(spark))
    )
    for df in (split_df, split_df.filter("key = 0")):
        sizes = dict(collect_rows(df.groupBy("split").count()))
        n = sum(sizes.values())
        assert sizes == pytest.approx(
            {"a": n / 4, "b": n / 2, "c": n / 4}, abs=2.5 * n**0.5
        )


def test_random_split_depends_on_seed_but_not_partitioning(spark):
    baseline = Counter(collect_rows(random_split(make_skewed_df(spark), seed=1)))
    assert baseline == Counter(
        collect_rows(random_split(make_skewed_df(spark).repartition(3), seed=1))
    )
    assert baseline != Counter(
        collect_rows(random_split(make_skewed_df(spark), seed=2))
    )


def test_arrival_date_batches_cover_every_row_once_in_order(spark):
    days = [(None,), *((date(2024, 1, day),) for day in range(1, 7))]
    batches = split_by_arrival_date(spark.createDataFrame(days, "arrived date"), 3)
    assert [collect_rows(batch_df) for batch_df in batches] == [
        days[:3],
        days[3:5],
        days[5:],
    ]


@pytest.mark.parametrize("n_files", [1, 30])
def test_file_ranges_cover_every_row_once_in_file_name_order(spark, n_files):
    lines_df = spark.range(90).selectExpr(f"string(id % {n_files}) AS file_name")
    batches = [
        sorted(collect_rows(lines_df.filter(in_range)))
        for in_range in build_file_range_filters(lines_df, 3)
    ]
    assert sum(batches, []) == sorted(collect_rows(lines_df))
    assert [len(batch) for batch in batches] == (
        [90, 0, 0] if n_files == 1 else [30, 30, 30]
    )


def test_count_by_split_matches_random_split_counts(spark):
    df = spark.range(3 * COPIES_PER_CHUNK).selectExpr(
        "IF(id < 3000, id % 700 + 1, 0) AS key"
    )
    weights = {"a": 1, "b": 0, "c": 2}
    counts_df = count_by_split(df, weights, seed=5)
    expected_df = random_split(df, weights, seed=5).groupBy("key", "split").count()
    assert_rows_equal(
        counts_df.groupBy("key", "split").sum("n"), collect_rows(expected_df)
    )
    assert max(n for *_, n in collect_rows(counts_df)) <= COPIES_PER_CHUNK
