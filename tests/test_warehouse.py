"""File-based tests for the warehouse jobs. Customers, card numbers and malformed lines are synthetic."""

import json
from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallymill.jobs.warehouse import checks
from tallymill.jobs.warehouse.amenities import (
    run_amenities_external_table,
    run_amenities_load,
)
from tallymill.jobs.warehouse.checks import (
    compute_control_totals,
    run_warehouse_checks,
    warehouse_duplicate_keys,
)
from tallymill.jobs.warehouse.customers import build_spend_profiles
from tallymill.jobs.warehouse.loading import (
    run_csv_bulk_load,
    run_warehouse_load,
    run_warehouse_teardown,
)
from tallymill.jobs.warehouse.metro import metro_customer_view
from tallymill.jobs.warehouse.purchases import (
    august_daily_spend_partitioned,
    run_daily_spend,
    run_purchases_daily_merge,
    run_purchases_enriched,
    run_purchases_partitioned_table,
)
from tallymill.jobs.warehouse.spending import (
    approx_spend_quantiles,
    mean_by_payment_type,
    run_spending_reports,
)
from tallymill.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_final_plan,
    read_output_lines,
    collect_rows,
    run_sql,
    read_table_rows,
    write_csv_file,
    write_lines,
    write_table,
)

PURCHASES = [
    ("p1", "c1", "m1", "a1", "2021-08-01", "10.00"),
    ("p2", "c1", "m1", "a2", "2021-08-05", "40.00"),
    ("p3", "c2", "m2", "a1", "2021-08-06", "20.00"),
    ("p4", "c3", "m3", "a1", "2021-07-01", "70.00"),
]
CUSTOMERS = [
    ("c1", 'Ann "A", Jr', None, None, "BC", "V5A1S6"),
    ("c2", "Bo", None, None, "BC", None),
    ("c3", "Cy", None, None, "ON", "K1A0B1"),
    ("c3", "Cy", None, None, "ON ", "K1A0B1"),
]
METHODS = [
    (f"m{n}", f"c{n}", "XXXX-0000", "01/30", mtype)
    for n, mtype in ((1, "credit"), (2, "debit"), (3, "credit"))
]
AMENITIES = [
    json.dumps(
        {
            "amenid": "a1",
            "amenity": "restaurant",
            "tags": {"cuisine": "Japanese;Sushi", "a:b": "c"},
        }
    ),
    '{"amenid": "a2", "amenity": "restaurant", "tags": {"brand": "first", "brand": "last"}}',
    '{"amenid": "a3"}',
    '{"amenid": "a4", "amenity": "cut off',
    "",
]


@pytest.fixture
def source(tmp_path):
    tables = {
        "purchases": PURCHASES,
        "customers": CUSTOMERS,
        "paymentmethods": [*METHODS, ("m9", "c9", "", "", "")],
    }
    for name, rows in tables.items():
        write_csv_file(tmp_path / "source" / name / "rows.csv", rows)
    write_lines(tmp_path / "source" / "amenities" / "places.json.gz", AMENITIES)
    return str(tmp_path / "source")


def test_warehouse_load_reports_and_teardown(spark, source, namespace, tmp_path):
    prefixes = write_csv_file(
        tmp_path / "prefixes" / "list.csv", [("Hill", "V5A"), ("Dale", "V5A")]
    )
    for _ in range(2):
        report = run_warehouse_load(
            spark,
            source,
            namespace.location,
            namespace=namespace.name,
            prefix_file=prefixes,
        )
    expected_counts = [
        ("amenities", 5, 2, 3),
        ("customers", 4, 3, 1),
        ("paymentmethods", 4, 4, 0),
        ("purchases", 4, 4, 0),
    ]
    assert [
        tuple(table_counts.values()) for table_counts in report["tables"]
    ] == expected_counts
    assert_rows_equal(spark.table(namespace.qualify("customers")), CUSTOMERS[:3])
    expected_rejects = [(*CUSTOMERS[3], None, "too_long_province")]
    assert_rows_equal(
        spark.table(namespace.qualify("customers_rejects")), expected_rejects
    )
    assert_rows_equal(
        spark.table(namespace.qualify("metro_customers")),
        [("c1", 1), ("c2", 0), ("c3", 0)],
    )

    run_spending_reports(
        spark, namespace.location, str(tmp_path / "out"), namespace=namespace.name
    )
    reports = {
        report_dir.name: read_output_lines(report_dir)[1:]
        for report_dir in (tmp_path / "out").iterdir()
    }
    assert reports["by_payment_type"] == ["credit,70.00"]
    assert sorted(reports["by_home_region"]) == [
        "0,0,1,70.00,70.0",
        "0,1,1,20.00,20.0",
        "1,0,2,25.00,25.0",
    ]
    assert reports["at_cuisine"] == ["0,45.00", "1,10.00"]
    assert reports["by_day"] == ["2021-08-01,10.00", "2021-08-05,40.00"]
    assert sorted(reports["by_cuisine"]) == ["japanese,1,3,100.00", "sushi,1,3,100.00"]

    for _ in range(2):
        run_warehouse_teardown(spark, namespace.location, namespace=namespace.name)
    assert [
        table
        for table in spark.catalog.listTables(namespace.name)
        if not table.isTemporary
    ] == []


def test_data_quality_checks_write_reports(spark, source, tmp_path):
    run_warehouse_checks(spark, source, str(tmp_path / "out"))
    assert "customers,c3,2,2" in read_output_lines(tmp_path / "out" / "duplicate_keys")
    assert "paymentmethods,custid,c9,1" in read_output_lines(
        tmp_path / "out" / "orphans"
    )
    assert "customers,province,4,0,1" in read_output_lines(
        tmp_path / "out" / "column_checks"
    )


@pytest.fixture
def repeats_dir(tmp_path):
    day, next_day = date(2021, 8, 1), date(2021, 8, 2)
    purchases = [(f"p{n}", "c1", "m1", "a1", day, Decimal(1), day) for n in range(500)]
    purchases += [
        ("again", None, "m1", "a1", day, None, arrival_date)
        for arrival_date in (day, day, next_day)
    ]
    purchases += [
        ("moved", "x", None, "a1", day, None, day),
        ("moved", None, "x", "a1", day, None, day),
    ]
    purchases += [
        ("busy", "c1", "m1", "a1", day, Decimal(n % 7), day) for n in range(200)
    ]
    purchases += [
        (key, None, None, None, None, None, day)
        for key in (None, None, "", "", "P1", "p1 ")
    ]
    write_table(tmp_path, "purchases", purchases[::2])
    write_table(tmp_path, "purchases", purchases[1::2], part=1)
    write_table(
        tmp_path,
        "customers",
        [(key, None, None, None, None, None) for key in ("c1", "c2")],
    )
    write_table(tmp_path, "paymentmethods", [])
    lines = [
        '{"amenid": "a1"}',
        '{"amenid": "a1"}',
        '{"amenid":"a1"}',
        '{"amenid": "a1"',
        "{}",
        "{}",
    ]
    write_table(tmp_path, "amenity_lines", [("places.json", line) for line in lines])
    return str(tmp_path)


def test_duplicate_key_check_handles_nulls_and_clean_or_empty_tables(
    spark, repeats_dir
):
    purchase_duplicates = [
        ("again", 3, 1),
        ("moved", 2, 2),
        ("busy", 200, 7),
        ("", 2, 1),
    ]
    expected = [
        ("amenities", "a1", 3, 2),
        *(("purchases", *row) for row in purchase_duplicates),
    ]
    assert_rows_equal(warehouse_duplicate_keys(spark, repeats_dir), expected)


def test_duplicate_key_check_filters_out_unique_keys_before_shuffle_without_broadcast(
    spark, repeats_dir, monkeypatch
):
    plans = []
    original_store = checks.store
    original_conf = spark.conf.getAll
    monkeypatch.setattr(
        checks,
        "store",
        lambda df: plans.append(get_final_plan(df)) or original_store(df),
    )
    plans.append(get_final_plan(warehouse_duplicate_keys(spark, repeats_dir)))
    (full_row_plan,) = (plan for plan in plans if "amount" in plan)
    assert full_row_plan.index("partial_count(distinct") < full_row_plan.index(
        "might_contain"
    )
    assert not any("Broadcast" in plan for plan in plans)
    assert spark.conf.getAll == original_conf


def test_duplicate_key_check_skips_join_for_fully_duplicated_table(spark, repeats_dir):
    write_table(
        repeats_dir, "purchases", read_table_rows(repeats_dir, "purchases"), part=2
    )
    duplicates_df = warehouse_duplicate_keys(spark, repeats_dir)
    assert_matches_sql(duplicates_df, repeats_dir, "warehouse_duplicate_keys")
    plan = get_final_plan(duplicates_df)
    assert "amount" in plan and "Join" not in plan


@pytest.mark.parametrize("n_partitions", [1, 8, 80])
def test_control_totals_are_independent_of_partitioning(
    spark, small_sample_dir, n_partitions
):
    purchases_df = read_table(spark, small_sample_dir, "purchases").repartition(
        n_partitions
    )
    assert_matches_sql(
        compute_control_totals(purchases_df), small_sample_dir, "partition_sum"
    )


def test_amenities_load_preserves_arbitrary_tag_keys(spark, source, namespace):
    report = run_amenities_load(spark, f"{source}/amenities", namespace.name)
    assert report == {"loaded": 2, "skipped_lines": 2, "rejected_records": 1}
    tags_df = spark.table(namespace.qualify("amenities")).selectExpr(
        "tags['a:b']", "tags['brand']", "size(tags)"
    )
    assert_rows_equal(tags_df, [("c", None, 2), (None, "last", 1)])


def test_external_amenities_files_are_read_in_place_and_survive_schema_drop(
    spark, source, namespace
):
    run_amenities_external_table(
        spark, f"{source}/amenities", namespace.name, tags=["cuisine", "a:b"]
    )
    amenities_df = spark.table(namespace.qualify("amenities"))
    assert amenities_df.count() == 3
    assert_rows_equal(
        amenities_df.select("tags.*"),
        [("Japanese;Sushi", "c"), (None, None), (None, None)],
    )
    namespace.drop()
    assert [path.name for path in Path(source, "amenities").iterdir()] == [
        "places.json.gz"
    ]


def test_daily_partitions_load_incrementally_and_report_prunes_partitions(
    spark, source, namespace, tmp_path
):
    later_dir = write_csv_file(
        tmp_path / "later" / "rows.csv",
        [("p5", " c,1", None, "a1", "2022-08-02", "0.01")],
    )
    for batch_dir in (f"{source}/purchases", later_dir, later_dir):
        run_purchases_partitioned_table(spark, batch_dir, namespace.name)
    table_dir = Path(namespace.location.removeprefix("file:"), "daily_purchases")
    assert read_output_lines(table_dir / "pdate=2022-08-02") == ['p5," c,1",,a1,0.01']
    (table_dir / "pdate=2021-08-06" / "trap.csv.gz").write_text(
        "This is no gzip file, so opening it would fail."
    )
    namespace.drop()
    run_daily_spend(
        spark, namespace.name, str(tmp_path / "out"), location=namespace.location
    )
    assert read_output_lines(tmp_path / "out")[1:] == [
        "2021-08-01,10.00",
        "2021-08-05,40.00",
        "2022-08-02,0.01",
    ]


def test_merge_moves_corrected_purchase_to_new_date_partition(
    spark, namespace, tmp_path
):
    original_dir = write_csv_file(
        tmp_path / "first" / "a.csv", [(*PURCHASES[0], "2021-08-02")]
    )
    update_dir = write_csv_file(
        tmp_path / "second" / "a.csv",
        [("p1", "c1", "m1", "a1", "2021-08-03", 1, "2021-09-01")],
    )
    for batch_dir in (original_dir, update_dir, original_dir):
        run_purchases_daily_merge(spark, batch_dir, namespace.name)
    merged_df = spark.read.parquet(f"{namespace.location}/current_purchases")
    assert_rows_equal(
        merged_df.select("purchid", "pdate", "amount"),
        [("p1", date(2021, 8, 3), Decimal("1.00"))],
    )


def test_enriched_table_has_one_row_per_purchase(spark, source, namespace):
    for _ in range(2):
        run_purchases_enriched(spark, source, namespace.name)
    enriched_df = spark.table(namespace.qualify("enriched_purchases")).select(
        "province", "mtype"
    )
    assert_rows_equal(
        enriched_df,
        [("BC", "credit"), ("BC", "credit"), ("BC", "debit"), ("ON", "credit")],
    )


def test_duplicate_prefix_does_not_duplicate_customers(spark, small_sample_dir):
    metro_customer_view(
        spark, small_sample_dir, prefixes=["V5D", "V5F", "V6D", "V6Q", "V7U", "V5D"]
    )
    assert_matches_sql(
        spark.table("metro_customers"), small_sample_dir, "metro_customer_view"
    )


def test_duplicate_join_keys_are_weighted_to_avoid_fanout(spark):
    """Each table repeats one join key 100,000 times, so a naive join would produce 10^15 rows."""
    df = spark.range(100_000).selectExpr(
        "'c' AS custid",
        "'m' AS pmid",
        "'ON' AS province",
        "'debit' AS mtype",
        "CAST(id % 2 AS DECIMAL(7,2)) AS amount",
    )
    assert_rows_equal(
        mean_by_payment_type(df, df, df, "ON"), [("debit", Decimal("0.50"))]
    )


@pytest.mark.parametrize("most_gathered", [0, 10])
def test_count_based_profiles_for_frequent_buyers_match_reference_sql(
    spark, small_sample_dir, most_gathered
):
    profiles_df = build_spend_profiles(
        read_table(spark, small_sample_dir, "purchases"), most_gathered
    )
    assert_matches_sql(profiles_df, small_sample_dir, "customer_spend_profile")


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, any_dir):
    valid_rows_sql = "purchases WHERE pdate IS NOT NULL AND amount IS NOT NULL"
    amounts_by_day = dict(
        run_sql(
            any_dir,
            f"SELECT pdate, list(amount ORDER BY amount) FROM {valid_rows_sql} GROUP BY 1",
        )[1]
    )
    estimates = collect_rows(approx_spend_quantiles(spark, any_dir))
    assert {day: n for day, n, *_ in estimates} == {
        day: len(amounts) for day, amounts in amounts_by_day.items()
    }
    for day, n, *quantiles in estimates:
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(amounts_by_day[day], amount) + 1,
                bisect_right(amounts_by_day[day], amount) + 1,
            )
            assert any(abs(rank - probability * n) <= 0.002 * n + 1 for rank in ranks)


def test_late_arriving_and_null_date_purchases_are_appended(spark, namespace, tmp_path):
    def make_purchases(prefix, days):
        return [
            (f"{prefix}{index}", 'two\nlines,\t"quoted"', "m", "a", day, Decimal(1))
            for index, day in enumerate(days)
        ]

    initial_rows = make_purchases("p", [date(2024, 8, 1)] * 100 + [None] * 5)
    new_rows = make_purchases("q", [date(2024, 8, 2), date(2024, 8, 1), None])
    batch_dirs = [
        write_csv_file(tmp_path / name / "rows.csv", rows)
        for name, rows in (("first", initial_rows), ("later", new_rows))
    ]
    reports = [
        run_purchases_partitioned_table(spark, batch_dir, namespace.name)
        for batch_dir in batch_dirs * 2
    ]
    assert [report["new_files"] for report in reports] == [1, 1, 0, 0]
    loaded_df = spark.table(namespace.qualify("daily_purchases"))
    assert_rows_equal(
        loaded_df.select("purchid", "custid", "pmid", "amenid", "pdate", "amount"),
        initial_rows + new_rows,
    )


def test_partitioned_daily_spend_handles_embedded_line_breaks(spark, tmp_path):
    day, custids = date(2024, 8, 1), ["a\rb", "c\nd", 'e"\r\n', "\\", "#"]
    write_table(
        tmp_path,
        "purchases",
        [(c, c, "m", "a", day, Decimal(n), day) for n, c in enumerate(custids, 1)],
    )
    assert_rows_equal(
        august_daily_spend_partitioned(spark, str(tmp_path)), [(day, Decimal("3.00"))]
    )


def test_invalid_records_are_quarantined_with_raw_text(spark, source, namespace):
    rejects = {
        "junk": "field_count",
        'q1,"c\n1",m,a,2021-08-01,1.00,extra': "field_count",
        "q2,c,m,a,2021-08-01,123456.00": "bad_amount",
        'q3,c,m,a,2021-08-01,"1,5"': "bad_amount",
        "q4,c,m,a,2021-08-01,1.005": "bad_amount",
    }
    write_lines(
        Path(source, "purchases", "more.csv"),
        [*rejects, "q5,c,m,a,no date,1.500", 'q6,"",,,,'],
    )
    write_csv_file(
        Path(source, "customers", "more.csv"),
        [("c4", "Di", "Flat 1,\n2 High St", None, None, None)],
    )
    run_warehouse_load(spark, source, namespace.location, namespace=namespace.name)
    assert_rows_equal(
        spark.table(namespace.qualify("purchases_rejects")).select("line", "reason"),
        rejects.items(),
    )
    loaded_df = (
        spark.table(namespace.qualify("purchases"))
        .filter("purchid > 'q'")
        .select("custid", "pdate", "amount")
    )
    assert_rows_equal(loaded_df, [("c", None, Decimal("1.50")), (None, None, None)])
    assert_rows_equal(
        spark.table(namespace.qualify("customers")).select("street").dropna(),
        [("Flat 1,\n2 High St",)],
    )
    assert run_csv_bulk_load(
        spark, f"{source}/purchases", "purchases", namespace.name
    ) == {"loaded": 6, "rejected": 5}
