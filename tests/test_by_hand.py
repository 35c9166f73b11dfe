"""Tests for queries on small synthetic inputs with hand-computed expected results."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallymill.cli import discover_table_queries
from tests.support import assert_rows_equal, write_table


def make_comment(subreddit, author, score, body=""):
    fields = {
        "id": f"{author}{score}",
        "subreddit": subreddit,
        "author": author,
        "score": score,
        "body": body,
    }
    return "comments", json.dumps(fields)


def make_log_line(host, timestamp, path, size):
    return f'{host} - - [{timestamp} -0500] "GET {path} HTTP/1.0" 200 {size}'


def make_purchase(purchid, custid, amenid, amount, day, arrived):
    return (
        purchid,
        custid,
        None,
        amenid,
        day and date(2024, 8, day),
        amount and Decimal(amount),
        date(2024, 8, arrived),
    )


def make_reading(day, element, value, arrived=1, flag=None):
    return "S", day, element, value, None, flag, None, None, date(2025, 3, arrived)


NEW_YEAR_DATES = [
    date(2023, 12, 30),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 2),
]
LOG_LINES = [
    make_log_line("a", "29/Feb/2024:23:40:00", "/y", 10),
    make_log_line("a", "29/Feb/2024:23:40:00", "/x", 20),
    make_log_line("a", "01/Mar/2024:00:10:00", "/x", 30),
    make_log_line("a", "01/Mar/2024:00:40:01", "/x", 40),
    make_log_line("b", "01/Mar/2024:00:50:00", "/y", 5),
    make_log_line("b", "30/Feb/2024:00:00:00", "/z", 7),
    make_log_line("c", "01/Mar/2024:00:00:00", "/x", "-"),
    " ",
    "noise",
]
PAGE_VIEWS = {
    "pagecounts-20240229-230000": [
        "en A 5 0",
        "en B 9 0",
        "en Main_Page 99 0",
        "de A 1 0",
    ],
    "pagecounts-20240301-000000.gz": ["en A 4 0", "en A 4 0", "en B 2 0", "en C 3 0"],
    "pagecounts-20240301-020000": ["en B 9 0"],
}
ROWS = {
    "documents": [(1, "The cat; the dog."), (2, "A cat, THE end"), (3, None)],
    "comment_lines": [
        make_comment("tea", "ann", 6, "Green, green tea"),
        make_comment("tea", "bob", 6, "black tea?"),
        make_comment("tea", "[deleted]", 0),
        make_comment("cats", "ann", 2, "purr"),
        make_comment("rants", "bob", -1),
    ],
    "pagecount_lines": [
        (name, line) for name, lines in PAGE_VIEWS.items() for line in lines
    ],
    "log_lines": [
        ("one.log", line_no, line) for line_no, line in enumerate(LOG_LINES, 1)
    ],
    # Diamond graph: 1 -> {2, 3} -> 4. Node 4 has no adjacency list entry.
    "link_lines": [
        ("1: 2 3", "C"),
        ("1: 2", None),
        ("2: 4", "A"),
        ("3: 4", "B"),
        ("4 5", "D"),
    ],
    "station_tmax": [
        *(
            ("S", day, 1.0, 2.0, None, tmax)
            for day, tmax in zip(NEW_YEAR_DATES, (1.0, 3.0, 7.0, 15.0))
        ),
        ("S", date(2024, 12, 5), 1.0, 2.0, None, 5.0),
    ],
    "observations": [
        make_reading("20250101", "TMAX", 100),
        make_reading("20250101", "TMAX", 50, arrived=2),
        make_reading("20250102", "TMAX", 150),
        make_reading("20250102", "TMIN", -20),
        make_reading("20250103", "TMAX", 999, flag="X"),
        make_reading("20250201", "PRCP", 5),
        make_reading("20250230", "PRCP", 5),
    ],
    "amenity_lines": [
        ("places", json.dumps({"tags": tags}))
        for tags in ({"a": "x", "b": None}, {"a": "X"}, {"a": "x"}, {})
    ],
    "customers": [(custid, *[None] * 5) for custid in ("c1", "c1", "c2", "c3")],
    "paymentmethods": [("m", "c2", None, None, None)],
    "purchases": [
        make_purchase("a", "c1", "far", "10.00", day=1, arrived=1),
        make_purchase("a", "c1", "bar", "-3.00", day=None, arrived=1),
        make_purchase("abc", "c2", None, None, day=1, arrived=2),
        make_purchase("abc", "c9", None, "1.25", day=2, arrived=2),
    ],
    "colour_votes": [
        (0, 0, 300, label, "low") for label in ("red", "blue", "red", "Red")
    ],
}

CASES = {
    "top_words": ({"k": 3}, [(1, "the", 3), (2, "cat", 2), (3, "a", 1)]),
    "subreddit_top_words": (
        {"k": 2},
        [("tea", 1, "green", 2), ("tea", 2, "tea", 2), ("cats", 1, "purr", 1)],
    ),
    "subreddit_best_comments": (
        {},
        [
            ("tea", "ann6", "ann", 6, 4.0),
            ("tea", "bob6", "bob", 6, 4.0),
            ("cats", "ann2", "ann", 2, 2.0),
            ("rants", "bob-1", "bob", -1, -1.0),
        ],
    ),
    "author_relative_scores": ({}, [("ann", 2, 2, 1.25, 1.5), ("bob", 1, 1, 1.5, 1.5)]),
    # Hour-over-hour gains are computed across midnight, but not when the previous hour is missing.
    "hourly_rising_pages": (
        {},
        [("20240301-00", 1, "A", 8, 5, 3), ("20240301-00", 2, "C", 3, 0, 3)],
    ),
    "daily_top_pages": (
        {"k": 1},
        [
            ("20240229", "en", 1, "B", 9),
            ("20240229", "de", 1, "A", 1),
            ("20240301", "en", 1, "B", 11),
        ],
    ),
    "host_traffic": (
        {},
        [
            (
                "a",
                4,
                100,
                2,
                datetime(2024, 2, 29, 23, 40),
                datetime(2024, 3, 1, 0, 40, 1),
            ),
            ("b", 2, 12, 2, datetime(2024, 3, 1, 0, 50), datetime(2024, 3, 1, 0, 50)),
        ],
    ),
    "log_hourly_top_paths": (
        {},
        [
            (datetime(2024, 2, 29, 23), "/x", 1, 20),
            (datetime(2024, 2, 29, 23), "/y", 1, 10),
            (datetime(2024, 3, 1), "/x", 2, 70),
        ],
    ),
    "log_reject_report": ({}, [("one.log", 9, 6, 1, 1, 1, 1)]),
    # A gap of exactly 30 minutes stays in the same session; one second more starts a new one.
    "log_visits": (
        {},
        [
            (
                "a",
                datetime(2024, 2, 29, 23, 40),
                datetime(2024, 3, 1, 0, 10),
                3,
                60,
                "/x",
            ),
            (
                "a",
                datetime(2024, 3, 1, 0, 40, 1),
                datetime(2024, 3, 1, 0, 40, 1),
                1,
                40,
                "/x",
            ),
            ("b", datetime(2024, 3, 1, 0, 50), datetime(2024, 3, 1, 0, 50), 1, 5, "/y"),
        ],
    ),
    "log_host_lookup": (
        {"hosts": ["b", "b", "B"]},
        [("b", datetime(2024, 3, 1, 0, 50), "/y", 5), ("b", None, "/z", 7)],
    ),
    # The one-day lag crosses the year boundary, and tmax = 2 * yesterday_tmax + 1.
    "tmax_features": (
        {},
        [
            ("S", NEW_YEAR_DATES[1], 1.0, 2.0, None, 3.0, 365, 1.0),
            ("S", NEW_YEAR_DATES[2], 1.0, 2.0, None, 7.0, 1, 3.0),
            ("S", NEW_YEAR_DATES[3], 1.0, 2.0, None, 15.0, 2, 7.0),
        ],
    ),
    "station_persistence_fit": ({}, [("S", 3, 1.0, 2.0, 1.0)]),
    "tmax_anomalies": (
        {},
        [
            ("S", NEW_YEAR_DATES[0], 1.0, 3.0, -2.0),
            ("S", NEW_YEAR_DATES[1], 3.0, 3.0, 0.0),
            ("S", NEW_YEAR_DATES[2], 7.0, 11.0, -4.0),
            ("S", NEW_YEAR_DATES[3], 15.0, 11.0, 4.0),
            ("S", date(2024, 12, 5), 5.0, 3.0, 2.0),
        ],
    ),
    "station_monthly_climate": (
        {},
        [
            ("S", "202501", 2, 10.0, 15.0, -2.0, -2.0, None),
            ("S", "202502", 1, None, None, None, None, 0.5),
        ],
    ),
    "link_degrees": (
        {},
        [(1, 2, 0, True), (2, 1, 1, True), (3, 1, 1, True), (4, 0, 2, False)],
    ),
    "hub_distances": (
        {"n_hubs": 2},
        [(4, 4, 0), (4, 2, 1), (4, 3, 1), (4, 1, 2), (2, 2, 0), (2, 1, 1)],
    ),
    "shortest_path_counts": (
        {"origin": 1},
        [(1, 0, 1), (2, 1, 1), (3, 1, 1), (4, 2, 2)],
    ),
    "hop_distances": ({"origin": 1}, [(1, 0, 0), (2, 1, 1), (3, 1, 1), (4, 2, 2)]),
    "shortest_path_titles": (
        {"source": "C", "destination": "B"},
        [(0, 1, "C"), (1, 3, "B")],
    ),
    # After one iteration the scores are 5/32, 7/32, 7/32 and 13/32; they always sum to 1.
    "page_rank": (
        {"iterations": 2, "damping": 0.5},
        [(1, 45 / 256), (2, 55 / 256), (3, 55 / 256), (4, 101 / 256)],
    ),
    # The (inlinks, views) pairs are (0, 3), (1, 13) and (1, 20).
    "views_inlinks_correlation": ({}, [(3, 9 / (2 / 3 * 146) ** 0.5)]),
    "amenity_tag_inventory": ({}, [("a", 3, 3, 2), ("b", 1, 0, 0)]),
    "customer_purchase_flags": (
        {},
        [("c1", 0, 1, 1), ("c2", 1, 1, 0), ("c3", 0, 0, 0)],
    ),
    "customer_spend_profile": (
        {},
        [
            ("c1", 2, Decimal("7.00"), 3.5, "bar"),
            ("c9", 1, Decimal("1.25"), 1.25, None),
        ],
    ),
    "purchases_delivery_ledger": (
        {},
        [
            (date(2024, 8, 1), 2, 2, 0, 2, Decimal("7.00")),
            (date(2024, 8, 2), 2, 1, 1, 4, Decimal("8.25")),
        ],
    ),
    "colour_label_index": ({}, [("red", 0, 2), ("Red", 1, 1), ("blue", 2, 1)]),
    # The hex constants are the first 32 bits of the MD5 digests of "a" and "abc".
    "partition_sum": (
        {},
        [(4, Decimal("8.25"), 2 * (0x0CC175B9 + 0x90015098) % 2**32)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("by hand")
    for table, rows in ROWS.items():
        write_table(tables_dir, table, rows)
    return str(tables_dir)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(spark, data_dir, name):
    options, expected = CASES[name]
    assert_rows_equal(
        discover_table_queries()[name](spark, data_dir, **options), expected
    )
