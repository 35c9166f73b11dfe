"""Generate small test tables of edge cases. All data, including the corrupted text, is synthetic.

Values are sampled from short lists, so duplicate keys, ties and nulls are common. A third
of each table consists of duplicates of a single row.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from tests.support import write_table

NAN, INFINITY = float("nan"), float("inf")
MISSING = object()


def write_edge_case_tables(data_dir, seed, n_rows=400):
    """Write each table as three part files and return the data directory."""
    rng = random.Random(seed)
    for table_name, make_row in _ROW_FACTORIES.items():
        rows = [
            make_row(rng, number)
            for number in range(n_rows // 10 if table_name in _SMALL_TABLES else n_rows)
        ]
        rows += [rng.choice(rows)] * (len(rows) // 2)
        rng.shuffle(rows)
        for part in range(3):
            write_table(data_dir, table_name, rows[part::3], part)
    return str(data_dir)


def _maybe_edge_case(rng, typical_value, *edge_cases):
    return typical_value if rng.random() < 0.85 else rng.choice(edge_cases)


def _make_json_line(rng, fields):
    present_fields = [
        (key, value) for key, value in fields.items() if value is not MISSING
    ]
    rng.shuffle(present_fields)
    line = json.dumps(dict(present_fields), ensure_ascii=rng.random() < 0.5)
    malformed_lines = (
        line[:-1],
        line[: len(line) // 2],
        f"{line} x",
        line * 2,
        f"{line},{line}",
        f"[{line}]",
    )
    return _maybe_edge_case(
        rng,
        line,
        *malformed_lines,
        f"  {line} ",
        line.replace('"', "'"),
        "",
        "null",
        "7",
        "{}",
    )


def _text(rng):
    words = [
        "The",
        "the",
        "ÉCOLE",
        "école",
        "it's",
        "a_b",
        "x y",
        "語",
        "42",
        "--",
        "\t",
        "\n",
        "😀",
        "ｚ",
    ]
    return " ".join(rng.choices(words, k=rng.randrange(8)))


def _random_date(rng, start_date, n_days):
    return start_date + timedelta(rng.randrange(n_days))


def _make_document(rng, number):
    return number, _maybe_edge_case(rng, _text(rng), None, "")


def _make_comment(rng, _):
    subreddit = rng.choice(["tea", "Tea", "tea ", "café", "E", "", "grumble", "zero"])
    score = {"grumble": -rng.randrange(5), "zero": 0}.get(
        subreddit, rng.randrange(-2, 6)
    )
    fields = {
        "id": _maybe_edge_case(rng, f"k{rng.randrange(20)}", None, MISSING),
        "subreddit": _maybe_edge_case(
            rng, subreddit, None, MISSING, 5, ["tea"], {"name": "tea"}, True
        ),
        "author": _maybe_edge_case(
            rng,
            rng.choice(["ann", "Ann", "bo", "[deleted]"]),
            None,
            MISSING,
            "",
            'q"\\',
        ),
        "score": _maybe_edge_case(
            rng, score, None, MISSING, "3", 2.0, 1.5, True, 2**40, 2**63, [1]
        ),
        "created_utc": _maybe_edge_case(
            rng,
            rng.randrange(3) * 50_000,
            None,
            MISSING,
            -1,
            "9",
            1.5,
            253402300799,
            2**62,
        ),
        "body": _maybe_edge_case(rng, _text(rng), None, MISSING),
        "flair": _maybe_edge_case(rng, MISSING, {"subreddit": "inner", "score": 99}),
    }
    return f"2024/0{rng.randrange(1, 7)}/comments.json", _make_json_line(rng, fields)


def _make_page_view(rng, _):
    timestamp = rng.choice(
        [
            "20240229-220000",
            "20240229-230000",
            "20240229-230001",
            "20240301-000000",
            "20240230-010000",
        ]
    )
    title = _maybe_edge_case(
        rng,
        rng.choice(["A", "a", '"B', "É", "😀", "ｚ"]),
        "Main_Page",
        "Special:X",
        "special:X",
        "",
    )
    views = _maybe_edge_case(
        rng,
        str(rng.randrange(6)),
        "n/a",
        "-1",
        "+7",
        "007",
        "1.0",
        "",
        "9" * 20,
        "٣",
        "7\t",
    )
    line = (
        f"{_maybe_edge_case(rng, 'en', 'EN', 'en.b', 'de', '')} {title} {views}"
        + _maybe_edge_case(rng, " 10", "", " 1 2", " ")
    )
    file_name = _maybe_edge_case(
        rng,
        f"pagecounts-{timestamp}.gz",
        f"pagecounts-{timestamp}",
        f"pagecounts-{timestamp}.tmp",
    )
    if rng.random() < 0.4:
        return (
            _maybe_edge_case(rng, "stamped-0.txt", file_name),
            f"{_maybe_edge_case(rng, timestamp, timestamp[1:], 'noon')} {line}",
        )
    return file_name, _maybe_edge_case(rng, line, "", "en")


def _make_link_line(rng, _):
    page_id = _maybe_edge_case(rng, rng.randrange(250), 92, 2**63 - 1, 0)
    targets = [
        _maybe_edge_case(rng, rng.randrange(250), 19, page_id, 2**40)
        for _ in range(rng.choice([0, 1, 1, 2, 3]))
    ]
    line = f"{page_id}:" + "".join(
        f"{_maybe_edge_case(rng, ' ', chr(9), '  ', ' 0')}{target}"
        for target in targets
    )
    malformed_lines = (
        f"{line} {2**63}",
        f"{line} x",
        f" {line}",
        f"{page_id}:5",
        f"{page_id} 5",
        f"{line} -1",
        "",
    )
    return _maybe_edge_case(rng, line, f"{line} ", *malformed_lines), rng.choice(
        ["A", "a", "É", "Main_Page", "Unseen", None]
    )


def _make_log_line(rng, number):
    timestamp = f"{rng.choice(['29/Feb/2024:23', '01/Mar/2024:00', '10/Mar/2024:02'])}:{rng.randrange(60):02}:07"
    timestamp = _maybe_edge_case(
        rng,
        timestamp,
        "31/Feb/2024:10:00:00",
        "01/Mär/2024:10:00:00",
        "01/Mar/2024:25:00:00",
        "unknown",
    )
    path = _maybe_edge_case(rng, rng.choice(["/", "/a", "/A"]), "/a b", '/"q"', "/é ")
    size = _maybe_edge_case(
        rng, rng.randrange(1000), "-", "12-", 2**40, 2**63, "007", "1 "
    )
    line = f'{rng.choice(["a.test", "A.test", "b.test", "c"])} - - [{timestamp} -0500] "GET {path} HTTP/1.0" 200 {size}'
    malformed_lines = (
        "",
        " \t",
        line[:40],
        line.replace("- -", "- ann"),
        line.replace("GET", "get"),
        f" {line}",
    )
    return (
        f"logs/access-{number % 5}.log",
        number // 5 + 1,
        _maybe_edge_case(rng, line, *malformed_lines),
    )


def _make_observation(rng, _):
    return (
        rng.choice(["CA1", "CA2", "ca3", "US1", "US2"]),
        _maybe_edge_case(
            rng,
            rng.choice(["20240101", "20240102", "20250131", "20250201"]),
            "20250229",
            "2025-01-15",
            "",
        ),
        _maybe_edge_case(
            rng, rng.choice(["TMAX", "TMIN"]), "PRCP", "PRCP", "tmax", "SNOW"
        ),
        _maybe_edge_case(
            rng, rng.randrange(-3, 4) * 25, None, None, 2**31 - 1, -(2**31)
        ),
        rng.choice([None, "B"]),
        _maybe_edge_case(rng, None, "", "X", " "),
        rng.choice([None, "a", "C"]),
        rng.choice([None, "0700"]),
        _random_date(rng, date(2025, 3, 1), 4),
    )


def _make_station_high(rng, _):
    station = rng.choice(["CA1", "CA2", "US1", "flat"])
    coordinates = [
        _maybe_edge_case(rng, rng.choice([1.5, 2.5]), None, NAN, INFINITY)
        for _ in range(3)
    ]
    tmax = (
        0.1
        if station == "flat"
        else _maybe_edge_case(rng, rng.randrange(-50, 300) / 10, None, NAN, -INFINITY)
    )
    return (
        station,
        _maybe_edge_case(rng, _random_date(rng, date(2023, 12, 10), 60), None),
        *coordinates,
        tmax,
    )


def _make_vote(rng, _):
    channels = [
        _maybe_edge_case(rng, rng.choice([0, 5, 10, 11, 128, 255]), -1, 256, 77)
        for _ in range(3)
    ]
    return (
        *channels,
        rng.choice(["red", "Red", "grey", "é"]),
        rng.choice(["high", "low"]),
    )


def _make_message(rng, number):
    x = rng.randrange(-9, 9) / 2
    valid_payload = f"{x} {2 * x + rng.random():.3f}".encode()
    malformed_payloads = (
        None,
        b"",
        b"1",
        b"1  2",
        b"1,2",
        b"NaN 1",
        b"1 1e999",
        b"1d 2",
        b"0x1 2",
        b"1 2 \xff",
        b"1 2\n",
    )
    payload = _maybe_edge_case(
        rng, valid_payload, valid_payload + b" retry", b"+.5 -1.E1", *malformed_payloads
    )
    sent_at = datetime(2024, 11, 5, tzinfo=timezone.utc) + timedelta(
        minutes=rng.expovariate(1 / 200)
    )
    return number % 3, number // 3, sent_at, payload


def _random_id(rng, prefix, n_ids):
    return _maybe_edge_case(
        rng,
        f"{prefix}{rng.randrange(n_ids)}",
        f"{prefix.lower()}1",
        f"{prefix}1 ",
        prefix * 16,
        f'{prefix},"',
    )


def _make_amenity(rng, _):
    cuisine = rng.choice(["sushi", "Japanese; SUSHI ;;sushi", "pizza", "", None])
    tags = {
        "cuisine": cuisine,
        rng.choice(["brand", "Brand", "a.b", "takeaway"]): rng.choice(
            ["x", "X", "", None, 3]
        ),
    }
    fields = {
        "amenid": _maybe_edge_case(rng, _random_id(rng, "A", 12), None, MISSING),
        "lat": _maybe_edge_case(rng, 49.25, None, "49.1", "NaN", 49, True),
        "lon": _maybe_edge_case(rng, -123.5, MISSING, [1]),
        "ts": _maybe_edge_case(
            rng, "2024-03-10 02:30:00", "2023-02-29 00:00:00", "2024-03-10", None, 5
        ),
        "amenity": _maybe_edge_case(
            rng, "restaurant", "Restaurant", "cafe", None, MISSING
        ),
        "amname": _maybe_edge_case(rng, "Café", "é" * 256, "é" * 257, "", None),
        "tags": _maybe_edge_case(
            rng, tags, {}, None, MISSING, "sushi", [tags], json.dumps(tags)
        ),
        "AMENID": _maybe_edge_case(rng, MISSING, "A0"),
    }
    return f"amenities-{rng.randrange(2)}.json", _make_json_line(rng, fields)


def _make_customer(rng, _):
    province = _maybe_edge_case(
        rng, rng.choice(["BC", "ON"]), None, "on", "O.N.", "ON "
    )
    postal_code = _maybe_edge_case(
        rng, rng.choice(["V5D1A1", "V7U2B2", "K1A0B1"]), None, "v5d1a1", " V5D1A1", "V5"
    )
    return (
        _random_id(rng, "C", 20),
        rng.choice(['Bo, "B"', None]),
        _maybe_edge_case(rng, "1 St", "s" * 257),
        "X",
        province,
        postal_code,
    )


def _make_payment_method(rng, _):
    payment_type = _maybe_edge_case(
        rng, rng.choice(["credit", "debit"]), None, "Credit", "prepaid"
    )
    return (
        _random_id(rng, "M", 25),
        _maybe_edge_case(rng, _random_id(rng, "C", 24), None),
        "XXXX-0000",
        _maybe_edge_case(rng, "01/25", None),
        payment_type,
    )


def _make_purchase(rng, _):
    amount = _maybe_edge_case(
        rng,
        Decimal(rng.randrange(-500, 150_000)) / 100,
        None,
        Decimal(0),
        Decimal("99999.99"),
    )
    purchase_date = _maybe_edge_case(
        rng,
        _random_date(rng, date(2024, 7, 31), 8),
        None,
        _random_date(rng, date(2023, 8, 1), 20),
    )
    foreign_keys = [
        _maybe_edge_case(rng, _random_id(rng, prefix, n_ids), None)
        for prefix, n_ids in (("C", 24), ("M", 28), ("A", 14))
    ]
    return (
        _random_id(rng, "P", 200),
        *foreign_keys,
        purchase_date,
        amount,
        _random_date(rng, date(2024, 8, 10), 4),
    )


_ROW_FACTORIES = {
    "documents": _make_document,
    "comment_lines": _make_comment,
    "pagecount_lines": _make_page_view,
    "link_lines": _make_link_line,
    "log_lines": _make_log_line,
    "observations": _make_observation,
    "station_tmax": _make_station_high,
    "colour_votes": _make_vote,
    "xy_messages": _make_message,
    "amenity_lines": _make_amenity,
    "customers": _make_customer,
    "paymentmethods": _make_payment_method,
    "purchases": _make_purchase,
}
_SMALL_TABLES = ("customers", "paymentmethods")
