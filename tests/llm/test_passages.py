"""Tests for the run-length index and repeated passage removal against brute-force references."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import passages
from tallymill.llm.passages import (
    remove_repeated_passages,
    repeated_passage_report,
    with_repeated_spans,
)
from tallymill.llm.run_index import (
    RunLengthIndex,
    flag_repeated_substrings,
    build_suffix_array,
)
from tallymill.llm.texts import texts_from_arrow
from tests.llm.support import (
    assert_clashing_columns_intact,
    collect_by_id,
    frame,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def compute_reference_spans(rows, min_bytes):
    seen, spans = set(), {}
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        duplicate_mask = bytearray(len(raw))
        for start in range(len(raw) - min_bytes + 1):
            if (window := raw[start : start + min_bytes]) in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(window)
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def assert_spans_match_reference(spark, rows, min_bytes=100):
    rows_by_id = collect_by_id(
        with_repeated_spans(frame(spark, rows), min_bytes).drop("text")
    )
    spans = {
        doc_id: [tuple(span.values()) for span in row["repeated_spans"]]
        for doc_id, row in rows_by_id.items()
    }
    assert spans == compute_reference_spans(rows, min_bytes)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0", min_size=1, max_size=40), min_size=1, max_size=6))
def test_matching_statistics_match_naive_suffix_sort(strings):
    symbols = [
        symbol
        for i, string in enumerate(strings)
        for symbol in (*(ord(c) + 9 for c in string), i)
    ]
    suffix_array = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    matches = RunLengthIndex(texts_from_arrow(pa.array(strings))).matching_statistics()
    for predecessor, position in zip(suffix_array, suffix_array[1:]):
        length = len(os.path.commonprefix([symbols[predecessor:], symbols[position:]]))
        assert matches.length[position] == length and (
            not length or matches.source[position] == predecessor
        )
    windows = [symbols[i : i + 3] for i in range(len(symbols))]
    assert flag_repeated_substrings(matches, 3).tolist() == [
        window in windows[:i] for i, window in enumerate(windows)
    ]


def test_duplicate_texts_add_few_runs_to_index():
    single, duplicated = (
        RunLengthIndex(texts_from_arrow(pa.array([generate_text(1, 80)] * n)))
        for n in (1, 100)
    )
    assert (
        duplicated.size == 100 * single.size
        and duplicated.n_runs <= single.n_runs + 100
    )


def test_suffix_array_handles_input_too_long_for_packed_sort():
    symbols = np.append(np.random.default_rng(1).integers(1, 9, 2**21), 0)
    raw = symbols.astype(np.uint8).tobytes()
    offsets = build_suffix_array(symbols)[500_000:520_000].tolist()
    assert all(
        raw[left : left + 60] < raw[right : right + 60]
        for left, right in zip(offsets, offsets[1:])
    )


def test_report_matches_brute_force_on_sample(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "doc_id", "text")
    spans = compute_reference_spans(rows, 100)
    expected = []
    for doc_id, text in rows:
        deduped = bytearray(raw := text.encode())
        for start, end in reversed(spans[doc_id]):
            del deduped[start:end]
        expected.append(
            (
                doc_id,
                len(raw),
                len(raw) - len(deduped),
                len(spans[doc_id]),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    assert_rows_equal(repeated_passage_report(spark, sample_dir), expected)


def test_spans_match_reference_for_edge_cases_overlaps_and_long_texts(spark):
    base = generate_text(1, 200).replace("é", "e")
    long_text = generate_text(2, 40_000)
    texts = [
        None,
        "",
        base[:99],
        base[:99],
        base[:100],
        base[:100],
        base[200:260],
        base[260:320],
        base[200:320],
    ]
    texts += [
        "a" * 100,
        "b" * 101,
        "cd" * 60_000,
        long_text + long_text[70_000:170_000],
        long_text[-150:] + base[400:520] * 2,
    ]
    assert_spans_match_reference(
        spark, [(10 * i - 50, text) for i, text in enumerate(texts)]
    )


@pytest.mark.parametrize("min_bytes", [12, 100])
def test_skewed_buckets_are_split_without_losing_matches(
    spark, monkeypatch, nothing_broadcast, min_bytes
):
    monkeypatch.setattr(passages, "_HOME_BYTES", 16)
    monkeypatch.setattr(passages, "_FIRST_ROUTINGS", [(0.32, 100)])
    monkeypatch.setattr(passages, "_LAST_ROUTING", (1.0, 32))
    search_calls = []
    original_search = passages._search
    monkeypatch.setattr(
        passages,
        "_search",
        lambda *args: search_calls.append(1) or original_search(*args),
    )
    rng = random.Random(min_bytes)
    shared_passages = [
        generate_text(1, 8),
        generate_text(2, 13),
        generate_text(3, 40),
        "xy" * 40,
    ]
    texts = [
        "".join(
            rng.choice([*shared_passages, generate_text(rng.random(), 3)])
            for _ in range(5)
        )
        for _ in range(600)
    ]
    assert_spans_match_reference(
        spark, list(enumerate(texts + [generate_text(4, 100)] * 300)), min_bytes
    )
    assert len(search_calls) > 1


def test_removal_preserves_utf8_boundaries_and_input_columns(spark):
    shared = generate_text(1, 30)
    rows = [
        (1, f"é{shared}è", -1),
        (1, f"é{shared}è", -1),
        (None, f"one ©{shared}ê two", -1),
        (2, None, None),
        (3, "", 0),
    ]
    documents = with_clashing_columns(
        frame(spark, rows, "doc_id bigint, text string, n_chars bigint")
    )
    deduped_df = remove_repeated_passages(documents)
    assert deduped_df.dtypes == documents.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_chars"),
        [rows[0], (None, "one  two", 8), *rows[3:]],
    )
    assert_clashing_columns_intact(deduped_df)


def test_removal_handles_empty_input(spark):
    assert remove_repeated_passages(frame(spark, [])).count() == 0
