"""Tests for row key assignment and array-based text processing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill import llm
from tallymill.cli import discover_commands, main
from tallymill.llm.corpus import with_row_keys
from tallymill.llm.texts import hash_spans, iter_text_chunks, split_words
from tests.llm.support import (
    assert_clashing_columns_intact,
    frame,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def test_unique_ids_are_used_as_row_keys(spark):
    keyed_df, key_col = with_row_keys(frame(spark, [(-5, "a"), (2**63 - 1, None)]))
    assert_rows_equal(keyed_df.select(key_col), [(-5,), (2**63 - 1,)])


def test_null_and_duplicate_ids_get_sequential_keys(spark):
    rows = [(None, "a"), (7, "z"), (7, "b"), (7, "b"), (3, None)]
    keyed_df, key_col = with_row_keys(with_clashing_columns(frame(spark, rows)))
    assert_rows_equal(
        keyed_df.select(key_col, "doc_id", "text"),
        [(0, 3, None), (1, 7, "b"), (2, 7, "b"), (3, 7, "z"), (4, None, "a")],
    )
    assert_clashing_columns_intact(keyed_df)


def test_row_keys_support_nested_and_variant_columns(spark):
    df = frame(spark, [(1, "a"), (1, "a")]).selectExpr(
        "*", "map('k', 1) AS tags", "parse_json('[1]') AS meta"
    )
    keyed_df, key_col = with_row_keys(df)
    assert_rows_equal(
        keyed_df.selectExpr(key_col, "tags.k", "to_json(meta)"),
        [(0, 1, "[1]"), (1, 1, "[1]")],
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(
            st.sampled_from(["a", "a" * 8, "a" * 47, "é", "\0", " ", "\n", "\xa0"])
        ).map("".join)
    )
)
def test_word_hashes_match_only_for_equal_words(texts):
    words_per_text, hashes = [], []
    for chunk in iter_text_chunks(
        pa.array(["before", *texts], pa.string())[1:], n_bytes=64
    ):
        starts, ends, offsets = split_words(chunk)
        chunk_words = [
            chunk.data[start:end].tobytes() for start, end in zip(starts, ends)
        ]
        words_per_text += [
            chunk_words[start:end] for start, end in zip(offsets, offsets[1:])
        ]
        hashes += zip(
            chunk_words, hash_spans(chunk.data, starts, ends).view(np.int64).tolist()
        )
    assert words_per_text == [(text or "").encode().split() for text in texts]
    assert (
        len(set(hashes))
        == len({word for word, _ in hashes})
        == len({value for _, value in hashes})
    )


def test_cli_discovers_corpus_jobs(spark, small_sample_dir, capsys):
    assert sorted(discover_commands([llm])) == [
        "archive_pages",
        "cut_repeated_passages",
        "decode",
        "drop_near_duplicates",
        "drop_repetitive",
        "encode",
        "format_chats",
        "mix",
        "shard",
    ]
    main(["query", "repetition-report", small_sample_dir], [llm])
    assert "n_repeat_words" in capsys.readouterr().out
