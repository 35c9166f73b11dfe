"""Tests for forced-boundary BPE, using the tokenizers library as the reference."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm.byte_pairs import ByteCodec
from tallymill.llm.texts import texts_from_arrow
from tallymill.llm.tokenising import (
    DEFAULT_VOCABULARY_FILE,
    TOKENIZER_DIR_ENV_VAR,
    BytePairTokenizer,
    load_codec_tables,
    token_report,
)
from tests.llm.support import (
    assert_clashing_columns_intact,
    frame,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

TEXT_FRAGMENTS = [
    *(
        "'",
        "s",
        "t",
        "re",
        "ll",
        "d",
        "S",
        "the",
        "1",
        "!",
        "é",
        "日本",
        "😀",
        "²",
        "́",
        "\0",
        "\x1c",
        "՘",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x85",
        "　",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ),
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return ByteCodec(**load_codec_tables(path))


def assert_encoding_matches_reference(codec, reference_tokenizer, texts):
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    ids = codec.encode(texts_from_arrow(pa.array(texts, pa.string())))
    assert ids.to_pylist() == expected and codec.decode(ids).to_pylist() == texts


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join) | st.text(),
        max_size=8,
    )
)
def test_encoding_matches_reference_for_edge_cases(codec, library, texts):
    assert_encoding_matches_reference(codec, library, texts)


def test_encoding_matches_reference_for_unicode_scripts_and_long_words(codec, library):
    rng = random.Random(1)
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    long_texts = [
        "a" * 20_001,
        " " * 5_000 + "x",
        "".join(rng.choices(["the", "ing", "re", "s"], k=10_000)),
        "=-" * 999,
    ]
    mixed_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(2000)]
    assert_encoding_matches_reference(
        codec,
        library,
        [
            "".join(f"{chr(code_point)}'s" for code_point in code_points),
            *long_texts,
            *mixed_texts,
        ],
    )


def test_unmergeable_byte_pairs_force_boundaries_within_words(codec):
    assert np.flatnonzero(
        codec.certain_cuts(texts_from_arrow(pa.array(["theqzthe then"])))
    ).tolist() == [0, 4, 5, 8, 13]


def test_decoding_matches_reference_for_arbitrary_ids(codec, library):
    rng = random.Random(2)
    sequences = [
        rng.choices([*range(100, 260), 50_256, 60_000, 1234], k=rng.randint(0, 12))
        for _ in range(2000)
    ]
    expected = library.decode_batch(sequences, skip_special_tokens=False)
    assert codec.decode(
        pa.array([*sequences, None, [None, -1]], pa.list_(pa.int32()))
    ).to_pylist() == [*expected, "", ""]


def test_token_report_matches_reference_on_sample(spark, small_sample_dir, library):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in read_sample_rows(small_sample_dir, "doc_id", "text"):
        ids = library.encode(text, add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        )
    assert_rows_equal(token_report(spark, small_sample_dir), expected)


def test_edge_case_rows_round_trip_without_shuffle(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "it's"),
        (2, "it's"),
        (3, generate_text(1, 400_000)),
    ]
    tokenizer = BytePairTokenizer(spark)
    encoded_df = tokenizer.encode(with_clashing_columns(frame(spark, rows))).drop(
        "text"
    )
    decoded_df = tokenizer.decode(encoded_df)
    assert_rows_equal(
        decoded_df.select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert_clashing_columns_intact(decoded_df.filter("doc_id = 2"))
    assert (
        "Exchange" not in get_physical_plan(decoded_df)
        and tokenizer.encode(frame(spark, [])).count() == 0
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_codec_tables(
            os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json")
        )
