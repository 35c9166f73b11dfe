"""Tests for the CLI commands that run the operators on tables. All documents and chat turns are synthetic."""

import json
from collections import Counter

import pytest

from tallymill import llm
from tallymill.cli import main
from tallymill.llm.commands import (
    run_drop_near_duplicates,
    run_drop_repetitive,
    run_mix,
)
from tests.llm.support import frame, generate_text
from tests.support import assert_rows_equal, get_data_file_mtimes, collect_rows

SOURCED_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a function that runs a command on tables in ``tmp_path`` and returns its input and output row counts."""

    def run(name, input_table, output_table, *options):
        main(
            [name, str(tmp_path / input_table), str(tmp_path / output_table), *options],
            packages=[llm],
        )
        report = json.loads(capsys.readouterr().out)
        return report["rows_in"], report["rows_out"]

    return run


def test_commands_can_be_chained(spark, tmp_path, command):
    first = generate_text(1, 200)
    second = generate_text(2, 100)
    passage = generate_text(3, 40)
    texts = [
        f"{first}\n{passage}",
        f"{first} again {passage}",
        f"{second}\t{passage}",
        "buy now " * 50,
        "brief enough",
    ]
    frame(spark, list(enumerate([*texts, None]))).write.parquet(str(tmp_path / "raw"))
    assert command("drop-repetitive", "raw", "judged", "--min-words", "2") == (6, 4)
    assert command("drop-near-duplicates", "judged", "distinct") == (4, 3)
    assert command("cut-repeated-passages", "distinct", "cut") == (3, 3)
    assert (
        command("encode", "cut", "tokens")
        == command("decode", "tokens", "texts")
        == (3, 3)
    )
    assert spark.read.parquet(str(tmp_path / "tokens")).columns == [
        "doc_id",
        "token_ids",
        "n_tokens",
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "texts")),
        [(0, texts[0]), (2, f"{second}\t"), (4, texts[4])],
    )


def test_mix_applies_weights_by_source_name(spark, tmp_path, command):
    sources = ["web"] * 12 + ["lang=fr"] * 6 + ["unwanted", None]
    rows = [(i, generate_text(i, 10), source) for i, source in enumerate(sources)]
    frame(spark, rows, SOURCED_DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "raw"))
    assert command("mix", "raw", "mixed", "web=1", "lang=fr=3") == (20, 20)
    mixed_df = spark.read.parquet(str(tmp_path / "mixed"))
    assert Counter(collect_rows(mixed_df.select("source"))) == {
        ("web",): 5,
        ("lang=fr",): 15,
    }


@pytest.mark.parametrize(
    "weights",
    [["wbe=1"], ["web"], ["web=0"], ["web=nan"], ["web=much"], ["web=1", "web=2"]],
)
def test_rejects_invalid_weights(spark, tmp_path, weights):
    frame(spark, [(1, "some words", "web")], SOURCED_DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "raw")
    )
    with pytest.raises(ValueError):
        run_mix(spark, str(tmp_path / "raw"), str(tmp_path / "mixed"), weights)
    assert not (tmp_path / "mixed").exists()


def test_rejects_similarity_given_as_percentage(spark):
    with pytest.raises(ValueError, match="similarity"):
        run_drop_near_duplicates(spark, "unused", "unused", similarity=80)


def test_format_chats_selects_highest_scoring_reply(spark, tmp_path, command):
    rows = [
        (1, 1, None, "user", "Hi", 0.0),
        (1, 2, 1, "assistant", "What", 1.0),
        (1, 3, 1, "assistant", "Hello", 5.0),
    ]
    schema = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
    frame(spark, rows, schema).write.parquet(str(tmp_path / "messages"))
    assert command("format-chats", "messages", "chats") == (3, 1)
    chat = spark.read.parquet(str(tmp_path / "chats")).first()
    assert (
        chat.formatted
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )


def test_does_not_overwrite_existing_output(spark, tmp_path):
    table_path = tmp_path / "raw"
    frame(spark, [(1, "too short")]).write.parquet(str(table_path))
    mtimes_before = get_data_file_mtimes(table_path)
    with pytest.raises(FileExistsError):
        run_drop_repetitive(spark, str(table_path), str(table_path))
    assert get_data_file_mtimes(table_path) == mtimes_before
