"""Tests for reply tree branch selection and chat formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

from pyspark.sql.functions import col

from tallymill.llm.chat_format import (
    format_reply_trees,
    formatted_conversations,
    extract_loss_span_texts,
    parse_turns,
)
from tallymill.llm.reply_trees import as_reply_chains, select_best_branches
from tests.llm.support import (
    collect_by_id,
    frame,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

MESSAGE_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parse_formatted_chats(formatted_df):
    turns = parse_turns(col("formatted"))
    loss_texts = extract_loss_span_texts(col("formatted"), col("loss_spans"))
    parsed = collect_by_id(
        formatted_df.select(
            "conv_id", turns.alias("turns"), loss_texts.alias("masked")
        ),
        "conv_id",
    )
    return {
        conv_id: ([tuple(turn.values()) for turn in row["turns"]], row["masked"])
        for conv_id, row in parsed.items()
    }


def with_masks(conversations):
    return {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }


def test_best_branches_match_reference_on_random_trees(spark, nothing_broadcast):
    rng, messages, expected = random.Random(1), [], []
    for conv_id in [None, *range(30)]:
        paths, scores = {0: [0]}, {0: 1.0}
        for message_id in range(1, rng.randint(1, 25)):
            paths[message_id] = [
                *paths[rng.randrange(max(message_id - 4, 0), message_id)],
                message_id,
            ]
            scores[message_id] = float(rng.randint(0, 3))
        messages += [
            (conv_id, node, (None, *path)[-2], "user", str(node), scores[node])
            for node, path in paths.items()
        ]
        leaves = paths.keys() - {node for path in paths.values() for node in path[:-1]}
        ranked = sorted(
            (
                -sum(map(scores.get, paths[leaf])) / len(paths[leaf]),
                -len(paths[leaf]),
                leaf,
            )
            for leaf in leaves
        )
        for branch, (score, _, leaf) in enumerate(ranked[:2], 1):
            expected += [
                (conv_id, branch, turn, node, "user", str(node), -score)
                for turn, node in enumerate(paths[leaf])
            ]
    assert_rows_equal(
        select_best_branches(
            with_clashing_columns(frame(spark, messages, MESSAGE_SCHEMA)), 2
        ),
        expected,
        1e-8,
    )


def test_handles_cycles_orphans_duplicates_and_null_scores(spark):
    messages = [
        *[
            (1, node, parent, "user", "endless", 9.0)
            for node, parent in [(1, 3), (2, 1), (3, 2), (4, 3), (5, 5)]
        ],
        (1, 6, 99, "user", "orphan", None),
        (1, 7, 6, "assistant", "unrated", None),
        (1, 8, 6, "assistant", "worse version", -5.0),
        *[(1, 8, 6, "assistant", "better version", -1.0)] * 2,
        (1, None, 8, "user", "no id", 9.0),
    ]
    formatted_df = format_reply_trees(
        frame(spark, messages, MESSAGE_SCHEMA), n_branches=5
    )
    prefix = "<|im_start|>user\norphan<|im_end|>\n<|im_start|>assistant\n"
    assert_rows_equal(
        formatted_df,
        [
            (
                1,
                1,
                -1.0,
                f"{prefix}better version<|im_end|>\n",
                [{"start": 56, "end": 70}],
            ),
            (1, 2, None, f"{prefix}unrated<|im_end|>\n", [{"start": 56, "end": 63}]),
        ],
    )


def test_adversarial_deep_and_edge_case_conversations_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "%2B+",
        "😀",
        " ",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    deep_chat = [
        (
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(700)
    ]
    long_chat = [("assistant", "é<|" * 400_000 + "<" + "\\" * 100_000)]
    rows = [
        (conv_id, 2 * i, *turn)
        for conv_id, turns in ((1, deep_chat), (2, long_chat))
        for i, turn in enumerate(turns)
    ]
    rows += [
        (None, None, "user", "last"),
        (None, 5, None, None),
        *[(None, 1, "assistant", "twice")] * 2,
    ]
    edge_case_chat = [
        ("assistant", "twice"),
        ("assistant", "twice"),
        ("", ""),
        ("user", "last"),
    ]
    rng.shuffle(rows)
    formatted_df = format_reply_trees(
        as_reply_chains(with_clashing_columns(frame(spark, rows, TURN_SCHEMA)))
    )
    assert parse_formatted_chats(formatted_df) == with_masks(
        {1: deep_chat, 2: long_chat, None: edge_case_chat}
    )
    assert collect_by_id(formatted_df, "conv_id")[1]["formatted"].count(
        "<|"
    ) == 2 * len(deep_chat)


def test_sample_conversations_round_trip(spark, sample_dir):
    conversations = defaultdict(list)
    for conv_id, _, *turn in sorted(
        read_sample_rows(
            sample_dir, "conv_id", "turn", "role", "text", table="conversations"
        )
    ):
        conversations[conv_id].append(tuple(turn))
    assert parse_formatted_chats(
        formatted_conversations(spark, sample_dir)
    ) == with_masks(conversations)


def test_empty_input_returns_no_conversations(spark):
    assert format_reply_trees(frame(spark, [], MESSAGE_SCHEMA)).count() == 0
