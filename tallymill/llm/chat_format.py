"""Format conversations as ChatML training texts with a loss mask, and parse them back into turns.

Message text is escaped to prevent turn injection. Wherever ``<`` and ``|`` are separated by zero or more
backslashes, one more is inserted. This neutralises every control token, leaves other text unchanged and is
reversible. Roles are URL-encoded for the same reason.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    first,
    instr,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from tallymill.llm.corpus import read_corpus
from tallymill.llm.reply_trees import as_reply_chains, select_best_branches

# A turn consists of TURN_START, the role, a newline, the text and TURN_END.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Escape the text so that it contains no ``<|``."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_reply_trees(messages: DataFrame, n_branches: int = 1) -> DataFrame:
    """Format each branch chosen by ``select_best_branches`` as one row of ChatML.

    Returns ``conv_id``, ``branch``, ``branch_score``, the ``formatted`` text and its ``loss_spans``: the
    half-open code point ranges ``[start, end)`` covering the assistant's messages. A null role or text is
    treated as empty. Nothing is truncated, so a conversation must fit in one row.
    """
    branch_keys = ["conv_id", "branch"]
    header = concat(lit(TURN_START), url_encode(coalesce("role", lit(""))), lit("\n"))
    turns = select_best_branches(messages, n_branches).withColumns(
        {
            "head": header,
            "piece": concat(header, escape(coalesce("text", lit(""))), lit(TURN_END)),
        }
    )
    end = F.sum(length("piece")).over(Window.partitionBy(branch_keys).orderBy("turn"))
    span = struct(
        (end - length("piece") + length("head")).alias("start"),
        (end - len(TURN_END)).alias("end"),
    )
    sorted_turns = array_sort(collect_list(struct("turn", "piece")))
    return (
        turns.withColumn("span", when(col("role") == TRAINED_ROLE, span))
        .groupBy(branch_keys)
        .agg(
            first("branch_score").alias("branch_score"),
            concat_ws("", sorted_turns["piece"]).alias("formatted"),
            array_sort(collect_list("span")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        newline_pos = instr(turn, "\n")
        role = url_decode(substring(turn, 1, newline_pos - 1))
        text = substring(
            turn, newline_pos + 1, length(turn) - newline_pos - len(TURN_END)
        )
        return struct(role.alias("role"), unescape(text).alias("text"))

    return transform(
        array_remove(split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each span in the loss mask.

    Uses an Arrow UDF because Spark's ``substring`` would rescan the conversation from the start for each span.
    """

    @arrow_udf("array<string>")
    def slice_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        span_texts = [
            [text[span["start"] : span["end"]] for span in row_spans or ()]
            for text, row_spans in rows
        ]
        return pa.array(span_texts, pa.list_(pa.string()))

    return transform(slice_spans(formatted, loss_spans), unescape)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text with its loss spans."""
    return format_reply_trees(
        as_reply_chains(read_corpus(spark, data_dir, "conversations"))
    )
