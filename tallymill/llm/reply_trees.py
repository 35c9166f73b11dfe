"""Select the highest-scoring conversation branches from reply trees.

Self-joins link each message to its ancestors 1, 2, 4, ... levels up (pointer doubling). Following those
links from every leaf enumerates all root-to-leaf paths in a number of steps logarithmic in their length.
The traversal uses only ids; texts are joined once, to the selected paths.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    nullif,
    row_number,
    struct,
)

from tallymill.operators.joins import join_lookup, salted_join
from tallymill.operators.ranking import greatest_per_key, top_k_per_group
from tallymill.plans.lineage import Stored, combine, store, working_space

_MESSAGE_KEY = ["tree", "node"]
_BRANCH_KEY = ["tree", "leaf"]


def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows into messages that each reply to the previous one.

    Every row becomes a message. Rows with the same turn are ordered by role and text, with nulls last.
    """
    order = [asc_nulls_last(name) for name in ("turn", "role", "text")]
    message_id = (
        row_number()
        .over(Window.partitionBy("conv_id").orderBy(*order))
        .alias("message_id")
    )
    numbered = turns.select("conv_id", message_id, "role", "text")
    return numbered.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def select_best_branches(messages: DataFrame, n_branches: int = 1) -> DataFrame:
    """Return the turns of the top ``n_branches`` root-to-leaf paths in each conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns
    are ignored. The result has ``conv_id``, ``branch`` (1 is best), ``turn`` (zero-based), ``message_id``, ``role``,
    ``text`` and ``branch_score``, the mean of the path's non-null scores. Paths with no scores rank
    last. Ties go to the longer path and then to the smaller leaf id.

    A message whose parent is null or missing is a root. Rows with a null ``conv_id`` form one conversation.
    Messages are deduplicated by id within a conversation, keeping the highest score. Messages with a null id,
    or in or below a cycle, are excluded.
    """
    # Wrap conv_id in a struct for a null-safe join key: structs compare equal even with null fields.
    keyed_messages = messages.filter(isnotnull("message_id")).select(
        struct("conv_id").alias("tree"),
        col("message_id").alias("node"),
        "score",
        "parent_id",
        "role",
        "text",
    )
    with working_space(messages.sparkSession) as store_result:
        nodes = store(
            greatest_per_key(
                keyed_messages, _MESSAGE_KEY, ["score", "parent_id", "role", "text"]
            )
        ).frame
        scores = store(nodes.select(*_MESSAGE_KEY, "score"))
        paths = _trace_paths_to_root(
            nodes.select(*_MESSAGE_KEY, col("parent_id").alias("ancestor")), scores
        )

        by_branch = join_lookup(paths, scores, _MESSAGE_KEY).groupBy(_BRANCH_KEY)
        branches = by_branch.agg(
            F.round(avg("score"), 9).alias("branch_score"), count("*").alias("length")
        )
        order = [desc_nulls_last("branch_score"), desc("length"), asc("leaf")]
        top_paths = join_lookup(
            paths, top_k_per_group(branches, ["tree"], order, n_branches), _BRANCH_KEY
        )
        turns = salted_join(top_paths, nodes, _MESSAGE_KEY, keys_like=paths).select(
            "tree.conv_id",
            col("rank").alias("branch"),
            (col("length") - 1 - col("height")).alias("turn"),
            col("node").alias("message_id"),
            "role",
            "text",
            "branch_score",
        )
        return store_result(turns).frame


def _trace_paths_to_root(parents: DataFrame, nodes: Stored) -> DataFrame:
    """Return every ``node`` on the path from each ``leaf`` to its root, with its ``height`` above the leaf."""
    ancestor_ids = nodes.narrowed(
        nodes.frame.select("tree", col("node").alias("ancestor"))
    )
    jumps = [
        store(
            join_lookup(
                parents, ancestor_ids, ["tree", "ancestor"], "left_semi"
            ).select(parents.columns)
        )
    ]
    # Each doubling leaves fewer messages with an ancestor that far up, until only those in or below a cycle remain.
    while jumps[-1].n_rows and (len(jumps) == 1 or jumps[-1].n_rows < jumps[-2].n_rows):
        next_hop = jumps[-1].narrowed(
            jumps[-1].frame.toDF("tree", "ancestor", "further")
        )
        doubled = join_lookup(jumps[-1].frame, next_hop, ["tree", "ancestor"])
        jumps.append(
            store(doubled.select(*_MESSAGE_KEY, col("further").alias("ancestor")))
        )

    internal_nodes = jumps[0].frame.select("tree", col("ancestor").alias("node"))
    excluded_nodes = internal_nodes.union(
        jumps.pop().frame.select(_MESSAGE_KEY)
    ).distinct()
    leaves = join_lookup(nodes.frame, excluded_nodes, _MESSAGE_KEY, "left_anti")
    path_parts = [
        store(
            leaves.select(
                "tree",
                col("node").alias("leaf"),
                "node",
                lit(0).cast("bigint").alias("height"),
            )
        )
    ]
    for level, jump in reversed(list(enumerate(jumps))):
        ancestors = join_lookup(
            combine(path_parts).frame, jump, _MESSAGE_KEY
        ).withColumns(
            {
                "node": col("ancestor").cast(parents.schema["node"].dataType),
                "height": col("height") + 2**level,
            }
        )
        path_parts.append(store(ancestors.select(path_parts[0].frame.columns)))
    return combine(path_parts).frame
