"""Select the highest-scoring root-to-leaf paths of reply trees.

A messages table has ``conv_id`` (the tree), ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
Trees are traversed with self-joins using pointer doubling, so a depth of n takes about log2(n) joins in each
direction. These joins carry only numeric columns; the text is joined back once, for the selected paths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    monotonically_increasing_id,
    nanvl,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from loanstrata.llm.rows import is_small, join_results, sanitize_text
from loanstrata.operators.lookup import LookupTable
from loanstrata.operators.pick import max_row_per_key
from loanstrata.operators.running import with_row_number
from loanstrata.operators.top import top_n_per_key
from loanstrata.sources.scratch import materialize, materialized


@materialized
def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert flat logs (``conv_id``, ``turn``, ``role``, ``text``) to messages whose parent is the previous turn.

    Every row becomes a message, including duplicates. Rows are ordered by turn, role and text, with nulls last.
    """
    ordered = with_row_number(
        turns.select("conv_id", "turn", "role", "text"),
        ["turn", "role", "text"],
        ["conv_id"],
    )
    return ordered.selectExpr(
        "conv_id",
        "position AS message_id",
        "nullif(position - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def select_best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the top ``branches`` paths per tree, one row each: ``conv_id``, ``branch``, ``score`` and ``turns``.

    A path's score is the mean score of its messages. ``branch`` is its 1-based rank; ties go to the longer path,
    then to the lowest leaf id. ``turns`` lists each ``role`` and ``text`` from root to leaf. Trees may have any
    size and shape, but each selected path must fit in a single row.

    - A message with a null or missing parent is a root, and a tree may have several. A message with a null id
      cannot have replies. Messages in a cycle and their descendants never reach a root and are dropped.
    - A null role or text is treated as empty, a null or NaN score as 0, and a null ``conv_id`` as a regular tree.
    - Rows are deduplicated by tree and message id, keeping the highest score, then the highest parent id.
    """
    keyed = messages.select(
        _message_key().alias("key"),
        "parent_id",
        coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias(
            "own_score"
        ),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    paths = _chosen_paths(keyed.select("key", "parent_id", "own_score"), branches)
    turns = sort_array(collect_set(struct("position", "role", "text")))
    return (
        join_results(keyed.select("key", "role", "text"), paths, "inner")
        .groupBy(col("key.conv_id").alias("conv_id"), "branch", "score")
        .agg(transform(turns, lambda turn: turn.dropFields("position")).alias("turns"))
    )


def _message_key() -> Column:
    return struct(
        "conv_id",
        "message_id",
        xxhash64(sanitize_text("role"), sanitize_text("text")).alias("content"),
    )


@materialized
def _chosen_paths(messages: DataFrame, branches: int) -> DataFrame:
    """Return the ``key`` and ``position`` of each message on a top path, with the path's ``branch`` and ``score``."""
    with_id = messages.withColumn("id", col("key").dropFields("content"))
    deduplicated = max_row_per_key(with_id, ["id"], ["own_score", "parent_id"])
    nodes = materialize(deduplicated.withColumn("node", monotonically_increasing_id()))
    can_broadcast = is_small(nodes.select("id", "node"))
    parent_id = col("parent_id").cast(
        messages.schema["key"].dataType["message_id"].dataType
    )
    replies = nodes.select(
        "node", "own_score", col("id").withField("message_id", parent_id).alias("id")
    )
    parents = LookupTable(
        nodes.where("id.message_id IS NOT NULL").selectExpr("id", "node AS above"),
        "id",
        can_broadcast,
    )
    edges = materialize(
        parents.join(replies).selectExpr(
            "node", "above", "1L AS depth", "own_score AS total"
        )
    )

    *jump_tables, final_level = _build_ancestor_jump_tables(edges, can_broadcast)
    internal_nodes = edges.selectExpr("above AS node").distinct()
    leaves = (
        final_level.where("above IS NULL")
        .join(internal_nodes, "node", "anti")
        .join(nodes.select("node", "id.*"), "node")
        .selectExpr(
            "*",
            "total / depth AS score",
            "-total / depth AS worse",
            "-depth AS shorter",
        )
    )
    top_leaves = top_n_per_key(
        leaves, ["conv_id"], ["worse", "shorter", "message_id"], branches, "branch"
    )
    paths = _expand_ancestors(
        top_leaves.selectExpr("branch", "score", "node", "depth AS position"),
        jump_tables,
        can_broadcast,
    )
    return (
        LookupTable(nodes.select("node", "key"), "node", can_broadcast)
        .join(paths)
        .drop("node")
    )


def _build_ancestor_jump_tables(
    edges: DataFrame, can_broadcast: bool
) -> list[DataFrame]:
    """Build binary lifting tables: in table k, ``above`` is the ancestor 2 ** k levels up, or null past the root.

    ``depth`` and ``total`` are the message count and score sum from the node up to, but excluding, that ancestor.
    """
    levels = [edges]
    unresolved_counts = [None, edges.where("above IS NOT NULL").count()]
    # If no new node reaches a root in an iteration, all remaining nodes lead into cycles.
    while unresolved_counts[-1] not in (0, unresolved_counts[-2]):
        edges = levels[-1]
        next_hop = LookupTable(
            edges.toDF("above", "further", "more_depth", "more_total"),
            "above",
            can_broadcast,
        )
        doubled = next_hop.join(edges.where("above IS NOT NULL")).selectExpr(
            "node", "further", "depth + more_depth", "total + more_total"
        )
        levels.append(materialize(edges.where("above IS NULL").union(doubled)))
        unresolved_counts.append(levels[-1].where("above IS NOT NULL").count())
    return levels


def _expand_ancestors(
    leaves: DataFrame, jump_tables: list[DataFrame], can_broadcast: bool
) -> DataFrame:
    """Add all ancestors of the leaves by applying the jump tables from the longest jump to the shortest."""
    paths = materialize(leaves)
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestors = LookupTable(
            jump_table.where("above IS NOT NULL").select("node", "above"),
            "node",
            can_broadcast,
        )
        new_rows = ancestors.join(paths, "inner").selectExpr(
            "branch", "score", "above", f"position - {2**level}"
        )
        paths = materialize(paths.union(new_rows))
    return paths
