"""Cluster similar items from an inverted index without enumerating all pairs, using only DataFrame operations.

Each item is a ``node`` with a unique numeric id. A *posting* assigns a node to the posting list of a ``key``, and
two nodes form a candidate pair if they share a posting list.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from loanstrata.llm.rows import is_small, lookup
from loanstrata.operators.components import least_connected
from loanstrata.operators.lookup import LookupTable
from loanstrata.operators.skew import sample_split_points, is_skewed_group
from loanstrata.sources.scratch import materialize, materialized

TILE_SIDE = 1024
# A posting list with at most this many nodes outside its largest group has too few pairs to justify extra hubs.
_FEW_OUTSIDERS_THRESHOLD = 32


def filter_shared_postings(
    postings: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Keep postings whose list has at least two entries and add ``list_size``. The postings are shuffled once.

    ``sample_from`` is a cheaper DataFrame to sample that has the same hot keys. It only affects work distribution.
    """
    is_skewed = is_skewed_group(
        ["key"],
        sample_split_points(postings if sample_from is None else sample_from, ["key"]),
    )
    non_skewed = postings.where(~is_skewed).withColumn(
        "list_size", count("*").over(Window.partitionBy("key"))
    )
    skewed = postings.where(is_skewed)
    # Count lists too large for one task map-side. The number of split points bounds the size of this broadcast.
    list_sizes = broadcast(skewed.groupBy("key").agg(count("*").alias("list_size")))
    return non_skewed.unionByName(skewed.join(list_sizes, "key")).where("list_size > 1")


class CandidateRefiner(NamedTuple):
    """Finer-grained indexing for nodes unresolved after the first pass. Preserves all links, but costs more per node.

    ``relist`` builds materialized postings for the nodes in a DataFrame. ``may_link`` is a predicate on a ``left`` and
    a ``right`` posting of the same list; linked nodes must satisfy it on at least one of their lists. ``kind`` is an
    optional blocking key that linked postings often share. If set, the refined lists get their own hubs, which are
    compared before any other pairs.
    """

    relist: Callable[[DataFrame], DataFrame]
    may_link: Column
    kind: Column | None = None


@materialized
def linked_groups(
    postings: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    sieve: CandidateRefiner | None = None,
) -> DataFrame:
    """Return the connected components of the candidate pairs accepted by ``confirm``, as ``node`` and ``root``.

    ``postings`` is the materialized output of :func:`filter_shared_postings`, and ``confirm`` filters a DataFrame of
    pairs (``one``, ``other``). The result is the same as comparing every candidate pair, but most are skipped:

    1. Compare each node with the hub (the most central node) of each of its posting lists. This connects a group of
       near-duplicates in time linear in its size.
    2. Compare all pairs that still span two groups, as only these can change the result, except for those
       pruned by the refiner ``sieve``.

    Root nodes and isolated nodes are omitted.
    """
    hub_pairs = materialize(_build_hub_pairs(postings))
    components = least_connected(confirm(hub_pairs).select("one", "other"))
    unresolved = _filter_multi_group_postings(postings, components)
    if sieve and not unresolved.isEmpty():
        unresolved = _filter_multi_group_postings(sieve.relist(unresolved), components)
        if (
            sieve.kind is not None
            and not (refined_pairs := _finer_spokes(unresolved, sieve.kind)).isEmpty()
        ):
            components = least_connected(
                components.union(confirm(refined_pairs).select("one", "other"))
            )
            unresolved = _filter_multi_group_postings(
                unresolved.drop("root", "largest"), components
            )
    if unresolved.isEmpty():
        return components
    cross_group_pairs = _build_cross_group_pairs(
        unresolved, sieve.may_link if sieve else lit(True)
    )
    new_edges = materialize(
        confirm(
            materialize(cross_group_pairs.join(hub_pairs, ["one", "other"], "anti"))
        ).select("one", "other")
    )
    return (
        components
        if new_edges.isEmpty()
        else least_connected(components.union(new_edges))
    )


def _build_hub_pairs(postings: DataFrame) -> DataFrame:
    """Pair each node with the hub of each of its posting lists: the member with the largest total list size."""
    ranked = postings.withColumn(
        "remoteness", -F.sum("list_size").over(Window.partitionBy("node"))
    )
    hubs = materialize(
        ranked.groupBy("key").agg(F.min(struct("remoteness", "node")).node.alias("hub"))
    )
    return _deduplicate_pairs(
        lookup(hubs, "key").join(postings).where("node != hub"), "node", "hub"
    )


@materialized
def _finer_spokes(postings: DataFrame, kind: Column) -> DataFrame:
    """On lists that remain fragmented, pair each node with the list's lowest node id, overall and for its ``kind``."""
    minority_counts = postings.where("root != largest").groupBy("key").count()
    fragmented_keys = materialize(
        minority_counts.where(col("count") > _FEW_OUTSIDERS_THRESHOLD).select("key")
    )
    blocking_keys = explode(array("key", xxhash64("key", kind))).alias("key")
    keyed = materialize(
        lookup(fragmented_keys, "key")
        .join(postings, "semi")
        .select("node", "root", blocking_keys)
    )
    hubs = materialize(
        keyed.groupBy("key").agg(
            F.min("node").alias("hub"), min_by("root", "node").alias("hub_root")
        )
    )
    return _deduplicate_pairs(
        lookup(hubs, "key").join(keyed).where("root != hub_root"), "node", "hub"
    )


def _filter_multi_group_postings(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep postings whose list spans multiple groups, adding their own ``root`` and that of the ``largest`` group."""
    with_roots = materialize(
        lookup(roots, "node")
        .join(postings)
        .withColumn("root", coalesce("root", "node"))
    )
    multi_group_keys = (
        with_roots.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(
            F.max(struct("count", "root")).root.alias("largest"),
            count("*").alias("groups"),
        )
        .where("groups > 1")
    )
    return materialize(
        lookup(materialize(multi_group_keys.drop("groups")), "key").join(
            with_roots, "inner"
        )
    )


def _build_cross_group_pairs(postings: DataFrame, may_link: Column) -> DataFrame:
    """Pair nodes from different groups on each posting list, without self-joining the list's largest group."""
    sides = when(col("root") == col("largest"), lit([False])).otherwise(
        lit([False, True])
    )
    tiles = assign_tiles(
        postings.select(
            "key", "node", struct("*").alias("posting"), explode(sides).alias("is_left")
        )
    )
    left = tiles.where("is_left").selectExpr("key", "tile", "posting AS left")
    right = tiles.where("NOT is_left").selectExpr("key", "tile", "posting AS right")
    pairs = left.join(right, ["key", "tile"]).where(
        "right.root = right.largest OR left.root < right.root"
    )
    return _deduplicate_pairs(pairs.where(may_link), "left.node", "right.node")


def _deduplicate_pairs(df: DataFrame, *node_columns: str) -> DataFrame:
    return df.select(
        least(*node_columns).alias("one"), greatest(*node_columns).alias("other")
    ).distinct()


def assign_tiles(df: DataFrame, tile_side: int = TILE_SIDE) -> DataFrame:
    """Partition the cross join of each ``key``'s left and right rows into tiles small enough for one task.

    ``df`` must have ``key``, ``node`` and ``is_left``. Rows are assigned a ``tile`` and replicated as needed, so that
    each left-right pair of a key appears in exactly one tile, with at most about ``tile_side`` rows per side.
    """
    is_left = col("is_left")
    block_counts = df.groupBy("key").agg(
        ceil(count_if(is_left) / tile_side).alias("left_blocks"),
        ceil(count_if(~is_left) / tile_side).alias("right_blocks"),
    )
    skewed_keys = materialize(block_counts.where("left_blocks > 1 OR right_blocks > 1"))
    num_blocks = expr("coalesce(if(is_left, left_blocks, right_blocks), 1)")
    num_other_blocks = expr("coalesce(if(is_left, right_blocks, left_blocks), 1)")
    block = pmod(xxhash64("node"), num_blocks)
    other_block = col("facing")
    return (
        lookup(skewed_keys, "key")
        .join(df)
        .where(num_other_blocks > 0)
        .withColumn("facing", explode(sequence(lit(0), num_other_blocks - 1)))
        .withColumn(
            "tile",
            when(is_left, block * num_other_blocks + other_block).otherwise(
                other_block * num_blocks + block
            ),
        )
        .drop("left_blocks", "right_blocks", "facing")
    )


def filter_by_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``node`` appears in ``nodes``."""
    node_ids = materialize(nodes.select("node").distinct())
    return df.join(
        broadcast(node_ids) if is_small(node_ids) else node_ids, "node", "semi"
    )


def join_pair_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the columns of ``nodes`` to both sides of materialized pairs, as ``one_<name>`` and ``other_<name>``."""
    can_broadcast, joined = is_small(nodes), pairs
    for side in ("one", "other"):
        renamed = nodes.toDF(
            *(side if name == "node" else f"{side}_{name}" for name in nodes.columns)
        )
        joined = LookupTable(renamed, side, can_broadcast).join(
            joined, "inner", sample_from=pairs
        )
    return joined


def with_group_first(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``group_first`` to materialized nodes: the minimum ``first`` among nodes with the same root."""
    node_roots = roots.union(
        roots.select("root", "root").toDF("node", "root").distinct()
    )
    members = materialize(nodes.select("node", "first").join(node_roots, "node"))
    first_by_root = materialize(
        members.groupBy("root").agg(F.min("first").alias("group_first"))
    )
    first_by_node = materialize(
        lookup(first_by_root, "root").join(members).select("node", "group_first")
    )
    joined = nodes.join(
        broadcast(first_by_node) if is_small(first_by_node) else first_by_node,
        "node",
        "left",
    )
    return joined.withColumn("group_first", coalesce("group_first", "first"))
