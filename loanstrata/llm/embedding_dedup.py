"""Group near-duplicate embeddings using an inverted multi-index and exact cosine similarity checks.

Every vector is a *member* of its home cell and probes the nearest cells as a *query*. Tasks compare a cell's queries
with its members, and emit only link counts and enough edges to build connected components, never the full pair list.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    exists,
    expr,
    forall,
    inline,
    lit,
    mode,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loanstrata.functions.numbers import total
from loanstrata.llm.linking import TILE_SIDE, assign_tiles, with_group_first
from loanstrata.llm.multi_index import MultiIndex, cosine_similarities, normalize_rows
from loanstrata.llm.rows import column, digest, lookup
from loanstrata.llm.words import Sequences, lengths_to_bounds
from loanstrata.operators.components import least_connected
from loanstrata.sources.scratch import materialize, materialized

_LINK_STATS_SCHEMA = pa.schema(
    {"node": pa.int64(), "links": pa.int64(), "anchor": pa.int64()}
)
_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class SearchConfig:
    """Settings for building and searching the index.

    The codebooks are fitted on at most ``sample_rows`` distinct vectors, sampled with ``seed``, and sized for about
    ``cell_rows`` vectors per cell. Each vector probes enough cells to reach the target ``recall`` for pairs right
    at the threshold. Up to ``audit_rows`` sample vectors are then compared with all others by brute force;
    while recall on their links is below the target, the search is repeated with twice as many probes.
    """

    recall: float = 0.95
    cell_rows: int = 128
    sample_rows: int = 20_000
    audit_rows: int = 1_000
    tile_side: int = TILE_SIDE
    seed: int = 0


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    search: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each row.

    Two rows are linked if the search finds them and their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` counts a row's direct links, ``component_id`` is the minimum id in its connected component, and rows
    with that id are kept. ``audited_recall`` comes from the :class:`SearchConfig` audit, or is null if it had no links.

    - A vector that is null, empty or zero, or has a null or non-finite element, is never linked.
      Vectors of different lengths are never linked to each other.
    - Rows with identical valid vectors, including duplicate rows, are always linked.
    - A row with a null id is kept only if every id in its component is null; its ``component_id`` is then null.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is above 0 and at most 1")
    vector = column(vector_column)
    rows = embeddings.select(
        column(id_column).alias("vec_id"),
        when(_is_finite_nonzero(vector), vector).alias("vector"),
    )
    groups = _groups(rows.where("vector IS NOT NULL"), threshold, search)
    recall = groups.agg(F.max("audited_recall")).first()[0]
    keyed_rows = rows.select("vec_id", digest("vector").alias("key"))
    return (
        keyed_rows.join(groups.drop("audited_recall"), "key", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(group_first, vec_id) AS component_id",
        )
        .withColumns(
            {
                "kept": equal_null("vec_id", "component_id"),
                "audited_recall": lit(recall).cast("double"),
            }
        )
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


@materialized
def _groups(rows: DataFrame, threshold: float, search: SearchConfig) -> DataFrame:
    """Return the component, link count and audited recall for each distinct vector, keyed by its digest."""
    nodes = materialize(
        rows.groupBy("vector")
        .agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    link_stats, recall = _search_with_recall_audit(nodes, threshold, search)
    roots = least_connected(link_stats.select("node", "anchor"))
    link_counts = link_stats.groupBy("node").agg(F.sum("links").alias("links"))
    keyed_nodes = nodes.select("node", "first", "copies", digest("vector").alias("key"))
    return (
        with_group_first(keyed_nodes, roots)
        .join(link_counts, "node", "left")
        .selectExpr("key", "group_first", "coalesce(links, 0) + copies - 1 AS n_links")
        .withColumn("audited_recall", lit(recall).cast("double"))
    )


def _search_with_recall_audit(
    nodes: DataFrame, threshold: float, search: SearchConfig
) -> tuple[DataFrame, float | None]:
    """Return link stats (``node``, a partial ``links`` count, an ``anchor`` in its component) and their recall."""
    node_count, width = nodes.agg(
        count("*"), mode(F.size("vector"), deterministic=True)
    ).first()
    if not node_count:
        return nodes.selectExpr("node", "0L AS links", "node AS anchor"), None
    hash_ordered = nodes.select(
        "node", xxhash64(lit(search.seed), "vector").alias("lot")
    ).orderBy("lot")
    sample = (
        nodes.join(broadcast(hash_ordered.limit(search.sample_rows)), "node")
        .drop("first")
        .toArrow()
        .sort_by("lot")
    )
    points = _to_matrix(sample["vector"], width)
    rng = np.random.default_rng(search.seed % 2**64)
    index = MultiIndex.fit(
        points,
        max(min(round(sqrt(node_count / search.cell_rows)), len(points) // 8), 1),
        rng,
    )
    visits = index.visits_for(points, threshold, search.recall, rng)

    audit_sample = sample.take(np.arange(min(search.audit_rows, len(sample))))
    audit_nodes = broadcast(
        nodes.sparkSession.createDataFrame(audit_sample.select(["node"]))
    )
    true_link_count = _count_links_brute_force(nodes, audit_sample, threshold)
    while True:
        link_stats = _search(nodes, index, width, visits, threshold, search.tile_side)
        if not true_link_count:
            return link_stats, None
        recall = (
            link_stats.join(audit_nodes, "node").agg(total("links")).first()[0]
            / true_link_count
        )
        if recall >= search.recall or visits >= index.cells:
            return link_stats, recall
        visits *= 2


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to ``width``, by default the maximum length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    width = width or int(lengths.max())
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        pc.list_slice(vectors, 0, width)
    ).to_numpy()
    return matrix


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, _BATCH_SIZE)
        for batch in batches
        for offset in range(0, len(batch), _BATCH_SIZE)
    )


def _count_links_brute_force(
    nodes: DataFrame, audit_sample: pa.Table, threshold: float
) -> int:
    """Return the exact total link count of the vectors in the audit sample."""
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(audit_sample)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = _to_matrix(broadcast_sample.value["vector"])
        lengths = pc.list_value_length(broadcast_sample.value["vector"]).to_numpy()[
            :, None
        ]
        for batch in _split_batches(batches):
            with np.errstate(invalid="ignore"):
                is_linked = (
                    cosine_similarities(
                        queries, _to_matrix(batch["vector"], queries.shape[1])
                    )
                    >= threshold
                )
            is_linked &= lengths == pc.list_value_length(batch["vector"]).to_numpy()
            is_linked &= (
                broadcast_sample.value["node"].to_numpy()[:, None]
                != batch["node"].to_numpy()
            )
            yield pa.record_batch(
                {"links": [is_linked.sum(axis=0) @ batch["copies"].to_numpy()]}
            )

    return (
        nodes.drop("first")
        .mapInArrow(count_links, "links bigint")
        .agg(total("links"))
        .first()[0]
    )


@materialized
def _search(
    nodes: DataFrame,
    index: MultiIndex,
    width: int,
    visits: int,
    threshold: float,
    tile_side: int,
) -> DataFrame:
    nodes_with_cells = materialize(
        _assign_cells(nodes.drop("first"), index, width, visits)
    )
    probes = nodes_with_cells.select(
        "node", "copies", "vector", posexplode("cells").alias("step", "number")
    ).selectExpr(
        "node",
        "copies",
        "vector",
        "step = 0 AS is_home",
        "struct(number, size(vector) AS length) AS cell",
    )
    pivots = _sample_pivots(probes.where("is_home"), tile_side)
    flagged_probes = _flag_core_vectors(probes, pivots, threshold)
    # Compare core queries with non-core members only, and all other queries with every member.
    roles = array(
        expr("struct(true AS is_left, is_core AS of_core)"),
        expr("if(is_home, struct(false AS is_left, false AS of_core), NULL)"),
        expr(
            "if(is_home AND pivot IS NOT NULL AND NOT is_core, struct(false AS is_left, true AS of_core), NULL)"
        ),
    )
    join_sides = flagged_probes.select("*", inline(array_compact(roles))).selectExpr(
        "struct(cell, of_core) AS key", "is_left", "is_home", "node", "copies", "vector"
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compute_tile_link_stats(tile, threshold)

    tile_stats = (
        assign_tiles(join_sides, tile_side)
        .groupBy("key", "tile")
        .applyInArrow(compare_tile, from_arrow_schema(_LINK_STATS_SCHEMA))
    )
    return tile_stats.unionByName(
        _compute_core_link_stats(
            materialize(flagged_probes.where("is_core").drop("vector"))
        )
    )


def _assign_cells(
    nodes: DataFrame, index: MultiIndex, width: int, visits: int
) -> DataFrame:
    """Add ``cells``: a vector's home cell, then its nearest cells with a higher id, so no pair is compared twice."""

    def append_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            cells = np.column_stack(
                list(
                    islice(
                        index.nearest_cells(_to_matrix(batch["vector"], width)), visits
                    )
                )
            )
            should_probe = cells >= cells[:, :1]
            yield batch.append_column(
                "cells",
                Sequences(
                    cells[should_probe], lengths_to_bounds(should_probe.sum(axis=1))
                ).to_arrow(),
            )

    return nodes.mapInArrow(
        append_cells, nodes.withColumn("cells", expr("array(0L)")).schema.toNullable()
    )


def _sample_pivots(members: DataFrame, tile_side: int) -> DataFrame:
    """Sample one member of each skewed cell as its pivot, most likely one of the near-duplicates causing the skew."""
    cell_stats = members.groupBy("cell").agg(
        count("*").alias("members"),
        F.min(struct(xxhash64("vector"), "node", "vector")).alias("drawn"),
    )
    skewed_cells = cell_stats.where(col("members") > tile_side // 2)
    return materialize(
        skewed_cells.selectExpr(
            "cell", "drawn.node AS pivot", "drawn.vector AS pivot_vector"
        )
    )


def _flag_core_vectors(
    probes: DataFrame, pivots: DataFrame, threshold: float
) -> DataFrame:
    """Flag the core of each skewed cell: the vectors within half the threshold angle of its ``pivot``.

    By the triangle inequality any two of them are linked, so their links can be counted without pairwise comparison.
    """
    min_cosine = sqrt((1 + threshold) / 2) + 1e-9

    @arrow_udf("boolean")
    def is_near_pivot(vectors: pa.Array, pivot_vectors: pa.Array) -> pa.Array:
        return pa.array(
            (
                normalize_rows(_to_matrix(vectors))
                * normalize_rows(_to_matrix(pivot_vectors))
            ).sum(axis=1)
            >= min_cosine
        )

    pivot_lookup = lookup(pivots, "cell")
    unskewed_probes = pivot_lookup.join(probes, "anti").selectExpr(
        "*", "bigint(NULL) AS pivot", "false AS is_core"
    )
    skewed_probes = pivot_lookup.join(probes, "inner").withColumn(
        "is_core", is_near_pivot("vector", "pivot_vector")
    )
    return unskewed_probes.unionByName(materialize(skewed_probes.drop("pivot_vector")))


def _compute_core_link_stats(core: DataFrame) -> DataFrame:
    """Count core links: members link to all other core vectors, and queries from other cells to all core members."""
    core_sizes = core.groupBy("cell").agg(
        F.sum("copies").alias("everyone"),
        total(when(col("is_home"), col("copies"))).alias("members"),
    )
    return (
        lookup(materialize(core_sizes), "cell")
        .join(core)
        .selectExpr(
            "node",
            "if(is_home, everyone - copies, members) AS links",
            "pivot AS anchor",
        )
    )


def _compute_tile_link_stats(tile: pa.Table, threshold: float) -> pa.Table:
    queries = tile.filter(tile["is_left"])
    members = tile.filter(pc.invert(tile["is_left"]))
    if not len(queries) or not len(members):
        return _LINK_STATS_SCHEMA.empty_table()
    query_ids = queries["node"].to_numpy()
    member_ids = members["node"].to_numpy()
    is_linked = (
        cosine_similarities(
            _to_matrix(queries["vector"]), _to_matrix(members["vector"])
        )
        >= threshold
    )
    # Pairs of members of the same cell appear in both orders, so keep only one.
    is_linked &= ~queries["is_home"].to_numpy()[:, None] | (
        query_ids[:, None] < member_ids
    )
    link_counts = np.concatenate(
        [
            is_linked @ members["copies"].to_numpy(),
            queries["copies"].to_numpy() @ is_linked,
        ]
    )
    link_stats = pa.table(
        [
            np.concatenate([query_ids, member_ids]),
            link_counts,
            member_ids[_find_first_connected_columns(is_linked)],
        ],
        schema=_LINK_STATS_SCHEMA,
    )
    return link_stats.filter(link_counts > 0)


def _find_first_connected_columns(is_linked: np.ndarray) -> np.ndarray:
    """Label each row, then each column, of a bipartite adjacency matrix with its first connected column, or -1."""
    row_labels, column_labels = (np.full(size, -1) for size in is_linked.shape)
    for root in np.flatnonzero(is_linked.any(axis=0)):
        columns = [root] if column_labels[root] < 0 else []
        while len(columns):
            column_labels[columns] = root
            rows = np.flatnonzero(is_linked[:, columns].any(axis=1) & (row_labels < 0))
            row_labels[rows] = root
            columns = np.flatnonzero(is_linked[rows].any(axis=0) & (column_labels < 0))
    return np.concatenate([row_labels, column_labels])
