import numpy as np
import pytest

from loanstrata.llm.embedding_dedup import SearchConfig, group_similar_embeddings
from loanstrata.llm.multi_index import MultiIndex, normalize_rows
from tests.builders import to_multiset, table
from tests.llm.corpora import brute_force_components, with_conflicting_columns

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def embeddings(spark, *rows):
    return table(spark, "vec_id bigint, embedding array<double>", *rows)


def search(spark, vectors, **options):
    df = embeddings(spark, *enumerate(vectors.tolist())).repartition(3)
    return (
        group_similar_embeddings(df, search=SearchConfig(**options))
        .orderBy("vec_id")
        .toPandas()
    )


def exact_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def generate_near_threshold_pairs(n_pairs):
    """Generate pairs of 64-dimensional unit vectors with cosine similarity just above the threshold.

    The directions are random, so there is no structure for an index to exploit.
    """
    rng = np.random.default_rng(20)
    anchors = normalize_rows(rng.standard_normal((n_pairs, 64)))
    noise = rng.standard_normal((n_pairs, 64))
    orthogonal = normalize_rows(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    return np.concatenate(
        [anchors, 0.905 * anchors + np.sqrt(1 - 0.905**2) * orthogonal]
    )


def test_nearest_cells_yields_all_cells_in_distance_order():
    rng = np.random.default_rng(21)
    vectors = normalize_rows(rng.standard_normal((200, 7)))
    index = MultiIndex.fit(vectors, 6, rng)

    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    expected = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argsort(axis=1)
    assert (np.column_stack(list(index.nearest_cells(vectors))) == expected).all()


def test_recall_against_brute_force_on_near_threshold_pairs(spark):
    vectors = generate_near_threshold_pairs(2_000)

    result = search(spark, vectors, cell_rows=8)

    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (result.n_links <= expected).all()
    assert result.n_links.sum() >= 0.93 * expected.sum()
    assert result.audited_recall[0] == pytest.approx(
        result.n_links.sum() / expected.sum(), abs=0.03
    )


def test_widens_search_when_recall_audit_fails(spark, monkeypatch):
    monkeypatch.setattr(MultiIndex, "visits_for", lambda *_: 4)
    result = search(spark, generate_near_threshold_pairs(400), cell_rows=8)
    assert result.n_links.sum() >= 0.95 * 800


def test_skewed_cells_produce_exact_link_counts_and_components(spark, either_join):
    rng = np.random.default_rng(22)
    centroid = rng.standard_normal(8)
    # Near-duplicates close enough to skip comparison, a looser cluster around them, exact duplicates, and noise.
    clusters = [
        centroid + std * rng.standard_normal((size, 8))
        for size, std in ((150, 0.05), (100, 0.4))
    ]
    vectors = rng.permutation(
        np.concatenate(
            [*clusters, *[clusters[0][:9]] * 3, 3 * rng.standard_normal((200, 8))]
        )
    )

    result = search(spark, vectors, recall=1.0, cell_rows=40, tile_side=16)

    adjacency = exact_adjacency_matrix(vectors)
    assert result.n_links.tolist() == adjacency.sum(axis=1).tolist()
    assert result.component_id.to_dict() == brute_force_components(
        range(len(vectors)), lambda i, j: adjacency[i, j]
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        (20, [1e200, 1e200]),
        (21, [1e-200, 1e-200]),
        (None, [2.0, 2.0]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [
        (23, [-1.0, -1.0]),
        (23, [-1.0, -1.0]),
        (None, [1.0, -1.0]),
        (24, [5.0, 5.0, 0.1]),
    ]

    result = group_similar_embeddings(
        with_conflicting_columns(embeddings(spark, *enumerate(invalid_vectors), *rows))
    )

    assert to_multiset(result, *RESULT_COLUMNS) == {
        (vec_id, 0, vec_id, True): 1 for vec_id in range(12)
    } | {
        (20, 2, 20, True): 1,
        (21, 2, 20, False): 1,
        (None, 2, 20, False): 1,
        (22, 1, 22, True): 1,
        (24, 1, 22, False): 1,
        (23, 1, 23, True): 2,
        (None, 0, None, True): 1,
    }


def test_handles_empty_input(spark):
    assert group_similar_embeddings(embeddings(spark)).collect() == []
